"""Splitting the raw wide extract into borrower, loan, repayment and credit-history tables.

Each split is a projection of every extract row (repeats and blank rows
included) with the derived borrower key; values pass through untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.functions.keys import member_key


def with_member_key(extract: DataFrame) -> DataFrame:
    """The extract with its borrower key ``member_id`` appended."""
    return extract.withColumn("member_id", member_key())


def member_keys(extract: DataFrame) -> DataFrame:
    """id and borrower key of every extract row."""
    return extract.select("id", member_key().alias("member_id"))


def split_customers(keyed: DataFrame) -> DataFrame:
    """Borrower columns of every row, with the constant country 'USA'."""
    return keyed.select(
        "member_id", "emp_title", "emp_length", "home_ownership", "annual_inc",
        "addr_state", "zip_code", F.lit("USA").alias("country"), "grade", "sub_grade",
        "verification_status", "tot_hi_cred_lim", "application_type", "annual_inc_joint",
        "verification_status_joint",
    )


def split_loans(keyed: DataFrame) -> DataFrame:
    """Loan columns keyed by loan and borrower."""
    return keyed.select(
        F.col("id").alias("loan_id"),
        "member_id",
        F.col("loan_amnt").alias("loan_amount"),
        F.col("funded_amnt").alias("funded_amount"),
        F.col("term").alias("loan_term_months"),
        F.col("int_rate").alias("intrest_rate"),
        F.col("installment").alias("monthly_installment"),
        F.col("issue_d").alias("issue_date"),
        "loan_status",
        F.col("purpose").alias("loan_purpose"),
        F.col("title").alias("loan_title"),
    )


def split_repayments(keyed: DataFrame) -> DataFrame:
    """Repayment totals keyed by loan only (no borrower key)."""
    return keyed.select(
        F.col("id").alias("loan_id"),
        F.col("total_rec_prncp").alias("total_principal_received"),
        F.col("total_rec_int").alias("total_intrest_received"),
        F.col("total_rec_late_fee").alias("total_late_fee_received"),
        F.col("total_pymnt").alias("total_payment_received"),
        F.col("last_pymnt_amnt").alias("last_payment_amount"),
        F.col("last_pymnt_d").alias("last_payment_date"),
        F.col("next_pymnt_d").alias("next_payment_date"),
    )


def split_defaulters(keyed: DataFrame) -> DataFrame:
    """Credit-history columns keyed by borrower only (no loan id)."""
    return keyed.select(
        "member_id", "delinq_2yrs", "delinq_amnt", "pub_rec", "pub_rec_bankruptcies",
        "inq_last_6mths", "total_rec_late_fee", "mths_since_last_delinq", "mths_since_last_record",
    )


def split_extract(extract: DataFrame) -> dict[str, DataFrame]:
    """All four raw tables of the extract, keyed once."""
    keyed = with_member_key(extract)
    return {
        "customers": split_customers(keyed),
        "loans": split_loans(keyed),
        "repayments": split_repayments(keyed),
        "defaulters": split_defaulters(keyed),
    }
