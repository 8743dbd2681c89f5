"""Where the extract's loans drop out on their way to a score."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cleaned tables whose rows count per borrower.
MEMBER_TABLES = ("customers", "delinquencies", "record_details", "loans")


def _member_rows(cleaned: dict[str, DataFrame]) -> DataFrame:
    """Per borrower, its rows in each cleaned table: one aggregation for all of them."""
    rows = None
    for name in MEMBER_TABLES:
        part = cleaned[name].select("member_id", F.lit(name).alias("table"))
        rows = part if rows is None else rows.unionByName(part)
    return rows.groupBy("member_id").agg(*[F.count_if(F.col("table") == name).alias(f"n_{name}") for name in MEMBER_TABLES])


def trace_loans(loans: DataFrame, cleaned: dict[str, DataFrame]) -> DataFrame:
    """One row per loan and borrower of the split loan table: its fate and its rows among the scores.

    ``fate`` names the first stage that the loan doesn't pass, else it is
    ``scored``.  A score row comes from the loan whose repayments it rates.
    """
    own = cleaned["loans"].groupBy("loan_id", "member_id").agg(F.count("*").alias("n_loan"))
    repaid = cleaned["repayments"].groupBy("loan_id").agg(F.count("*").alias("n_repayments"))
    traced = (
        loans.select("loan_id", "member_id").distinct()
        .join(own, ["loan_id", "member_id"], "left")
        .join(repaid, "loan_id", "left")
        .join(_member_rows(cleaned), "member_id", "left")
        .na.fill(0, [f"n_{name}" for name in MEMBER_TABLES])
    )
    repeated = F.greatest("n_customers", "n_delinquencies", "n_record_details") > 1
    fate = (
        F.when(F.col("n_loan").isNull(), "incomplete_loan")
        .when(F.col("n_repayments").isNull(), "no_repayment")
        .when(F.col("n_customers") == 0, "no_income")
        .when(repeated, "repeated_borrower")
        .when(F.col("n_delinquencies") == 0, "no_delinquency")
        .otherwise("scored")
    )
    # Scores pair each repayment of a borrower's loans with each of the borrower's loans.
    rows = F.col("n_loan") * F.col("n_repayments") * F.col("n_loans")
    return traced.select("loan_id", "member_id", fate.alias("fate"), F.when(fate == "scored", rows).otherwise(0).alias("score_rows"))
