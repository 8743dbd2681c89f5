"""Declared schemas and column lists of the loan data set.

Column spellings follow the data as delivered, including its misspelled
``intrest`` columns and ``join_annual_income``, so that files written by other
tools bind without renames.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# The raw wide extract, one row per exported loan record.
EXTRACT_DDL = (
    "id string, emp_title string, emp_length string, home_ownership string, "
    "annual_inc double, addr_state string, zip_code string, grade string, "
    "sub_grade string, verification_status string, tot_hi_cred_lim double, "
    "application_type string, annual_inc_joint double, verification_status_joint string, "
    "loan_amnt double, funded_amnt double, term string, int_rate double, installment double, "
    "issue_d string, loan_status string, purpose string, title string, "
    "total_rec_prncp double, total_rec_int double, total_rec_late_fee double, "
    "total_pymnt double, last_pymnt_amnt double, last_pymnt_d string, next_pymnt_d string, "
    "delinq_2yrs double, delinq_amnt double, pub_rec double, pub_rec_bankruptcies double, "
    "inq_last_6mths double, mths_since_last_delinq double, mths_since_last_record double"
)

# Raw tables split from the extract, as declared when they are read back.
RAW_CUSTOMERS_DDL = (
    "member_id string, emp_title string, emp_length string, home_ownership string, "
    "annual_inc double, addr_state string, zip_code string, country string, grade string, "
    "sub_grade string, verification_status string, tot_hi_cred_lim double, "
    "application_type string, annual_inc_joint double, verification_status_joint string"
)
RAW_LOANS_DDL = (
    "loan_id string, member_id string, loan_amount double, funded_amount double, "
    "loan_term_months string, intrest_rate double, monthly_installment double, "
    "issue_date string, loan_status string, loan_purpose string, loan_title string"
)
RAW_REPAYMENTS_DDL = (
    "loan_id string, total_principal_received double, total_intrest_received double, "
    "total_late_fee_received double, total_payment_received double, "
    "last_payment_amount double, last_payment_date string, next_payment_date string"
)
RAW_DEFAULTERS_DDL = (
    "member_id string, delinq_2yrs double, delinq_amnt double, pub_rec double, "
    "pub_rec_bankruptcies double, inq_last_6mths double, total_rec_late_fee double, "
    "mths_since_last_delinq double, mths_since_last_record double"
)

# The serviced book, already split into entity tables.
BORROWERS_DDL = (
    "member_id string, emp_title string, emp_length int, home_ownership string, "
    "annual_income double, address_state string, address_zipcode string, "
    "address_country string, grade string, sub_grade string, verification_status string, "
    "total_high_credit_limit double, application_type string, join_annual_income double, "
    "verification_status_joint string, ingest_date timestamp_ntz"
)
LOAN_BOOK_DDL = (
    "loan_id string, member_id string, loan_amount double, funded_amount double, "
    "loan_term_years int, intrest_rate double, monthly_installment double, "
    "issue_date string, loan_status string, loan_purpose string, loan_title string, "
    "ingest_date timestamp_ntz"
)
REPAYMENT_TOTALS_DDL = (
    "loan_id string, total_principal_received double, total_intrest_received double, "
    "total_late_fee_received double, total_payment_received double, "
    "last_payment_amount double, last_payment_date string, next_payment_date string, "
    "ingest_date timestamp_ntz"
)
DELINQUENCY_DDL = (
    "member_id string, delinq_2yrs int, delinq_amnt double, mths_since_last_delinq int"
)
RECORD_DETAILS_DDL = (
    "member_id string, pub_rec int, pub_rec_bankruptcies int, inq_last_6mths int"
)
STATUS_UPDATES_DDL = (
    "update_id bigint, loan_id string, reported_at timestamp_ntz, received_at timestamp_ntz, "
    "loan_status string, payment_amount double, total_payment_received double, "
    "next_payment_date string"
)

SCORECARDS_DDL = (
    "card string, unacceptable_pts int, very_bad_pts int, bad_pts int, good_pts int, very_good_pts int, "
    "excellent_pts int, heavy_delinq_pts int, subgrade_style string, home_match string, "
    "payment_weight decimal(6,4), default_weight decimal(6,4), financial_weight decimal(6,4), "
    "grade_a_above decimal(8,2), grade_b_above decimal(8,2), grade_c_above decimal(8,2), "
    "grade_d_above decimal(8,2), grade_e_above decimal(8,2)"
)

# The five serviced tables that scoring reads, by role.
CLOSED_LOANS_DDL = (
    "loan_id string, member_id string, loan_amount double, funded_amount double, loan_term_years int, "
    "intrest_rate double, monthly_installment double, issue_date string, loan_purpose string, emp_length int, "
    "home_ownership string, annual_income double, grade string, sub_grade string, total_high_credit_limit double, "
    "delinq_2yrs int, pub_rec int, pub_rec_bankruptcies int, inq_last_6mths int, outcome string, outcome_date date"
)

LOAN_PAYMENTS_DDL = "payment_id bigint, loan_id string, paid_on date, amount double"

SERVICED_TABLES = {
    "customers": "borrowers",
    "loans": "loan_book",
    "repayments": "repayment_totals",
    "delinquencies": "delinquency_records",
    "details": "public_record_details",
}

SERVICED_DDL = {
    "customers": BORROWERS_DDL,
    "loans": LOAN_BOOK_DDL,
    "repayments": REPAYMENT_TOTALS_DDL,
    "delinquencies": DELINQUENCY_DDL,
    "details": RECORD_DETAILS_DDL,
}

# What scoring can't do without.
REQUIRED_COLUMNS = {
    "borrowers": ("member_id", "home_ownership", "grade", "sub_grade", "total_high_credit_limit"),
    "loan_book": ("loan_id", "member_id", "funded_amount", "monthly_installment", "loan_status"),
    "repayment_totals": ("loan_id", "total_payment_received", "last_payment_amount"),
    "delinquency_records": ("member_id", "delinq_2yrs"),
    "public_record_details": ("member_id", "pub_rec", "pub_rec_bankruptcies", "inq_last_6mths"),
}

# The eight tables of the loan data set, for profiling jobs.
DATASET_TABLES = (
    "loan_extract",
    "borrowers",
    "loan_book",
    "repayment_totals",
    "delinquency_records",
    "public_record_details",
    "status_updates",
    "scorecards",
)

# Borrower attributes that together identify a borrower, in key order.
MEMBER_KEY_COLUMNS = (
    "emp_title",
    "emp_length",
    "home_ownership",
    "annual_inc",
    "zip_code",
    "addr_state",
    "grade",
    "sub_grade",
    "verification_status",
)


# Declared schemas of the data set's tables, so reads need no footer inference pass.
DATASET_DDL = {
    "loan_extract": EXTRACT_DDL,
    "borrowers": BORROWERS_DDL,
    "loan_book": LOAN_BOOK_DDL,
    "repayment_totals": REPAYMENT_TOTALS_DDL,
    "delinquency_records": DELINQUENCY_DDL,
    "public_record_details": RECORD_DETAILS_DDL,
    "status_updates": STATUS_UPDATES_DDL,
    "scorecards": SCORECARDS_DDL,
    "closed_loans": CLOSED_LOANS_DDL,
    "loan_payments": LOAN_PAYMENTS_DDL,
}


def struct_of(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def column_names(ddl: str) -> list[str]:
    return [f.name for f in struct_of(ddl).fields]
