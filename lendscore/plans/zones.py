"""The extract-to-scores chain and its storage zones.

Zones live under one root: ``raw`` (split tables as CSV), ``cleaned`` (CSV
and Parquet), ``bad`` (quarantine lists as CSV), ``cleaned_new`` (quarantined
tables as Parquet) and ``processed`` (scores).  Each step reads the previous
zone, so steps can run separately, and every write replaces earlier output.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore.functions.keys import pack_members, unpack_members
from lendscore.functions.scorecard import STEPPED, Scorecard
from lendscore.operators import clean as C
from lendscore.operators.joins import WIDE_VIEW_SQL, customer_loan_wide
from lendscore.operators.keys import duplicate_keys, exclude_keys, exclude_keys_in_place, union_keys
from lendscore.operators.scoring import score_rows
from lendscore.operators.split import split_extract
from lendscore.schemas import (
    DELINQUENCY_DDL,
    RAW_CUSTOMERS_DDL,
    RAW_DEFAULTERS_DDL,
    RAW_LOANS_DDL,
    RAW_REPAYMENTS_DDL,
    RECORD_DETAILS_DDL,
)
from lendscore.sources import catalog
from lendscore.sources.files import read_csv_typed, read_table, write_table
from lendscore.sources.tables import ServicedBook

RAW_DDL = {
    "customers": RAW_CUSTOMERS_DDL,
    "loans": RAW_LOANS_DDL,
    "repayments": RAW_REPAYMENTS_DDL,
    "defaulters": RAW_DEFAULTERS_DDL,
}

CLEANED_CUSTOMERS_DDL = (
    "member_id string, emp_title string, emp_length int, home_ownership string, annual_income double, "
    "address_state string, address_zipcode string, address_country string, grade string, sub_grade string, "
    "verification_status string, total_high_credit_limit double, application_type string, "
    "join_annual_income double, verification_status_joint string, ingest_date timestamp_ntz"
)
CLEANED_LOANS_DDL = (
    "loan_id string, member_id string, loan_amount double, funded_amount double, loan_term_years int, "
    "intrest_rate double, monthly_installment double, issue_date string, loan_status string, "
    "loan_purpose string, loan_title string, ingest_date timestamp_ntz"
)
CLEANED_REPAYMENTS_DDL = (
    "loan_id string, total_principal_received double, total_intrest_received double, "
    "total_late_fee_received double, total_payment_received double, last_payment_amount double, "
    "last_payment_date string, next_payment_date string, ingest_date timestamp_ntz"
)

# Catalog names of the published tables: (name, cleaned-zone folder, declared columns).
EXTERNAL_TABLES = (
    ("customers", "cleaned", "customers", CLEANED_CUSTOMERS_DDL),
    ("loans", "cleaned", "loans", CLEANED_LOANS_DDL),
    ("loans_repayments", "cleaned", "repayments", CLEANED_REPAYMENTS_DDL),
    ("loans_defaulters_delinq", "cleaned", "delinquencies", DELINQUENCY_DDL),
    ("loans_defaulters_detail_records_enquire", "cleaned", "record_details", RECORD_DETAILS_DDL),
    ("customers_new", "cleaned_new", "customers", CLEANED_CUSTOMERS_DDL),
    ("loans_defaulters_delinq_new", "cleaned_new", "delinquencies", DELINQUENCY_DDL),
    ("loans_defaulters_detail_rec_enq_new", "cleaned_new", "record_details", RECORD_DETAILS_DDL),
)


@dataclass(frozen=True)
class Zones:
    root: str

    def raw(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def cleaned(self, name: str, fmt: str = "parquet") -> str:
        return f"{self.root}/cleaned/{name}/{fmt}"

    def bad(self, name: str) -> str:
        return f"{self.root}/bad/{name}"

    def cleaned_new(self, name: str) -> str:
        return f"{self.root}/cleaned_new/{name}"

    def processed(self, name: str) -> str:
        return f"{self.root}/processed/{name}"


# ---------------------------------------------------------------- split

def run_together(tasks: dict[str, Callable[[], object]], max_parallel: int = 4) -> dict[str, object]:
    """Run independent Spark jobs concurrently from driver threads and return their results.

    Each task submits its own job; the scheduler interleaves their tasks, so
    jobs that each use a few cores share the cluster instead of waiting in
    line.  A failure in any task is raised.
    """
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def write_raw_zone(
    extract: DataFrame, zones: Zones, num_files: int | None = None, tables: tuple[str, ...] | None = None
) -> dict[str, DataFrame]:
    """Split the extract and write the four raw tables, or only ``tables``, as CSV with a header.

    ``num_files`` fixes the number of part files per table (1 gives one file
    each); by default Spark writes one file per partition, which keeps large
    extracts parallel.
    """
    parts = split_extract(extract)
    run_together({
        name: (lambda df=df, name=name: write_table(df, zones.raw(name), "csv", num_files=num_files))
        for name, df in parts.items()
        if tables is None or name in tables
    })
    return parts


def read_raw(spark: SparkSession, zones: Zones, name: str) -> DataFrame:
    """A raw table read back against its declared schema, bound by position.

    Text may hold line breaks; the part files are small enough for a task each.
    """
    return read_csv_typed(spark, zones.raw(name), RAW_DDL[name], multi_line=True)


# ---------------------------------------------------------------- clean

def _write_cleaned(df: DataFrame, zones: Zones, name: str) -> DataFrame:
    """Write a cleaned table once as Parquet, copy it to CSV, and return the Parquet rows."""
    spark = df.sparkSession
    write_table(df, zones.cleaned(name, "parquet"), "parquet")
    saved = read_table(spark, zones.cleaned(name, "parquet"), "parquet")
    write_table(saved, zones.cleaned(name, "csv"), "csv")
    return saved


def clean_customers_zone(spark: SparkSession, zones: Zones, at=None) -> DataFrame:
    return _write_cleaned(C.clean_customers(read_raw(spark, zones, "customers"), at), zones, "customers")


def clean_loans_zone(spark: SparkSession, zones: Zones, at=None) -> DataFrame:
    return _write_cleaned(C.clean_loans(read_raw(spark, zones, "loans"), at), zones, "loans")


def clean_repayments_zone(spark: SparkSession, zones: Zones, at=None) -> DataFrame:
    return _write_cleaned(C.clean_repayments(read_raw(spark, zones, "repayments"), at), zones, "repayments")


def clean_defaulters_zone(spark: SparkSession, zones: Zones) -> dict[str, DataFrame]:
    """Write delinquencies, record details and flagged members beside each other.

    Each reads the compressed raw table itself: its rows cached would fill memory and go to disk at their full size.
    """
    delinq, flagged, details = C.clean_defaulters(read_raw(spark, zones, "defaulters"))
    return {
        "delinquencies": _write_cleaned(delinq, zones, "delinquencies"),
        "record_details": _write_cleaned(details, zones, "record_details"),
        "flagged_members": _write_cleaned(flagged, zones, "flagged_members"),
    }


def clean_all(spark: SparkSession, zones: Zones, at=None) -> dict[str, DataFrame]:
    """The four cleaning jobs, run concurrently; they read different raw tables."""
    done = run_together({
        "customers": lambda: clean_customers_zone(spark, zones, at),
        "loans": lambda: clean_loans_zone(spark, zones, at),
        "repayments": lambda: clean_repayments_zone(spark, zones, at),
        "defaulters": lambda: clean_defaulters_zone(spark, zones),
    })
    out = {name: done[name] for name in ("customers", "loans", "repayments")}
    out.update(done["defaulters"])
    return out


# ---------------------------------------------------------------- quarantine

QUARANTINED = ("customers", "delinquencies", "record_details")


def quarantine(cleaned: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame, dict[str, DataFrame]]:
    """(duplicate list per table, their distinct union, filtered tables) - lazily."""
    dups = {name: duplicate_keys(cleaned[name], "member_id") for name in QUARANTINED}
    bad = union_keys(dups.values(), "member_id")
    filtered = {name: exclude_keys(cleaned[name], bad, "member_id") for name in QUARANTINED}
    return dups, bad, filtered


def quarantine_zone(
    spark: SparkSession,
    zones: Zones,
    cleaned: dict[str, DataFrame],
    database: str,
    num_files: int | None = None,
) -> DataFrame:
    """Quarantine repeated borrowers: write the lists and filtered tables and register them.

    Each duplicate list and their union are written as CSV (``num_files=1``
    gives one file each; the lists grow with the data, so the default keeps
    them parallel).  The filtered tables, every row of a listed borrower
    removed, go to ``cleaned_new`` as Parquet and are registered as external
    catalog tables.  Returns the union as saved.
    """
    packed = {name: pack_members(cleaned[name]) for name in QUARANTINED}
    dups, _, _ = quarantine(packed)
    run_together({
        name: (lambda df=df, name=name: write_table(unpack_members(df), zones.bad(name), "csv", num_files=num_files))
        for name, df in dups.items()
    })
    # The union of the saved lists: counting the keys of all three tables again would shuffle them twice.
    bad = union_keys([read_csv_typed(spark, zones.bad(name), "member_id string") for name in dups], "member_id")
    write_table(bad, zones.bad("all"), "csv", num_files=num_files)
    saved_bad = read_csv_typed(spark, zones.bad("all"), "member_id string")
    run_together({
        name: (lambda name=name: write_table(
            unpack_members(exclude_keys_in_place(packed[name], pack_members(saved_bad), "member_id")), zones.cleaned_new(name), "parquet"))
        for name in QUARANTINED
    })
    catalog.ensure_database(spark, database)
    for table, zone, folder, ddl in EXTERNAL_TABLES:
        if zone == "cleaned_new":
            catalog.register_external_table(spark, f"{database}.{table}", zones.cleaned_new(folder), ddl)
    return saved_bad


def register_external_tables(spark: SparkSession, zones: Zones, database: str) -> DataFrame:
    """Register the eight cleaned and quarantined folders; return each table's row count through the catalog."""
    catalog.ensure_database(spark, database)
    counts = None
    for table, zone, folder, ddl in EXTERNAL_TABLES:
        path = zones.cleaned(folder, "parquet") if zone == "cleaned" else zones.cleaned_new(folder)
        df = catalog.register_external_table(spark, f"{database}.{table}", path, ddl)
        c = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table).alias("table_name"), "row_count")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def publish_customer_loan_view(spark: SparkSession, database: str, name: str = "customers_loan_view") -> DataFrame:
    sql = WIDE_VIEW_SQL.format(
        customers=f"{database}.customers",
        loans=f"{database}.loans",
        repayments=f"{database}.loans_repayments",
        delinquencies=f"{database}.loans_defaulters_delinq",
        details=f"{database}.loans_defaulters_detail_records_enquire",
    )
    return catalog.publish_view(spark, f"{database}.{name}", sql)


def publish_customer_loan_snapshot(
    spark: SparkSession, cleaned: dict[str, DataFrame], database: str, name: str = "customers_loan_table"
) -> DataFrame:
    catalog.ensure_database(spark, database)
    wide = customer_loan_wide(
        cleaned["customers"], cleaned["loans"], cleaned["repayments"],
        cleaned["delinquencies"], cleaned["record_details"],
    )
    return catalog.publish_snapshot(wide, f"{database}.{name}")


# ---------------------------------------------------------------- the whole chain

def raw_to_scores(
    spark: SparkSession,
    extract: DataFrame,
    zones: Zones,
    database: str,
    card: Scorecard = STEPPED,
    at=None,
) -> DataFrame:
    """Raw extract to cleaned, quarantined tables to scores, writing every zone.

    Scores use ``card`` (the stepped card by default) on the
    quarantined customers, delinquencies and record details, the cleaned loans
    without quarantined borrowers and the cleaned repayments.
    """
    write_raw_zone(extract, zones)
    cleaned = clean_all(spark, zones, at)
    bad = quarantine_zone(spark, zones, cleaned, database)
    tables = ServicedBook(
        customers=pack_members(read_table(spark, zones.cleaned_new("customers"), "parquet")),
        loans=exclude_keys_in_place(pack_members(cleaned["loans"]), pack_members(bad), "member_id"),
        repayments=cleaned["repayments"],
        delinquencies=pack_members(read_table(spark, zones.cleaned_new("delinquencies"), "parquet")),
        details=pack_members(read_table(spark, zones.cleaned_new("record_details"), "parquet")),
    )
    write_table(unpack_members(score_rows(tables, card)), zones.processed("scores"), "parquet")
    return read_table(spark, zones.processed("scores"), "parquet")
