"""Queries over the raw loan extract: keys, splits, cleaning, quarantine and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore.functions.keys import pack_members, unpack_members
from lendscore.operators import approx, clean, profiling, split, trace
from lendscore.operators.joins import customer_loan_wide as wide_join
from lendscore.operators.keys import key_counts
from lendscore.plans import refresh
from lendscore.plans import zones as Z
from lendscore.queries.common import database_name, run_root, table
from lendscore.schemas import MEMBER_KEY_COLUMNS
from lendscore.sources.files import read_csv_inferred, write_table
from lendscore.sources.tables import read_as_stored

CATEGORICAL = ("emp_length", "home_ownership", "addr_state", "term", "loan_status", "purpose")


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "loan_extract")


def zones(spark: SparkSession, data_dir: str) -> Z.Zones:
    return Z.Zones(run_root(spark, data_dir, "zones"))


def split_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return split.split_extract(extract(spark, data_dir))


def cleaned_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four cleaning jobs applied to the split extract, without writing."""
    raw = split_tables(spark, data_dir)
    delinq, flagged, details = clean.clean_defaulters(raw["defaulters"])
    return {
        "customers": clean.clean_customers(raw["customers"]),
        "loans": clean.clean_loans(raw["loans"]),
        "repayments": clean.clean_repayments(raw["repayments"]),
        "delinquencies": delinq,
        "record_details": details,
        "flagged_members": flagged,
    }


# ---------------------------------------------------------------- keys and splits

def member_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return split.member_keys(extract(spark, data_dir))


def split_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the extract, write the four raw tables and return the borrower table."""
    parts = Z.write_raw_zone(extract(spark, data_dir), zones(spark, data_dir))
    return parts["customers"]


def split_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_tables(spark, data_dir)["loans"]


def split_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_tables(spark, data_dir)["repayments"]


def split_defaulters(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_tables(spark, data_dir)["defaulters"]


def key_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = split.member_keys(extract(spark, data_dir))
    return key_counts(keys, "member_id").where(F.col("row_count") > 1)


def member_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = split.with_member_key(extract(spark, data_dir))
    return profiling.key_collisions(keyed, "member_id", MEMBER_KEY_COLUMNS)


def member_prefix_lookup(spark: SparkSession, data_dir: str, prefix: str = "e3b0c44298fc1c149") -> DataFrame:
    return profiling.lookup_prefix(split_tables(spark, data_dir)["customers"], "member_id", prefix)


def approx_member_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = split.member_keys(extract(spark, data_dir))
    return approx.approx_distinct(keys, {"approx_members": "member_id", "approx_loans": "id"})


def approx_top_emp_titles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return approx.top_values(extract(spark, data_dir), "emp_title", k)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_values(extract(spark, data_dir), CATEGORICAL)


def value_frequency(spark: SparkSession, data_dir: str, top: int | None = None) -> DataFrame:
    return profiling.value_frequency(extract(spark, data_dir), CATEGORICAL, top)


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = split_tables(spark, data_dir)
    return profiling.rule_violation_counts(raw["customers"], raw["repayments"])


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    keyed = split.member_keys(extract(spark, data_dir))
    loans = table(spark, data_dir, "loan_book")
    updates = table(spark, data_dir, "status_updates")
    return profiling.key_cardinality([
        ("loan_extract", keyed, ["id", "member_id"]),
        ("borrowers", table(spark, data_dir, "borrowers"), ["member_id"]),
        ("loan_book", loans, ["loan_id", "member_id"]),
        ("repayment_totals", table(spark, data_dir, "repayment_totals"), ["loan_id"]),
        ("status_updates", updates, ["update_id", "loan_id"]),
    ])


# ---------------------------------------------------------------- cleaning

def record_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.record_details(split_tables(spark, data_dir)["defaulters"])


def flagged_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.flagged_members(split_tables(spark, data_dir)["defaulters"])


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.cleaning_audit(split_tables(spark, data_dir))


def _raw_zone(spark: SparkSession, data_dir: str, *tables: str) -> Z.Zones:
    """The raw zone with the named tables freshly written, or all four."""
    z = zones(spark, data_dir)
    Z.write_raw_zone(extract(spark, data_dir), z, tables=tables or None)
    return z


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, write the raw borrower table, clean it and write it as CSV and Parquet."""
    return Z.clean_customers_zone(spark, _raw_zone(spark, data_dir, "customers"))


def clean_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.clean_loans_zone(spark, _raw_zone(spark, data_dir, "loans"))


def clean_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.clean_repayments_zone(spark, _raw_zone(spark, data_dir, "repayments"))


def clean_defaulters(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.clean_defaulters_zone(spark, _raw_zone(spark, data_dir, "defaulters"))["delinquencies"]


# ---------------------------------------------------------------- quarantine and publishing

def _cleaned_zone(spark: SparkSession, data_dir: str) -> tuple[Z.Zones, dict[str, DataFrame]]:
    z = _raw_zone(spark, data_dir)
    return z, Z.clean_all(spark, z)


def quarantine_members(spark: SparkSession, data_dir: str) -> DataFrame:
    z, cleaned = _cleaned_zone(spark, data_dir)
    return Z.quarantine_zone(spark, z, cleaned, database_name(data_dir))


def post_quarantine_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower keys still repeated in the quarantined tables; a correct run returns no rows."""
    z, cleaned = _cleaned_zone(spark, data_dir)
    Z.quarantine_zone(spark, z, cleaned, database_name(data_dir))
    names = {
        "customers": "customers_new",
        "delinquencies": "loans_defaulters_delinq_new",
        "record_details": "loans_defaulters_detail_rec_enq_new",
    }
    out = None
    for folder, table_name in names.items():
        saved = spark.read.parquet(z.cleaned_new(folder))
        rep = unpack_members(key_counts(pack_members(saved), "member_id").where(F.col("row_count") > 1)).select(
            F.lit(table_name).alias("table_name"), "member_id", "row_count"
        )
        out = rep if out is None else out.unionByName(rep)
    return out


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per quarantined table: its repeated borrowers, rows before and rows after removing the union."""
    cleaned = cleaned_tables(spark, data_dir)
    dups, bad, filtered = Z.quarantine(cleaned)
    out = None
    for name in Z.QUARANTINED:
        before = cleaned[name].agg(F.count(F.lit(1)).alias("v")).select(F.lit(name).alias("t"), F.lit("rows_before").alias("m"), "v")
        after = filtered[name].agg(F.count(F.lit(1)).alias("v")).select(F.lit(name).alias("t"), F.lit("rows_after").alias("m"), "v")
        dup = dups[name].agg(F.count(F.lit(1)).alias("v")).select(F.lit(name).alias("t"), F.lit("duplicate_members").alias("m"), "v")
        part = before.unionByName(after).unionByName(dup)
        out = part if out is None else out.unionByName(part)
    total = bad.agg(F.count(F.lit(1)).alias("v")).select(F.lit("all").alias("t"), F.lit("duplicate_members").alias("m"), "v")
    out = out.unionByName(total)

    def pick(m: str):
        return F.max(F.when(F.col("m") == m, F.col("v"))).alias(m)

    return out.groupBy(F.col("t").alias("table_name")).agg(
        pick("duplicate_members"), pick("rows_before"), pick("rows_after")
    )


def register_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    z, cleaned = _cleaned_zone(spark, data_dir)
    db = database_name(data_dir)
    Z.quarantine_zone(spark, z, cleaned, db)
    return Z.register_external_tables(spark, z, db)


def refresh_customer_loan_snapshot(spark: SparkSession, delivery: DataFrame, database: str) -> DataFrame:
    """Bring the stored snapshot up to date with a new extract; one row per borrower whose rows changed."""
    return refresh.refresh_snapshot(spark, refresh.wide_from_extract(delivery), f"{database}.customers_loan_table")


def customer_loan_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    c = cleaned_tables(spark, data_dir)
    return wide_join(c["customers"], c["loans"], c["repayments"], c["delinquencies"], c["record_details"])


def publish_customer_loan_view(spark: SparkSession, data_dir: str) -> DataFrame:
    z, cleaned = _cleaned_zone(spark, data_dir)
    db = database_name(data_dir)
    Z.quarantine_zone(spark, z, cleaned, db)
    Z.register_external_tables(spark, z, db)
    return Z.publish_customer_loan_view(spark, db)


def publish_customer_loan_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    _, cleaned = _cleaned_zone(spark, data_dir)
    return Z.publish_customer_loan_snapshot(spark, cleaned, database_name(data_dir))


def raw_to_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return Z.raw_to_scores(spark, extract(spark, data_dir), zones(spark, data_dir), database_name(data_dir))


def trace_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each loan of the extract, the stage where it drops out of scoring, or its number of score rows."""
    return trace.trace_loans(split_tables(spark, data_dir)["loans"], cleaned_tables(spark, data_dir))


# ---------------------------------------------------------------- file scans

def scan_csv_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extract written as CSV with a header, read back with inferred column types."""
    path = run_root(spark, data_dir, "extract_csv")
    write_table(extract(spark, data_dir), path, "csv")
    return read_csv_inferred(spark, path, multi_line=True)


def scan_csv_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw loan table read back against its declared schema, renamed by position."""
    z = _raw_zone(spark, data_dir, "loans")
    return Z.read_raw(spark, z, "loans")


def sql_over_views(spark: SparkSession, data_dir: str, sql: str | None = None) -> DataFrame:
    """Run analyst SQL over stage outputs registered as temporary views under stable names.

    Views: loan_extract, borrowers, loan_book, member_keys, split_customers and
    split_loans; clean_ and the cleaned tables' names; quarantined_members;
    scores.  All are lazy, so only those that the SQL names are computed.  The
    default query counts each loan once, by the grade of its borrower, and
    loans of repeated or unknown borrowers without one.
    """
    from lendscore.operators.keys import duplicate_keys, union_keys
    from lendscore.queries.serviced import portfolio_scores

    ext = extract(spark, data_dir)
    raw = split.split_extract(ext)
    frames = {
        "loan_extract": ext,
        "borrowers": table(spark, data_dir, "borrowers"),
        "loan_book": table(spark, data_dir, "loan_book"),
        "member_keys": split.member_keys(ext),
        "split_customers": raw["customers"],
        "split_loans": raw["loans"],
        "scores": portfolio_scores(spark, data_dir),
    }
    cleaned = cleaned_tables(spark, data_dir)
    frames |= {f"clean_{name}": df for name, df in cleaned.items()}
    repeated = [duplicate_keys(cleaned[name], "member_id") for name in ("customers", "delinquencies", "record_details")]
    frames["quarantined_members"] = union_keys(repeated, "member_id")
    sql = sql or (
        "SELECT b.grade, count(*) AS loans, count(DISTINCT l.member_id) AS borrowers, "
        "avg(l.funded_amount) AS avg_funded FROM loan_book l LEFT JOIN (SELECT member_id, min(grade) AS grade "
        "FROM borrowers GROUP BY member_id HAVING count(*) = 1) b ON l.member_id = b.member_id GROUP BY b.grade"
    )
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


# ---------------------------------------------------------------- whole data set

def _dataset(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    from lendscore.schemas import DATASET_TABLES

    return {name: read_as_stored(spark, data_dir, name) for name in DATASET_TABLES}


def table_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_summary(_dataset(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_counts(_dataset(spark, data_dir))
