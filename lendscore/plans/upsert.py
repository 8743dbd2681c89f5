"""Merging status messages into the serviced repayment table.

The per-loan message summary is a mergeable aggregate (latest values by
(reported_at, update_id), latest non-NULL payment), so it can be folded
batch by batch in a stream or computed once over the whole feed, with the
same result.  Stored tables are replaced by writing a new version folder and
pointing the catalog table at it; readers never see a half-written table.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore.operators.keys import first_delivery, latest_distinct_row, one_distinct_row
from lendscore.sources import catalog
from lendscore.sources.tables import ServicedBook

REPAYMENT_COLUMNS = (
    "loan_id", "total_principal_received", "total_intrest_received", "total_late_fee_received",
    "total_payment_received", "last_payment_amount", "last_payment_date", "next_payment_date",
)

UPSERTED_DDL = (
    "loan_id string, total_principal_received double, total_intrest_received double, "
    "total_late_fee_received double, total_payment_received double, last_payment_amount double, "
    "last_payment_date string, next_payment_date string, updated_at timestamp_ntz, "
    "payment_key struct<reported_at: timestamp_ntz, update_id: bigint>"
)

SUMMARY_COLUMNS = ("loan_id", "latest", "latest_payment")


def distinct_messages(updates: DataFrame) -> DataFrame:
    """Each update_id once: its first delivery (earliest received_at) counts, repeats change nothing."""
    return first_delivery(updates, "update_id", "received_at")


def known_messages(updates: DataFrame, loans: DataFrame) -> DataFrame:
    """Messages about loans of the loan book, each update_id once."""
    return distinct_messages(updates).join(loans.select("loan_id"), "loan_id", "left_semi")


def _order() -> F.Column:
    return F.struct(F.col("reported_at"), F.col("update_id"))


def message_summary(messages: DataFrame) -> DataFrame:
    """Per loan: the latest message's values and the latest non-NULL payment, each with its ordering key."""
    latest = F.struct(
        _order().alias("key"),
        F.col("loan_status"),
        F.col("total_payment_received"),
        F.col("next_payment_date"),
    )
    pay = F.when(F.col("payment_amount").isNotNull(), F.struct(_order().alias("key"), F.col("payment_amount")))
    return messages.groupBy("loan_id").agg(
        F.max_by(latest, _order()).alias("latest"),
        F.max(pay).alias("latest_payment"),
    )


def merge_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Fold two summaries: for each loan keep the later value of each part."""
    both = old.select(*SUMMARY_COLUMNS).unionByName(new.select(*SUMMARY_COLUMNS))
    return both.groupBy("loan_id").agg(
        F.max_by("latest", F.col("latest.key")).alias("latest"),
        F.max("latest_payment").alias("latest_payment"),
    )


def base_repayments(repayments: DataFrame) -> DataFrame:
    """Per loan, the repayment row with the latest ingest_date (ties between differing rows leave it out)."""
    return latest_distinct_row(repayments.select(*REPAYMENT_COLUMNS, "ingest_date"), "loan_id", "ingest_date").select(
        *REPAYMENT_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("struct<reported_at: timestamp_ntz, update_id: bigint>").alias("payment_key"),
    )


def apply_summary(base: DataFrame, summary: DataFrame) -> DataFrame:
    """Update matched loans and insert new ones; loans without messages keep their values.

    ``payment_key`` remembers the message that reported the last payment, so
    merging messages in several calls, in any order, comes to the same.
    """
    s = summary.select(
        "loan_id",
        F.col("latest.total_payment_received").alias("__total"),
        F.col("latest.next_payment_date").alias("__next"),
        F.col("latest_payment.payment_amount").alias("__pay"),
        F.col("latest_payment.key").alias("__pay_key"),
        F.col("latest.key.reported_at").alias("__at"),
    )
    j = base.join(s, "loan_id", "full_outer")
    # Messages older than those merged before change nothing.
    newer = F.col("updated_at").isNull() | (F.col("__at") >= F.col("updated_at"))

    def latest(new: str, old: str) -> Column:
        return F.coalesce(F.when(newer, F.col(new)), F.col(old)).alias(old)

    paid_later = F.col("__pay_key").isNotNull() & (F.col("payment_key").isNull() | (F.col("__pay_key") >= F.col("payment_key")))
    return j.select(
        "loan_id", "total_principal_received", "total_intrest_received", "total_late_fee_received",
        latest("__total", "total_payment_received"),
        F.when(paid_later, F.col("__pay")).otherwise(F.col("last_payment_amount")).alias("last_payment_amount"),
        "last_payment_date",
        latest("__next", "next_payment_date"),
        latest("__at", "updated_at"),
        F.when(paid_later, F.col("__pay_key")).otherwise(F.col("payment_key")).alias("payment_key"),
    )


def apply_status(loans: DataFrame, summary: DataFrame) -> DataFrame:
    """Loans with their status replaced by the latest message's status when that is non-NULL."""
    s = summary.select("loan_id", F.col("latest.loan_status").alias("__status"))
    return loans.join(s, "loan_id", "left").withColumn(
        "loan_status", F.coalesce(F.col("__status"), F.col("loan_status"))
    ).select(*loans.columns)


def book_after_messages(book: ServicedBook, updates: DataFrame) -> ServicedBook:
    """The serviced book with the latest messages merged into its repayments and loan statuses, computed only.

    Loans with differing rows are left out before their status is replaced.
    """
    summary = message_summary(known_messages(updates, book.loans))
    repayments = apply_summary(base_repayments(book.repayments), summary)
    return replace(
        book,
        loans=apply_status(one_distinct_row(book.loans, "loan_id"), summary),
        repayments=repayments.drop("payment_key").withColumnRenamed("updated_at", "ingest_date"),
    )


def replace_table(df: DataFrame, name: str, root: str, ddl: str) -> DataFrame:
    """Write ``df`` as a new version under ``root`` and point table ``name`` at it."""
    path = f"{root.rstrip('/')}/v_{uuid.uuid4().hex}"
    df.write.mode("overwrite").parquet(path)
    return catalog.register_external_table(df.sparkSession, name, path, ddl)


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def upsert_repayments(
    spark: SparkSession,
    table_name: str,
    root: str,
    repayments: DataFrame,
    updates: DataFrame,
    loans: DataFrame,
    buckets: int = 64,
) -> DataFrame:
    """Merge the latest messages into the stored repayment table ``table_name``.

    The table is bucketed by loan_id.  On first use it is seeded from
    ``repayments`` (latest row per loan); afterwards an upsert reads and
    rewrites only the buckets of loans that have messages.  The merge is
    idempotent: running it again with the same messages yields the same rows.
    """
    from lendscore.sources.bucketed import BUCKET, bucket_of, create_seeded_table, read_bucketed, replace_keys

    if not table_exists(spark, table_name):
        seed = base_repayments(repayments)
        create_seeded_table(spark, table_name, root, UPSERTED_DDL, "loan_id", seed.select("loan_id"), seed, buckets)
    summary = message_summary(known_messages(updates, loans))
    touched = summary.select("loan_id")
    keyed = touched.withColumn(BUCKET, bucket_of("loan_id", buckets))
    base = catalog.read_current(spark, table_name).join(keyed, [BUCKET, "loan_id"], "left_semi").drop(BUCKET)
    merged = apply_summary(base, summary)
    replace_keys(spark, table_name, root, "loan_id", touched, merged, buckets)
    return read_bucketed(spark, table_name).drop("payment_key")
