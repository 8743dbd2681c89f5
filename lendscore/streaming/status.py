"""Streaming jobs over the loan status feed."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore.operators.keys import first_delivery
from lendscore.operators.scoring import score_rows
from lendscore.plans import upsert as U
from lendscore.sources import catalog
from lendscore.sources.bucketed import BUCKET, bucket_of, create_bucketed_table, create_seeded_table, replace_keys
from lendscore.sources.files import PARQUET_WRITE_OPTIONS
from lendscore.sources.tables import ServicedBook
from lendscore.session import shared_root

LATEST_STATUS_DDL = (
    "loan_id string, loan_status string, reported_at timestamp_ntz, update_id bigint, messages bigint"
)


MESSAGE_COLUMNS = (
    "update_id", "loan_id", "reported_at", "received_at", "loan_status", "payment_amount",
    "total_payment_received", "next_payment_date",
)

MESSAGE_DDL = (
    "update_id bigint, loan_id string, reported_at timestamp_ntz, received_at timestamp_ntz, "
    "loan_status string, payment_amount double, total_payment_received double, next_payment_date string"
)

# Hash buckets of the stored tables; an update rewrites only the buckets it touches.
DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class Fold:
    """What a micro-batch changed in the message store.

    ``new`` holds messages whose update_id had never been stored; ``redo``
    the loan_ids whose stored message was replaced by an earlier delivery of
    the same update_id (rare: it needs deliveries arriving out of order), for
    which per-loan results are recomputed from the store.
    """

    new: DataFrame
    redo: DataFrame


def fold_messages(
    batch: DataFrame, store_name: str, store_root: str, buckets: int = DEFAULT_BUCKETS, changes: str | None = None
) -> Fold:
    """Fold a micro-batch into the message store (one row per update_id, its first delivery).

    Only the store buckets of the batch's update_ids are read and rewritten.
    The comparison of old and new rows is written before the store changes, so
    a lost executor recomputes it from the same inputs.  With ``changes``, a
    folder of the batch's own, a batch replayed after a stop takes up that
    comparison again, and all loans in it, those that messages left included,
    are listed for redo: the tables that follow the store catch up with it.
    """
    spark = batch.sparkSession
    create_bucketed_table(spark, store_name, store_root, MESSAGE_DDL)
    first = first_delivery(batch.select(*MESSAGE_COLUMNS), "update_id", "received_at")
    ids = first.select("update_id").withColumn(BUCKET, bucket_of("update_id", buckets))
    stored = catalog.read_current(spark, store_name).join(ids, [BUCKET, "update_id"], "left_semi").drop(BUCKET)
    merged = first_delivery(stored.unionByName(first), "update_id", "received_at")
    was = stored.select("update_id", F.struct(*MESSAGE_COLUMNS).alias("__old"))
    compared = (
        merged.select("update_id", F.struct(*MESSAGE_COLUMNS).alias("__new"))
        .join(was, "update_id", "left")
        .join(first.select("update_id", F.struct(*MESSAGE_COLUMNS).alias("__sent")), "update_id")
        .where(~F.col("__new").eqNullSafe(F.col("__old")) | F.col("__sent").eqNullSafe(F.col("__old")))
    )
    replayed = changes is not None and _is_written(spark, changes)
    delta = spark.read.schema(compared.schema).parquet(changes) if replayed else _materialize(compared, store_root, changes)
    changed = delta.where(~F.col("__new").eqNullSafe(F.col("__old"))).select("__new.*")
    replace_keys(spark, store_name, store_root, "update_id", changed.select("update_id"), changed, buckets)
    is_new = F.lit(False) if replayed else F.col("__old").isNull()
    new, again = delta.where(is_new).select("__new.*"), delta.where(~is_new)
    redo = again.select(F.explode(F.array("__new.loan_id", "__old.loan_id")).alias("loan_id")).where("loan_id is not null")
    return Fold(new=new, redo=redo.distinct())


def _is_written(spark: SparkSession, path: str) -> bool:
    """Whether :func:`_materialize` has finished writing to ``path``."""
    try:
        return not spark.read.schema("written boolean").parquet(f"{path}_written").isEmpty()
    except AnalysisException:
        return False


def _materialize(df: DataFrame, root: str, path: str | None = None) -> DataFrame:
    """Write ``df`` once to ``path``, or a fresh folder under ``root``, and read it back, cutting its lineage.

    Later steps then see the same rows even after the tables it was computed
    from change, and even if an executor holding cached blocks is lost.
    """
    if path is None:
        path = f"{root.rstrip('/')}/scratch/{uuid.uuid4().hex}"
    df.write.mode("overwrite").options(**PARQUET_WRITE_OPTIONS).parquet(path)
    df.sparkSession.range(1).selectExpr("true as written").write.mode("overwrite").parquet(f"{path}_written")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _changes(checkpoint: str, batch_id: int) -> str:
    """Where a stream keeps what a micro-batch changes: with its progress, so both are lost or kept together."""
    return f"{checkpoint.rstrip('/')}/changes/{batch_id}"


def latest_status(messages: DataFrame) -> DataFrame:
    """Per loan: the latest message's status, reported_at and update_id, and the distinct messages."""
    order = F.struct(F.col("reported_at"), F.col("update_id"))
    latest = F.struct(order.alias("key"), F.col("loan_status"))
    return messages.groupBy("loan_id").agg(
        F.max_by(latest, order).alias("latest"), F.count(F.lit(1)).alias("messages")
    ).select(
        "loan_id",
        F.col("latest.loan_status").alias("loan_status"),
        F.col("latest.key.reported_at").alias("reported_at"),
        F.col("latest.key.update_id").alias("update_id"),
        "messages",
    )


def _stored_rows(spark, name: str, keys: DataFrame, key: str, buckets: int) -> DataFrame:
    """Stored rows of the given keys, reading only their buckets."""
    k = keys.select(key).distinct().withColumn(BUCKET, bucket_of(key, buckets))
    return catalog.read_current(spark, name).join(k, [BUCKET, key], "left_semi").drop(BUCKET)


def update_latest_status(
    fold: Fold, names: dict[str, str], roots: dict[str, str], buckets: int = DEFAULT_BUCKETS
) -> None:
    """Fold new messages into the per-loan status table; recompute loans listed for redo."""
    spark = fold.new.sparkSession
    create_bucketed_table(spark, names["status"], roots["status"], LATEST_STATUS_DDL)
    delta = latest_status(fold.new).join(fold.redo, "loan_id", "left_anti")
    old = _stored_rows(spark, names["status"], delta, "loan_id", buckets)
    both = old.unionByName(delta)
    order = F.struct(F.col("reported_at"), F.col("update_id"))
    rows = both.groupBy("loan_id").agg(
        F.max_by(F.struct("loan_status", "reported_at", "update_id"), order).alias("l"),
        F.sum("messages").alias("messages"),
    ).select("loan_id", "l.loan_status", "l.reported_at", "l.update_id", "messages")
    keys = delta.select("loan_id")
    if not fold.redo.isEmpty():
        store = catalog.read_current(spark, names["messages"]).drop(BUCKET)
        rows = rows.unionByName(latest_status(store.join(fold.redo, "loan_id", "left_semi")))
        keys = keys.unionByName(fold.redo)
    replace_keys(spark, names["status"], roots["status"], "loan_id", keys, rows, buckets)


def run_latest_status(
    stream: DataFrame,
    names: dict[str, str],
    roots: dict[str, str],
    checkpoint: str,
    available_now: bool = True,
    buckets: int = DEFAULT_BUCKETS,
):
    """Maintain table ``names['status']`` (one row per loan) from a status stream.

    Each micro-batch is folded into the message store (``names['messages']``)
    and the per-loan rows it changes are merged into the status table; both
    tables are rewritten only in the buckets a batch touches.  The checkpoint
    records which input files were processed, and every step is idempotent,
    so a restart neither loses nor double-counts messages.  Returns the
    started query.
    """
    shared_root(stream.sparkSession)

    def sink(batch: DataFrame, batch_id: int) -> None:
        fold = fold_messages(batch, names["messages"], roots["messages"], buckets, _changes(checkpoint, batch_id))
        update_latest_status(fold, names, roots, buckets)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def daily_status_counts(stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Messages per reporting day and status, each day closed once the watermark passes it.

    Days are calendar days of the reported wall-clock time whatever the
    session time zone.  Repeated deliveries inside the lateness allowance
    count once; messages arriving after their day has closed are left out.
    """
    tz = F.current_timezone()
    timed = stream.withColumn("event_time", F.from_utc_timestamp(F.col("reported_at").cast("timestamp"), tz))
    return (
        timed.withWatermark("event_time", lateness)
        .dropDuplicatesWithinWatermark(["update_id"])
        .groupBy(F.window("event_time", "1 day").alias("day"), F.col("loan_status"))
        .agg(F.count(F.lit(1)).alias("messages"))
        .select(
            F.to_date(F.to_utc_timestamp(F.col("day.start"), tz)).alias("report_day"),
            "loan_status",
            "messages",
        )
    )


def run_daily_status_counts(stream: DataFrame, output: str, checkpoint: str, lateness: str = "3 days"):
    """Append closed day windows to a Parquet folder (the file sink is exactly-once)."""
    return (
        daily_status_counts(stream, lateness)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- score refresh

SUMMARY_DDL = (
    "loan_id string, "
    "latest struct<key: struct<reported_at: timestamp_ntz, update_id: bigint>, loan_status: string, "
    "total_payment_received: double, next_payment_date: string>, "
    "latest_payment struct<key: struct<reported_at: timestamp_ntz, update_id: bigint>, payment_amount: double>"
)

SCORES_DDL = (
    "member_id string, payment_history_pts decimal(18,4), defaulters_history_pts decimal(18,4), "
    "financial_health_pts decimal(18,4), loan_score decimal(18,4), loan_final_grade string"
)


def current_book(book: ServicedBook, summary: DataFrame) -> ServicedBook:
    """The book with repayments upserted from the message summary and loan statuses updated."""
    repayments = U.apply_summary(U.base_repayments(book.repayments), summary).drop("payment_key").withColumn(
        "ingest_date", F.lit(None).cast("timestamp_ntz")
    )
    return ServicedBook(
        customers=book.customers,
        loans=U.apply_status(book.loans, summary),
        repayments=repayments,
        delinquencies=book.delinquencies,
        details=book.details,
    )


def _restrict(book: ServicedBook, members: DataFrame) -> ServicedBook:
    keys = members.select("member_id").distinct()
    loans = book.loans.join(keys, "member_id", "left_semi")
    return ServicedBook(
        customers=book.customers.join(keys, "member_id", "left_semi"),
        loans=loans,
        repayments=book.repayments.join(loans.select("loan_id"), "loan_id", "left_semi"),
        delinquencies=book.delinquencies.join(keys, "member_id", "left_semi"),
        details=book.details.join(keys, "member_id", "left_semi"),
    )


def refresh_scores_batch(
    batch: DataFrame,
    book: ServicedBook,
    names: dict[str, str],
    roots: dict[str, str],
    buckets: int = DEFAULT_BUCKETS,
    changes: str | None = None,
) -> None:
    """Fold one batch of messages in and rescore only the borrowers it touches.

    New messages merge into the per-loan summaries of their loans; loans
    listed for redo are summarised again from the store.  A borrower's
    scores depend on that borrower's rows only, so replacing the affected
    borrowers' rows keeps the stored scores equal to a full rescore.  Every
    stored table is rewritten only in the buckets the batch touches.
    """
    spark = batch.sparkSession
    fold = fold_messages(batch, names["messages"], roots["messages"], buckets, changes)
    known = book.loans.select("loan_id")
    create_bucketed_table(spark, names["summary"], roots["summary"], SUMMARY_DDL)
    delta = U.message_summary(fold.new.join(known, "loan_id", "left_semi")).join(fold.redo, "loan_id", "left_anti")
    old = _stored_rows(spark, names["summary"], delta, "loan_id", buckets)
    summaries = U.merge_summaries(old, delta)
    keys = delta.select("loan_id")
    if not fold.redo.isEmpty():
        store = catalog.read_current(spark, names["messages"]).drop(BUCKET)
        redo_rows = store.join(fold.redo, "loan_id", "left_semi").join(known, "loan_id", "left_semi")
        summaries = summaries.unionByName(U.message_summary(redo_rows))
        keys = keys.unionByName(fold.redo)
    touched = _materialize(keys.distinct(), roots["summary"])
    replace_keys(spark, names["summary"], roots["summary"], "loan_id", touched, summaries, buckets)

    affected = book.loans.join(touched, "loan_id", "left_semi").select("member_id").distinct()
    part = _restrict(book, affected)
    summary = _stored_rows(spark, names["summary"], part.loans, "loan_id", buckets)
    rescored = score_rows(current_book(part, summary))
    replace_keys(spark, names["scores"], roots["scores"], "member_id", affected, rescored, buckets)


def run_score_refresh(
    stream: DataFrame,
    book: ServicedBook,
    names: dict[str, str],
    roots: dict[str, str],
    checkpoint: str,
    buckets: int = DEFAULT_BUCKETS,
):
    """Keep stored portfolio scores current as status messages arrive.

    The scores table is seeded the first time with a full scoring of the book
    whose repayments are already reduced to the stored repayment table (one
    latest row per loan); afterwards each micro-batch rescoring touches only
    the borrowers whose loans received messages.
    """
    spark = book.customers.sparkSession
    shared_root(spark)
    if not U.table_exists(spark, names["scores"]):
        no_messages = spark.createDataFrame([], SUMMARY_DDL)
        seed = score_rows(current_book(book, no_messages))
        members = book.customers.select("member_id")
        create_seeded_table(spark, names["scores"], roots["scores"], SCORES_DDL, "member_id", members, seed, buckets)

    def sink(batch: DataFrame, batch_id: int) -> None:
        refresh_scores_batch(batch, book, names, roots, buckets, _changes(checkpoint, batch_id))

    return (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
