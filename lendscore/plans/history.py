"""The portfolio as it stood on any past day.

A history table keeps what the status feed reported about each loan, with the
days from and until which it held.  Any list of days is answered from it: each
entry is paired with the days it covers, so no day scans the feed again.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscore.functions.scorecard import FLAT
from lendscore.operators.scoring import loan_grain_inputs, loan_grain_points, with_parts
from lendscore.plans.upsert import base_repayments, known_messages
from lendscore.sources.tables import ServicedBook

HISTORY_DDL = (
    "loan_id string, valid_from date, valid_until date, loan_status string, total_payment_received double, last_payment_amount double"
)


def status_history(updates: DataFrame, loans: DataFrame) -> DataFrame:
    """Per loan and day with messages: the values reported by the end of it, and the days they held (until is excluded, NULL while they last)."""
    messages = known_messages(updates, loans).withColumn("valid_from", F.to_date("reported_at"))
    by_time = Window.partitionBy("loan_id").orderBy("reported_at", "update_id")
    paid = F.last("payment_amount", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    rows = messages.select("*", F.lead("valid_from").over(by_time).alias("valid_until"), paid.alias("last_payment_amount"))
    held = F.col("valid_until").isNull() | (F.col("valid_until") > F.col("valid_from"))
    return rows.where(held).select(*[c.split()[0] for c in HISTORY_DDL.split(", ")])


def portfolio_on(book: ServicedBook, history: DataFrame, days: Iterable[date], card=FLAT) -> DataFrame:
    """Per day and grade: the loans with that grade and their mean score (NULL grades are ``unscored``).

    Loans keep the values of the book until the history has others for them.
    """
    days = F.array(*[F.lit(d) for d in sorted(set(days))])
    base = base_repayments(book.repayments).select("loan_id", "total_payment_received", "last_payment_amount", F.lit(True).alias("in_book"))
    # Every loan that is in the repayment table or has messages can be scored on some day.
    rows = base.join(history.select("loan_id").distinct(), "loan_id", "full")
    every = ServicedBook(**(book.as_dict() | {"repayments": rows.drop("in_book").withColumn("ingest_date", F.lit(0))}))
    inputs = loan_grain_inputs(every).withColumn("day", F.explode(days))
    covers = (F.col("valid_from"), F.coalesce("valid_until", F.lit(date(9999, 12, 31))))
    told = history.select(
        "loan_id", F.explode(F.filter(days, lambda d: (d >= covers[0]) & (d < covers[1]))).alias("day"), F.lit(True).alias("told"),
        *[F.col(c).alias(f"told_{c}") for c in ("loan_status", "total_payment_received", "last_payment_amount")],
    )
    known = inputs.join(told, ["loan_id", "day"], "left").join(base.select("loan_id", "in_book"), "loan_id", "left").where("told or in_book")
    known = known.withColumns({
        c: F.coalesce(f"told_{c}", c) for c in ("loan_status", "total_payment_received", "last_payment_amount")
    })
    points = loan_grain_points(known, card)
    return with_parts(points, card).groupBy("day", F.coalesce("loan_final_grade", F.lit("unscored")).alias("grade")).agg(
        F.count(F.lit(1)).alias("loans"), F.avg("loan_score").cast("double").alias("avg_score")
    )
