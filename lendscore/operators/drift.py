"""How far the distribution of scores has shifted between two runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BANDS = 10


def score_drift(before: DataFrame, after: DataFrame, score: str = "loan_score") -> DataFrame:
    """Per tenth of the earlier run's scores: its upper end, both runs' loans in it and its part of the stability index.

    The tenths are exact.  Scores are made of rule points and so take few
    values: only their counts are put in order.  Equal scores share a band.
    """
    none, one = F.lit(0).cast("bigint"), F.lit(1).cast("bigint")
    both = before.select(score, one.alias("b"), none.alias("a")).unionByName(after.select(score, none.alias("b"), one.alias("a")))
    counts = both.where(F.col(score).isNotNull()).groupBy(score).agg(F.sum("b").alias("b"), F.sum("a").alias("a"))
    up_to = F.sum("b").over(Window.partitionBy().orderBy(score).rowsBetween(Window.unboundedPreceding, 0))
    every = Window.partitionBy()
    ranked = counts.select(score, "b", "a", up_to.alias("up_to"), F.sum("b").over(every).alias("n"), F.sum("a").over(every).alias("m"))
    band = F.expr(f"least({BANDS}, 1 + (up_to - b) * {BANDS} div n)")
    banded = ranked.where("n > 0").withColumn("band", band)
    parts = []
    for k in range(1, BANDS + 1):
        end = F.min(F.when(F.col("up_to") * BANDS >= F.col("n") * k, F.col(score))) if k < BANDS else F.lit(None)
        inside = [F.coalesce(F.sum(F.when(F.col("band") == k, F.col(c))), none).alias(name) for c, name in (("b", "loans_before"), ("a", "loans_after"))]
        parts.append(F.struct(F.lit(k).alias("band"), end.cast("decimal(18,4)").alias("up_to"), *inside))
    found = banded.agg(F.array(*parts).alias("parts"), F.max("n").alias("n"), F.max("m").alias("m")).where("n > 0")
    rows = found.select("n", "m", F.inline("parts"))
    b, a = (F.col("loans_before") + 0.5) / (F.col("n") + BANDS / 2), (F.col("loans_after") + 0.5) / (F.col("m") + BANDS / 2)
    return rows.select("band", "up_to", "loans_before", "loans_after", ((a - b) * F.ln(a / b)).alias("drift"))
