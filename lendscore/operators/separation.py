"""How well scoring rules tell repaid loans from lost ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscore.operators.scoring import POINT_COLUMNS

# The points for the loan status restate the outcome.
RULES = tuple(c for c in POINT_COLUMNS if c != "loan_status_pts")


def rule_separation(points: DataFrame) -> DataFrame:
    """Per rule: repaid and lost loans with points, and the area under the curve.

    ``auc`` is the share of pairs of a repaid and a lost loan in which the
    repaid one has more points, equal points counting half; NULL without such
    pairs.  ``points`` holds one row per loan with its status; loans neither
    repaid nor lost are left out.  Points take few values, so loans are counted
    by value first and only the counts are ordered.
    """
    status = F.lower("loan_status")
    lost = status.contains("charged off") | status.contains("default")
    outcome = points.where(lost | status.contains("fully paid")).select(lost.alias("lost"), *RULES)
    each = outcome.select("lost", F.inline(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).cast("double").alias("pts")) for r in RULES
    ]))).where("pts IS NOT NULL")
    counts = each.groupBy("rule", "pts").agg(
        F.count_if(~F.col("lost")).alias("repaid"), F.count_if("lost").alias("lost")
    )
    fewer = F.sum("lost").over(Window.partitionBy("rule").orderBy("pts").rowsBetween(Window.unboundedPreceding, 0))
    won = F.col("repaid") * (fewer - F.col("lost") / 2)
    sums = counts.withColumn("won", won).groupBy("rule").agg(
        F.sum("repaid").alias("repaid"), F.sum("lost").alias("lost"), F.sum("won").alias("won")
    )
    pairs = F.col("repaid").cast("double") * F.col("lost")
    rules = points.sparkSession.createDataFrame([(r,) for r in RULES], "rule string")
    return rules.join(sums, "rule", "left").select(
        "rule",
        F.coalesce("repaid", F.lit(0)).alias("repaid_loans"),
        F.coalesce("lost", F.lit(0)).alias("lost_loans"),
        F.when(pairs > 0, F.col("won") / pairs).alias("auc"),
    )
