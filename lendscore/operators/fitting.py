"""Learning the scorecard's point bands from closed loans.

Each rule's values are counted in a few hundred fine steps, which Spark merges
from all tasks; the best bands over the steps are then found by dynamic
programming, as exact as the steps are fine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscore.operators.outcomes import labelled_loans

STEPS, MOST_BANDS, LEAST_SHARE, TOP_POINTS = 200, 6, 0.05, 800


def rule_values() -> dict[str, Column]:
    """The value that each rule judges."""
    sub_grade = F.when(F.col("sub_grade").rlike(r"^[A-G][1-5]\z"), (F.ascii("sub_grade") - 65) * 5 + F.substring("sub_grade", 2, 1).cast("int"))
    return {
        "delinq_pts": F.col("delinq_2yrs"),
        "public_records_pts": F.col("pub_rec"),
        "bankruptcies_pts": F.col("pub_rec_bankruptcies"),
        "enq_pts": F.col("inq_last_6mths"),
        "credit_limit_pts": F.try_divide(F.col("funded_amount"), F.col("total_high_credit_limit")),
        "grade_pts": sub_grade,
    }


def best_bands(repaid: np.ndarray, lost: np.ndarray, most: int = MOST_BANDS, least_share: float = LEAST_SHARE) -> list[int]:
    """Ends of the bands of steps that tell repaid from lost loans best.

    Bands hold at least ``least_share`` of all loans, and their lost share
    never falls from one to the next.
    """
    n = len(repaid)
    good, bad = [np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (repaid, lost)]
    g, b = good[None, :] - good[:, None], bad[None, :] - bad[:, None]  # of the steps from row to column
    with np.errstate(all="ignore"):
        worth = (g / max(good[-1], 1) - b / max(bad[-1], 1)) * np.log((g + 0.5) / (b + 0.5))
        share = b / (g + b)
    fits = (g + b >= least_share * (good[-1] + bad[-1])) & (g + b > 0) & np.triu(np.ones_like(g, bool), 1)
    value = np.where(fits, worth, -np.inf)
    best = np.where(np.arange(n + 1)[:, None] == 0, value, -np.inf)  # one band, from the start
    found, came_from = [best], []
    for _ in range(most - 1):
        longer, origin = np.full_like(best, -np.inf), np.zeros(best.shape, int)
        for i in range(1, n):
            usable = np.flatnonzero(np.isfinite(best[:, i]))
            if len(usable):
                order = usable[np.argsort(share[usable, i], kind="stable")]
                top = np.maximum.accumulate(best[order, i])
                first = np.maximum.accumulate(np.where(best[order, i] == top, np.arange(len(order)), 0))
                below = np.searchsorted(share[order, i], share[i], "right") - 1
                ok = fits[i] & (below >= 0)
                longer[i, ok] = value[i, ok] + top[below[ok]]
                origin[i, ok] = order[first[below[ok]]]
        best = longer
        found.append(best)
        came_from.append(origin)
    k = int(np.argmax([x[:, n].max() for x in found]))
    start, end, ends = int(np.argmax(found[k][:, n])), n, []
    while True:
        ends.insert(0, end)
        if k == 0:
            return ends
        start, end, k = int(came_from[k - 1][start, end]), start, k - 1


def _bands(steps: pd.DataFrame) -> pd.DataFrame:
    steps = steps.sort_values("lowest")
    ends = best_bands(steps["repaid"].to_numpy(), steps["lost"].to_numpy())
    steps["band"] = np.searchsorted(ends, np.arange(len(steps)), "right") + 1
    found = steps.groupby(["rule", "band"], as_index=False).agg({"lowest": "min", "highest": "max", "repaid": "sum", "lost": "sum"})
    return found[["rule", "band", "lowest", "highest", "repaid", "lost"]]


def fit_scorecard(closed: DataFrame) -> DataFrame:
    """Per rule and band of its values: the loans repaid and lost, the evidence and the points it earns.

    Loans without a finite value form band 0.  Evidence is the logarithm of
    the odds of being repaid; points spread it over the scorecard's scale.
    """
    values = F.array(*[F.struct(F.lit(rule).alias("rule"), v.cast("double").alias("v")) for rule, v in rule_values().items()])
    rows = labelled_loans(closed).select("label", F.inline(values))
    usable = F.col("v").isNotNull() & ~F.isnan("v") & (F.abs("v") < float("inf"))
    rows = rows.withColumn("v", F.when(usable, F.col("v")))
    places = [k / STEPS for k in range(1, STEPS)]
    cuts = rows.where("v is not null").groupBy("rule").agg(F.percentile_approx("v", places, 20 * STEPS).alias("cuts"))
    step = F.size(F.filter("cuts", lambda cut: cut < F.col("v")))
    lost = F.sum("label").cast("bigint").alias("lost")
    sums = [F.min("v").alias("lowest"), F.max("v").alias("highest"), F.sum(1 - F.col("label")).cast("bigint").alias("repaid"), lost]
    steps = rows.where("v is not null").join(F.broadcast(cuts), "rule").groupBy("rule", step.alias("step")).agg(*sums)
    schema = "rule string, band int, lowest double, highest double, repaid bigint, lost bigint"
    bands = steps.drop("step").groupBy("rule").applyInPandas(_bands, schema)
    others = rows.where("v is null").groupBy("rule").agg(*sums).withColumn("band", F.lit(0))
    scored = bands.unionByName(others).withColumn("evidence", F.ln((F.col("repaid") + 0.5) / (F.col("lost") + 0.5)))
    every = Window.partitionBy()  # a few dozen bands
    low, high = F.min("evidence").over(every), F.max("evidence").over(every)
    return scored.withColumn("points", F.coalesce(TOP_POINTS * F.try_divide(F.col("evidence") - low, high - low), F.lit(0.0)))
