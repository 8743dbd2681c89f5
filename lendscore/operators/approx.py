"""Cheap estimates: distinct counts, score percentiles and frequent titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUANTILE_PROBABILITIES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_distinct(df: DataFrame, cols: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts: one mergeable sketch per column, one row out."""
    return df.agg(*[F.approx_count_distinct(c, rsd).alias(name) for name, c in cols.items()])


def approx_quantiles(df: DataFrame, col: str, probabilities=QUANTILE_PROBABILITIES, accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna percentiles of ``col``: one row per probability.

    Each returned value occurs in the data and its rank is within n/accuracy
    of probability x n.  With no values the estimate is NULL.
    """
    probs = [float(p) for p in probabilities]
    dtype = df.schema[col].dataType
    agg = df.agg(F.percentile_approx(F.col(col), probs, accuracy).alias("__q"))
    found = F.coalesce(F.col("__q"), F.array(*[F.lit(None).cast(dtype) for _ in probs]))
    return agg.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("probability"), found.alias("value")))
    ).select(F.col("probability").cast("double"), F.col("value").cast(dtype).alias(col))


def counted_quantiles(df: DataFrame, col: str, copies: str, probabilities=QUANTILE_PROBABILITIES) -> DataFrame:
    """Percentiles of ``col`` where each row stands for ``copies`` rows: one row per probability.

    The value at rank ceil(probability x n), so exact; NULL without values.
    For columns with few distinct values, such as scores made of rule points:
    the running count over the distinct values is kept in one task.
    """
    probs = [float(p) for p in probabilities]
    values = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.sum(copies).alias("__n"))
    up_to = F.sum("__n").over(Window.partitionBy().orderBy(col).rowsBetween(Window.unboundedPreceding, 0))
    ranked = values.select(col, up_to.alias("__upto"), F.sum("__n").over(Window.partitionBy()).alias("__all"))
    found = ranked.agg(*[
        F.min(F.when(F.col("__upto") >= F.ceil(F.col("__all") * p), F.col(col))).alias(f"__q{i}")
        for i, p in enumerate(probs)
    ])
    return found.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("probability"), F.col(f"__q{i}").alias(col)) for i, p in enumerate(probs)
    ])))


def top_values(df: DataFrame, col: str, k: int = 20, count_name: str = "approx_count") -> DataFrame:
    """The ``k`` most frequent non-NULL values of ``col``, ties by value.

    Counts come from a partially aggregated shuffle and the top-k from a
    per-partition bounded heap merged once, so memory per task stays small
    and the counts are exact (well inside any allowed error).
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(count_name))
    return counts.orderBy(F.desc(count_name), F.asc(col)).limit(k)
