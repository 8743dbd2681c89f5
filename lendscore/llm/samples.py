"""Bounded samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def per_class(rows: DataFrame, label: str, most: int) -> DataFrame:
    """At most ``most`` rows of each class, chosen by a hash of doc_id, so reruns agree.

    Rows are first thinned to hash buckets holding a few times as many, so no
    task sorts a whole class.
    """
    order = F.xxhash64("doc_id")
    sizes = rows.groupBy(label).agg(F.count("*").alias("class_size"))
    share = F.pmod(order, F.lit(1_000_003)) / 1_000_003 < 3 * most / F.col("class_size") + F.when(F.col("class_size") < 3 * most, 1).otherwise(0)
    thinned = rows.join(F.broadcast(sizes), label).where(share).drop("class_size")
    place = F.row_number().over(Window.partitionBy(label).orderBy(order, "doc_id"))
    return thinned.withColumn("place", place).where(F.col("place") <= most).drop("place")


def hashed_limit(rows: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows, chosen by a hash of doc_id, so reruns agree."""
    return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
