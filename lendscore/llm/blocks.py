"""Comparing all rows of a group in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(rows: DataFrame, group: list[str], parts: str, own: str) -> DataFrame:
    """Send each row to every pair of blocks that holds its own, and sort the pairs together.

    ``parts`` is the group's number of blocks and ``own`` the row's block.  The
    result starts with the group's columns, low and high (the pair of blocks).
    """
    other = F.explode(F.sequence(F.lit(0), F.col(parts) - 1)).alias("other")
    rest = [c for c in rows.columns if c not in (*group, parts)]
    work = rows.select("*", other).select(
        *group, F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"), *rest
    )
    piece = [*group, "low", "high"]
    return work.repartition(*piece).sortWithinPartitions(*piece)


def each_piece(by: int, compare: Callable[[tuple, list[tuple]], pa.RecordBatch | None]):
    """An Arrow function that calls ``compare`` with each run of rows equal in their first ``by`` columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at: tuple | None = None
        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[:by] != at:
                    if len(held) > 1 and (found := compare(at, held)) is not None:
                        yield found
                    at, held = row[:by], []
                held.append(row[by:])
        if len(held) > 1 and (found := compare(at, held)) is not None:
            yield found

    return run
