"""Intermediate tables in the cluster's shared folder, and memory of Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lendscore.session import fresh_path


def stored(frame: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write a table to a fresh shared folder and read it back.

    This cuts its lineage, so a lost executor costs no recomputation, and lets
    Spark know its size, so joins broadcast it only if it is small.
    """
    path = fresh_path(frame.sparkSession, "corpus", name)
    frame.write.option("compression", compression).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def tidy(function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """An Arrow function that gives its freed memory back to the system when its task ends.

    Python workers outlive their tasks; what one job's tasks leave allocated
    would count against the executor while the next job runs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
        if trim is not None:
            trim(0)

    return run
