"""Corpora stored as entropy-coded token ids, in doc_id order.

A shard table is a Parquet folder.  Each row is a shard: the ids of
consecutive documents as one frame of :mod:`lendscore.llm.range_coder`, and the
documents' ids and lengths.  Spark's commit protocol writes it, so a lost
executor leaves no half-written shard behind.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore.llm.range_coder import Frame, encode
from lendscore.llm.tokens import text_encoder

SHARD_SCHEMA = "part int, start_in_part long, n_tokens long, doc_ids array<long>, lengths array<long>, frame binary"


def write_token_shards(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0, shard_tokens: int = 4 << 20) -> None:
    """Tokenize whole documents and write their ids, each document's followed by ``end_id``.

    Documents are ordered by doc_id (null first); rows that repeat a doc_id
    follow one another.  A null text counts as empty.  A shard ends with the
    document that takes it to ``shard_tokens``, which bounds a task's memory.
    """
    end = end_id.to_bytes(4, "little")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        part, start = TaskContext.get().partitionId(), 0
        doc_ids, coded, held = [], [], 0

        def shard() -> pa.RecordBatch:
            frame = encode(np.frombuffer(b"".join(coded), "<u4"))
            row = {"part": part, "start_in_part": start, "n_tokens": held, "doc_ids": doc_ids}
            row |= {"lengths": [len(x) // 4 for x in coded], "frame": frame}
            return pa.RecordBatch.from_pylist([row], schema=arrow_schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                doc_ids.append(doc_id)
                coded.append((encoder.ids(text) if text else b"") + end)
                held += len(coded[-1]) // 4
                if held >= shard_tokens:
                    yield shard()
                    doc_ids, coded, start, held = [], [], start + held, 0
        if coded:
            yield shard()

    longs = pa.list_(pa.int64())
    arrow_schema = pa.schema(
        [("part", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", longs), ("lengths", longs), ("frame", pa.binary())]
    )
    ordered = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ordered = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(write, SHARD_SCHEMA).write.parquet(path)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a shard table: doc_id, start (ids of all documents before it), n_tokens, ids.

    ``ids`` are little-endian unsigned 32-bit integers.  Checksums are verified.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row for each task that wrote shards.
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = dict(zip((r["part"] for r in sizes), accumulate((r["n"] for r in sizes), initial=0), strict=False))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data = Frame(row["frame"]).ids().tobytes()
                ends = np.cumsum(row["lengths"])
                begins = ends - row["lengths"]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "start": pa.array(begins + starts[row["part"]] + row["start_in_part"], pa.int64()),
                    "n_tokens": pa.array(row["lengths"], pa.int64()),
                    "ids": pa.array([data[4 * b : 4 * e] for b, e in zip(begins, ends, strict=True)], pa.binary()),
                })

    return shards.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
