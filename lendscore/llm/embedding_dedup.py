"""Near-duplicate vectors by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is
the axis it then lies closest to.  Two rotations make a bucket, and the vector
also goes to its second-best bucket.  Six such tables miss a pair at a cosine of
0.98 less than once in ten thousand.  Vectors of a bucket are compared exactly,
in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.llm.blocks import block_pairs, each_piece
from lendscore.llm.components import components
from lendscore.llm.hashing import mix
from lendscore.llm.shared import stored

TABLES, PROBES = 6, 2
BLOCK = 512


def rotate(x: np.ndarray, seed: int) -> np.ndarray:
    """A pseudo-random rotation of the rows: three rounds of random signs and a Hadamard transform."""
    n, d = x.shape
    for turn in range(3):
        bits = mix(np.arange(d, dtype=np.uint64) + np.uint64((seed * 3 + turn + 1) << 32))
        x = x * np.where(bits & np.uint64(1), 1.0, -1.0)
        half = 1
        while half < d:
            x = x.reshape(n, -1, 2, half)
            x = np.concatenate([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=-1).reshape(n, d)
            half *= 2
        x = x / np.sqrt(d)
    return x


def _axes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two axes (numbered with their sign) that each row is closest to, and what the second one loses."""
    size = np.abs(x)
    order = np.argsort(-size, axis=1, kind="stable")[:, :2]
    top = np.take_along_axis(size, order, 1)
    return order * 2 + (np.take_along_axis(x, order, 1) < 0), top[:, 0] - top[:, 1]


def bucket_keys(x: np.ndarray) -> np.ndarray:
    """The buckets of each row, ``PROBES`` for every table."""
    d = max(2, 1 << (x.shape[1] - 1).bit_length())
    x = np.pad(x, ((0, 0), (0, d - x.shape[1])))
    keys = []
    for table in range(TABLES):
        (a, a_loss), (b, b_loss) = _axes(rotate(x, 2 * table)), _axes(rotate(x, 2 * table + 1))
        swap = a_loss < b_loss
        second = np.where(swap, a[:, 1], a[:, 0]), np.where(swap, b[:, 0], b[:, 1])
        keys += [(table * 2 * d + first) * 2 * d + last for first, last in ((a[:, 0], b[:, 0]), second)]
    return np.stack(keys, axis=1)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors = [_unit(v) for v in batch.column(2).to_pylist()]
        keys: list = [[] for _ in vectors]
        for size in {len(v) for v in vectors if v is not None}:
            rows = [k for k, v in enumerate(vectors) if v is not None and len(v) == size]
            for k, found in zip(rows, bucket_keys(np.array([vectors[k] for k in rows])), strict=True):
                keys[k] = found.tolist()
        units = pa.array([None if v is None else v.tobytes() for v in vectors], pa.binary())
        columns = [*batch.columns[:2], units, pa.array(keys, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "unit", "keys"])


def _unit(vector: list | None) -> np.ndarray | None:
    """The vector at length 1; None if it is null or zero or holds a null or non-finite component."""
    if not vector or None in vector:
        return None
    x = np.array(vector, dtype=np.float64)
    if not np.isfinite(x).all() or not x.any():
        return None
    x = x / np.abs(x).max()
    return x / np.sqrt(x @ x)


def _compare(least: float):
    def compare(at: tuple, rows: list[tuple]) -> pa.RecordBatch | None:
        """Count each vector's links first found in this bucket, and name a vector it is linked to."""
        _, _, key, low, high = at
        blocks = np.array([r[1] for r in rows])
        left, right = np.flatnonzero(blocks == low), np.flatnonzero(blocks == high)
        units = np.array([np.frombuffer(r[3]) for r in rows])
        a, b = np.nonzero(units[left] @ units[right].T >= least)
        a, b = left[a], right[b]
        a, b = (a[a < b], b[a < b]) if low == high else (a, b)
        if not len(a):
            return None
        keys = np.array([r[4] for r in rows]).reshape(len(rows), TABLES, PROBES)
        mine, other = keys[a][:, :, :, None], keys[b][:, :, None, :]
        first = np.where(mine == other, mine, np.iinfo(np.int64).max).min(axis=(1, 2, 3)) == key
        a, b = a[first], b[first]
        copies = np.array([r[2] for r in rows])
        links = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
        labels = np.arange(len(rows))
        for i in np.unique(a):
            linked = np.unique(np.append(labels[b[a == i]], labels[i]))
            labels[np.isin(labels, linked)] = linked[0]
        nodes = np.array([r[0] for r in rows])
        some = links > 0
        return pa.RecordBatch.from_pydict({
            "node": pa.array(nodes[some], pa.int64()),
            "links": pa.array(links[some].astype(np.int64), pa.int64()),
            "other": pa.array(nodes[labels[some]], pa.int64()),
        })

    return compare


def near_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id, kept.

    Vectors link when their labels are equal and not null and their cosine is
    at least ``least``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest vec_id reachable by links, and the vector
    with that id is kept.  Null and zero vectors, and those with null or
    non-finite components, link with nothing; nor do vectors of different
    lengths.  Rows that repeat a vec_id count one by one.
    """
    described = stored(
        vectors.select("vec_id", F.col("label").cast("string").alias("label"), "embedding").mapInArrow(
            _hashed, "vec_id long, label string, unit binary, keys array<long>"
        ),
        "vectors",
    )
    # Equal vectors are one node, which counts for all of them.
    same = ["label", "unit"]
    nodes = stored(
        described.where("unit is not null and label is not null and vec_id is not null")
        .groupBy(*same, "keys")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
        "nodes",
    )
    keyed = nodes.select("label", F.length("unit").alias("size"), F.explode("keys").alias("key"), "node", "copies", "unit", "keys")
    bucket = ["label", "size", "key"]
    crowded = keyed.groupBy(*bucket).agg(F.count("*").alias("n")).where("n > 1")
    crowded = crowded.select(*bucket, F.ceil(F.col("n") / BLOCK).cast("int").alias("parts"))
    rows = keyed.join(crowded, bucket).select(
        *bucket, "parts", "node", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("own"), "copies", "unit", "keys"
    )
    pieces = block_pairs(rows, bucket, "parts", "own")
    found = stored(pieces.mapInArrow(each_piece(5, _compare(least)), "node long, links long, other long"), "vector_links")
    reached = components(found, "node", "other")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = nodes.join(links, "node", "left").join(reached, "node", "left").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")
    )
    return (
        described.select("vec_id", *same)
        .join(labelled, same, "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
