"""Near-duplicate texts by word shingles: a multi-index Hamming join on MinHash signatures, confirmed on full sets.

A signature is 24 MinHash components of 16 bits, split into 6 chunks of 4.  Two
signatures that differ in at most 11 components have a chunk with at most one
difference, so leaving out each component of each chunk in turn gives 24 keys,
one of which such a pair must share.  A pair shares none with a probability of
35 in a million at a similarity of 0.8, and of two in a million at 0.85.

Texts that share keys, directly or through others, form a candidate group; each
text's shingles are sent to its group once, where all pairs are compared.
Large groups are cut into blocks, and each pair of blocks is a piece of work of
its own, so no task holds a whole group and no pairs are written out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.llm.blocks import block_pairs, each_piece
from lendscore.llm.components import components
from lendscore.llm.hashing import mix, shingle_set
from lendscore.llm.shared import stored, tidy

CHUNKS, CHUNK = 6, 4
BLOCK = 256
FILTER_BITS = 1 << 25
_FACTORS = mix(np.arange(1, CHUNKS * CHUNK + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """16-bit MinHash components of a set that isn't empty."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1 << 16):
        np.minimum(least, (shingles[at : at + (1 << 16), None] * _FACTORS).min(axis=0), out=least)
    return mix(least) & np.uint64(0xFFFF)


def chunk_keys(components_: np.ndarray) -> np.ndarray:
    """The signature's keys: for each chunk and each of its components, the chunk's other components."""
    keys = []
    for c in range(CHUNKS):
        chunk = components_[c * CHUNK : (c + 1) * CHUNK]
        for left_out in range(CHUNK):
            key = np.uint64(c * CHUNK + left_out)
            for k in range(CHUNK):
                if k != left_out:
                    key = key << np.uint64(16) | chunk[k]
            keys.append(key)
    return np.array(keys, dtype=np.uint64).astype(np.int64)


def same_texts(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> np.ndarray:
    """Labels of the sets (left ones first): equal for sets linked through pairs at ``percent`` similarity or more.

    With ``right``, only pairs of a left and a right set are compared, else all pairs of left ones.
    """
    shift = len(left) if right is not None else 0
    others = left if right is None else right
    sizes = np.array([len(s) for s in others])
    values = np.concatenate(others)
    order = np.argsort(values, kind="stable")
    values, owners = values[order], np.repeat(np.arange(len(others)), sizes)[order]
    labels = np.arange(len(left) + (len(right) if right is not None else 0))
    for i, own in enumerate(left):
        low, high = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        found = high - low
        places = np.repeat(low - np.cumsum(found) + found, found) + np.arange(found.sum())
        common = np.bincount(owners[places], minlength=len(others))
        close = np.flatnonzero(100 * common >= percent * (len(own) + sizes - common)) + shift
        linked = np.unique(np.append(labels[close], labels[i]))
        if len(linked) > 1:
            labels[np.isin(labels, linked)] = linked[0]
    return labels


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1).to_pylist():
            shingles = shingle_set(text or b"")
            whole = xxhash.xxh3_128_digest(shingles.tobytes())
            rows.append((len(shingles), whole, chunk_keys(signature(shingles)) if len(shingles) else []))
        sizes, wholes, keys = zip(*rows, strict=True) if rows else ((), (), ())
        columns = [pa.array(sizes, pa.int64()), pa.array(wholes, pa.binary()), pa.array(keys, pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_shingles", "whole", "keys"])


def _marked(nodes: DataFrame) -> np.ndarray:
    """A bit for each hash of a node's id: FILTER_BITS bits, however many nodes there are."""
    bit = _bit("node") + 1
    found = nodes.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")
    )
    marked = np.zeros(FILTER_BITS, dtype=bool)
    for row in found.collect():
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little").astype(bool)
        marked[(row["bucket"] - 1) * len(bits) : row["bucket"] * len(bits)] = bits
    return marked


def _bit(column: str):
    return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))


def _shingles_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """doc_id and shingles of the nodes' texts, and of few others: most are left out before anything is shuffled."""
    marked = texts.sparkSession.sparkContext.broadcast(np.packbits(_marked(nodes)))

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = np.unpackbits(marked.value).astype(bool)
        for batch in batches:
            rows = batch.filter(pa.array(wanted[batch.column(1).to_numpy()]))
            sets = [shingle_set(text or b"").tobytes() for text in rows.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(sets, pa.binary())], names=["doc_id", "shingles"])

    return texts.select("doc_id", _bit("doc_id").alias("bit"), "text").mapInArrow(tidy(shingles), "doc_id long, shingles binary")


def _confirm(percent: int):
    def compare(at: tuple, rows: list[tuple]) -> pa.RecordBatch | None:
        _, low, high = at
        left, right = [[r for r in rows if r[1] == block] for block in (low, high)]
        if not left or not right:
            return None
        sets = [[np.frombuffer(r[2], np.uint64) for r in side] for side in (left, right)]
        labels = same_texts(sets[0], sets[1] if high > low else None, percent)
        nodes = np.array([r[0] for r in (left if high == low else left + right)])
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.RecordBatch.from_pydict(
            {"a": pa.array(nodes[linked], pa.int64()), "b": pa.array(nodes[labels[linked]], pa.int64())}
        )

    return compare


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Words are runs of anything but ASCII white space, with A-Z lower-cased; a
    text's set is its distinct runs of five words, or all its words if they
    are fewer.  Texts link when their sets' Jaccard similarity is at least
    ``percent`` / 100.  ``component_id`` is the smallest doc_id reachable by
    links; the document with that id is kept.  Null and blank texts link with
    nothing.  Rows that repeat a doc_id share their decision.  Other columns
    are ignored.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    described = stored(
        texts.mapInArrow(tidy(_describe), "doc_id long, n_shingles long, whole binary, keys array<long>"), "signatures"
    )
    # Texts with equal sets are one node from here on.
    nodes = described.where("n_shingles > 0").groupBy("whole").agg(F.min("doc_id").alias("node"))
    firsts = described.join(nodes, (described.doc_id == nodes.node) & (described.whole == nodes.whole), "left_semi")
    keyed = firsts.select("doc_id", F.explode("keys").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    related = keyed.join(shared, "key").where("doc_id <> first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    links = components(_confirmed(texts, components(related), percent))
    labelled = nodes.join(links, "node", "left").select(
        "whole", F.coalesce("component", "node").alias("component")
    )
    alone = F.col("n_shingles") == 0
    return (
        described.select("doc_id", "n_shingles", "whole")
        .join(labelled, "whole", "left")
        .select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def _confirmed(texts: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join exactly the texts of each group that similar pairs connect."""
    parts = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    members = groups.join(parts, "component").select(F.col("node").alias("doc_id"), "component", "parts", own.alias("own"))
    sets = _shingles_of(groups, texts).join(members, "doc_id").select("component", "parts", "doc_id", "own", "shingles")
    pieces = block_pairs(sets, ["component"], "parts", "own")
    return pieces.mapInArrow(tidy(each_piece(3, _confirm(percent))), "a long, b long")
