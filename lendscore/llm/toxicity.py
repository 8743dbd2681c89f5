"""Toxicity scores by logistic regression over hashed word n-grams and skip-grams, learned with FTRL-proximal steps.

Every coordinate has its own learning rate, and the L1 term keeps the weight of
most coordinates at exactly 0, so the learned weights are a short list that
fits in a broadcast whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscore.llm.hashing import LETTERS, mix, sequence_hashes, word_hashes
from lendscore.llm.samples import hashed_limit

BITS = 20
#: Words, word pairs, and pairs with one word between them.
GRAMS = ((0,), (0, 1), (0, 2))
#: Inflected and compound words also count by their first so many bytes.
STEMS = (5, 6, 7, 8)


def features(text: bytes) -> np.ndarray:
    """Distinct hashed n-grams, skip-grams and stems of a whole text's letters-only words."""
    words = word_hashes(text, LETTERS)
    stems = [mix(np.unique(word_hashes(text, LETTERS, stem)) + np.uint64(stem)) for stem in STEMS]
    grams = np.concatenate([sequence_hashes(words, g) for g in GRAMS] + stems)
    # Coordinate 0 is in every text: its weight is the bias.
    return np.unique(np.append((grams >> np.uint64(64 - BITS)).astype(np.int32), np.int32(0)))


@dataclass
class Ftrl:
    """FTRL-proximal logistic regression over binary features; feature sets are arrays of coordinates."""

    rate: float = 1.0
    smooth: float = 1.0
    l1: float = 4.0
    l2: float = 0.1

    def fit(self, rows: list[np.ndarray], labels: list[int], passes: int = 5) -> np.ndarray:
        z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)
        order = np.random.default_rng(0)
        for _ in range(passes):
            for k in order.permutation(len(rows)):
                at = rows[k]
                weights = self._weights(z[at], n[at])
                off = _chance(weights.sum()) - labels[k]
                step = (np.sqrt(n[at] + off * off) - np.sqrt(n[at])) / self.rate
                z[at] += off - step * weights
                n[at] += off * off
        return self._weights(z, n)

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(0, np.abs(z) - self.l1)
        return -shrunk / ((self.smooth + np.sqrt(n)) / self.rate + self.l2)


def _chance(total: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(total, -35, 35))))


def train(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> np.ndarray:
    """Weights learned from at most ``most`` labelled documents; all but a few thousand are 0.

    ``labels`` has doc_id and toxic (0 or 1).  The sample's features are
    fitted in one task, whose size ``most`` bounds.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(text or b"").tobytes() for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.binary())], names=["doc_id", "toxic", "grams"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        rows.sort(key=lambda row: row[0])
        weights = Ftrl().fit([np.frombuffer(r[2], np.int32) for r in rows], [r[1] for r in rows])
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({"at": pa.array(at, pa.int32()), "weight": pa.array(weights[at], pa.float64())})

    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sample = F.broadcast(hashed_limit(known, most))  # ``most`` rows at most
    texts = docs.join(sample, "doc_id").select("doc_id", "toxic", F.col("text").cast("binary").alias("text"))
    grams = texts.mapInArrow(extract, "doc_id long, toxic int, grams binary")
    learned = grams.repartition(1).mapInArrow(fit, "at int, weight double").collect()
    weights = np.zeros(1 << BITS)
    weights[[r["at"] for r in learned]] = [r["weight"] for r in learned]
    return weights


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, threshold: float = 0.3, most: int = 20_000) -> DataFrame:
    """One row per document: doc_id, held_out, score (0 to 1), predicted (1 if score >= threshold, else 0).

    The model learns from the labels of documents that aren't ``held_out``; a
    text's score depends on nothing but the text.  Null and empty texts get
    the score of a text without words; without labels every score is 0.5.
    Repeated rows give repeated rows; other columns are ignored.
    """
    weights = train(docs, labels.where(~held_out), most)
    at = np.flatnonzero(weights).astype(np.int32)
    sent = docs.sparkSession.sparkContext.broadcast((at, weights[at]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = np.zeros(1 << BITS)
        every[sent.value[0]] = sent.value[1]
        for batch in batches:
            found = [_chance(every[features(text or b"")].sum()) for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.float64())], names=["doc_id", "held_out", "score"])

    rows = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("binary").alias("text"))
    scored = rows.mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
