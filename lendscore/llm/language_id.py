"""Language identification in two steps: the family first, then the language within it.

Texts are counts of hashed letter n-grams.  Linear support vector machines, one
class against another, tell families apart and then the languages of a family.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscore.llm.hashing import mix
from lendscore.llm.samples import per_class
from lendscore.llm.shared import tidy

UNKNOWN = "und"
#: Families of ISO 639-1 codes; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
}
DIMENSIONS = 1 << 13
_NO_LETTER = re.compile(r"[\W\d_]+")
_STRETCH = 1 << 20


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


def letter_profile(text: str) -> np.ndarray | None:
    """Counts of hashed letter pairs and triples of a whole text, with unit length; None without a letter."""
    counts = np.zeros(DIMENSIONS, dtype=np.float32)
    for at in range(0, len(text), _STRETCH):
        letters = _NO_LETTER.sub(" ", text[at : at + _STRETCH].lower())
        codes = np.frombuffer(f" {letters} ".encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        if letters != " ":
            pairs = codes[:-1] * np.uint64(0x110000) + codes[1:]
            triples = pairs[:-1] * np.uint64(0x110000) + codes[2:]
            for grams in (pairs, triples):
                counts += np.bincount((mix(grams) % np.uint64(DIMENSIONS)).astype(np.int64), minlength=DIMENSIONS)
    if not _has_letter(text):
        return None
    return np.sqrt(counts / counts.sum())


def _has_letter(text: str) -> bool:
    return any(c.isalpha() for c in text[:200]) or any(c.isalpha() for c in _NO_LETTER.sub("", text))


def fit_machine(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-4, steps: int = 300) -> np.ndarray:
    """A linear support vector machine with squared hinge loss; the last weight is the bias.

    Both classes weigh the same.  Accelerated gradient steps on the weights of
    the sample's rows, so each step costs the square of their number.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    products = (x @ x.T).astype(np.float64)
    rows = ahead = np.zeros(len(x))
    for step in range(steps):
        short = np.maximum(0, 1 - y * (products @ ahead))
        new = (1 - 0.25 * penalty) * ahead + 0.5 * share * y * short
        rows, ahead = new, new + step / (step + 3) * (new - rows)
    return (rows.astype(np.float32) @ x).astype(np.float32)


@dataclass
class Votes:
    """Machines for every pair of classes; the class with most won margin is chosen."""

    classes: list[str]
    machines: np.ndarray = field(default_factory=lambda: np.empty((0, DIMENSIONS + 1), np.float32))

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> Votes:
        classes = sorted(set(labels))
        machines = []
        for a, b in combinations(classes, 2):
            rows = (labels == a) | (labels == b)
            machines.append(fit_machine(x[rows], labels[rows] == a))
        return cls(classes, np.array(machines)) if machines else cls(classes)

    def choose(self, profile: np.ndarray) -> tuple[str, float]:
        """The chosen class and, between 0 and 1, how sure its weakest comparison is."""
        if len(self.classes) == 1:
            return self.classes[0], 1.0
        margins = self.machines[:, :-1] @ profile + self.machines[:, -1]
        chances = 1 / (1 + np.exp(-3 * np.clip(margins, -10, 10)))
        won = np.zeros((len(self.classes), len(self.classes)))
        for (a, b), p in zip(combinations(range(len(self.classes)), 2), chances, strict=True):
            won[a, b], won[b, a] = p, 1 - p
        best = int(won.sum(axis=1).argmax())
        return self.classes[best], float(np.delete(won[best], best).min())


@dataclass
class LanguageModel:
    families: Votes
    languages: dict[str, Votes]

    @classmethod
    def fit(cls, x: np.ndarray, labels: np.ndarray) -> LanguageModel:
        groups = np.array([family(label) for label in labels])
        within = {g: Votes.fit(x[groups == g], labels[groups == g]) for g in sorted(set(groups))}
        return cls(Votes.fit(x, groups), within)

    def predict(self, text: str | None) -> tuple[str | None, float]:
        """The text's language, None without a letter, and its score."""
        profile = letter_profile(text) if text else None
        if profile is None:
            return None, 0.0
        if not self.languages:
            return UNKNOWN, 0.0
        group, sure = self.families.choose(profile)
        language, surer = self.languages[group].choose(profile)
        return language, sure * surer


def train(docs: DataFrame, most: int = 400) -> LanguageModel:
    """Fit on at most ``most`` documents of each non-null ``lang``; their profiles are a bounded sample."""

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(lang, letter_profile(text)) for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            found = [(lang, p.astype("<f4").tobytes()) for lang, p in found if p is not None]
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([f[0] for f in found], pa.string()), "profile": pa.array([f[1] for f in found], pa.binary())}
            )

    sample = per_class(docs.where("lang is not null and text is not null").select("doc_id", "lang", "text"), "lang", most)
    rows = sample.select("lang", "text").mapInArrow(tidy(profiles), "lang string, profile binary").collect()
    if not rows:
        return LanguageModel(Votes([]), {})
    rows.sort(key=lambda r: (r["lang"], bytes(r["profile"])))
    return LanguageModel.fit(np.array([np.frombuffer(r["profile"], "<f4") for r in rows]), np.array([r["lang"] for r in rows]))


def identify_languages(docs: DataFrame, held_out: Column, most: int = 400) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred, score (0 to 1).

    The model learns from documents that aren't ``held_out``.  A null text or
    one without a letter is ``und`` with score 0, as is every text when there
    is nothing to learn from.  Repeated rows give repeated rows; other columns
    are ignored.
    """
    model = train(docs.where(~held_out), most)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sent.value.predict(text) for text in batch.column(2).to_pylist()]
            columns = [pa.array([f[0] or UNKNOWN for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    return rows.mapInArrow(tidy(predict), "doc_id long, held_out boolean, lang_pred string, score double")


def in_a_language(docs: DataFrame, most: int = 400) -> DataFrame:
    """The documents' rows without null texts and texts without a letter; a missing ``lang`` becomes the predicted one.

    Other texts stay, also when there are no labels to learn from.  Each row is
    judged by its text alone, so a doc_id may be null or repeat.
    """
    # The sample is drawn by doc_id, so each text gets one of its own.
    model = train(docs.withColumn("doc_id", F.xxhash64("doc_id", "text")), most)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([sent.value.predict(text)[0] for text in batch.column("text").to_pylist()], pa.string())
            at = batch.schema.get_field_index("lang")
            known = pc.if_else(pc.equal(found, UNKNOWN), None, found)
            filled = batch.set_column(at, batch.schema.field(at), pc.coalesce(batch.column(at).cast(pa.string()), known))
            yield filled.filter(found.is_valid())

    return docs.mapInArrow(tidy(keep), docs.schema)
