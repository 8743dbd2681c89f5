"""How many tokens each document has, without building its ids.

Texts are cut at single spaces between other characters, which no pre-token of a
byte-pair tokenizer reaches over.  Each distinct stretch of the corpus is
tokenized once; a document's count is the sum over its own stretches' frequencies.

The stretches that make up a fixed share of all occurrences are few at any corpus
size, so their counts go to every task and are summed on the spot.  Only the
frequencies of rarer stretches, none of which is hot, are shuffled and joined.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.llm.shared import stored, tidy
from lendscore.llm.tokens import SINGLE_SPACE, text_encoder

#: A stretch is common if it is at least one in this many occurrences; so there are no more common ones than this.
COMMON = 1_000_000
#: Longer stretches hardly ever repeat, and are counted where they stand.
LONGEST = 100
#: Distinct stretches a task holds before it passes their frequencies on.
HELD = 500_000


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each stretch follows a single space."""
    held: Counter = Counter()

    def passed_on() -> pa.RecordBatch:
        columns = [pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, names=["stretch", "n"])

    for batch in batches:
        for text in batch.column(0).to_pylist():
            for stretch, n in Counter(SINGLE_SPACE.split(text)[1:]).items():
                if len(stretch) <= LONGEST:
                    held[stretch] += n
            if len(held) >= HELD:
                yield passed_on()
                held.clear()
    yield passed_on()


def stretch_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per distinct stretch of up to ``LONGEST`` characters: stretch, n (occurrences), tokens."""

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            tokens = [encoder.count(" " + s) for s in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(tokens, pa.int64())], names=["stretch", "n", "tokens"])

    texts = docs.select("text").where("text is not null")
    distinct = texts.mapInArrow(tidy(_frequencies), "stretch string, n long").groupBy("stretch").agg(F.sum("n").alias("n"))
    return distinct.mapInArrow(tidy(tokenized), "stretch string, n long, tokens long")


def token_counts(docs: DataFrame, tokenizer: str, limit: int, common: int = COMMON) -> DataFrame:
    """One row per document: doc_id, n_bytes (UTF-8), n_tokens, over_limit (n_tokens > limit).

    A null text counts as empty.  Repeated rows give repeated rows; other
    columns are ignored.
    """
    lengths = stored(stretch_lengths(docs, tokenizer), "stretch_lengths", "zstd")
    occurrences = lengths.agg(F.sum("n")).first()[0] or 0
    often = lengths.where(F.col("n") * common >= occurrences).select("stretch", "tokens")
    known = docs.sparkSession.sparkContext.broadcast({r.stretch: r.tokens for r in often.collect()})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, lengths_of = text_encoder(tokenizer), known.value
        for batch in batches:
            counts, rare = [], []
            for text in batch.column(2).to_pylist():
                first, *rest = SINGLE_SPACE.split(text)
                total, others = encoder.count(first), []
                for stretch, n in Counter(rest).items():
                    if (tokens := lengths_of.get(stretch)) is not None:
                        total += n * tokens
                    elif len(stretch) > LONGEST:
                        total += n * encoder.count(" " + stretch)
                    else:
                        others.append((stretch, n))
                counts.append(total)
                rare.append(others)
            columns = [pa.array(counts, pa.int64()), pa.array(rare, pa.map_(pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *columns], names=["doc_id", "n_bytes", "known", "rare"])

    text = F.coalesce("text", F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInArrow(
        tidy(count), "doc_id long, n_bytes long, known long, rare map<string, long>"
    )
    # Rows are told apart by a number, as a doc_id may repeat or be missing; storing them makes it lasting.
    counted = stored(counted.withColumn("row", F.monotonically_increasing_id()), "stretch_frequencies", "zstd")
    pairs = counted.select("row", F.explode("rare").alias("stretch", "times"))
    joined = pairs.join(lengths, "stretch").groupBy("row").agg(F.sum(F.col("times") * F.col("tokens")).alias("joined"))
    n_tokens = F.col("known") + F.coalesce("joined", F.lit(0))
    return (
        counted.select("row", "doc_id", "n_bytes", "known")
        .join(joined, "row", "left")
        .select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
    )
