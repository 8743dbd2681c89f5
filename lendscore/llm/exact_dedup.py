"""Exact de-duplication of texts that are equal but for white space.

Copies are merged three times, always by their full content: within each task,
then per digest and salt, so that a text with very many copies is spread over
many tasks, and last over the salts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
#: A row's rank among its copies as one number: code points first, then the smaller doc_id.
_SPAN = "18446744073709551617BD"
_TOP = "9223372036854775807BD"


def normalised(text: str = "text") -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _digests(content: str | Column) -> list[Column]:
    return [F.sha2(content, 256).alias("digest"), F.xxhash64(content).alias("echo")]


def exact_groups(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per distinct normalised text: digest, echo (a second hash), content, keep_id, group_size.

    The row with the most code points in its original text stays, then the
    smallest doc_id.  A null doc_id loses to any other; where such a row stays,
    keep_id is null.
    """
    rank = F.expr(
        f"cast(char_length(coalesce(text, '')) as decimal(10,0)) * {_SPAN} + coalesce({_TOP} - doc_id + 1, 0)"
    ).cast("decimal(38,0)")
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    rows = docs.select(normalised().alias("content"), rank.alias("rank"), salt)
    same = ["digest", "echo", "content"]
    merged = (
        rows.select("*", *_digests("content")).groupBy(*same, "salt").agg(F.max("rank").alias("rank"), F.count("*").alias("n"))
    )
    groups = merged.groupBy(*same).agg(F.max("rank").alias("rank"), F.sum("n").alias("group_size"))
    keep_id = F.expr(f"cast({_TOP} + 1 - nullif(rank % {_SPAN}, 0) as bigint)")
    return groups.select(*same, keep_id.alias("keep_id"), "group_size")


def exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row per document, dropped ones too: doc_id, keep_id, group_size, kept, text_sha256.

    Empty, blank and null texts form one group.  Rows that repeat a doc_id
    count one by one and share their decision.  Other columns are ignored.
    """
    groups = exact_groups(docs, salts).drop("content")
    rows = docs.select("doc_id", normalised().alias("content")).select("doc_id", *_digests("content"))
    return rows.join(groups, ["digest", "echo"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_exact_duplicates(docs: DataFrame, salts: int = 32) -> DataFrame:
    """One row of each normalised text, with all its columns.

    The row is chosen as in ``exact_groups``; a doc_id may be null, and may
    repeat with other texts.
    """
    same, last = ["doc_id", "digest", "echo"], F.expr(f"cast({_TOP} as bigint)")
    kept = exact_groups(docs, salts).select(F.coalesce("keep_id", last).alias("doc_id"), "digest", "echo")
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", last).alias("doc_id"), *_digests(normalised()))
    # Rows that share both doc_id and text are left; one of them stays.
    return rows.join(kept, same, "left_semi").dropDuplicates(same).select("row.*")
