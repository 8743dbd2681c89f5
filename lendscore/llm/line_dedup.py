"""Dropping lines that repeat an earlier line of the corpus, exactly or with a few edits.

A segment-partition edit join: a line is cut into one more segment than edits
are allowed, so a line within that distance holds one of its segments unchanged,
shifted by at most the edits.  Segments are looked up by a hash of their text,
their number and the line's length; lines that meet so are confirmed by their
edit distance, computed in a band as wide as the allowed edits.  Lines with fewer
characters than segments have empty ones, which every line near them holds too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscore.llm.shared import stored

#: Characters of a line per edit that it may differ in; shorter lines only repeat exactly.
PER_EDIT = 12


def line_id(line: Column) -> Column:
    return F.xxhash64(line)


def _filled(line: Column) -> Column:
    """Whether a line has more than white space; a carriage return before the line's end is white space."""
    return F.trim(line, F.lit(" \t\r\x0b\f")) != ""


def _segment(number: int, segments: int, length: Column) -> tuple[Column, Column]:
    """Start (from 0) and size of a line's segment, given the line's length."""
    start = F.floor(length * number / segments).cast("int")
    return start, F.floor(length * (number + 1) / segments).cast("int") - start


def _key(line: Column, length: Column, number: int, start: Column, size: Column) -> Column:
    return F.xxhash64(length, F.lit(number), F.substring(line, start + 1, size))


def own_keys(line: Column, length: Column, edits: int) -> list[Column]:
    """Keys of the line's own segments."""
    return [_key(line, length, i, *_segment(i, edits + 1, length)) for i in range(edits + 1)]


def shifted_keys(line: Column, length: Column, edits: int) -> list[Column]:
    """Further keys under which equally long or shorter lines within ``edits`` of this one keep a segment."""
    keys = []
    for shorter in range(edits + 1):
        for i in range(edits + 1):
            # Up to i edits lie before the segment and up to edits - i behind it.
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                if shorter or shift:
                    start, size = _segment(i, edits + 1, length - shorter)
                    keys.append(_key(line, length - shorter, i, start + shift, size))
    return keys


def document_lines(docs: DataFrame) -> DataFrame:
    """Every line that isn't blank: doc_id, number (from 0), line, id and echo (two independent hashes), place (its order in the corpus)."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    place = F.col("doc_id").cast("decimal(20,0)") * F.expr("4294967296BD") + F.col("number")
    hashes = [line_id(F.col("line")).alias("id"), F.xxhash64(F.lit(1), "line").alias("echo")]
    return lines.where(_filled(F.col("line"))).select("doc_id", "number", "line", *hashes, place.cast("decimal(38,0)").alias("place"))


def _live_keys(lines: DataFrame, edits: int) -> DataFrame:
    """key, id, own: the keys that a line shares with another one, and whether it is under its own segments there.

    Every line is looked up once, however often it repeats.  A key's holders
    are met by their smallest and largest id only, so no pairs arise.
    """
    line, length = F.col("line"), F.char_length("line")
    keys = own_keys(line, length, edits) + shifted_keys(line, length, edits)
    names = [f"key_{i}" for i in range(len(keys))]
    once = lines.groupBy("id").agg(*[F.min(k).alias(n) for k, n in zip(keys, names, strict=True)])
    holders = once.select("id", F.explode(F.array(*names[: edits + 1])).alias("key"))
    holders = holders.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    probes = once.select("id", F.posexplode(F.array(*names)).alias("at", "key"))
    probes = probes.select("id", "key", (F.col("at") <= edits).alias("own"))
    met = stored(probes.join(holders, "key").where("id <> low or id <> high"), "line_keys")
    # A key's only holder doesn't meet itself: add it where others met it.
    alone = met.where("low = high").select("key", F.col("low").alias("id"), F.lit(True).alias("own"))
    return met.select("key", "id", "own").unionByName(alone.distinct())


def near_repeats(lines: DataFrame, edits: int) -> DataFrame:
    """id and echo of every line that comes near a different line whose first place is earlier.

    Near lines differ in at most ``edits`` characters, and in one per
    ``PER_EDIT`` characters of the shorter line.  Lines that share a key are
    compared inside a semi-join, which stops at a line's first match and gives
    back the line, never its pairs.
    """
    lines = lines.where(F.char_length("line") >= PER_EDIT)
    live = _live_keys(lines, edits)
    texts = lines.join(live.select("id").distinct(), "id", "left_semi").groupBy("id", "echo").agg(
        F.min("place").alias("first"), F.min("line").alias("line")
    )
    rows = live.join(texts, "id")
    x, y = rows.alias("x"), rows.alias("y")
    allowed = F.floor(F.least(F.char_length("x.line"), F.char_length("y.line")) / PER_EDIT)
    near = (
        (F.col("x.key") == F.col("y.key"))
        & (F.col("y.first") < F.col("x.first"))
        & (F.col("x.own") | F.col("y.own"))
        & F.levenshtein(F.col("x.line"), F.col("y.line"), edits).between(0, allowed)
    )
    return x.join(y, near, "left_semi").select("id", "echo").distinct()


def without_repeated_lines(docs: DataFrame, edits: int = 2) -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped, text without its repeated lines.

    A line is dropped if an earlier line of the corpus, by doc_id and then line
    number, equals it or is within ``edits`` single-character edits of it;
    lines under 24 characters may differ in one, those under 12 in none.
    Blank lines stay and aren't counted; null texts have no lines and stay
    null.  Rows that repeat a doc_id share their decisions, and lines of a
    null doc_id stay.  Other columns are ignored.
    """
    lines = document_lines(docs.select("doc_id", "text"))
    near = near_repeats(lines, edits).withColumn("near", F.lit(True))
    same = ["id", "echo"]
    firsts = lines.groupBy(*same).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    repeats = stored(firsts.join(near, same, "left").where("near or n > 1").select(*same, "first", "near"), "repeated_lines")
    dropped = lines.select("doc_id", "number", *same, "place").join(repeats, same).where("near or place > first")
    found = dropped.groupBy("doc_id").agg(F.collect_set("number").alias("dropped"))
    parts = F.split("text", "\n")
    kept = F.filter(parts, lambda line, number: ~F.array_contains("dropped", number))
    return docs.select("doc_id", "text").join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce(F.size(F.filter(parts, _filled)), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.size("dropped") > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"),
    )
