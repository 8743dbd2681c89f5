"""Key-level operators: repeated keys, exclusion lists, single-row keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_counts(df: DataFrame, key: str, min_count: int = 1, count_name: str = "row_count") -> DataFrame:
    """Rows per key, keeping keys with at least ``min_count`` rows (partial aggregation absorbs hot keys)."""
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    if min_count > 1:
        out = out.where(F.col(count_name) >= min_count)
    return out


def duplicate_keys(df: DataFrame, key: str, max_count: int = 1) -> DataFrame:
    """Keys that occur on more than ``max_count`` rows; a NULL key counts as a key."""
    return key_counts(df, key).where(F.col("row_count") > max_count).select(key)


def exclude_keys(df: DataFrame, bad: DataFrame, key: str, null_aware: bool = False) -> DataFrame:
    """Remove rows whose key is listed in ``bad``.

    By default this is an anti join: NULL keys in either side never match, so
    rows with a NULL key stay.  ``null_aware=True`` gives SQL ``NOT IN``
    semantics instead: one NULL in the list removes every row, and NULL-key
    rows survive only when the list is empty.
    """
    if null_aware:
        return df.where(~F.col(key).isin(bad.select(key)))
    listed = bad.select(key).where(F.col(key).isNotNull())
    return df.join(listed, on=key, how="left_anti")


def exclude_keys_in_place(df: DataFrame, bad: DataFrame, key: str, bits: int = 16) -> DataFrame:
    """As :func:`exclude_keys`; rows whose key can't be listed stay where they lie, without a shuffle.

    Hashes of the listed keys are marked in bitmaps of ``bits`` bits a key,
    which can be broadcast when the keys themselves are too many.  Only rows
    with a marked hash, listed or not, are compared with the keys.
    """
    listed = bad.select(key).where(F.col(key).isNotNull())
    place = F.pmod(F.xxhash64(key), F.lit(bits * listed.count() + 1))
    marks = listed.groupBy(F.bitmap_bucket_number(place).alias("__bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("__marks")
    )
    position = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("__marks", (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.coalesce(F.col(key).isNotNull() & (F.getbit(byte, position % 8) == 1), F.lit(False))
    found = df.join(F.broadcast(marks), F.bitmap_bucket_number(place) == F.col("__bucket"), "left")
    compared = exclude_keys(found.where(marked).select(*df.columns), listed, key)
    return compared.unionByName(found.where(~marked).select(*df.columns))


def hot_keys(df: DataFrame, key: str, most: int = 1000) -> DataFrame:
    """The ``most`` keys with the most rows: few enough to broadcast however large the table is."""
    counts = key_counts(df.where(F.col(key).isNotNull()), key)
    return counts.orderBy(F.desc("row_count"), key).limit(most).select(key)


def drop_hot_misses(df: DataFrame, listed: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """Remove the rows of hot keys that aren't in ``listed``, before a join would gather them in one task.

    Adaptive execution can't split a join whose other side comes out of an
    aggregation, so a key that is going to find nothing there goes first.
    """
    return df.join(F.broadcast(hot.join(listed.select(key), key, "left_anti")), key, "left_anti")


def exclude_keys_spread(df: DataFrame, bad: DataFrame, key: str, hot: DataFrame) -> DataFrame:
    """As :func:`exclude_keys`; the rows of hot keys are decided where they lie, without a shuffle."""
    listed = bad.select(key).where(F.col(key).isNotNull())
    of_hot = df.join(F.broadcast(hot), key, "left_semi").join(F.broadcast(hot.join(listed, key, "left_semi")), key, "left_anti")
    return df.join(F.broadcast(hot), key, "left_anti").join(listed, key, "left_anti").unionByName(of_hot)


def union_keys(frames: Iterable[DataFrame], key: str) -> DataFrame:
    """Distinct union of the key columns of several frames."""
    frames = list(frames)
    out = frames[0].select(key)
    for f in frames[1:]:
        out = out.unionByName(f.select(key))
    return out.distinct()


def split_good_bad(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """(bad keys, remaining rows): every copy of a repeated key is dropped, none kept."""
    bad = duplicate_keys(df, key)
    return bad, exclude_keys(df, bad, key)


def single_row_keys(df: DataFrame, key: str, cols: Iterable[str] | None = None) -> DataFrame:
    """The rows of keys that occur exactly once, found with one aggregation and no join.

    With one row per kept key, ``min`` returns that row's value; unlike
    ``any_value`` it is deterministic, so plans that repeat this step can
    share one shuffle.
    """
    cols = [c for c in (cols if cols is not None else df.columns) if c != key]
    agg = [F.count(F.lit(1)).alias("__n")] + [F.min(c).alias(c) for c in cols]
    return df.groupBy(key).agg(*agg).where(F.col("__n") == 1).select(key, *cols)


def one_distinct_row(df: DataFrame, key: str, cols: Iterable[str] | None = None) -> DataFrame:
    """Keys whose rows are all equal (exact copies count once), with that row.

    Keys with differing rows are left out.  One partial aggregation: the least
    and greatest row per key agree exactly when the key has one distinct row.
    """
    cols = [c for c in (cols if cols is not None else df.columns) if c != key]
    row = F.struct(*[F.col(c) for c in cols])
    agg = df.groupBy(key).agg(F.min(row).alias("__lo"), F.max(row).alias("__hi"))
    return agg.where(F.col("__lo").eqNullSafe(F.col("__hi"))).select(key, *[F.col("__lo")[c].alias(c) for c in cols])


def latest_distinct_row(df: DataFrame, key: str, order_col: str, cols: Iterable[str] | None = None) -> DataFrame:
    """Per key, the row with the greatest ``order_col`` when that row is unique.

    Exact copies count once; differing rows tied on the latest value leave the
    key out.  Done in one partial aggregation: the greatest and the least row
    among those at the latest value must agree.
    """
    cols = [c for c in (cols if cols is not None else df.columns) if c not in (key, order_col)]
    payload = F.struct(F.col(order_col).alias(order_col), *[F.col(c) for c in cols])
    neg_order = -_number(df, order_col)
    agg = df.groupBy(key).agg(
        F.max_by(payload, F.struct(F.col(order_col), *[F.col(c) for c in cols])).alias("__hi"),
        F.min_by(payload, F.struct(neg_order, *[F.col(c) for c in cols])).alias("__lo"),
    )
    out_cols = [F.col("__hi")[c].alias(c) for c in [order_col, *cols]]
    return agg.where(F.col("__lo").eqNullSafe(F.col("__hi"))).select(key, *out_cols)


def _number(df: DataFrame, name: str) -> Column:
    """The column as a number in the same order.

    Local timestamps are counted by their own calendar and clock: in a time
    zone with clock changes, two different ones can be the same instant.
    """
    column, kind = F.col(name), df.schema[name].dataType.typeName()
    if kind == "timestamp_ntz":
        seconds = F.hour(column) * 3600 + F.minute(column) * 60 + F.date_part(F.lit("SECOND"), column)
        return F.unix_date(column.cast("date")).cast("long") * 86400 + seconds
    if kind == "timestamp":
        return F.unix_micros(column)
    return F.unix_date(column) if kind == "date" else column


def first_delivery(df: DataFrame, key: str, arrival: str) -> DataFrame:
    """One row per key: the earliest by ``arrival``, ties broken by the row's other values.

    A repeated delivery therefore never changes anything, and the choice does
    not depend on partitioning or processing order.  One partial aggregation.
    """
    rest = [c for c in df.columns if c not in (key, arrival)]
    row = F.struct(F.col(arrival).alias(arrival), *[F.col(c) for c in rest])
    first = df.groupBy(key).agg(F.min(row).alias("__first"))
    return first.select(*[
        F.col(key) if c == key else F.col("__first")[c].alias(c) for c in df.columns
    ])


def replicate(df: DataFrame, count: Column | str, block: int = 1024) -> DataFrame:
    """Repeat each row ``count`` times without one huge array and without one hot task.

    Each row is cut into blocks of at most ``block`` copies; the block rows
    (one per block, so far fewer than the output) are spread over the
    cluster by one shuffle and only then expanded.  A key standing for a
    very large multiplicity is therefore generated by many tasks.
    """
    n = (F.col(count) if isinstance(count, str) else count).cast("bigint")
    # A given number of partitions is kept: merged by their small size before the expansion, they would be one task.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = F.sequence(F.lit(0).cast("bigint"), F.ceil(n / F.lit(block)).cast("bigint") - 1)
    spread = (
        df.withColumn("__n", n)
        .where(F.col("__n") > 0)
        .withColumn("__b", F.explode(blocks))
        .repartition(tasks, F.xxhash64(*[F.col(c) for c in df.columns], F.col("__b")))
    )
    size = F.least(F.lit(block).cast("bigint"), F.col("__n") - F.col("__b") * block).cast("int")
    return spread.withColumn("__r", F.explode(F.array_repeat(F.lit(1), size))).drop("__n", "__b", "__r")


def left_join_split_hot(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``left`` left-outer-joined to ``right`` on ``key``, safe when a key is hot on the right.

    Adaptive execution can split a skewed partition on either side of an
    inner join but not the non-preserved side of an outer join.  So the
    matches come from an inner join, and the left rows without a match from
    an anti join against the right's distinct keys (partially aggregated, so
    a hot key collapses before the shuffle), padded with NULLs.
    """
    matched = left.join(right, key, "inner")
    right_keys = right.select(key).where(F.col(key).isNotNull()).distinct()
    pad = [F.lit(None).cast(right.schema[c].dataType).alias(c) for c in right.columns if c != key]
    unmatched = left.join(right_keys, key, "left_anti").select(*left.columns, *pad)
    return matched.unionByName(unmatched.select(*matched.columns))
