"""Profiling: table shapes, key cardinality, missing values, value lists and rule violations.

Each profile is one aggregation per table whose metrics are unpivoted into a
long table afterwards, so wide tables cost one scan, not one job per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscore.functions.cleaning import reads_as_zero

SQL_TYPE_NAMES = {"timestamp_ntz": "timestamp", "integer": "int", "long": "bigint"}


def sql_type_name(dtype) -> str:
    name = dtype.simpleString()
    return SQL_TYPE_NAMES.get(name, name)


def _union_all(frames: Iterable[DataFrame]) -> DataFrame:
    frames = list(frames)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def table_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: row count, column count, position, name and SQL type.

    The schema is metadata; only the row counts run on the cluster, all tables
    in one job.
    """
    frames = []
    for name, df in tables.items():
        cols = F.array(*[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column_name"),
                F.lit(sql_type_name(f.dataType)).alias("data_type"),
            )
            for i, f in enumerate(df.schema.fields, start=1)
        ])
        frames.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.lit(len(df.columns)).alias("column_count"),
                F.inline(cols),
            )
        )
    return _union_all(frames).select(
        "table_name", "row_count", "column_count", "position", "column_name", "data_type"
    )


def key_cardinality(specs: Iterable[tuple[str, DataFrame, Iterable[str]]]) -> DataFrame:
    """Row count against exact distinct non-NULL key count, per (table, key column)."""
    frames = []
    for table, df, keys in specs:
        keys = list(keys)
        agg = df.agg(
            F.count(F.lit(1)).alias("row_count"),
            *[F.count_distinct(F.col(k)).alias(f"__d_{k}") for k in keys],
        )
        frames.append(
            agg.select(
                F.lit(table).alias("table_name"),
                F.inline(F.array(*[
                    F.struct(
                        F.lit(k).alias("key_column"),
                        F.col("row_count").alias("row_count"),
                        F.col(f"__d_{k}").alias("distinct_keys"),
                    )
                    for k in keys
                ])),
            )
        )
    return _union_all(frames)


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """NULLs per column of every table (NaN and empty text are values), with the row count."""
    frames = []
    for name, df in tables.items():
        agg = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(df.columns)],
        )
        frames.append(
            agg.select(
                F.lit(name).alias("table_name"),
                F.inline(F.array(*[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"__n{i}").alias("null_count"),
                        F.col("__rows").alias("row_count"),
                    )
                    for i, c in enumerate(df.columns)
                ])),
            )
        )
    return _union_all(frames)


def _column_values(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """(column_name, value) for every row and listed column, values as text."""
    return df.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in cols
        ]))
    )


def distinct_values(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Distinct values per listed column, NULL being one value, text compared exactly."""
    return _column_values(df, cols).distinct()


def value_frequency(df: DataFrame, cols: Iterable[str], top: int | None = None) -> DataFrame:
    """Rows per (column, value), optionally only each column's ``top`` values.

    Ties on the count break by value ascending with NULL first.  The counts
    come from one partially aggregated shuffle; the top-k window then runs on
    the distinct values only.
    """
    counts = _column_values(df, cols).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    if top is None:
        return counts
    w = Window.partitionBy("column_name").orderBy(F.desc("row_count"), F.asc_nulls_first("value"))
    return counts.withColumn("__rank", F.row_number().over(w)).where(F.col("__rank") <= top).drop("__rank")


def predicate_counts(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Rows matching each named predicate, 0 included, as (check_name, violations), in one aggregation."""
    agg = df.agg(*[F.count_if(F.coalesce(p, F.lit(False))).alias(n) for n, p in checks.items()])
    return agg.unpivot([], list(checks), "check_name", "violations")


def _mismatch(total: str, parts: Iterable[str], tolerance: float = 0.005) -> Column:
    parts = list(parts)
    expected = F.col(parts[0])
    for p in parts[1:]:
        expected = expected + F.col(p)
    present = F.col(total).isNotNull()
    for p in parts:
        present = present & F.col(p).isNotNull()
    return present & (F.abs(F.col(total) - expected) > F.lit(tolerance))


REPAYMENT_PARTS = ("total_principal_received", "total_intrest_received", "total_late_fee_received")


def total_mismatch() -> Column:
    """All four amounts present and the total off the sum of its parts by more than half a cent."""
    return _mismatch("total_payment_received", REPAYMENT_PARTS)


def rule_violation_counts(customers: DataFrame, repayments: DataFrame) -> DataFrame:
    """Cleaning-rule violations in the split extract, one row per check."""
    state = predicate_counts(customers, {"overlong_state": F.length("addr_state") > 2})
    t = F.col("total_payment_received")
    rep = predicate_counts(
        repayments,
        {
            "zero_total": t == 0,
            "zero_total_with_principal": (t == 0) & (F.col("total_principal_received") != 0),
            "total_mismatch": total_mismatch(),
            "zero_last_payment_date": reads_as_zero(F.col("last_payment_date")),
            "zero_next_payment_date": reads_as_zero(F.col("next_payment_date")),
            "null_last_payment_date": F.col("last_payment_date").isNull(),
            "null_next_payment_date": F.col("next_payment_date").isNull(),
        },
    )
    return state.unionByName(rep)


def inconsistent_repayments(repayments: DataFrame) -> DataFrame:
    """Repayment rows whose total disagrees with its parts, with the expected total."""
    expected = F.col(REPAYMENT_PARTS[0]) + F.col(REPAYMENT_PARTS[1]) + F.col(REPAYMENT_PARTS[2])
    return repayments.where(total_mismatch()).withColumn("expected_total", expected)


def lookup_prefix(df: DataFrame, key: str, prefix: str) -> DataFrame:
    """Rows whose key starts with ``prefix`` (case-sensitive)."""
    return df.where(F.col(key).startswith(prefix))


def lookup_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows matching a predicate, e.g. one key or one violated rule (pushed down to the scan when it can be)."""
    return df.where(predicate)


def first_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``key`` (ties by the remaining columns), a repeatable preview.

    Spark keeps a bounded top-n per partition and merges them once.
    """
    return df.orderBy(F.asc_nulls_first(key), *[F.asc_nulls_first(c) for c in df.columns if c != key]).limit(n)


def describe_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, in one aggregation."""
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
        ]
    agg = df.agg(*aggs)
    return agg.select(F.inline(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("value_count"),
            F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"),
            F.col(f"lo{i}").alias("min"),
            F.col(f"hi{i}").alias("max"),
        )
        for i, c in enumerate(cols)
    ])))


def quality_gate(tables: Mapping[str, DataFrame], required: Mapping[str, Iterable[str]], min_rows: int = 1) -> DataFrame:
    """Per table: a 'min_rows' check on the row count and a 'required_columns' check on missing columns."""
    frames = []
    for name, df in tables.items():
        missing = sum(1 for c in required.get(name, ()) if c not in df.columns)
        frames.append(
            df.agg(F.count(F.lit(1)).alias("__rows")).select(
                F.lit(name).alias("table_name"),
                F.inline(F.array(
                    F.struct(
                        F.lit("min_rows").alias("check_name"),
                        F.col("__rows").alias("observed"),
                        (F.col("__rows") >= min_rows).alias("passed"),
                    ),
                    F.struct(
                        F.lit("required_columns").alias("check_name"),
                        F.lit(missing).cast("bigint").alias("observed"),
                        F.lit(missing == 0).alias("passed"),
                    ),
                )),
            )
        )
    return _union_all(frames)


def key_collisions(keyed: DataFrame, key: str, attributes: Iterable[str]) -> DataFrame:
    """Keys shared by rows whose attributes differ (NULL equals NULL, text compared exactly).

    Distinct (key, attribute tuple) pairs are found first with a partial
    aggregation, so a hot key's many identical rows collapse before the
    per-key count.
    """
    variants = keyed.groupBy(key, *attributes).agg(F.count(F.lit(1)).alias("__rows"))
    per_key = variants.groupBy(key).agg(
        F.count(F.lit(1)).alias("variants"), F.sum("__rows").alias("row_count")
    )
    return per_key.where(F.col("variants") > 1)
