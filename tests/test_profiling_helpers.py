"""Missing-value strategies, previews, lookups and the quality gate on small made-up tables."""

import pytest
from pyspark.sql import functions as F

from lendscore.operators import clean, profiling


def test_missing_value_strategies(spark):
    df = spark.createDataFrame(
        [("a", 1, 1.0), ("a", 2, None), ("b", None, 3.0), ("b", 4, None)], "k string, seq int, v double"
    )
    assert clean.handle_missing_values(df, "drop").count() == 1
    assert clean.handle_missing_values(df, "drop", ["v"]).count() == 2
    zero = {(r.k, r.seq): r.v for r in clean.handle_missing_values(df, "default", ["v"]).collect()}
    assert zero[("a", 2)] == 0.0 and zero[("b", 4)] == 0.0
    mean = {(r.k, r.seq): r.v for r in clean.handle_missing_values(df, "mean", ["v"]).collect()}
    assert mean[("a", 2)] == 2.0
    filled = clean.handle_missing_values(
        df.where(F.col("seq").isNotNull()), "forward_fill", ["v"], partition_by=["k"], order_by=["seq"]
    )
    assert {(r.k, r.seq): r.v for r in filled.collect()} == {("a", 1): 1.0, ("a", 2): 1.0, ("b", 4): None}
    with pytest.raises(ValueError):
        clean.handle_missing_values(df, "interpolate")


def test_first_rows_and_lookup(spark):
    df = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b"), (None, "z")], "k int, v string")
    assert [r.v for r in profiling.first_rows(df, "k", 2).collect()] == ["z", "a"]
    assert [r.v for r in profiling.lookup_rows(df, F.col("k") == 2).collect()] == ["b"]


def test_quality_gate_counts_missing_columns(spark):
    good = spark.createDataFrame([("m1", 0)], "member_id string, delinq_2yrs int")
    bad = spark.createDataFrame([], "member_id string")
    out = profiling.quality_gate(
        {"good": good, "bad": bad}, {"good": ["member_id", "delinq_2yrs"], "bad": ["member_id", "delinq_2yrs"]}
    )
    got = {(r.table_name, r.check_name): (r.observed, r.passed) for r in out.collect()}
    assert got == {
        ("good", "min_rows"): (1, True), ("good", "required_columns"): (0, True),
        ("bad", "min_rows"): (0, False), ("bad", "required_columns"): (1, False),
    }


def test_predicate_counts_lists_every_check(spark):
    df = spark.createDataFrame([("CAL",), ("CA",), (None,)], "s string")
    out = profiling.predicate_counts(df, {"long": F.length("s") > 2, "never": F.lit(False)})
    assert [(r.check_name, r.violations) for r in out.collect()] == [("long", 1), ("never", 0)]
