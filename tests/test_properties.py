"""Laws of the scores and plans, on the sf0.01 tables."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from lendscore.operators.scoring import score_rows
from lendscore.queries import serviced
from lendscore.sources.tables import load_serviced_book
from tests.compare import rows_of_spark, same_rows

GRADE_ORDER = "ABCDEF"


@pytest.fixture(scope="module")
def scores(spark, data_root):
    return serviced.portfolio_scores(spark, f"{data_root}/sf0.01").cache()


def test_scores_within_range(scores):
    bad = scores.where(F.col("loan_score").isNotNull() & ~F.col("loan_score").between(170, 2850))
    assert bad.count() == 0


def test_grades_never_improve_as_scores_fall(scores):
    per_grade = {
        r.loan_final_grade: (r.lo, r.hi)
        for r in scores.where(F.col("loan_final_grade").isNotNull())
        .groupBy("loan_final_grade").agg(F.min("loan_score").alias("lo"), F.max("loan_score").alias("hi")).collect()
    }
    present = [g for g in GRADE_ORDER if g in per_grade]
    for better, worse in zip(present, present[1:]):
        assert per_grade[better][0] > per_grade[worse][1]


def test_null_score_means_null_grade(scores):
    assert scores.where(F.col("loan_score").isNull() != F.col("loan_final_grade").isNull()).count() == 0


def test_band_counts_add_up(spark, data_root, scores):
    bands = serviced.risk_bands(spark, f"{data_root}/sf0.01").agg(F.sum("row_count")).first()[0]
    assert bands == scores.count()


def test_result_does_not_depend_on_partitioning(spark, data_root):
    book = load_serviced_book(spark, f"{data_root}/sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows_of_spark(score_rows(book))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = rows_of_spark(score_rows(book))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    ok, msg = same_rows(one, many)
    assert ok, msg


def test_result_does_not_depend_on_ansi_mode(spark, data_root):
    from lendscore.queries import extract

    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        lenient = rows_of_spark(extract.cleaning_audit(spark, f"{data_root}/odd"))
        spark.conf.set("spark.sql.ansi.enabled", "true")
        strict = rows_of_spark(extract.cleaning_audit(spark, f"{data_root}/odd"))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    ok, msg = same_rows(lenient, strict)
    assert ok, msg


def test_flagship_plan_is_jvm_only_and_pruned(spark, data_root):
    df = serviced.portfolio_scores(spark, f"{data_root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    formatted = buf.getvalue()
    read_schemas = [line for line in formatted.splitlines() if line.startswith("ReadSchema")]
    assert read_schemas
    assert not any("emp_title" in line for line in read_schemas)


def test_transforms_start_no_job(spark, data_root):
    tracker = spark.sparkContext.statusTracker()
    before = len(tracker.getJobIdsForGroup(None))
    serviced.portfolio_scores(spark, f"{data_root}/sf0.01")
    serviced.evaluation_report(spark, f"{data_root}/sf0.01")
    assert len(tracker.getJobIdsForGroup(None)) == before
