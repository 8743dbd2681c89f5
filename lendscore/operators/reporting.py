"""Portfolio reports over scored rows.

Most reports derive from :func:`grade_rollup`, one partially aggregated pass
over the scores that leaves at most seven rows (grades A-F and unscored).
Shares, bands and per-grade averages are then computed on that tiny table,
so a whole evaluation report costs one scan of the scores.
Averages of decimals are exact (sum / count) before half-even rounding.

Scores may come as full rows or as distinct rows with a ``copies`` column that
says how many rows each stands for; both give the same report.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscore.operators.scoring import COPIES

GRADES = ("A", "B", "C", "D", "E", "F")
UNSCORED = "unscored"

# Type of exact sums of score parts.
TOTAL = "decimal(28,4)"

PARTS = {
    "avg_payment_history": "payment_history_pts",
    "avg_defaulter_history": "defaulters_history_pts",
    "avg_financial_health": "financial_health_pts",
    "avg_total_score": "loan_score",
}

RISK_BANDS = (
    ("low", ("A", "B")),
    ("medium", ("C",)),
    ("high", ("D", "E", "F")),
)


def grade_label(c: Column) -> Column:
    return F.coalesce(c, F.lit(UNSCORED))


def _rows(scores: DataFrame, having: str | None = None) -> Column:
    """How many score rows there are, or how many with a value in the column ``having``."""
    copies = F.col(COPIES) if COPIES in scores.columns else F.lit(1).cast("bigint")
    if having is not None:
        copies = F.when(F.col(having).isNotNull(), copies)
    return F.coalesce(F.sum(copies), F.lit(0).cast("bigint"))


def _total(scores: DataFrame, col: str) -> Column:
    """Exact sum of a score column over all rows."""
    if COPIES not in scores.columns:
        return F.sum(col).cast(TOTAL)
    return F.sum((F.col(col) * F.col(COPIES).cast("decimal(18,0)")).cast(TOTAL)).cast(TOTAL)


def _mean(total: Column, n: Column) -> Column:
    """sum / count to 8 places; NULL without values."""
    return F.when(n > 0, (total / n.cast("decimal(20,0)")).cast("decimal(22,8)")).cast("double")


def grade_rollup(scores: DataFrame) -> DataFrame:
    """Per final grade (NULL as 'unscored'): row count and exact sums, counts, min and max of the parts."""
    aggs = [_rows(scores).alias("row_count")]
    for col in PARTS.values():
        aggs += [_total(scores, col).alias(f"sum_{col}"), _rows(scores, col).alias(f"n_{col}")]
    aggs += [F.min("loan_score").alias("min_score"), F.max("loan_score").alias("max_score")]
    return scores.groupBy(grade_label(F.col("loan_final_grade")).alias("loan_final_grade")).agg(*aggs)


def grade_counts(scores: DataFrame) -> DataFrame:
    """Rows per final grade, NULL as 'unscored' (needs only the grade column)."""
    return scores.groupBy(grade_label(F.col("loan_final_grade")).alias("loan_final_grade")).agg(
        _rows(scores).alias("row_count")
    )


def _percent(count: Column, total: Column) -> Column:
    """100 x count / total, rounded half-to-even to 2 places; NULL when total is 0."""
    exact = count.cast("decimal(20,0)") * F.lit(100) / total.cast("decimal(20,0)")
    return F.when(total > 0, F.bround(exact, 2)).cast("decimal(5,2)")


def _exact_avg(total: Column, n: Column) -> Column:
    """sum / count with enough scale that half-even rounding to 2 places is exact."""
    return F.when(n > 0, F.bround(total / n.cast("decimal(20,0)"), 2)).cast("decimal(18,2)")


def grade_distribution(scores: DataFrame) -> DataFrame:
    """Rows per final grade with the share of all rows."""
    r = grade_counts(scores)
    total = F.sum("row_count").over(Window.partitionBy())
    return r.select("loan_final_grade", "row_count", _percent(F.col("row_count"), total).alias("percent"))


def score_statistics(scores: DataFrame) -> DataFrame:
    """Mean, minimum and maximum of the non-NULL loan scores (NULL when there are none)."""
    return scores.agg(
        _mean(_total(scores, "loan_score"), _rows(scores, "loan_score")).alias("mean_score"),
        F.min("loan_score").alias("min_score"),
        F.max("loan_score").alias("max_score"),
    )


def _criteria_from(r: DataFrame) -> DataFrame:
    return r.select(
        "loan_final_grade",
        "row_count",
        *[_exact_avg(F.col(f"sum_{c}"), F.col(f"n_{c}")).alias(name) for name, c in PARTS.items()],
    )


def criteria_by_grade(scores: DataFrame) -> DataFrame:
    """Per final grade: row count and the averages of each part and of the total score."""
    return _criteria_from(grade_rollup(scores))


def _grade_index(grade: str) -> int:
    if grade not in GRADES:
        raise ValueError(f"grade must be one of {GRADES}, not {grade!r}")
    return GRADES.index(grade)


def high_risk_loans(scores: DataFrame, threshold: str = "D") -> DataFrame:
    """Rows graded ``threshold`` or worse; NULL grades never qualify."""
    return scores.where(F.col("loan_final_grade").isin(list(GRADES[_grade_index(threshold):])))


def low_risk_loans(scores: DataFrame, threshold: str = "B") -> DataFrame:
    """Rows graded ``threshold`` or better; NULL grades never qualify."""
    return scores.where(F.col("loan_final_grade").isin(list(GRADES[: _grade_index(threshold) + 1])))


def loans_by_grade(scores: DataFrame, grades: Iterable[str] = ("C",)) -> DataFrame:
    """Rows whose grade equals one of ``grades`` exactly; an empty list gives no rows."""
    grades = list(grades)
    if not grades:
        return scores.where(F.lit(False))
    return scores.where(F.col("loan_final_grade").isin(grades))


def _bands_from(r: DataFrame) -> DataFrame:
    sums = [
        F.coalesce(F.sum(F.when(F.col("loan_final_grade").isin(list(g)), F.col("row_count"))), F.lit(0)).alias(name)
        for name, g in RISK_BANDS
    ]
    sums.append(
        F.coalesce(F.sum(F.when(F.col("loan_final_grade") == UNSCORED, F.col("row_count"))), F.lit(0)).alias(UNSCORED)
    )
    sums.append(F.coalesce(F.sum("row_count"), F.lit(0)).alias("__total"))
    agg = r.agg(*sums)
    bands = [name for name, _ in RISK_BANDS] + [UNSCORED]
    return agg.select(F.inline(F.array(*[
        F.struct(
            F.lit(b).alias("risk_band"),
            F.col(b).cast("bigint").alias("row_count"),
            _percent(F.col(b), F.col("__total")).alias("percent"),
        )
        for b in bands
    ])))


def risk_bands(scores: DataFrame) -> DataFrame:
    """Always four rows: low (A, B), medium (C), high (D-F) and unscored, with count and share."""
    return _bands_from(grade_counts(scores))


def member_summary(scores: DataFrame) -> DataFrame:
    """Per borrower: distinct scores, their average, min and max, and the sorted distinct grades."""
    return scores.groupBy("member_id").agg(
        F.count_distinct("loan_score").alias("total_loan_scores"),
        _mean(_total(scores, "loan_score"), _rows(scores, "loan_score")).alias("avg_member_score"),
        F.min("loan_score").alias("min_member_score"),
        F.max("loan_score").alias("max_member_score"),
        F.sort_array(F.collect_set("loan_final_grade")).alias("grades"),
    )


def _metric(section: str, grp: Column | str, metric: str, value: Column) -> Column:
    g = F.lit(grp) if isinstance(grp, str) else grp
    return F.struct(
        F.lit(section).alias("section"), g.alias("grp"), F.lit(metric).alias("metric"),
        value.cast("double").alias("value"),
    )


def _in_grades(grades):
    wanted = list(grades)
    return lambda x: x["loan_final_grade"].isin(wanted)


def evaluation_report(scores: DataFrame) -> DataFrame:
    """The evaluation report as (section, grp, metric, value).

    Sections: summary (row total), grades (count and percent per grade),
    statistics (mean, min and max score), risk (count and percent per band)
    and criteria (per-grade averages).  The scores are scanned once: the
    grade rollup (at most seven rows) is gathered into one row and every
    section is derived from it with array functions, so no part of the
    scoring plan runs twice.
    """
    r = grade_rollup(scores)
    g = F.col("g")
    one = r.agg(F.sort_array(F.collect_list(F.struct(*r.columns))).alias("g"))

    def total_of(field: str, dtype: str, arr: Column = g) -> Column:
        return F.aggregate(
            arr, F.lit(0).cast(dtype), lambda acc, x: (acc + F.coalesce(x[field], F.lit(0))).cast(dtype)
        )

    rows = total_of("row_count", "bigint")
    scored = total_of("n_loan_score", "bigint")
    score_sum = total_of("sum_loan_score", TOTAL)
    summary = F.array(_metric("summary", "all", "rows", rows))
    grades = F.flatten(F.transform(g, lambda x: F.array(
        _metric("grades", x["loan_final_grade"], "count", x["row_count"]),
        _metric("grades", x["loan_final_grade"], "percent", _percent(x["row_count"], rows)),
    )))
    stats = F.array(
        _metric("statistics", "all", "mean_score", _mean(score_sum, scored)),
        _metric("statistics", "all", "min_score", F.array_min(F.transform(g, lambda x: x["min_score"]))),
        _metric("statistics", "all", "max_score", F.array_max(F.transform(g, lambda x: x["max_score"]))),
    )
    risk_parts = []
    for band, members in [*RISK_BANDS, (UNSCORED, (UNSCORED,))]:
        in_band = F.filter(g, _in_grades(members))
        count = total_of("row_count", "bigint", in_band)
        risk_parts += [
            _metric("risk", band, "count", count),
            _metric("risk", band, "percent", _percent(count, rows)),
        ]
    risk = F.array(*risk_parts)
    criteria = F.flatten(F.transform(g, lambda x: F.array(
        _metric("criteria", x["loan_final_grade"], "row_count", x["row_count"]),
        *[
            _metric("criteria", x["loan_final_grade"], name, _exact_avg(x[f"sum_{col}"], x[f"n_{col}"]))
            for name, col in PARTS.items()
        ],
    )))
    return one.select(F.inline(F.concat(summary, grades, stats, risk, criteria)))


HEADLINE_SECTIONS = ("summary", "statistics", "grades")


def headline_metrics(report: DataFrame) -> DataFrame:
    """The rows of an evaluation report worth exporting: totals, statistics and grade mix."""
    return report.where(F.col("section").isin(list(HEADLINE_SECTIONS)))


ISSUE_MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"


def issue_year(c: Column) -> Column:
    """The year of a 'Mon-YYYY' issue date; NULL when the text is not of that form."""
    pattern = rf"^({ISSUE_MONTHS})-([0-9]{{4}})\z"
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, 2).cast("int"))


def grade_mix(scores: DataFrame, by: Column | str) -> DataFrame:
    """Rows and average score per (attribute, final grade); NULLs are their own groups."""
    key = F.col(by) if isinstance(by, str) else by
    return scores.groupBy(key, F.col("loan_final_grade")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg("loan_score").cast("double").alias("avg_score"),
    )


def vintage_performance(loans: DataFrame) -> DataFrame:
    """Per issue-year cohort: loans, funded amount, average rate and the charged-off or defaulted share.

    A loan counts as bad when its lower-cased status mentions 'charged off' or
    'default'; the share is a percent rounded half-to-even to 2 places and
    NULL for a cohort without loans with a known status.
    """
    status = F.lower(F.col("loan_status"))
    bad = status.contains("charged off") | status.contains("default")
    by_year = loans.groupBy(issue_year(F.col("issue_date")).alias("issue_year")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum("funded_amount").alias("funded_amount"),
        F.avg("intrest_rate").alias("avg_interest_rate"),
        F.count_if(F.coalesce(bad, F.lit(False))).alias("bad_loans"),
        F.count("loan_status").alias("__known"),
    )
    return by_year.select(
        "issue_year", "loans", "funded_amount", "avg_interest_rate", "bad_loans",
        _percent(F.col("bad_loans"), F.col("__known")).alias("bad_share"),
    )


def status_transitions(messages: DataFrame, split_by: Column | None = None) -> DataFrame:
    """How often loans moved from one status to another between consecutive messages.

    ``messages`` holds one row per message (update_id, loan_id, reported_at,
    loan_status); consecutive means ordered by reported_at, then update_id,
    within a loan.  One row per (from_status, to_status) that differ (NULL
    being a value), with the number of such moves and of loans making them.
    """
    from lendscore.operators.clean import previous_value

    split = split_by if split_by is not None else F.to_date("reported_at")
    paired = previous_value(
        messages.select("update_id", "loan_id", "reported_at", "loan_status"),
        "loan_status", ["loan_id"], ["reported_at", "update_id"], split, name="from_status",
    )
    moves = paired.where(F.col("has_from_status") & ~F.col("from_status").eqNullSafe(F.col("loan_status")))
    return moves.groupBy("from_status", F.col("loan_status").alias("to_status")).agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("loan_id").alias("loans")
    )


def grade_migration(before: DataFrame, after: DataFrame) -> DataFrame:
    """Loans per pair of grades in two loan-grain scorings, and their mean change of score.

    A loan that one scoring leaves out, or gives no grade, is ``unscored`` there.
    """
    def graded(scores: DataFrame, when: str) -> DataFrame:
        return scores.select(
            "loan_id", F.col("loan_score").alias(f"score_{when}"), F.col("loan_final_grade").alias(f"grade_{when}")
        )

    both = graded(before, "before").join(graded(after, "after"), "loan_id", "full_outer")
    change = F.col("score_after") - F.col("score_before")
    return both.groupBy(
        *[F.coalesce(F.col(c), F.lit("unscored")).alias(c) for c in ("grade_before", "grade_after")]
    ).agg(F.count("*").alias("loans"), F.try_divide(F.sum(change).cast("double"), F.count(change)).alias("avg_change"))
