"""Queries over the serviced book: quality, profiling, scoring and reports."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore.functions.scorecard import FLAT
from lendscore.operators import approx, cards, dependencies, drift, profiling, reporting, rolls, schedule, scoring, separation
from lendscore.operators.clean import fill_zero as fill_zero_op
from lendscore.operators.clean import forward_fill, impute_mean as impute_mean_op
from lendscore.operators.keys import key_counts
from lendscore.plans import portfolio
from lendscore.queries.common import run_root, table
from lendscore.schemas import REQUIRED_COLUMNS, SERVICED_TABLES
from lendscore.session import fresh_path
from lendscore.sources.catalog import ensure_database
from lendscore.sources.tables import ServicedBook, load_serviced_book, read_as_stored


def book(spark: SparkSession, data_dir: str) -> ServicedBook:
    return load_serviced_book(spark, data_dir)


def portfolio_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower-grain scores under the default card (lazy, not saved)."""
    return scoring.score_rows(book(spark, data_dir), FLAT)


def grouped_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct rows of :func:`portfolio_scores` with their number of copies, for reports."""
    return scoring.score_groups(book(spark, data_dir), FLAT)


# ---------------------------------------------------------------- quality

def quality_gate(spark: SparkSession, data_dir: str, min_rows: int = 1) -> DataFrame:
    """Row-count and required-column checks of the five serviced tables."""
    tables = {name: read_as_stored(spark, data_dir, name) for name in SERVICED_TABLES.values()}
    return profiling.quality_gate(tables, REQUIRED_COLUMNS, min_rows)


def duplicate_borrowers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrower keys on more than one borrower row, with their row count."""
    return key_counts(table(spark, data_dir, "borrowers"), "member_id").where(F.col("row_count") > 1)


def exclude_duplicate_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in and out of each serviced table once repeated borrowers are removed."""
    b = book(spark, data_dir)
    filtered, bad = scoring.exclude_duplicate_members(b)
    names = list(SERVICED_TABLES.values())

    def measure(df: DataFrame, name: str, what: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("value")).select(
            F.lit(name).alias("table_name"), F.lit(what).alias("measure"), "value"
        )

    counts = bad.agg(F.count(F.lit(1)).alias("value")).select(
        F.inline(F.array(*[
            F.struct(F.lit(n).alias("table_name"), F.lit("bad_members").alias("measure"), F.col("value").alias("value"))
            for n in names
        ]))
    )
    for role, name in SERVICED_TABLES.items():
        counts = counts.unionByName(measure(getattr(b, role), name, "rows_in"))
        counts = counts.unionByName(measure(getattr(filtered, role), name, "rows_out"))
    def pick(m: str):
        return F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m)

    return counts.groupBy("table_name").agg(pick("rows_in"), pick("rows_out"), pick("bad_members"))


def inconsistent_repayments(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.inconsistent_repayments(table(spark, data_dir, "repayment_totals"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ("loan_amount", "funded_amount", "loan_term_years", "intrest_rate", "monthly_installment")
    return profiling.describe_columns(table(spark, data_dir, "loan_book"), cols)


def fill_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    details = table(spark, data_dir, "public_record_details")
    return fill_zero_op(details, ["pub_rec", "pub_rec_bankruptcies", "inq_last_6mths"])


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    rep = table(spark, data_dir, "repayment_totals")
    cols = ["total_principal_received", "total_intrest_received", "total_late_fee_received",
            "total_payment_received", "last_payment_amount"]
    return impute_mean_op(rep, cols)


def forward_fill_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message's payment amount, carried forward from the loan's latest earlier message that has one."""
    from lendscore.plans.upsert import distinct_messages

    msgs = distinct_messages(table(spark, data_dir, "status_updates"))
    filled = forward_fill(
        msgs.select("update_id", "loan_id", "reported_at", "payment_amount"),
        ["payment_amount"], ["loan_id"], ["reported_at", "update_id"], flag="filled",
        split_by=F.to_date("reported_at"),
    )
    return filled.select("update_id", "loan_id", "reported_at", "payment_amount", "filled")


# ---------------------------------------------------------------- scoring stages

def subgrade_points(spark: SparkSession, data_dir: str) -> DataFrame:
    from lendscore.functions import rules
    from lendscore.functions.scorecard import STEPPED

    pairs = table(spark, data_dir, "borrowers").select("grade", "sub_grade").distinct()
    return pairs.select(
        "grade", "sub_grade",
        rules.grade_pts(F.col("grade"), F.col("sub_grade"), FLAT.params()).alias("flat_pts"),
        rules.grade_pts(F.col("grade"), F.col("sub_grade"), STEPPED.params()).alias("stepped_pts"),
    )


def payment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.payment_history(book(spark, data_dir))


def default_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.default_history(book(spark, data_dir))


def financial_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.financial_health(book(spark, data_dir))


def score_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: score the serviced book, save the scores as Parquet and return them as saved."""
    paths = {name: f"{data_dir.rstrip('/')}/{name}.parquet" for name in SERVICED_TABLES.values()}
    run = portfolio.score_portfolio(spark, paths=paths, output_path=run_root(spark, data_dir, "scores"))
    return run.scores


def score_spotless_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_rows(book(spark, data_dir), FLAT, spotless=True)


def score_loans_per_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_loans(book(spark, data_dir))


def rule_points_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.rule_points_breakdown(book(spark, data_dir))


def validate_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.validate_scorecards(table(spark, data_dir, "scorecards"))


def score_custom_card(spark: SparkSession, data_dir: str) -> DataFrame:
    return cards.score_custom_cards(book(spark, data_dir), table(spark, data_dir, "scorecards"))


# ---------------------------------------------------------------- reports

def grade_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.grade_distribution(grouped_scores(spark, data_dir))


def score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.score_statistics(grouped_scores(spark, data_dir))


def criteria_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.criteria_by_grade(grouped_scores(spark, data_dir))


def high_risk_loans(spark: SparkSession, data_dir: str, threshold: str = "D") -> DataFrame:
    return reporting.high_risk_loans(portfolio_scores(spark, data_dir), threshold)


def low_risk_loans(spark: SparkSession, data_dir: str, threshold: str = "B") -> DataFrame:
    return reporting.low_risk_loans(portfolio_scores(spark, data_dir), threshold)


def loans_by_grade(spark: SparkSession, data_dir: str, grades=("C",)) -> DataFrame:
    return reporting.loans_by_grade(portfolio_scores(spark, data_dir), grades)


def risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.risk_bands(grouped_scores(spark, data_dir))


def member_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.member_summary(grouped_scores(spark, data_dir))


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.evaluation_report(grouped_scores(spark, data_dir))


def export_metrics(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    report = reporting.evaluation_report(grouped_scores(spark, data_dir))
    return portfolio.export_metrics(report, run_root(spark, data_dir, f"metrics_{fmt}"), fmt)


def _loan_scores_with(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_loans(book(spark, data_dir), extra=("loan_purpose", "issue_date"))


def grade_by_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    return reporting.grade_mix(_loan_scores_with(spark, data_dir), "loan_purpose")


def grade_by_issue_year(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = _loan_scores_with(spark, data_dir).withColumn("issue_year", reporting.issue_year(F.col("issue_date")))
    return reporting.grade_mix(scored, "issue_year").select("issue_year", "loan_final_grade", "loans", "avg_score")


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.counted_quantiles(grouped_scores(spark, data_dir), "loan_score", scoring.COPIES)


def repayment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest status messages into the stored repayment table and return it."""
    from lendscore.plans import upsert
    from lendscore.queries.common import database_name

    db = database_name(data_dir)
    ensure_database(spark, db)
    return upsert.upsert_repayments(
        spark,
        f"{db}.repayments_upserted",
        run_root(spark, data_dir, "repayments_upserted"),
        table(spark, data_dir, "repayment_totals"),
        table(spark, data_dir, "status_updates"),
        table(spark, data_dir, "loan_book"),
    )


def grade_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many loans the status messages move from each grade to each other."""
    from lendscore.plans import upsert

    before = book(spark, data_dir)
    after = upsert.book_after_messages(before, table(spark, data_dir, "status_updates"))
    return reporting.grade_migration(scoring.score_loans(before), scoring.score_loans(after))


def cash_flow_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal and interest that the serviced loans owe by contract in each month."""
    return schedule.cash_flow_schedule(table(spark, data_dir, "loan_book"))


def rule_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each scoring rule's points tell repaid loans from lost ones."""
    return separation.rule_separation(scoring.loan_grain_points(scoring.loan_grain_inputs(book(spark, data_dir))))


def vintage_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort performance of the serviced loans by issue year."""
    return reporting.vintage_performance(table(spark, data_dir, "loan_book"))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves between consecutive statuses of the same loan in the status feed (repeats count once)."""
    from lendscore.plans.upsert import distinct_messages

    return reporting.status_transitions(distinct_messages(table(spark, data_dir, "status_updates")))


def roll_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many serviced loans will be current, late, repaid or lost in each of the next twelve months."""
    from lendscore.plans.upsert import distinct_messages

    messages = distinct_messages(table(spark, data_dir, "status_updates"))
    return rolls.roll_rate_forecast(table(spark, data_dir, "loan_book"), messages)


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far a year of status messages shifts the portfolio's score distribution."""
    from lendscore.plans import upsert

    before = book(spark, data_dir)
    after = upsert.book_after_messages(before, table(spark, data_dir, "status_updates"))
    return drift.score_drift(scoring.score_loans(before), scoring.score_loans(after))


MONTH_ENDS = tuple(date(2019, month, monthrange(2019, month)[1]) for month in range(1, 13))


def portfolio_history(spark: SparkSession, data_dir: str, days: tuple[date, ...] = MONTH_ENDS) -> DataFrame:
    """The portfolio's grades on past days, from a stored history of each loan's reported states."""
    from lendscore.plans import history

    b, path = book(spark, data_dir), fresh_path(spark, "status_history")
    history.status_history(table(spark, data_dir, "status_updates"), b.loans).write.parquet(path)
    return history.portfolio_on(b, spark.read.schema(history.HISTORY_DDL).parquet(path), days)


def column_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns of the loan and borrower tables determine others, and how many rows break each rule."""
    found = [
        dependencies.column_dependencies(table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*")
        for name in ("loan_book", "borrowers")
    ]
    return found[0].unionByName(found[1])
