"""Scoring runs over the serviced book: load, exclude, score, save, report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lendscore.functions.scorecard import FLAT, Scorecard
from lendscore.operators.reporting import evaluation_report, headline_metrics
from lendscore.operators.scoring import score_rows
from lendscore.sources.files import check_format, read_table, write_table
from lendscore.sources.tables import ServicedBook, load_table_set


@dataclass(frozen=True)
class ScoringRun:
    scores: DataFrame
    report: DataFrame


def score_portfolio(
    spark: SparkSession,
    paths: dict[str, str] | None = None,
    tables: dict[str, str] | None = None,
    output_path: str | None = None,
    card: Scorecard = FLAT,
    book: ServicedBook | None = None,
) -> ScoringRun:
    """Score and grade the serviced book and report on it.

    The five tables come from files or catalog tables (catalog wins; neither,
    or an incomplete set, is rejected before any work).  Borrowers repeated in
    the borrower table are excluded.  With ``output_path`` the scores are
    written once as Parquet and both the returned scores and the report read
    that output, so the scoring plan runs a single time.
    """
    if book is None:
        book = load_table_set(spark, paths=paths, tables=tables)
    scores = score_rows(book, card)
    if output_path is not None:
        write_table(scores, output_path, "parquet")
        scores = read_table(spark, output_path, "parquet")
    return ScoringRun(scores=scores, report=evaluation_report(scores))


REPORT_DDL = "section string, grp string, metric string, value double"


def export_metrics(report: DataFrame, output_path: str, fmt: str = "parquet") -> DataFrame:
    """Write the headline rows of an evaluation report and return them as read back.

    An unknown format raises before anything is written.
    """
    fmt = check_format(fmt)
    write_table(headline_metrics(report), output_path, fmt)
    return read_table(report.sparkSession, output_path, fmt, schema=REPORT_DDL)
