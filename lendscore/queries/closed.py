"""Queries over closed loans and their payments, to learn from how loans ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscore.operators import fitting, outcomes, returns
from lendscore.queries.common import table


def default_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """How old loans are when they are lost or repaid, per grade."""
    return outcomes.default_timing(table(spark, data_dir, "closed_loans"))


def fit_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point bands of six scoring rules, learned from closed loans."""
    return fitting.fit_scorecard(table(spark, data_dir, "closed_loans"))


def loan_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly return that each closed loan earned."""
    return returns.loan_yield(table(spark, data_dir, "closed_loans"), table(spark, data_dir, "loan_payments"))


def allocate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each closed loan's money was interest, principal or overpaid."""
    return returns.allocate_payments(table(spark, data_dir, "closed_loans"), table(spark, data_dir, "loan_payments"))
