"""Model queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscore.operators.model import default_risk
from lendscore.sources.tables import load_serviced_book


def default_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default-risk model on the serviced book and return every loan's probability."""
    return default_risk(load_serviced_book(spark, data_dir))
