"""Shared helpers for the named queries."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from lendscore.session import work_path
from lendscore.sources.tables import read_dataset_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_dataset_table(spark, data_dir, name)


def data_tag(data_dir: str) -> str:
    """A short stable tag per data folder, so runs over different folders never share outputs."""
    return hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]


def run_root(spark: SparkSession, data_dir: str, job: str) -> str:
    return work_path(spark, "runs", data_tag(data_dir), job)


def database_name(data_dir: str) -> str:
    return f"lending_{data_tag(data_dir)}"
