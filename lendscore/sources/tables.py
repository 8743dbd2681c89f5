"""Loading the five serviced tables that scoring reads.

Tables come from files (Parquet, or CSV with a header) or from named catalog
tables.  Either way they are conformed to the declared column names and types,
so CSV type inference cannot change what the rules see.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscore.schemas import DATASET_DDL, REQUIRED_COLUMNS, SERVICED_DDL, SERVICED_TABLES, struct_of
from lendscore.sources.files import read_table


@dataclass(frozen=True)
class ServicedBook:
    """The serviced book: borrowers, loans, repayment totals and credit history."""

    customers: DataFrame
    loans: DataFrame
    repayments: DataFrame
    delinquencies: DataFrame
    details: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {role: getattr(self, role) for role in SERVICED_TABLES}


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the declared columns in order, cast to their declared types.

    Declared columns missing from ``df`` read as NULL; extra columns are dropped.
    """
    present = set(df.columns)
    cols = []
    for f in struct_of(ddl).fields:
        if f.name in present:
            c = F.col(f.name)
            if df.schema[f.name].dataType != f.dataType:
                c = c.try_cast(f.dataType) if f.dataType.typeName() != "timestamp_ntz" else c.cast(f.dataType)
            cols.append(c.alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_dataset_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder laid out as ``<data_dir>/<name>.parquet``.

    Known tables are read with their declared schema, which skips the job
    that would otherwise read every file footer to infer it.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    ddl = DATASET_DDL.get(name)
    reader = spark.read.schema(ddl) if ddl else spark.read
    return reader.parquet(path)


def read_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder with the columns its files really have, for checks of the data itself."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_serviced_book(spark: SparkSession, data_dir: str) -> ServicedBook:
    """The serviced book from a data folder of Parquet tables."""
    frames = {
        role: conform(read_dataset_table(spark, data_dir, name), SERVICED_DDL[role])
        for role, name in SERVICED_TABLES.items()
    }
    return ServicedBook(**frames)


def load_table_set(
    spark: SparkSession,
    paths: dict[str, str] | None = None,
    tables: dict[str, str] | None = None,
) -> ServicedBook:
    """Load the serviced book from file paths or catalog table names.

    Keys are the roles customers, loans, repayments, delinquencies and details
    (or the table names borrowers, loan_book, ...).  Catalog input wins when
    both are given; neither is an error, and so is an incomplete set or a table
    without a column that scoring needs, before any data is read.
    """
    source = tables if tables else paths
    if not source:
        raise ValueError("give the serviced tables as file paths or catalog table names")
    by_role = {}
    aliases = {name: role for role, name in SERVICED_TABLES.items()}
    for key, value in source.items():
        by_role[aliases.get(key, key)] = value
    missing = [r for r in SERVICED_TABLES if r not in by_role]
    if missing:
        raise ValueError(f"incomplete table set, missing: {', '.join(missing)}")
    frames = {}
    for role in SERVICED_TABLES:
        ref = by_role[role]
        df = spark.table(ref) if tables else read_table(spark, ref)
        absent = [name for name in REQUIRED_COLUMNS[SERVICED_TABLES[role]] if name not in df.columns]
        if absent:
            raise ValueError(f"{ref} lacks the required column {', '.join(absent)}")
        frames[role] = conform(df, SERVICED_DDL[role])
    return ServicedBook(**frames)
