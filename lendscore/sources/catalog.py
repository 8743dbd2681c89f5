"""The session catalog: databases, external tables, views and snapshots.

Tables are registered ``USING parquet`` over existing folders, so dropping
one leaves its files in place, and every call can be repeated.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

# Tables that this process registered, by folder.
_registered: dict[str, set[str]] = {}

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check(name: str) -> str:
    for part in name.split("."):
        if not _NAME.match(part):
            raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _quote_path(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_database(spark: SparkSession, database: str) -> str:
    """Create the database unless the catalog has it.

    It gets a new folder in the warehouse: the folder of its name may still
    hold the tables of an earlier catalog, and no managed table can be created
    over existing files.
    """
    if not spark.catalog.databaseExists(_check(database)):
        folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}_{uuid.uuid4().hex}.db"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_quote_path(folder)}")
    return database


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table or view; an external table's files stay where they are."""
    if _is_view(spark, name):
        spark.sql(f"DROP VIEW IF EXISTS {_check(name)}")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {_check(name)}")


def _is_view(spark: SparkSession, name: str) -> bool:
    try:
        return spark.catalog.getTable(name).tableType == "VIEW"
    except Exception:
        return False


def read_current(spark: SparkSession, name: str) -> DataFrame:
    """Read a table as it is now, even if another session re-pointed it since this one last looked."""
    spark.catalog.refreshTable(_check(name))
    return spark.table(name)


def register_external_table(spark: SparkSession, name: str, path: str, ddl: str) -> DataFrame:
    """(Re)register ``name`` as a typed Parquet table over ``path`` without copying data."""
    drop_table(spark, name)
    spark.sql(f"CREATE TABLE {_check(name)} ({ddl}) USING parquet LOCATION {_quote_path(path)}")
    _registered.setdefault(path.rstrip("/"), set()).add(name)
    return read_current(spark, name)


def refresh_tables_at(spark: SparkSession, path: str) -> None:
    """After a folder's files were replaced: let the tables over it, and views over those, find the new ones."""
    for name in _registered.get(path.rstrip("/"), ()):
        if spark.catalog.tableExists(name):
            spark.catalog.refreshTable(name)


def publish_view(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """Create or replace a permanent view; it is re-planned on every read, so always current."""
    spark.sql(f"CREATE OR REPLACE VIEW {_check(name)} AS {select_sql}")
    return spark.table(name)


def publish_snapshot(df: DataFrame, name: str) -> DataFrame:
    """Materialise ``df`` as a managed table, replacing its whole content; reads are one scan."""
    df.write.mode("overwrite").format("parquet").option("compression", "zstd").saveAsTable(_check(name))
    return df.sparkSession.table(name)
