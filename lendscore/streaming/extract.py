"""Splitting extract files as they arrive in a watched folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscore.operators.split import split_extract
from lendscore.schemas import EXTRACT_DDL

RAW_TABLES = ("customers", "loans", "repayments", "defaulters")


def extract_stream(spark: SparkSession, folder: str, fmt: str = "parquet", files_per_batch: int | None = None) -> DataFrame:
    """New extract files of ``folder`` as a stream, read with the declared extract schema.

    CSV files must have exactly the declared columns in their order; others
    fail the stream instead of giving shifted values.  Load them with
    :func:`lendscore.sources.files.read_csv_by_name`.
    """
    reader = spark.readStream.schema(EXTRACT_DDL)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        return reader.options(header="true", enforceSchema="false", escape='"', ignoreLeadingWhiteSpace="false",
                              ignoreTrailingWhiteSpace="false").csv(folder)
    return reader.parquet(folder)


def batch_folder(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch={batch_id}"


def run_split_stream(stream: DataFrame, raw_root: str, checkpoint: str, available_now: bool = True):
    """Append each micro-batch's split tables to the raw zone; returns the started query.

    Each batch writes to its own ``batch=<id>`` folder in overwrite mode, so a
    batch replayed after a failure replaces its own output instead of adding
    rows twice, and the checkpoint makes a restart resume at the next file.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        parts = split_extract(batch)
        for table in RAW_TABLES:
            parts[table].write.mode("overwrite").parquet(batch_folder(raw_root, table, batch_id))

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_raw_table(spark: SparkSession, raw_root: str, table: str) -> DataFrame:
    """Every batch appended so far to one raw table."""
    return spark.read.parquet(f"{raw_root.rstrip('/')}/{table}").drop("batch")
