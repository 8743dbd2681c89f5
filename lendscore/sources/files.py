"""File sources and sinks: CSV and Parquet, read and written whole-folder.

CSV options are chosen so that a write followed by a read returns the same
values: no trimming of leading or trailing blanks, NULL written as ``\\N``
and empty text as a quoted empty field (so the two stay apart).

Files with line breaks inside values need ``multi_line=True``, which reads
each file in one task; without it a large file is read by many.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lendscore.schemas import struct_of
from lendscore.sources.catalog import refresh_tables_at

FORMATS = ("parquet", "csv")

NULL_MARKER = "\\N"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "escape": '"',
    "compression": "gzip",
}

# Borrower keys are long hexadecimal text, which takes half the room this way.
PARQUET_WRITE_OPTIONS = {"compression": "zstd"}

# A compressed CSV file, or one with line breaks inside values, is read by one task, so a file ends after this many rows.
ROWS_PER_CSV_FILE = 250_000

CSV_READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "escape": '"',
    "mode": "PERMISSIVE",
}


def check_format(fmt: str) -> str:
    fmt = (fmt or "").lower()
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; use one of {FORMATS}")
    return fmt


def read_csv_inferred(
    spark: SparkSession, path: str, header: bool = True, infer_schema: bool = True, multi_line: bool = False
) -> DataFrame:
    """Read CSV, letting the reader infer column types (an extra pass over the data)."""
    opts = dict(CSV_READ_OPTIONS, header=str(header).lower(), inferSchema=str(infer_schema).lower())
    return spark.read.options(**opts, multiLine=multi_line).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: str | StructType, multi_line: bool = False) -> DataFrame:
    """Read CSV against a declared schema bound by position.

    The file header is skipped, not matched, so declared names may differ from
    it; cells that do not parse as the declared type become NULL.
    """
    opts = dict(CSV_READ_OPTIONS, enforceSchema="true")
    return spark.read.schema(schema).options(**opts, multiLine=multi_line).csv(path)


def read_csv_by_name(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a folder of CSV deliveries whose columns are found by their header names.

    Files may order their columns differently and have further ones, which are
    ignored; a file that lacks a declared column is rejected, naming both.
    Empty cells are NULL, and so are cells that don't parse as their type.
    Each value must stay on one line.  Files with the same header are read
    together, each by as many tasks as its size asks for.
    """
    declared = schema if isinstance(schema, StructType) else struct_of(schema)
    reader = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    layouts: dict[tuple[str, ...], list[str]] = {}
    for file in sorted(map(unquote, spark.read.text(path).inputFiles())):
        header = tuple(spark.read.options(**reader).csv(file).columns)
        missing = [f.name for f in declared.fields if f.name not in header]
        if missing:
            raise ValueError(f"{file} lacks the declared column {', '.join(missing)}")
        layouts.setdefault(header, []).append(file)
    if not layouts:
        return spark.createDataFrame([], declared)
    parts = []
    for header, files in layouts.items():
        types = {f.name: f.dataType for f in declared.fields}
        found = StructType([StructField(name, types.get(name, StringType())) for name in header])
        rows = spark.read.schema(found).options(**reader).csv(files)
        parts.append(rows.select(*[
            F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in declared.fields
        ]))
    return reduce(DataFrame.unionByName, parts)


def read_table(
    spark: SparkSession, path: str, fmt: str | None = None, schema: str | StructType | None = None
) -> DataFrame:
    """Read a Parquet or CSV table; the format defaults to the path's suffix."""
    if fmt is None:
        fmt = "parquet" if path.rstrip("/").endswith("parquet") else "csv"
    fmt = check_format(fmt)
    if fmt == "parquet":
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    if schema is not None:
        return read_csv_typed(spark, path, schema)
    return read_csv_inferred(spark, path)


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    header: bool = True,
    num_files: int | None = None,
) -> str:
    """Write ``df`` to ``path``, replacing earlier output; tables registered over it show the new files at once.

    ``num_files`` asks for a fixed number of part files; it repartitions the
    data, so use it only for small outputs.  Unknown formats raise before
    anything is written.
    """
    fmt = check_format(fmt)
    if num_files is not None:
        df = df.repartition(num_files)
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.options(**PARQUET_WRITE_OPTIONS).parquet(path)
    else:
        opts = dict(CSV_WRITE_OPTIONS, header=str(header).lower())
        if num_files is None:
            opts["maxRecordsPerFile"] = ROWS_PER_CSV_FILE
        writer.options(**opts).csv(path)
    refresh_tables_at(df.sparkSession, path)
    return path
