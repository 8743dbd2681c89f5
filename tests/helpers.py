"""Small in-memory books for rule tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from lendscore.schemas import SERVICED_DDL
from lendscore.sources.tables import ServicedBook, conform


def book_from_rows(spark: SparkSession, customers, loans, repayments, delinquencies, details) -> ServicedBook:
    """A serviced book from lists of dicts; missing columns read as NULL."""
    def frame(rows, role):
        ddl = SERVICED_DDL[role]
        if not rows:
            return spark.createDataFrame([], ddl)
        cols = sorted({k for r in rows for k in r})
        data = [tuple(r.get(c) for c in cols) for r in rows]
        df = spark.createDataFrame(data, _schema_for(cols, ddl))
        return conform(df, ddl)

    return ServicedBook(
        customers=frame(customers, "customers"),
        loans=frame(loans, "loans"),
        repayments=frame(repayments, "repayments"),
        delinquencies=frame(delinquencies, "delinquencies"),
        details=frame(details, "details"),
    )


def _schema_for(cols, ddl):
    from lendscore.schemas import struct_of
    from pyspark.sql.types import StructType

    full = struct_of(ddl)
    return StructType([full[c] for c in cols])
