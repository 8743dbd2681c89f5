"""Stored state comes to the same whatever stops and repeated calls lie between its writes."""

import uuid

import pytest

from lendscore.plans import upsert
from lendscore.schemas import REPAYMENT_TOTALS_DDL, STATUS_UPDATES_DDL, LOAN_BOOK_DDL
from lendscore.sources.tables import conform, load_table_set
from lendscore.streaming import status
from tests.compare import rows_of_spark


def messages(spark, rows):
    """Made-up messages: update_id, loan_id, day reported, day received, status, payment."""
    made = spark.createDataFrame(rows, "update_id long, loan_id string, r int, d int, loan_status string, payment_amount double")
    at = "timestamp_ntz'2019-01-01' + make_dt_interval({})"
    made = made.selectExpr("*", f"{at.format('r')} as reported_at", f"{at.format('d')} as received_at")
    return conform(made, STATUS_UPDATES_DDL)


@pytest.fixture
def place(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS stops_test")

    def fresh():
        tag = uuid.uuid4().hex[:8]
        kinds = ("messages", "status")
        return {k: f"stops_test.{k}_{tag}" for k in kinds}, {k: str(tmp_path / tag / k) for k in kinds}, str(tmp_path / tag / "changes")

    return fresh


def test_upsert_in_parts_equals_one_call(spark, tmp_path):
    spark.sql("CREATE DATABASE IF NOT EXISTS stops_test")
    loans = conform(spark.createDataFrame([("A",), ("B",)], "loan_id string"), LOAN_BOOK_DDL)
    totals = conform(spark.createDataFrame([("A", 7.0)], "loan_id string, last_payment_amount double"), REPAYMENT_TOTALS_DDL)
    rows = [(1, "A", 5, 5, "Current", 100.0), (2, "A", 3, 6, "Current", 50.0), (3, "A", 9, 9, "Current", None), (4, "B", 1, 1, "Current", None)]

    def merged(parts):
        name, root = f"stops_test.u_{uuid.uuid4().hex[:8]}", str(tmp_path / uuid.uuid4().hex)
        for part in parts:
            out = upsert.upsert_repayments(spark, name, root, totals, messages(spark, part), loans, 2)
        return sorted(rows_of_spark(out), key=str)

    whole = merged([rows])
    assert {r[0]: r[5] for r in whole} == {"A": 100.0, "B": None}
    assert merged([rows[:1], rows[1:]]) == merged([rows[2:], rows[:2]]) == merged([rows[1:3], rows]) == whole


def test_missing_required_column_is_named(spark, tmp_path):
    paths = {}
    for name in ("borrowers", "loan_book", "repayment_totals", "delinquency_records", "public_record_details"):
        paths[name] = str(tmp_path / f"{name}.parquet")
        spark.createDataFrame([("m",)], "member_id string").write.parquet(paths[name])
    with pytest.raises(ValueError, match="borrowers.parquet lacks the required column home_ownership"):
        load_table_set(spark, paths=paths)
