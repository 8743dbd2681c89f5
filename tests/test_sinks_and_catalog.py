"""Sinks and catalog objects: format checks, reruns, views that follow files, stale snapshots."""

import pytest
from lendscore.plans.portfolio import export_metrics
from lendscore.sources import catalog
from lendscore.sources.files import read_table, write_table
from lendscore.sources.tables import load_table_set


def test_unknown_format_writes_nothing(spark, tmp_path):
    df = spark.createDataFrame([("summary", "all", "rows", 1.0)], "section string, grp string, metric string, value double")
    target = tmp_path / "metrics"
    with pytest.raises(ValueError):
        export_metrics(df, str(target), "json")
    assert not target.exists()


def test_export_metrics_round_trip_and_rerun(spark, tmp_path):
    df = spark.createDataFrame(
        [("summary", "all", "rows", 3.0), ("grades", "A", "count", 3.0), ("risk", "low", "count", 3.0)],
        "section string, grp string, metric string, value double",
    )
    for fmt in ("parquet", "csv"):
        path = str(tmp_path / fmt)
        first = sorted(export_metrics(df, path, fmt).collect())
        again = sorted(export_metrics(df, path, fmt).collect())
        assert first == again
        assert {r.section for r in first} == {"summary", "grades"}


def test_table_set_needs_a_complete_source(spark):
    with pytest.raises(ValueError):
        load_table_set(spark)
    with pytest.raises(ValueError):
        load_table_set(spark, paths={"borrowers": "/nowhere"})


def test_external_table_survives_drop_and_rerun(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.createDataFrame([(1,), (2,)], "x int"), path, "parquet")
    catalog.ensure_database(spark, "cat_test")
    catalog.register_external_table(spark, "cat_test.t", path, "x int")
    catalog.register_external_table(spark, "cat_test.t", path, "x int")
    assert spark.table("cat_test.t").count() == 2
    catalog.drop_table(spark, "cat_test.t")
    assert read_table(spark, path, "parquet").count() == 2


def test_snapshot_beside_files_of_an_earlier_catalog(spark):
    rows = spark.createDataFrame([("m1",)], "member_id string")
    left = f"{spark.conf.get('spark.sql.warehouse.dir')}/left_test.db/snap"
    rows.write.parquet(left)
    catalog.ensure_database(spark, "left_test")
    for _ in range(2):
        assert catalog.publish_snapshot(rows, "left_test.snap").count() == 1
    assert spark.read.parquet(left).count() == 1


def _tables(spark, root, n_loans):
    cust = spark.createDataFrame([("m1",), ("m2",)], "member_id string")
    loans = spark.createDataFrame([(f"l{i}", "m1") for i in range(n_loans)], "loan_id string, member_id string")
    for name, df in {"c": cust, "l": loans}.items():
        write_table(df, f"{root}/{name}", "parquet")


def test_view_follows_files_and_snapshot_stays(spark, tmp_path):
    root = str(tmp_path)
    _tables(spark, root, 1)
    catalog.ensure_database(spark, "pub_test")
    catalog.register_external_table(spark, "pub_test.c", f"{root}/c", "member_id string")
    catalog.register_external_table(spark, "pub_test.l", f"{root}/l", "loan_id string, member_id string")
    sql = "SELECT c.member_id, l.loan_id FROM pub_test.c c LEFT JOIN pub_test.l l ON c.member_id = l.member_id"
    view = catalog.publish_view(spark, "pub_test.v", sql)
    snap = catalog.publish_snapshot(spark.sql(sql), "pub_test.s")
    assert view.count() == 2 and snap.count() == 2
    _tables(spark, root, 3)
    assert spark.table("pub_test.v").count() == 4
    assert catalog.read_current(spark, "pub_test.s").count() == 2
    catalog.publish_snapshot(spark.sql(sql), "pub_test.s")
    assert catalog.read_current(spark, "pub_test.s").count() == 4


def test_catalog_input_wins_over_paths(spark, data_root, tmp_path):
    from lendscore.schemas import SERVICED_TABLES

    data_dir = f"{data_root}/sf0.001"
    paths = {name: f"{data_dir}/{name}.parquet" for name in SERVICED_TABLES.values()}
    catalog.ensure_database(spark, "wins_test")
    tables = {}
    for name, path in paths.items():
        df = read_table(spark, path, "parquet")
        if name == "borrowers":
            df = df.limit(3)
        write_table(df, str(tmp_path / name), "parquet")
        spark.sql(f"DROP TABLE IF EXISTS wins_test.{name}")
        spark.sql(f"CREATE TABLE wins_test.{name} USING parquet LOCATION '{tmp_path / name}'")
        tables[name] = f"wins_test.{name}"
    book = load_table_set(spark, paths=paths, tables=tables)
    assert book.customers.count() == 3
    assert load_table_set(spark, paths=paths).customers.count() > 3


def test_repayment_upsert_rerun_changes_nothing(spark, data_root):
    from lendscore.queries import serviced
    from tests.compare import rows_of_spark, same_rows

    data_dir = f"{data_root}/sf0.001"
    first = rows_of_spark(serviced.repayment_upsert(spark, data_dir))
    again = rows_of_spark(serviced.repayment_upsert(spark, data_dir))
    ok, msg = same_rows(first, again)
    assert ok, msg
    assert len({r[0] for r in first}) == len(first)
