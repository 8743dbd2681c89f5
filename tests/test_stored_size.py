"""What the zones store and shuffle: bounded CSV files, compressed tables, and no second shuffle of wide rows."""

from pyspark.sql import functions as F

from lendscore.functions.keys import packed_key, unpacked_key
from lendscore.operators.clean import clean_customers
from lendscore.operators.keys import exclude_keys_in_place
from lendscore.plans import zones as Z
from lendscore.sources import catalog, files


def test_csv_files_are_bounded_however_large_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "ROWS_PER_CSV_FILE", 10)
    rows = spark.range(95).selectExpr("id", "concat('a\n', id) as note").coalesce(1)
    path = files.write_table(rows, str(tmp_path / "t"), "csv")
    back = files.read_csv_typed(spark, path, "id long, note string", multi_line=True)
    assert len(back.inputFiles()) == 10
    assert sorted(back.collect()) == sorted(rows.collect())


def test_quarantine_lists_are_compressed_and_complete(spark, tmp_path):
    zones = Z.Zones(str(tmp_path))
    members = {"customers": ["a", "a", "b", None, None], "delinquencies": ["b", "c", "c"], "record_details": ["d"]}
    cleaned = {name: spark.createDataFrame([(m,) for m in found], "member_id string") for name, found in members.items()}
    listed = Z.quarantine_zone(spark, zones, cleaned, "stored_size_test")
    assert {r[0] for r in listed.collect()} == {"a", "c", None} and listed.count() == 3
    assert all(f.endswith(".csv.gz") for f in listed.inputFiles())
    assert sorted(str(r[0]) for r in spark.read.parquet(zones.cleaned_new("customers")).collect()) == ["None", "None", "b"]


def test_packed_keys_stand_for_any_text(spark):
    texts = ["ab" * 32, "AB" * 32, "abc", "", "ab\n", "\x01ab", "é", "0", "00", None]
    rows = spark.createDataFrame([(t,) for t in texts], "k string").select("k", packed_key(F.col("k")).alias("p"))
    found = rows.select("k", unpacked_key(F.col("p")), F.octet_length("p")).collect()
    assert [r[1] for r in found] == texts and found[0][2] == 33
    assert rows.select("p").distinct().count() == len(texts)


def test_borrower_rows_are_shuffled_with_packed_keys(spark):
    columns = "member_id emp_title emp_length home_ownership annual_inc addr_state zip_code country grade sub_grade verification_status " \
        "tot_hi_cred_lim application_type annual_inc_joint verification_status_joint"
    raw = spark.createDataFrame([("ab" * 32, *["1"] * 14)] * 2, ", ".join(f"{c} string" for c in columns.split()))
    cleaned = clean_customers(raw)
    assert [r.member_id for r in cleaned.collect()] == ["ab" * 32]
    assert "unhex" in cleaned._jdf.queryExecution().optimizedPlan().toString()


def test_snapshots_are_compressed_as_other_tables_are(spark):
    catalog.ensure_database(spark, "stored_size_test")
    saved = catalog.publish_snapshot(spark.range(9), "stored_size_test.snapshot")
    assert saved.count() == 9 and all(".zstd." in f for f in saved.inputFiles())


def test_only_rows_that_may_be_listed_are_shuffled(spark):
    rows = spark.range(20_000).selectExpr("id", "if(id % 7 = 0, null, sha2(cast(id % 9000 as string), 256)) as k")
    bad = spark.range(0, 9000, 10).selectExpr("sha2(cast(id as string), 256) as k").unionByName(rows.where("k is null").select("k").limit(1))
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        kept = exclude_keys_in_place(rows, bad, "k")
        assert sorted(r.id for r in kept.collect()) == [k for k in range(20_000) if k % 7 == 0 or k % 9000 % 10]
        sides = kept._jdf.queryExecution().executedPlan().children()
        compared, in_place = sides.apply(0).toString(), sides.apply(1).toString()
        assert "SortMergeJoin" in compared and "BroadcastHashJoin" in compared
        assert "SortMergeJoin" not in in_place and "BroadcastHashJoin" in in_place
        assert exclude_keys_in_place(rows, bad.limit(0), "k").count() == 20_000
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
