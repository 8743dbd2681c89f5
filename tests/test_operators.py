"""Operator behaviour on small made-up tables: exclusion, cleaning, joins, reports, upserts."""

from decimal import Decimal

from pyspark.sql import functions as F

from lendscore.operators import clean, keys, reporting
from lendscore.operators.scoring import score_loans, score_rows
from tests.helpers import book_from_rows


def test_exclude_keys_anti_join_and_not_in(spark):
    df = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    bad = spark.createDataFrame([("a",), (None,)], "k string")
    assert sorted(r.k or "" for r in keys.exclude_keys(df, bad, "k").collect()) == ["", "b"]
    assert keys.exclude_keys(df, bad, "k", null_aware=True).count() == 0


def test_split_good_bad(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",)], "k string")
    bad, good = keys.split_good_bad(df, "k")
    assert [r.k for r in bad.collect()] == ["a"]
    assert [r.k for r in good.collect()] == ["b"]


def test_latest_distinct_row_ties(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1)
    df = spark.createDataFrame(
        [("x", t1, 1.0), ("x", t2, 2.0), ("x", t2, 2.0), ("y", t2, 1.0), ("y", t2, 3.0), ("z", t1, None)],
        "k string, at timestamp_ntz, v double",
    )
    got = {r.k: r.v for r in keys.latest_distinct_row(df, "k", "at").collect()}
    assert got == {"x": 2.0, "z": None}


def test_replicate_counts(spark):
    df = spark.createDataFrame([("a", 3), ("b", 1), ("c", 2500)], "k string, n bigint")
    out = keys.replicate(df, "n", block=1000).groupBy("k").count()
    assert {r.k: r["count"] for r in out.collect()} == {"a": 3, "b": 1, "c": 2500}


def test_impute_floor_mean_and_all_null(spark):
    raw = spark.createDataFrame(
        [("m1", "1 year", 1.0), ("m2", "10+ years", 1.0), ("m3", "n/a", 1.0), ("m3", "n/a", 1.0)],
        "member_id string, emp_length string, annual_inc double",
    )
    raw = raw.select(
        "member_id", F.lit(None).cast("string").alias("emp_title"), "emp_length",
        F.lit(None).cast("string").alias("home_ownership"), "annual_inc",
        F.lit(None).cast("string").alias("addr_state"), F.lit(None).cast("string").alias("zip_code"),
        F.lit("USA").alias("country"), F.lit(None).cast("string").alias("grade"),
        F.lit(None).cast("string").alias("sub_grade"), F.lit(None).cast("string").alias("verification_status"),
        F.lit(None).cast("double").alias("tot_hi_cred_lim"), F.lit("Individual").alias("application_type"),
        F.lit(None).cast("double").alias("annual_inc_joint"), F.lit(None).cast("string").alias("verification_status_joint"),
    )
    got = {r.member_id: r.emp_length for r in clean.clean_customers(raw).collect()}
    assert got == {"m1": 1, "m2": 10, "m3": 5}
    only_null = raw.where("member_id = 'm3'")
    assert [r.emp_length for r in clean.clean_customers(only_null).collect()] == [None]


def test_repair_and_drop_totals(spark):
    raw = spark.createDataFrame(
        [("a", 100.0, 10.0, 5.0, 0.0, 1.0, "0", "Jan-2019"), ("b", 0.0, 10.0, 0.0, 0.0, 1.0, None, "0.0"),
         ("c", 1.0, 1.0, 0.0, -3.0, 1.0, "Feb-2019", None)],
        "loan_id string, total_principal_received double, total_intrest_received double, "
        "total_late_fee_received double, total_payment_received double, last_payment_amount double, "
        "last_payment_date string, next_payment_date string",
    )
    got = {r.loan_id: (r.total_payment_received, r.last_payment_date) for r in clean.clean_repayments(raw).collect()}
    assert got == {"a": (115.0, None), "c": (-3.0, "Feb-2019")}


def test_delinquencies_keep_months_signal(spark):
    raw = spark.createDataFrame(
        [("m1", 0.0, 0.5), ("m2", 0.0, None), ("m3", 2.9, None)],
        "member_id string, delinq_2yrs double, mths_since_last_delinq double",
    ).withColumn("delinq_amnt", F.lit(0.0))
    got = {r.member_id: (r.delinq_2yrs, r.mths_since_last_delinq) for r in clean.clean_delinquencies(raw).collect()}
    assert got == {"m1": (0, 0), "m3": (2, None)}


def _two_loan_book(spark):
    # A made-up borrower with two loans, each with one repayment row.
    return book_from_rows(
        spark,
        customers=[dict(member_id="m1", home_ownership="RENT", grade="A", sub_grade="A1",
                        total_high_credit_limit=100000.0, annual_income=1.0)],
        loans=[dict(loan_id="l1", member_id="m1", funded_amount=1000.0, monthly_installment=100.0, loan_status="Current"),
               dict(loan_id="l2", member_id="m1", funded_amount=2000.0, monthly_installment=50.0, loan_status="Charged Off")],
        repayments=[dict(loan_id="l1", total_payment_received=600.0, last_payment_amount=100.0),
                    dict(loan_id="l2", total_payment_received=100.0, last_payment_amount=10.0)],
        delinquencies=[dict(member_id="m1", delinq_2yrs=0)],
        details=[dict(member_id="m1", pub_rec=0, pub_rec_bankruptcies=0, inq_last_6mths=0)],
    )


def test_borrower_grain_squares_and_loan_grain_does_not(spark):
    book = _two_loan_book(spark)
    assert score_rows(book).count() == 4
    assert score_loans(book).count() == 2


def test_missing_delinquency_row_drops_or_scores(spark):
    book = _two_loan_book(spark)
    no_dq = book.__class__(book.customers, book.loans, book.repayments,
                           book.delinquencies.where(F.lit(False)), book.details)
    assert score_rows(no_dq).count() == 0
    spotless = score_rows(no_dq, spotless=True).collect()
    assert len(spotless) == 4
    assert {r.defaulters_history_pts for r in spotless} == {Decimal("1440.0000")}


def test_risk_bands_always_four_rows(spark):
    scores = spark.createDataFrame(
        [("m", "A"), ("m", "C"), ("m", "F"), ("m", None)], "member_id string, loan_final_grade string"
    ).withColumn("loan_score", F.lit(None).cast("decimal(18,4)"))
    got = {r.risk_band: (r.row_count, r.percent) for r in reporting.risk_bands(scores).collect()}
    assert got == {"low": (1, Decimal("25.00")), "medium": (1, Decimal("25.00")),
                   "high": (1, Decimal("25.00")), "unscored": (1, Decimal("25.00"))}
    empty = reporting.risk_bands(scores.where(F.lit(False))).collect()
    assert sorted((r.risk_band, r.row_count, r.percent) for r in empty) == [
        ("high", 0, None), ("low", 0, None), ("medium", 0, None), ("unscored", 0, None)]


def test_member_summary_counts_distinct_scores(spark):
    scores = spark.createDataFrame(
        [("m1", Decimal("1000.0000"), "D"), ("m1", Decimal("1000.0000"), "D"), ("m2", None, None)],
        "member_id string, loan_score decimal(18,4), loan_final_grade string",
    )
    got = {r.member_id: (r.total_loan_scores, r.grades) for r in reporting.member_summary(scores).collect()}
    assert got == {"m1": (1, ["D"]), "m2": (0, [])}


def test_left_join_split_hot_matches_left_outer_join(spark):
    left = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "k string, x int")
    right = spark.createDataFrame([("a", "p"), ("a", "q"), ("c", "r"), (None, "s")], "k string, y string")
    got = sorted(map(tuple, keys.left_join_split_hot(left, right, "k").select("k", "x", "y").collect()),
                 key=repr)
    want = sorted(map(tuple, left.join(right, "k", "left").select("k", "x", "y").collect()), key=repr)
    assert got == want


def test_replicate_spreads_large_counts(spark):
    df = spark.createDataFrame([("hot", 10_000), ("cold", 2), ("zero", 0)], "k string, n bigint")
    out = keys.replicate(df, "n", block=100)
    assert {r.k: r["count"] for r in out.groupBy("k").count().collect()} == {"hot": 10_000, "cold": 2}


def test_previous_value_across_segments(spark):
    import datetime as dt

    from lendscore.operators.clean import previous_value

    def day(d, h):
        return dt.datetime(2019, 1, d, h)

    rows = [(1, "L", day(1, 1), "a"), (2, "L", day(1, 2), None), (3, "L", day(3, 1), "b"),
            (4, "L", day(3, 2), "c"), (5, "M", day(2, 1), "x")]
    df = spark.createDataFrame(rows, "id int, loan string, at timestamp_ntz, s string")
    out = previous_value(df, "s", ["loan"], ["at", "id"], F.to_date("at"), name="prev")
    got = {r.id: (r.prev, r.has_prev) for r in out.collect()}
    assert got == {1: (None, False), 2: ("a", True), 3: (None, True), 4: ("b", True), 5: (None, False)}


def test_latest_row_tells_local_times_apart_in_any_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # Clocks went from 02:00 to 03:00 on this day, so both times are the same instant there.
        rows = spark.sql(
            "SELECT 'a' AS k, v, t FROM VALUES (1, TIMESTAMP_NTZ'2019-03-10 02:30:00'), (2, TIMESTAMP_NTZ'2019-03-10 03:30:00') AS x(v, t)"
        )
        assert [r.v for r in keys.latest_distinct_row(rows, "k", "t").collect()] == [2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_traced_loans_account_for_every_score(spark, data_root):
    from lendscore.queries import extract

    fates = extract.trace_loans(spark, f"{data_root}/sf0.01").groupBy("fate").agg(F.sum("score_rows").alias("n")).collect()
    found = {r.fate: r.n for r in fates}
    assert found["scored"] == extract.raw_to_scores(spark, f"{data_root}/sf0.01").count() > 0
    assert not any(n for fate, n in found.items() if fate != "scored")
