"""Estimates stay within their promised error of exact answers computed by brute force."""

from pyspark.sql import functions as F

from lendscore.operators.split import member_keys
from lendscore.queries import extract, serviced
from lendscore.sources.tables import read_dataset_table


def test_distinct_estimates_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    est = extract.approx_member_cardinality(spark, data_dir).first()
    keys = member_keys(read_dataset_table(spark, data_dir, "loan_extract"))
    exact = keys.agg(F.count_distinct("member_id").alias("m"), F.count_distinct("id").alias("l")).first()
    assert abs(est.approx_members - exact.m) <= 0.05 * exact.m
    assert abs(est.approx_loans - exact.l) <= 0.05 * exact.l


def test_quantiles_are_scores_with_close_ranks(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    scores = sorted(
        r.loan_score for r in serviced.portfolio_scores(spark, data_dir).where("loan_score IS NOT NULL").collect()
    )
    n = len(scores)
    rows = serviced.approx_score_quantiles(spark, data_dir).collect()
    assert sorted(r.probability for r in rows) == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for r in rows:
        assert r.loan_score in scores
        first = scores.index(r.loan_score) + 1
        last = n - scores[::-1].index(r.loan_score)
        target = r.probability * n
        assert first - 0.01 * n <= target <= last + 0.01 * n


def test_top_titles_cover_the_heavy_hitters(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    k = 20
    got = {r.emp_title: r.approx_count for r in extract.approx_top_emp_titles(spark, data_dir, k).collect()}
    titles = read_dataset_table(spark, data_dir, "loan_extract").where(F.col("emp_title").isNotNull())
    total = titles.count()
    exact = {r.emp_title: r["count"] for r in titles.groupBy("emp_title").count().collect()}
    assert len(got) <= k
    for title, c in got.items():
        assert abs(c - exact[title]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[k - 1]
    for title, c in exact.items():
        if c > kth + 0.002 * total:
            assert title in got
