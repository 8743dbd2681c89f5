"""Reports over distinct scores with their copies equal reports over all score rows."""

import pytest

from lendscore.functions.scorecard import FLAT
from lendscore.operators import reporting
from lendscore.operators.scoring import score_groups, score_rows
from lendscore.queries import serviced

REPORTS = ("grade_distribution", "score_statistics", "criteria_by_grade", "risk_bands", "member_summary", "evaluation_report")


@pytest.fixture(scope="module")
def both(spark, data_root):
    book = serviced.book(spark, f"{data_root}/sf0.001")
    return score_rows(book, FLAT).cache(), score_groups(book, FLAT).cache()


@pytest.mark.parametrize("report", REPORTS)
def test_same_report(both, report):
    full, grouped = (sorted(map(str, getattr(reporting, report)(s).collect())) for s in both)
    assert full == grouped


@pytest.mark.parametrize("report", [*REPORTS, "approx_score_quantiles"])
def test_report_queries_expand_no_scores(spark, data_root, report):
    plan = getattr(serviced, report)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "array_repeat" not in plan
