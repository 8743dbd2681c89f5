"""Scores of borrowers made up for this test, against the rules written out in plain Python.

The borrowers are drawn by a seeded generator that prefers values on and beside
the edges of the rules' bands; each has one loan.
"""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendscore.functions.scorecard import FLAT
from lendscore.operators.approx import approx_quantiles
from lendscore.operators.cards import score_custom_cards
from lendscore.operators.keys import replicate
from lendscore.operators.scoring import score_rows
from tests.helpers import book_from_rows

FLAT_GRADES = {
    "A": (800, 760, 720, 680, 640), "B": (650, 585, 585, 585, 585), "C": (500, 450, 450, 450, 450),
    "D": (250, 225, 225, 225, 225), "E": (100, 90, 90, 90, 90), "F": (0, 0, 0, 0, 0),
}
STATUSES = {
    "Fully Paid": 800, "Current": 500, "In Grace Period": 250, "Late (16-30 days)": 100, "Late (31-120 days)": 100,
    "Charged Off": 0, None: 0,
}
HOMES = {"OWN": 800, "RENT": 500, "MORTGAGE": 250, "ANY": 100, None: 100}


def _borrower(rng: random.Random, k: int) -> dict:
    funded, instalment = rng.choice([1000, 2500, 7000]), rng.choice([40, 100])
    return {
        "member_id": f"made-up-{k:02}", "loan_id": str(k), "funded_amount": funded, "monthly_installment": instalment,
        "total_high_credit_limit": funded * rng.choice([1, 2, 4, 5, 10, 20]),
        "last_payment_amount": rng.choice([instalment - 0.01, instalment, instalment * 1.5, instalment * 1.5 + 0.01]),
        "total_payment_received": rng.choice([0, 0.01, funded / 2 - 0.01, funded / 2, funded]),
        "loan_status": rng.choice(list(STATUSES)), "home_ownership": rng.choice(list(HOMES)),
        "grade": (grade := rng.choice("ABCDEF")), "sub_grade": grade + rng.choice("12345"),
        "delinq_2yrs": rng.choice([0, 1, 2, 3, 5, 6, None]), "pub_rec": rng.choice([0, 2, 3, 6]),
        "pub_rec_bankruptcies": rng.choice([0, 1, 5, None]), "inq_last_6mths": rng.choice([0, 2, 5, 6]),
    }


def _count_points(n: int | None, many: int) -> int:
    return many if n is None or n > 5 else 100 if n > 2 else 250 if n else 800


def _expected(b: dict) -> tuple[Decimal, str]:
    paid, due, total, funded = (Decimal(str(b[c])) for c in ("last_payment_amount", "monthly_installment", "total_payment_received", "funded_amount"))
    payment = 100 if paid < due else 500 if paid == due else 650 if paid <= due * 3 / 2 else 800
    payment += 650 if total >= funded / 2 else 500 if total else 0
    history = _count_points(b["delinq_2yrs"], 750) + _count_points(b["pub_rec"], 100)
    history += _count_points(b["pub_rec_bankruptcies"], 100) + _count_points(b["inq_last_6mths"], 0)
    used = funded / Decimal(b["total_high_credit_limit"])
    bands = (("0.1", 800), ("0.2", 650), ("0.3", 500), ("0.5", 250), ("0.7", 100), ("9", 0))
    health = next(points for edge, points in bands if used <= Decimal(edge)) + STATUSES[b["loan_status"]] + HOMES[b["home_ownership"]]
    health += FLAT_GRADES[b["grade"]][int(b["sub_grade"][1]) - 1]
    score = Decimal("0.20") * payment + Decimal("0.45") * history + Decimal("0.35") * health
    cuts = ((2500, "A"), (2000, "B"), (1500, "C"), (1000, "D"), (750, "E"), (-1, "F"))
    return score, next(grade for cut, grade in cuts if score > cut)


BORROWERS = [_borrower(random.Random(k), k) for k in range(60)]


@pytest.fixture(scope="module")
def sample_book(spark):
    def rows(*columns, amounts=()):
        return [{c: float(b[c]) if c in amounts else b[c] for c in columns} for b in BORROWERS]

    return book_from_rows(
        spark,
        customers=rows("member_id", "home_ownership", "grade", "sub_grade", "total_high_credit_limit", amounts=("total_high_credit_limit",)),
        loans=rows("loan_id", "member_id", "funded_amount", "monthly_installment", "loan_status", amounts=("funded_amount", "monthly_installment")),
        repayments=rows("loan_id", "total_payment_received", "last_payment_amount", amounts=("total_payment_received", "last_payment_amount")),
        delinquencies=rows("member_id", "delinq_2yrs"),
        details=rows("member_id", "pub_rec", "pub_rec_bankruptcies", "inq_last_6mths"),
    )


def test_scores_follow_the_rules(sample_book):
    found = {r.member_id: (r.loan_score, r.loan_final_grade) for r in score_rows(sample_book, FLAT).collect()}
    assert found == {b["member_id"]: _expected(b) for b in BORROWERS}


def test_every_valid_card_is_applied(spark, sample_book, data_root):
    cards = spark.read.parquet(f"{data_root}/sf0.001/scorecards.parquet")
    many = cards.crossJoin(spark.range(60)).withColumn("card", F.concat_ws("-", "card", "id")).drop("id")
    found = score_custom_cards(sample_book, many).groupBy("card").count().collect()
    assert len(found) == 300 and {r["count"] for r in found} == {len(BORROWERS)}
    assert score_custom_cards(sample_book, cards.limit(0)).count() == 0


def test_a_large_multiplicity_comes_from_several_tasks(spark):
    copies = replicate(spark.createDataFrame([("a", 200_000)], "k string, n long"), "n")
    assert copies.count() == 200_000
    assert copies.select(F.spark_partition_id()).distinct().count() > 3


def test_quantiles_without_scores_are_null(spark):
    rows = approx_quantiles(spark.createDataFrame([], "loan_score decimal(18,4)"), "loan_score").collect()
    assert [r.loan_score for r in rows] == [None] * 7
