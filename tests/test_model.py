"""The default-risk model learns a signal planted in made-up loans and scores held-out loans."""

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lendscore.operators.model import default_risk, loan_features
from tests.helpers import book_from_rows


def _book(spark, n=1200, seed=7):
    # Made-up loans: high interest and bad grades default more often; nothing here is real.
    rng = random.Random(seed)
    customers, loans, dq, det = [], [], [], []
    for i in range(n):
        m = f"m{i}"
        grade = rng.choice("ABCDEFG")
        rate = rng.uniform(5, 30)
        risk = (rate - 5) / 25 * 0.7 + ("ABCDEFG".index(grade) / 6) * 0.3
        status = "Charged Off" if rng.random() < risk * 0.8 else rng.choice(["Current", "Fully Paid"])
        customers.append(dict(member_id=m, grade=grade, home_ownership=rng.choice(["RENT", "OWN", None]),
                              annual_income=rng.uniform(2e4, 2e5), emp_length=rng.randint(0, 10),
                              total_high_credit_limit=rng.uniform(1e4, 3e5)))
        loans.append(dict(loan_id=f"l{i}", member_id=m, loan_amount=1e4, funded_amount=1e4, loan_term_years=3,
                          intrest_rate=rate, monthly_installment=300.0, loan_status=status,
                          loan_purpose=rng.choice(["car", "other", None])))
        if rng.random() < 0.3:
            dq.append(dict(member_id=m, delinq_2yrs=rng.randint(0, 4)))
        det.append(dict(member_id=m, pub_rec=0, pub_rec_bankruptcies=0, inq_last_6mths=rng.randint(0, 3)))
    loans.append(dict(loan_id="unknown-status", member_id="m0", loan_status=None))
    return book_from_rows(spark, customers, loans, [], dq, det)


def test_model_beats_chance_on_held_out_loans(spark):
    book = _book(spark)
    scored = default_risk(book).cache()
    assert scored.count() == 1201
    assert scored.where(F.col("default_probability").isNull()).count() == 0
    held = scored.where((F.col("split") == "holdout") & F.col("label").isNotNull())
    auc = BinaryClassificationEvaluator(rawPredictionCol="default_probability", labelCol="label").evaluate(held)
    assert auc > 0.7


def test_features_keep_every_loan(spark):
    book = _book(spark, n=50)
    assert loan_features(book).count() == 51
