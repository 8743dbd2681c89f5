"""Hot borrower keys never gather in one task."""

import pytest
from lendscore.operators.keys import exclude_keys, exclude_keys_spread, hot_keys
from tests.helpers import book_from_rows

HOT, LOANS = "withheld", 6000


def test_spread_exclusion_equals_the_plain_one(spark):
    rows = [(k,) for k in ["a"] * 50 + ["b"] * 40 + ["c", "d", None, None]]
    df = spark.createDataFrame(rows, "k string")
    bad = spark.createDataFrame([("a",), ("c",), (None,)], "k string")
    spread = exclude_keys_spread(df, bad, "k", hot_keys(df, "k", most=2))
    assert sorted(spread.collect(), key=str) == sorted(exclude_keys(df, bad, "k").collect(), key=str)


@pytest.fixture
def book(spark):
    """A made-up book in which half of all loans belong to a borrower with two rows."""
    owner = [HOT if k % 2 else f"m{k}" for k in range(LOANS)]
    customers = [{"member_id": m, "home_ownership": "OWN", "grade": "A", "sub_grade": "A1"} for m in [HOT, *sorted(set(owner))]]
    loans = [{"loan_id": str(k), "member_id": m, "funded_amount": 100.0 + k % 7, "monthly_installment": 5.0} for k, m in enumerate(owner)]
    repayments = [{"loan_id": str(k), "last_payment_amount": 5.0, "total_payment_received": 50.0} for k in range(LOANS)]
    return book_from_rows(
        spark, customers, loans, repayments,
        [{"member_id": m, "delinq_2yrs": 0} for m in owner],
        [{"member_id": m, "pub_rec": 0, "pub_rec_bankruptcies": 0, "inq_last_6mths": 0} for m in owner],
    )


def _most_by_member(out) -> int:
    """The most rows that any shuffle by borrower of the finished plan has written."""
    most, stack = 0, [out._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            if name == "ShuffleExchangeExec" and "hashpartitioning(member_id" in node.outputPartitioning().toString():
                most = max(most, node.metrics().get("shuffleRecordsWritten").get().value())
            stack += [node.children().apply(k) for k in range(node.children().size())]
    return most
