"""Band edges, NULL branches and parsing edges of the scoring and cleaning rules."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendscore.functions import cleaning as C
from lendscore.functions import rules as R
from lendscore.functions.keys import WITHHELD_MEMBER_KEY, member_key, plain_decimal_text
from lendscore.functions.scorecard import DOCUMENTED, FLAT, STEPPED, Scorecard
from lendscore.schemas import MEMBER_KEY_COLUMNS

P = None


@pytest.fixture(autouse=True)
def _card(spark):
    global P
    P = FLAT.params()


def values(spark, data, ddl, expr):
    df = spark.createDataFrame(data, ddl)
    return [r[0] for r in df.select(expr.alias("v")).collect()]


def test_last_payment_bands(spark):
    data = [(p, 100.0) for p in (49.0, 50.0, 99.99, 100.0, 150.0, 150.01)] + [(None, 100.0), (100.0, None)]
    got = values(spark, data, "p double, i double", R.last_payment_pts(F.col("p"), F.col("i"), P))
    assert got == [100, 100, 100, 500, 650, 800, 0, 0]


def test_total_payment_bands(spark):
    data = [(500.0, 1000.0), (499.99, 1000.0), (0.0, 1000.0), (None, 1000.0), (-1.0, 1000.0), (5.0, None), (0.0, None)]
    got = values(spark, data, "t double, f double", R.total_payment_pts(F.col("t"), F.col("f"), P))
    assert got == [650, 500, 0, 0, None, None, 0]


def test_delinquency_bands(spark):
    data = [(x,) for x in (0.0, 1.0, 2.0, 3.0, 5.0, 6.0, None, -1.0, 2.5)]
    assert values(spark, data, "d double", R.delinq_pts(F.col("d"), P)) == [800, 250, 250, 100, 100, 750, 750, None, None]
    documented = DOCUMENTED.params()
    assert values(spark, [(6.0,), (None,)], "d double", R.delinq_pts(F.col("d"), documented)) == [0, 0]


def test_record_and_enquiry_heavy_bands(spark):
    data = [(6,), (None,)]
    assert values(spark, data, "x int", R.public_records_pts(F.col("x"), P)) == [100, 100]
    assert values(spark, data, "x int", R.bankruptcies_pts(F.col("x"), P)) == [100, 100]
    assert values(spark, data, "x int", R.enq_pts(F.col("x"), P)) == [0, 0]


def test_loan_status_matching(spark):
    data = [("Policy exception: Fully Paid",), ("LATE (16-30 days)",), ("Default",), (None,), ("Current",)]
    assert values(spark, data, "s string", R.loan_status_pts(F.col("s"), P)) == [800, 100, 0, 0, 500]


def test_home_matching(spark):
    data = [("ANY",), (None,), ("OTHER",), ("OWNER",), (" RENT",)]
    assert values(spark, data, "h string", R.home_pts(F.col("h"), P)) == [100, 100, None, 800, 500]
    assert values(spark, data, "h string", R.home_pts(F.col("h"), STEPPED.params())) == [100, 100, None, None, 500]


def test_credit_limit_bands_are_exact(spark):
    data = [(9.0, 90.0), (9.01, 90.0), (63.0, 90.0), (63.01, 90.0), (1.0, 0.0), (1.0, None), (None, 90.0)]
    got = values(spark, data, "f double, l double", R.credit_limit_pts(F.col("f"), F.col("l"), P))
    assert got == [800, 650, 100, 0, 0, 0, 0]


def test_subgrade_points(spark):
    data = [("B", "B5"), ("A", "B1"), ("F", None), ("B", "B2"), ("b", "b2"), ("A", "A5"), (None, None)]
    ddl = "g string, s string"
    flat = values(spark, data, ddl, R.grade_pts(F.col("g"), F.col("s"), P))
    stepped = values(spark, data, ddl, R.grade_pts(F.col("g"), F.col("s"), STEPPED.params()))
    assert flat == [Decimal("585.00"), Decimal("0.00"), Decimal("0.00"), Decimal("585.00"), Decimal("0.00"),
                    Decimal("640.00"), Decimal("0.00")]
    assert stepped == [Decimal("520.00"), None, Decimal("0.00"), Decimal("617.50"), None, Decimal("640.00"), None]


def test_final_grade_cutoffs(spark):
    data = [(Decimal(x),) if x is not None else (None,) for x in ("2500.01", "2500", "2000", "1500", "1000", "750", None)]
    got = values(spark, data, "s decimal(18,4)", R.final_grade(F.col("s"), P))
    assert got == ["A", "B", "C", "D", "E", "F", None]


def test_card_validation():
    assert FLAT.validate() is FLAT
    with pytest.raises(ValueError):
        Scorecard(payment_weight=Decimal("0.30")).validate()
    with pytest.raises(ValueError):
        Scorecard(cutoffs=(Decimal(2000), Decimal(2500), Decimal(1500), Decimal(1000), Decimal(750))).validate()


def test_withheld_member_key(spark):
    ddl = ", ".join(f"{c} {'double' if c == 'annual_inc' else 'string'}" for c in MEMBER_KEY_COLUMNS)
    got = values(spark, [tuple([None] * 9)], ddl, member_key())
    assert got == [WITHHELD_MEMBER_KEY]


def test_member_key_formats_income_as_plain_decimal(spark):
    data = [(55000.0,), (61234.57,), (0.0,), (9999999.99,), (None,)]
    got = values(spark, data, "x double", plain_decimal_text(F.col("x")))
    assert got == ["55000.0", "61234.57", "0.0", "9999999.99", None]


def test_member_key_skips_nulls(spark):
    import hashlib

    ddl = ", ".join(f"{c} {'double' if c == 'annual_inc' else 'string'}" for c in MEMBER_KEY_COLUMNS)
    row = ("title", None, "RENT", 55000.0, "123xx", "CA", "B", None, "Verified")
    want = hashlib.sha256("title||RENT||55000.0||123xx||CA||B||Verified".encode()).hexdigest()
    assert values(spark, [row], ddl, member_key()) == [want]


def test_parse_employment_length(spark):
    data = [("10+ years",), ("< 1 year",), ("n/a",), (None,)]
    assert values(spark, data, "e string", C.digits_to_int(F.col("e"))) == [10, 1, None, None]


def test_replace_overlong_state(spark):
    data = [("CA",), ("C",), ("CAL",), (None,)]
    assert values(spark, data, "s string", C.replace_overlong(F.col("s"))) == ["CA", "C", "NA", None]


def test_term_to_years(spark):
    data = [(" 36 months",), ("42 months",), ("junk",), ("36 Months",), (" 60 months",)]
    assert values(spark, data, "t string", C.term_to_years(F.col("t"))) == [3, 3, None, None, 5]


def test_restrict_purpose(spark):
    data = [("car",), ("Car",), (None,), ("debt consolidation",)]
    assert values(spark, data, "p string", C.restrict_category(F.col("p"))) == ["car", "other", "other", "other"]


def test_zero_dates(spark):
    data = [("0",), ("0.0",), ("Jan-2019",), (None,)]
    assert values(spark, data, "d string", C.null_zero_text(F.col("d"))) == [None, None, "Jan-2019", None]


def test_int_or_zero(spark):
    data = [(2.9,), (None,), (float("nan"),), (-2.9,)]
    assert values(spark, data, "x double", C.int_or_zero(F.col("x"))) == [2, 0, 0, -2]
