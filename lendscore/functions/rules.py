"""Scoring rules as Column builders.

Every rule takes its inputs as Columns and a card's params (see
``scorecard.Scorecard.params``), so Catalyst folds a fixed card into literals
and a card read from a table is applied row by row with the same code.
Money compares as exact two-place decimals, so binary floating point cannot
move a value across a band edge.  In each rule the first matching band wins.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
PART = "decimal(18,4)"
GRADE_PTS = "decimal(10,2)"


def _money(c: Column) -> Column:
    return c.try_cast(MONEY)


def _d(x: str) -> Column:
    return F.lit(Decimal(x))


def last_payment_pts(last_payment: Column, installment: Column, p: dict) -> Column:
    """Last payment against the instalment: below 100, equal 500, up to 1.5x 650, above 800; NULL input 0."""
    pay, inst = _money(last_payment), _money(installment)
    return (
        F.when(pay < inst, p["very_bad"])
        .when(pay == inst, p["good"])
        .when(pay <= inst * _d("1.50"), p["very_good"])
        .when(pay > inst * _d("1.50"), p["excellent"])
        .otherwise(p["unacceptable"])
    )


def total_payment_pts(total: Column, funded: Column, p: dict) -> Column:
    """Total repaid against the funded amount: at least half 650, less but positive 500, zero or NULL 0, else NULL."""
    tot, fund = _money(total), _money(funded)
    half = fund * _d("0.50")
    return (
        F.when(tot >= half, p["very_good"])
        .when((tot < half) & (tot > 0), p["good"])
        .when((tot == 0) | tot.isNull(), p["unacceptable"])
    )


def count_band_pts(count: Column, p: dict, heavy: object) -> Column:
    """Bands of a small count: 0 excellent, 1-2 bad, 3-5 very bad, above 5 or NULL ``heavy``, else NULL."""
    return (
        F.when(count == 0, p["excellent"])
        .when(count.between(1, 2), p["bad"])
        .when(count.between(3, 5), p["very_bad"])
        .when((count > 5) | count.isNull(), heavy)
    )


def delinq_pts(count: Column, p: dict) -> Column:
    return count_band_pts(count, p, p["heavy_delinq"])


def public_records_pts(count: Column, p: dict) -> Column:
    return count_band_pts(count, p, p["very_bad"])


def bankruptcies_pts(count: Column, p: dict) -> Column:
    return count_band_pts(count, p, p["very_bad"])


def enq_pts(count: Column, p: dict) -> Column:
    return count_band_pts(count, p, p["unacceptable"])


def loan_status_pts(status: Column, p: dict) -> Column:
    """Substring match on the lower-cased status; no match (or NULL) earns the lowest points."""
    s = F.lower(status)
    return (
        F.when(s.contains("fully paid"), p["excellent"])
        .when(s.contains("current"), p["good"])
        .when(s.contains("in grace period"), p["bad"])
        .when(s.contains("late (16-30 days)") | s.contains("late (31-120 days)"), p["very_bad"])
        .otherwise(p["unacceptable"])
    )


def _home_chain(h: Column, match, p: dict) -> Column:
    return (
        F.when(match(h, "own"), p["excellent"])
        .when(match(h, "rent"), p["good"])
        .when(match(h, "mortgage"), p["bad"])
        .when(match(h, "any") | h.isNull(), p["very_bad"])
    )


def home_pts(home: Column, p: dict) -> Column:
    """Home ownership by substring ('contains') or suffix; NULL earns very bad, unknown values NULL."""
    h = F.lower(home)
    contains = _home_chain(h, lambda c, s: c.contains(s), p)
    suffix = _home_chain(h, lambda c, s: c.endswith(s), p)
    mode = p["home_match"]
    if isinstance(mode, str):
        return contains if mode == "contains" else suffix
    return F.when(mode == "suffix", suffix).when(mode == "contains", contains)


def credit_limit_pts(funded: Column, limit: Column, p: dict) -> Column:
    """Funded amount as a share of the credit limit; either input NULL earns the lowest points."""
    fund, lim = _money(funded), _money(limit)
    return (
        F.when(fund <= lim * _d("0.10"), p["excellent"])
        .when(fund <= lim * _d("0.20"), p["very_good"])
        .when(fund <= lim * _d("0.30"), p["good"])
        .when(fund <= lim * _d("0.50"), p["bad"])
        .when(fund <= lim * _d("0.70"), p["very_bad"])
        .otherwise(p["unacceptable"])
    )


def _letter_points(grade: Column, p: dict) -> Column:
    return (
        F.when(grade == "A", p["excellent"])
        .when(grade == "B", p["very_good"])
        .when(grade == "C", p["good"])
        .when(grade == "D", p["bad"])
        .when(grade == "E", p["very_bad"])
    )


def grade_pts(grade: Column, sub_grade: Column, p: dict) -> Column:
    """Sub-grade points.

    A pair matches when ``grade`` is A-E and ``sub_grade`` is exactly that
    letter and a digit 1-5 (case-sensitive).  'flat' gives A 100% down to 80%
    in 5% steps and B-E 100% for digit 1, 90% for 2-5; 'stepped' gives every
    letter 100% down to 80%.  F and G earn the lowest points; anything else
    earns the lowest points under 'flat' and NULL under 'stepped'.
    """
    digit = F.substring(sub_grade, 2, 1)
    matched = (
        grade.isin("A", "B", "C", "D", "E")
        & (F.length(sub_grade) == 2)
        & (F.substring(sub_grade, 1, 1) == grade)
        & digit.isin("1", "2", "3", "4", "5")
    )
    step = F.lit(Decimal("1.00")) - F.lit(Decimal("0.05")) * (digit.try_cast("int") - 1)
    flat_factor = F.when(grade == "A", step).when(digit == "1", F.lit(Decimal("1.00"))).otherwise(
        F.lit(Decimal("0.90"))
    )
    base = _letter_points(grade, p)
    low = p["unacceptable"].cast(GRADE_PTS)
    flat = (
        F.when(matched, (base * flat_factor).cast(GRADE_PTS))
        .when(grade.isin("F", "G"), low)
        .otherwise(low)
    )
    stepped = (
        F.when(matched, (base * step).cast(GRADE_PTS))
        .when(grade.isin("F", "G"), low)
        .otherwise(F.lit(None).cast(GRADE_PTS))
    )
    style = p["subgrade_style"]
    if isinstance(style, str):
        return flat if style == "flat" else stepped
    return F.when(style == "flat", flat).when(style == "stepped", stepped)


def weighted(weight: Column, *points: Column) -> Column:
    """weight x (sum of points) in exact decimal arithmetic; a NULL point makes it NULL."""
    total = points[0].cast(GRADE_PTS)
    for pt in points[1:]:
        total = total + pt.cast(GRADE_PTS)
    return (weight * total).cast(PART)


def final_grade(score: Column, p: dict) -> Column:
    """A-F by cut-offs; a score exactly on a cut-off takes the worse grade; NULL stays NULL."""
    return (
        F.when(score > p["a_above"], F.lit("A"))
        .when(score > p["b_above"], F.lit("B"))
        .when(score > p["c_above"], F.lit("C"))
        .when(score > p["d_above"], F.lit("D"))
        .when(score > p["e_above"], F.lit("E"))
        .when(score.isNotNull(), F.lit("F"))
    )
