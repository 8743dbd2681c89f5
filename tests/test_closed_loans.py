"""Returns, payment allocation and fitted bands against plain versions."""

import math
from collections import defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from lendscore.operators import fitting
from lendscore.queries import closed

MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def _number(value):
    return value is not None and math.isfinite(value)


def _plain(loans, payments):
    """total_paid, yearly return and allocation of each loan, month by month."""
    months = defaultdict(lambda: defaultdict(float))
    for p in payments:
        if p.paid_on is not None and _number(p.amount):
            months[p.loan_id][p.paid_on.year * 12 + p.paid_on.month] += p.amount
    out = {}
    for loan in loans:
        paid = {m: round(x, 2) for m, x in months[loan.loan_id].items()}
        total = sum(paid.values())
        text = loan.issue_date or ""
        issued = int(text[4:]) * 12 + MONTHS.index(text[:3]) + 1 if text[:3] in MONTHS and text[3:4] == "-" and text[4:].isdigit() and len(text) == 8 else None
        if not _number(loan.funded_amount) or loan.funded_amount <= 0 or issued is None or any(x < 0 or m <= issued for m, x in paid.items()):
            out[loan.loan_id] = total, None, None
            continue
        flows = sorted((m - issued, x) for m, x in paid.items())
        rate = None
        if any(x for _, x in flows):
            low, high = -60.0, 60.0  # of ln(1 + r)
            for _ in range(200):
                middle = (low + high) / 2
                worth = math.fsum(x * math.exp(min(-m * middle, 600)) for m, x in flows)
                low, high = (middle, high) if worth > loan.funded_amount else (low, middle)
            rate = 100 * math.expm1(12 * low)
        parts = None
        if _number(loan.intrest_rate) and loan.intrest_rate >= 0:
            owed, interest, got = loan.funded_amount, 0.0, [0.0, 0.0, 0.0]
            for m in range(1, (flows[-1][0] if flows else 0) + 1):
                interest += owed * loan.intrest_rate / 1200
                left = dict(flows).get(m, 0.0)
                for k, due in ((1, interest), (0, owed)):
                    settled = min(left, due)
                    got[k], left = got[k] + settled, left - settled
                    interest, owed = (interest - settled, owed) if k else (interest, owed - settled)
                got[2] += left
            parts = (*got, owed)
        out[loan.loan_id] = total, -100.0 if rate is None else rate, parts
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_returns_and_allocation_equal_a_plain_version(spark, data_root, folder):
    data = f"{data_root}/{folder}"
    loans, payments = [spark.read.parquet(f"{data}/{t}.parquet").collect() for t in ("closed_loans", "loan_payments")]
    want = _plain(loans, payments)
    found = closed.loan_yield(spark, data).collect()
    assert len(found) == len(loans)
    for r in found:
        total, rate, _ = want[r.loan_id]
        assert r.total_paid == pytest.approx(total, abs=1e-6)
        assert (r.annual_yield is None) == (rate is None)
        assert rate is None or r.annual_yield == pytest.approx(rate, rel=1e-8, abs=1e-8)
    found = {r.loan_id: tuple(r)[1:] for r in closed.allocate_payments(spark, data).collect()}
    assert found.keys() == {k for k, (_, _, parts) in want.items() if parts}
    for loan_id, parts in found.items():
        assert parts == pytest.approx(want[loan_id][2], abs=1e-3)


def _worth(repaid, lost, bands):
    total = 0.0
    for x, y in bands:
        g, b = repaid[x:y].sum(), lost[x:y].sum()
        total += (g / repaid.sum() - b / lost.sum()) * math.log((g + 0.5) / (b + 0.5))
    return total


def _best_by_trying(repaid, lost, most, least):
    """The worth of the best allowed cut of the steps into bands, found by trying all."""
    n, best = len(repaid), -math.inf
    for k in range(most):
        for cuts in combinations(range(1, n), k):
            bands = list(zip((0, *cuts), (*cuts, n)))
            sizes = [repaid[x:y].sum() + lost[x:y].sum() for x, y in bands]
            shares = [lost[x:y].sum() / s if s else 0 for (x, y), s in zip(bands, sizes)]
            if min(sizes) >= least * sum(sizes) and min(sizes) > 0 and shares == sorted(shares):
                best = max(best, _worth(repaid, lost, bands))
    return best


def test_best_bands_equal_trying_all():
    rng = np.random.default_rng(4)
    for _ in range(40):
        n = rng.integers(1, 10)
        repaid, lost = rng.integers(1, 60, n), rng.integers(1, 40, n) + np.arange(n) * 3
        ends = fitting.best_bands(repaid, lost, most=4, least_share=0.1)
        found = _worth(repaid, lost, list(zip([0, *ends], ends)))
        assert found == pytest.approx(_best_by_trying(repaid, lost, 4, 0.1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fitted_scorecard(spark, data_root, folder):
    rows = closed.fit_scorecard(spark, f"{data_root}/{folder}").collect()
    by_rule = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.rule, r.band)):
        by_rule[r.rule].append(r)
        assert r.evidence == pytest.approx(math.log((r.repaid + 0.5) / (r.lost + 0.5)))
    assert by_rule.keys() == fitting.rule_values().keys()
    assert {min(r.points for r in rows), max(r.points for r in rows)} == {0, 800}
    totals = {rule: sum(r.repaid + r.lost for r in own) for rule, own in by_rule.items()}
    assert len(set(totals.values())) == 1
    for own in by_rule.values():
        bands = [r for r in own if r.band]
        loans = sum(r.repaid + r.lost for r in bands)
        assert [r.band for r in bands] == list(range(1, len(bands) + 1)) and len(bands) <= 6
        assert all(r.repaid + r.lost >= 0.05 * loans for r in bands)
        assert all(x.highest < y.lowest and x.lost / (x.lost + x.repaid) <= y.lost / (y.lost + y.repaid) for x, y in zip(bands, bands[1:]))
