"""Column dependencies against a plain search over all sets of columns."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from lendscore.operators import dependencies
from lendscore.operators.dependencies import column_dependencies
from lendscore.queries import serviced


def plain_rules(rows, names, most, least_rows, percent):
    rows, rules = list(set(rows)), {}
    order = sorted(range(len(names)), key=lambda k: names[k])
    for size in range(most + 1):
        for determinants in combinations(order, size):
            for a in set(order) - set(determinants):
                if any((smaller, a) in rules for n in range(size) for smaller in combinations(determinants, n)):
                    continue
                groups = defaultdict(Counter)
                for row in rows:
                    key = tuple(row[c] for c in determinants)
                    if None not in key and row[a] is not None:
                        groups[key][row[a]] += 1
                shared = [g for g in groups.values() if g.total() > 1 or not determinants]
                checked, breaking = sum(g.total() for g in shared), sum(g.total() - max(g.values()) for g in shared)
                if checked >= least_rows and 100 * breaking <= percent * checked:
                    rules[determinants, a] = (checked, breaking)
    return sorted((", ".join(names[c] for c in x), names[a], *n) for (x, a), n in rules.items())


@pytest.mark.parametrize("seed", range(3))
def test_rules_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    names = ["sub", "grade", "state", "country", "sum", "part.a", "id"]
    rows = []
    for k in range(400):
        sub, state, part = rng.randrange(12), rng.choice(["x", "y", "z", None]), rng.randrange(5)
        grade = float(sub // 4) if rng.random() > 0.01 else -0.0
        total = None if state is None or rng.random() < 0.2 else f"{state}{part}{sub % 2}"
        rows.append((sub, grade, state, "US", total, part, k if seed else k // 2))
    rows += rows[:50]
    df = spark.createDataFrame(rows, "sub int, grade double, state string, country string, sum string, `part.a` int, id long")
    for percent in (0, 2, 10):
        found = sorted(tuple(r) for r in column_dependencies(df, 3, 50, percent).collect())
        assert found == plain_rules(rows, names, 3, 50, percent) and found


@pytest.mark.parametrize("frequent_rows", [20, 90, 250])
def test_frequent_values_are_counted_apart(spark, frequent_rows):
    rng = random.Random(frequent_rows)
    rows = []
    for k in range(900):
        a = 0 if rng.random() < 0.5 else rng.randrange(1, 300)
        b = rng.choice([None, 1, 1, 1, 2, k])
        rows.append((k, a, b, None if b is None else a * 1000 + b if rng.random() > 0.01 else -k, a % 7, rng.randrange(2)))
    names = ["k", "a", "b", "ab", "m", "x"]
    df = spark.createDataFrame(rows, "k int, a int, b int, ab int, m int, x int")
    found = sorted(tuple(r) for r in column_dependencies(df, 3, 50, 2, frequent_rows).collect())
    assert found == plain_rules(rows, names, 3, 50, 2)
    assert {r[:2] for r in found} >= {("a", "m"), ("a, b", "ab")}


def test_rules_that_fail_where_rows_lie_are_not_counted_over_the_whole_table(spark, monkeypatch):
    rng = random.Random(1)
    df = spark.createDataFrame([[rng.randrange(5) for _ in range(7)] for _ in range(3000)], ", ".join(f"c{c} int" for c in range(7)))
    shuffled, tried = [], dependencies._tried
    monkeypatch.setattr(dependencies, "_tried", lambda rows, rules, *rest: shuffled.extend(rules) or tried(rows, rules, *rest))
    assert column_dependencies(df).collect() == [] == shuffled


def test_tables_without_rows_or_with_one_column(spark):
    df = spark.createDataFrame([(1,)] * 3, "a int")
    assert [tuple(r) for r in column_dependencies(df, least_rows=1).collect()] == [("", "a", 1, 0)]
    assert column_dependencies(df.limit(0)).collect() == []


def test_rules_of_the_borrower_and_loan_tables(spark, data_root):
    rules = {tuple(r)[:3] for r in serviced.column_dependencies(spark, f"{data_root}/sf0.01").collect()}
    assert ("borrowers", "sub_grade", "grade") in rules
    assert ("borrowers", "verification_status_joint", "application_type") in rules
