"""Which columns of a table determine others, allowing for a few rows that break the rule.

Sets of columns are tried level by level.  Rows that break a rule among some of
the rows break it in the whole table, so most rules fail on rows counted where
they lie, without a shuffle.  For the rest, the rows are dealt out once for each
column that leads a set: rows that agree in the set then lie together, whichever
other columns it has.  Values on very many rows lead nothing; sets that hold
only such values have few combinations, which are counted before they are
shuffled.  Only two sums per rule reach the session.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscore.session import fresh_path

#: Rules are tried on one in this many rows first.
PART = 8
#: Rows that a task looks at together; a value on more rows is frequent.
TOGETHER = 250_000
RULE_DDL = "determinants string, dependent string, checked_rows long, breaking_rows long"
_SUMS = "rule long, checked long, breaking long"

#: Determinants, most telling first, and a dependent column.
Rule = tuple[tuple[int, ...], int]


def _as_text(field: T.StructField) -> Column:
    """A column's value as text that is equal exactly if the value is."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = value + F.lit(0.0)  # -0.0 equals 0.0
    elif isinstance(field.dataType, T.TimestampType):
        value = F.unix_micros(value)  # local times repeat when clocks go back
    return value.cast("string")


def _together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= TOGETHER:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


class _Rows:
    """Rows whose values are numbered column by column; NULL is -1."""

    def __init__(self, rows: pa.Table, frequent: dict[int, list[str]]):
        self._rows, self._frequent, self._numbered = rows, frequent, {}

    def column(self, c: int) -> tuple[np.ndarray, pa.Array]:
        if c not in self._numbered:
            column = self._rows[f"c{c}"].cast(pa.string()).combine_chunks().dictionary_encode()
            self._numbered[c] = column.indices.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64), column.dictionary
        return self._numbered[c]

    def all_frequent(self, columns: tuple[int, ...]) -> np.ndarray:
        """Whether each row has frequent values in all these columns."""
        found = np.ones(self._rows.num_rows, bool)
        for c in columns:
            numbers, values = self.column(c)
            listed = set(self._frequent.get(c, ()))
            found &= np.array([*(v in listed for v in values.to_pylist()), False])[numbers]
        return found

    def combinations(self, determinants: tuple[int, ...], dependents: list[int], among: np.ndarray, find: bool = False):
        """Per dependent: how many rows have each combination of values, where determinants change, and if asked to a row of each."""
        for c in determinants:
            among = among & (self.column(c)[0] >= 0)
        at = np.flatnonzero(among)
        group = self.column(determinants[0])[0][at] if determinants else np.zeros(len(at), np.int64)
        for c in determinants[1:]:
            numbers, values = self.column(c)
            group = np.unique(group * len(values) + numbers[at], return_inverse=True)[1]
        for a in dependents:
            numbers, values = self.column(a)
            own = np.flatnonzero(numbers[at] >= 0)
            combined, size = group[own] * len(values) + numbers[at[own]], max(1, len(values))
            found, *first, n = np.unique(combined, return_index=find, return_counts=True)
            yield a, n, np.flatnonzero(np.diff(found // size, prepend=-1)), at[own[first[0]]] if find else None


def _by_determinants(rules: dict[int, Rule]) -> Iterator[tuple[tuple[int, ...], dict[int, int]]]:
    """Each set of determinants with its rules' numbers by dependent column."""
    for determinants, numbered in groupby(sorted(rules.items(), key=lambda r: r[1]), key=lambda r: r[1][0]):
        yield determinants, {a: number for number, (_, a) in numbered}


def _sums(rows: _Rows, rules: dict[int, Rule], lead: int | None = None) -> pa.Table:
    """Checked and breaking rows of each rule, among the rows that ``lead`` deals out for it."""
    found = []
    for determinants, numbers in _by_determinants(rules):
        before = () if lead is None else determinants[: determinants.index(lead)]
        for a, n, starts, _ in rows.combinations(determinants, list(numbers), rows.all_frequent(before)):
            if len(n):
                total, most = np.add.reduceat(n, starts), np.maximum.reduceat(n, starts)
                found.append((numbers[a], int(total[total > 1].sum()), int((total - most).sum())))
    return pa.table(dict(zip(("rule", "checked", "breaking"), [pa.array(x, pa.int64()) for x in zip(*found)] or [pa.array([], pa.int64())] * 3)))


def _collected(sums: DataFrame, rules: list[Rule]) -> dict[Rule, tuple[int, int]]:
    found = {r["rule"]: (r["checked"], r["breaking"]) for r in sums.groupBy("rule").agg(F.sum("checked").alias("checked"), F.sum("breaking").alias("breaking")).collect()}
    return {rule: found.get(k, (0, 0)) for k, rule in enumerate(rules)}


def _least_breaking(rows: DataFrame, rules: list[Rule], tasks: int) -> dict[Rule, int]:
    """At least how many rows break each rule: those that do among rows that lie together."""

    def counted(own: dict[int, Rule]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _together(batches):
                yield from _sums(_Rows(table, {}), own).to_batches()

        return run

    # Few rows are shared out by rules instead.
    size = -(-len(rules) // tasks)
    shares = [dict(list(enumerate(rules))[first : first + size]) for first in range(0, len(rules), size)]
    sums = reduce(DataFrame.unionByName, [rows.mapInArrow(counted(own), _SUMS) for own in shares])
    return {rule: breaking for rule, (_, breaking) in _collected(sums, rules).items()}


def _frequent_values(rows: DataFrame, columns: int, n_rows: int, most: int) -> dict[int, list[str]]:
    """Per column, all values on more than ``most`` rows, and none on fewer than half as many."""
    if n_rows <= most:
        return {}

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _together(batches):
            for c in range(columns):
                numbers, values = _Rows(table, {}).column(c)
                n = np.bincount(numbers[numbers >= 0], minlength=len(values))
                # Where a value is rarer than this, it has less than half of ``most`` rows in all.
                often = np.flatnonzero(2 * n * n_rows >= most * table.num_rows)
                yield pa.RecordBatch.from_pydict({"c": pa.array([c] * len(often), pa.int64()), "value": values.take(pa.array(often)), "n": n[often].astype(np.int64)})

    found = rows.mapInArrow(listed, "c long, value string, n long").groupBy("c", "value").agg(F.sum("n").alias("n"))
    values: dict[int, list[str]] = {}
    for row in found.where(F.col("n") * 2 >= most).collect():
        values.setdefault(row["c"], []).append(row["value"])
    return values


def _tried(rows: DataFrame, rules: list[Rule], frequent: dict[int, list[str]], n_rows: int) -> dict[Rule, tuple[int, int]]:
    """(checked_rows, breaking_rows) of each rule."""
    if not rules:
        return {}
    led: dict[int, dict[int, Rule]] = {}
    for k, (determinants, a) in enumerate(rules):
        for c in determinants:
            led.setdefault(c, {})[k] = determinants, a
            if c not in frequent:
                break
    sums = []
    if led:
        buckets = n_rows // TOGETHER + 1
        dealt = []
        for lead, own in led.items():
            used = {c for determinants, a in own.values() for c in (*determinants, a)}
            value = F.col(f"c{lead}")
            rare = value.isNotNull() & ~value.isin(frequent[lead]) if lead in frequent else value.isNotNull()
            columns = [(F.col(c) if int(c[1:]) in used else F.lit(None).cast("string")).alias(c) for c in rows.columns]
            dealt.append(rows.where(rare).select(F.lit(lead).alias("lead"), F.pmod(F.xxhash64(value), F.lit(buckets)).alias("bucket"), *columns))

        def counted(key: tuple, table: pa.Table) -> pa.Table:
            lead = key[0].as_py()
            return _sums(_Rows(table, frequent), led[lead], lead)

        sums.append(reduce(DataFrame.unionByName, dealt).groupBy("lead", "bucket").applyInArrow(counted, _SUMS))

    rest = {k: rule for k, rule in enumerate(rules) if all(c in frequent for c in rule[0])}
    if rest:

        def combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _together(batches):
                some = _Rows(table, frequent)
                for determinants, numbers in _by_determinants(rest):
                    for a, n, _, at in some.combinations(determinants, list(numbers), some.all_frequent(determinants), find=True):
                        texts = [table[f"c{c}"].take(pa.array(at)).to_pylist() for c in (*determinants, a)]
                        yield pa.RecordBatch.from_pydict({
                            "rule": pa.array([numbers[a]] * len(at), pa.int64()),
                            "determinants": pa.array([list(x) for x in zip(*texts[:-1])] if determinants else [[]] * len(at), pa.list_(pa.string())),
                            "dependent": pa.array(texts[-1], pa.string()),
                            "n": n.astype(np.int64),
                        })

        counts = rows.mapInArrow(combined, "rule long, determinants array<string>, dependent string, n long")
        counts = counts.groupBy("rule", "determinants", "dependent").agg(F.sum("n").alias("n"))
        groups = counts.groupBy("rule", "determinants").agg(F.sum("n").alias("total"), F.max("n").alias("most"))
        shared = groups.where("total > 1 or size(determinants) = 0")
        sums.append(shared.select("rule", F.col("total").alias("checked"), F.expr("total - most").alias("breaking")))
    return _collected(reduce(DataFrame.unionByName, sums), rules)


def column_dependencies(
    df: DataFrame, most_determinants: int = 3, least_rows: int = 100, percent: int = 2, frequent_rows: int = TOGETHER
) -> DataFrame:
    """One row per rule that holds: determinants (names joined by ', '), dependent, checked_rows, breaking_rows.

    Exact copies of a row count once.  A rule is checked on the rows without a
    NULL in its columns that share their determinants' values with another
    such row.  Breaking rows are the fewest to remove so that equal
    determinants mean an equal dependent value.  A rule holds with at least
    ``least_rows`` checked rows and at most ``percent`` percent of them
    breaking it, and is listed unless fewer of its determinants do as well.
    An empty set of determinants means a column with one value throughout.

    The rows of a value on up to ``frequent_rows`` rows may be gathered in one task.
    The number of rules to try grows with the columns to the power of
    ``most_determinants`` + 1: select the columns of interest in wide tables.
    """
    fields = sorted(df.schema.fields, key=lambda f: f.name)
    path = fresh_path(df.sparkSession, "column_dependencies")
    names = [f"c{k}" for k in range(len(fields))]
    # The more rows lie together, the more of those that break a rule are found there.
    parts = df.count() // TOGETHER + 1
    texts = df.distinct().select(*[_as_text(f).alias(c) for f, c in zip(fields, names)])
    texts.coalesce(parts).write.option("compression", "zstd").parquet(path)
    rows = df.sparkSession.read.schema(", ".join(f"{c} string" for c in names)).parquet(path)
    full = rows.agg(F.count(F.lit(1)), *map(F.count, names), *map(F.approx_count_distinct, names)).first()
    telling = sorted(range(len(fields)), key=lambda k: -full[1 + len(fields) + k])
    shares = max(1, df.sparkSession.sparkContext.defaultParallelism // parts)
    frequent = _frequent_values(rows, len(fields), full[0], frequent_rows)
    never_null = {k for k in range(len(fields)) if full[k + 1] == full[0]}

    rules = []
    #: Dependents settled for a set of determinants and all larger ones: the rule holds, or has too few rows to check.
    settled: dict[int, list[frozenset[int]]] = {k: [] for k in range(len(fields))}
    #: Sets with a column that adds nothing to the others: larger determinants than these are never needed.
    redundant: list[frozenset[int]] = []
    for size in range(min(most_determinants, len(fields) - 1) + 1):
        tried: list[Rule] = []
        for determinants in combinations(telling, size):
            if any(r <= set(determinants) for r in redundant):
                continue
            for a in set(range(len(fields))) - set(determinants):
                if not any(s <= set(determinants) for s in settled[a]):
                    tried.append((determinants, a))
        part = [rows.where(f"pmod(xxhash64({', '.join(names)}), {PART}) = 0")] if parts > 1 else []
        for some in (*part, rows):
            if tried:
                least = _least_breaking(some, tried, shares)
                tried = [(x, a) for x, a in tried if 100 * least[x, a] <= percent * min(full[c + 1] for c in (*x, a))]
        for (determinants, a), (checked, breaking) in _tried(rows, tried, frequent, full[0]).items():
            holds = checked >= least_rows and 100 * breaking <= percent * checked
            if holds:
                rules.append((", ".join(fields[c].name for c in sorted(determinants)), fields[a].name, checked, breaking))
            if holds or checked < least_rows:
                settled[a].append(frozenset(determinants))
            if breaking == 0 and a in never_null:
                redundant.append(frozenset(determinants) | {a})
    return df.sparkSession.createDataFrame(rules, RULE_DDL)
