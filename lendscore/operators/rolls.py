"""Where today's loans will stand in the months ahead."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscore.operators.keys import one_distinct_row
from lendscore.operators.outcomes import month_number

STATES = ("fully paid", "current", "in grace period", "late (16-30 days)", "late (31-120 days)", "charged off", "default")
#: States that a loan never leaves.
FINAL = ("fully paid", "charged off", "default")

#: Applies the chances of moving once for each month ahead.
_AHEAD = """
aggregate(
  sequence(1, {months}),
  array(loans),
  (path, k) -> array_append(path, transform(
    chances[0], (x, t) -> aggregate(sequence(0, size(chances) - 1), 0D, (sum, s) -> sum + element_at(path, -1)[s] * chances[s][t])
  ))
)
"""


def loan_state(status: Column) -> Column:
    """The place (from 0) in ``STATES`` of the first state that the status text names; NULL if it names none."""
    text = F.lower(status)
    return F.coalesce(*[F.when(text.contains(state), F.lit(k)) for k, state in enumerate(STATES)])


def roll_rate_forecast(loans: DataFrame, messages: DataFrame, months: int = 12) -> DataFrame:
    """Expected loans per state for each month from now (0) on: an absorbing Markov chain.

    A loan's latest message in a month gives its state there, and its states
    in successive months are a move; the chance of a move is its share among
    the moves from that state.  Loans start in the state of their latest
    message, or else of the loan book; exact copies count once, and loans with
    differing rows or without a state are left out.
    """
    known = messages.withColumn("state", loan_state(F.col("loan_status"))).where("state is not null")
    order = F.struct("reported_at", "update_id")
    monthly = known.groupBy("loan_id", month_number(F.col("reported_at")).alias("month")).agg(F.max(F.struct(order.alias("at"), "state")).alias("last"))
    by_month = Window.partitionBy("loan_id").orderBy("month")
    steps = monthly.select(
        F.col("last.state").alias("s"), F.lead("last.state").over(by_month).alias("t"),
        (F.lead("month").over(by_month) - F.col("month")).alias("gap"),
    )
    moves = steps.where("gap = 1").groupBy("s", "t").agg(F.count("*").alias("n"))
    latest = monthly.groupBy("loan_id").agg(F.max("last").alias("last"))
    book = one_distinct_row(loans, "loan_id").join(latest, "loan_id", "left")
    now = book.select(F.coalesce("last.state", loan_state(F.col("loan_status"))).alias("s")).where("s is not null")
    counts = moves.unionByName(now.groupBy("s").agg(F.count("*").alias("n")).withColumn("t", F.lit(-1)))

    def count(s: int, t: int) -> Column:
        return F.coalesce(F.sum(F.when((F.col("s") == s) & (F.col("t") == t), F.col("n"))), F.lit(0)).cast("double")

    places = range(len(STATES))
    table = counts.agg(
        F.array(*[count(s, -1) for s in places]).alias("loans"),
        F.array(*[F.array(*[count(s, t) for t in places]) for s in places]).alias("moves"),
    )
    final = F.array(*[F.lit(state in FINAL) for state in STATES])

    def chances(row: Column, s: Column) -> Column:
        total = F.aggregate(row, F.lit(0.0), lambda a, n: a + n)
        stays = final[s] | (total == 0)
        return F.transform(row, lambda n, t: F.when(stays, (s == t).cast("double")).otherwise(F.try_divide(n, total)))

    ahead = table.withColumn("chances", F.transform("moves", chances)).select(F.posexplode(F.expr(_AHEAD.format(months=months))).alias("months_ahead", "expected"))
    each = F.posexplode(F.arrays_zip(F.array(*map(F.lit, STATES)).alias("state"), F.col("expected").alias("loans"))).alias("place", "x")
    return ahead.select("months_ahead", each).select("months_ahead", F.col("x.state").alias("state"), F.col("x.loans").alias("expected_loans"))
