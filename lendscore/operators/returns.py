"""What closed loans earned, from the single payments made on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscore.operators.outcomes import month_number
from lendscore.operators.schedule import issue_month

#: Newton steps for the rate; a handful are enough, as the function is nearly straight.
STEPS = 20

#: ln(1 / (1 + r)): starts where the largest discounted payment alone is worth the loan, beyond the root, and comes
#: down to it.  The logarithm of the payments' worth is convex in it, so no step goes too far.
_LOG_DISCOUNT = f"""
aggregate(
  sequence(1, {STEPS}),
  array_min(transform(flows, x -> ln(funded_amount / x.paid) / x.m)),
  (y, step) -> aggregate(
    flows,
    named_struct('worth', 0D, 'slope', 0D),
    (a, x) -> named_struct('worth', a.worth + x.paid * exp(x.m * y), 'slope', a.slope + x.m * x.paid * exp(x.m * y)),
    a -> y - (ln(a.worth) - ln(funded_amount)) * a.worth / a.slope
  )
)
"""

#: Carries what a loan owes from payment to payment: interest first, then principal; unpaid interest bears none.
_ALLOCATED = """
aggregate(
  flows,
  named_struct('m', 0, 'principal', funded_amount, 'interest', 0D, 'got_interest', 0D, 'got_principal', 0D, 'over', 0D),
  (a, x) -> aggregate(
    array(a.interest + a.principal * intrest_rate / 1200 * (x.m - a.m)),
    a,
    (b, due) -> named_struct(
      'm', x.m,
      'principal', b.principal - least(b.principal, x.paid - least(due, x.paid)),
      'interest', due - least(due, x.paid),
      'got_interest', b.got_interest + least(due, x.paid),
      'got_principal', b.got_principal + least(b.principal, x.paid - least(due, x.paid)),
      'over', b.over + x.paid - least(due, x.paid) - least(b.principal, x.paid - least(due, x.paid))
    )
  )
)
"""


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def loan_flows(closed: DataFrame, payments: DataFrame) -> DataFrame:
    """Each closed loan with total_paid, ``flows`` (its months with money: m after the issue month, paid) and whether it is ``usable``.

    Payments of a calendar month add up, to the cent, before they meet the
    loan, so a loan carries one entry per month.
    """
    counted = payments.where(F.col("paid_on").isNotNull() & _finite(F.col("amount")))
    months = counted.groupBy("loan_id", month_number(F.col("paid_on")).alias("month")).agg(
        F.round(F.sum(F.col("amount").cast("decimal(28,6)")), 2).cast("double").alias("paid")
    )
    each = months.groupBy("loan_id").agg(
        F.sum(F.col("paid").cast("decimal(28,2)")).cast("double").alias("total_paid"),
        F.min("month").alias("first"), F.min("paid").alias("least"),
        F.array_sort(F.collect_list(F.when(F.col("paid") != 0, F.struct("month", "paid")))).alias("months"),
    )
    issued = month_number(issue_month(F.col("issue_date")))
    joined = closed.join(each, "loan_id", "left").withColumn("issued", issued)
    flows = F.transform(
        F.coalesce("months", F.expr("cast(array() as array<struct<month: int, paid: double>>)")),
        lambda x: F.struct((x["month"] - F.col("issued")).alias("m"), x["paid"].alias("paid")),
    )
    usable = _finite(F.col("funded_amount")) & (F.col("funded_amount") > 0) & F.col("issued").isNotNull()
    usable &= F.coalesce((F.col("least") >= 0) & (F.col("first") > F.col("issued")), F.lit(True))
    return joined.select(
        "loan_id", "funded_amount", "intrest_rate", F.coalesce("total_paid", F.lit(0.0)).alias("total_paid"),
        usable.alias("usable"), flows.alias("flows"),
    )


def loan_yield(closed: DataFrame, payments: DataFrame) -> DataFrame:
    """Per closed loan: total_paid and the yearly return, in percent, at which its payments are worth the funded amount.

    -100 if nothing came back; NULL for loans without a usable amount or issue
    month, with a month in which more was returned than paid, or with a
    payment before the month after issue.
    """
    rate = F.when(F.size("flows") == 0, -100.0).otherwise(100 * F.expm1(-12 * F.expr(_LOG_DISCOUNT)))
    return loan_flows(closed, payments).select("loan_id", "total_paid", F.when(F.col("usable"), rate).alias("annual_yield"))


def allocate_payments(closed: DataFrame, payments: DataFrame) -> DataFrame:
    """Per closed loan: how much of its money was principal, interest and overpaid, and the principal left.

    Every month adds interest on the principal still owed; payments settle
    interest first, then principal.  Loans that :func:`loan_yield` gives no
    return, or without a usable rate, are left out.
    """
    rows = loan_flows(closed, payments).where("usable").where(_finite(F.col("intrest_rate")) & (F.col("intrest_rate") >= 0))
    return rows.select("loan_id", F.expr(_ALLOCATED).alias("a")).select(
        "loan_id", F.col("a.got_principal").alias("total_principal_received"), F.col("a.got_interest").alias("total_intrest_received"),
        F.col("a.over").alias("overpaid"), F.col("a.principal").alias("principal_left"),
    )
