"""What loans owe by contract, month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscore.operators.keys import one_distinct_row
from lendscore.operators.reporting import ISSUE_MONTHS


def issue_month(c: Column) -> Column:
    """The first day of a 'Mon-YYYY' month; NULL when the text is not of that form."""
    pattern = rf"^({ISSUE_MONTHS})-([0-9]{{4}})\z"
    months = ISSUE_MONTHS.split("|")
    number = F.array_position(F.array(*map(F.lit, months)), F.regexp_extract(c, pattern, 1)).cast("int")
    return F.when(c.rlike(pattern), F.make_date(F.regexp_extract(c, pattern, 2).cast("int"), number, F.lit(1)))


def owed_after(amount: Column, rate: Column, instalment: Column, months: Column) -> Column:
    """What is still owed after some instalments, at a monthly rate: the annuity formula, 0 once repaid."""
    growth = F.expm1(months * F.log1p(rate))
    paid = F.when(rate > 0, instalment * growth / rate).otherwise(instalment * months)
    return F.greatest(amount * (1 + growth) - paid, F.lit(0.0))


def cash_flow_schedule(loans: DataFrame) -> DataFrame:
    """Per month: the loans with an instalment due, and the principal and interest due.

    Exact copies of a loan count once and loans with differing rows are left
    out, as are loans without a usable amount, rate, instalment, term or issue
    month.  The last instalment repays all that is still owed, so the
    principal adds up to the loans' funded amounts.  Each month is computed
    from the annuity formula on its own, so nothing is carried from row to row.
    """
    columns = ("funded_amount", "intrest_rate", "monthly_installment", "loan_term_years", "issue_date")
    rows = one_distinct_row(loans, "loan_id").select(*columns, issue_month(F.col("issue_date")).alias("issued"))
    usable = F.col("issued").isNotNull() & (F.col("loan_term_years") > 0)
    for name in ("funded_amount", "monthly_installment", "intrest_rate"):
        c = F.col(name)
        usable &= ((c >= 0) if name == "intrest_rate" else (c > 0)) & (c < float("inf"))
    rate, instalments = F.col("intrest_rate") / 1200, F.col("loan_term_years") * 12
    due = rows.where(usable).select("*", F.explode(F.sequence(F.lit(1), instalments)).alias("k"))
    before = owed_after(F.col("funded_amount"), rate, F.col("monthly_installment"), F.col("k") - 1)
    after = F.when(F.col("k") < instalments, owed_after(F.col("funded_amount"), rate, F.col("monthly_installment"), F.col("k")))
    return due.groupBy(F.add_months("issued", F.col("k")).alias("due_month")).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(before - F.coalesce(after, F.lit(0.0))).alias("principal_due"),
        F.sum(before * rate).alias("interest_due"),
    )
