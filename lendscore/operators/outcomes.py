"""How and when closed loans ended."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscore.operators.model import default_label
from lendscore.operators.schedule import issue_month


def month_number(date: Column) -> Column:
    """Calendar months since year 0."""
    return F.year(date) * 12 + F.month(date)


def labelled_loans(closed: DataFrame) -> DataFrame:
    """Loans with a known outcome: ``label`` is 1 if lost, 0 if repaid."""
    return closed.withColumn("label", default_label(F.col("outcome"))).where("label is not null")


def default_timing(closed: DataFrame) -> DataFrame:
    """Per grade and month of age: loans still open, lost and repaid, and the shares lost and repaid by then.

    Losing and repaying compete: a repaid loan can no longer be lost, so each
    share is of all the grade's loans, and the two add up to 1 in the end.
    Loans without a usable issue month, or that ended before it, are left out.
    Only counts per age reach the windows.
    """
    age = month_number(F.col("outcome_date")) - month_number(issue_month(F.col("issue_date")))
    ended = labelled_loans(closed).select("grade", age.alias("age_months"), "label").where("age_months >= 0")
    lost = F.sum("label").cast("bigint").alias("lost_loans")
    ends = ended.groupBy("grade", "age_months").agg(lost, F.sum(1 - F.col("label")).cast("bigint").alias("repaid_loans"))
    none = F.lit(0).cast("bigint")
    ages = ends.groupBy("grade").agg(F.max("age_months").alias("oldest"))
    ages = ages.select("grade", F.explode(F.sequence(F.lit(0), "oldest")).alias("age_months"), none.alias("lost_loans"), none.alias("repaid_loans"))
    every = ends.unionByName(ages).groupBy("grade", "age_months").agg(
        F.sum("lost_loans").alias("lost_loans"), F.sum("repaid_loans").alias("repaid_loans")
    )
    later = Window.partitionBy("grade").orderBy("age_months").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("grade").orderBy("age_months").rowsBetween(Window.unboundedPreceding, 0)
    loans = F.sum(F.col("lost_loans") + F.col("repaid_loans"))
    every = every.select("*", loans.over(later).alias("open_loans"), loans.over(Window.partitionBy("grade")).alias("all"))
    return every.select(
        "grade", "age_months", "open_loans", "lost_loans", "repaid_loans",
        (F.sum("lost_loans").over(so_far) / F.col("all")).alias("lost_share"),
        (F.sum("repaid_loans").over(so_far) / F.col("all")).alias("repaid_share"),
    )
