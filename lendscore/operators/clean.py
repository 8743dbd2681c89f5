"""Cleaning the raw tables split from the extract, and missing-value strategies.

Each cleaner is a lazy DataFrame function.  ``at`` fixes the ingest time for
repeatable runs; by default it is the query's start time, the same for every
row.  Aggregates that a rule needs (the mean employment length, column means)
stay inside the plan as scalar subqueries, so no value makes a round trip
through the Python process.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lendscore.functions.cleaning import (
    ALLOWED_PURPOSES,
    digits_to_int,
    int_or_zero,
    null_zero_text,
    reads_as_zero,
    replace_overlong,
    restrict_category,
    term_to_years,
    truncate_int,
)
from lendscore.functions.keys import pack_members, unpack_members

CUSTOMER_RENAMES = {
    "annual_inc": "annual_income",
    "addr_state": "address_state",
    "zip_code": "address_zipcode",
    "country": "address_country",
    "tot_hi_cred_lim": "total_high_credit_limit",
    "annual_inc_joint": "join_annual_income",
}

LOAN_REQUIRED = (
    "loan_amount", "funded_amount", "loan_term_months", "intrest_rate",
    "monthly_installment", "issue_date", "loan_status", "loan_purpose",
)

REPAYMENT_REQUIRED = (
    "total_principal_received", "total_intrest_received", "total_late_fee_received",
    "total_payment_received", "last_payment_amount",
)


def ingest_time(at: dt.datetime | None = None) -> Column:
    """The ingest timestamp: ``at`` when given, else the query's start time."""
    if at is None:
        return F.localtimestamp()
    return F.lit(at).cast("timestamp_ntz")


def drop_missing(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with NULL (or NaN, for floating columns) in any listed column; no list means all."""
    subset = list(subset) if subset else None
    return df.dropna(how="any", subset=subset)


# ---------------------------------------------------------------- customers

def _customer_steps(raw: DataFrame, at=None) -> DataFrame:
    """Rename, de-duplicate, require income, parse employment length and stamp.

    The stamp is one constant per run, so adding it after de-duplication
    gives the same rows while keeping it out of the shuffle key.
    """
    renamed = raw.withColumnsRenamed(CUSTOMER_RENAMES)
    deduped = unpack_members(pack_members(renamed).distinct())
    kept = drop_missing(deduped, ["annual_income"])
    return kept.withColumn("emp_length", digits_to_int(F.col("emp_length"))).withColumn("ingest_date", ingest_time(at))


def impute_floor_mean(df: DataFrame, col: str) -> DataFrame:
    """Fill NULLs of ``col`` with the floor of its mean; a column without values stays NULL.

    The mean is a scalar subquery, evaluated inside the plan.
    """
    mean_floor = df.select(F.floor(F.avg(col)).cast(df.schema[col].dataType)).scalar()
    return df.withColumn(col, F.coalesce(F.col(col), mean_floor))


def clean_customers(raw: DataFrame, at=None) -> DataFrame:
    """Clean the raw borrower table.

    Rows equal in every column count once; rows without income go; employment
    length keeps its digits only and missing values take the floor of the
    mean of the kept rows; states longer than two characters become 'NA'.
    """
    out = impute_floor_mean(_customer_steps(raw, at), "emp_length").withColumn(
        "address_state", replace_overlong(F.col("address_state"))
    )
    return out.select(
        "member_id", "emp_title", "emp_length", "home_ownership", "annual_income",
        "address_state", "address_zipcode", "address_country", "grade", "sub_grade",
        "verification_status", "total_high_credit_limit", "application_type",
        "join_annual_income", "verification_status_joint", "ingest_date",
    )


# ---------------------------------------------------------------- loans

def clean_loans(raw: DataFrame, at=None) -> DataFrame:
    """Clean the raw loan table: require eight columns, term to years, restrict purposes."""
    kept = drop_missing(raw.withColumn("ingest_date", ingest_time(at)), LOAN_REQUIRED)
    return kept.select(
        "loan_id", "member_id", "loan_amount", "funded_amount",
        term_to_years(F.col("loan_term_months")).alias("loan_term_years"),
        "intrest_rate", "monthly_installment", "issue_date", "loan_status",
        restrict_category(F.col("loan_purpose"), ALLOWED_PURPOSES).alias("loan_purpose"),
        "loan_title", "ingest_date",
    )


# ---------------------------------------------------------------- repayments

def repaired_total() -> Column:
    """A zero total with non-zero principal becomes principal + interest + late fee."""
    t = F.col("total_payment_received")
    needs = (t == 0) & (F.col("total_principal_received") != 0)
    return F.when(
        needs,
        F.col("total_principal_received") + F.col("total_intrest_received") + F.col("total_late_fee_received"),
    ).otherwise(t)


def clean_repayments(raw: DataFrame, at=None) -> DataFrame:
    """Clean the raw repayment table: require amounts, repair and drop zero totals, blank zero dates."""
    kept = drop_missing(raw.withColumn("ingest_date", ingest_time(at)), REPAYMENT_REQUIRED)
    repaired = kept.withColumn("total_payment_received", repaired_total())
    return repaired.where(F.col("total_payment_received") != 0).select(
        "loan_id", "total_principal_received", "total_intrest_received",
        "total_late_fee_received", "total_payment_received", "last_payment_amount",
        null_zero_text(F.col("last_payment_date")).alias("last_payment_date"),
        null_zero_text(F.col("next_payment_date")).alias("next_payment_date"),
        "ingest_date",
    )


# ---------------------------------------------------------------- credit history

def clean_delinquencies(raw: DataFrame) -> DataFrame:
    """Borrowers with a delinquency signal, one row per qualifying credit-history row."""
    delinq = int_or_zero(F.col("delinq_2yrs"))
    kept = raw.where((delinq > 0) | (F.col("mths_since_last_delinq") > 0))
    return kept.select(
        "member_id",
        int_or_zero(F.col("delinq_2yrs")).alias("delinq_2yrs"),
        "delinq_amnt",
        truncate_int(F.col("mths_since_last_delinq")).alias("mths_since_last_delinq"),
    )


def record_details(raw: DataFrame) -> DataFrame:
    """Every row's public records, bankruptcies and enquiries as whole numbers, NULL as 0."""
    return raw.select(
        "member_id",
        int_or_zero(F.col("pub_rec")).alias("pub_rec"),
        int_or_zero(F.col("pub_rec_bankruptcies")).alias("pub_rec_bankruptcies"),
        int_or_zero(F.col("inq_last_6mths")).alias("inq_last_6mths"),
    )


def flagged_members(raw: DataFrame) -> DataFrame:
    """Borrowers with any public record, bankruptcy or enquiry above 0 (raw values; repeats kept)."""
    cond = (F.col("pub_rec") > 0) | (F.col("pub_rec_bankruptcies") > 0) | (F.col("inq_last_6mths") > 0)
    return raw.where(cond).select("member_id")


def clean_defaulters(raw: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(delinquencies, flagged members, record details) from the raw credit-history table."""
    return clean_delinquencies(raw), flagged_members(raw), record_details(raw)


# ---------------------------------------------------------------- missing-value strategies

def _numeric_columns(df: DataFrame, subset: Iterable[str] | None) -> list[str]:
    cols = list(subset) if subset else df.columns
    return [c for c in cols if isinstance(df.schema[c].dataType, NumericType)]


def fill_zero(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Fill NULL (and NaN) in numeric columns with 0."""
    cols = _numeric_columns(df, subset)
    return df.fillna(0, subset=cols) if cols else df


def impute_mean(df: DataFrame, subset: Iterable[str] | None = None) -> DataFrame:
    """Fill NULLs in numeric columns with that column's mean over the whole table.

    The means are one aggregate evaluated as a scalar subquery; a column
    without values stays NULL.
    """
    cols = _numeric_columns(df, subset)
    if not cols:
        return df
    means = df.select(F.struct(*[F.avg(c).alias(c) for c in cols]).alias("m")).scalar()
    return df.withColumns(
        {c: F.coalesce(F.col(c), means.getField(c).cast(df.schema[c].dataType)) for c in cols}
    )


def forward_fill(
    df: DataFrame,
    cols: Iterable[str],
    partition_by: Iterable[str],
    order_by: Iterable[str],
    flag: str | None = None,
    split_by: Column | None = None,
) -> DataFrame:
    """Carry the last non-NULL value of each column forward within a partition.

    ``flag`` names an optional boolean column that is true where the first
    listed column was filled from an earlier row.

    ``split_by`` (a Column that never decreases along ``order_by``, such as
    the day of a timestamp) cuts each partition into ordered segments, so a
    hot partition no longer lands in one task: every segment is filled on its
    own, each segment's last non-NULL value is found with one aggregation,
    and a window over those few per-segment rows carries values across
    segments.  The result is the same as without splitting.
    """
    cols = list(cols)
    partition_by = list(partition_by)
    order_by = list(order_by)
    if split_by is None:
        w = Window.partitionBy(*partition_by).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
        out = df
        for c in cols:
            prev = F.last(F.col(c), ignorenulls=True).over(w)
            if flag and c == cols[0]:
                out = out.withColumn(flag, F.col(c).isNull() & prev.isNotNull())
            out = out.withColumn(c, F.coalesce(F.col(c), prev))
        return out

    seg = "__segment"
    keyed = df.withColumn(seg, split_by)
    inner = Window.partitionBy(*partition_by, seg).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    order_key = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order_by])
    ends = keyed.groupBy(*partition_by, seg).agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order_key)).alias(f"__end_{c}") for c in cols]
    )
    across = Window.partitionBy(*partition_by).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(
        *partition_by, seg,
        *[F.last(F.col(f"__end_{c}"), ignorenulls=True).over(across).alias(f"__in_{c}") for c in cols],
    )
    out = keyed.join(carried, [*partition_by, seg], "left")
    for c in cols:
        prev = F.coalesce(F.last(F.col(c), ignorenulls=True).over(inner), F.col(f"__in_{c}"))
        if flag and c == cols[0]:
            out = out.withColumn(flag, F.col(c).isNull() & prev.isNotNull())
        out = out.withColumn(c, F.coalesce(F.col(c), prev))
    return out.drop(seg, *[f"__in_{c}" for c in cols])


def previous_value(
    df: DataFrame,
    col: str,
    partition_by: Iterable[str],
    order_by: Iterable[str],
    split_by: Column,
    name: str = "previous",
) -> DataFrame:
    """Add the value of ``col`` on the previous row of the same partition, and ``has_<name>``.

    ``has_<name>`` is false on a partition's first row, where the value is
    NULL; a NULL value with ``has_<name>`` true is a real NULL.

    As in :func:`forward_fill`, ``split_by`` (never decreasing along
    ``order_by``) cuts each partition into ordered segments: rows take their
    predecessor within the segment, and a segment's first row takes the last
    row of the nearest earlier segment, found from one row per segment.  A
    hot partition is thus spread over many tasks.
    """
    partition_by, order_by = list(partition_by), list(order_by)
    seg = "__segment"
    keyed = df.withColumn(seg, split_by)
    inner = Window.partitionBy(*partition_by, seg).orderBy(*order_by)
    order_key = F.struct(*[F.col(o) for o in order_by])
    ends = keyed.groupBy(*partition_by, seg).agg(F.max_by(F.struct(F.col(col).alias("v")), order_key).alias("__end"))
    across = Window.partitionBy(*partition_by).orderBy(seg)
    carried = ends.select(*partition_by, seg, F.lag(F.col("__end"), 1).over(across).alias("__before"))
    out = keyed.join(carried, [*partition_by, seg], "left")
    first_in_segment = F.row_number().over(inner) == 1
    return (
        out.withColumn(
            name, F.when(first_in_segment, F.col("__before.v")).otherwise(F.lag(F.col(col), 1).over(inner))
        )
        .withColumn(f"has_{name}", ~first_in_segment | F.col("__before").isNotNull())
        .drop(seg, "__before")
    )


def handle_missing_values(df: DataFrame, strategy: str = "drop", subset: Iterable[str] | None = None, **kw) -> DataFrame:
    """Dispatch a missing-value strategy: 'drop', 'default' (zero), 'mean' or 'forward_fill'."""
    if strategy == "drop":
        return drop_missing(df, subset)
    if strategy == "default":
        return fill_zero(df, subset)
    if strategy == "mean":
        return impute_mean(df, subset)
    if strategy == "forward_fill":
        return forward_fill(df, subset or [], kw["partition_by"], kw["order_by"])
    raise ValueError(f"unknown missing-value strategy {strategy!r}")


# ---------------------------------------------------------------- audit

def _missing(df: DataFrame, cols: Iterable[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        miss = F.col(c).isNull()
        if df.schema[c].dataType.typeName() in ("double", "float"):
            miss = miss | F.isnan(c)
        cond = cond | miss
    return cond


def _long(table: str, stats: DataFrame) -> DataFrame:
    measures = stats.columns
    return stats.select(*[F.col(c).cast("bigint") for c in measures]).unpivot(
        [], measures, "measure", "value"
    ).select(F.lit(table).alias("table_name"), "measure", "value")


def cleaning_audit(raw: dict[str, DataFrame]) -> DataFrame:
    """Row counts before and after each cleaning rule, as (table_name, measure, value).

    ``raw`` holds the split tables (customers, loans, repayments, defaulters).
    Every table is counted in a single aggregation that evaluates each rule as
    a predicate; customers first collapse to distinct rows with their
    multiplicity, so de-duplication costs one shuffle.
    """
    cust = raw["customers"].withColumnsRenamed(CUSTOMER_RENAMES)
    distinct = cust.groupBy(*cust.columns).agg(F.count(F.lit(1)).alias("__copies"))
    has_income = ~_missing(distinct, ["annual_income"])
    emp = digits_to_int(F.col("emp_length"))
    cs = distinct.agg(
        F.sum("__copies").alias("rows_in"),
        F.count(F.lit(1)).alias("__distinct"),
        F.count_if(~has_income).alias("missing_income_dropped"),
        F.count_if(has_income & emp.isNull()).alias("__emp_null"),
        F.count_if(has_income & emp.isNotNull()).alias("__emp_values"),
        F.count_if(has_income & (F.length("address_state") > 2)).alias("state_replaced"),
        F.count_if(has_income).alias("rows_out"),
    ).select(
        F.coalesce(F.col("rows_in"), F.lit(0)).alias("rows_in"),
        (F.coalesce(F.col("rows_in"), F.lit(0)) - F.col("__distinct")).alias("duplicates_removed"),
        "missing_income_dropped",
        F.when(F.col("__emp_values") > 0, F.col("__emp_null")).otherwise(F.lit(0)).alias("emp_length_imputed"),
        "state_replaced",
        "rows_out",
    )

    loans = raw["loans"]
    lkept = ~_missing(loans, LOAN_REQUIRED)
    ls = loans.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~lkept).alias("missing_dropped"),
        F.count_if(lkept & term_to_years(F.col("loan_term_months")).isNull()).alias("term_unreadable"),
        F.count_if(lkept & ~F.col("loan_purpose").isin(list(ALLOWED_PURPOSES))).alias("purpose_replaced"),
        F.count_if(lkept).alias("rows_out"),
    )

    rep = raw["repayments"]
    rkept = ~_missing(rep, REPAYMENT_REQUIRED)
    fixed = repaired_total()
    survives = rkept & (fixed != 0)
    rs = rep.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~rkept).alias("missing_dropped"),
        F.count_if(rkept & ~fixed.eqNullSafe(F.col("total_payment_received"))).alias("totals_repaired"),
        F.count_if(rkept & (fixed == 0)).alias("zero_totals_dropped"),
        F.count_if(
            survives & (reads_as_zero(F.col("last_payment_date")) | reads_as_zero(F.col("next_payment_date")))
        ).alias("dates_blanked"),
        F.count_if(survives).alias("rows_out"),
    )

    dfl = raw["defaulters"]
    delinq = int_or_zero(F.col("delinq_2yrs"))
    ds = dfl.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if((delinq > 0) | (F.col("mths_since_last_delinq") > 0)).alias("rows_out"),
    )
    return (
        _long("customers", cs)
        .unionByName(_long("loans", ls))
        .unionByName(_long("repayments", rs))
        .unionByName(_long("delinquencies", ds))
    )
