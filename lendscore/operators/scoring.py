"""Scoring the serviced book.

Three stages add rule points to rows of the same borrower, as the scorecard
prescribes:

* payment history  - each repayment row against its loan (joined on loan_id),
* default history  - x credit-history details x delinquency rows of the borrower,
* financial health - x every loan of the borrower x the borrower row.

At borrower grain a borrower with n loans therefore gets many rows; that is
the scorecard's definition and :func:`score_rows` reproduces it.  Loan grain
(:func:`score_loans`) gives one row per loan instead.

Points are computed on each input before any borrower-level join, and the
borrower-level combination is done on (member_id, part, multiplicity)
aggregates: the join then touches distinct values only, and rows are
replicated back at the end by a narrow generator.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscore.functions import rules as R
from lendscore.functions.scorecard import FLAT, card_params_from_struct, resolve
from lendscore.operators.keys import (
    duplicate_keys,
    drop_hot_misses,
    exclude_keys,
    exclude_keys_spread,
    hot_keys,
    latest_distinct_row,
    one_distinct_row,
    replicate,
    single_row_keys,
)
from lendscore.sources.tables import ServicedBook

SCORE_COLUMNS = (
    "member_id",
    "payment_history_pts",
    "defaulters_history_pts",
    "financial_health_pts",
    "loan_score",
    "loan_final_grade",
)

# How many equal rows a row of score_groups stands for.
COPIES = "copies"

POINT_COLUMNS = (
    "last_payment_pts",
    "total_payment_pts",
    "delinq_pts",
    "public_records_pts",
    "bankruptcies_pts",
    "enq_pts",
    "loan_status_pts",
    "home_pts",
    "credit_limit_pts",
    "grade_pts",
)


# ---------------------------------------------------------------- per-input points

def repayment_inputs(repayments: DataFrame, loans: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each (repayment row, loan row) pair with equal loan_id, with the payment rule inputs."""
    r = repayments.select("loan_id", "last_payment_amount", "total_payment_received")
    lo = loans.select("loan_id", "member_id", "monthly_installment", "funded_amount", *keep)
    return r.join(lo, "loan_id")


def repayment_points(repayments: DataFrame, loans: DataFrame, card=FLAT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Payment-history points of each (repayment row, loan row) pair with equal loan_id."""
    p = resolve(card)
    j = repayment_inputs(repayments, loans, keep)
    return j.select(
        "member_id",
        "loan_id",
        *keep,
        R.last_payment_pts(F.col("last_payment_amount"), F.col("monthly_installment"), p).cast("int").alias("last_payment_pts"),
        R.total_payment_pts(F.col("total_payment_received"), F.col("funded_amount"), p).cast("int").alias("total_payment_pts"),
    )


def delinquency_points(delinquencies: DataFrame, card=FLAT) -> DataFrame:
    p = resolve(card)
    return delinquencies.select("member_id", R.delinq_pts(F.col("delinq_2yrs"), p).cast("int").alias("delinq_pts"))


def detail_points(details: DataFrame, card=FLAT) -> DataFrame:
    p = resolve(card)
    return details.select(
        "member_id",
        R.public_records_pts(F.col("pub_rec"), p).cast("int").alias("public_records_pts"),
        R.bankruptcies_pts(F.col("pub_rec_bankruptcies"), p).cast("int").alias("bankruptcies_pts"),
        R.enq_pts(F.col("inq_last_6mths"), p).cast("int").alias("enq_pts"),
    )


def loan_points(loans: DataFrame, card=FLAT) -> DataFrame:
    """Loan-status points per loan row, with the funded amount the credit-limit rule needs."""
    p = resolve(card)
    return loans.select(
        "member_id",
        "loan_id",
        "funded_amount",
        R.loan_status_pts(F.col("loan_status"), p).cast("int").alias("loan_status_pts"),
    )


def borrower_points(customers: DataFrame, card=FLAT) -> DataFrame:
    """Home-ownership and sub-grade points per borrower row, with the credit limit."""
    p = resolve(card)
    return customers.select(
        "member_id",
        "total_high_credit_limit",
        R.home_pts(F.col("home_ownership"), p).cast("int").alias("home_pts"),
        R.grade_pts(F.col("grade"), F.col("sub_grade"), p).alias("grade_pts"),
    )


def with_credit_limit(df: DataFrame, card=FLAT) -> DataFrame:
    p = resolve(card)
    return df.withColumn(
        "credit_limit_pts",
        R.credit_limit_pts(F.col("funded_amount"), F.col("total_high_credit_limit"), p).cast("int"),
    )


def with_parts(df: DataFrame, card=FLAT) -> DataFrame:
    """Add the three weighted parts, the total and the final grade."""
    p = resolve(card)
    pay = R.weighted(p["payment_weight"], F.col("last_payment_pts"), F.col("total_payment_pts"))
    dflt = R.weighted(
        p["default_weight"], F.col("delinq_pts"), F.col("public_records_pts"),
        F.col("bankruptcies_pts"), F.col("enq_pts"),
    )
    fin = R.weighted(
        p["financial_weight"], F.col("loan_status_pts"), F.col("home_pts"),
        F.col("credit_limit_pts"), F.col("grade_pts"),
    )
    out = (
        df.withColumn("payment_history_pts", pay)
        .withColumn("defaulters_history_pts", dflt)
        .withColumn("financial_health_pts", fin)
    )
    return grade_scores(out, p)


def grade_scores(df: DataFrame, card=FLAT) -> DataFrame:
    p = resolve(card)
    score = (F.col("payment_history_pts") + F.col("defaulters_history_pts") + F.col("financial_health_pts")).cast(R.PART)
    return df.withColumn("loan_score", score).withColumn("loan_final_grade", R.final_grade(F.col("loan_score"), p))


# ---------------------------------------------------------------- exclusion

def exclude_duplicate_members(book: ServicedBook) -> tuple[ServicedBook, DataFrame]:
    """Remove borrowers with more than one borrower row from every table keyed by borrower.

    Every copy goes.  Repayment totals carry no borrower key and pass unchanged.
    Returns the filtered book and the bad-borrower list.
    """
    bad, hot = duplicate_keys(book.customers, "member_id"), hot_keys(book.loans, "member_id")
    filtered = ServicedBook(
        customers=exclude_keys(book.customers, bad, "member_id"),
        loans=exclude_keys_spread(book.loans, bad, "member_id", hot),
        repayments=book.repayments,
        delinquencies=exclude_keys_spread(book.delinquencies, bad, "member_id", hot),
        details=exclude_keys_spread(book.details, bad, "member_id", hot),
    )
    return filtered, bad


# ---------------------------------------------------------------- the three stages

def payment_history(book: ServicedBook, card=FLAT, exclude: bool = True) -> DataFrame:
    """member_id, last_payment_pts, total_payment_pts per (repayment, loan) pair."""
    if exclude:
        book, _ = exclude_duplicate_members(book)
    return repayment_points(book.repayments, book.loans, card).select(
        "member_id", "last_payment_pts", "total_payment_pts"
    )


def default_history(book: ServicedBook, card=FLAT, exclude: bool = True) -> DataFrame:
    """Payment-history rows x details rows x delinquency rows of the same borrower."""
    if exclude:
        book, _ = exclude_duplicate_members(book)
    ph = payment_history(book, card, exclude=False)
    det = detail_points(book.details, card)
    dq = delinquency_points(book.delinquencies, card)
    j = det.join(dq, "member_id").join(ph, "member_id")
    return j.select(
        "member_id", "last_payment_pts", "total_payment_pts",
        "delinq_pts", "public_records_pts", "bankruptcies_pts", "enq_pts",
    )


def financial_health(book: ServicedBook, card=FLAT, exclude: bool = True) -> DataFrame:
    """Default-history rows x every loan of the borrower x the borrower row, with the last four points."""
    if exclude:
        book, _ = exclude_duplicate_members(book)
    dh = default_history(book, card, exclude=False)
    lp = loan_points(book.loans, card).drop("loan_id")
    bp = borrower_points(book.customers, card)
    j = with_credit_limit(dh.join(lp, "member_id").join(bp, "member_id"), card)
    return j.select("member_id", *POINT_COLUMNS)


# ---------------------------------------------------------------- borrower-grain scores

CARD_COL = "__card"


def _multiset(df: DataFrame, keys: list[str], cols: list[str], weight: str | None = None) -> DataFrame:
    """(keys, cols, __n): how many rows carry each value combination."""
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return df.groupBy(*keys, *cols).agg(n.cast("bigint").alias("__n"))


def score_rows(book: ServicedBook, card=FLAT, spotless: bool = False, cards: Column | None = None) -> DataFrame:
    """Borrower-grain scores: one row per financial-health combination (see :func:`score_groups`)."""
    groups = score_groups(book, card, spotless, cards)
    return replicate(groups, COPIES).drop(COPIES)


def score_groups(book: ServicedBook, card=FLAT, spotless: bool = False, cards: Column | None = None) -> DataFrame:
    """The distinct rows of :func:`score_rows`, each with the number of its copies.

    Reports aggregate these instead of the full rows.

    Borrowers repeated in the borrower table are excluded first.  Each part is
    weighted on its own stage's rows and reduced to (member_id, part,
    multiplicity); the per-borrower join then touches distinct values only,
    and the product of the multiplicities counts the rows of the full combination
    join.  A borrower with many loans therefore costs a few aggregate rows in
    the shuffles instead of the product of its row counts.

    With ``spotless=True`` a borrower without delinquency rows is scored as if
    it had one row with no delinquencies, instead of being dropped.

    ``cards`` (an array of scorecards-table structs) scores under every card at
    once: each distinct row of rule inputs is paired with each card by a
    generator, the card becomes part of every grouping and join key, and the
    output gains a ``card`` column.
    """
    if cards is not None:
        p = card_params_from_struct(F.col(CARD_COL))
        keys = [CARD_COL, "member_id"]

        weight = "__copies"

        def attach(df: DataFrame) -> DataFrame:
            """Each distinct row of rule inputs, with the number of its copies, under every card."""
            return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(weight)).withColumn(CARD_COL, F.explode(cards))
    else:
        p = resolve(card)
        keys, weight = ["member_id"], None

        def attach(df: DataFrame) -> DataFrame:
            return df

    good = single_row_keys(
        book.customers, "member_id",
        ["home_ownership", "total_high_credit_limit", "grade", "sub_grade"],
    )
    # Every table is reduced per borrower before it meets another one by member_id, which folds a hot
    # borrower's rows where they lie; the last joins leave the excluded borrowers out.
    loans = book.loans
    ph_in = attach(repayment_inputs(book.repayments, loans).drop("loan_id"))
    copies = [weight] if weight else []
    pay = ph_in.select(
        *keys, *copies,
        R.weighted(
            p["payment_weight"],
            R.last_payment_pts(F.col("last_payment_amount"), F.col("monthly_installment"), p),
            R.total_payment_pts(F.col("total_payment_received"), F.col("funded_amount"), p),
        ).alias("payment_history_pts"),
    )
    pay_ms = _multiset(pay, keys, ["payment_history_pts"], weight)

    det = attach(book.details.select("member_id", "pub_rec", "pub_rec_bankruptcies", "inq_last_6mths"))
    det_ms = _multiset(
        det.select(
            *keys, *copies,
            R.public_records_pts(F.col("pub_rec"), p).cast("int").alias("public_records_pts"),
            R.bankruptcies_pts(F.col("pub_rec_bankruptcies"), p).cast("int").alias("bankruptcies_pts"),
            R.enq_pts(F.col("inq_last_6mths"), p).cast("int").alias("enq_pts"),
        ),
        keys, ["public_records_pts", "bankruptcies_pts", "enq_pts"], weight,
    ).withColumnRenamed("__n", "__n_det")
    dq_rows = book.delinquencies.select("member_id", "delinq_2yrs")
    if spotless:
        missing = good.join(dq_rows.select("member_id").distinct(), "member_id", "left_anti")
        dq_rows = dq_rows.unionByName(missing.select("member_id", F.lit(0).alias("delinq_2yrs")))
    dq = attach(dq_rows)
    dq_ms = _multiset(
        dq.select(*keys, *copies, R.delinq_pts(F.col("delinq_2yrs"), p).cast("int").alias("delinq_pts")),
        keys, ["delinq_pts"], weight,
    ).withColumnRenamed("__n", "__n_dq")
    dflt = det_ms.join(dq_ms, keys).select(
        *keys,
        R.weighted(
            p["default_weight"], F.col("delinq_pts"), F.col("public_records_pts"),
            F.col("bankruptcies_pts"), F.col("enq_pts"),
        ).alias("defaulters_history_pts"),
        (F.col("__n_det") * F.col("__n_dq")).alias("__w"),
    )
    dflt_ms = _multiset(dflt, keys, ["defaulters_history_pts"], weight="__w")

    loan_ms = _multiset(
        attach(loans.select("member_id", "funded_amount", "loan_status")).select(
            *keys, *copies, "funded_amount",
            R.loan_status_pts(F.col("loan_status"), p).cast("int").alias("loan_status_pts"),
        ),
        keys, ["funded_amount", "loan_status_pts"], weight,
    )
    fin = attach(good).join(loan_ms, keys).select(
        *keys,
        R.weighted(
            p["financial_weight"],
            F.col("loan_status_pts"),
            R.home_pts(F.col("home_ownership"), p),
            R.credit_limit_pts(F.col("funded_amount"), F.col("total_high_credit_limit"), p),
            R.grade_pts(F.col("grade"), F.col("sub_grade"), p),
        ).alias("financial_health_pts"),
        F.col("__n").alias("__w"),
    )
    fin_ms = _multiset(fin, keys, ["financial_health_pts"], weight="__w")

    combos = (
        pay_ms.withColumnRenamed("__n", "__n_pay")
        .join(dflt_ms.withColumnRenamed("__n", "__n_dflt"), keys)
        .join(fin_ms.withColumnRenamed("__n", "__n_fin"), keys)
        .withColumn(COPIES, F.col("__n_pay") * F.col("__n_dflt") * F.col("__n_fin"))
    )
    scored = grade_scores(combos, p)
    if cards is not None:
        return scored.select(F.col(CARD_COL).getField("card").alias("card"), *SCORE_COLUMNS, COPIES)
    return scored.select(*SCORE_COLUMNS, COPIES)


# ---------------------------------------------------------------- loan-grain scores

def loan_grain_inputs(book: ServicedBook) -> DataFrame:
    """One row per scorable loan with every rule input, for loan-grain scoring.

    Repeated borrowers are excluded; exact copies count once; loans (and, in
    the credit-history tables, borrowers) with differing rows are left out;
    each loan uses its repayment row with the latest ingest date, a tie
    between differing rows leaving the loan out.
    """
    good = single_row_keys(
        book.customers, "member_id",
        ["home_ownership", "total_high_credit_limit", "grade", "sub_grade"],
    )
    keys = good.select("member_id")
    # Differing rows of a loan are found among all its rows, whoever the borrower.
    loans = drop_hot_misses(one_distinct_row(book.loans, "loan_id"), keys, "member_id", hot_keys(book.loans, "member_id"))
    dq, det = one_distinct_row(book.delinquencies, "member_id"), one_distinct_row(book.details, "member_id")
    rep = latest_distinct_row(book.repayments, "loan_id", "ingest_date")
    loan_side = loans.select(
        "loan_id", "member_id", "funded_amount", "monthly_installment", "loan_status",
        "loan_purpose", "issue_date",
    ).join(rep.select("loan_id", "last_payment_amount", "total_payment_received"), "loan_id")
    member_side = (
        good.join(dq.select("member_id", "delinq_2yrs"), "member_id")
        .join(det.select("member_id", "pub_rec", "pub_rec_bankruptcies", "inq_last_6mths"), "member_id")
    )
    return loan_side.join(member_side, "member_id")


def loan_grain_points(inputs: DataFrame, card=FLAT) -> DataFrame:
    """The ten rule points of each loan-grain input row (other input columns kept)."""
    p = resolve(card)
    return inputs.select(
        "*",
        R.last_payment_pts(F.col("last_payment_amount"), F.col("monthly_installment"), p).cast("int").alias("last_payment_pts"),
        R.total_payment_pts(F.col("total_payment_received"), F.col("funded_amount"), p).cast("int").alias("total_payment_pts"),
        R.delinq_pts(F.col("delinq_2yrs"), p).cast("int").alias("delinq_pts"),
        R.public_records_pts(F.col("pub_rec"), p).cast("int").alias("public_records_pts"),
        R.bankruptcies_pts(F.col("pub_rec_bankruptcies"), p).cast("int").alias("bankruptcies_pts"),
        R.enq_pts(F.col("inq_last_6mths"), p).cast("int").alias("enq_pts"),
        R.loan_status_pts(F.col("loan_status"), p).cast("int").alias("loan_status_pts"),
        R.home_pts(F.col("home_ownership"), p).cast("int").alias("home_pts"),
        R.credit_limit_pts(F.col("funded_amount"), F.col("total_high_credit_limit"), p).cast("int").alias("credit_limit_pts"),
        R.grade_pts(F.col("grade"), F.col("sub_grade"), p).alias("grade_pts"),
    )


def score_loans(book: ServicedBook, card=FLAT, extra: tuple[str, ...] = ()) -> DataFrame:
    """Loan-grain scores: one row per scorable loan, with loan_id."""
    pts = with_parts(loan_grain_points(loan_grain_inputs(book), card), card)
    return pts.select("loan_id", *SCORE_COLUMNS, *extra)


def rule_points_breakdown(book: ServicedBook, card=FLAT) -> DataFrame:
    """Every rule's points for each loan scored at loan grain."""
    return loan_grain_points(loan_grain_inputs(book), card).select("loan_id", "member_id", *POINT_COLUMNS)
