"""Scorecards read from a table: validation and scoring under every valid card."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscore.operators.scoring import score_rows
from lendscore.sources.tables import ServicedBook


def _checks() -> dict[str, F.Column]:
    weight_sum = (
        F.col("payment_weight").cast("decimal(8,4)")
        + F.col("default_weight").cast("decimal(8,4)")
        + F.col("financial_weight").cast("decimal(8,4)")
    ).cast("decimal(8,4)")
    cut = [F.col(f"grade_{g}_above") for g in "abcde"]
    cutoffs_ok = (cut[0] >= cut[1]) & (cut[1] >= cut[2]) & (cut[2] >= cut[3]) & (cut[3] >= cut[4])
    weights_ok = F.coalesce(weight_sum.between(0.99, 1.01), F.lit(False))
    cutoffs_ok = F.coalesce(cutoffs_ok, F.lit(False))
    return {
        "weight_sum": weight_sum,
        "weights_ok": weights_ok,
        "cutoffs_ok": cutoffs_ok,
        "valid": weights_ok & cutoffs_ok,
    }


def validate_scorecards(cards: DataFrame) -> DataFrame:
    """Per card: exact weight sum, weights within 0.99-1.01, cut-offs not ascending, valid."""
    return cards.select("card", *[c.alias(n) for n, c in _checks().items()])


def score_custom_cards(book: ServicedBook, cards: DataFrame) -> DataFrame:
    """Score the book under every valid card of a scorecards table, one row per card and score row.

    The valid cards stay in the plan: gathered by a scalar subquery, each
    input row is paired with them by a generator, and the scoring joins run
    once for all cards, keyed by card and borrower.  Without valid cards there
    are no rows.
    """
    valid = cards.where(_checks()["valid"])
    gathered = valid.agg(F.collect_list(F.struct(*cards.columns)).alias("cards"))
    return score_rows(book, cards=gathered.scalar())
