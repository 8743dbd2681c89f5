"""Scoring cards: point scale, weights and grade cut-offs.

A card is an immutable value.  ``params()`` turns it into Spark literals, so
the same rule builders score with a fixed card or with card fields taken from
rows of a scorecards table (``card_params_from_struct``).
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT_NAMES = ("unacceptable", "very_bad", "bad", "good", "very_good", "excellent")
GRADE_LETTERS = ("A", "B", "C", "D", "E", "F")

WEIGHT_TYPE = "decimal(6,4)"
CUTOFF_TYPE = "decimal(8,2)"


@dataclass(frozen=True)
class Scorecard:
    """Points per band, weights of the three score parts and grade cut-offs.

    ``heavy_delinq`` is what more than five (or unknown) delinquencies earn;
    the default card gives it 750, the ``DOCUMENTED`` card 0.
    ``subgrade_style`` is 'flat' or 'stepped', ``home_match`` 'contains' or
    'suffix'.  ``cutoffs`` are the scores a loan must exceed for A..E.
    """

    name: str = "flat"
    unacceptable: int = 0
    very_bad: int = 100
    bad: int = 250
    good: int = 500
    very_good: int = 650
    excellent: int = 800
    heavy_delinq: int = 750
    subgrade_style: str = "flat"
    home_match: str = "contains"
    payment_weight: Decimal = Decimal("0.20")
    default_weight: Decimal = Decimal("0.45")
    financial_weight: Decimal = Decimal("0.35")
    cutoffs: tuple[Decimal, ...] = field(
        default=(Decimal(2500), Decimal(2000), Decimal(1500), Decimal(1000), Decimal(750))
    )

    @property
    def weight_sum(self) -> Decimal:
        return self.payment_weight + self.default_weight + self.financial_weight

    @property
    def weights_ok(self) -> bool:
        return Decimal("0.99") <= self.weight_sum <= Decimal("1.01")

    @property
    def cutoffs_ok(self) -> bool:
        return all(a >= b for a, b in zip(self.cutoffs, self.cutoffs[1:]))

    def validate(self) -> "Scorecard":
        if self.subgrade_style not in ("flat", "stepped"):
            raise ValueError(f"subgrade_style must be 'flat' or 'stepped', not {self.subgrade_style!r}")
        if self.home_match not in ("contains", "suffix"):
            raise ValueError(f"home_match must be 'contains' or 'suffix', not {self.home_match!r}")
        if len(self.cutoffs) != 5:
            raise ValueError("a card needs five cut-offs, for grades A to E")
        if not self.weights_ok:
            raise ValueError(f"weights sum to {self.weight_sum}, outside 0.99-1.01")
        if not self.cutoffs_ok:
            raise ValueError("grade cut-offs must not ascend from A to E")
        return self

    def params(self) -> dict[str, object]:
        """Card fields as Spark literals (style and match stay Python strings)."""
        p: dict[str, object] = {n: F.lit(getattr(self, n)) for n in POINT_NAMES}
        p["heavy_delinq"] = F.lit(self.heavy_delinq)
        p["payment_weight"] = F.lit(self.payment_weight).cast(WEIGHT_TYPE)
        p["default_weight"] = F.lit(self.default_weight).cast(WEIGHT_TYPE)
        p["financial_weight"] = F.lit(self.financial_weight).cast(WEIGHT_TYPE)
        for letter, cut in zip(GRADE_LETTERS, self.cutoffs):
            p[f"{letter.lower()}_above"] = F.lit(cut).cast(CUTOFF_TYPE)
        p["subgrade_style"] = self.subgrade_style
        p["home_match"] = self.home_match
        return p


# The default card: flat sub-grade points, substring home matching.
FLAT = Scorecard()
# The stepped card: 5% sub-grade steps, suffix home matching.
STEPPED = replace(FLAT, name="stepped", subgrade_style="stepped", home_match="suffix")
# The documented intent: more than five delinquencies earn nothing.
DOCUMENTED = replace(FLAT, name="documented", heavy_delinq=0)

PRESETS = {c.name: c for c in (FLAT, STEPPED, DOCUMENTED)}

# Column names of a scorecards table row and the card field each one feeds.
CARD_TABLE_FIELDS = {
    "unacceptable": "unacceptable_pts",
    "very_bad": "very_bad_pts",
    "bad": "bad_pts",
    "good": "good_pts",
    "very_good": "very_good_pts",
    "excellent": "excellent_pts",
    "heavy_delinq": "heavy_delinq_pts",
    "subgrade_style": "subgrade_style",
    "home_match": "home_match",
    "payment_weight": "payment_weight",
    "default_weight": "default_weight",
    "financial_weight": "financial_weight",
    "a_above": "grade_a_above",
    "b_above": "grade_b_above",
    "c_above": "grade_c_above",
    "d_above": "grade_d_above",
    "e_above": "grade_e_above",
}


def card_params_from_struct(card: Column) -> dict[str, object]:
    """Card fields read per row from a struct column holding a scorecards row."""
    p: dict[str, object] = {}
    for key, name in CARD_TABLE_FIELDS.items():
        c = card.getField(name)
        if key.endswith("_weight"):
            c = c.cast(WEIGHT_TYPE)
        elif key.endswith("_above"):
            c = c.cast(CUTOFF_TYPE)
        elif key not in ("subgrade_style", "home_match"):
            c = c.cast("int")
        p[key] = c
    return p


def resolve(card: "Scorecard | dict[str, object] | str") -> dict[str, object]:
    """Accept a card, a preset name or ready-made params."""
    if isinstance(card, str):
        return PRESETS[card].params()
    if isinstance(card, Scorecard):
        return card.params()
    return card
