"""Column-level cleaning rules.

All parsing goes through ``try_cast`` so that dirty text becomes NULL instead
of failing the job under ANSI mode.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Loan purposes kept as they are; anything else becomes 'other'.
ALLOWED_PURPOSES = (
    "debt_consolidation", "credit_card", "home_improvement", "other",
    "major_purchase", "medical", "small_business", "car", "vacation",
    "moving", "house", "wedding", "renewable_energy", "educational",
)


def digits_to_int(c: Column) -> Column:
    """Delete every non-digit and read the rest as an int: '10+ years' -> 10, '< 1 year' -> 1, 'n/a' -> NULL."""
    return F.regexp_replace(c, r"[^0-9]", "").try_cast("int")


def replace_overlong(c: Column, max_len: int = 2, fill: str = "NA") -> Column:
    """Values longer than ``max_len`` characters become ``fill``; NULL stays NULL."""
    return F.when(F.length(c) > max_len, F.lit(fill)).otherwise(c)


def term_to_years(c: Column) -> Column:
    """' 36 months' -> 3: drop ' months', read an int ignoring blanks, divide by 12, truncate."""
    months = F.trim(F.replace(c, F.lit(" months"), F.lit(""))).try_cast("int")
    return (months / F.lit(12)).cast("int")


def restrict_category(c: Column, allowed: Iterable[str] = ALLOWED_PURPOSES, fill: str = "other") -> Column:
    """Keep listed values (case-sensitive); anything else, NULL included, becomes ``fill``."""
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(fill))


def reads_as_zero(c: Column) -> Column:
    """True when the text reads as the number zero ('0', '0.0')."""
    return F.coalesce(c.try_cast("double") == F.lit(0.0), F.lit(False))


def null_zero_text(c: Column) -> Column:
    """Text that reads as the number zero becomes NULL; other text passes through."""
    return F.when(reads_as_zero(c), F.lit(None).cast("string")).otherwise(c)


def truncate_int(c: Column) -> Column:
    """Truncate a number toward zero to an int; NULL, NaN and out-of-range values give NULL."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c.try_cast("int"))


def int_or_zero(c: Column) -> Column:
    """Truncate toward zero to an int, NULL and NaN becoming 0."""
    return F.coalesce(truncate_int(c), F.lit(0))
