"""The derived borrower key.

The extract carries no borrower id.  A borrower is identified by nine
attributes; the key is the lower-case hex SHA-256 of their non-NULL values
joined with ``||``.  NULLs are skipped together with their separator, so a row
with all nine missing hashes the empty text (``e3b0c442...``), which is the
withheld-borrower key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscore.schemas import MEMBER_KEY_COLUMNS

KEY_SEPARATOR = "||"

# SHA-256 of the empty text: the key of rows whose borrower details are withheld.
WITHHELD_MEMBER_KEY = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def plain_decimal_text(c: Column) -> Column:
    """Render a double as plain decimal text with no exponent.

    At least one digit follows the point and no other trailing zeros remain:
    55000.0 -> '55000.0', 61234.57 -> '61234.57'.  Going through a wide decimal
    keeps large and small values out of scientific notation.
    """
    dec = c.try_cast("decimal(38,10)").cast("string")
    stripped = F.regexp_replace(dec, r"0+$", "")
    plain = F.when(stripped.endswith("."), F.concat(stripped, F.lit("0"))).otherwise(stripped)
    # NaN and infinities have no decimal form; keep Spark's text for them.
    return F.when(c.isNull(), F.lit(None)).otherwise(F.coalesce(plain, c.cast("string")))


def member_key(prefix: str = "") -> Column:
    """The borrower key over the nine attribute columns (optionally prefixed names)."""
    parts = []
    for name in MEMBER_KEY_COLUMNS:
        c = F.col(prefix + name)
        parts.append(plain_decimal_text(c) if name == "annual_inc" else c)
    return F.sha2(F.concat_ws(KEY_SEPARATOR, *parts), 256)


def packed_key(key: Column) -> Column:
    """Any text key as bytes that are equal exactly if the keys are; hexadecimal ones take half the room."""
    is_hex = key.rlike(r"^[0-9a-f]+\z") & (F.length(key) % 2 == 0)
    return F.when(is_hex, F.concat(F.lit(b"\x01"), F.unhex(key))).otherwise(F.concat(F.lit(b"\x00"), key.cast("binary")))


def unpacked_key(packed: Column) -> Column:
    """The text that :func:`packed_key` was given."""
    rest = F.substring(packed, 2, 2**31 - 1)
    return F.when(F.substring(packed, 1, 1) == F.lit(b"\x01"), F.lower(F.hex(rest))).otherwise(rest.cast("string"))


def pack_members(df: DataFrame) -> DataFrame:
    """The rows with packed borrower keys, for the shuffles of a longer job."""
    return df.withColumn("member_id", packed_key(F.col("member_id")))


def unpack_members(df: DataFrame) -> DataFrame:
    return df.withColumn("member_id", unpacked_key(F.col("member_id")))
