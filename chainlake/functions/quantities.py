"""Base-16 decoding of JSON-RPC quantities as pure Catalyst expressions.

A quantity is ``0x`` (or ``0X``) followed by one or more hex digits.  Anything else
(``0x`` alone, decimal text, stray characters, white space) is malformed.

``conv`` handles at most 64 unsigned bits and silently accepts junk, so every decoder
first guards the text with a regular expression, strips leading zeros and checks the
digit count before converting.  Wide values are split into two 64-bit limbs and
recombined in ``decimal(38,0)`` with overflow-safe ``try_`` arithmetic.  Everything
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

QUANTITY_PATTERN = r"\A0[xX][0-9a-fA-F]+\z"
_SIGNIFICANT = r"\A0[xX]0*([0-9a-fA-F]*)\z"
WEI_TYPE = "decimal(38,0)"
_TWO_POW_64 = Decimal(2**64)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_quantity(c: Column | str) -> Column:
    """True when the text is a well-formed hex quantity."""
    return _col(c).rlike(QUANTITY_PATTERN)


def _digits(c: Column) -> Column:
    return F.regexp_extract(c, _SIGNIFICANT, 1)


def hex_to_long(c: Column | str) -> Column:
    """Decode to ``bigint``; NULL when malformed or at least 2^63."""
    c = _col(c)
    d = _digits(c)
    n = F.length(d)
    fits = (n < 16) | ((n == 16) & (F.substring(d, 1, 1) < "8"))
    return F.when(
        is_quantity(c) & fits,
        F.when(n == 0, F.lit(0).cast("bigint")).otherwise(F.conv(d, 16, 10).cast("bigint")),
    )


def hex_to_decimal(c: Column | str) -> Column:
    """Decode to ``decimal(38,0)``; NULL when malformed or at least 10^38."""
    c = _col(c)
    d = _digits(c)
    padded = F.lpad(d, 32, "0")
    high = F.conv(F.substring(padded, 1, 16), 16, 10).cast(WEI_TYPE)
    low = F.conv(F.substring(padded, 17, 16), 16, 10).cast(WEI_TYPE)
    combined = F.try_add(F.try_multiply(high, F.lit(_TWO_POW_64).cast(WEI_TYPE)), low)
    return F.when(is_quantity(c) & (F.length(d) <= 32), combined)


def strict(decoded: Column, raw: Column | str, what: str) -> Column:
    """Fail the task instead of returning NULL for a present but malformed value."""
    raw = _col(raw)
    return F.when(
        raw.isNotNull() & decoded.isNull(),
        F.raise_error(F.concat(F.lit(f"malformed quantity in {what}: "), raw)),
    ).otherwise(decoded)


def epoch_to_timestamp(c: Column | str) -> Column:
    """Hex epoch seconds to a UTC instant."""
    return F.timestamp_seconds(hex_to_long(c))
