"""Exact sums of 256-bit words, the numbers of contract data, with built-in functions.

A word is 64 hex digits, far beyond the widest decimal.  It is split into limbs of 24 bits whose
sums fit a ``bigint`` for 2**39 words; a sum becomes decimal text by carrying between groups of nine digits.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"\A0x[0-9a-fA-F]{64}\z"
LIMB_DIGITS = 6
LIMBS = 11
GROUP = 10**9
GROUPS = 9
_WIDE = "decimal(38,0)"


def limbs(digits: Column) -> list[Column]:
    """The limbs of 64 hex digits (no prefix), lowest first."""
    padded = F.lpad(digits, LIMB_DIGITS * LIMBS, "0")
    places = [1 + LIMB_DIGITS * (LIMBS - 1 - i) for i in range(LIMBS)]
    return [F.conv(F.substring(padded, place, LIMB_DIGITS), 16, 10).cast("bigint") for place in places]


def _digit_groups(sums: list[Column]) -> tuple[Column, Column]:
    """What is carried over the last group (negative for a negative sum), and the groups below it as text."""
    groups = []
    for j in range(GROUPS):
        parts = [(s, (1 << (4 * LIMB_DIGITS * i)) // GROUP**j % GROUP) for i, s in enumerate(sums)]
        terms = [s.cast("decimal(19,0)") * F.lit(c).cast("decimal(9,0)") for s, c in parts if c]
        total = terms[0].cast(_WIDE)
        for term in terms[1:]:
            total = (total + term).cast(_WIDE)
        groups.append(total)
    group = F.lit(GROUP).cast("decimal(10,0)")

    def carry(state: Column, value: Column) -> Column:
        whole = (state["carry"] + value).cast(_WIDE)
        digits = F.pmod(whole, group)
        text = F.lpad(digits.cast("bigint").cast("string"), 9, "0")
        return F.struct(((whole - digits) / group).cast(_WIDE).alias("carry"), F.concat(text, state["text"]).alias("text"))

    start = F.struct(F.lit(0).cast(_WIDE).alias("carry"), F.lit("").alias("text"))
    out = F.aggregate(F.array(*groups), start, carry)
    return out["carry"], out["text"]


def sum_text(sums: list[Column]) -> Column:
    """The number that summed limbs stand for, as decimal text without leading zeros; null if a limb is."""
    carry, text = _digit_groups(sums)
    below_zero, minus = _digit_groups([-s for s in sums])
    size = F.when(carry < 0, F.concat(below_zero.cast("string"), minus)).otherwise(F.concat(carry.cast("string"), text))
    plain = F.regexp_replace(size, "^0+(?=.)", "")
    return F.when(carry < 0, F.concat(F.lit("-"), plain)).otherwise(plain)


def word_text(digits: Column) -> Column:
    """The number that 64 hex digits stand for, as decimal text; most words fit 64 bits and are read at once."""
    carry, text = _digit_groups(limbs(digits))
    wide = F.regexp_replace(F.concat(carry.cast("string"), text), "^0+(?=.)", "")
    return F.when(F.left(digits, F.lit(48)) == "0" * 48, F.conv(F.right(digits, F.lit(16)), 16, 10)).otherwise(wide)
