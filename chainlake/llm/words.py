"""Words of texts with built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything in ASCII but digits and lower-case letters; characters beyond ASCII belong to words.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def flat(text: Column) -> Column:
    """The lower-cased words of a text between single spaces; null gives an empty string."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD, " "))


def count_words(flat_text: Column) -> Column:
    """Number of words of a flat text."""
    spaces = F.length(flat_text) - F.length(F.replace(flat_text, F.lit(" "), F.lit("")))
    return F.when(flat_text == "", 0).otherwise(spaces + 1).cast("long")
