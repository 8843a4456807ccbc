"""Logs named by their event, with decoded arguments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.functions.words import word_text
from chainlake.operators.skew import salted_join
from chainlake.plans.silver import receipt_logs

# The argument types that fit one word and are decoded.
TYPES = ("address", "bool", "bytes32", "uint", *(f"uint{bits}" for bits in range(8, 257, 8)))
_DIGITS = r"\A[0-9a-f]{64}\z"


def latest_signatures(signatures: DataFrame) -> DataFrame:
    """One signature per topic: the last one submitted, then the greatest id."""
    return signatures.groupBy(F.col("topic").alias("event_signature")).agg(F.max_by("signature", F.struct("submitted_at", "signature_id")).alias("event"))


def _log_words(topics: Column, data: Column) -> Column:
    """The hex digits of a log's words, lower-case: its topics after the first, then its data cut into words.

    Text that does not start with 0x gives an empty word, which no type takes.
    """
    digits = lambda c: F.when(F.lower(F.left(c, F.lit(2))) == "0x", F.lower(F.substr(c, F.lit(3)))).otherwise("")
    indexed = F.transform(F.slice(topics, 2, F.greatest(F.size(topics), F.lit(1))), lambda t: F.coalesce(digits(t), F.lit("")))
    pieces = F.when(F.lower(F.left(data, F.lit(2))) == "0x", F.regexp_extract_all(digits(data), F.lit(r"(?s).{1,64}"), F.lit(0)))
    body = F.when(F.coalesce(data, F.lit("")) == "", F.array().cast("array<string>")).otherwise(F.coalesce(pieces, F.array(F.lit(""))))
    return F.concat(F.coalesce(indexed, F.array().cast("array<string>")), body)


def _argument(word: Column, kind: Column) -> Column:
    return (
        F.when(kind == "address", F.concat(F.lit("0x"), F.right(word, F.lit(40))))
        .when(kind == "bytes32", F.concat(F.lit("0x"), word))
        .when(kind == "bool", F.when(word == "0" * 64, "false").otherwise("true"))
        .otherwise(word_text(word))
    )


def decoded_log_events(stg_receipts: DataFrame, signatures: DataFrame) -> DataFrame:
    """Every log with its event and arguments, indexed arguments first.

    ``outcome`` is ``unknown`` for a topic that the directory lacks, ``misfit`` if the log does not have the
    words that the event's types call for, else ``decoded``.  Most logs share a few topics, so rows of one
    topic are dealt over several tasks.
    """
    logs = receipt_logs(stg_receipts).select("tx_hash", "log_index", "address", "event_signature", _log_words(F.col("topics"), F.col("data")).alias("words"))
    named = salted_join(logs, latest_signatures(signatures), "event_signature", "tx_hash", "left")
    inside = F.regexp_extract("event", r"(?s)\((.*)\)", 1)
    kinds = F.when(inside == "", F.array().cast("array<string>")).otherwise(F.split(inside, ","))
    fits = (
        (F.size("words") == F.size("kinds"))
        & F.forall("words", lambda w: w.rlike(_DIGITS))
        & (F.size(F.array_except("kinds", F.array(*map(F.lit, TYPES)))) == 0)
    )
    outcome = F.when(F.col("event").isNull(), "unknown").when(fits, "decoded").otherwise("misfit")
    return named.withColumn("kinds", kinds).withColumn("outcome", outcome).select(
        "tx_hash", "log_index", "address", "event", "outcome",
        F.when(F.col("outcome") == "decoded", F.zip_with("words", "kinds", _argument)).alias("arguments"),
    )
