"""Joins that deal one hot key over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 16
# A key with more rows than this is dealt over several tasks where its rows can be counted first.
HOT_ROWS = 100_000


def salted_join(rows: DataFrame, lookup: DataFrame, key: str, spread: str, how: str, salts: int = SALTS) -> DataFrame:
    """Join ``rows`` with ``lookup`` on ``key``; rows of one key go to up to ``salts`` tasks by their ``spread``.

    ``lookup`` has a row per key and is repeated once per task, so it should be the smaller, narrow side.
    ``how`` keeps the left rows' side: ``left``, ``left_semi`` or ``inner``.
    """
    salted = rows.withColumn("__salt", F.pmod(F.xxhash64(spread), F.lit(salts)))
    every = lookup.withColumn("__salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)).cast("array<bigint>")))
    return salted.join(every, [key, "__salt"], how).drop("__salt")


def hot_key_join(rows: DataFrame, lookup: DataFrame, key: str, spread: str, how: str, least: int = HOT_ROWS, salts: int = SALTS) -> DataFrame:
    """:func:`salted_join` that deals out, and repeats in ``lookup``, only keys with over ``least`` rows.

    ``rows`` is read twice, so it should be stored.  Few keys can have so many rows, so these are sent to every task.
    """
    hot = F.broadcast(rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > least).select(key, F.lit(True).alias("__hot")))
    salt = F.when(F.col("__hot"), F.pmod(F.xxhash64(spread), F.lit(salts))).otherwise(F.lit(0)).cast("bigint")
    every = F.when(F.col("__hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))).cast("array<bigint>")
    salted = rows.join(hot, key, "left").withColumn("__salt", salt).drop("__hot")
    repeated = lookup.join(hot, key, "left").withColumn("__salt", F.explode(every)).drop("__hot")
    return salted.join(repeated, [key, "__salt"], how).drop("__salt")
