"""Token transfers, decoded from the logs of receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions.words import LIMBS, WORD, limbs, sum_text
from chainlake.plans.silver import receipt_logs

TRANSFER = "Transfer(address,address,uint256)"


def transfers(stg_receipts: DataFrame, transactions: DataFrame, signatures: DataFrame) -> DataFrame:
    """One row per token transfer of a known transaction: token, sender, receiver, time and the limbs of its amount.

    A transfer is a log under a topic of the Transfer event with exactly three topics and one word of
    data.  The amount stays in limbs ``a0, a1, ...``, which add up exactly.
    """
    # One signature hashes to one topic, so this is a handful of values however large the directory is.
    topics = [r.topic for r in signatures.where(F.col("signature") == TRANSFER).select("topic").distinct().collect()]
    logs = receipt_logs(stg_receipts).where(
        F.col("event_signature").isin(topics) & (F.size("topics") == 3) & F.col("data").rlike(WORD)
    )
    party = lambda i: F.concat(F.lit("0x"), F.lower(F.right(F.get("topics", i), F.lit(40))))
    amount = [limb.alias(f"a{i}") for i, limb in enumerate(limbs(F.substring("data", 3, 64)))]
    moved = logs.select("tx_hash", F.col("address").alias("token_address"), party(F.lit(1)).alias("sender"), party(F.lit(2)).alias("receiver"), *amount)
    return moved.join(transactions.select("tx_hash", "tx_timestamp"), "tx_hash").drop("tx_hash")


def token_transfers(moved: DataFrame) -> DataFrame:
    """Per token and UTC day: transfers, distinct senders and receivers, and the exact amount moved."""
    sums = [F.sum(f"a{i}").alias(f"a{i}") for i in range(LIMBS)]
    days = moved.groupBy("token_address", F.to_date("tx_timestamp").alias("transfer_date")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.count_distinct("sender").alias("unique_senders"),
        F.count_distinct("receiver").alias("unique_receivers"),
        *sums,
    )
    amount = sum_text([F.col(f"a{i}") for i in range(LIMBS)])
    return days.select("token_address", "transfer_date", "transfers", "unique_senders", "unique_receivers", amount.alias("amount_moved"))


def token_holders(moved: DataFrame) -> DataFrame:
    """Per token and address: transfers in and out, and the exact net amount over the loaded history."""
    sides = F.array(
        *(
            F.struct(
                F.col(party).alias("holder"), F.lit(int(sign > 0)).alias("received"), F.lit(int(sign < 0)).alias("sent"),
                *((F.col(f"a{i}") * sign).alias(f"a{i}") for i in range(LIMBS)),
            )
            for party, sign in (("receiver", 1), ("sender", -1))
        )
    )
    held = moved.select("token_address", "tx_timestamp", F.inline(sides)).groupBy("token_address", "holder").agg(
        F.sum("received").alias("transfers_received"),
        F.sum("sent").alias("transfers_sent"),
        F.max("tx_timestamp").alias("last_transfer"),
        *(F.sum(f"a{i}").alias(f"a{i}") for i in range(LIMBS)),
    )
    net = sum_text([F.col(f"a{i}") for i in range(LIMBS)])
    return held.select("token_address", "holder", "transfers_received", "transfers_sent", net.alias("net_amount"), "last_transfer")
