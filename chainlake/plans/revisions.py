"""How each day's figures changed while documents were still landing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.quantities import WEI_TYPE, epoch_to_timestamp, hex_to_decimal, hex_to_long
from chainlake.session import shared_dir
from chainlake.sources import landing as L

FIGURES = {"total_blocks": "bigint", "total_transactions": "bigint", "total_gas_used": "bigint", "total_eth_volume": WEI_TYPE}


def _spans(docs: DataFrame) -> DataFrame:
    """Versions of each document with the dates on whose end they were current: from ``since`` until before ``until``.

    A version replaced on the day that it landed was never current at the end of a day.
    """
    following = F.lead("landed_at").over(Window.partitionBy("object_key").orderBy("landed_at"))
    spans = docs.withColumn("since", F.to_date("landed_at")).withColumn("until", F.to_date(following))
    return spans.where("ok and (until is null or until > since)").drop("object_key", "landed_at", "ok")


def _changes(rows: DataFrame, **amounts: Column) -> DataFrame:
    """Per metric date and day: what the rows add when they become current, less what they take away when they cease to be."""
    sums = rows.groupBy("metric_date", "since", "until").agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
    signed = lambda day, sign: F.struct(F.col(day).alias("known_on"), *((F.col(name) * sign).cast(FIGURES[name]).alias(name) for name in amounts))
    out = sums.select("metric_date", F.inline(F.array(signed("since", 1), signed("until", -1)))).where("known_on is not null")
    return out.select("metric_date", "known_on", *((F.col(c) if c in amounts else F.lit(0)).cast(t).alias(c) for c, t in FIGURES.items()))


def metric_revisions(block_docs: DataFrame, receipt_docs: DataFrame) -> DataFrame:
    """The figures of each day as known at the end of every day on which they changed, numbered from 1.

    Every landing is read once.  Each version of a document counts from the day that it landed to the day that it
    was replaced, so no day's state is ever computed from scratch; a transaction's gas counts while both
    its block and its receipt are current.
    """
    shared_dir(block_docs.sparkSession)
    doc = L.block_doc(F.col("body"), fields=("hash", "number", "timestamp"), tx_fields=("hash", "value"))
    txs = F.transform("doc.transactions", lambda t: F.struct(L.text(t["hash"]).alias("tx_hash"), hex_to_decimal(t["value"]).alias("value")))
    parsed = block_docs.select("object_key", "landed_at", "body", doc.alias("doc")).select(
        "object_key", "landed_at", L.is_block(F.col("doc"), F.col("body")).alias("ok"),
        hex_to_long("doc.number").isNotNull().alias("counted"), F.to_date(epoch_to_timestamp("doc.timestamp")).alias("metric_date"), txs.alias("txs"),
    )
    blocks = _spans(parsed).checkpoint()
    transactions = blocks.where("metric_date is not null").select("metric_date", "since", "until", F.inline("txs"))
    receipt = L.receipt_doc(F.col("body"), fields=("transactionHash", "gasUsed"), logs=False)
    receipts = _spans(receipt_docs.select("object_key", "landed_at", "body", receipt.alias("doc")).select(
        "object_key", "landed_at", L.is_receipt(F.col("doc"), F.col("body")).alias("ok"),
        L.text(F.col("doc.transactionHash")).alias("tx_hash"), hex_to_long("doc.gasUsed").alias("gas"),
    )).select("tx_hash", "gas", F.col("since").alias("from"), F.col("until").alias("to"))
    used = transactions.drop("value").join(receipts, "tx_hash").select(
        "metric_date", F.greatest("since", "from").alias("since"), F.least("until", "to").alias("until"), "gas"
    ).where("until is null or until > since")
    changes = (
        _changes(blocks.where("counted"), total_blocks=F.lit(1))
        .unionByName(_changes(transactions, total_transactions=F.lit(1), total_eth_volume=F.coalesce("value", F.lit(0))))
        .unionByName(_changes(used, total_gas_used=F.coalesce("gas", F.lit(0))))
    )
    daily = changes.groupBy("metric_date", "known_on").agg(*(F.sum(c).alias(c) for c in FIGURES))
    changed = daily.where(" or ".join(f"{c} <> 0" for c in FIGURES))
    order = Window.partitionBy("metric_date").orderBy("known_on")
    return changed.select(
        "metric_date", "known_on", F.row_number().over(order).cast("bigint").alias("revision"),
        *(F.sum(c).over(order).cast(t).alias(c) for c, t in FIGURES.items()),
    )
