"""Block versions: every block that ever landed, which of them is canonical, and what the others lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions import schemas as S
from chainlake.functions.quantities import hex_to_long
from chainlake.operators.chain import canonical_versions
from chainlake.plans.silver import transaction_facts
from chainlake.session import shared_dir
from chainlake.sources import landing as L


def version_landings(*documents: DataFrame, tx_fields: tuple[str, ...] | None = None) -> DataFrame:
    """Every landing of a block, replaced ones too: its hash, number, parent, time and parsed document."""
    parsed = []
    for docs in documents:
        doc = L.block_doc(F.col("body"), fields=("hash", "number", "parentHash", "timestamp"), tx_fields=tx_fields)
        staged = docs.select("landed_at", "body", doc.alias("doc")).where(L.is_block(F.col("doc"), F.col("body")))
        parsed.append(staged.select(
            L.text(F.col("doc.hash")).alias("block_hash"), hex_to_long("doc.number").alias("block_number"),
            L.text(F.col("doc.parentHash")).alias("parent_hash"), "landed_at", "doc",
        ))
    out = parsed[0]
    for more in parsed[1:]:
        out = out.unionByName(more)
    return out.where(F.col("block_number").isNotNull())


def resolve(landings: DataFrame) -> DataFrame:
    """One row per version with its height and whether it is canonical (see ``canonical_versions``)."""
    versions = landings.groupBy("block_hash").agg(
        F.min("block_number").alias("block_number"),
        F.max_by("parent_hash", "landed_at").alias("parent_hash"),
        F.max("landed_at").alias("landed_at"),
    )
    return canonical_versions(versions)


def reorg_report(block_docs: DataFrame, head_block_docs: DataFrame) -> DataFrame:
    """Every version of each height with several: how many there are, which is canonical, and its lost transactions.

    A transaction is lost if no canonical version at any height holds it.
    """
    landings = version_landings(block_docs, head_block_docs, tx_fields=("hash",))
    hashes = F.array_distinct(F.transform("doc.transactions", lambda t: L.text(t["hash"])))
    # Parsed once; the fork resolution and the transactions both read it.
    shared_dir(block_docs.sparkSession)
    landings = landings.select("block_hash", "block_number", "parent_hash", "landed_at", hashes.alias("txs")).checkpoint()
    marks = resolve(landings).select("block_hash", "block_number", "canonical")
    forked = marks.join(marks.groupBy("block_number").agg(F.count(F.lit(1)).alias("versions")).where("versions > 1"), "block_number")
    txs = landings.select("block_hash", F.explode("txs").alias("tx_hash")).where("tx_hash is not null").distinct()
    kept = txs.join(marks.where("canonical"), "block_hash", "left_semi").select("tx_hash", F.lit(True).alias("kept")).distinct()
    counts = (
        txs.join(forked.select("block_hash"), "block_hash", "left_semi").join(kept, "tx_hash", "left")
        .groupBy("block_hash").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("kept").isNull()).alias("lost"))
    )
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return forked.join(counts, "block_hash", "left").select(
        "block_number", "block_hash", "versions", "canonical", zero("n").alias("transaction_count"), zero("lost").alias("transactions_lost")
    )


def settled_transactions(block_docs: DataFrame, head_block_docs: DataFrame, stg_receipts: DataFrame) -> DataFrame:
    """Transaction facts of canonical versions only, whichever loader landed them.

    A version is read from its latest landing; a transaction in several canonical versions counts at the lowest
    height.  Gas is taken from the transaction's receipt only if that receipt is of the same block.
    """
    landings = version_landings(block_docs, head_block_docs, tx_fields=S.SILVER_TX_FIELDS)
    marks = resolve(landings.drop("doc")).where("canonical").select("block_hash", "block_number")
    current = L.latest(landings.select("block_hash", "landed_at", "doc"), key="block_hash").join(marks, "block_hash")
    t = F.col("t")
    names = {
        "hash": "tx_hash", "from": "from_address", "to": "to_address", "value": "value", "gasPrice": "gas_price",
        "transactionIndex": "transaction_index", "type": "tx_type",
    }
    text = current.select("block_hash", "block_number", F.col("doc.timestamp").alias("raw_block_timestamp"), F.explode("doc.transactions").alias("t")).select(
        "block_hash", "block_number", L.text(F.col("raw_block_timestamp")).alias("raw_block_timestamp"), *(L.text(t[a]).alias(b) for a, b in names.items())
    )
    first = L.latest(text.withColumn("depth", -F.col("block_number")), key="tx_hash", order="depth")
    facts = transaction_facts(first, "block_number")
    gas = stg_receipts.select("tx_hash", "block_hash", hex_to_long("gas_used").alias("gas_used"))
    return facts.join(gas, ["tx_hash", "block_hash"], "left").select(
        "tx_hash", "block_hash", "block_number", "from_address", "to_address", "value", "gas_used", "gas_price", "transaction_index", "tx_timestamp", "tx_type"
    )
