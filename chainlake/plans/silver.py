"""Silver: typed facts and dimensions decoded from the current documents.

Quantities are read in base 16 (never base 10), wide values as ``decimal(38,0)``,
times as UTC instants.  The facts and dimensions are built from the bronze tables, whose
columns are text.  :func:`current_blocks`, :func:`current_receipts` and
:func:`current_codes` resolve the documents below them; each parses JSON before its
single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions import schemas as S
from chainlake.functions.quantities import epoch_to_timestamp, hex_to_decimal, hex_to_long, strict
from chainlake.sources import landing as L

text = L.text


def current_blocks(block_docs: DataFrame, fields=S.SILVER_BLOCK_FIELDS, tx_fields=S.SILVER_TX_FIELDS, uncles=False) -> DataFrame:
    """Current block documents that are blocks: ``object_key, landed_at, doc``."""
    parsed = L.parsed_current(block_docs, lambda b: L.block_doc(b, fields, tx_fields, uncles), L.is_block)
    return parsed.where("ok").select("object_key", "landed_at", "doc")


def current_receipts(receipt_docs: DataFrame, fields=S.SILVER_RECEIPT_FIELDS, logs=True) -> DataFrame:
    """Current receipt documents that are receipts: ``object_key, landed_at, doc``."""
    parsed = L.parsed_current(receipt_docs, lambda b: L.receipt_doc(b, fields, logs), L.is_receipt)
    return parsed.where("ok").select("object_key", "landed_at", "doc")


def current_codes(code_docs: DataFrame) -> DataFrame:
    """Current code documents whose body parses: ``object_key, landed_at, address, code, shape``.

    ``code`` is NULL for an unknown code (a failed fetch stored as ``""``).
    """
    shape, address, code, ok = L.code_fields(F.col("body"), F.col("object_key"))
    fields = ("object_key", "landed_at", shape.alias("shape"), address.alias("address"), code.alias("code"), ok.alias("ok"))
    return L.current(code_docs, lambda landings: landings.select(*fields)).where("ok").drop("ok")


def known_codes(codes: DataFrame) -> DataFrame:
    """One row per address with the code of its latest current document: ``address, code``."""
    return (
        L.latest(codes.where(F.col("address").isNotNull()), key="address")
        .select("address", "code")
    )


def fct_blocks(stg_blocks: DataFrame) -> DataFrame:
    """Typed block facts; a block whose number does not decode has no row."""
    out = stg_blocks.select(
        "block_hash",
        "parent_hash",
        hex_to_long("block_number").alias("block_number"),
        epoch_to_timestamp("block_timestamp").alias("block_timestamp"),
        F.col("miner_address").alias("miner"),
    )
    return out.where(F.col("block_number").isNotNull())


def dim_block_details(stg_blocks: DataFrame) -> DataFrame:
    numbers = ("gas_limit", "gas_used", "base_fee_per_gas", "size", "difficulty")
    return stg_blocks.select("block_hash", *(hex_to_long(c).alias(c) for c in numbers))


def transaction_facts(stg_transactions: DataFrame, *more: str) -> DataFrame:
    """The transaction facts that come from the blocks alone (all but ``gas_used``), and ``more`` columns as they are."""
    return stg_transactions.select(
        *more,
        "tx_hash",
        "block_hash",
        "from_address",
        "to_address",
        hex_to_decimal("value").alias("value"),
        hex_to_long("gas_price").alias("gas_price"),
        hex_to_long("transaction_index").alias("transaction_index"),
        epoch_to_timestamp("raw_block_timestamp").alias("tx_timestamp"),
        "tx_type",
    )


def fct_transactions(stg_transactions: DataFrame, stg_receipts: DataFrame) -> DataFrame:
    """Transaction facts with the receipt's own ``gas_used`` (NULL without a receipt), never the cumulative one."""
    gas = stg_receipts.select("tx_hash", hex_to_long("gas_used").alias("gas_used"))
    return transaction_facts(stg_transactions).join(gas, "tx_hash", "left").select(
        "tx_hash", "block_hash", "from_address", "to_address", "value", "gas_used",
        "gas_price", "transaction_index", "tx_timestamp", "tx_type",
    )


def dim_transaction_receipts(stg_receipts: DataFrame) -> DataFrame:
    return stg_receipts.select(
        "tx_hash",
        F.regexp_replace("status", "^0[xX]", "").alias("status"),
        "contract_address",
        hex_to_long("cumulative_gas_used").alias("cumulative_gas_used"),
        hex_to_long("effective_gas_price").alias("effective_gas_price"),
    )


def receipt_logs(stg_receipts: DataFrame) -> DataFrame:
    """One row per log: the columns of the log facts, and all ``topics``."""
    lg = F.col("l")
    return stg_receipts.select("tx_hash", F.explode("logs").alias("l")).select(
        "tx_hash",
        hex_to_long(lg["logIndex"]).alias("log_index"),
        lg["address"].alias("address"),
        text(F.get(lg["topics"], 0)).alias("event_signature"),
        lg["data"].alias("data"),
        hex_to_long(lg["blockNumber"]).alias("block_number"),
        lg["topics"].alias("topics"),
    )


def fct_log_events(stg_receipts: DataFrame) -> DataFrame:
    return receipt_logs(stg_receipts).drop("topics")


def address_sightings(transactions: DataFrame) -> DataFrame:
    """One row per transaction and distinct address on it (sender, non-null recipient)."""
    ends = F.array_distinct(F.array_compact(F.array("from_address", "to_address")))
    return transactions.select("tx_hash", "tx_timestamp", F.explode(ends).alias("address"))


def dim_addresses(transactions: DataFrame, codes: DataFrame) -> DataFrame:
    """Every sender and recipient, typed by its code, with first/last seen and a count.

    The per-address aggregate is algebraic, so the hot router address is combined
    map-side before the shuffle.  Codes are joined after aggregation, once per address.
    """
    seen = address_sightings(transactions).groupBy("address").agg(
        F.min("tx_timestamp").alias("first_seen"),
        F.max("tx_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("total_transactions"),
    )
    # The contract test is taken before the join, so a model that does not keep the
    # bytecode itself moves only the flag, never the code, through the join.
    flagged = known_codes(codes).select("address", "code", (F.length("code") > 2).alias("has_code"))
    typed = seen.join(flagged, "address", "left")
    is_contract = F.coalesce(F.col("has_code"), F.lit(False))
    return typed.select(
        "address",
        F.when(is_contract, F.lit("contract")).otherwise(F.lit("eoa")).alias("address_type"),
        F.when(is_contract, F.col("code")).alias("contract_code"),
        "first_seen",
        "last_seen",
        "total_transactions",
    )


def contract_addresses(dim_addr: DataFrame) -> DataFrame:
    return dim_addr.where(F.col("address_type") == "contract").select("address")


def normalized_blocks(blocks: DataFrame) -> DataFrame:
    """Ten-column typed block record; a present but malformed quantity fails the job."""
    d = F.col("doc")

    def q(name: str):
        raw = text(d[name])
        return strict(hex_to_long(raw), raw, name)

    ts = text(d["timestamp"])
    return blocks.select(
        text(d["hash"]).alias("hash"),
        text(d["parentHash"]).alias("parent_hash"),
        q("number").alias("number"),
        F.timestamp_seconds(strict(hex_to_long(ts), ts, "timestamp")).alias("timestamp"),
        text(d["miner"]).alias("miner"),
        q("gasLimit").alias("gas_limit"),
        q("gasUsed").alias("gas_used"),
        q("baseFeePerGas").alias("base_fee_per_gas"),
        q("size").alias("size"),
        q("difficulty").alias("difficulty"),
    )


def block_transactions_raw(blocks: DataFrame) -> DataFrame:
    """One row ``t`` per element of a block's transactions."""
    return blocks.select(F.explode(F.col("doc")["transactions"]).alias("t"))


def decode_quantities(blocks: DataFrame, strict_mode: bool = False) -> DataFrame:
    """Every transaction's quantities in base 16; malformed or oversized values are NULL.

    With ``strict_mode`` a present but malformed value fails the job instead.
    """
    t = F.col("t")

    def q(name, fn):
        raw = text(t[name])
        v = fn(raw)
        return strict(v, raw, name) if strict_mode else v

    return block_transactions_raw(blocks).select(
        text(t["hash"]).alias("tx_hash"),
        q("blockNumber", hex_to_long).alias("block_number"),
        q("value", hex_to_decimal).alias("value"),
        q("gas", hex_to_long).alias("gas"),
        q("gasPrice", hex_to_long).alias("gas_price"),
        q("nonce", hex_to_long).alias("nonce"),
        q("transactionIndex", hex_to_long).alias("transaction_index"),
        q("type", hex_to_long).alias("tx_type"),
        q("mint", hex_to_decimal).alias("mint"),
    )
