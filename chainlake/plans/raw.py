"""Raw-zone views: current documents, typed scans, quarantine, inventory and lookups.

All of them resolve the landing log to the current document of each key with one
shuffle on ``object_key``, computing what they need from the body before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions import schemas as S
from chainlake.functions.keys import block_key
from chainlake.sources import landing as L
from chainlake.sources.landing import LandingZone

KINDS = ("block", "receipt", "code")


def current_raw_documents(zone: LandingZone) -> DataFrame:
    """Current landing of every key with its number of distinct versions.

    Only narrow columns cross the shuffle: the body's length is taken map-side.
    """
    parts = [
        zone.docs(k).select(F.lit(k).alias("kind"), "object_key", "landed_at", F.length("body").alias("len"))
        for k in KINDS
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.groupBy("kind", "object_key").agg(
        F.max("landed_at").alias("landed_at"),
        F.count_distinct("landed_at").alias("versions"),
        F.max_by("len", "landed_at").cast("bigint").alias("body_length"),
    )


def _block_scan(zone: LandingZone) -> DataFrame:
    parse = lambda b: L.block_doc(b, fields=("hash", "number", "baseFeePerGas"), tx_fields=("hash",))
    extra = [lambda body, doc: L.dialect(body).alias("dialect")]
    return L.parsed_current(zone.block_docs, parse, L.is_block, extra)


def read_raw_blocks(zone: LandingZone) -> DataFrame:
    d = F.col("doc")
    return _block_scan(zone).where("ok").select(
        "object_key",
        L.text(d["hash"]).alias("block_hash"),
        d["number"].alias("number_hex"),
        F.coalesce(F.size(d["transactions"]), F.lit(0)).cast("bigint").alias("transaction_count"),
        "dialect",
        L.text(d["baseFeePerGas"]).isNotNull().alias("has_base_fee"),
    ).withColumn("transaction_count", F.greatest("transaction_count", F.lit(0)))


def _receipt_scan(zone: LandingZone) -> DataFrame:
    parse = lambda b: L.receipt_doc(b, fields=("transactionHash", "blockHash"), logs=True)
    extra = [lambda body, doc: L.dialect(body).alias("dialect")]
    return L.parsed_current(zone.receipt_docs, parse, L.is_receipt, extra)


def read_raw_receipts(zone: LandingZone) -> DataFrame:
    d = F.col("doc")
    return _receipt_scan(zone).where("ok").select(
        "object_key",
        L.text(d["transactionHash"]).alias("tx_hash"),
        L.text(d["blockHash"]).alias("block_hash"),
        F.greatest(F.coalesce(F.size(d["logs"]), F.lit(0)), F.lit(0)).cast("bigint").alias("log_count"),
        "dialect",
    )


def read_raw_address_codes(zone: LandingZone) -> DataFrame:
    from chainlake.plans.silver import current_codes

    return current_codes(zone.code_docs).select(
        "object_key",
        "address",
        F.length("code").cast("bigint").alias("code_length"),
        F.col("shape").alias("dialect"),
    )


def _reason(body) -> F.Column:
    kind = L.json_kind(body)
    return F.when(kind == "bad_json", F.lit("bad_json")).when(kind == "null", F.lit("null")).otherwise(F.lit("empty"))


def quarantine_candidates(zone: LandingZone) -> DataFrame:
    """Current documents that cannot become rows, with the reason and the raw body.

    The reason is only worked out for the rejected documents, after the shuffle, so a
    second JSON parse touches the rare broken documents and nothing else.  Bodies of
    sound documents are dropped before it.
    """
    def marked(docs: DataFrame, ok) -> DataFrame:
        flagged = docs.select("object_key", "landed_at", "body", ok.alias("ok"))
        return L.latest(flagged.withColumn("body", F.when(~F.col("ok"), F.col("body"))))

    blocks = marked(
        zone.block_docs,
        L.is_block(L.block_doc(F.col("body"), fields=("hash", "number"), tx_fields=None), F.col("body")),
    ).select(F.lit("block").alias("kind"), "object_key", "landed_at", "body", "ok")
    receipts = marked(
        zone.receipt_docs,
        L.is_receipt(L.receipt_doc(F.col("body"), fields=("transactionHash",), logs=False), F.col("body")),
    ).select(F.lit("receipt").alias("kind"), "object_key", "landed_at", "body", "ok")
    shape, address, code, parses = L.code_fields(F.col("body"), F.col("object_key"))
    codes = marked(zone.code_docs, parses & code.isNotNull()).select(F.lit("code").alias("kind"), "object_key", "landed_at", "body", "ok")
    rejected = blocks.unionByName(receipts).unionByName(codes).where(~F.col("ok"))
    return rejected.select("kind", "object_key", _reason(F.col("body")).alias("reason"), "landed_at", "body")


def raw_inventory(zone: LandingZone) -> DataFrame:
    """Keys, landings and broken current documents per entity folder."""
    stats = []
    for kind in KINDS:
        docs = zone.docs(kind)
        totals = docs.agg(
            F.count_distinct("object_key").alias("object_keys"),
            F.count(F.lit(1)).alias("landings"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        if kind == "block":
            flag = L.is_block(L.block_doc(F.col("body"), fields=("hash", "number"), tx_fields=None), F.col("body"))
        elif kind == "receipt":
            flag = L.is_receipt(L.receipt_doc(F.col("body"), fields=("transactionHash",), logs=False), F.col("body"))
        else:
            _, _, code, parses = L.code_fields(F.col("body"), F.col("object_key"))
            flag = parses & code.isNotNull()
        cur = L.latest(docs.select("object_key", "landed_at", flag.alias("ok")))
        broken = cur.agg(F.count_if(~F.col("ok")).alias("broken"))
        stats.append(totals.crossJoin(broken).select(F.lit(kind).alias("kind"), "*"))
    out = stats[0].unionByName(stats[1]).unionByName(stats[2])
    return out.select("kind", "object_keys", "landings", "broken", "first_landed", "last_landed")


RANGE_CHUNK = 1 << 16


def requested_heights(requests: DataFrame, chunk: int = RANGE_CHUNK) -> DataFrame:
    """Every height of every well-formed request range, once, with its first request.

    A range is first cut into chunks of at most ``chunk`` heights and the chunks are
    dealt over the cluster, so one long backfill request expands in many tasks, not
    in the one task that read its row.
    """
    ranges = requests.where(F.col("start_block") < F.col("end_block"))
    starts = ranges.select(
        "request_id", "end_block",
        F.explode(F.sequence(F.col("start_block"), F.col("end_block") - F.lit(1), F.lit(chunk).cast("bigint"))).alias("lo"),
    )
    spread = starts.repartition(F.col("lo"))
    heights = spread.select(
        "request_id",
        F.explode(F.sequence(F.col("lo"), F.least(F.col("lo") + F.lit(chunk), F.col("end_block")) - F.lit(1))).alias(
            "block_number"
        ),
    )
    return heights.groupBy("block_number").agg(F.min("request_id").alias("first_request_id"))


def lookup_raw(zone: LandingZone) -> DataFrame:
    """The current block document of every requested height; absent keys are reported."""
    keys = requested_heights(zone.backfill_requests).select(
        "block_number", block_key(F.col("block_number")).alias("object_key")
    )
    parse = lambda b: L.block_doc(b, fields=("hash", "number"), tx_fields=None)
    extra = [lambda body, doc: F.length(body).cast("bigint").alias("body_length")]
    cur = L.parsed_current(zone.block_docs, parse, L.is_block, extra)
    j = keys.join(cur.select("object_key", "landed_at", "body_length", "ok"), "object_key", "left")
    return j.select(
        "block_number",
        F.col("landed_at").isNotNull().alias("found"),
        "landed_at",
        "body_length",
        F.coalesce("ok", F.lit(False)).alias("parses"),
    )


def stg_blocks(blocks: DataFrame) -> DataFrame:
    """Bronze blocks: the block's scalars renamed to snake case, still text."""
    d = F.col("doc")
    t = L.text
    names = [
        ("hash", "block_hash"), ("parentHash", "parent_hash"), ("number", "block_number"),
        ("timestamp", "block_timestamp"), ("miner", "miner_address"), ("gasLimit", "gas_limit"),
        ("gasUsed", "gas_used"), ("baseFeePerGas", "base_fee_per_gas"), ("difficulty", "difficulty"),
        ("size", "size"), ("nonce", "nonce"), ("mixHash", "mix_hash"), ("sha3Uncles", "sha3_uncles"),
        ("stateRoot", "state_root"), ("receiptsRoot", "receipts_root"),
        ("transactionsRoot", "transactions_root"), ("extraData", "extra_data"),
        ("logsBloom", "logs_bloom"), ("totalDifficulty", "total_difficulty"),
    ]
    parsed = _field_names(blocks.schema["doc"].dataType)
    nested = [d[a].alias(a) for a in ("transactions", "uncles") if a in parsed]
    return blocks.select(*[t(d[a]).alias(b) for a, b in names if a in parsed], *nested)


def _field_names(struct) -> set[str]:
    """Models keep the columns whose fields were parsed, so a reader of few columns parses few fields."""
    return {f.name for f in struct.fields}


def full_blocks(zone: LandingZone) -> DataFrame:
    """Current blocks parsed with every block and transaction field (the bronze read)."""
    from chainlake.plans.silver import current_blocks

    return current_blocks(zone.block_docs, fields=S.BLOCK_FIELDS, tx_fields=S.TX_FIELDS, uncles=True)


def full_receipts(zone: LandingZone) -> DataFrame:
    from chainlake.plans.silver import current_receipts

    return current_receipts(zone.receipt_docs, fields=S.RECEIPT_FIELDS, logs=True)


def stg_transactions(blocks: DataFrame) -> DataFrame:
    """Bronze transactions from bronze blocks: one text row per nested transaction with the block's raw time."""
    t = F.col("t")
    tx = blocks.select(F.col("block_timestamp").alias("raw_block_timestamp"), F.explode("transactions").alias("t"))
    names = [
        ("hash", "tx_hash"), ("blockHash", "block_hash"), ("from", "from_address"), ("to", "to_address"),
        ("value", "value"), ("gas", "gas"), ("gasPrice", "gas_price"), ("transactionIndex", "transaction_index"),
        ("type", "tx_type"), ("nonce", "nonce"), ("input", "input_data"), ("v", "v"), ("r", "r"), ("s", "s"),
    ]
    parsed = _field_names(tx.schema["t"].dataType)
    return tx.select(*[L.text(t[a]).alias(b) for a, b in names if a in parsed], "raw_block_timestamp")


def stg_transaction_receipts(receipts: DataFrame) -> DataFrame:
    """Bronze receipts: fields renamed, still text, logs kept, the receipt's own gas added."""
    d = F.col("doc")
    names = [
        ("transactionHash", "tx_hash"), ("status", "status"), ("contractAddress", "contract_address"),
        ("cumulativeGasUsed", "cumulative_gas_used"), ("effectiveGasPrice", "effective_gas_price"),
        ("blockHash", "block_hash"), ("blockNumber", "block_number"), ("transactionIndex", "transaction_index"),
        ("from", "from_address"), ("to", "to_address"), ("logsBloom", "logs_bloom"), ("type", "type"),
    ]
    log_fields = [f.name for f in S.LOG_STRUCT.fields]

    def clean(lg):
        return F.struct(
            *[
                (lg[f] if f in ("topics", "removed") else L.text(lg[f])).alias(f)
                for f in log_fields
            ]
        )

    parsed = _field_names(receipts.schema["doc"].dataType)
    return receipts.select(
        *[L.text(d[a]).alias(b) for a, b in names if a in parsed],
        F.transform(d["logs"], clean).alias("logs"),
        L.text(d["gasUsed"]).alias("gas_used"),
    )
