"""Fixed read schemas for the landed JSON-RPC documents.

Every scalar is read as text, exactly as the node wrote it; decoding happens in the
silver layer.  Both raw dialects share these schemas: the compact dialect writes a
null as ``""`` and the indented dialect writes real nulls and extra fields, which a
fixed schema simply ignores.  Field subsets let a job parse only what it needs, which
keeps the JSON scan and the shuffle after it narrow.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Block fields of eth_getBlockByNumber, in the node's order.
BLOCK_FIELDS = (
    "baseFeePerGas", "difficulty", "extraData", "gasLimit", "gasUsed", "hash",
    "logsBloom", "miner", "mixHash", "nonce", "number", "parentHash", "receiptsRoot",
    "sha3Uncles", "size", "stateRoot", "timestamp", "totalDifficulty",
    "transactionsRoot",
)
BLOCK_ARRAYS = ("transactions", "uncles")

# Transaction fields of a full block; the last three appear on deposits only.
TX_FIELDS = (
    "blockHash", "blockNumber", "from", "gas", "gasPrice", "hash", "input", "nonce",
    "to", "transactionIndex", "value", "type", "v", "r", "s", "sourceHash", "mint",
    "depositReceiptVersion",
)

# Receipt fields of eth_getTransactionReceipt.
RECEIPT_FIELDS = (
    "blockHash", "blockNumber", "contractAddress", "cumulativeGasUsed", "depositNonce",
    "effectiveGasPrice", "from", "gasUsed", "logsBloom", "status", "to",
    "transactionHash", "transactionIndex", "type", "depositReceiptVersion",
)

# Log fields inside a receipt.
LOG_FIELDS = (
    "address", "data", "blockNumber", "transactionHash", "transactionIndex",
    "blockHash", "logIndex",
)

# Fields the silver and gold models read; the bronze layer reads all of them.
SILVER_BLOCK_FIELDS = (
    "baseFeePerGas", "difficulty", "gasLimit", "gasUsed", "hash", "miner", "number",
    "parentHash", "size", "timestamp",
)
SILVER_TX_FIELDS = (
    "blockHash", "from", "gasPrice", "hash", "to", "transactionIndex", "value", "type",
)
SILVER_RECEIPT_FIELDS = (
    "transactionHash", "status", "contractAddress", "cumulativeGasUsed",
    "effectiveGasPrice", "gasUsed", "blockHash", "from", "to",
)

STRING = T.StringType()


def _strings(names) -> list[T.StructField]:
    return [T.StructField(n, STRING) for n in names]


def tx_struct(fields=TX_FIELDS) -> T.StructType:
    return T.StructType(_strings(fields))


def block_schema(fields=BLOCK_FIELDS, tx_fields=TX_FIELDS, uncles: bool = True) -> T.StructType:
    cols = _strings(fields)
    if tx_fields is not None:
        cols.append(T.StructField("transactions", T.ArrayType(tx_struct(tx_fields))))
    if uncles:
        cols.append(T.StructField("uncles", T.ArrayType(STRING)))
    return T.StructType(cols)


LOG_STRUCT = T.StructType(
    [T.StructField("address", STRING), T.StructField("topics", T.ArrayType(STRING))]
    + _strings(LOG_FIELDS[1:])
    + [T.StructField("removed", T.BooleanType())]
)


def receipt_schema(fields=RECEIPT_FIELDS, logs: bool = True) -> T.StructType:
    cols = _strings(fields)
    if logs:
        cols.append(T.StructField("logs", T.ArrayType(LOG_STRUCT)))
    return T.StructType(cols)


CODE_SCHEMA = T.StructType(_strings(("address", "address_code")))

RPC_ERROR = T.StructType([T.StructField("code", T.LongType()), T.StructField("message", STRING)])
