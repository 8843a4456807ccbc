"""A four-block chain with hand-worked results, written as landed documents.

All addresses, hashes and values are made up for the tests.  Documents can be written
in the compact dialect (null as "") or the indented dialect (real nulls, sorted keys,
extra fields), and the tests check that both give the same tables.
"""

from __future__ import annotations

import datetime as dt
import json

A, B, C, N, M = ("0x" + ch * 40 for ch in "abcde")
T0 = dt.datetime(2024, 1, 2, 12, 0, 0)


def h(n: int) -> str:
    return "0x" + format(n, "064x")


BLOCKS = [
    # hash, number, timestamp, gasUsed
    (h(1), "0x5f370", "0x659351fc", "0x11558"),
    (h(2), "0x5f371", "0x659351fe", "0x7530"),
    (h(3), "0x5f372", "0x65935202", "0x1d8a8"),
    (h(4), "0x5f373", "0x65935204", "0x0"),
]

# tx hash, block index, from, to, value, gasPrice, gasUsed, cumulativeGasUsed, status, logs topics
TXS = [
    (h(101), 0, A, B, "0x1158e460913d00000", "0xa", "0x5208", "0x5208", "0x1", []),
    (h(102), 0, A, C, "0x0", "0x14", "0xc350", "0x11558", "0x1", [["0x" + "b" * 64, "0x" + "c" * 64], ["0x" + "a" * 64, "0x" + "c" * 64]]),
    (h(103), 1, B, C, "0x10", "0x1e", "0x7530", "0x7530", "0x0", []),
    (h(104), 2, A, None, "0x0", "0xa", "0x186a0", "0x186a0", "0x1", []),
    (h(105), 2, B, B, "0x5", "0xa", "0x5208", "0x1d8a8", "0x1", []),
]
CODES = {A: "0x", B: "0x", C: "0x6080"}


def _tx(t, idx):
    tx_hash, bi, frm, to, value, price, *_ = t
    return {
        "blockHash": BLOCKS[bi][0], "blockNumber": BLOCKS[bi][1], "from": frm, "gas": "0x30d40",
        "gasPrice": price, "hash": tx_hash, "input": "0x", "nonce": hex(idx), "to": to,
        "transactionIndex": hex(idx), "value": value, "type": "0x2", "v": "0x1", "r": h(7), "s": h(8),
    }


def block_body(i: int, dialect: str = "compact", drop=(), override=None) -> str:
    bh, number, ts, gas = BLOCKS[i]
    txs = [t for t in TXS if t[1] == i]
    body = {
        "baseFeePerGas": "0x3b9aca00", "difficulty": "0x0", "extraData": "0x6d616465207570",
        "gasLimit": "0xf4240", "gasUsed": gas, "hash": bh, "logsBloom": "0x00", "miner": M,
        "mixHash": h(9), "nonce": "0x0000000000000000", "number": number,
        "parentHash": BLOCKS[i - 1][0] if i else h(0), "receiptsRoot": h(10), "sha3Uncles": h(11),
        "size": "0x26c", "stateRoot": h(12), "timestamp": ts, "totalDifficulty": "0x1158e460913d00000",
        "transactions": [_tx(t, k) for k, t in enumerate(txs)], "transactionsRoot": h(13), "uncles": [],
    }
    for k in drop:
        body.pop(k, None)
    body.update(override or {})
    return _write(body, dialect, extra={"withdrawals": [], "blobGasUsed": "0x0"})


def receipt_body(j: int, dialect: str = "compact", override=None) -> str:
    tx_hash, bi, frm, to, value, price, gas, cum, status, topics = TXS[j]
    idx = [t for t in TXS if t[1] == bi].index(TXS[j])
    body = {
        "blockHash": BLOCKS[bi][0], "blockNumber": BLOCKS[bi][1],
        "contractAddress": N if to is None else None, "cumulativeGasUsed": cum, "depositNonce": None,
        "effectiveGasPrice": price, "from": frm, "gasUsed": gas,
        "logs": [
            {"address": to, "topics": tp, "data": "0x", "blockNumber": BLOCKS[bi][1], "transactionHash": tx_hash,
             "transactionIndex": hex(idx), "blockHash": BLOCKS[bi][0], "logIndex": hex(k), "removed": False}
            for k, tp in enumerate(topics)
        ],
        "logsBloom": "0x00", "status": status, "to": to, "transactionHash": tx_hash,
        "transactionIndex": hex(idx), "type": "0x2",
    }
    body.update(override or {})
    return _write(body, dialect)


def _blank(v):
    if v is None:
        return ""
    if isinstance(v, dict):
        return {k: _blank(x) for k, x in v.items()}
    if isinstance(v, list):
        return [_blank(x) for x in v]
    return v


def _write(body: dict, dialect: str, extra=None) -> str:
    if dialect == "compact":
        return json.dumps(_blank(body), separators=(",", ":"))
    full = dict(body)
    full.update(extra or {})
    return json.dumps(full, indent=2, sort_keys=True)


def code_body(address: str, dialect: str = "compact") -> str:
    if dialect == "compact":
        return json.dumps({"address": address, "address_code": CODES[address]}, separators=(",", ":"))
    return json.dumps(CODES[address])


def block_key(i: int) -> str:
    return f"blocks/block_{int(BLOCKS[i][1], 16):010d}.json"


def receipt_key(j: int) -> str:
    return f"transaction_receipts/tx_receipt_{TXS[j][0]}.json"


def code_key(address: str) -> str:
    return f"address_codes/address_code_{address}.json"


def docs(dialect: str = "compact"):
    """(block rows, receipt rows, code rows) of the golden chain as landed documents."""
    blocks = [(block_key(i), T0, block_body(i, dialect)) for i in range(len(BLOCKS))]
    receipts = [(receipt_key(j), T0, receipt_body(j, dialect)) for j in range(len(TXS))]
    codes = [(code_key(a), T0, code_body(a, "compact" if a != B else "indented")) for a in CODES]
    return blocks, receipts, codes


def zone(spark, blocks, receipts, codes, replies=None, requests=None):
    from chainlake.sources.landing import LandingZone

    schema = "object_key string, landed_at timestamp, body string"
    rpc_schema = ("call_id bigint, request_id bigint, method string, params string, requested_at timestamp, "
                  "http_status int, body string")
    return LandingZone(
        block_docs=spark.createDataFrame(blocks, schema),
        receipt_docs=spark.createDataFrame(receipts, schema),
        code_docs=spark.createDataFrame(codes, schema),
        rpc_replies=spark.createDataFrame(replies or [], rpc_schema),
        backfill_requests=spark.createDataFrame(
            requests or [], "request_id bigint, start_block bigint, end_block bigint, requested_at timestamp, loader string"
        ),
    )
