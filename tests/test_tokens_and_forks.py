"""Token amounts against Python's integers, forks against a walk in memory, and hand-worked cases."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chainlake import jobs
from chainlake.functions.words import LIMBS, limbs, sum_text
from chainlake.operators.skew import salted_join
from chainlake.plans import forks, gold, quality, tokens

TRANSFER_TOPIC = "0x" + "dd" * 32
DAY = dt.datetime(2024, 1, 1, 5)


def _word(n):
    return f"{n:064x}"


def _transfer(token, sender, receiver, amount, topics=3, data=None):
    """A made-up log; the parties' words start with dirt that is no part of an address."""
    parties = ["0x" + "7" * 24 + p * 40 for p in (sender, receiver)]
    return {"address": token, "topics": [TRANSFER_TOPIC, *parties, "0x0"][:topics], "data": "0x" + _word(amount) if data is None else data, "logIndex": "0x0", "blockNumber": "0x1"}


def _moved(spark, logs):
    log = "array<struct<address:string,topics:array<string>,data:string,logIndex:string,blockNumber:string>>"
    receipts = spark.createDataFrame([(f"t{i}", [x]) for i, x in enumerate(logs)], f"tx_hash string, logs {log}")
    transactions = spark.createDataFrame([(f"t{i}", DAY + dt.timedelta(hours=i)) for i in range(len(logs) - 1)], "tx_hash string, tx_timestamp timestamp")
    signatures = spark.createDataFrame([(TRANSFER_TOPIC, tokens.TRANSFER)] * 2 + [("0xother", "Other()")], "topic string, signature string")
    return tokens.transfers(receipts, transactions, signatures)


def test_amounts_above_128_bits(spark):
    top = 2**256 - 1
    logs = [
        _transfer("T", "a", "b", top), _transfer("T", "b", "c", top), _transfer("T", "a", "a", 7), _transfer("U", "0", "a", 0),
        _transfer("T", "a", "b", 1, topics=2), _transfer("T", "a", "b", 1, topics=4), _transfer("T", "a", "b", 1, data="0x01"),
        _transfer("T", "a", "b", 1, data="0x" + _word(1) * 2), _transfer("T", "a", "b", 1),  # the last one's transaction is unknown
    ]
    moved = _moved(spark, logs)
    assert sorted(map(tuple, tokens.token_transfers(moved).collect())) == [
        ("T", DAY.date(), 3, 2, 3, str(2 * top + 7)), ("U", DAY.date(), 1, 1, 1, "0"),
    ]
    address = lambda c: "0x" + c * 40
    assert sorted(map(tuple, tokens.token_holders(moved).drop("last_transfer").collect())) == [
        ("T", address("a"), 1, 2, str(-top)), ("T", address("b"), 1, 1, "0"), ("T", address("c"), 1, 0, str(top)),
        ("U", address("0"), 0, 1, "0"), ("U", address("a"), 1, 0, "0"),
    ]


def test_sums_equal_python_integers(spark):
    words = [(k, sign, (k * 7919 + 1) ** (k % 30) % 2**256) for k in range(200) for sign in (1, -1, -1, 1, 1)[: k % 5 + 1]]
    df = spark.createDataFrame([(k, s, _word(w)) for k, s, w in words], "k int, s int, w string")
    parts = df.select("k", *((x * F.col("s")).alias(f"a{i}") for i, x in enumerate(limbs(F.col("w"))))).groupBy("k").agg(*(F.sum(f"a{i}").alias(f"a{i}") for i in range(LIMBS)))
    expected = defaultdict(int)
    for k, s, w in words:
        expected[k] += s * w
    assert {r.k: int(r.t) for r in parts.select("k", sum_text([F.col(f"a{i}") for i in range(LIMBS)]).alias("t")).collect()} == expected


def test_holders_of_each_token_add_up_to_nothing(spark, odd):
    held = defaultdict(int)
    for r in jobs.token_holders(spark, odd).collect():
        held[r.token_address] += int(r.net_amount)
    assert held and not any(held.values())


def _block(number, name, parent, txs):
    return json.dumps({"hash": name, "number": hex(number), "parentHash": parent, "timestamp": "0x1", "transactions": [{"hash": t, "blockHash": name} for t in txs]})


def test_transactions_mined_again_are_not_lost(spark):
    at = lambda i: DAY + dt.timedelta(minutes=i)
    schema = "object_key string, landed_at timestamp, body string"
    # Made-up fork: b is abandoned for B; t2 is mined at the next height instead, t3 never again.
    settled = spark.createDataFrame([("1", at(0), _block(1, "a", "", ["t0"])), ("2", at(5), _block(2, "B", "a", ["t1"])), ("3", at(6), _block(3, "c", "B", ["t2"]))], schema)
    heads = spark.createDataFrame([("b", at(9), _block(2, "b", "a", ["t1", "t2", "t3"])), ("B", at(2), _block(2, "B", "a", ["t1"])), ("x", at(1), '{"hash":')], schema)
    assert sorted(map(tuple, forks.reorg_report(settled, heads).collect())) == [(2, "B", 2, True, 1, 0), (2, "b", 2, False, 3, 1)]
    gas = spark.createDataFrame([("t1", "b", "0x1"), ("t2", "c", "0x2")], "tx_hash string, block_hash string, gas_used string")
    facts = {r.tx_hash: (r.block_hash, r.block_number, r.gas_used) for r in forks.settled_transactions(settled, heads, gas).collect()}
    assert facts == {"t0": ("a", 1, None), "t1": ("B", 2, None), "t2": ("c", 3, 2)}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_one_hot_recipient_is_dealt_over_several_tasks(spark, how):
    rows = spark.range(20_000).select(F.col("id").alias("tx"), F.when(F.col("id") % 10 < 8, "router").when(F.col("id") % 10 == 8, None).otherwise("x").alias("to"))
    known = spark.createDataFrame([("router", True)], "to string, hit boolean")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        out = salted_join(rows, known, "to", "tx", how)
        assert out.count() == (20_000 if how == "left" else 16_000)
        tasks = out.where("to = 'router'").groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) >= 6 and max(r["count"] for r in tasks) < 8_000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_composite_keys_report_repeats_and_nulls(spark):
    activity = spark.createDataFrame([("a", 1)] * 3 + [("a", 2), ("b", 1), ("b", 1), (None, 1), (None, 1)], "address string, activity_date int")
    usage = spark.createDataFrame([("a", 1), ("a", 2)], "contract_address string, usage_date int")
    logs = spark.createDataFrame([], "tx_hash string, log_index long")
    found = quality.check_composite_keys({"address_activity": activity, "contract_usage": usage, "fct_log_events": logs})
    assert [tuple(r)[2:] for r in found.orderBy("model").collect()] == [(8, 2, 2, 3, False), (2, 0, 0, 0, True), (0, 0, 0, 0, True)]


def test_miner_revenue_by_hand(spark):
    blocks = spark.createDataFrame([("a", "m", DAY), ("b", "m", DAY), ("c", None, DAY)], "block_hash string, miner string, block_timestamp timestamp")
    details = spark.createDataFrame([("a", 5), ("b", None), ("c", 1)], "block_hash string, base_fee_per_gas long")
    txs = spark.createDataFrame([("1", "a", 10), ("2", "a", 10), ("3", "b", 1), ("4", "b", None)], "tx_hash string, block_hash string, gas_used long")
    receipts = spark.createDataFrame([("1", 7), ("2", 3), ("3", 2)], "tx_hash string, effective_gas_price long")
    found = {r.miner: tuple(map(int, r[2:])) for r in gold.miner_revenue(blocks, details, txs, receipts).collect()}
    assert found == {"m": (2, 102, 80, 22, 1), None: (1, 0, 0, 0, 0)}
