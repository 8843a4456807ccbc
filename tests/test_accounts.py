"""Account jobs, decoded events and metric revisions against walks in memory and earlier states of the landing zone."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from chainlake import jobs
from chainlake.plans import accounts, events
from chainlake.plans.warehouse import Warehouse
from chainlake.sources.landing import LandingZone

DAY = dt.datetime(2024, 1, 1, 5)
TX = "tx_hash string, from_address string, to_address string, value long, gas_used long, gas_price long, transaction_index long, tx_timestamp timestamp"
FIGURES = ["total_blocks", "total_transactions", "total_gas_used", "total_eth_volume"]


def _walk(transactions, paid):
    """Funding trails, one address at a time."""
    first = {}
    low = dt.datetime.min
    order = lambda t: (t.tx_timestamp is not None, t.tx_timestamp or low, t.transaction_index is not None, t.transaction_index or 0, t.tx_hash)
    for t in sorted(transactions, key=order):
        if t.tx_hash in paid and (t.value or 0) > 0 and t.from_address and t.to_address and t.from_address != t.to_address:
            first.setdefault(t.to_address, t)
    out = {}
    for address, t in first.items():
        hops, at = 1, t
        while at.from_address in first and order(first[at.from_address]) < order(at):
            at, hops = first[at.from_address], hops + 1
        out[address] = (t.from_address, t.tx_timestamp, int(t.value), at.from_address, hops)
    return out


def _found(df):
    return {r.address: (r.funder, r.funded_at, int(r.amount), r.origin, r.hops) for r in df.collect()}


def test_long_funding_trails(spark):
    # A chain of 70 payments, a ring that closes later, a self-payment and a failed one.
    rows = [(f"c{i}", f"a{i}", f"a{i + 1}", 5, 1, 1, i, DAY + dt.timedelta(hours=i)) for i in range(70)]
    rows += [("r", "a70", "a0", 5, 1, 1, 0, DAY + dt.timedelta(days=9)), ("s", "z", "z", 5, 1, 1, 0, DAY), ("f", "y", "x", 5, 1, 1, 0, DAY)]
    rows += [("n", "late", "q", 5, 1, 1, None, None), ("m", "a1", "late", 1, 1, 1, 0, DAY), ("o", None, "p", 5, 1, 1, 0, DAY), ("v", "b", "p", None, 1, 1, 0, DAY)]
    tx = spark.createDataFrame(rows, TX)
    receipts = tx.select("tx_hash", F.when(F.col("tx_hash") == "f", "0").otherwise("1").alias("status"))
    found = _found(accounts.funding_origins(tx, receipts))
    assert found == _walk(tx.collect(), {r[0] for r in rows} - {"f"})
    assert found["a70"][3:] == ("a0", 70) and found["a0"][3:] == ("a0", 71) and "x" not in found


def test_funding_trails_of_loaded_blocks(spark, odd):
    paid = {r.tx_hash for r in jobs.dim_transaction_receipts(spark, odd).where("status = '1'").collect()}
    assert _found(jobs.funding_origins(spark, odd)) == _walk(jobs.fct_transactions(spark, odd).collect(), paid)


def test_ledger_by_hand(spark):
    later = DAY + dt.timedelta(hours=3)
    rows = [
        ("1", "a", "b", 10, 2, 3, 0, DAY), ("2", "a", "a", 7, 1, 1, 1, DAY), ("3", "b", "a", 4, 1, 1, 0, later), ("4", "b", None, 9, None, 1, 1, later),
        ("0", "c", "b", 100, 1, 1, None, None),
    ]
    tx = spark.createDataFrame(rows, TX)
    receipts = spark.createDataFrame([("0", "1"), ("1", "1"), ("2", "1"), ("3", "0")], "tx_hash string, status string")
    found = {(r.address, r.tx_hash): tuple(map(int, r[3:])) for r in accounts.account_ledger(tx, receipts).collect()}
    assert found == {
        ("c", "0"): (0, 100, 1, -101), ("b", "0"): (100, 0, 0, 100), ("a", "1"): (0, 10, 6, -16), ("b", "1"): (10, 0, 0, 110),
        ("a", "2"): (7, 7, 1, -17), ("b", "3"): (0, 0, 1, 109), ("a", "3"): (0, 0, 0, -17), ("b", "4"): (0, 0, 0, 109),
    }


def test_ledger_ends_at_the_current_balance(spark, odd):
    last = jobs.account_ledger(spark, odd).groupBy("address").agg(
        F.max_by("balance_after", F.struct("tx_timestamp", "tx_hash")).alias("any"), F.sum(F.expr("value_in - value_out - fee")).alias("total")
    )
    balances = {r.account_key: r.current_balance for r in jobs.account_dim(spark, odd).collect()}
    assert all(balances[r.address] == r.total for r in last.collect())


def test_retention_laws(spark, odd):
    found = jobs.address_retention(spark, odd).collect()
    assert all(r.retention == 1 for r in found if r.days_since == 0)
    senders = jobs.fct_transactions(spark, odd).where("tx_timestamp is not null").select(F.count_distinct("from_address")).first()[0]
    assert sum(r.cohort_size for r in found if r.days_since == 0) == senders


def test_events_are_decoded(spark):
    word = lambda n: f"{n:064x}"
    top = 2**256 - 1
    listed = [
        (1, "0xa", "Old(bool)", DAY), (2, "0xa", "Paid(address,uint256,bool,bytes32)", DAY), (3, "0xb", "Ping()", DAY),
        (4, "0xc", "Odd(uint7)", DAY), (5, "0xd", "Two(uint,uint8)", DAY), (6, "0xd", "Earlier()", DAY - dt.timedelta(days=1)),
    ]
    signatures = spark.createDataFrame(listed, "signature_id long, topic string, signature string, submitted_at timestamp")
    paid = ["0xa", "0x" + "F" * 64]
    logs = [
        (paid, "0x" + word(top) + word(2) + word(171)), (paid, "0x" + word(1) + word(0)), (["0xb"], None), (["0xb"], "0x"), (["0xb"], "0x00"),
        (["0xc"], "0x" + word(1)), (["0xd", "0x" + word(2**64), "0x" + word(2**64 - 1)], ""), (["0xd", "0x1", "0x" + word(1)], "0x"),
        (["0xe"], "0x"), ([], "0x"), (["0xd"], word(1) + word(2)),
    ]
    kind = "array<struct<address:string,topics:array<string>,data:string,logIndex:string,blockNumber:string>>"
    receipts = spark.createDataFrame([("t", [{"address": "x", "topics": t, "data": d, "logIndex": hex(i), "blockNumber": "0x1"} for i, (t, d) in enumerate(logs)])], f"tx_hash string, logs {kind}")
    found = {r.log_index: (r.event, r.outcome, r.arguments) for r in events.decoded_log_events(receipts, signatures).collect()}
    assert found == {
        0: ("Paid(address,uint256,bool,bytes32)", "decoded", ["0x" + "f" * 40, str(top), "true", "0x" + word(171)]),
        1: ("Paid(address,uint256,bool,bytes32)", "misfit", None),
        2: ("Ping()", "decoded", []), 3: ("Ping()", "decoded", []), 4: ("Ping()", "misfit", None), 5: ("Odd(uint7)", "misfit", None),
        6: ("Two(uint,uint8)", "decoded", [str(2**64), str(2**64 - 1)]), 7: ("Two(uint,uint8)", "misfit", None),
        8: (None, "unknown", None), 9: (None, "unknown", None), 10: ("Two(uint,uint8)", "misfit", None),
    }


def test_revisions_equal_the_metrics_of_every_earlier_state(spark, odd):
    zone = LandingZone.open(spark, odd)
    until = lambda docs, day: docs.where(F.to_date("landed_at") <= F.lit(day))
    landed = zone.block_docs.select("landed_at").union(zone.receipt_docs.select("landed_at")).select(F.to_date("landed_at").alias("d")).distinct()
    before, revision, expected = defaultdict(lambda: (0, 0, 0, 0)), defaultdict(int), set()
    for (day,) in sorted(landed.collect()):
        then = Warehouse(LandingZone(block_docs=until(zone.block_docs, day), receipt_docs=until(zone.receipt_docs, day)))
        known = {r.metric_date: tuple(int(r[c]) for c in FIGURES) for r in then.daily_metrics.select("metric_date", *FIGURES).collect()}
        for date in known.keys() | before.keys():
            now = known.get(date, (0, 0, 0, 0))
            if now != before[date]:
                revision[date] += 1
                expected.add((date, day, revision[date], *now))
                before[date] = now
    assert expected and {(*r[:3], *map(int, r[3:])) for r in jobs.metric_revisions(spark, odd).collect()} == expected
