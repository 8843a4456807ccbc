"""The golden chain: four blocks, five transactions, hand-worked marts."""

import datetime as dt
from decimal import Decimal

import pytest

from chainlake.plans import quality, raw
from chainlake.plans.warehouse import Warehouse
from chainlake.session import prepare
from tests import golden as G


def _wh(spark, dialect="compact", **kw):
    prepare(spark)
    b, r, c = G.docs(dialect)
    return Warehouse(G.zone(spark, b, r, c, **kw))


def _rows(df, order):
    return [tuple(x) for x in df.orderBy(*order).collect()]


@pytest.mark.parametrize("dialect", ["compact", "indented"])
def test_blocks_metrics(spark, dialect):
    got = _rows(_wh(spark, dialect).blocks_metrics.drop("block_timestamp", "miner"), ["block_number"])
    wei20 = Decimal(20 * 10**18)
    assert got == [
        (390000, 71000, 1000000, 7.1, 2, 3, wei20, 15.0, 1),
        (390001, 30000, 1000000, 3.0, 1, 2, Decimal(16), 30.0, 1),
        (390002, 121000, 1000000, 12.1, 2, 3, Decimal(5), 10.0, 0),
        (390003, 0, 1000000, 0.0, 0, 0, Decimal(0), 0.0, 0),
    ]


@pytest.mark.parametrize("dialect", ["compact", "indented"])
def test_daily_metrics(spark, dialect):
    got = _rows(_wh(spark, dialect).daily_metrics, ["metric_date"])
    assert got == [
        (dt.date(2024, 1, 1), 3.0, 2, 3, 4, 101000, 20.0, 0, Decimal(20 * 10**18 + 16), 2, 2),
        (dt.date(2024, 1, 2), 2.0, 2, 2, 3, 121000, 10.0, 1, Decimal(5), 2, 1),
    ]


@pytest.mark.parametrize("dialect", ["compact", "indented"])
def test_address_activity(spark, dialect):
    wh = _wh(spark, dialect)
    times = {r.block_number: r.block_timestamp for r in wh.fct_blocks.collect()}
    b1, b2, b3 = times[390000], times[390001], times[390002]
    got = _rows(wh.address_activity, ["address", "activity_date"])
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    wei20 = Decimal(20 * 10**18)
    D = Decimal
    assert got == [
        (G.A, d1, "eoa", 2, 0, 1, D(1210000), wei20, D(0), 2, b1, b3),
        (G.A, d2, "eoa", 1, 0, 0, D(1000000), D(0), D(0), 0, b1, b3),
        (G.B, d1, "eoa", 1, 1, 1, D(900000), D(16), wei20, 1, b1, b3),
        (G.B, d2, "eoa", 1, 1, 0, D(210000), D(5), D(5), 1, b1, b3),
        (G.C, d1, "contract", 0, 2, 0, D(0), D(0), D(16), 0, b1, b2),
    ]


@pytest.mark.parametrize("dialect", ["compact", "indented"])
def test_contract_usage(spark, dialect):
    got = _rows(_wh(spark, dialect).contract_usage, ["contract_address"])
    assert got == [(G.C, dt.date(2024, 1, 1), 2, 2, 1, 1, Decimal(16), 80000, "0xaaaaaaaa", 2)]


def test_quality_passes_on_clean_chain(spark):
    wh = _wh(spark)
    report = quality.quality_report(wh.models())
    assert report.count() == 76
    failing = {(r.model, r.column_name, r.test) for r in report.where("not passed").collect()}
    assert failing == set()


def test_missing_receipt_leaves_gas_null(spark):
    prepare(spark)
    b, r, c = G.docs()
    r = [x for x in r if x[0] != G.receipt_key(2)]
    wh = Warehouse(G.zone(spark, b, r, c))
    t3 = wh.fct_transactions.where(f"tx_hash = '{G.TXS[2][0]}'").first()
    assert t3.gas_used is None
    row = wh.contract_usage.first()
    assert (row.total_calls, row.failed_transactions, row.successful_transactions) == (2, 0, 1)


def test_missing_base_fee_is_null_not_error(spark):
    prepare(spark)
    b, r, c = G.docs("indented")
    b[0] = (b[0][0], b[0][1], G.block_body(0, "indented", drop=("baseFeePerGas",)))
    from chainlake.plans import silver

    wh = Warehouse(G.zone(spark, b, r, c))
    rows = {x.number: x.base_fee_per_gas for x in silver.normalized_blocks(wh.blocks).collect()}
    assert rows[390000] is None and rows[390001] == 10**9


def test_strict_normalizer_fails_on_malformed_quantity(spark):
    prepare(spark)
    b, r, c = G.docs()
    b[1] = (b[1][0], b[1][1], G.block_body(1, override={"size": "0x1zz"}))
    from chainlake.plans import silver

    wh = Warehouse(G.zone(spark, b, r, c))
    with pytest.raises(Exception, match="malformed quantity"):
        silver.normalized_blocks(wh.blocks).collect()


def test_gas_limit_zero_gives_null_utilization_and_fails_not_null(spark):
    prepare(spark)
    b, r, c = G.docs()
    b[3] = (b[3][0], b[3][1], G.block_body(3, override={"gasLimit": "0x0"}))
    wh = Warehouse(G.zone(spark, b, r, c))
    row = wh.blocks_metrics.where("block_number = 390003").first()
    assert row.gas_utilization_pct is None
    nulls = {(x.model, x.column_name): x.null_rows for x in quality.check_not_null(wh.models()).collect()}
    assert nulls[("blocks_metrics", "gas_utilization_pct")] == 1


def test_empty_topics_give_null_signature(spark):
    prepare(spark)
    b, r, c = G.docs()
    r[0] = (r[0][0], r[0][1], G.receipt_body(0, override={"logs": [
        {"address": G.B, "topics": [], "data": "0x", "blockNumber": "0x5f370", "transactionHash": G.TXS[0][0],
         "transactionIndex": "0x0", "blockHash": G.BLOCKS[0][0], "logIndex": "0x5", "removed": False}]}))
    wh = Warehouse(G.zone(spark, b, r, c))
    logs = wh.fct_log_events.where(f"tx_hash = '{G.TXS[0][0]}'").collect()
    assert [x.event_signature for x in logs] == [None]
    nulls = {(x.model, x.column_name): x.null_rows for x in quality.check_not_null(wh.models()).collect()}
    assert nulls[("fct_log_events", "event_signature")] == 1


def test_dropped_block_shows_in_sequence_and_relationships(spark):
    prepare(spark)
    b, r, c = G.docs()
    b = [x for x in b if x[0] != G.block_key(1)]
    wh = Warehouse(G.zone(spark, b, r, c))
    seq = [(x.block_number, x.previous_block_number) for x in quality.check_sequential(wh.fct_blocks).collect()]
    assert seq == [(390002, 390000)]
    rel = quality.check_relationships(wh.models()).collect()
    assert {(x.model, x.value) for x in rel} == {("dim_transaction_receipts", G.TXS[2][0])}
    times = {x.block_number: x.seconds_to_next for x in wh.block_times.collect()}
    assert times[390000] == 6


def test_duplicated_fact_and_bad_type_are_flagged(spark):
    prepare(spark)
    wh = _wh(spark)
    models = wh.models()
    models["fct_transactions"] = models["fct_transactions"].unionByName(models["fct_transactions"].limit(1))
    from pyspark.sql import functions as F

    models["dim_addresses"] = models["dim_addresses"].withColumn(
        "address_type", F.when(F.col("address") == G.A, F.lit("other")).otherwise(F.col("address_type"))
    )
    uniq = quality.check_unique(models).collect()
    assert [(x.model, x.occurrences) for x in uniq] == [("fct_transactions", 2)]
    acc = quality.check_accepted_values(models).collect()
    assert [(x.model, x.value) for x in acc] == [("dim_addresses", "other")]


@pytest.mark.parametrize("check", [quality.check_unique, quality.check_relationships])
def test_counting_failures_agrees_with_listing_them(spark, check):
    """Only short hashes are shuffled to count, never the transaction hashes as text."""
    prepare(spark)
    models = _wh(spark).models()
    facts = models["fct_transactions"].orderBy("tx_hash")
    models["fct_transactions"] = facts.limit(1).unionByName(facts.limit(1))
    listed, counted = check(models), check(models, values=False)
    columns = ["model", "column_name", "occurrences"]
    assert listed.count() > 0
    assert sorted(counted.collect()) == sorted(listed.select(columns).collect())


def test_later_landing_replaces_and_broken_landing_removes(spark):
    prepare(spark)
    b, r, c = G.docs()
    later = G.T0 + dt.timedelta(hours=1)
    b.append((G.block_key(3), later, '{"hash":"0x12", "number'))  # made-up truncated JSON
    b.append((G.block_key(2), G.T0 - dt.timedelta(hours=1), "null"))  # an older, replaced landing
    wh = Warehouse(G.zone(spark, b, r, c))
    numbers = sorted(x.block_number for x in wh.fct_blocks.collect())
    assert numbers == [390000, 390001, 390002]
    q = {(x.object_key, x.reason) for x in raw.quarantine_candidates(wh.zone).collect()}
    assert q == {(G.block_key(3), "bad_json")}


def test_quarantine_reasons(spark):
    prepare(spark)
    b, r, c = G.docs()
    b.append(("blocks/block_0000390010.json", G.T0, "null"))
    b.append(("blocks/block_0000390011.json", G.T0, G.block_body(0, override={"hash": "", "transactions": None})))
    c.append((G.code_key(G.N), G.T0, '{"address":"%s","address_code":""}' % G.N))
    wh = Warehouse(G.zone(spark, b, r, c))
    q = {(x.kind, x.object_key, x.reason) for x in raw.quarantine_candidates(wh.zone).collect()}
    assert q == {
        ("block", "blocks/block_0000390010.json", "null"),
        ("block", "blocks/block_0000390011.json", "empty"),
        ("code", G.code_key(G.N), "empty"),
    }
    codes = {x.address: x.code_length for x in raw.read_raw_address_codes(wh.zone).collect()}
    assert codes[G.B] == 2 and codes[G.C] == 6 and codes[G.N] is None
