"""Layer runs write tables once, replace them whole, and append without duplicates."""

import datetime as dt
import tempfile

from chainlake.plans import layers, silver
from chainlake.plans.lakehouse import Lakehouse
from chainlake.plans.warehouse import Warehouse
from chainlake.session import prepare
from tests import golden as G


def _zone(spark):
    prepare(spark)
    return G.zone(spark, *G.docs())


def test_snapshot_is_created_once(spark):
    zone = _zone(spark)
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
    first = {r.table_name: r.row_count for r in layers.snapshot_raw_tables(zone, lake).collect()}
    assert first == {"raw_blocks": 4, "raw_receipts": 5, "raw_codes": 3}
    bigger = G.zone(spark, *[d + d[:1] for d in G.docs()])
    second = {r.table_name: r.row_count for r in layers.snapshot_raw_tables(bigger, lake).collect()}
    assert second == first


def test_append_blocks_twice_adds_nothing(spark):
    zone = _zone(spark)
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
    normalized = silver.normalized_blocks(Warehouse(zone).blocks)
    once = sorted(tuple(r) for r in layers.append_blocks_by_day(normalized, lake).collect())
    twice = sorted(tuple(r) for r in layers.append_blocks_by_day(normalized, lake).collect())
    assert once == twice == [(dt.date(2024, 1, 1), 2), (dt.date(2024, 1, 2), 2)]
    empty = normalized.limit(0)
    assert sorted(tuple(r) for r in layers.append_blocks_by_day(empty, lake).collect()) == once


def test_full_refresh_and_materialize(spark):
    zone = _zone(spark)
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
    out = {r.model: (r.layer, r.row_count, r.failed_checks) for r in layers.full_refresh(zone, lake).collect()}
    assert out["stg_transactions"] == ("bronze", 5, 0)
    assert out["fct_blocks"] == ("silver", 4, 0)
    assert out["daily_metrics"] == ("gold", 2, 0)
    assert len(out) == 13
    again = {r.model: (r.layer, r.row_count, r.failed_checks) for r in layers.full_refresh(zone, lake).collect()}
    assert again == out
    gold = {r.model: (r.schema_name, r.object_kind, r.row_count) for r in layers.materialize_layer(zone, lake, "gold").collect()}
    assert gold["blocks_metrics"] == ("gold", "view", 4)
    assert spark.table("gold_contract_usage").count() == 1


def test_write_block_tables(spark):
    zone = _zone(spark)
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
    counts = {r.table_name: r.row_count for r in layers.write_block_tables(zone, lake).collect()}
    assert counts == {t: 4 for t in layers.BLOCK_TABLES}
    totals = {r.block_hash: r.cumulative_gas_used for r in lake.read("silver", "block_running_totals").collect()}
    assert totals[G.BLOCKS[3][0]] == 0x11558 + 0x7530 + 0x1d8a8
