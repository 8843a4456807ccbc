"""Stored models equal plans over the documents, later sessions find them, and nothing above them parses JSON."""

import tempfile

import pytest

from chainlake import jobs
from chainlake.plans.lakehouse import Lakehouse
from chainlake.plans.warehouse import GOLD, SILVER, STAR, Warehouse
from chainlake.session import prepare
from chainlake.sources.landing import LandingZone
from tests import golden as G
from tests.compare import rows

OVER_SILVER = [
    *GOLD, "block_times", "contract_transactions", "flag_contract_calls", "account_dim", "check_unique", "check_not_null",
    "check_relationships", "check_accepted_values", "check_sequential", "mart_reconciliation", "approx_contract_callers",
]


def test_stored_models_equal_plans(spark, odd):
    prepare(spark)
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
    plain, stored = Warehouse(LandingZone.open(spark, odd)), Warehouse(LandingZone.open(spark, odd), lake=lake)
    for model in (*SILVER, *GOLD, *STAR):
        assert rows(getattr(stored, model).collect()) == rows(getattr(plain, model).collect()), model


@pytest.mark.parametrize("name", OVER_SILVER)
def test_no_job_over_silver_parses_a_document(spark, odd, name):
    plan = getattr(jobs, name)(spark, odd)._jdf.queryExecution().toString()
    assert "from_json" not in plan and "body" not in plan


def test_another_session_finds_the_tables(spark, odd):
    first = jobs.open_warehouse(spark, odd)
    first.publish("silver", "fct_blocks")
    second = jobs.open_warehouse(spark.newSession(), odd)
    assert second.tables.folder == first.tables.folder and second.tables.exists("silver", "fct_blocks")


def test_an_open_frame_survives_a_rebuild(spark):
    prepare(spark)
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
    docs = G.docs()
    before = Warehouse(G.zone(spark, docs[0][:2], *docs[1:]), lake=lake).publish("silver", "fct_blocks")
    after = Warehouse(G.zone(spark, *docs), lake=lake).publish("silver", "fct_blocks")
    assert (before.count(), after.count(), spark.table("silver.fct_blocks").count()) == (2, 4, 4)


def test_bronze_keeps_text_and_renames(spark):
    wh = Warehouse(G.zone(spark, *G.docs("indented")), lake=Lakehouse(spark, tempfile.mkdtemp(prefix="lake-", dir="/tmp")))
    blocks = {r.block_hash: r for r in wh.stg_blocks.collect()}
    assert set(blocks) == {b[0] for b in G.BLOCKS}
    assert all(r.block_number.startswith("0x") and r.miner_address for r in blocks.values())
    receipts = {r.tx_hash: r for r in wh.stg_transaction_receipts.collect()}
    assert set(receipts) == {t[0] for t in G.TXS}
    assert all(r.status in ("0x0", "0x1") and r.gas_used.startswith("0x") for r in receipts.values())
