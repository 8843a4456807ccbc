"""Landings that arrive after a run, odd reply bodies and odd quantities."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from chainlake.functions.quantities import hex_to_long
from chainlake.plans import gold, layers
from chainlake.plans.lakehouse import Lakehouse
from chainlake.plans.warehouse import Warehouse
from chainlake.session import prepare
from chainlake.streaming.incremental import merge_landings
from tests import golden as G
from tests.compare import rows


def _facts(zone):
    return rows(Warehouse(zone).fct_transactions.collect())


def test_merge_takes_landings_of_a_day_already_merged(spark):
    prepare(spark)
    zone = G.zone(spark, *G.docs())
    folder = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
    early = zone.block_docs.where(~F.col("object_key").endswith(G.docs()[0][0][0].split("/")[-1]))
    assert early.count() < zone.block_docs.count()
    merge_landings(spark, folder, early, zone.receipt_docs)
    merged = merge_landings(spark, folder, zone.block_docs, zone.receipt_docs)
    assert rows(merged.collect()) == _facts(zone)


def test_gold_follows_new_landings(spark):
    prepare(spark)
    zone = G.zone(spark, *G.docs())
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="lake-", dir="/tmp"))
    first = G.zone(spark, G.docs()[0][:2], *G.docs()[1:])
    before = {r.table_name: r.row_count for r in layers.build_gold(first, lake).collect()}
    after = {r.table_name: r.row_count for r in layers.build_gold(zone, lake).collect()}
    assert (before["blocks_metrics"], after["blocks_metrics"]) == (2, 4)


def test_a_line_break_is_no_part_of_a_quantity(spark):
    df = spark.createDataFrame([("0x1a",), ("0x1a\n",), ("\n0x1a",)], "q string")
    assert [r.v for r in df.select(hex_to_long("q").alias("v")).collect()] == [26, None, None]


def test_gas_price_percentiles(spark):
    day = dt.datetime(2024, 1, 1, 5)
    txs = spark.createDataFrame([(str(i), day) for i in range(100)] + [("x", None)], "tx_hash string, tx_timestamp timestamp")
    receipts = spark.createDataFrame([(str(i), i) for i in range(99)] + [("99", None), ("x", 5)], "tx_hash string, effective_gas_price long")
    (row,) = gold.gas_price_percentiles(txs, receipts).collect()
    assert row.priced_transactions == 99
    assert abs(row.gas_price_p10 - 9) <= 1 and abs(row.gas_price_p50 - 49) <= 1 and abs(row.gas_price_p90 - 89) <= 1


def test_blocks_at_one_height_share_the_next(spark):
    at = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    blocks = spark.createDataFrame([(1, at(0), "a"), (1, at(0), "b"), (2, at(12), "c")], "block_number long, block_timestamp timestamp, block_hash string")
    found = [tuple(r) for r in gold.block_times(blocks).select("block_number", "seconds_to_next").orderBy("block_number").collect()]
    assert found == [(1, 12), (1, 12), (2, None)]
