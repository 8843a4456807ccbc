"""Sketch-based distinct counts stay within 3% and are exact for small groups."""

import random

from pyspark.sql import functions as F

from chainlake import jobs
from chainlake.operators.approx import approx_distinct


def test_small_groups_exact_large_groups_close(spark):
    rnd = random.Random(7)
    rows = [(g, f"0x{rnd.getrandbits(160):040x}") for g, n in ((1, 5), (2, 100), (3, 20000)) for _ in range(n)]
    rows += rows[:50]  # repeated values must not count twice
    df = spark.createDataFrame(rows, "g int, a string")
    got = df.groupBy("g").agg(approx_distinct("a").alias("approx"), F.count_distinct("a").alias("exact")).collect()
    for r in got:
        if r.exact <= 100:
            assert r.approx == r.exact
        else:
            assert abs(r.approx - r.exact) / r.exact <= 0.03


def test_daily_and_contract_estimates_on_sample(spark, data_root):
    root = f"{data_root}/sf0.1"
    approx = {r.metric_date: r for r in jobs.approx_daily_active_addresses(spark, root).collect()}
    exact = {r.metric_date: r for r in jobs.daily_transactions(spark, root).collect()}
    assert approx.keys() == exact.keys()
    for d, e in exact.items():
        a = approx[d]
        assert a.total_transactions == e.total_transactions
        for est, real in ((a.approx_senders, e.unique_senders), (a.approx_receivers, e.unique_receivers),
                          (a.approx_active_addresses, e.daily_active_addresses)):
            assert abs(est - real) <= 0.03 * real
    callers = {(r.contract_address, r.usage_date): r for r in jobs.approx_contract_callers(spark, root).collect()}
    truth = {(r.contract_address, r.usage_date): r for r in jobs.contract_interactions(spark, root).collect()}
    assert callers.keys() == truth.keys()
    for k, t in truth.items():
        assert callers[k].total_calls == t.total_calls
        if t.unique_callers <= 100:
            assert callers[k].approx_callers == t.unique_callers
        else:
            assert abs(callers[k].approx_callers - t.unique_callers) <= 0.03 * t.unique_callers


def test_values_that_share_a_hash_are_still_counted(spark):
    """Among many groups of a hundred values some hold two with one hash; every count is exact all the same."""
    groups = spark.range(3_000_000).select((F.col("id") % 30_000).alias("g"), F.sha1(F.col("id").cast("string")).alias("v"))
    wrong = groups.groupBy("g").agg(approx_distinct("v").alias("n"), F.hll_sketch_estimate(F.hll_sketch_agg("v", 16)).alias("one"))
    found = wrong.agg(F.count_if(F.col("n") != 100).alias("both"), F.count_if(F.col("one") != 100).alias("one")).first()
    assert found.one > 0 and found.both == 0
