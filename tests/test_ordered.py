"""Bucketed ordered windows equal the global window at any bucket width."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chainlake.operators.ordered import with_next, with_previous, with_running_sum


def _frame(spark, seed):
    rnd = random.Random(seed)
    heights = sorted(rnd.sample(range(0, 5000), 300))
    # repeated heights and a few gaps, as forks and missing blocks give
    rows = [(h, f"h{h:05d}{k}", rnd.randint(0, 1000)) for h in heights for k in range(1 + (h % 17 == 0))]
    rows.append((None, "hnull", 5))
    return spark.createDataFrame(rows, "n bigint, key string, v bigint")


@pytest.mark.parametrize("width", [1, 7, 64, 1 << 16])
def test_next_previous_and_running_sum(spark, width):
    df = _frame(spark, width)
    w = Window.orderBy("n", "key")
    expected = (
        df.where("n is not null")
        .select(
            "n", "key",
            F.lead("v").over(w).alias("nv"),
            F.lag("n").over(w).alias("pn"),
            F.sum("v").over(Window.orderBy("n").rangeBetween(Window.unboundedPreceding, 0)).alias("rs"),
        )
        .collect()
    )
    nxt = {r.key: r.next_v for r in with_next(df, "n", ["v"], ["key"], width=width).collect()}
    prv = {r.key: r.previous_n for r in with_previous(df, "n", ["n"], ["key"], width=width).collect()}
    run = {r.key: r.rs for r in with_running_sum(df, "n", "v", "rs", width=width).collect()}
    assert len(nxt) == len(expected)
    for r in expected:
        assert nxt[r.key] == r.nv
        assert prv[r.key] == r.pn
        assert run[r.key] == r.rs


def _single_partition_inputs(df):
    """Plan lines just below every exchange into a single partition."""
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return [lines[i + 1] for i, line in enumerate(lines) if "Exchange SinglePartition" in line]


def test_only_the_bucket_summary_is_gathered(spark):
    df = _frame(spark, 1)
    for out in (with_next(df, "n", ["v"], ["key"], width=64), with_running_sum(df, "n", "v", "rs", width=64)):
        below = _single_partition_inputs(out)
        assert below, "expected a global window over the bucket summary"
        for line in below:
            # one row per bucket: the edge rows of the bucketed window, or per-bucket totals
            assert "AS edge#" in line or "Aggregate" in line, line
