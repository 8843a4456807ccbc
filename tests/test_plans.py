"""Physical plans of the marts: no nested loops, no Python, no table gathered in one task."""

import pytest

from chainlake import jobs
from chainlake.plans.warehouse import Warehouse
from chainlake.sources.landing import LandingZone

MARTS = ["blocks_metrics", "daily_metrics", "address_activity", "contract_usage", "dim_addresses", "fct_transactions"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MARTS)
def test_mart_plan_is_clean(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            # only per-bucket summaries (edge rows or totals) are ever gathered
            assert "AS edge#" in lines[i + 1] or "Aggregate" in lines[i + 1], lines[i + 1]


def test_json_is_parsed_before_the_shuffle(spark, sf001):
    plan = _plan(Warehouse(LandingZone.open(spark, sf001)).fct_blocks)
    exchange = plan.index("Exchange hashpartitioning(object_key")
    # from_json sits below (after, in the printed tree) the exchange on object_key
    assert plan.index("from_json", exchange) > exchange
