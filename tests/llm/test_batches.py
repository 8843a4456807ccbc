"""What may be sent to every executor."""

from chainlake.llm.batches import checked_broadcast, checkpointed, stored


def _is_broadcast(spark, rows):
    lists = spark.range(rows).selectExpr("id", "sequence(0L, 999L) as places")
    plan = spark.range(rows).join(checked_broadcast(lists, 100_000), "id", "left")._jdf.queryExecution().optimizedPlan().toString()
    return "strategy=broadcast" in plan


def test_rows_with_long_lists_are_not_broadcast_for_being_few(spark):
    assert _is_broadcast(spark, 10)
    assert not _is_broadcast(spark, 1000)


def test_stored_steps_broadcast_only_what_was_checked(spark, monkeypatch):
    plans = []
    few = stored(spark.range(200_000).selectExpr("id % 10 as id", "1L as one"), "repeated-ids")
    joined = spark.range(10).join(few, "id")
    checkpoint = type(joined).checkpoint
    plan = lambda df: df.select("*")._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(type(joined), "checkpoint", lambda df: plans.append(plan(df)) or checkpoint(df))
    checkpointed(joined)
    checkpointed(spark.range(10).join(checked_broadcast(few), "id"))
    assert "BroadcastHashJoin" not in plans[0] and "BroadcastHashJoin" in plans[1]
    assert "BroadcastHashJoin" in plan(joined)  # the session's own setting is back
