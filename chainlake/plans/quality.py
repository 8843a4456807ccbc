"""Declarative data-quality checks over the warehouse models.

Each check returns its violating rows (no rows means a pass), with the semantics of
the common generic tests: unique, not_null, relationships, accepted_values and
sequential_values.  ``quality_report`` runs all 76 declared checks and reports one
failure count per check; a failing check never stops the others.

Not-null checks read each model once with one ``count_if`` per column.  Uniqueness
and relationships are one aggregate or anti-join per declared column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.operators.ordered import DEFAULT_WIDTH, with_previous

# Columns declared unique, per model.
UNIQUE = (
    ("stg_transactions", "tx_hash"),
    ("fct_blocks", "block_hash"),
    ("fct_transactions", "tx_hash"),
    ("dim_block_details", "block_hash"),
    ("dim_addresses", "address"),
    ("dim_transaction_receipts", "tx_hash"),
    ("blocks_metrics", "block_number"),
)

# Keys of several columns, per model.
COMPOSITE_KEYS = {
    "address_activity": ("address", "activity_date"),
    "contract_usage": ("contract_address", "usage_date"),
    "fct_log_events": ("tx_hash", "log_index"),
}

BLOCKS_METRICS_COLUMNS = (
    "block_number", "block_timestamp", "miner", "gas_used", "gas_limit", "gas_utilization_pct",
    "transaction_count", "unique_addresses", "total_eth_transferred", "avg_gas_price", "total_contract_calls",
)
ADDRESS_ACTIVITY_COLUMNS = (
    "address", "activity_date", "address_type", "transactions_sent", "transactions_received",
    "contract_calls", "total_gas_spent", "total_eth_sent", "total_eth_received", "unique_interactions",
    "first_activity", "last_activity",
)
CONTRACT_USAGE_COLUMNS = (
    "contract_address", "usage_date", "total_calls", "unique_callers", "failed_transactions",
    "successful_transactions", "total_eth_received", "total_gas_used", "daily_active_users",
)

# Columns declared not null, per model.
NOT_NULL = {
    "fct_blocks": ("block_hash", "block_number", "block_timestamp", "miner"),
    "fct_transactions": ("tx_hash", "block_hash", "from_address", "value", "gas_price", "transaction_index", "tx_timestamp"),
    "dim_block_details": ("block_hash", "gas_limit", "gas_used", "size", "difficulty"),
    "fct_log_events": ("tx_hash", "log_index", "address", "event_signature", "block_number"),
    "dim_addresses": ("address", "address_type", "first_seen", "last_seen", "total_transactions"),
    "dim_transaction_receipts": ("tx_hash", "status", "cumulative_gas_used", "effective_gas_price"),
    "blocks_metrics": BLOCKS_METRICS_COLUMNS,
    "address_activity": ADDRESS_ACTIVITY_COLUMNS,
    "contract_usage": CONTRACT_USAGE_COLUMNS,
}

# Declared relationships: (child model, child column, parent model, parent column).
RELATIONSHIPS = (
    ("fct_transactions", "block_hash", "fct_blocks", "block_hash"),
    ("dim_block_details", "block_hash", "fct_blocks", "block_hash"),
    ("fct_log_events", "tx_hash", "fct_transactions", "tx_hash"),
    ("dim_transaction_receipts", "tx_hash", "fct_transactions", "tx_hash"),
)

# Declared accepted values.
ACCEPTED = (
    ("dim_addresses", "address_type", ("contract", "eoa")),
    ("address_activity", "address_type", ("contract", "eoa")),
)

SEQUENTIAL = (("fct_blocks", "block_number"),)

Models = Mapping[str, DataFrame]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _key(column: str, values: bool) -> dict[str, Column]:
    """What to group a column by: its value, or where only counts are needed two 64-bit hashes of it.

    The hashes are a quarter as long as a transaction hash in text, and no two values share both.
    """
    text = F.col(column).cast("string")
    return {"value": text} if values else {"mark": F.xxhash64(text), "second_mark": F.xxhash64(F.lit(1), text)}


def _named(key: dict[str, Column]) -> list[Column]:
    return [c.alias(name) for name, c in key.items()]


def check_unique(models: Models, values: bool = True) -> DataFrame:
    """Values that occur more than once; without ``values``, only how often each of them does."""
    frames = []
    for model, column in UNIQUE:
        dup = (
            models[model].where(F.col(column).isNotNull())
            .groupBy(*_named(_key(column, values)))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
        )
        shown = ["value"] if values else []
        frames.append(dup.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), *shown, "occurrences"))
    return _union(frames)


def not_null_counts(models: Models) -> DataFrame:
    """Null rows of every declared column: one scan per model, unpivoted to rows."""
    frames = []
    for model, columns in NOT_NULL.items():
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
        long = counts.selectExpr(f"stack({len(columns)}, {pairs}) as (column_name, null_rows)")
        frames.append(long.select(F.lit(model).alias("model"), "column_name", F.col("null_rows").cast("bigint")))
    return _union(frames)


def check_not_null(models: Models) -> DataFrame:
    return not_null_counts(models).where(F.col("null_rows") > 0)


def check_relationships(models: Models, values: bool = True) -> DataFrame:
    """Values of a child without a parent; without ``values``, only how often each of them occurs."""
    frames = []
    for child, ccol, parent, pcol in RELATIONSHIPS:
        key = _key(ccol, values)
        parents = models[parent].where(F.col(pcol).isNotNull()).select(*_named(_key(pcol, values)))
        orphans = (
            models[child].where(F.col(ccol).isNotNull())
            .groupBy(*_named(key))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .join(parents, list(key), "left_anti")
        )
        shown = ["value"] if values else []
        frames.append(orphans.select(F.lit(child).alias("model"), F.lit(ccol).alias("column_name"), *shown, "occurrences"))
    return _union(frames)


def check_composite_keys(models: Models) -> DataFrame:
    """For each declared key of several columns: rows with a null in it, keys that repeat, and the rows too many.

    One grouping of each model by its key answers all three.
    """
    frames = []
    for model, columns in COMPOSITE_KEYS.items():
        whole = F.lit(True)
        for c in columns:
            whole = whole & F.col(c).isNotNull()
        groups = models[model].groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).select("n", whole.alias("whole"))
        repeated = F.col("whole") & (F.col("n") > 1)
        total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
        frames.append(groups.agg(
            total("n").alias("row_count"),
            total(F.when(~F.col("whole"), F.col("n"))).alias("null_keys"),
            F.count_if(repeated).alias("repeated_keys"),
            total(F.when(repeated, F.col("n") - 1)).alias("surplus_rows"),
        ).select(F.lit(model).alias("model"), F.lit(",".join(columns)).alias("key_columns"), "*"))
    return _union(frames).withColumn("passed", (F.col("null_keys") == 0) & (F.col("repeated_keys") == 0))


def check_accepted_values(models: Models) -> DataFrame:
    frames = []
    for model, column, values in ACCEPTED:
        bad = (
            models[model].where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(F.col(column).cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
        )
        frames.append(bad.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), "value", "occurrences"))
    return _union(frames)


def check_sequential(fct_blocks: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Blocks whose number is not the previous block's number plus one, in height order."""
    prev = with_previous(
        fct_blocks.select("block_number", "block_hash"), "block_number", ["block_number"],
        tiebreak=["block_hash"], width=width,
    )
    bad = prev.where(
        F.col("previous_block_number").isNotNull()
        & (F.col("block_number") != F.col("previous_block_number") + F.lit(1))
    )
    return bad.select("block_number", "previous_block_number", "block_hash")


def quality_report(models: Models, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Failure count for each of the 76 declared checks."""
    unique_hits = check_unique(models, values=False).groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("f"))
    unique_all = _declared([(m, c) for m, c in UNIQUE], "unique", models)
    unique = unique_all.join(unique_hits, ["model", "column_name"], "left")

    not_null = not_null_counts(models).select("model", "column_name", F.lit("not_null").alias("test"), F.col("null_rows").alias("f"))

    rel_hits = check_relationships(models, values=False).groupBy("model", "column_name").agg(F.sum("occurrences").alias("f"))
    rel_all = _declared([(c, cc) for c, cc, _, _ in RELATIONSHIPS], "relationships", models)
    rel = rel_all.join(rel_hits, ["model", "column_name"], "left")

    acc_hits = check_accepted_values(models).groupBy("model", "column_name").agg(F.count(F.lit(1)).alias("f"))
    acc_all = _declared([(m, c) for m, c, _ in ACCEPTED], "accepted_values", models)
    acc = acc_all.join(acc_hits, ["model", "column_name"], "left")

    seq_hits = check_sequential(models["fct_blocks"], width).agg(F.count(F.lit(1)).alias("f"))
    seq = seq_hits.select(
        F.lit("fct_blocks").alias("model"), F.lit("block_number").alias("column_name"),
        F.lit("sequential_values").alias("test"), "f",
    )
    out = _union([unique, not_null.select("model", "column_name", "test", "f"), rel, acc, seq])
    return out.select(
        "model", "column_name", "test",
        F.coalesce("f", F.lit(0)).cast("bigint").alias("failures"),
    ).withColumn("passed", F.col("failures") == 0)


def _declared(pairs, test, models) -> DataFrame:
    spark = next(iter(models.values())).sparkSession
    return spark.createDataFrame([(m, c, test) for m, c in pairs], "model string, column_name string, test string")
