"""Gold: marts per block, per UTC day, per address-day and per contract-day.

Every mart aggregates before it joins, so the hot contracts and senders are combined
map-side and no join multiplies rows.  Joins between aggregates share their keys, so
Spark reuses one hash partitioning across them.  Value columns hold wei as
``decimal(38,0)``; sums of them stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.quantities import WEI_TYPE
from chainlake.operators.ordered import DEFAULT_WIDTH, with_next
from chainlake.operators.skew import salted_join
from chainlake.plans.silver import contract_addresses

def zero_wei() -> F.Column:
    return F.lit(0).cast(WEI_TYPE)


def _count_or_zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def _wei_or_zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), zero_wei()).cast(WEI_TYPE).alias(c)


def _day(c: str) -> F.Column:
    return F.to_date(F.col(c))


# ---------------------------------------------------------------- per block


def block_times(fct_blocks: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Seconds from each loaded block to the next loaded block (NULL for the last)."""
    heights = fct_blocks.groupBy("block_number").agg(F.min("block_timestamp").alias("block_timestamp"))
    nxt = with_next(heights, "block_number", ["block_timestamp"], width=width).select("block_number", "next_block_timestamp")
    return fct_blocks.join(nxt, "block_number").select(
        "block_number",
        "block_timestamp",
        (F.unix_seconds("next_block_timestamp") - F.unix_seconds("block_timestamp")).alias("seconds_to_next"),
    )


def _contract_calls_by(transactions: DataFrame, dim_addresses: DataFrame, keys: list[str]) -> DataFrame:
    """Count of transactions to contracts per ``keys``.

    Transactions are first counted per ``keys`` and recipient, so a hot contract adds
    one row per group, not one per transaction, to the join with the contract set, and
    those rows are dealt over several tasks.
    """
    per_recipient = (
        transactions.where(F.col("to_address").isNotNull())
        .groupBy(*keys, "to_address")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    contracts = contract_addresses(dim_addresses).withColumnRenamed("address", "to_address")
    return (
        salted_join(per_recipient, contracts, "to_address", keys[0], "left_semi")
        .groupBy(*keys)
        .agg(F.sum("n").alias("contract_calls"))
    )


def block_transactions(fct_blocks: DataFrame, transactions: DataFrame, dim_addresses: DataFrame) -> DataFrame:
    per_block = transactions.groupBy("block_hash").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        (F.count_distinct("from_address") + F.count_distinct("to_address")).alias("unique_addresses"),
        F.sum("value").alias("total_eth_transferred"),
        F.avg("gas_price").alias("avg_gas_price"),
    )
    calls = _contract_calls_by(transactions, dim_addresses, ["block_hash"])
    out = (
        fct_blocks.select("block_hash", "block_number")
        .join(per_block, "block_hash", "left")
        .join(calls, "block_hash", "left")
    )
    return out.select(
        "block_number",
        F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("transaction_count"),
        F.coalesce("unique_addresses", F.lit(0)).cast("bigint").alias("unique_addresses"),
        F.coalesce("total_eth_transferred", zero_wei()).cast(WEI_TYPE).alias("total_eth_transferred"),
        F.col("avg_gas_price").cast("double").alias("avg_gas_price"),
        F.coalesce("contract_calls", F.lit(0)).cast("bigint").alias("contract_calls"),
        "block_hash",
    )


def blocks_metrics(fct_blocks: DataFrame, dim_block_details: DataFrame, block_tx: DataFrame) -> DataFrame:
    details = dim_block_details.select("block_hash", "gas_used", "gas_limit")
    j = fct_blocks.join(details, "block_hash", "left").join(block_tx.drop("block_number"), "block_hash", "left")
    util = F.when(F.col("gas_limit") != 0, F.col("gas_used").cast("double") * 100.0 / F.col("gas_limit").cast("double"))
    return j.select(
        "block_number",
        "block_timestamp",
        "miner",
        "gas_used",
        "gas_limit",
        util.alias("gas_utilization_pct"),
        F.coalesce("transaction_count", F.lit(0)).cast("bigint").alias("transaction_count"),
        F.coalesce("unique_addresses", F.lit(0)).cast("bigint").alias("unique_addresses"),
        F.coalesce("total_eth_transferred", zero_wei()).cast(WEI_TYPE).alias("total_eth_transferred"),
        F.coalesce("avg_gas_price", F.lit(0.0)).cast("double").alias("avg_gas_price"),
        F.coalesce("contract_calls", F.lit(0)).cast("bigint").alias("total_contract_calls"),
    )


# ---------------------------------------------------------------- per day


def daily_blocks(times: DataFrame) -> DataFrame:
    return times.groupBy(_day("block_timestamp").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("total_blocks"),
        F.avg("seconds_to_next").cast("double").alias("avg_block_time"),
    )


def daily_transactions(transactions: DataFrame) -> DataFrame:
    agg = transactions.groupBy(_day("tx_timestamp").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_distinct("from_address").alias("unique_senders"),
        F.count_distinct("to_address").alias("unique_receivers"),
        F.sum("gas_used").alias("total_gas_used"),
        F.avg("gas_price").alias("avg_gas_price"),
        F.sum("value").alias("total_eth_volume"),
    )
    return agg.select(
        "metric_date",
        "total_transactions",
        "unique_senders",
        "unique_receivers",
        (F.col("unique_senders") + F.col("unique_receivers")).alias("daily_active_addresses"),
        F.coalesce("total_gas_used", F.lit(0)).cast("bigint").alias("total_gas_used"),
        F.col("avg_gas_price").cast("double").alias("avg_gas_price"),
        F.coalesce("total_eth_volume", zero_wei()).cast(WEI_TYPE).alias("total_eth_volume"),
    )


def daily_new_contracts(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    created = receipts.where(F.col("contract_address").isNotNull()).select("tx_hash", "contract_address")
    j = transactions.select("tx_hash", "tx_timestamp").join(created, "tx_hash")
    return j.groupBy(_day("tx_timestamp").alias("metric_date")).agg(
        F.count_distinct("contract_address").alias("new_contracts_deployed")
    )


def daily_metrics(days: DataFrame, day_tx: DataFrame, new_contracts: DataFrame) -> DataFrame:
    j = days.join(day_tx, "metric_date", "left").join(new_contracts, "metric_date", "left")
    z = _count_or_zero
    return j.select(
        "metric_date",
        "avg_block_time",
        F.col("total_blocks").cast("bigint").alias("total_blocks"),
        z("total_transactions"),
        z("daily_active_addresses"),
        z("total_gas_used"),
        F.coalesce("avg_gas_price", F.lit(0.0)).cast("double").alias("avg_gas_price"),
        z("new_contracts_deployed"),
        F.coalesce("total_eth_volume", zero_wei()).cast(WEI_TYPE).alias("total_eth_volume"),
        z("unique_senders"),
        z("unique_receivers"),
    )


# ---------------------------------------------------------------- per address and day


def daily_sent(transactions: DataFrame) -> DataFrame:
    fee = F.col("gas_used").cast(WEI_TYPE) * F.col("gas_price").cast(WEI_TYPE)
    agg = transactions.groupBy(F.col("from_address").alias("address"), _day("tx_timestamp").alias("activity_date")).agg(
        F.count(F.lit(1)).alias("transactions_sent"),
        F.sum(fee).alias("total_gas_spent"),
        F.sum("value").alias("total_eth_sent"),
    )
    return agg.select(
        "address",
        "activity_date",
        "transactions_sent",
        F.coalesce("total_gas_spent", zero_wei()).cast(WEI_TYPE).alias("total_gas_spent"),
        F.coalesce("total_eth_sent", zero_wei()).cast(WEI_TYPE).alias("total_eth_sent"),
    )


def daily_received(transactions: DataFrame) -> DataFrame:
    agg = (
        transactions.where(F.col("to_address").isNotNull())
        .groupBy(F.col("to_address").alias("address"), _day("tx_timestamp").alias("activity_date"))
        .agg(F.count(F.lit(1)).alias("transactions_received"), F.sum("value").alias("total_eth_received"))
    )
    return agg.select(
        "address", "activity_date", "transactions_received",
        F.coalesce("total_eth_received", zero_wei()).cast(WEI_TYPE).alias("total_eth_received"),
    )


def daily_contract_calls(transactions: DataFrame, dim_addresses: DataFrame) -> DataFrame:
    days = transactions.select(F.col("from_address").alias("address"), _day("tx_timestamp").alias("activity_date"), "to_address")
    return _contract_calls_by(days, dim_addresses, ["address", "activity_date"])


def daily_counterparties(transactions: DataFrame) -> DataFrame:
    return transactions.groupBy(
        F.col("from_address").alias("address"), _day("tx_timestamp").alias("activity_date")
    ).agg(F.count_distinct("to_address").alias("unique_interactions"))


def address_lifetime(transactions: DataFrame) -> DataFrame:
    """First and last activity of every address in either role, over all history.

    Each side is reduced per address before the union, so the aggregate is
    two algebraic passes and never expands the transaction rows.
    """
    sent = transactions.groupBy(F.col("from_address").alias("address")).agg(
        F.min("tx_timestamp").alias("lo"), F.max("tx_timestamp").alias("hi")
    )
    received = (
        transactions.where(F.col("to_address").isNotNull())
        .groupBy(F.col("to_address").alias("address"))
        .agg(F.min("tx_timestamp").alias("lo"), F.max("tx_timestamp").alias("hi"))
    )
    return (
        sent.unionByName(received)
        .where(F.col("address").isNotNull())
        .groupBy("address")
        .agg(F.min("lo").alias("first_activity"), F.max("hi").alias("last_activity"))
    )


def _sender_day(transactions: DataFrame, contracts: DataFrame) -> DataFrame:
    """daily_sent, daily_contract_calls and daily_counterparties fused into one aggregate.

    The contract flag is attached per (sender, day, recipient) after a first partial
    aggregate, so the hot router is joined once per sender-day, not once per call.
    """
    fee = F.col("gas_used").cast(WEI_TYPE) * F.col("gas_price").cast(WEI_TYPE)
    per_pair = transactions.groupBy(
        F.col("from_address").alias("address"), _day("tx_timestamp").alias("activity_date"), "to_address"
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(fee).alias("fees"),
        F.sum("value").alias("wei"),
    )
    known = contracts.select(F.col("address").alias("to_address"), F.lit(True).alias("is_contract"))
    flagged = salted_join(per_pair, known, "to_address", "address", "left")
    return flagged.groupBy("address", "activity_date").agg(
        F.sum("n").alias("transactions_sent"),
        F.coalesce(F.sum("fees"), zero_wei()).cast(WEI_TYPE).alias("total_gas_spent"),
        F.coalesce(F.sum("wei"), zero_wei()).cast(WEI_TYPE).alias("total_eth_sent"),
        F.coalesce(F.sum(F.when(F.col("is_contract"), F.col("n"))), F.lit(0)).alias("contract_calls"),
        F.count("to_address").alias("unique_interactions"),
    )


def address_activity(transactions: DataFrame, dim_addresses: DataFrame) -> DataFrame:
    sent = _sender_day(transactions, contract_addresses(dim_addresses))
    received = daily_received(transactions)
    both = sent.join(received, ["address", "activity_date"], "full")
    life = address_lifetime(transactions)
    types = dim_addresses.select("address", "address_type")
    j = both.join(life, "address", "left").join(types, "address", "left")
    z, w = _count_or_zero, _wei_or_zero
    return j.select(
        "address",
        "activity_date",
        "address_type",
        z("transactions_sent"),
        z("transactions_received"),
        z("contract_calls"),
        w("total_gas_spent"),
        w("total_eth_sent"),
        w("total_eth_received"),
        z("unique_interactions"),
        "first_activity",
        "last_activity",
    )


# ---------------------------------------------------------------- per contract and day


def contract_transactions(transactions: DataFrame, dim_addresses: DataFrame) -> DataFrame:
    contracts = contract_addresses(dim_addresses).withColumnRenamed("address", "to_address")
    called = transactions.where(F.col("to_address").isNotNull())
    return salted_join(called, contracts, "to_address", "tx_hash", "left_semi").select(
        "tx_hash", "from_address", "to_address", "value", "tx_timestamp"
    )


def flag_contract_calls(transactions: DataFrame, dim_addresses: DataFrame) -> DataFrame:
    contracts = contract_addresses(dim_addresses).select(
        F.col("address").alias("to_address"), F.lit(True).alias("hit")
    )
    return salted_join(transactions.select("tx_hash", "to_address"), contracts, "to_address", "tx_hash", "left").select(
        "tx_hash", "to_address", F.coalesce("hit", F.lit(False)).alias("is_contract_call")
    )


def contract_interactions(transactions: DataFrame, receipts: DataFrame, dim_addresses: DataFrame) -> DataFrame:
    """Calls, callers, outcomes, value and gas per contract and day.

    Every recipient-day is aggregated first and the contract filter applied to the
    aggregate, so the hot router never meets the join row by row.
    """
    status = receipts.select("tx_hash", "status")
    tx = transactions.where(F.col("to_address").isNotNull()).join(status, "tx_hash", "left")
    agg = tx.groupBy(
        F.col("to_address").alias("contract_address"), _day("tx_timestamp").alias("usage_date")
    ).agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.count_distinct("from_address").alias("unique_callers"),
        F.count_if(F.col("status") == "0").alias("failed_transactions"),
        F.count_if(F.col("status") == "1").alias("successful_transactions"),
        F.coalesce(F.sum("value"), zero_wei()).cast(WEI_TYPE).alias("total_eth_received"),
        F.sum("gas_used").cast("bigint").alias("total_gas_used"),
    )
    contracts = contract_addresses(dim_addresses).withColumnRenamed("address", "contract_address")
    return agg.join(contracts, "contract_address", "left_semi")


def signature_counts(transactions: DataFrame, logs: DataFrame) -> DataFrame:
    tx = transactions.select("tx_hash", "to_address", "tx_timestamp")
    lg = logs.select("tx_hash", F.substring("event_signature", 1, 10).alias("function_sig"))
    return (
        tx.join(lg, "tx_hash")
        .groupBy(
            _day("tx_timestamp").alias("usage_date"),
            F.col("to_address").alias("contract_address"),
            "function_sig",
        )
        .agg(F.count(F.lit(1)).alias("call_count"))
    )


def most_called_function(sig_counts: DataFrame) -> DataFrame:
    w = Window.partitionBy("usage_date", "contract_address").orderBy(
        F.col("call_count").desc(), F.col("function_sig").asc_nulls_last()
    )
    top = (
        sig_counts.where(F.col("contract_address").isNotNull())
        .withColumn("__rank", F.row_number().over(w))
        .where("__rank = 1")
    )
    return top.select(
        "usage_date", "contract_address", F.col("function_sig").alias("most_called_function"), "call_count"
    )


def contract_usage(interactions: DataFrame, top_function: DataFrame) -> DataFrame:
    top = top_function.select("contract_address", "usage_date", "most_called_function")
    j = interactions.join(top, ["contract_address", "usage_date"], "left")
    return j.select(
        "contract_address",
        "usage_date",
        "total_calls",
        "unique_callers",
        "failed_transactions",
        "successful_transactions",
        "total_eth_received",
        "total_gas_used",
        "most_called_function",
        F.col("unique_callers").alias("daily_active_users"),
    )


def mart_reconciliation(blocks_m: DataFrame, daily_m: DataFrame, address_m: DataFrame) -> DataFrame:
    by_block = blocks_m.groupBy(_day("block_timestamp").alias("metric_date")).agg(
        F.sum("transaction_count").alias("tx_by_block"), F.sum("total_eth_transferred").alias("wei_by_block")
    )
    by_address = address_m.groupBy(F.col("activity_date").alias("metric_date")).agg(
        F.sum("transactions_sent").alias("tx_by_address"), F.sum("total_eth_sent").alias("wei_by_address")
    )
    day = daily_m.select(
        "metric_date",
        F.col("total_transactions").alias("tx_by_day"),
        F.col("total_eth_volume").alias("wei_by_day"),
    )
    j = day.join(by_block, "metric_date", "left").join(by_address, "metric_date", "left")
    cnt, wei = _count_or_zero, _wei_or_zero
    out = j.select(
        "metric_date", cnt("tx_by_block"), cnt("tx_by_day"), cnt("tx_by_address"),
        wei("wei_by_block"), wei("wei_by_day"), wei("wei_by_address"),
    )
    agrees = (
        (F.col("tx_by_block") == F.col("tx_by_day"))
        & (F.col("tx_by_day") == F.col("tx_by_address"))
        & (F.col("wei_by_block") == F.col("wei_by_day"))
        & (F.col("wei_by_day") == F.col("wei_by_address"))
    )
    return out.withColumn("agrees", agrees)


# ---------------------------------------------------------------- approximate variants


def approx_daily_active_addresses(transactions: DataFrame) -> DataFrame:
    from chainlake.operators.approx import approx_distinct

    agg = transactions.groupBy(_day("tx_timestamp").alias("metric_date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        approx_distinct("from_address").alias("approx_senders"),
        approx_distinct("to_address").alias("approx_receivers"),
    )
    return agg.withColumn("approx_active_addresses", F.col("approx_senders") + F.col("approx_receivers"))


def approx_contract_callers(contract_tx: DataFrame) -> DataFrame:
    from chainlake.operators.approx import approx_distinct

    return contract_tx.groupBy(
        F.col("to_address").alias("contract_address"), _day("tx_timestamp").alias("usage_date")
    ).agg(
        F.count(F.lit(1)).alias("total_calls"),
        approx_distinct("from_address").alias("approx_callers"),
    )


def sample_blocks(fct_blocks: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` lowest blocks: a top-k, planned as a per-partition top-k and one merge."""
    return (
        fct_blocks.select("block_number", "block_hash", "block_timestamp", "miner")
        .orderBy(F.col("block_number").asc(), F.col("block_hash").asc())
        .limit(n)
    )


def gas_price_percentiles(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per UTC day: how many transactions have an effective gas price, and its 10th, 50th and 90th percentile.

    The percentiles are prices of the day, off by at most a thousandth of the day's transactions.
    """
    prices = receipts.where(F.col("effective_gas_price").isNotNull()).select("tx_hash", "effective_gas_price")
    days = transactions.where(F.col("tx_timestamp").isNotNull()).select("tx_hash", _day("tx_timestamp").alias("metric_date"))
    cuts = F.percentile_approx("effective_gas_price", F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), 1000)
    grouped = days.join(prices, "tx_hash").groupBy("metric_date").agg(F.count(F.lit(1)).alias("priced_transactions"), cuts.alias("p"))
    return grouped.select("metric_date", "priced_transactions", *(F.col("p")[i].alias(f"gas_price_p{n}") for i, n in enumerate((10, 50, 90))))


def miner_revenue(fct_blocks: DataFrame, details: DataFrame, transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per miner and UTC day: blocks, fees paid in them, the part burnt as base fee and the part the miner keeps.

    Fees are summed per block before they meet the blocks.  A transaction without gas used or effective price
    adds nothing and is counted.
    """
    base = details.select("block_hash", F.coalesce("base_fee_per_gas", F.lit(0)).cast(WEI_TYPE).alias("base_fee"))
    priced = transactions.select("tx_hash", "block_hash", "gas_used").join(receipts.select("tx_hash", "effective_gas_price"), "tx_hash", "left")
    gas, price = F.col("gas_used").cast(WEI_TYPE), F.col("effective_gas_price").cast(WEI_TYPE)
    paid = F.when(gas.isNotNull() & price.isNotNull(), (gas * price).cast(WEI_TYPE))
    burnt = F.when(paid.isNotNull(), (gas * F.least(price, F.col("base_fee"))).cast(WEI_TYPE))
    per_block = priced.join(base, "block_hash").groupBy("block_hash").agg(
        F.sum(paid).alias("paid"), F.sum(burnt).alias("burnt"), F.count_if(paid.isNull()).alias("unpriced")
    )
    days = fct_blocks.join(per_block, "block_hash", "left").groupBy("miner", _day("block_timestamp").alias("revenue_date")).agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("paid").alias("fees_paid"), F.sum("burnt").alias("fees_burnt"), F.sum("unpriced").alias("unpriced_transactions")
    )
    out = days.select("miner", "revenue_date", "blocks", _wei_or_zero("fees_paid"), _wei_or_zero("fees_burnt"), _count_or_zero("unpriced_transactions"))
    return out.select(
        "miner", "revenue_date", "blocks", "fees_paid", "fees_burnt", (F.col("fees_paid") - F.col("fees_burnt")).cast(WEI_TYPE).alias("miner_tips"),
        "unpriced_transactions",
    )
