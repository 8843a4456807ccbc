"""Accounts over time: their ledger, who comes back, and where their first money came from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.functions.quantities import WEI_TYPE
from chainlake.operators.skew import hot_key_join
from chainlake.session import shared_dir

# The order in which an account's transactions took effect; nulls come first.
CHAIN_ORDER = ("tx_timestamp", "transaction_index", "tx_hash")


def _wei(c: Column) -> Column:
    return F.coalesce(c.cast(WEI_TYPE), F.lit(0)).cast(WEI_TYPE)


def account_ledger(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per transaction and distinct address on it: value in and out, fee, and the balance after it.

    Value moves only in successful transactions, fees are always paid.  A hot address would put all of its
    rows into one ordered window, so balances are summed within each hour and then carried from hour to hour.
    """
    tx = transactions.join(receipts.select("tx_hash", "status"), "tx_hash", "left")
    moved = _wei(F.when(F.col("status") == "1", F.col("value")))
    fee = _wei(F.col("gas_used").cast(WEI_TYPE) * F.col("gas_price").cast(WEI_TYPE))
    nothing = F.lit(0).cast(WEI_TYPE)
    sender, receiver = F.col("from_address"), F.col("to_address")
    side = lambda address, value_in, value_out, paid: F.struct(
        address.alias("address"), value_in.alias("value_in"), value_out.alias("value_out"), paid.alias("fee")
    )
    to_itself = F.coalesce(sender == receiver, F.lit(False))
    sides = F.when(to_itself, F.array(side(sender, moved, moved, fee))).otherwise(
        F.array(side(sender, nothing, moved, fee), side(receiver, moved, nothing, nothing))
    )
    hour = F.coalesce(F.floor(F.unix_seconds("tx_timestamp") / 3600), F.lit(-(1 << 40))).cast("bigint")
    entries = tx.select(*CHAIN_ORDER, hour.alias("hour"), F.inline(sides)).where("address is not null")
    change = F.col("value_in") - F.col("value_out") - F.col("fee")
    within = Window.partitionBy("address", "hour").orderBy(*CHAIN_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = entries.groupBy("address", "hour").agg(F.sum(change).alias("change"))
    # One row per address and hour, however many transactions fall into it.
    before = Window.partitionBy("address").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("address", "hour", _wei(F.sum("change").over(before)).alias("carried"))
    return entries.withColumn("balance", F.sum(change).over(within)).join(carried, ["address", "hour"]).select(
        "address", "tx_hash", "tx_timestamp", "value_in", "value_out", "fee", (F.col("balance") + F.col("carried")).cast(WEI_TYPE).alias("balance_after")
    )


def address_retention(transactions: DataFrame) -> DataFrame:
    """Of the addresses that first sent on a day, how many send again on each later day, up to the last active one."""
    active = transactions.select(F.col("from_address").alias("address"), F.to_date("tx_timestamp").alias("day")).where(
        "address is not null and day is not null"
    ).distinct()
    since_first = active.withColumn("cohort_date", F.min("day").over(Window.partitionBy("address")))
    counts = since_first.groupBy("cohort_date", F.date_diff("day", "cohort_date").alias("days_since")).agg(F.count(F.lit(1)).alias("n"))
    cohorts = counts.groupBy("cohort_date").agg(
        F.map_from_entries(F.collect_list(F.struct("days_since", "n"))).alias("active"), F.max(F.date_add("cohort_date", F.col("days_since"))).alias("last_day")
    )
    # The window without a key holds one row per calendar day.
    span = F.date_diff(F.max("last_day").over(Window.partitionBy(F.lit(0))), F.col("cohort_date"))
    grid = cohorts.withColumn("span", span).select("cohort_date", "active", F.explode(F.sequence(F.lit(0), "span")).alias("days_since"))
    size = F.element_at("active", F.lit(0))
    found = F.coalesce(F.element_at("active", F.col("days_since")), F.lit(0))
    return grid.select(
        "cohort_date", "days_since", size.alias("cohort_size"), found.cast("bigint").alias("active_addresses"), (found / size).cast("double").alias("retention")
    )


def funding_origins(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Each funded address with its first funding and the address at the start of the trail of first fundings.

    A trail goes back only to earlier fundings, so the links form trees.  Links are doubled in each pass,
    which reaches the origin of a trail of n fundings after log2(n) passes; only addresses that funded
    others take part in them.
    """
    spark = transactions.sparkSession
    shared_dir(spark)
    paid = receipts.where("status = '1'").select("tx_hash")
    place = F.struct(*CHAIN_ORDER)
    first = (
        transactions.where("value > 0 and from_address <> to_address").join(paid, "tx_hash", "left_semi")
        .groupBy(F.col("to_address").alias("address"))
        .agg(F.min_by(F.struct(F.col("from_address").alias("funder"), F.col("tx_timestamp").alias("funded_at"), F.col("value").alias("amount")), place).alias("f"), F.min(place).alias("place"))
        .select("address", "f.*", "place").checkpoint()
    )
    funders = first.select(F.col("funder").alias("address")).distinct()
    earlier = first.join(funders, "address", "left_semi").select(F.col("address").alias("funder"), F.col("place").alias("funder_place"))
    goes_on = F.coalesce(F.col("funder_place") < F.col("place"), F.lit(False))
    linked = hot_key_join(first, earlier, "funder", "address", "left").select("address", "funder", "funded_at", "amount", goes_on.alias("goes_on")).checkpoint()

    # origin: the address reached so far; open: it has an earlier first funding, so the trail goes on from it.
    trails = linked.join(funders, "address", "left_semi").select("address", F.col("funder").alias("origin"), F.lit(1).cast("bigint").alias("hops"), F.col("goes_on").alias("open")).checkpoint()
    while not trails.where("open").isEmpty():
        trails = _extend(trails, trails).checkpoint()
    ends = _extend(linked.select("address", F.col("funder").alias("origin"), F.lit(1).cast("bigint").alias("hops"), F.col("goes_on").alias("open")), trails)
    return linked.join(ends, "address").select("address", "funder", "funded_at", "amount", "origin", "hops")


def _extend(trails: DataFrame, known: DataFrame) -> DataFrame:
    """Continue every open trail with the known trail of the address that it has reached."""
    onward = known.select(F.col("address").alias("origin"), F.col("origin").alias("next"), F.col("hops").alias("more"), F.col("open").alias("still_open"))
    longer = hot_key_join(trails.where("open"), onward, "origin", "address", "inner")
    return trails.where("not open").unionByName(
        longer.select("address", F.col("next").alias("origin"), (F.col("hops") + F.col("more")).alias("hops"), F.col("still_open").alias("open"))
    )
