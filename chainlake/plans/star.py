"""Star schema over silver: a transaction fact and block and account dimensions.

The keys are the natural values (hashes and addresses).  ``current_balance`` is the
net flow over the loaded range (successful value in, less successful value out,
less all fees paid); it can be negative and is not the on-chain balance, which none
of the fetched RPC methods returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.functions.quantities import WEI_TYPE

def zero_wei() -> F.Column:
    return F.lit(0).cast(WEI_TYPE)


def transaction_fact(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    status = receipts.select("tx_hash", "status")
    j = transactions.join(status, "tx_hash", "left")
    return j.select(
        F.col("tx_hash").alias("transaction_hash_key"),
        F.col("block_hash").alias("block_key"),
        F.col("from_address").alias("from_account_key"),
        F.col("to_address").alias("to_account_key"),
        F.col("value").alias("transaction_value"),
        "gas_used",
        "gas_price",
        F.when(F.col("status") == "1", F.lit(1)).when(F.col("status") == "0", F.lit(0)).cast("int").alias("transaction_status"),
    )


def block_dim(fct_blocks: DataFrame, details: DataFrame) -> DataFrame:
    j = fct_blocks.join(details.select("block_hash", "gas_limit"), "block_hash", "left")
    return j.select(
        F.col("block_hash").alias("block_key"),
        F.col("parent_hash").alias("parent_block_hash"),
        "block_number",
        F.unix_seconds("block_timestamp").alias("block_timestamp"),
        F.col("miner").alias("miner_account_key"),
        F.col("gas_limit").alias("block_gas_limit"),
    )


def net_flows(transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    """Signed wei per address: successful value in and out, and every fee paid.

    Each transaction contributes at most three signed rows, which are reduced per
    address with a map-side partial sum, so hot addresses never gather in one task.
    """
    ok = F.col("status") == "1"
    fee = F.col("gas_used").cast(WEI_TYPE) * F.col("gas_price").cast(WEI_TYPE)
    tx = transactions.join(receipts.select("tx_hash", "status"), "tx_hash", "left")
    flows = F.array(
        F.struct(F.col("to_address").alias("address"), F.when(ok, F.col("value")).alias("wei")),
        F.struct(F.col("from_address").alias("address"), F.when(ok, -F.col("value")).alias("wei")),
        F.struct(F.col("from_address").alias("address"), (-fee).alias("wei")),
    )
    signed = tx.select(F.inline(flows)).where(F.col("address").isNotNull())
    return signed.groupBy("address").agg(F.coalesce(F.sum("wei"), zero_wei()).cast(WEI_TYPE).alias("current_balance"))


def account_dim(dim_addresses: DataFrame, fct_blocks: DataFrame, transactions: DataFrame, receipts: DataFrame) -> DataFrame:
    miners = fct_blocks.where(F.col("miner").isNotNull()).groupBy(F.col("miner").alias("address")).agg(
        F.min("block_timestamp").alias("m_first"), F.max("block_timestamp").alias("m_last")
    )
    known = dim_addresses.select("address", "address_type", "first_seen", "last_seen", "total_transactions")
    accounts = known.join(miners, "address", "full")
    j = accounts.join(net_flows(transactions, receipts), "address", "left")
    in_dim = F.col("address_type").isNotNull()
    return j.select(
        F.col("address").alias("account_key"),
        F.col("address").alias("account_address"),
        F.coalesce(F.col("address_type") == "contract", F.lit(False)).alias("is_contract_flag"),
        F.unix_seconds(F.when(in_dim, F.col("first_seen")).otherwise(F.col("m_first"))).alias("first_seen_timestamp"),
        F.unix_seconds(F.when(in_dim, F.col("last_seen")).otherwise(F.col("m_last"))).alias("last_seen_timestamp"),
        F.coalesce("current_balance", zero_wei()).cast(WEI_TYPE).alias("current_balance"),
        F.coalesce("total_transactions", F.lit(0)).cast("bigint").alias("transaction_count"),
    )


# Foreign keys of the star: child table, its column, parent table, its key.
STAR_KEYS = (
    ("transaction_fact", "block_key", "block_dim", "block_key"),
    ("transaction_fact", "from_account_key", "account_dim", "account_key"),
    ("transaction_fact", "to_account_key", "account_dim", "account_key"),
    ("block_dim", "miner_account_key", "account_dim", "account_key"),
)


def star_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Whether each foreign key of the star resolves: rows of both tables, null keys and keys without a parent."""
    rows = {name: df.agg(F.count(F.lit(1)).alias("n")) for name, df in tables.items()}
    out = None
    for child, column, parent, key in STAR_KEYS:
        # Counted per key first: a hot account is one row of the join.
        keys = tables[child].groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        known = tables[parent].select(F.col(key).alias("k"), F.lit(True).alias("known"))
        total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
        found = keys.join(known, "k", "left").agg(
            total(F.lit(True)).alias("child_rows"),
            total(F.col("k").isNull()).alias("null_keys"),
            total(F.col("k").isNotNull() & F.col("known").isNull()).alias("unresolved_keys"),
        )
        line = found.select(
            F.lit(child).alias("child_table"), F.lit(column).alias("key_column"), F.lit(parent).alias("parent_table"), "child_rows",
            rows[parent].scalar().alias("parent_rows"), "null_keys", "unresolved_keys",
        )
        out = line if out is None else out.unionByName(line)
    return out
