"""Entry points: one function per job, each taking a session and a landing-zone folder.

A landing-zone folder holds the Parquet tables ``block_docs``, ``receipt_docs``,
``code_docs``, ``rpc_replies`` and ``backfill_requests``.  Every function returns a
DataFrame; nothing is collected to the driver.  Bronze and silver models are written as
tables the first time that a job needs them, and every job above reads those.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.keys import block_key
from chainlake.plans import accounts, block_tables, events, forks, gold, ingest, layers, load, quality, raw, revisions, silver, star, tokens
from chainlake.plans.lakehouse import Lakehouse
from chainlake.plans.warehouse import STAR, Warehouse
from chainlake.session import job_dir, prepare, shared_dir
from chainlake.sources import rpc
from chainlake.sources.landing import LandingZone
from chainlake.streaming.incremental import merge_landings


def open_lake(spark: SparkSession, root: str) -> Lakehouse:
    """The warehouse folder for one landing zone, under the cluster's shared folder.

    The folder is named after the landing zone, so any later session on the same zone
    finds the tables of this one.
    """
    digest = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return Lakehouse(spark, f"{shared_dir(spark)}/chainlake/warehouse/{digest}")


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    prepare(spark)
    return Warehouse(LandingZone.open(spark, root), lake=open_lake(spark, root))


# ---------------------------------------------------------------- silver


def fct_blocks(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("silver", "fct_blocks")


def fct_transactions(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("silver", "fct_transactions")


def dim_transaction_receipts(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("silver", "dim_transaction_receipts")


def fct_log_events(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("silver", "fct_log_events")


def dim_addresses(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("silver", "dim_addresses")


def dim_block_details(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("silver", "dim_block_details")


def normalized_blocks(spark: SparkSession, root: str) -> DataFrame:
    return silver.normalized_blocks(open_warehouse(spark, root).blocks)


def decode_quantities(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    from chainlake.functions import schemas as S

    blocks = silver.current_blocks(wh.zone.block_docs, fields=("hash", "number", "timestamp"), tx_fields=S.TX_FIELDS)
    return silver.decode_quantities(blocks)


# ---------------------------------------------------------------- gold


def block_times(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).block_times


def daily_blocks(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).daily_blocks


def daily_transactions(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).daily_transactions


def daily_new_contracts(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).daily_new_contracts


def daily_metrics(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("gold", "daily_metrics")


def block_transactions(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).block_transactions.drop("block_hash")


def blocks_metrics(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("gold", "blocks_metrics")


def daily_sent(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_sent(open_warehouse(spark, root).fct_transactions)


def daily_received(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_received(open_warehouse(spark, root).tx_facts)


def daily_contract_calls(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return gold.daily_contract_calls(wh.tx_facts, wh.dim_addresses)


def daily_counterparties(spark: SparkSession, root: str) -> DataFrame:
    return gold.daily_counterparties(open_warehouse(spark, root).tx_facts)


def address_lifetime(spark: SparkSession, root: str) -> DataFrame:
    return gold.address_lifetime(open_warehouse(spark, root).tx_facts)


def address_activity(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("gold", "address_activity")


def flag_contract_calls(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return gold.flag_contract_calls(wh.tx_facts, wh.dim_addresses)


def contract_transactions(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).contract_transactions


def contract_interactions(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).contract_interactions


def signature_counts(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).signature_counts


def most_called_function(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).most_called_function


def contract_usage(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("gold", "contract_usage")


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return gold.mart_reconciliation(wh.blocks_metrics, wh.daily_metrics, wh.address_activity)


# ---------------------------------------------------------------- raw zone and bronze


def current_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    return raw.current_raw_documents(open_warehouse(spark, root).zone)


def read_raw_blocks(spark: SparkSession, root: str) -> DataFrame:
    return raw.read_raw_blocks(open_warehouse(spark, root).zone)


def read_raw_receipts(spark: SparkSession, root: str) -> DataFrame:
    return raw.read_raw_receipts(open_warehouse(spark, root).zone)


def read_raw_address_codes(spark: SparkSession, root: str) -> DataFrame:
    return raw.read_raw_address_codes(open_warehouse(spark, root).zone)


def raw_inventory(spark: SparkSession, root: str) -> DataFrame:
    return raw.raw_inventory(open_warehouse(spark, root).zone)


def lookup_raw(spark: SparkSession, root: str) -> DataFrame:
    return raw.lookup_raw(open_warehouse(spark, root).zone)


def stg_blocks(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("bronze", "stg_blocks")


def stg_transactions(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("bronze", "stg_transactions")


def stg_transaction_receipts(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("bronze", "stg_transaction_receipts")


# ---------------------------------------------------------------- block tables and star schema


def block_roots(spark: SparkSession, root: str) -> DataFrame:
    return block_tables.block_roots(raw.full_blocks(open_warehouse(spark, root).zone))


def block_consensus(spark: SparkSession, root: str) -> DataFrame:
    return block_tables.block_consensus(raw.full_blocks(open_warehouse(spark, root).zone))


def block_metadata(spark: SparkSession, root: str) -> DataFrame:
    return block_tables.block_metadata(raw.full_blocks(open_warehouse(spark, root).zone))


def block_running_totals(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    blocks = silver.current_blocks(
        wh.zone.block_docs, fields=("hash", "number", "gasUsed", "totalDifficulty"), tx_fields=None
    )
    return block_tables.block_running_totals(blocks, wh.width)


def transaction_fact(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("star", "transaction_fact")


def block_dim(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("star", "block_dim")


def account_dim(spark: SparkSession, root: str) -> DataFrame:
    return open_warehouse(spark, root).publish("star", "account_dim")


def build_star(spark: SparkSession, root: str) -> DataFrame:
    """Write the star's three tables and report whether its keys resolve."""
    wh = open_warehouse(spark, root)
    return star.star_report({name: wh.publish("star", name) for name in STAR})


# ---------------------------------------------------------------- data quality


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(open_warehouse(spark, root).models())


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(open_warehouse(spark, root).models())


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_relationships(open_warehouse(spark, root).models())


def check_composite_keys(spark: SparkSession, root: str) -> DataFrame:
    """Repeats and nulls in the keys of several columns."""
    return quality.check_composite_keys(open_warehouse(spark, root).models())


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_accepted_values(open_warehouse(spark, root).models())


def check_sequential(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return quality.check_sequential(wh.fct_blocks, wh.width)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """All 76 checks over the stored models, written as a table."""
    wh = open_warehouse(spark, root)
    return wh.tables.write(quality.quality_report(wh.models(), wh.width), "quality", "quality_report")


# ---------------------------------------------------------------- loader


def open_load(spark: SparkSession, root: str, job: str, endpoint=None, landed: str | None = None) -> load.LoadRun:
    """A load run over the zone under ``root``.

    Without an ``endpoint`` the zone's reply log stands in for the node.  Runs that name the same
    folder ``landed`` go on from each other; by default each job has one of its own.
    """
    prepare(spark)
    zone = LandingZone.open(spark, root)
    folder = landed or f"{open_lake(spark, root).folder}/landed/{job}"
    return load.LoadRun(spark, zone, endpoint or rpc.ReplayEndpoint(zone.rpc_replies), folder)


def missing_blocks(spark: SparkSession, root: str) -> DataFrame:
    return ingest.missing_blocks(open_warehouse(spark, root).zone)


def transaction_hashes(spark: SparkSession, root: str) -> DataFrame:
    return ingest.transaction_hashes(open_warehouse(spark, root).zone)


def receipt_addresses(spark: SparkSession, root: str) -> DataFrame:
    return ingest.receipt_addresses(open_warehouse(spark, root).zone)


def split_rpc_responses(spark: SparkSession, root: str) -> DataFrame:
    """Classify every reply; the raw replies are kept and split into two tables."""
    zone = open_warehouse(spark, root).zone
    lake = open_lake(spark, root)
    kept = lake.write(zone.rpc_replies, "rpc", "replies")
    classified = rpc.classify(kept)
    lake.write(classified.where("ok").select("call_id", "method", "request_key", "result", "requested_at"), "rpc", "results")
    lake.write(classified.where("not ok").select("call_id", "method", "request_key", "error_kind", "error_code", "requested_at"), "rpc", "errors")
    return ingest.split_rpc_responses(kept)


def fetch_blocks(spark: SparkSession, root: str, endpoint=None, landed: str | None = None) -> DataFrame:
    """Fetch and land the requested blocks that are missing; failed heights stay for the next run."""
    out = open_load(spark, root, "fetch_blocks", endpoint, landed).fetch("blocks")
    return out.select("block_number", "outcome", "attempts", "block_hash")


def fetch_receipts(spark: SparkSession, root: str, endpoint=None, landed: str | None = None) -> DataFrame:
    """Fetch and land the receipts that known transactions lack; failed ones stay for the next run."""
    out = open_load(spark, root, "fetch_receipts", endpoint, landed).fetch("receipts")
    return out.select("tx_hash", "block_number", "outcome", "attempts", "status")


def fetch_address_codes(spark: SparkSession, root: str, endpoint=None, landed: str | None = None) -> DataFrame:
    """Fetch and land the code of every address that has none yet; failed ones stay for the next run."""
    out = open_load(spark, root, "fetch_address_codes", endpoint, landed).fetch("codes")
    return out.select("address", "outcome", "attempts", "code_length", "is_contract")


def write_raw(spark: SparkSession, root: str) -> DataFrame:
    zone = open_warehouse(spark, root).zone
    lake = open_lake(spark, root)
    docs = ingest.fetched_documents(zone.rpc_replies)
    lake.write(docs, "landing", "fetched_documents")
    return ingest.write_raw(zone)


def load_block_range(spark: SparkSession, root: str, endpoint=None, landed: str | None = None) -> DataFrame:
    """Land missing blocks, then receipts, then codes; report each height; errors as rows."""
    return load.load_block_range(open_load(spark, root, "load_block_range", endpoint, landed), open_lake(spark, root))


def load_and_refresh(spark: SparkSession, root: str, endpoint=None, landed: str | None = None) -> DataFrame:
    """Load what the requested ranges lack and bring silver and gold up to date with it."""
    return load.load_and_refresh(open_load(spark, root, "load_and_refresh", endpoint, landed), open_lake(spark, root))


def resume_backfill(spark: SparkSession, root: str, landed: str | None = None) -> DataFrame:
    """The work still pending for the zone, with what loads have landed in the folder ``landed``."""
    zone = open_warehouse(spark, root).zone
    return ingest.resume_backfill(zone.with_landed(spark, landed) if landed else zone)


def receipt_coverage(spark: SparkSession, root: str) -> DataFrame:
    return ingest.receipt_coverage(open_warehouse(spark, root).zone)


def elt_preview_run(spark: SparkSession, root: str, endpoint=None, landed: str | None = None) -> DataFrame:
    """Fetch ten heights, land them indented, snapshot the raw tables once and print the first five heights."""
    run, lake = open_load(spark, root, "elt_preview_run", endpoint, landed), open_lake(spark, root)
    out = lake.write(ingest.elt_preview_run(run.zone, run.endpoint), "runs", "elt_preview_run")
    fetched = out.where("source = 'fetched' and result is not null")
    indented = F.to_json(F.from_json("result", "map<string,variant>"), {"pretty": "true"})
    run.land(fetched.select(block_key(F.col("block_number")).alias("object_key"), indented.alias("body")), "block_docs")
    layers.snapshot_raw_tables(run.zone, lake)
    heights = out.select("block_number", "source", "block_hash")
    heights.orderBy("block_number").show(5, truncate=False)
    return heights


# ---------------------------------------------------------------- layer runs


def snapshot_raw_tables(spark: SparkSession, root: str) -> DataFrame:
    return layers.snapshot_raw_tables(open_warehouse(spark, root).zone, open_lake(spark, root))


def quarantine_raw_documents(spark: SparkSession, root: str) -> DataFrame:
    return layers.quarantine(open_warehouse(spark, root)).select("kind", "object_key", "reason", "landed_at")


def build_bronze(spark: SparkSession, root: str) -> DataFrame:
    return layers.build_bronze(open_warehouse(spark, root).zone, open_lake(spark, root))


def build_silver(spark: SparkSession, root: str) -> DataFrame:
    return layers.build_silver(open_warehouse(spark, root).zone, open_lake(spark, root))


def build_gold(spark: SparkSession, root: str) -> DataFrame:
    return layers.build_gold(open_warehouse(spark, root).zone, open_lake(spark, root))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    return layers.full_refresh(open_warehouse(spark, root).zone, open_lake(spark, root))


def materialize_layer(spark: SparkSession, root: str, layer: str = "gold") -> DataFrame:
    return layers.materialize_layer(open_warehouse(spark, root).zone, open_lake(spark, root), layer)


def append_blocks_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Append the typed blocks twice to a fresh target; the second run adds nothing."""
    wh = open_warehouse(spark, root)
    lake = Lakehouse(spark, job_dir(spark, "append_blocks_by_day"))
    normalized = silver.normalized_blocks(wh.blocks)
    layers.append_blocks_by_day(normalized, lake)
    return layers.append_blocks_by_day(normalized, lake)


def write_block_tables(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    lake = Lakehouse(spark, job_dir(spark, "write_block_tables"))
    return layers.write_block_tables(wh.zone, lake, wh.width)


# ---------------------------------------------------------------- forks and approximations


def canonical_chain(spark: SparkSession, root: str) -> DataFrame:
    """Every block version ever landed, marked canonical or not by parent links."""
    return forks.resolve(forks.version_landings(open_warehouse(spark, root).zone.block_docs).drop("doc"))


def reorg_report(spark: SparkSession, root: str) -> DataFrame:
    """Heights where several block versions landed, and the transactions that the stale ones lost."""
    zone = open_warehouse(spark, root).zone
    return forks.reorg_report(zone.block_docs, zone.table("head_block_docs"))


def settled_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transaction facts of the canonical chain only, written as a table."""
    wh = open_warehouse(spark, root)
    heads = wh.zone.table("head_block_docs")
    wh.tables.write(forks.settled_transactions(wh.zone.block_docs, heads, wh.stg_transaction_receipts), "silver", "settled_transactions")
    return wh.tables.publish("silver", "settled_transactions")


# ---------------------------------------------------------------- tokens


def _transfers(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return tokens.transfers(wh.stg_transaction_receipts, wh.fct_transactions, wh.zone.table("event_signatures"))


def token_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Per token contract and UTC day: transfers, parties and the amount moved."""
    return tokens.token_transfers(_transfers(spark, root))


def token_holders(spark: SparkSession, root: str) -> DataFrame:
    """Per token contract and address: transfers in and out and the net amount."""
    return tokens.token_holders(_transfers(spark, root))


def miner_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Per miner and UTC day: blocks and the fees paid, burnt and kept."""
    wh = open_warehouse(spark, root)
    return gold.miner_revenue(wh.fct_blocks, wh.dim_block_details, wh.fct_transactions, wh.dim_transaction_receipts)


def decoded_log_events(spark: SparkSession, root: str) -> DataFrame:
    """Every log with its event's name and decoded arguments, written as a table."""
    wh = open_warehouse(spark, root)
    decoded = events.decoded_log_events(wh.stg_transaction_receipts, wh.zone.table("event_signatures"))
    wh.tables.write(decoded, "silver", "decoded_log_events")
    return wh.tables.publish("silver", "decoded_log_events")


# ---------------------------------------------------------------- accounts and revisions


def account_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction of every address with the balance after it."""
    wh = open_warehouse(spark, root)
    return accounts.account_ledger(wh.fct_transactions, wh.dim_transaction_receipts)


def address_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per first day of sending: how many addresses send again on each later day."""
    return accounts.address_retention(open_warehouse(spark, root).tx_facts)


def funding_origins(spark: SparkSession, root: str) -> DataFrame:
    """Every funded address with its first funding and the origin of that money."""
    wh = open_warehouse(spark, root)
    return accounts.funding_origins(wh.tx_facts, wh.dim_transaction_receipts)


def metric_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The figures of each day as they were known whenever they changed."""
    zone = open_warehouse(spark, root).zone
    return revisions.metric_revisions(zone.block_docs, zone.receipt_docs)


def approx_daily_active_addresses(spark: SparkSession, root: str) -> DataFrame:
    return gold.approx_daily_active_addresses(open_warehouse(spark, root).tx_facts)


def approx_contract_callers(spark: SparkSession, root: str) -> DataFrame:
    return gold.approx_contract_callers(open_warehouse(spark, root).contract_transactions)


def incremental_silver_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landings that no earlier run has taken into the transaction facts, day by day."""
    zone = open_warehouse(spark, root).zone
    return merge_landings(spark, open_lake(spark, root).path("incremental", "documents"), zone.block_docs, zone.receipt_docs)


def gas_price_percentiles(spark: SparkSession, root: str) -> DataFrame:
    wh = open_warehouse(spark, root)
    return gold.gas_price_percentiles(wh.tx_facts, wh.dim_transaction_receipts)


def sample_blocks(spark: SparkSession, root: str) -> DataFrame:
    return gold.sample_blocks(open_warehouse(spark, root).fct_blocks)
