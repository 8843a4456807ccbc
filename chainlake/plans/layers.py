"""Layer runs: write bronze and silver as tables, publish gold as views, run the checks.

A run builds the tables of the landing zone's present state and publishes them in the
catalog in place of earlier ones; a rerun on the same landings finds them built.  Gold
marts are session views over the silver tables, computed when read.  Every returned
frame reads what was written, so counts describe the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.operators.ordered import DEFAULT_WIDTH
from chainlake.plans import block_tables, quality, raw, silver
from chainlake.plans.lakehouse import Lakehouse, row_counts
from chainlake.plans.warehouse import BRONZE, GOLD, SILVER, Warehouse
from chainlake.session import shared_dir
from chainlake.sources.landing import LandingZone

LAYERS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}
BLOCK_TABLES = ("normalized_blocks", "block_roots", "block_consensus", "block_metadata", "block_running_totals")


def snapshot_raw_tables(zone: LandingZone, lake: Lakehouse) -> DataFrame:
    """Create raw_blocks, raw_receipts and raw_codes once; later runs leave them as they are."""
    sources = {
        "raw_blocks": lambda: raw.read_raw_blocks(zone),
        "raw_receipts": lambda: raw.read_raw_receipts(zone),
        "raw_codes": lambda: raw.read_raw_address_codes(zone),
    }
    return row_counts({name: lake.keep("raw", name, build) for name, build in sources.items()})


def quarantine(wh: Warehouse) -> DataFrame:
    """Write the documents that cannot become rows, with reason and raw body, to their table."""
    wh.tables.keep("bronze", "quarantine", lambda: raw.quarantine_candidates(wh.zone))
    return wh.tables.publish("bronze", "quarantine")


def publish_layer(wh: Warehouse, layer: str) -> dict[str, DataFrame]:
    """Build a layer and those below it, and publish its models; returns them by name."""
    return {name: wh.publish(layer, name) for name in LAYERS[layer]}


def build_bronze(zone: LandingZone, lake: Lakehouse) -> DataFrame:
    wh = Warehouse(zone, lake=lake)
    return row_counts(publish_layer(wh, "bronze") | {"quarantine": quarantine(wh)})


def build_silver(zone: LandingZone, lake: Lakehouse) -> DataFrame:
    """Write bronze and then the six silver tables from everything landed so far."""
    return row_counts(publish_layer(Warehouse(zone, lake=lake), "silver"))


def build_gold(zone: LandingZone, lake: Lakehouse, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Rebuild the layers below and publish the marts over them."""
    return row_counts(publish_layer(Warehouse(zone, width, lake), "gold"))


def full_refresh(zone: LandingZone, lake: Lakehouse, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Bronze, silver, gold, then every declared check, in dependency order."""
    wh = Warehouse(zone, width, lake)
    quarantine(wh)
    models = {(layer, name): df for layer in LAYERS for name, df in publish_layer(wh, layer).items()}
    report = wh.tables.write(quality.quality_report(wh.models(), width), "quality", "quality_report")
    failures = report.groupBy(F.col("model")).agg(F.sum("failures").alias("failed_checks"))
    layer_of = F.create_map(*(F.lit(x) for layer, name in models for x in (name, layer)))
    counts = row_counts({name: df for (_, name), df in models.items()}, "model")
    summary = counts.join(failures, "model", "left").select(
        layer_of[F.col("model")].alias("layer"), "model", "row_count", F.coalesce("failed_checks", F.lit(0)).cast("bigint").alias("failed_checks")
    )
    # Stored, as counting a mart computes it.
    return wh.tables.write(summary, "quality", "refresh_summary")


def materialize_layer(zone: LandingZone, lake: Lakehouse, layer: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Rebuild one layer whole in its own schema: bronze and silver tables, gold views."""
    if layer not in LAYERS:
        raise ValueError(f"unknown layer {layer!r}; expected bronze, silver or gold")
    counts = row_counts(publish_layer(Warehouse(zone, width, lake), layer), "model")
    kind = "view" if layer == "gold" else "table"
    return counts.select(F.lit(layer).alias("schema_name"), "model", F.lit(kind).alias("object_kind"), "row_count")


def append_blocks_by_day(normalized: DataFrame, lake: Lakehouse, table: str = "blocks_by_day") -> DataFrame:
    """Append blocks whose hash is not in the target, partitioned by UTC block date.

    The target's hashes are read once per run and anti-joined, so appending the
    same input again adds nothing.  Input hashes are de-duplicated first.
    """
    incoming = normalized.dropDuplicates(["hash"]).withColumn("block_date", F.to_date("timestamp"))
    if lake.exists("silver", table):
        present = lake.spark.read.schema(incoming.schema).parquet(lake.path("silver", table)).select("hash")
        incoming = incoming.join(present, "hash", "left_anti")
    incoming.write.mode("append").partitionBy("block_date").parquet(lake.path("silver", table))
    # With the known schema, as an empty table has no file to take one from.
    stored = lake.spark.read.schema(incoming.schema).parquet(lake.path("silver", table))
    return stored.groupBy("block_date").agg(F.count(F.lit(1)).alias("block_count"))


def write_block_tables(zone: LandingZone, lake: Lakehouse, width: int = DEFAULT_WIDTH) -> DataFrame:
    """The five typed block tables from one read of the raw blocks, appended if present.

    The parsed current blocks are checkpointed to the shared folder once, so the five
    projections read that one copy rather than the raw documents five times.
    """
    shared_dir(lake.spark)
    blocks = raw.full_blocks(zone).select("doc").checkpoint(eager=True)
    tables = {
        "normalized_blocks": silver.normalized_blocks(blocks),
        "block_roots": block_tables.block_roots(blocks),
        "block_consensus": block_tables.block_consensus(blocks),
        "block_metadata": block_tables.block_metadata(blocks),
        "block_running_totals": block_tables.block_running_totals(blocks, width),
    }
    for name, df in tables.items():
        df.write.mode("append").parquet(lake.path("silver", name))
    return row_counts({n: tables[n] for n in BLOCK_TABLES})
