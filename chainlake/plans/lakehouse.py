"""Tables of one warehouse folder, and their names in the session's catalog.

A table is a Parquet folder ``<folder>/<schema>/<table>``.  Layers are stored for a state of the
landing zone: new landings get a folder of their own, so a frame opened before a rebuild
still reads the table that it was opened on.  The catalog names ``silver.fct_blocks``
and so on always lead to the last table published.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.session import path_exists
from chainlake.sources.landing import LandingZone

# Hashes and addresses as hex text shrink to half their size with it, and hardly at all with Spark's default.
CODEC = "zstd"


class Lakehouse:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def of(self, zone: LandingZone) -> "Lakehouse":
        """The tables built from the documents that ``zone`` holds now."""
        return Lakehouse(self.spark, f"{self.folder}/layers/{zone.state}")

    def path(self, schema: str, table: str) -> str:
        return f"{self.folder}/{schema}/{table}"

    def exists(self, schema: str, table: str) -> bool:
        """Whether the table was written to its end."""
        return path_exists(self.spark, f"{self.path(schema, table)}/_SUCCESS")

    def write(self, df: DataFrame, schema: str, table: str) -> DataFrame:
        df.write.mode("overwrite").option("compression", CODEC).parquet(self.path(schema, table))
        return self.read(schema, table)

    def read(self, schema: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(schema, table))

    def keep(self, schema: str, table: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table, built first if it is not there in full."""
        return self.read(schema, table) if self.exists(schema, table) else self.write(build(), schema, table)

    def publish(self, schema: str, table: str) -> DataFrame:
        """Let the catalog name ``schema.table`` lead to this table, and read it by that name."""
        name = f"{schema}.{table}"
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION '{self.folder}/{schema}'")
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")  # the files stay
        self.spark.catalog.createTable(name, path=self.path(schema, table), source="parquet")
        return self.spark.table(name)


def row_counts(frames: dict[str, DataFrame], column: str = "table_name") -> DataFrame:
    """One row per frame: its name and ``row_count``."""
    counts: Iterable[DataFrame] = (
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias(column), "row_count") for name, df in frames.items()
    )
    return reduce(DataFrame.unionByName, counts)
