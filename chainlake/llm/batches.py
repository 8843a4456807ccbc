"""Helpers the text operators share: bounded Arrow slices, stored steps, checked broadcasts."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.tokens import encoder
from chainlake.session import job_dir, shared_dir

# Characters of text handled at once in a Python task: memory does not follow the batch size, and
# numpy's temporary arrays stay in the processor's cache.
SLICE_CHARS = 800_000
# Bytes of the record batches that Spark sends to Python tasks.  Both sides hold a batch several times over,
# and Spark's own bound of 64 MB lets a few long texts decide how much memory an executor needs.
BATCH_BYTES = 4 << 20
# What a join side may have at most to be sent to every executor.  The driver holds it several times over meanwhile.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 48 << 20


def _give_back_memory() -> None:
    """Return what is free to the system: a worker lives on after its task, and its memory would add up over stages."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU C library has it
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", chars: int = SLICE_CHARS, encodes: bool = False) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``chars`` bytes of text, one row at least.

    A worker keeps its token encoder from task to task while they encode; the first task of another kind lets it go.
    """
    if not encodes:
        encoder.cache_clear()
    _give_back_memory()
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        chunk = np.cumsum(sizes, dtype=np.int64) // chars
        cuts = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
    _give_back_memory()


@contextmanager
def _checked_broadcasts_only(spark: SparkSession) -> Iterator[None]:
    """Let Spark broadcast no join side by its own estimate: that is the size of compressed files, and repeated ids and hashes take a hundred times that in memory."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, -1)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder and read it back, which cuts its lineage."""
    path = job_dir(df.sparkSession, name)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    with _checked_broadcasts_only(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """A reliable checkpoint in the shared folder, for small tables of iterative steps."""
    shared_dir(df.sparkSession)
    with _checked_broadcasts_only(df.sparkSession):
        return df.checkpoint()


def is_small(df: DataFrame, size: int = BROADCAST_BYTES) -> bool:
    """Whether a stored table has few rows and few bytes: rows with lists may be long.

    The length as JSON stands for a row's size in memory, which is near it for numbers and lists of them.
    """
    if df.count() > BROADCAST_ROWS:
        return False
    return (df.agg(F.sum(F.length(F.to_json(F.struct("*"))))).first()[0] or 0) <= size


def checked_broadcast(df: DataFrame, size: int = BROADCAST_BYTES) -> DataFrame:
    """Mark a stored table for broadcast if it is small; a larger one is joined by a shuffle."""
    return F.broadcast(df) if is_small(df, size) else df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(modulus: int, remainder: int, column: str = "doc_id"):
    """Whether a row belongs to the held-out fold: the CRC-32 of its id as text, modulo ``modulus``."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % modulus == remainder, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, allowed, rows: int) -> DataFrame:
    """At most ``rows`` labelled texts (text, label), chosen by a hash of the id over all labelled rows."""
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & allowed)
        .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")


def hashed_sample(docs: DataFrame, rows: int) -> DataFrame:
    """The documents of about ``rows`` ids, chosen by hash; only ids are sorted, not texts."""
    chosen = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(chosen), "doc_id", "left_semi")
