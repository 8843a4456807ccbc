"""A landing zone of JSON files, as a loader writes it to an object store.

The zone has one folder per entity (``blocks/``, ``transaction_receipts/``,
``address_codes/``).  A file holds either one document (compact or indented) or many
compact documents, one per line.  Both layouts are read with one text scan: each file
is read whole, then split into lines only when every non-blank line is a compact JSON
object.  A document's key is its file's path below the zone root; for line-delimited
files it is derived from the document, as the loader would have named it.  The file's
modification time is its ``landed_at``.  Broken files become rows like any other and
are set aside later by the models, so the scan never fails on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.functions.keys import block_key, code_key, receipt_key
from chainlake.functions.quantities import hex_to_long
from chainlake.sources.landing import LandingZone, text

FOLDERS = {"block": "blocks", "receipt": "transaction_receipts", "code": "address_codes"}


def _derived_key(kind: str, body: Column) -> Column:
    if kind == "block":
        return block_key(hex_to_long(text(F.get_json_object(body, "$.number"))))
    if kind == "receipt":
        return receipt_key(text(F.get_json_object(body, "$.transactionHash")))
    return code_key(text(F.get_json_object(body, "$.address")))


def read_documents(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """``object_key, landed_at, body`` for every document under ``root/<entity folder>/``."""
    root = root.rstrip("/")
    files = (
        spark.read.option("recursiveFileLookup", True)
        .text(f"{root}/{FOLDERS[kind]}", wholetext=True)
        .select(
            F.col("value").alias("text"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
        )
    )
    lines = F.filter(F.split(F.col("text"), "\n"), lambda line: F.trim(line) != "")
    # Line-delimited: every line opens a compact object at its first character (an
    # indented document has indented or closing lines), and the file holds several
    # documents or is not named as one document.
    several = (F.size(lines) > 1) | ~F.col("path").endswith(".json")
    is_lines = several & F.forall(lines, lambda line: line.startswith("{"))
    key_from_path = F.regexp_extract(F.col("path"), rf"({FOLDERS[kind]}/.*)$", 1)
    whole = files.where(~is_lines).select(key_from_path.alias("object_key"), "landed_at", F.col("text").alias("body"))
    split = files.where(is_lines).select("path", "landed_at", F.posexplode(lines).alias("line", "body"))
    # A line whose key cannot be read is still kept, under its file and line, to be set aside.
    fallback = F.concat(key_from_path, F.lit("#"), F.col("line").cast("string"))
    split = split.select(
        F.coalesce(_derived_key(kind, F.col("body")), fallback).alias("object_key"), "landed_at", "body"
    )
    return whole.unionByName(split)


def open_file_zone(spark: SparkSession, root: str, replies: DataFrame | None = None,
                   requests: DataFrame | None = None) -> LandingZone:
    """A :class:`LandingZone` over a folder of JSON files."""
    return LandingZone(
        block_docs=read_documents(spark, root, "block"),
        receipt_docs=read_documents(spark, root, "receipt"),
        code_docs=read_documents(spark, root, "code"),
        rpc_replies=replies,
        backfill_requests=requests,
    )


def write_documents(docs: DataFrame, root: str) -> None:
    """Land ``object_key, body`` rows as JSON Lines files in their entity folders.

    Line breaks between tokens are folded (JSON strings cannot hold raw line breaks),
    so every document is one line and the folder reads back with :func:`read_documents`.
    """
    from chainlake.sources.landing import code_fields

    shape, address, code, _ = code_fields(F.col("body"), F.col("object_key"))
    # A bare-string code names its address only in its key; a line carries it inside.
    as_object = F.to_json(F.struct(address.alias("address"), F.coalesce(code, F.lit("")).alias("address_code")))
    body = F.when(F.col("object_key").startswith("address_codes/") & (shape == "string"), as_object).otherwise(
        F.col("body")
    )
    one_line = F.regexp_replace(body, r"\s*\n\s*", " ")
    for folder in FOLDERS.values():
        part = docs.where(F.col("object_key").startswith(folder + "/")).select(one_line.alias("value"))
        part.write.mode("append").text(f"{root.rstrip('/')}/{folder}")
