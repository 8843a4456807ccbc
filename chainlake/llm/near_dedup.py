"""Near-duplicate documents by weighted MinHash signatures and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.batches import checked_broadcast, stored, text_slices
from chainlake.llm.dartminhash import band_keys, signatures, tuned_bands
from chainlake.llm.groups import similar_groups
from chainlake.llm.shingles import WordHashes, as_set, parities, whole, windows, with_repeats

WORDS = 5
SIMILARITY = 0.8
BAND_ROWS = 4
RECALL = 0.9995
SET_ROWS = "item long, codes array<int>, parity array<long>"


def list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    offsets = np.zeros(len(sizes) + 1, np.int32)
    np.cumsum(sizes, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def banded(shingles: list[np.ndarray], bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Band keys and sketches (a byte of every coordinate, eight to a number) of many shingle multisets, none of them empty."""
    units = [with_repeats(s) for s in shingles]
    owner = np.repeat(np.arange(len(units)), [len(s) for s, _ in units])
    signature = signatures(np.concatenate([s for s, _ in units]), np.concatenate([r for _, r in units]), owner, len(units), bands * rows)
    low = np.zeros((len(units), -(-bands * rows // 8) * 8), np.uint8)
    low[:, : bands * rows] = signature >> np.uint64(56)
    return band_keys(signature, bands, rows), low.view(np.int64)


def set_rows(items: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
    """Shingle sets and their parities as rows of SET_ROWS."""
    parity = parities(sets)
    columns = [
        items, list_array(np.concatenate(sets), np.array([len(s) for s in sets])),
        list_array(parity.reshape(-1), np.full(len(sets), parity.shape[1])),
    ]
    return pa.RecordBatch.from_arrays(columns, ["item", "codes", "parity"])


def document_signatures(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Per document: doc_id, item (hash of its lower-cased words) and the keys of its bands and its sketch; no words: nulls."""
    bands = tuned_bands(similarity, RECALL, BAND_ROWS)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in text_slices(batches):
            parts = [hashes.of((t or "").lower().split()) for t in part.column("text").to_pylist()]
            full = np.array([len(p) > 0 for p in parts], bool)
            items = np.array([whole(p) for p in parts], np.int64)
            keys, sketch = np.zeros(0, np.int64), np.zeros((0, 1), np.int64)
            if full.any():
                keys, sketch = banded([windows(p, words) for p in parts if len(p)], bands, BAND_ROWS)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(items, mask=~full), list_array(keys.reshape(-1), full * bands),
                    list_array(sketch.reshape(-1), full * sketch.shape[1]),
                ],
                ["doc_id", "item", "bands", "sketch"],
            )

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, item long, bands array<long>, sketch array<long>")


def document_sets(docs: DataFrame, homes: DataFrame, words: int = WORDS) -> DataFrame:
    """(item, codes, parity): the shingle set of the document that stands for each item of ``homes`` (item, doc_id)."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in text_slices(batches):
            yield set_rows(part.column("item"), [as_set(windows(hashes.of((t or "").lower().split()), words)) for t in part.column("text").to_pylist()])

    chosen = docs.select("doc_id", "text").join(checked_broadcast(homes), "doc_id").select("item", "text")
    return chosen.mapInArrow(code, SET_ROWS).dropDuplicates(["item"])


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, words: int = WORDS) -> DataFrame:
    """The class of every document: doc_id, class_id (the least doc_id of its class), class_size, kept.

    Two documents are linked if the Jaccard similarity of their five-word shingles, counted as
    often as they occur, is at least ``similarity``; classes are what links connect.  Case and
    white space do not count.  A text under five words is one shingle.  Null and blank texts are
    alike to nothing.  A row without a doc_id has a null class and is kept.  Rows that repeat a
    doc_id are all returned.  Other columns are ignored.
    """
    signed = stored(document_signatures(docs, words, similarity), "document-signatures")
    homes = signed.where("item is not null and doc_id is not null").groupBy("item").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")
    )
    homes = stored(homes, "distinct-documents")
    groups = similar_groups(
        homes.select("item", "bands", "sketch"),
        lambda items: document_sets(docs, stored(homes.select("item", "doc_id").join(items, "item"), "compared-documents"), words),
        similarity, tuned_bands(similarity, RECALL, BAND_ROWS) * BAND_ROWS,
    )
    placed = signed.join(groups, "item", "left").select("doc_id", F.coalesce("group", "item").alias("group"))
    classes = placed.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n"))
    class_id = F.coalesce("least", "doc_id")
    return placed.join(classes, "group", "left").select(
        "doc_id", F.when(F.col("doc_id").isNotNull(), class_id).alias("class_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("class_size"), F.coalesce(F.col("doc_id") == class_id, F.lit(True)).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents without all but one of each class; rows that repeat a kept doc_id go too."""
    classes = stored(near_duplicates(docs, similarity), "document-classes")
    gone = stored(classes.where("not kept").select("doc_id").distinct(), "dropped-documents")
    rest = docs.join(checked_broadcast(gone), "doc_id", "left_anti")
    twice = stored(classes.where("kept and doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    if twice.isEmpty():
        return rest
    twice = checked_broadcast(twice)
    return rest.join(twice, "doc_id", "left_anti").unionByName(rest.join(twice, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
