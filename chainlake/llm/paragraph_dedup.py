"""Paragraphs that repeat across documents, exactly or nearly."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.batches import checked_broadcast, stored, text_slices
from chainlake.llm.dartminhash import tuned_bands
from chainlake.llm.groups import similar_groups
from chainlake.llm.near_dedup import SET_ROWS, SIMILARITY, WORDS, banded, list_array, set_rows
from chainlake.llm.passages import cut, shared_passages
from chainlake.llm.shingles import WordHashes, as_set, whole, windows

# Shorter lines (headings, greetings, licence lines) repeat by nature and stay.
LEAST_WORDS = 20
BAND_ROWS = 3
RECALL = 0.999


def paragraphs(docs: DataFrame, least_words: int = LEAST_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Every line of at least ``least_words`` words: doc_id, paragraph (line from 0), n_words, item, bands, sketch."""
    bands = tuned_bands(similarity, RECALL, BAND_ROWS)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in text_slices(batches):
            ids, lines, found = [], [], []
            for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                for i, line in enumerate((text or "").lower().split("\n")):
                    words = line.split()
                    if len(words) >= least_words and doc_id is not None:
                        ids.append(doc_id)
                        lines.append(i)
                        found.append(hashes.of(words))
            if found:
                keys, sketch = banded([windows(w, WORDS) for w in found], bands, BAND_ROWS)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids, pa.int64()), pa.array(lines, pa.int32()), pa.array([len(w) for w in found], pa.int32()),
                        pa.array([whole(w) for w in found], pa.int64()),
                        list_array(keys.reshape(-1), np.full(len(found), bands)),
                        list_array(sketch.reshape(-1), np.full(len(found), sketch.shape[1])),
                    ],
                    ["doc_id", "paragraph", "n_words", "item", "bands", "sketch"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        split, "doc_id long, paragraph int, n_words int, item long, bands array<long>, sketch array<long>"
    )


def _paragraph_sets(docs: DataFrame, homes: DataFrame) -> DataFrame:
    """(item, codes, parity): the shingle set of each paragraph of ``homes`` (item, doc_id, paragraph)."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for part in text_slices(batches):
            items, sets = [], []
            for text, wanted in zip(part.column("text").to_pylist(), part.column("wanted").to_pylist()):
                lines = (text or "").lower().split("\n")
                for w in wanted:
                    if w["paragraph"] < len(lines):
                        items.append(w["item"])
                        sets.append(as_set(windows(hashes.of(lines[w["paragraph"]].split()), WORDS)))
            if items:
                yield set_rows(pa.array(items, pa.int64()), sets)

    wanted = stored(homes.groupBy("doc_id").agg(F.collect_list(F.struct("item", "paragraph")).alias("wanted")), "compared-paragraphs")
    chosen = docs.select("doc_id", "text").join(checked_broadcast(wanted), "doc_id").select("text", "wanted")
    return chosen.mapInArrow(code, SET_ROWS).dropDuplicates(["item"])


def repeated_paragraphs(docs: DataFrame, least_words: int = LEAST_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Paragraphs found in two documents or more, one row for each place.

    Columns: doc_id, paragraph (its line, from 0), n_words, first_doc_id and first_paragraph (the
    first place of its group), removed (false at that first place only).  Lines are alike if the
    Jaccard similarity of their five-word shingles is at least ``similarity``; groups are what
    likeness connects.  Case and white space do not count.  Lines under ``least_words`` words, null
    and empty texts and rows without a doc_id give nothing; rows that repeat a doc_id count as one
    document.  Other columns are ignored.
    """
    places = stored(paragraphs(docs, least_words, similarity), "paragraphs")
    distinct = places.groupBy("item").agg(F.min(F.struct("doc_id", "paragraph")).alias("home"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch"))
    distinct = stored(distinct.select("item", "home.doc_id", "home.paragraph", "bands", "sketch"), "distinct-paragraphs")
    groups = similar_groups(
        distinct.select("item", "bands", "sketch"),
        lambda items: _paragraph_sets(docs, distinct.drop("bands", "sketch").join(items, "item")),
        similarity, tuned_bands(similarity, RECALL, BAND_ROWS) * BAND_ROWS,
    )
    placed = places.drop("bands", "sketch").join(groups, "item", "left").withColumn("group", F.coalesce("group", "item")).drop("item")
    shared = placed.groupBy("group").agg(
        F.min(F.struct("doc_id", "paragraph")).alias("first"), F.max("doc_id").alias("last")
    ).where("first.doc_id < last")
    at_first = (F.col("doc_id") == F.col("first.doc_id")) & (F.col("paragraph") == F.col("first.paragraph"))
    return placed.join(shared, "group").select(
        "doc_id", "paragraph", "n_words", F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.paragraph").alias("first_paragraph"), (~at_first).alias("removed"),
    )


def _lines_and_passages(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Repeated paragraphs, the lines to remove of each document (doc_id, gone), and the passages that the rest shares."""
    lines = stored(repeated_paragraphs(docs), "repeated-paragraphs")
    gone = stored(lines.where("removed").groupBy("doc_id").agg(F.collect_set("paragraph").alias("gone")), "removed-paragraphs")
    return lines, gone, stored(shared_passages(docs, gone), "shared-passages")


def repeated_text(docs: DataFrame) -> DataFrame:
    """Repeated paragraphs, and passages that stand word for word in several documents inside other lines or over many.

    Columns as in repeated_paragraphs, and start: the passage's first word in the document, from 0, null for
    a whole paragraph.  A passage's paragraph is the line where it starts.  Removed paragraphs are not
    searched for passages.
    """
    lines, _, passages = _lines_and_passages(docs)
    return lines.withColumn("start", F.lit(None).cast("int")).unionByName(passages)


def drop_repeated_paragraphs(docs: DataFrame) -> DataFrame:
    """The documents without repeated paragraphs and passages, but for the first place of each.

    ``n_chars``, if there, follows the new text.  A document that loses all its text goes.
    """
    _, gone, passages = _lines_and_passages(docs)
    spans = passages.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_words", "removed")).alias("spans"), F.max("removed").alias("any")).where("any")
    changes = stored(gone.join(spans.drop("any"), "doc_id", "full").select("doc_id", F.struct("gone", "spans").alias("_gone")), "text-changes")
    joined = docs.join(checked_broadcast(changes), "doc_id", "left")
    left = F.udf(lambda text, gone, spans: None if text is None else cut(text, gone, spans), "string")(
        F.when(F.col("_gone").isNotNull(), F.col("text")), "_gone.gone", "_gone.spans"
    )
    out = joined.withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(left))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("_gone").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return out.where(F.col("_gone").isNull() | (F.trim("text") != "")).select(*docs.columns)
