"""Passages that documents share word for word, wherever in their lines they stand."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.batches import checked_broadcast, stored, text_slices
from chainlake.llm.shingles import WordHashes, mix

# Shorter common passages are phrases rather than copies.
PASSAGE_WORDS = 50


def _runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each run of PASSAGE_WORDS words: its hash and its mark, the least hash of 16 words in a row inside it.

    Equal runs have equal marks, and neighbouring runs mostly share theirs.
    """
    n = len(hashes) - PASSAGE_WORDS + 1
    grams = {1: hashes}
    for size in (1, 2, 4, 8, 16):
        grams[2 * size] = mix(mix(grams[size][:-size]) ^ grams[size][size:])
    least = grams[16]
    for size in (1, 2, 4, 8, 16):
        least = np.minimum(least[:-size], least[size:])
    last = PASSAGE_WORDS - 32
    # ``least`` spans 32 starts, and a run has 35.
    marks = np.minimum(least[:n], least[last - 15 :][:n])
    return mix(mix(grams[32][:n]) ^ grams[32][last:][:n]).view(np.int64), marks.view(np.int64)


def _slice_runs(part: pa.RecordBatch, words: WordHashes) -> Iterator[np.ndarray]:
    """Over all texts of a slice: row, first word, line, hash and mark of every run that lies in one text outside its ``gone`` lines."""
    found, rows, lines, places = [], [], [], []
    for row, (text, gone) in enumerate(zip(part.column("text").to_pylist(), part.column("gone").to_pylist())):
        split = [line.split() for line in (text or "").lower().split("\n")]
        sizes = [len(line) for line in split]
        line = np.repeat(np.arange(len(split)), sizes)
        found.append(words.of([w for line_words in split for w in line_words]))
        rows.append(np.where(np.isin(line, gone), -1, row) if gone else np.full(len(line), row))
        lines.append(line)
        places.append(np.arange(len(line)))
    row, line, place, hashes = map(np.concatenate, (rows, lines, places, found))
    if len(row) < PASSAGE_WORDS:
        return (np.zeros(0, np.int64) for _ in range(5))
    # Gone words part the text: a run is whole if no break between neighbours lies inside it.
    breaks = np.concatenate([[0], np.cumsum((np.diff(row) != 0) | (row[1:] < 0))])
    n = len(row) - PASSAGE_WORDS + 1
    whole = (breaks[:n] == breaks[PASSAGE_WORDS - 1 :]) & (row[:n] >= 0)
    return (x[:n][whole] for x in (row, place, line, *_runs(hashes)))


def shared_passages(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """Runs of at least PASSAGE_WORDS words that stand in two documents or more, one row for each place.

    ``gone`` (doc_id, gone) lists lines to leave out.  Columns: doc_id, start (word of the document, from 0),
    paragraph (line of that word), n_words, first_doc_id and first_paragraph (where the passage stands
    first), removed (false there only).  Case and white space do not count.

    Every shared run is found: documents are first compared by the marks of their runs, which are few,
    and then by the runs that have a shared mark.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text").join(checked_broadcast(gone), "doc_id", "left")

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for part in text_slices(batches):
            row, _, _, _, marks = _slice_runs(part, words)
            new = np.ones(len(row), bool)
            new[1:] = (np.diff(row) != 0) | (marks[1:] != marks[:-1])
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(row[new])), pa.array(marks[new])], ["doc_id", "mark"])

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordHashes()
        for part in text_slices(batches):
            row, place, line, runs, marks = _slice_runs(part, words)
            wanted = part.column("marks").to_pylist()
            ends = np.searchsorted(row, np.arange(len(wanted) + 1))
            ok = np.concatenate([np.isin(marks[a:b], w) for a, b, w in zip(ends, ends[1:], wanted)])
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").take(pa.array(row[ok])), pa.array(place[ok], pa.int32()), pa.array(line[ok], pa.int32()), pa.array(runs[ok])],
                ["doc_id", "start", "paragraph", "run"],
            )

    marks = stored(texts.mapInArrow(mark, "doc_id long, mark long"), "passage-marks")
    common = marks.groupBy("mark").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high").select("mark")
    marked = stored(marks.join(common, "mark").groupBy("doc_id").agg(F.collect_set("mark").alias("marks")), "marked-documents")
    runs = stored(
        texts.join(checked_broadcast(marked), "doc_id").mapInArrow(list_runs, "doc_id long, start int, paragraph int, run long"), "passage-runs"
    )
    shared = runs.groupBy("run").agg(F.min(F.struct("doc_id", "start", "paragraph")).alias("first"), F.max("doc_id").alias("last")).where("first.doc_id < last")
    placed = runs.join(shared, "run").select(
        "doc_id", "start", "paragraph", F.col("first.doc_id").alias("first_doc_id"), F.col("first.paragraph").alias("at_paragraph"),
        (F.col("first.start") - F.col("start")).alias("shift"),
    )
    # Runs that follow each other here and in the first place make one passage.
    along = Window.partitionBy("doc_id", "first_doc_id", "shift").orderBy("start")
    return (
        placed.withColumn("passage", F.col("start") - F.dense_rank().over(along)).groupBy("doc_id", "first_doc_id", "shift", "passage")
        .agg(F.min("start").alias("start"), F.min("paragraph").alias("paragraph"), F.max("start").alias("end"), F.min("at_paragraph").alias("first_paragraph"))
        .select(
            "doc_id", "start", "paragraph", (F.col("end") - F.col("start") + PASSAGE_WORDS).alias("n_words"), "first_doc_id", "first_paragraph",
            ((F.col("doc_id") != F.col("first_doc_id")) | (F.col("shift") != 0)).alias("removed"),
        )
    )


def cut(text: str, gone: list[int] | None, passages: list | None) -> str:
    """The text without the lines ``gone`` and the removed passages; words of a passage that stands here first stay."""
    lines, at = [], 0
    dropped = {i for p in passages or [] if p["removed"] for i in range(p["start"], p["start"] + p["n_words"])}
    dropped -= {i for p in passages or [] if not p["removed"] for i in range(p["start"], p["start"] + p["n_words"])}
    for i, line in enumerate(text.split("\n")):
        words = list(re.finditer(r"\S+\s*", line))
        stay = [w.group() for k, w in enumerate(words, at) if k not in dropped]
        at += len(words)
        if i not in (gone or []) and (stay or not words):
            lines.append(line if len(stay) == len(words) else "".join(stay).rstrip())
    return "\n".join(lines)
