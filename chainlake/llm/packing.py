"""Packing tokenized documents into fixed-length training sequences by harmonic classes."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.batches import text_slices
from chainlake.llm.tokens import ENCODED_CHARS, encoder

CAPACITY = 4096
END = 2
# A piece may leave at most this share of its class's place empty; else it is cut.
SLACK = 1 / 64


def harmonic_pieces(length: int, capacity: int = CAPACITY) -> Iterator[tuple[int, int]]:
    """Cut a document's length into pieces (size, class): a sequence takes ``class`` pieces of that class.

    Class j holds pieces of up to capacity // j ids.  A piece that fills its place but for SLACK
    stays whole; another is cut at the largest place that it fills, and its rest is placed likewise.
    """
    while length:
        j = max(1, capacity // length)
        place = capacity // j
        if length > capacity or length < place * (1 - SLACK):
            j = 1 if length > capacity else j + 1
            place = capacity // j
        size = min(length, place)
        yield size, j
        length -= size


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` token ids, one row for each piece.

    Columns: doc_id, start and length (the piece's ids within its document), ids_crc32 (of the ids as
    little-endian unsigned 32-bit integers), doc_tokens (with the end id), sequence_id and offset
    (where the piece lies), token_ids.  Every document ends with the id ``end``; a null text is that
    id alone.  Each worker fills the sequences of a class with a fixed number of pieces.  What is left
    when it ends is laid end to end and cut into sequences, the last of them into powers of two,
    so it needs no padding either.  Rows that repeat a doc_id are packed as documents of their own.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first, made = TaskContext.get().partitionId() << 33, 0
        waiting: dict[int, list] = defaultdict(list)
        rows: list[tuple] = []

        def close(pieces) -> None:
            nonlocal made
            at = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, first + made, at, ids))
                at += len(ids)
            made += 1

        def flush() -> pa.RecordBatch:
            columns = [list(c) for c in zip(*rows)]
            ids = columns.pop()
            kinds = [pa.int64()] * 7
            arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
            offsets = pa.array(np.cumsum([0, *map(len, ids)]).astype(np.int32))
            arrays.append(pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids).astype(np.int32))))
            rows.clear()
            return pa.RecordBatch.from_arrays(arrays, NAMES)

        for part in text_slices(batches, chars=ENCODED_CHARS, encodes=True):
            texts = [t or "" for t in part.column("text").to_pylist()]
            for doc_id, found in zip(part.column("doc_id").to_pylist(), encoder(tokenizer).encode(texts)):
                ids = np.append(found, np.uint32(end)).astype("<u4")
                start = 0
                for size, j in harmonic_pieces(len(ids), capacity):
                    group = waiting[j]
                    group.append((doc_id, start, ids[start : start + size], len(ids)))
                    start += size
                    if len(group) == j:
                        close(group)
                        group.clear()
            if rows:
                yield flush()
        # The rest of all classes, as one run of ids.
        room, current = capacity, []
        rest = [p for j in sorted(waiting) for p in waiting[j]]
        left = sum(len(p[2]) for p in rest)
        room = _room(left, capacity)
        for doc_id, start, ids, total in rest:
            while len(ids):
                current.append((doc_id, start, ids[:room], total))
                taken = len(current[-1][2])
                ids, start, room, left = ids[taken:], start + taken, room - taken, left - taken
                if not room:
                    close(current)
                    current, room = [], _room(left, capacity)
        if rows:
            yield flush()

    return docs.select("doc_id", "text").mapInArrow(fill, SCHEMA)


def _room(left: int, capacity: int) -> int:
    """Size of the next of the last sequences: full, then the powers of two that make up the rest."""
    return capacity if left >= capacity else 1 << left.bit_length() - 1 if left else 0


SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, token_ids array<int>"
NAMES = [c.split()[0] for c in SCHEMA.split(", ")]
