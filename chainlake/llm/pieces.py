"""SentencePiece ids of whole texts, and texts from such ids.

SentencePiece writes spaces as markers and cuts a text into pieces.  Where no piece of a model goes on
from a visible character into a marker, a word with the markers before it is cut in the same way in
every text.  So each slice of texts is split into such marked words, each distinct word is cut once,
and the ids are put back by position.  Models without that property encode whole texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainlake.llm.batches import text_slices

MARKER = "▁"
MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
# Words and characters that a Python worker remembers between slices before it starts anew.
REMEMBERED_WORDS, REMEMBERED_CHARS = 300_000, 6_000_000
# Ids turned back into text at once.
DECODED_IDS = 200_000


def _words_stand_alone(model) -> bool:
    """Whether marked words are cut alike in every text: no piece crosses into a marker, no text is rewritten."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    kept = model.normalize("  　 Ａﬁ  b ") == f"{MARKER * 3}　 Ａﬁ{MARKER * 2}b{MARKER}"
    return kept and not any(re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces)


class PieceEncoder:
    """Ids of texts from a model file, as the sentencepiece library gives them without begin or end ids."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.by_words = _words_stand_alone(self.model)
        # The library puts a marker before a text, so a text cannot be one marker alone: take it from the end of another.
        self.lone = self.model.encode("a ")[len(self.model.encode("a")) :]
        self._forget()

    def _forget(self) -> None:
        """Start an empty table: word k has sizes[k] ids from starts[k] on."""
        self.known: dict[str, int] = {}
        self.chars = 0
        self.ids, self.starts, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        found = self.model.encode([w[1:] for w in words], num_threads=1)
        found = [ids if len(w) > 1 else self.lone for ids, w in zip(found, words)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.chars += sum(map(len, words))
        self.starts = np.append(self.starts, len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts one after the other, and where each text's ids start (and the last end)."""
        if not self.by_words:
            found = self.model.encode(texts, num_threads=1)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            return np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum())), np.append(0, np.cumsum(sizes))
        if len(self.known) > REMEMBERED_WORDS or self.chars > REMEMBERED_CHARS:
            self._forget()
        split = [MARKED_WORD.findall(" " + t) if t else [] for t in texts]
        words = list(chain.from_iterable(split))
        new = list(set(words) - self.known.keys())
        if new:
            self._learn(new)
        word = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        sizes = self.sizes[word]
        ends = np.append(0, np.cumsum(sizes))
        ids = self.ids[np.repeat(self.starts[word] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.append(0, np.cumsum(np.fromiter(map(len, split), np.int64, len(split))))]


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each Python worker, which keeps its table between tasks."""
    return PieceEncoder(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``token_ids`` of every text: its ids under the SentencePiece model file ``model``.

    A null text counts as empty, and an empty text has no ids.  Repeated rows and rows without doc_id
    each give a row of their own; other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            ids, offsets = piece_encoder(model).encode([t or "" for t in part.column("text").to_pylist()])
            lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], ["doc_id", "token_ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids array<int>")


def decode_pieces(tokens: DataFrame, model: str) -> DataFrame:
    """``tokens`` (doc_id, token_ids) with ``text``: what the library makes of each row's ids; no ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("token_ids")
            values, ends = ids.values.to_numpy(), ids.offsets.to_numpy().astype(np.int64)
            cuts = np.flatnonzero(np.diff((ends - ends[0]) // DECODED_IDS)).tolist()
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows]):
                if end > start:
                    rows = [values[a:b].tolist() for a, b in zip(ends[start:end], ends[start + 1 : end + 1])]
                    part = batch.slice(start, end - start)
                    text = pa.array(piece_encoder(model).model.decode(rows, num_threads=1), pa.string())
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("token_ids"), text], ["doc_id", "token_ids", "text"])

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {kind}, token_ids array<int>, text string")
