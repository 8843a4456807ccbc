"""Token ids in compressed binary files with a shared dictionary and an index for single documents.

A store is a folder of shards and one ``dictionary`` file.  A shard holds, in ascending doc_id order,
one zstandard frame for each document, then the index (doc ids, frame offsets and id counts as
little-endian 64-bit integers) and a footer: number of documents, position of the index, bytes of an
id, and the SHA-256 of the dictionary that the frames need.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm.batches import hashed_sample, stored, text_slices
from chainlake.llm.tokens import ENCODED_CHARS, encoder

END = 2
FOOTER = "<QQQ32s8s"
MAGIC = b"TOKENS01"
DICTIONARY_BYTES = 64 * 1024
# The dictionary serves short documents; it is trained on this many of them, none over so many characters.
SAMPLE_ROWS, SAMPLE_CHARS = 1_000, 6_000
NO_ID = -(2**63)


def file_system(uri: str) -> tuple[FileSystem, str]:
    """The file system of a shared folder, for executors and driver alike, and the path there."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def _id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def train_dictionary(docs: DataFrame, tokenizer: str) -> bytes:
    """A zstandard dictionary from the serialized ids of a bounded sample; empty if there is too little."""

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = encoder(tokenizer)
        kind = _id_type(tool.tokenizer.get_vocab_size())
        for part in text_slices(batches, chars=ENCODED_CHARS, encodes=True):
            yield pa.RecordBatch.from_arrays([pa.array([x.astype(kind).tobytes() for x in tool.encode(part.column("text").to_pylist())])], ["ids"])

    short = docs.where(F.length("text").between(1, SAMPLE_CHARS)).select("doc_id", "text")
    sample = hashed_sample(short, SAMPLE_ROWS).select("text")
    samples = [bytes(r.ids) for r in sample.mapInArrow(serialize, "ids binary").collect()]
    size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    if size < 1024 or len(samples) < 10:
        return b""
    return zstandard.train_dictionary(size, samples, k=200, d=8).as_bytes()


class TokenShard:
    """Reads one shard; any document alone, by its place in the index."""

    def __init__(self, uri: str, dictionary: bytes) -> None:
        fs, path = file_system(uri)
        self.file = fs.open_input_file(path)
        size = self.file.size()
        n, at, width, digest, magic = struct.unpack(FOOTER, self.file.read_at(struct.calcsize(FOOTER), size - struct.calcsize(FOOTER)))
        if magic != MAGIC or digest != hashlib.sha256(dictionary).digest():
            raise ValueError(f"{uri} is no token shard written with this dictionary")
        index = np.frombuffer(self.file.read_at(n * 24, at), "<i8").reshape(3, n)
        self.doc_ids, self.offsets, self.counts = index
        self.ends = np.append(self.offsets[1:], at) if n else self.offsets
        self.kind = f"<u{width}"
        self.decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary)) if dictionary else zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.doc_ids)

    def ids(self, i: int) -> np.ndarray:
        frame = self.file.read_at(int(self.ends[i] - self.offsets[i]), int(self.offsets[i]))
        return np.frombuffer(self.decompressor.decompress(frame), self.kind).astype("<u4")


def write_store(docs: DataFrame, folder: str, tokenizer: str, end: int = END) -> DataFrame:
    """Encode every text, append ``end`` and write the store; one row per shard, in doc_id order.

    Columns: shard (its number), file, n_docs, n_tokens.  A null text holds the end id alone, rows that
    repeat a doc_id stand together, null ids come first.  An attempt of a task writes a file of its
    own and only the attempt that ends well is listed, so lost executors leave no broken store.
    """
    dictionary = train_dictionary(docs, tokenizer)
    fs, path = file_system(folder)
    fs.create_dir(path, recursive=True)
    with fs.open_output_stream(f"{path}/dictionary") as out:
        out.write(dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tool = encoder(tokenizer)
        kind = _id_type(max(tool.tokenizer.get_vocab_size(), end + 1))
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
        name = f"{folder}/shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}"
        ids, offsets, counts, at = [], [], [], 0
        place, target = file_system(name)
        with place.open_output_stream(target) as out:
            for part in text_slices(batches, chars=ENCODED_CHARS, encodes=True):
                ids += [NO_ID if x is None else x for x in part.column("doc_id").to_pylist()]
                for found in tool.encode([t or "" for t in part.column("text").to_pylist()]):
                    frame = compressor.compress(np.append(found, end).astype(kind).tobytes())
                    out.write(frame)
                    offsets.append(at)
                    counts.append(len(found) + 1)
                    at += len(frame)
            out.write(np.array([ids, offsets, counts], "<i8").tobytes())
            out.write(struct.pack(FOOTER, len(ids), at, int(kind[2]), hashlib.sha256(dictionary).digest(), MAGIC))
        yield pa.RecordBatch.from_pylist(
            [{"shard": TaskContext.get().partitionId(), "file": name, "n_docs": len(ids), "n_tokens": sum(counts)}]
        )

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return stored(ordered.mapInArrow(write, "shard long, file string, n_docs long, n_tokens long"), "token-shards")


def read_store(spark: SparkSession, folder: str, shards: DataFrame) -> DataFrame:
    """Every document of a store: doc_id, start (ids of all documents before it), token_ids."""
    fs, path = file_system(folder)
    with fs.open_input_file(f"{path}/dictionary") as file:
        dictionary = file.read()
    # One row for each file, so this stays small however many documents there are.
    starts, total = [], 0
    for row in shards.where("n_docs > 0").orderBy("shard").collect():
        starts.append((row.file, total))
        total += row.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist()):
                shard = TokenShard(file, dictionary)
                before = start + np.cumsum(shard.counts) - shard.counts
                for i in range(0, len(shard), 1000):
                    found = [shard.ids(k) for k in range(i, min(i + 1000, len(shard)))]
                    offsets = pa.array(np.cumsum([0, *map(len, found)]).astype(np.int32))
                    ids = shard.doc_ids[i : i + 1000]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(ids, mask=ids == NO_ID), pa.array(before[i : i + 1000]),
                            pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(found).astype(np.int32))),
                        ],
                        ["doc_id", "start", "token_ids"],
                    )

    files = spark.createDataFrame(starts, "file string, start long").repartition(max(1, len(starts)))
    return files.mapInArrow(read, "doc_id long, start long, token_ids array<int>")
