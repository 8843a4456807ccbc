"""Corpus jobs over a folder with the tables ``documents``, ``labels`` and ``benchmark``."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.llm import (
    decontamination, language_id, license_scan, near_dedup, packing, paragraph_dedup, perplexity, pieces, quality_classifier, ranked_search,
    token_store, toxicity,
)
from chainlake.llm.batches import in_fold, read_table
from chainlake.llm.tokens import tokenizer_file
from chainlake.session import job_dir

# From this score on a document is taken to have the label.
DECISION = 0.3


def _decided(scores: DataFrame, modulus: int, remainder: int) -> DataFrame:
    more = [c for c in scores.columns if c not in ("doc_id", "score")]
    return scores.select(
        "doc_id", in_fold(modulus, remainder).alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"), *more
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    model = quality_classifier.train(docs, read_table(spark, folder, "labels"), ~in_fold(5, 0))
    return _decided(quality_classifier.score_quality(docs, model), 5, 0)


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and perplexity of every document, and whether it is kept."""
    out = perplexity.quality_rules(read_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return out.select(*first, "log_perplexity")


def find_repeated_paragraphs(spark: SparkSession, folder: str) -> DataFrame:
    """Paragraphs and passages that repeat across documents."""
    return paragraph_dedup.repeated_text(read_table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, folder, "labels"), ~in_fold(4, 2))
    return _decided(toxicity.score_toxicity(docs, lexicon), 4, 2)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return license_scan.scan_licenses(read_table(spark, folder, "documents"))


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that documents repeat."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences: where every piece lies."""
    return packing.pack(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")).drop("token_ids")


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def write_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back and give each document's place and checksum."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("token_ids")
            values = ids.values.to_numpy().astype("<u4")
            ends = ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].tobytes()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("start"), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"],
            )

    store = job_dir(spark, "token-store")
    shards = token_store.write_store(read_table(spark, folder, "documents"), store, tokenizer_file("byte_bpe_50k.json"))
    return token_store.read_store(spark, store, shards).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from two thirds of the documents."""
    docs = read_table(spark, folder, "documents")
    found = language_id.identify(docs, language_id.train(docs, ~in_fold(3, 1)))
    return found.select("doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score")


def rank_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return ranked_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def encode_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of all documents and the texts they give back, as checksums."""
    model = tokenizer_file("piece_bpe_32k.model")
    out = pieces.decode_pieces(pieces.encode_pieces(read_table(spark, folder, "documents"), model), model)
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return out.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )
