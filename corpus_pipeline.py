"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a table, which is written before the next stage
reads it.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chainlake.llm import decontamination, language_id, near_dedup, packing, paragraph_dedup
from chainlake.llm.batches import checked_broadcast, read_table, stored
from chainlake.llm.tokens import tokenizer_file

# A text whose letters fit no language better than this is no prose in any language that the model knows.
# Texts of one or two common words stay: they score little above this, since several languages have them.
LEAST_SCORE = 0.3


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter and those that look like no known language."""
    found = language_id.identify(docs, language_id.train(docs))
    gone = found.where((found.lang_pred == language_id.UNKNOWN) | (found.score < LEAST_SCORE)).where("doc_id is not null")
    return docs.join(checked_broadcast(stored(gone.select("doc_id").distinct(), "unknown-languages")), "doc_id", "left_anti")


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate class."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_paragraphs(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut paragraphs that an earlier document has."""
    return paragraph_dedup.drop_repeated_paragraphs(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return decontamination.drop_leaks(docs, read_table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of token ids."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_paragraphs", cut_repeated_paragraphs),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name}")
    return docs
