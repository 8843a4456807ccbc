"""Every operator gives its stated result for null, empty, long, repeated and missing rows."""

import os

import pytest

from chainlake.llm import (
    decontamination, language_id, license_scan, near_dedup, packing, paragraph_dedup, perplexity, quality_classifier, token_store, toxicity,
)
from chainlake.llm.tokens import tokenizer_file
from pyspark.sql import functions as F

PROSE = " ".join(f"word{i % 97} and tale{i % 89}" for i in range(300))
# Made-up texts: null, empty, blank, one word, prose, its copy under a repeated id, and one very long text.
ROWS = [(1, None), (2, ""), (3, " \n "), (4, "alone"), (5, PROSE), (6, PROSE), (6, PROSE), (7, PROSE + " x" * 200_000), (None, "no id here")]


def _docs(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    # Columns that the operators themselves use as names.
    return docs.select("doc_id", "text", F.lit("en").alias("lang"), *(F.lit(1).alias(c) for c in ("item", "band", "group", "score", "n", "words")))


def _labels(spark, rows):
    return spark.createDataFrame([(i, k % 2, k % 2) for k, (i, _) in enumerate(rows) if i], "doc_id long, quality int, toxic int")


def _operators(spark, tmp, labels):
    benchmark = spark.createDataFrame([(1, PROSE), (2, None), (3, "short one")], "item_id long, text string")
    word, byte = tokenizer_file("word_bpe_49k.json"), tokenizer_file("byte_bpe_50k.json")

    def store(docs):
        return token_store.read_store(spark, tmp, token_store.write_store(docs, tmp, byte))

    return {
        "quality": lambda d: quality_classifier.score_quality(d, quality_classifier.train(d, labels, F.lit(True))),
        "rules": perplexity.quality_rules,
        "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.learn_lexicon(d, labels, F.lit(True))),
        "licences": license_scan.scan_licenses,
        "near duplicates": near_dedup.near_duplicates,
        "token files": store,
        "languages": lambda d: language_id.identify(d, language_id.train(d)),
        "paragraphs": paragraph_dedup.repeated_paragraphs,
        "repeated text": paragraph_dedup.repeated_text,
        "leaks": lambda d: decontamination.find_leaks(d, benchmark),
        "packing": lambda d: packing.pack(d, word),
    }


ONE_ROW_EACH = ["quality", "rules", "toxicity", "licences", "near duplicates", "token files", "languages"]
NAMES = [*ONE_ROW_EACH, "paragraphs", "repeated text", "leaks", "packing"]


@pytest.mark.parametrize("name", NAMES)
def test_odd_rows(spark, tmp_path, name):
    out = _operators(spark, str(tmp_path), _labels(spark, ROWS))[name](_docs(spark, ROWS)).collect()
    ids = sorted((r.doc_id for r in out), key=lambda i: (i is None, i))
    if name in ONE_ROW_EACH:
        assert ids == [1, 2, 3, 4, 5, 6, 6, 7, None]
    elif name == "packing":
        assert set(ids) == {1, 2, 3, 4, 5, 6, 7, None}
    elif name == "repeated text":
        assert set(ids) == {5, 6, 7}  # the long text starts with the others' prose
    elif name == "leaks":
        assert ids == [5, 6, 7]
    else:
        assert ids == [5, 6, 6]  # the long text shares no whole paragraph


@pytest.mark.parametrize("name", NAMES)
def test_empty_table(spark, tmp_path, name):
    out = _operators(spark, str(tmp_path), _labels(spark, []))[name](_docs(spark, []))
    assert out.collect() == []


def test_tokenizer_folder_is_an_argument():
    assert tokenizer_file("x", "/models") == os.path.join("/models", "x")
