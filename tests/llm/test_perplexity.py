"""Perplexity tells all characters apart, and its rare n-grams are worth as much as the frequent ones."""

import random

import pytest

from chainlake.llm import perplexity

# Made up for the test: words of ten letters, in Cyrillic and in Chinese characters.
SCRIPTS = {"ru": "абвгдежзик", "zh": "天地玄黄宇宙洪荒日月"}


@pytest.fixture(scope="module")
def docs(spark):
    rnd = random.Random(5)
    rows = []
    for lang, letters in SCRIPTS.items():
        words = ["".join(rnd.choices(letters, k=rnd.randint(2, 6))) for _ in range(60)]
        rows += [(len(rows) + i, lang, " ".join(rnd.choices(words, k=120))) for i in range(40)]
        # The same letters in random order, so no word is left.
        rows.append((1000 + len(rows), lang, "".join(rnd.sample(rows[-1][2], len(rows[-1][2])))))
    return spark.createDataFrame([*rows, (5000, None, None), (5000, "ru", " ")], "doc_id long, lang string, text string")


def test_shuffled_letters_of_any_script_are_dropped(docs):
    kept = {r.doc_id: r.kept for r in perplexity.quality_rules(docs).collect()}
    assert {i for i, k in kept.items() if not k} == {1040, 1081, 5000}


def test_characters_are_not_mixed_up(spark, docs):
    """The same words in other characters, 256 places on, are foreign to their language."""
    text = docs.where("doc_id = 50").first().text
    other = "".join(c if c == " " else chr(ord(c) + 256) for c in text)
    found = perplexity.quality_rules(docs.unionByName(spark.createDataFrame([(6000, "zh", other)], docs.schema)))
    assert {r.doc_id: r.kept for r in found.where("doc_id in (50, 6000)").collect()} == {50: True, 6000: False}


def test_rare_ngrams_count_as_much(docs):
    found = [sorted((r.doc_id, r.log_perplexity or 0.0) for r in perplexity.quality_rules(docs, most=most).collect()) for most in (0, 50, 1_000_000)]
    assert len(found[0]) == docs.count()
    for other in found[:2]:
        assert [x for row in other for x in row] == pytest.approx([x for row in found[2] for x in row], abs=1e-4)
