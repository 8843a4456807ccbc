"""Encoding by distinct words equals the sentencepiece library on whole texts."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from chainlake.llm.pieces import PieceEncoder, decode_pieces, encode_pieces
from chainlake.llm.tokens import tokenizer_file

MODEL = tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=MODEL)


def _texts(n):
    rng = random.Random(3)
    # Made-up texts of spaces, literal markers, control characters and letters of several scripts.
    return ["".join(rng.choice(" ▁ ab\n\t\x000é漢😀　 ſ the") for _ in range(rng.randrange(30))) for _ in range(n)]


def test_ids_equal_the_library(library):
    texts = _texts(5000)
    tool = PieceEncoder(MODEL)
    assert tool.by_words
    ids, starts = tool.encode(texts)
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == library.encode(texts)


def test_a_full_table_starts_anew(library, monkeypatch):
    monkeypatch.setattr("chainlake.llm.pieces.REMEMBERED_WORDS", 5)
    tool, texts = PieceEncoder(MODEL), _texts(60)
    for text in texts:
        assert tool.encode([text])[0].tolist() == library.encode(text)
    assert len(tool.known) < 50


def test_rows_and_texts_come_back(spark, library):
    texts = [None, "", " ", "a b ", "long " * 100_000, "a b ", *_texts(50)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1), (3, "a b ", 1)], "doc_id long, text string, token_ids int")
    out = decode_pieces(encode_pieces(docs, MODEL), MODEL).collect()
    assert len(out) == len(texts) + 2
    for row in out:
        text = "no id" if row.doc_id is None else texts[row.doc_id] or ""
        assert row.token_ids == library.encode(text)
        assert row.text == library.decode(row.token_ids)


def test_empty_table(spark):
    assert decode_pieces(encode_pieces(spark.createDataFrame([], "doc_id long, text string"), MODEL), MODEL).collect() == []
