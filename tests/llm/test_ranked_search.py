"""Ranked search equals scoring every document for every query."""

import random

import duckdb
import pytest

from chainlake.llm import ranked_search
from chainlake.llm.ranked_search import SEARCH_SQL, search_documents


def _expected(docs, queries):
    db = duckdb.connect()
    db.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    db.execute("CREATE TABLE benchmark (item_id BIGINT, text VARCHAR)")
    for table, rows in (("documents", docs), ("benchmark", queries)):
        if rows:
            db.executemany(f"INSERT INTO {table} VALUES (?, ?)", rows)
    return sorted(db.sql(SEARCH_SQL).fetchall())


def _found(spark, docs, queries):
    docs = spark.createDataFrame([(i, t, 0.5, 1) for i, t in docs], "doc_id long, text string, score double, rank int")
    queries = spark.createDataFrame([(i, t, 7) for i, t in queries], "item_id long, text string, doc_id int")
    out = search_documents(docs, queries)
    assert out.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, out.collect()))


def _corpus(rng, documents):
    words = [f"w{i}" for i in range(60)] + ["Éa", "été", "漢字", "X9"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i * 3, rng.choice([" ", "-", "\n"]).join(rng.choices(words, weights, k=rng.randrange(1, 40)))) for i in range(documents)]
    queries = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 12)))) for i in range(30)]
    return docs, queries


def test_equals_scoring_everything(spark, monkeypatch):
    # Small segments and steps, so that many intervals are split and left out.
    monkeypatch.setattr(ranked_search, "SPLIT_CELLS", 40)
    docs, queries = _corpus(random.Random(4), 3000)
    docs += [(20_000 + i, "w3 w50 w59 X9") for i in range(200)]  # a large group of equal scores
    docs += [(30_000, None), (30_001, ""), (30_002, "?!"), (30_003, "w1 " * 50_000)]
    queries += [(100, "w3 w50 w59"), (101, None), (102, ""), (103, "unknown"), (104, "x9 X9 x9")]
    assert _found(spark, docs, queries) == _expected(docs, queries)


def test_queries_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERY_BLOCK", 10)
    docs, queries = _corpus(random.Random(5), 100)
    assert _found(spark, docs, queries) == _expected(docs, queries)


@pytest.mark.parametrize("docs, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_nothing_to_find(spark, docs, queries):
    assert _found(spark, docs, queries) == []


def test_repeated_queries_count_once_and_repeated_documents_each(spark):
    out = _found(spark, [(1, "a b"), (1, "a b"), (None, "a")], [(5, "a"), (5, "a")])
    assert [r[:3] for r in out] == [(5, 1, 1), (5, 2, 1)]
