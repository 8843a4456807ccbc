"""The corpus pipeline: its decisions take effect, odd rows pass through, and an empty table stays empty."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, band int, item int"
STEMS = {"en": ["th", "ing", "and", "ou", "er", "wh"], "de": ["sch", "ung", "ei", "ä", "tz", "ch"]}


def _prose(rng, lang, words=120):
    """Made-up prose: words of a language's typical syllables."""
    return " ".join("".join(rng.choices(STEMS[lang], k=rng.randrange(1, 4))) for _ in range(words)) + "."


def _write(spark, folder, docs, benchmark):
    spark.createDataFrame(docs, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_decisions_take_effect(spark, tmp_path):
    rng = random.Random(8)
    texts = {i: (_prose(rng, lang), lang) for i, lang in enumerate(["en", "de"] * 40)}
    item = _prose(rng, "en", 30)
    passage = _prose(rng, "de", 70)
    texts |= {
        100: texts[0],  # a copy
        101: (f"{_prose(rng, 'en')}\n{item}\n{_prose(rng, 'en')}", "en"),  # holds a benchmark passage
        102: (f"{_prose(rng, 'de')}\n{passage}", "de"), 103: (f"{_prose(rng, 'de')}\n{passage}", "de"),
        104: (None, "en"), 105: ("", None), 106: ("123 456 !!!", "en"),
    }
    _write(spark, str(tmp_path), [(i, t, lang, "web", len(t or ""), 1, 2) for i, (t, lang) in texts.items()], [(1, item), (2, None)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        out = stage(spark, docs, str(tmp_path))
        if name != "packing":
            assert out.columns == docs.columns, name
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = set(range(1, 80))
    assert not left["language"] & {104, 105, 106} and clean <= left["language"]
    assert len(left["near_duplicates"] & {0, 100}) == 1 and clean <= left["near_duplicates"]
    kept = {r.doc_id: r.text for r in spark.read.parquet(f"{tmp_path}/repeated_paragraphs").collect()}
    assert passage in kept[102] and passage not in kept[103]
    assert 101 not in left["benchmark_leaks"] and clean <= left["benchmark_leaks"]
    assert left["packing"] == left["benchmark_leaks"]


def test_empty_table(spark, tmp_path):
    _write(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
