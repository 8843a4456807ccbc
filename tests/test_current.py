"""The current document of every key without moving the documents that landed once."""

from datetime import datetime

from chainlake.sources import landing as L


def test_current_equals_latest_and_sorts_only_repeated_keys(spark, monkeypatch):
    at = lambda day: datetime(2025, 1, day)
    rows = [(f"k{i}", at(1), f"only {i}") for i in range(50)]
    rows += [("k1", at(3), "third"), ("k1", at(2), "second"), ("copy", at(1), "same"), ("copy", at(1), "same"), (None, at(1), "a"), (None, at(2), "b")]
    docs = spark.createDataFrame(rows, "object_key string, landed_at timestamp, body string")
    expected = sorted(map(str, L.latest(docs).collect()))
    shuffled = []
    latest = L.latest
    monkeypatch.setattr(L, "latest", lambda df: shuffled.append(df.count()) or latest(df))
    assert sorted(map(str, L.current(docs).collect())) == expected
    assert shuffled == [7]
    monkeypatch.setattr(L, "REPEATED_KEYS", 1)
    assert sorted(map(str, L.current(docs).collect())) == expected
