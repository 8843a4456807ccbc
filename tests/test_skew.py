"""Joins that deal out hot keys keep their rows and repeat only what they must."""

import pytest

from chainlake.operators.skew import hot_key_join


@pytest.mark.parametrize("how,expected", [("left", 24), ("inner", 22)])
def test_only_hot_keys_are_repeated(spark, how, expected):
    rows = spark.createDataFrame([("hot", i) for i in range(20)] + [("cold", 1), ("cold", 2), ("none", 1), (None, 1)], "k string, i long")
    lookup = spark.createDataFrame([("hot", "a"), ("cold", "b"), ("unused", "c")], "k string, v string")
    found = [(r.k, r.i, r.v) for r in hot_key_join(rows, lookup, "k", "i", how, least=5).collect()]
    assert len(found) == len(set(found)) == expected
    assert all(v == {"hot": "a", "cold": "b"}.get(k) for k, _, v in found)
