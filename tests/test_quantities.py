"""Base-16 decoding equals arbitrary-precision parsing wherever the result fits."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainlake.functions.quantities import hex_to_decimal, hex_to_long, strict

BOUNDARY = [
    "0x0", "0x1", "0X1A", "0xff", "0x7fffffffffffffff", "0x8000000000000000", "0xffffffffffffffff",
    hex(10**38 - 1), hex(10**38), hex(2**128 - 1), hex(2**256 - 1), "0x" + "0" * 70 + "5",
    "0x", "0x1zz", "12", " 0x1", "0x1 ", "", "0xg", "x10", "0x-1", None,
]


def _expected(s, limit):
    import re

    if s is None or not re.fullmatch(r"0[xX][0-9a-fA-F]+", s):
        return None
    v = int(s, 16)
    return v if v < limit else None


def _decode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return df.select("s", hex_to_long("s").alias("l"), hex_to_decimal("s").alias("d")).collect()


def test_boundaries(spark):
    for r in _decode(spark, BOUNDARY):
        assert r.l == _expected(r.s, 2**63), r.s
        assert (None if r.d is None else int(r.d)) == _expected(r.s, 10**38), r.s


hex_text = st.one_of(
    st.integers(min_value=0, max_value=2**140).map(lambda n: ("0x" if n % 2 else "0X") + format(n, "x" if n % 3 else "X")),
    st.text(alphabet="0123456789abcdefxXg -", max_size=12),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(hex_text, min_size=1, max_size=40))
def test_matches_python_int(spark, values):
    for r in _decode(spark, values):
        assert r.l == _expected(r.s, 2**63)
        assert (None if r.d is None else int(r.d)) == _expected(r.s, 10**38)


def test_case_does_not_matter(spark):
    rows = _decode(spark, ["0xabcdef0123", "0XABCDEF0123", "0xAbCdEf0123"])
    assert len({(r.l, r.d) for r in rows}) == 1


def test_strict_raises_on_malformed(spark):
    df = spark.createDataFrame([("0x1",), ("0x1zz",)], "s string")
    with pytest.raises(Exception, match="malformed quantity"):
        df.select(strict(hex_to_long("s"), F.col("s"), "s")).collect()
    ok = spark.createDataFrame([("0x1",), (None,)], "s string")
    assert [r[0] for r in ok.select(strict(hex_to_long("s"), F.col("s"), "s")).collect()] == [1, None]
