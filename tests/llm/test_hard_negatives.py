"""Hard negatives equal a search through all rows, and packed products are exact."""

from math import floor

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainlake.llm import hard_negatives as module
from chainlake.llm.hard_negatives import hard_negatives, packed_products


@pytest.mark.parametrize("top", [0, 1, 300, 10**6, 2**40])
def test_products_are_exact(top):
    rng = np.random.default_rng(1)
    a, b = rng.integers(-top, top + 1, (7, 33)), rng.integers(-top, top + 1, (101, 33))
    expected = a.astype(object) @ b.T.astype(object)
    assert (packed_products(a, b).astype(object) == expected).all()


def _expected(rows):
    kept = {i: (label, [floor(256 * x) for x in v]) for i, v, label in rows if i is not None and label is not None and v is not None}
    out = []
    for anchor, (label, vector) in kept.items():
        if anchor % 10:
            continue
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in kept.items() if i != anchor)
        for p, positive in [s for s in scores if kept[s[1]][0] == label][:5]:
            below = [(n, i) for n, i in scores if kept[i][0] != label and -30 * p <= -100 * n <= -90 * p][:10]
            out += [(anchor, positive, k + 1, i, -p, -n) for k, (n, i) in enumerate(below)]
    return sorted(out)


def _found(spark, rows):
    vectors = spark.createDataFrame([(*r, 1, 2) for r in rows], "vec_id long, embedding array<float>, label int, rank int, block int")
    return sorted(map(tuple, hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()))


def test_equals_comparing_everything(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK", 90)  # several blocks of rows and anchors
    rng = np.random.default_rng(2)
    # Coarse components give many equal scores.
    rows = [(i, [float(x) for x in rng.integers(-2, 4, 6) / 4], int(rng.integers(0, 3))) for i in range(400)]
    rows += [(1000 + i, [0.25] * 6, i % 2) for i in range(150)] + [(2000, [0.5], 1), (2001, [], 1), (2010, [1.0] * 6, 9)]
    rows += [(None, [0.5] * 6, 1), (3000, None, 1), (3010, [0.5] * 6, None)]
    expected = _expected(rows)
    # Rows that take no part for a component.
    rows += [(4000, [0.5, None], 1), (4010, [0.5, float("nan")], 1), (4020, [float("inf")], 1), (4030, [float("-inf")], 1)]
    assert len(expected) > 500
    assert _found(spark, rows + rows[:50]) == expected


def test_nothing_to_mine(spark):
    assert _found(spark, []) == []
    assert _found(spark, [(0, [1.0], 1), (1, [1.0], 2)]) == []
