"""Approximate distinct counts with mergeable sketches.

``hll_sketch_agg`` builds an Apache DataSketches HLL sketch per group.  The sketch is
a typed aggregate, so Spark combines sketches map-side and shuffles one small sketch
per group and partition instead of every distinct value.  For small groups the
sketch stays in its exact coupon mode, so counts of a few hundred values come out
exact; large groups switch to HLL registers with a relative standard error of about
``1.04 / sqrt(2 ** lg_k)`` (0.4% at the default ``lg_k = 16``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_LG_K = 16
SMALL_LG_K = 12
# Groups up to this estimate are counted exactly by either sketch.
SMALL_GROUP = 200


def approx_distinct(c: Column | str, lg_k: int = DEFAULT_LG_K) -> Column:
    """Estimated number of distinct non-null values of ``c`` in the group, as a double.

    In a small group a count is short only if two values share a 26-bit hash, about one group of a hundred values in
    14,000.  A second, small sketch of the reversed values settles those: both would have to fail.
    """
    text = F.col(c) if isinstance(c, str) else c
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))
    second = F.hll_sketch_estimate(F.hll_sketch_agg(F.reverse(text.cast("string")), SMALL_LG_K))
    return F.when(estimate <= SMALL_GROUP, F.greatest(estimate, second)).otherwise(estimate).cast("double")
