"""Ordered windows over a whole table without a single-partition window.

``LEAD``/``LAG``/running sums ordered over every row of a table make Spark gather
the table into one partition.  These helpers split the order key into fixed-width
buckets, run the window inside each bucket in parallel, and patch the bucket edges
from a per-bucket summary.  The summary holds one row per non-empty bucket, so its
size is bounded by ``(max - min) / width + 1`` whatever the row count; it is the only
thing that is broadcast and the only thing ordered globally.

The results equal the global window for any width (a property the tests check).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_WIDTH = 1 << 16
_B = "__bucket"


def _bucketed(df: DataFrame, order_col: str, width: int) -> DataFrame:
    return df.withColumn(_B, F.floor(F.col(order_col) / F.lit(width)).cast("bigint"))


def _order(order_col: str, tiebreak: Sequence[str], descending: bool = False):
    cols = [order_col, *tiebreak]
    return [F.col(c).desc() if descending else F.col(c).asc() for c in cols]


def with_next(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    tiebreak: Sequence[str] = (),
    width: int = DEFAULT_WIDTH,
    prefix: str = "next_",
) -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the next row in ``(order_col, *tiebreak)`` order.

    Rows whose ``order_col`` is NULL are left out, as an ordered window would put them
    first and they carry no position in the sequence.
    """
    return _shift(df, order_col, value_cols, tiebreak, width, prefix, forward=True)


def with_previous(
    df: DataFrame,
    order_col: str,
    value_cols: Sequence[str],
    tiebreak: Sequence[str] = (),
    width: int = DEFAULT_WIDTH,
    prefix: str = "previous_",
) -> DataFrame:
    """Add ``prefix + c`` holding ``c`` of the previous row in order."""
    return _shift(df, order_col, value_cols, tiebreak, width, prefix, forward=False)


def _shift(df, order_col, value_cols, tiebreak, width, prefix, forward):
    carried = list(dict.fromkeys(value_cols))
    b = _bucketed(df.where(F.col(order_col).isNotNull()), order_col, width)
    w = Window.partitionBy(_B).orderBy(*_order(order_col, tiebreak))
    shift = F.lead if forward else F.lag
    inner = b.select(
        "*",
        *[shift(F.col(c)).over(w).alias(prefix + c) for c in carried],
        shift(F.lit(1)).over(w).isNull().alias("__edge_row"),
        (F.lag if forward else F.lead)(F.lit(1)).over(w).isNull().alias("__far_edge_row"),
    )
    # The row at the far edge of each bucket (the first one for LEAD, the last for LAG)
    # is what the neighbouring bucket's edge row reaches across to.
    far = inner.where("__far_edge_row").select(_B, F.struct(*[F.col(c).alias("v_" + c) for c in carried]).alias("edge"))
    neighbour = (F.lead if forward else F.lag)("edge").over(Window.orderBy(_B))
    summary = far.select(_B, neighbour.alias("__edge"))
    patched = inner.join(F.broadcast(summary), _B, "left")
    fixed = [
        F.when(F.col("__edge_row"), F.col("__edge.v_" + c)).otherwise(F.col(prefix + c)).alias(prefix + c)
        for c in carried
    ]
    return patched.select(*[F.col(c) for c in df.columns], *fixed)


def with_running_sum(
    df: DataFrame,
    order_col: str,
    value_col: str,
    out_col: str,
    tiebreak: Sequence[str] = (),
    width: int = DEFAULT_WIDTH,
    inclusive_peers: bool = True,
) -> DataFrame:
    """Add the running sum of ``value_col`` from the lowest ``order_col`` (NULL counts 0).

    With ``inclusive_peers`` every row sums all rows whose ``order_col`` is at most
    its own, so rows that share an order value share a total.
    """
    b = _bucketed(df.where(F.col(order_col).isNotNull()), order_col, width)
    v = F.coalesce(F.col(value_col), F.lit(0))
    if inclusive_peers:
        w = Window.partitionBy(_B).orderBy(order_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    else:
        w = (
            Window.partitionBy(_B)
            .orderBy(*_order(order_col, tiebreak))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
    inner = b.withColumn("__within", F.sum(v).over(w))
    totals = b.groupBy(_B).agg(F.sum(v).alias("__total"))
    sw = Window.orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(_B, F.coalesce(F.sum("__total").over(sw), F.lit(0)).alias("__offset"))
    patched = inner.join(F.broadcast(offsets), _B, "left")
    return patched.select(*[F.col(c) for c in df.columns], (F.col("__within") + F.col("__offset")).alias(out_col))
