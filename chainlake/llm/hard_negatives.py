"""Hard negatives: rows of another label that lie almost as close to an anchor as its positives do.

Vectors are scaled to integers, so every inner product is exact.  Products are taken several at a time:
the components of some candidates, shifted to be non-negative, go into separate fields of one wide
integer.  Multiplied by an anchor's component and summed over all components, each field holds one
candidate's product, because the fields are wide enough never to run into each other.

Anchors and candidates meet in blocks of bounded size, dealt out by the hash of their ids.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.batches import stored

# Rows of a block of candidates or anchors, and anchors multiplied at once.
BLOCK, TILE = 8192, 256
# Integers below 2**53 are exact in a double, which numpy multiplies fastest.
DOUBLE_BITS = 53
# Fields of a Python integer, for components too large for that.
WIDE_FIELDS = 16


def packed_products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The exact inner product of every anchor with every row, for matrices of integers."""
    if max(int(abs(m).max(initial=0)) for m in (anchors, rows)) >= 1 << 24:
        anchors, rows = anchors.astype(object), rows.astype(object)
    low, floor = anchors.min(initial=0), rows.min(initial=0)
    a, r = anchors - low, rows - floor
    width = max(1, (a.shape[1] * int(a.max(initial=0)) * int(r.max(initial=0))).bit_length())
    fields = DOUBLE_BITS // width or WIDE_FIELDS
    kind = np.float64 if width <= DOUBLE_BITS else object
    padded = np.concatenate([r, np.zeros((-len(r) % fields, r.shape[1]), r.dtype)]).astype(object if kind is object else np.int64)
    packed = sum(padded[k::fields] << (width * k) for k in range(fields))
    total = a.astype(kind) @ packed.T.astype(kind)
    total = total if kind is object else total.astype(np.int64)
    out = np.stack([(total >> (width * k)) & ((1 << width) - 1) for k in range(fields)], axis=2).reshape(len(a), -1)[:, : len(r)]
    # Undo the shifts: (a + low)(r + floor) = ar + floor a + low r + low floor, summed over the components.
    return out + floor * a.sum(axis=1)[:, None] + low * r.sum(axis=1) + a.shape[1] * low * floor


def first_scores(scores: np.ndarray, allowed: np.ndarray, size: int) -> np.ndarray:
    """Places of the ``size`` highest allowed scores, equal ones in the order of the array."""
    places = np.flatnonzero(allowed)
    found = scores[places]
    if len(places) > size:
        keep = found >= np.partition(found, len(found) - size)[len(found) - size]
        places, found = places[keep], found[keep]
    return places[np.argsort(-found, kind="stable")[:size]]


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(lists), width), np.int64)
    lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _meet(anchors: DataFrame, rows: DataFrame, blocks: int, parts: int, choose: Callable, names: list[str]) -> DataFrame:
    """Run ``choose`` on every anchor and the products of each block of rows; it gives tuples of long values."""

    def one_block(asked: pa.Table, searched: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if len(asked) and len(searched):
            searched = searched.sort_by("vec_id")
            width = max(int(np.diff(t["vector"].combine_chunks().offsets.to_numpy()).max()) for t in (asked, searched))
            matrix, ids, labels = _matrix(searched["vector"], width), searched["vec_id"].to_numpy(), searched["label"].to_numpy()
            for start in range(0, len(asked), TILE):
                tile = asked.slice(start, TILE)
                for anchor, scores in zip(tile.drop_columns("vector").to_pylist(), packed_products(_matrix(tile["vector"], width), matrix)):
                    found += choose(anchor, scores, ids, labels)
        columns = list(zip(*found)) or [()] * len(names)
        return pa.table({n: pa.array(map(int, c), pa.int64()) for n, c in zip(names, columns)})

    def dealt(df: DataFrame, own: str, number: int, other: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("vec_id"), F.lit(number))
        return df.withColumn(own, place).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>")))

    asked = dealt(anchors, "block", blocks, "part", parts).groupBy("block", "part")
    # Anchors are rows too: new names tell the two sides apart.
    rows = rows.select(*(F.col(c).alias(c) for c in ("vec_id", "label", "vector")))
    searched = dealt(rows, "part", parts, "block", blocks).groupBy("block", "part")
    return asked.cogroup(searched).applyInArrow(one_block, ", ".join(f"{n} long" for n in names))


def scaled_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id, label, vector``: each component times ``scale``, rounded down to an integer.

    Rows with a null id, label or vector, or with a null or non-finite component, are left out.  Of rows
    with the same id the smallest by label and vector stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    row = F.struct(F.col("label").cast("long").alias("label"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    return usable.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row")).select("vec_id", "row.label", "row.vector")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """For each anchor and positive the first ``negatives`` rows whose score lies in a band below the positive's.

    ``vectors`` has vec_id, embedding and label (see ``scaled_vectors``); ``is_anchor`` is a condition on
    vec_id and label.  A score is the inner product with the anchor; higher scores come first, equal ones
    by smaller vec_id.  The positives of an anchor are its first ``positives`` other rows of the same
    label.  A negative has another label and least * positive <= 100 * negative <= most * positive.  Anchors
    without a positive, and positives without a negative, have no rows.  Vectors of different lengths
    are compared as if the shorter one ended in zeros.  A score beyond 64 bits is an error.
    """
    rows = stored(scaled_vectors(vectors), "scaled-vectors")
    anchors = rows.where(is_anchor)
    parts, blocks = rows.count() // BLOCK + 1, anchors.count() // BLOCK + 1

    def near(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        places = first_scores(scores, (labels == anchor["label"]) & (ids != anchor["vec_id"]), positives)
        return [(anchor["vec_id"], ids[p], scores[p]) for p in places]

    def below(anchor: dict, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> list[tuple]:
        other, out = labels != anchor["label"], []
        for positive in anchor["positives"]:
            score = positive["positive_score"]
            band = (scores >= -(-least * score // 100)) & (scores <= most * score // 100)
            out += [(anchor["vec_id"], positive["positive_id"], score, ids[p], scores[p]) for p in first_scores(scores, other & band, negatives)]
        return out

    def leading(df: DataFrame, group: list[str], score: str, row: str, size: int) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc(score), row)
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)

    found = _meet(anchors, rows, blocks, parts, near, ["anchor_id", "positive_id", "positive_score"])
    chosen = leading(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")
    )
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = _meet(anchors.join(chosen, "vec_id"), rows, blocks, parts, below, names)
    ranked = leading(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
