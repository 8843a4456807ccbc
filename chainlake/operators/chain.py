"""Fork resolution: the canonical version at every height, by parent links from the top.

At height n the canonical version is the parent of the canonical version at n+1, or,
when n+1 has none, the version at n that landed last.  That is a scan from the top
height downward whose state is one hash.  It runs in parallel over fixed-width height
buckets: each bucket is scanned once for every state it can receive from the bucket
above (no canonical version, or one of the few versions at the height just above it),
then a pass over the per-bucket summary, one row per bucket and incoming state,
picks the state each bucket actually receives, and the matching scan is kept.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainlake.session import shared_dir

DEFAULT_WIDTH = 1 << 16
NO_STATE = ""

_SCAN_SCHEMA = T.StructType(
    [
        T.StructField("bucket", T.LongType()),
        T.StructField("option", T.StringType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("canonical", T.BooleanType()),
        T.StructField("bottom_pick", T.StringType()),
        T.StructField("is_summary", T.BooleanType()),
    ]
)


def _scan_bucket(width: int):
    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        bucket = int(pdf["bucket"].iloc[0])
        top = (bucket + 1) * width - 1
        bottom = bucket * width
        own = pdf[~pdf["boundary"]]
        above = pdf[pdf["boundary"]]
        by_height: dict[int, list[tuple[str, str]]] = {}
        # versions at each height, last landed first (hash breaks exact ties)
        ordered = own.sort_values(["block_number", "landed_at", "block_hash"], ascending=[False, False, False])
        for h, hsh, parent in zip(ordered["block_number"], ordered["block_hash"], ordered["parent_hash"]):
            by_height.setdefault(int(h), []).append((hsh, parent))
        heights = sorted(by_height, reverse=True)
        options = [(NO_STATE, None)] + [(h, p) for h, p in zip(above["block_hash"], above["parent_hash"])]
        out = []
        for option, parent in options:
            # state: does the height above have a canonical version, and whose parent is it
            has_above = option != NO_STATE
            expected = parent
            previous = top + 1
            bottom_pick = None
            for h in heights:
                if h != previous - 1:
                    has_above = False
                versions = by_height[h]
                pick, pick_parent = None, None
                if not has_above:
                    pick, pick_parent = versions[0]
                elif isinstance(expected, str):
                    for hsh, parent_hash in versions:
                        if hsh == expected:
                            pick, pick_parent = hsh, parent_hash
                for hsh, _ in versions:
                    out.append((bucket, option, hsh, h, hsh == pick, None, False))
                has_above, expected = pick is not None, pick_parent
                previous = h
                if h == bottom:
                    bottom_pick = pick
            out.append((bucket, option, None, None, None, bottom_pick, True))
        return pd.DataFrame(out, columns=[f.name for f in _SCAN_SCHEMA.fields])

    return scan


_CHOICE_SCHEMA = T.StructType([T.StructField("bucket", T.LongType()), T.StructField("option", T.StringType())])


def _choose(pdf: pd.DataFrame) -> pd.DataFrame:
    """Walk the buckets from the top and pick the state each one receives."""
    pdf = pdf.sort_values("bucket", ascending=False)
    picks = {(int(b), o): p for b, o, p in zip(pdf["bucket"], pdf["option"], pdf["bottom_pick"])}
    rows = []
    previous_bucket, previous_option = None, None
    for b in sorted({int(x) for x in pdf["bucket"]}, reverse=True):
        option = NO_STATE
        if previous_bucket is not None and previous_bucket == b + 1:
            pick = picks.get((previous_bucket, previous_option))
            option = pick if isinstance(pick, str) and pick else NO_STATE
        rows.append((b, option))
        previous_bucket, previous_option = b, option
    return pd.DataFrame(rows, columns=["bucket", "option"])


def canonical_versions(versions: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Mark the canonical version at each height.

    ``versions`` has one row per block hash: ``block_hash, block_number, parent_hash,
    landed_at`` (its last landing).  Returns ``block_hash, block_number, canonical,
    canonical_hash``.  Each bucket task holds at most ``width`` heights of versions;
    the choice pass holds one row per non-empty bucket and incoming state, a table
    bounded by the height range over ``width``, never by the row count.
    """
    v = versions.select(
        "block_hash", "block_number", "parent_hash", "landed_at",
        F.floor(F.col("block_number") / F.lit(width)).cast("bigint").alias("bucket"),
        F.lit(False).alias("boundary"),
    )
    # Versions at the lowest height of a bucket are also the incoming states of the bucket below.
    edge = v.where(F.pmod(F.col("block_number"), F.lit(width)) == 0).select(
        "block_hash", "block_number", "parent_hash", "landed_at",
        (F.col("bucket") - F.lit(1)).alias("bucket"), F.lit(True).alias("boundary"),
    )
    scans = v.unionByName(edge).groupBy("bucket").applyInPandas(_scan_bucket(width), _SCAN_SCHEMA)
    # Both the summary and the marks read the scans: keep one durable copy of them.
    shared_dir(versions.sparkSession)
    scans = scans.checkpoint(eager=True)
    summary = scans.where("is_summary").select("bucket", "option", "bottom_pick")
    chosen = summary.withColumn("__all", F.lit(0)).groupBy("__all").applyInPandas(_choose, _CHOICE_SCHEMA)
    out = scans.where(~F.col("is_summary")).join(F.broadcast(chosen), ["bucket", "option"], "left_semi")
    per_height = out.groupBy("block_number").agg(F.max(F.when(F.col("canonical"), F.col("block_hash"))).alias("canonical_hash"))
    return out.join(per_height, "block_number", "left").select(
        "block_hash", "block_number", "canonical", "canonical_hash"
    )
