"""Classes of similar items from banded signatures, without comparing all pairs of a large bucket."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.batches import checkpointed, stored
from chainlake.llm.shingles import PARITY_BITS

# Members of one bucket that one task sorts; larger buckets are dealt over several tasks.
BUCKET_ROWS = 20_000


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links (a, b): one row (item, group), group the least item.

    Every round gives each item the least label among its neighbours and then the label of its
    label, so chains shorten by half; rounds end when nothing changes.
    """
    both = checkpointed(
        links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    )
    labels = checkpointed(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("item"), F.least("a", "m").alias("group")))
    while True:
        near = (
            both.join(labels.select(F.col("item").alias("b"), "group"), "b")
            .groupBy(F.col("a").alias("item")).agg(F.min("group").alias("near"))
        )
        lower = labels.join(near, "item").select("item", F.col("group").alias("old"), F.least("group", "near").alias("label"))
        heads = labels.select(F.col("item").alias("label"), F.col("group").alias("head"))
        step = checkpointed(
            lower.join(heads, "label").select("item", F.least("label", "head").alias("group"), (F.least("label", "head") != F.col("old")).alias("moved"))
        )
        labels = step.select("item", "group")
        if step.where("moved").isEmpty():
            return labels


def _first_pairs(bands: DataFrame) -> DataFrame:
    """Each item with the next one and with the most central one of its bucket.

    The order of a bucket differs from band to band.  The most central item is the one whose buckets
    are fullest: that of a text with many altered copies, which may be less like each other.
    """
    sizes = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    shared = stored(bands.join(sizes, "band"), "shared-buckets")
    dealt = shared.select(
        "band", "item", F.xxhash64("item", "band").alias("turn"),
        F.pmod(F.xxhash64("band", "item"), F.ceil(F.col("n") / BUCKET_ROWS)).alias("part"),
    )
    order = Window.partitionBy("band", "part").orderBy("turn", "item")
    following = dealt.select("item", F.lead("item").over(order).alias("other")).where("other is not null")
    weights = shared.groupBy("item").agg(F.sum("n").alias("weight"))
    central = shared.where("n > 2").join(weights, "item").groupBy("band").agg(F.max(F.struct("weight", "item"))["item"].alias("other"))
    return following.unionByName(shared.join(central, "band").where("item != other").select("item", "other"))


def _ordered(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.least("item", "other").alias("a"), F.greatest("item", "other").alias("b")).distinct()


def _similar(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs whose sets have at least the threshold's Jaccard similarity."""
    common = F.size(F.array_intersect("x", "y"))
    joined = pairs.join(sets.select(F.col("item").alias("a"), F.col("codes").alias("x")), "a").join(
        sets.select(F.col("item").alias("b"), F.col("codes").alias("y")), "b"
    )
    return joined.where(common >= F.lit(threshold) * (F.size("x") + F.size("y") - common) - 1e-9).select("a", "b")


def unlikely_distance(similarity: float, coordinates: int) -> float:
    """Bits in which sketches of that many one-byte coordinates differ for fewer than one similar pair in a billion."""
    apart = 1 - similarity  # a coordinate differs so often, and then in four of its bits, with variance two
    return coordinates * 4 * apart + 6 * math.sqrt(coordinates * (18 * apart - 16 * apart * apart))


def _bits_apart(column: str, numbers: int) -> Column:
    """In how many bits an array of 64-bit numbers differs from the other row's."""
    apart = F.lit(0)
    for i in range(numbers):
        apart = apart + F.bit_count(F.get(column, F.lit(i)).bitwiseXOR(F.get(f"other_{column}", F.lit(i))))
    return apart


def similar_groups(signed: DataFrame, sets_of: Callable[[DataFrame], DataFrame], threshold: float, coordinates: int) -> DataFrame:
    """Group items that are linked by pairs of at least ``threshold`` similarity sharing a band.

    ``signed`` has (item, bands, sketch) for each distinct item, the sketch of ``coordinates`` bytes; ``sets_of`` returns (item, codes, parity) for
    a table of items.  Items without a partner are left out of the result.

    First each member of a bucket is compared with a neighbour, in another order for every band, and
    with the bucket's most central member, which joins nearly every family into one group.  Then only pairs of one bucket that are still
    in different groups are taken, if their sketches differ no more than those of similar items do and their parities do not
    prove that they are unlike; so families never yield all their pairs, nor do unlike texts with a common passage.
    """
    bands = signed.select("item", F.explode("bands").alias("band"))
    first = stored(_ordered(_first_pairs(bands)), "candidate-pairs")
    items = first.select(F.explode(F.array("a", "b")).alias("item")).distinct()
    sets = stored(sets_of(items), "shingle-sets")
    links = stored(_similar(first, sets, threshold), "similar-pairs")
    groups = components(links)

    # Buckets are taken as (band, group, item); an item without a link is a group of its own.
    placed = bands.join(items, "item").join(groups, "item", "left").select("band", "item", F.coalesce("group", "item").alias("group"))
    mixed = placed.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high").select("band")
    looks = signed.select("item", "sketch", "bands").join(sets.select("item", F.size("codes").alias("n"), "parity"), "item")
    rest = stored(placed.join(mixed, "band").join(looks, "item"), "mixed-buckets")
    right = rest.select("band", *(F.col(c).alias(f"other_{c}") for c in ("item", "group", "sketch", "bands", "n", "parity")))
    # A pair that shares several buckets is taken in the first of them.
    once = F.get(F.array_intersect("bands", "other_bands"), F.lit(0)) == F.col("band")
    # Similar sets differ in no more codes than this.
    most = F.lit((1 - threshold) / (1 + threshold)) * (F.col("n") + F.col("other_n")) + 1e-9
    near = (
        (F.col("group") < F.col("other_group")) & (F.abs(F.col("n") - F.col("other_n")) <= most)
        & (_bits_apart("parity", PARITY_BITS // 64) <= most)
        & (_bits_apart("sketch", math.ceil(coordinates / 8)) <= unlikely_distance(threshold, coordinates))
    )
    met = rest.withColumnRenamed("band", "bucket").join(right, (F.col("bucket") == F.col("band")) & near & once)
    untested = _ordered(met.withColumnRenamed("other_item", "other")).join(first, ["a", "b"], "left_anti")
    more = stored(_similar(untested, sets, threshold), "similar-pairs")
    return groups if more.isEmpty() else components(links.unionByName(more))
