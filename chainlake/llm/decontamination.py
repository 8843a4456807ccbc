"""Benchmark passages in training texts, found by spaced seeds and verified word by word."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainlake.llm.batches import checked_broadcast, stored
from chainlake.llm.words import flat

# Shorter passages are too short to tell.
LEAST_WORDS = 8
# A passage counts as leaked if this share of the words is equal in place, in a window of so many words
# or in the whole passage if it is shorter.
SHARE, WINDOW = 0.8, 20
# The places that a seed reads, from its first word on.  In every window of 8 to 20 words with that share
# of equal ones, whichever they are, one of these masks meets equal words only.
MASKS = ((0, 1, 2, 3), (0, 1, 3, 4))


def _seeds(table: DataFrame, key: str) -> DataFrame:
    """(key, n, at, seed): the hash of the words under each mask at every word of a text of ``n`` words; null where a mask ends beyond it.

    The outer explode keeps Spark from filtering on the seeds first, which would compute them twice.
    """
    hashed = table.select(key, F.transform(F.split(flat(F.col("text")), " "), lambda w: F.xxhash64(w)).alias("h"))

    def under(mask: tuple[int, ...]) -> Column:
        read = lambda x, i: F.xxhash64(F.lit(mask[-1]), x, *(F.get("h", i + step) for step in mask[1:]))
        return F.transform("h", lambda x, i: F.when(i + mask[-1] < F.size("h"), read(x, i)))

    each = hashed.select(key, F.size("h").alias("n"), F.posexplode_outer(F.concat(*map(under, MASKS))).alias("at", "seed"))
    return each.select(key, "n", (F.col("at") % F.col("n")).alias("at"), "seed")


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages that documents repeat, substituted words allowed, one row for each pair.

    Columns: doc_id, item_id, start (where the item's first word falls in the document; negative if the
    item's beginning is cut off), n_words (of the item), n_matched (equal words in place).  A pair counts if
    some 20 words in a row of the item have 16 equal ones in place, or 80 % of a shorter item; of several
    places the one with most equal words is given, the earliest of ties.  Case, punctuation and white space
    do not count.  Items under eight words are too short to tell and are not looked for, nor are null texts.
    Rows that repeat an id count as one text each and give one row together.  Rows without an id are
    ignored, and so are other columns.  No such pair is missed: see MASKS.
    """
    words = F.split(flat(F.col("text")), " ")
    sound = benchmark.where("item_id is not null and text is not null").where(F.size(words) >= LEAST_WORDS)
    seeds = stored(_seeds(sound, "item_id").where("seed is not null").withColumnRenamed("at", "item_at").distinct(), "benchmark-seeds")
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    hits = _seeds(texts, "doc_id").drop("n").join(checked_broadcast(seeds), "seed")
    placed = hits.select("doc_id", F.struct("item_id", (F.col("at") - F.col("item_at")).alias("start"), "n").alias("hit"))
    by_doc = stored(placed.groupBy("doc_id").agg(F.collect_set("hit").alias("hits")), "benchmark-hits")

    # Only the stretch beside each hit is compared, so a long text is not repeated for each of its hits.
    near = texts.join(checked_broadcast(by_doc), "doc_id").select("doc_id", words.alias("words"), "hits")
    stretch = F.transform("hits", lambda h: F.struct(
        h["item_id"].alias("item_id"), h["start"].alias("start"), h["n"].alias("n"),
        F.slice("words", F.greatest(h["start"], F.lit(0)) + 1, h["n"] + F.least(h["start"], F.lit(0))).alias("part"),
    ))
    items = sound.select("item_id", words.alias("item")).withColumn("n", F.size("item"))
    skipped = F.greatest(-F.col("start"), F.lit(0))
    same = F.zip_with("part", F.slice("item", skipped + 1, F.size("part")), lambda a, b: a == b)
    places = F.filter(F.transform(same, lambda x, i: F.when(x, i)), lambda i: i.isNotNull())
    compared = near.select("doc_id", F.inline_outer(stretch)).join(items, ["item_id", "n"]).select("doc_id", "item_id", "start", "n", places.alias("equal"))
    # A window holds enough equal words if an equal word and the one so many further on lie within it.
    needed = F.ceil(F.least("n", F.lit(WINDOW)) * SHARE).cast("int")
    dense = F.exists(F.transform("equal", lambda at, i: F.get("equal", i + needed - 1) - at < WINDOW), lambda x: F.coalesce(x, F.lit(False)))
    best = F.max(F.struct(F.size("equal").alias("n_matched"), (-F.col("start")).alias("before"), "n")).alias("best")
    return compared.where(dense).groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", (-F.col("best.before")).alias("start"), F.col("best.n").alias("n_words"), "best.n_matched"
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no benchmark passage; null texts, null ids and repeated rows stay."""
    return docs.join(checked_broadcast(stored(find_leaks(docs, benchmark).select("doc_id").distinct(), "leaking-documents")), "doc_id", "left_anti")
