"""Licence notices in texts: fixed phrases, and an exact set-similarity join with notice templates."""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.batches import stored
from chainlake.llm.words import count_words, flat

# Phrases that name a licence by themselves, as words, with the label each gives.
PHRASES = {"apache license version 2": "apache-2", "cc by nc": "cc-by-nc", "under the mit license": "mit"}

# Notices: label, text, the words that name the licence, and words that make it another one.  A stretch of
# text matches if it has enough of a notice's different words, in any order, all naming ones and none of the last.
TEMPLATES = [
    ("apache-2", "Licensed under the Apache License, Version 2.0", "apache 2", ""),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution binary", ""),
    ("cc-by", "This work is licensed under a Creative Commons Attribution International License", "commons attribution license", "noncommercial sharealike noderivatives"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc", "sa nd"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial International License", "commons noncommercial license", "sharealike noderivatives"),
    ("cc-by-nc-sa", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike International License", "commons noncommercial sharealike", ""),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike International License", "attribution sharealike", "noncommercial"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3", "gnu general public license", "lesser affero"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu general public", "lesser affero"),
    ("mit", "Released under the MIT License", "mit license", ""),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission granted charge copy", ""),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2", ""),
    ("mpl-2", "Licensed under the Mozilla Public License, Version 2.0", "mozilla 2", ""),
]
CONTAINMENT = 0.8
# A notice's words may spread over so many times its length, for names and other words put in.
SPREAD = 1.5


def words_of(text: str) -> set[str]:
    return set(re.sub(r"[^0-9a-z]+", " ", text.lower()).split())


def matching_blocks(docs: DataFrame, templates: list[tuple[str, str, str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Every place with at least that share of a template's words close together: doc_id, block, label, containment.

    The naming words have to be among them, so a notice does not pass for that of another licence.
    Close together means in a run of SPREAD times the template's number of words; line breaks do not
    count.  Blocks are twice as long as the longest such run and overlap by half, so that every run lies
    whole in some block.

    The join is exact.  Words that no template has cannot add to an overlap and are left out first.
    The others are ordered from the rarest in all texts to the most frequent, so a block and a
    template that overlap enough share a word among the first few of both (prefix filter); blocks
    with too few words (length filter) and words that come too late for enough common ones to follow
    (positional filter) are dropped before the words are compared.
    """
    spark = docs.sparkSession
    sets = [(label, words_of(text)) for label, text, *_ in templates]
    needed = [math.ceil(containment * len(words) - 1e-9) for _, words in sets]
    vocabulary = sorted(set().union(*(words for _, words in sets)))
    runs = [int(SPREAD * len(re.findall("[0-9a-z]+", text.lower()))) for _, text, *_ in templates]
    step = max(runs)
    texts = docs.where("text is not null and doc_id is not null").select("doc_id", F.split(flat(F.col("text")), " ").alias("all"))
    own = lambda order, words: F.array_intersect(F.array(*map(F.lit, order)), words)
    # Outer explodes keep Spark from filtering on the arrays first, which would compute them twice.
    counted = texts.select(F.explode_outer(own(vocabulary, F.col("all"))).alias("word")).groupBy("word").count()
    # At most one row for each word of the templates.
    frequency = {r.word: r["count"] for r in counted.collect()}
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))

    entries = []
    texts_of = lambda words: F.array(*map(F.lit, sorted(words_of(words)))).cast("array<string>")
    for (label, words), need, run, (*_, named, others) in zip(sets, needed, runs, templates):
        ranked = sorted(words, key=order.index)
        for i, word in enumerate(ranked[: len(ranked) - need + 1]):
            entries.append(F.struct(
                F.lit(word).alias("word"), F.lit(i).alias("i"), F.lit(label).alias("label"),
                F.lit(need).alias("need"), F.lit(run).alias("run"), F.array(*map(F.lit, ranked)).alias("template"),
                texts_of(named).alias("named"), texts_of(others).alias("others"),
            ))
    # The templates are an argument, not data, so their size does not grow with the corpus.
    index = F.broadcast(spark.range(1).select(F.inline(F.array(*entries))))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - step, F.lit(1)), F.lit(step))
    cut = texts.select("doc_id", F.posexplode_outer(F.transform(starts, lambda i: F.slice("all", i, 2 * step))).alias("block", "part"))
    blocks = cut.select("doc_id", "block", "part", own(order, F.col("part")).alias("words"))
    prefix = F.slice("words", F.lit(1), F.greatest(F.size("words") - (min(needed) - 1), F.lit(0)))
    rest = lambda at, words: F.size(words) - F.col(at)

    def common(words):
        """How many of the template's words are here; none if one that names the licence is missing."""
        named = F.size(F.array_except("named", words)) == 0
        return F.when(named & ~F.arrays_overlap("others", words), F.size(F.array_intersect(words, "template"))).otherwise(0)

    return (
        blocks.select("doc_id", "block", "part", "words", F.posexplode_outer(prefix).alias("j", "word")).join(index, "word")
        .where((rest("j", "words") >= F.col("need")) & (rest("i", "template") >= F.col("need")))
        .where(F.size(F.array_intersect("words", "template")) >= F.col("need"))
        .withColumn("common", F.array_max(F.transform(
            F.sequence(F.lit(1), F.size("part")), lambda i: common(F.slice("part", i, F.col("run")))
        )))
        .where("common >= need")
        .select("doc_id", "block", "label", (F.col("common") / F.size("template")).alias("containment"))
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences named in every document, one row each.

    Columns: doc_id, n_words, n_base (places of PHRASES), first_word and last_word (where the first
    and last of them start, in words from 0, else null), base_labels, labels (with those of notices
    found), score (1 with a phrase, else the largest containment of a template found, else 0).
    Labels are sorted and joined by commas.  Null and empty texts have no words.  Rows that repeat a
    doc_id are all returned and share the labels of notices found.  Other columns are ignored.
    """
    phrase = f"(?<= )(?:{'|'.join(PHRASES)})(?= )"
    padded = docs.select("doc_id", F.concat(F.lit(" "), flat(F.col("text")), F.lit(" ")).alias("t"))
    has = {p: F.contains("t", F.lit(f" {p} ")) for p in PHRASES}
    some = F.lit(False)
    for found in has.values():
        some = some | found
    index = lambda before: (F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit(""))) - 1).cast("long")
    first = F.regexp_extract("t", f"(?s)^(.*?){phrase}", 1)
    last = F.regexp_extract("t", f"(?s)^(.*){phrase}", 1)
    base = padded.select(
        "doc_id", count_words(F.trim("t")).alias("n_words"),
        F.when(some, F.regexp_count("t", F.lit(phrase))).otherwise(0).cast("long").alias("n_base"),
        F.when(some, index(first)).alias("first_word"), F.when(some, index(last)).alias("last_word"),
        F.array_compact(F.array(*(F.when(found, F.lit(PHRASES[p])) for p, found in has.items()))).alias("base"),
    )
    found = stored(matching_blocks(docs), "licence-blocks").groupBy("doc_id").agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("best")
    )
    text = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return base.join(found, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", text("base").alias("base_labels"),
        text(F.concat("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )
