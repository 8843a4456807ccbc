"""Perplexity under a character n-gram model with modified Kneser-Ney smoothing, and quality bands.

Every character stands for itself, so the model grows with the writing of the corpus.  Spark counts the
n-grams of all texts and works out their probabilities by grouping and joining.  A text is scored with the model
that its own n-grams are part of, so an n-gram found in one document only gets no probability of its own, only
that of its shorter ending: otherwise a text like no other would read easily.

The frequent n-grams are sent to every task as sorted arrays.  The others, rare by definition, are collected for each
document and joined with the rest of the model.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.batches import BROADCAST_ROWS, stored, text_slices

ORDER = 4
# A language's band is its median log perplexity and so many robust standard deviations to each side.
LOWER, UPPER = 5.0, 5.0
LEAST_WORDS = 50
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOL = re.compile(r"[#*$%&|<>]")
_SIGNS_ONLY = re.compile(r"(?<!\S)[^\w\s]+(?!\S)")
# The characters of an n-gram of the highest order, the oldest first.
CHARS = [f"c{i}" for i in range(ORDER)]
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def characters_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The ORDER characters ending at each character of the texts, and the number of its text.

    A character is its code point plus one; a text starts after ORDER - 1 zeros.
    """
    points = [np.frombuffer((t or "").encode("utf-32-le", "surrogatepass"), "<u4") for t in texts]
    sizes = np.array([len(p) for p in points], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    flat = np.concatenate([np.zeros(0, "<u4"), *points]).astype(np.uint64) + np.uint64(1)
    place = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    chars = np.zeros((ORDER, len(flat)), np.uint64)
    for back in range(min(ORDER, len(flat))):
        chars[ORDER - 1 - back, back:] = np.where(place[back:] >= back, flat[: len(flat) - back], 0)
    return chars, owner


def keys_of(chars: np.ndarray) -> np.ndarray:
    """A 64-bit key for each n-gram: three characters take 63 bits, which are spread before the last one is added."""
    return (((chars[0] << np.uint64(42) | chars[1] << np.uint64(21) | chars[2]) * _SPREAD) + chars[3]).view(np.int64)


def count_ngrams(docs: DataFrame) -> DataFrame:
    """(key, characters, n, low, high): the n-grams over all texts with the least and greatest ``row`` they occur in."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            chars, owner = characters_of(part.column("text").to_pylist())
            if not len(owner):
                continue
            keys = keys_of(chars)
            order = np.argsort(keys, kind="stable")
            starts = np.flatnonzero(np.diff(keys[order], prepend=keys[order[0]] - 1))
            ends = np.append(starts[1:], len(order))
            first, rows = order[starts], part.column("row").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[first]), *(pa.array(c[first].astype(np.int32)) for c in chars), pa.array(ends - starts),
                 pa.array(rows[owner[first]]), pa.array(rows[owner[order[ends - 1]]])],
                ["key", *CHARS, "n", "low", "high"],
            )

    schema = f"key long, {', '.join(f'{c} int' for c in CHARS)}, n long, low long, high long"
    return docs.select("row", "text").mapInArrow(count, schema).groupBy("key", *CHARS).agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))


def _discounts(level: DataFrame) -> list[float]:
    """Discounts for counts of 1, 2 and 3 or more, from the numbers of n-grams with 1 to 4 occurrences."""
    found = {r.n: r["count"] for r in level.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = (max(1, found.get(i, 0)) for i in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    raw = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
    return [min(max(d, 0.1), i + 0.9) for i, d in enumerate(raw)]


def fit_model(counted: DataFrame) -> DataFrame:
    """(key, n, log_p): the log probability of the last character of every counted n-gram after the others.

    Lower orders count in how many different contexts an n-gram occurs, not how often.
    """
    levels = [counted]
    for order in range(ORDER - 1, 0, -1):
        shorter = levels[-1].groupBy(*CHARS[-order:]).agg(F.count(F.lit(1)).alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
        levels.append(stored(shorter, "shorter-ngrams"))
    lower = None
    for order, level in enumerate(reversed(levels), 1):
        chars = CHARS[-order:]
        one, two, more = _discounts(level)
        cut = F.when(F.col("low") == F.col("high"), F.col("n")).when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        level = level.withColumn("cut", cut.cast("double"))
        after = level.groupBy(*chars[:-1]).agg(F.sum("n").alias("total"), F.sum("cut").alias("rest"), F.count(F.lit(1)).alias("kinds"))
        if lower is None:
            level = level.crossJoin(F.broadcast(after)).withColumn("below", 1 / F.col("kinds"))
        else:
            level = level.join(after, chars[:-1]).join(lower, chars[1:])
        p = (F.col("n") - F.col("cut") + F.col("rest") * F.col("below")) / F.col("total")
        lower = level.select(*chars, p.alias("below")) if order < ORDER else level.select("key", "n", F.log(p).alias("log_p"))
    return lower


def frequent(model: DataFrame, most: int = BROADCAST_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and log probabilities of the n-grams above the least count that leaves at most ``most`` of them."""
    least, kept = 1, 0
    # Counts are told apart by their number of binary digits, so few rows come to the driver.
    for r in model.groupBy(F.length(F.bin("n")).alias("digits")).count().orderBy(F.desc("digits")).collect():
        kept += r["count"]
        if kept > most:
            least = 1 << r.digits
            break
    table = model.where(F.col("n") >= least).select("key", F.col("log_p").cast("float")).toArrow()
    keys, logs = table.column("key").to_numpy(), table.column("log_p").to_numpy()
    place = np.argsort(keys)
    return keys[place], logs[place]


def text_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, their characters, signs, repeated lines, and words in three-word windows found twice or more."""
    text = text or ""
    words = _WORD.findall(text)
    lines = [x for x in text.split("\n") if _WORD.search(x)]
    repeated = 0
    three = list(zip(words, words[1:], words[2:]))
    if len(set(three)) < len(three):
        times, until = Counter(three), 0
        for i, w in enumerate(three):
            if times[w] > 1:
                repeated += i + 3 - max(i, until)
                until = i + 3
    return len(words), sum(map(len, words)), len(_SYMBOL.findall(text)), len(lines) - len(set(lines)), repeated


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, known: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Per document: row, doc_id, lang, the counts of its text, the words that its perplexity is spread over, the log
    probability of its frequent n-grams, and the keys of the others."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, logs = shared.value
        for part in text_slices(batches):
            texts = part.column("text").to_pylist()
            counts = np.array([text_counts(t) for t in texts], np.int64).reshape(-1, 5)
            chars, owner = characters_of(texts)
            wanted = keys_of(chars)
            at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
            seen = keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)
            total = np.bincount(owner[seen], logs[at[seen]], len(texts)).astype(np.float64)
            others = np.concatenate([[0], np.cumsum(np.bincount(owner[~seen], minlength=len(texts)))]).astype(np.int32)
            # Signs between words weigh on the words, or else lists would read easier than prose.
            words = np.maximum(counts[:, 0] - [len(_SIGNS_ONLY.findall(t or "")) for t in texts], counts[:, 0] > 0)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), part.column("doc_id"), part.column("lang"), *map(pa.array, counts.T), pa.array(words), pa.array(total),
                 pa.ListArray.from_arrays(pa.array(others), pa.array(wanted[~seen]))],
                ["row", "doc_id", "lang", *COUNTS, "words", "log_p", "others"],
            )

    return docs.select("row", "doc_id", "lang", "text").mapInArrow(
        score, f"row long, doc_id long, lang string, {', '.join(f'{c} long' for c in COUNTS)}, words long, log_p double, others array<long>"
    )


def with_perplexity(measured: DataFrame, model: DataFrame) -> DataFrame:
    """Add the n-grams that :func:`measure` left over; log_perplexity is per word, and null without one."""
    left = measured.where(F.size("others") > 0).select("row", F.explode("others").alias("key")).groupBy("row", "key").agg(F.count(F.lit(1)).alias("times"))
    rest = left.join(model.select("key", F.col("log_p").alias("p")), "key").groupBy("row").agg(F.sum(F.col("times") * F.col("p")).alias("more"))
    whole = -(F.col("log_p") + F.coalesce("more", F.lit(0.0))) / F.col("words")
    return measured.drop("others").join(rest, "row", "left").select(
        "doc_id", "lang", *COUNTS, F.when(F.col("words") > 0, whole).alias("log_perplexity")
    )


def quality_rules(docs: DataFrame, lower: float = LOWER, upper: float = UPPER, least_words: int = LEAST_WORDS,
                  most: int = BROADCAST_ROWS) -> DataFrame:
    """Keep documents whose perplexity lies within their language's band.

    Per document: doc_id, the counts of its text, base_failed (under ``least_words`` words, or over half
    of them in repeated three-word windows), log_perplexity and kept.  The model is counted over all
    texts, and the bands are set by all documents that pass the base rules.  A null language is a
    language of its own.  Texts without a word have no perplexity and are not kept.  Rows that repeat
    a doc_id are all returned.  Other columns are ignored.  At most ``most`` n-grams are sent to every task.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    # Numbered by place, as ids may repeat; the numbers only tell rows apart within one read.
    docs = docs.select("doc_id", "lang", "text", F.monotonically_increasing_id().alias("row"))
    model = stored(fit_model(stored(count_ngrams(docs), "character-ngrams")), "character-model")
    measured = with_perplexity(stored(measure(docs, frequent(model, most)), "text-measures"), model)
    measured = stored(measured.withColumn("base_failed", failed), "text-perplexity")
    sound = measured.where("not base_failed and log_perplexity is not null")
    middle = sound.groupBy("lang").agg(F.percentile_approx("log_perplexity", F.array(F.lit(0.16), F.lit(0.5), F.lit(0.84)), 10_000).alias("q"))
    bands = middle.select(
        F.col("lang").alias("band_lang"), (F.col("q")[1] - lower * (F.col("q")[2] - F.col("q")[0]) / 2 - 1e-3).alias("low"),
        (F.col("q")[1] + upper * (F.col("q")[2] - F.col("q")[0]) / 2 + 1e-3).alias("high"),
    )
    inside = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        "doc_id", *COUNTS, "base_failed", "log_perplexity", (~F.col("base_failed") & inside).alias("kept")
    )
