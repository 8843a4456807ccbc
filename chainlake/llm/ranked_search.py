"""The best documents of a table for each query text, by exact integer BM25 scores.

Documents are read twice.  The first pass counts the words of the queries in every document.  The second
takes the counts in segments of some thousand documents.  A segment has a posting list for each word
and, over all lists, a range-maximum table: level j holds the highest impact among 2**j neighbours.  Two
entries then answer for any interval of documents how much a word adds there at most, and where.  A
query starts from the whole segment.  It takes the intervals whose summed answers are highest, scores
the document that adds most to each, splits the interval at that document, and ends when no interval
left can hold a better document than the ones found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chainlake.llm.batches import stored, text_slices

# Bytes of a text as words show them: A-Z lower-cased, every other ASCII byte but digits and letters a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
# Documents of a segment, a power of two.
POSITION_BITS = 12
SEGMENT = 1 << POSITION_BITS
# Queries looked up in one reading of the documents, so that the tables of their words stay small.
QUERY_BLOCK = 1_000
# Posting lists times intervals split at once.
SPLIT_CELLS = 20_000
# DuckDB SQL for the 20 best documents of each item of a table ``benchmark``, for tests.
SEARCH_SQL = (Path(__file__).parent / "sql" / "search_documents.sql").read_text()
COUNTS = "doc_id {}, words long, terms array<int>, times array<int>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts one after the other, and how many each text has; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2].to_pybytes()[ends[0] : ends[-1]] if ends[-1] > ends[0] else b""
    plain = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(data.translate(WORD_BYTES)))
    plain = pc.ascii_trim_whitespace(plain)
    words = pc.ascii_split_whitespace(plain)
    sizes = pc.list_value_length(words).to_numpy() - pc.equal(plain, "").to_numpy(zero_copy_only=False)
    found = words.flatten()
    return found.filter(pc.not_equal(found, "")), sizes.astype(np.int64)


def count_terms(docs: DataFrame, terms: list[str]) -> DataFrame:
    """For each document with a word: its number of words, which of ``terms`` it has, and how often."""
    known = pa.array(terms, pa.large_string())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, chars=4_000_000):
            words, sizes = split_words(part.column("text"))
            at = pc.index_in(words, value_set=known)
            doc = np.repeat(np.arange(len(sizes)), sizes)[at.is_valid().to_numpy(zero_copy_only=False)]
            pair, times = np.unique(doc * (len(terms) + 1) + at.drop_null().to_numpy(), return_counts=True)
            starts = np.searchsorted(pair, np.arange(len(sizes) + 1) * (len(terms) + 1))
            lists = [pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(x, pa.int32())) for x in (pair % (len(terms) + 1), times)]
            out = pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), *lists], ["doc_id", "words", "terms", "times"])
            yield out.filter(pa.array(sizes > 0))

    return docs.mapInArrow(count, COUNTS.format(docs.schema["doc_id"].dataType.simpleString()))


class Best:
    """The highest scores found so far for one query, at most ``size``; equal scores by smaller doc_id."""

    def __init__(self, size: int) -> None:
        self.size, self.scores, self.ids = size, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[: self.size]
        self.scores, self.ids = scores[order], ids[order]

    def beaten_by(self, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Which scores, for documents with these ids or greater ones, would still enter."""
        if len(self.ids) < self.size:
            return scores > 0
        return (scores > self.scores[-1]) | ((scores == self.scores[-1]) & (ids < self.ids[-1]))


class Segment:
    """Posting lists of at most SEGMENT documents with their range-maximum table.

    ``ids`` ascend; posting p says that term[p] adds impact[p] to the document at position doc[p].
    """

    def __init__(self, ids: np.ndarray, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, terms: int) -> None:
        self.ids = ids
        keys = (term.astype(np.int64) << POSITION_BITS) | doc
        order = np.argsort(keys)
        # One posting more, which no lookup matches, ends the arrays.
        self.keys, self.impact = np.append(keys[order], -1), np.append(impact[order], 0)
        self.starts = np.searchsorted(keys[order], np.arange(terms + 1) << POSITION_BITS)
        longest = max(1, int(np.diff(self.starts).max(initial=1)))
        level = (self.impact << POSITION_BITS) | (self.keys & (SEGMENT - 1))
        self.table = np.zeros((longest.bit_length(), len(level)), np.int64)
        self.table[0] = level
        for j in range(1, len(self.table)):
            half = 1 << (j - 1)
            self.table[j, :-half] = np.maximum(self.table[j - 1, :-half], self.table[j - 1, half:])
        self.level = np.frexp(np.arange(longest + 1))[1].clip(1) - 1

    def bounds(self, low: np.ndarray, high: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For intervals of posting lists: the most that a document there can score, and where to split."""
        level = self.level[high - low]
        top = np.maximum(self.table[level, low], self.table[level, high - (1 << level)])
        top[high == low] = 0
        added = (top >> POSITION_BITS) * weights
        return added.sum(axis=1), top[np.arange(len(top)), added.argmax(axis=1)] & (SEGMENT - 1)

    def search(self, terms: np.ndarray, weights: np.ndarray, best: Best) -> None:
        """Add the documents of this segment that belong to the best for a query."""
        low, high, first = self.starts[terms][None], self.starts[terms + 1][None], np.zeros(1, np.int64)
        bound, split = self.bounds(low, high, weights)
        most, step = max(1, SPLIT_CELLS // len(terms)), 4
        while True:
            open_ = best.beaten_by(bound, self.ids[np.minimum(first, len(self.ids) - 1)])
            low, high, first, bound, split = (x[open_] for x in (low, high, first, bound, split))
            if not len(bound):
                return
            taken = np.zeros(len(bound), bool)
            taken[np.argpartition(-bound, min(step, len(bound)) - 1)[:step]] = True
            step = min(2 * step, most)
            doc = split[taken]
            keys = (terms << POSITION_BITS) | doc[:, None]
            at = np.searchsorted(self.keys[:-1], keys)
            hit = self.keys[at] == keys
            best.add((self.impact[at] * hit * weights).sum(axis=1), self.ids[doc])
            new = np.concatenate([low[taken], at + hit]), np.concatenate([at, high[taken]]), np.append(first[taken], doc + 1)
            parts = (*new, *self.bounds(*new[:2], weights))
            low, high, first, bound, split = (np.concatenate([x[~taken], y]) for x, y in zip((low, high, first, bound, split), parts))


def _query_terms(texts: list[str]) -> tuple[list[str], list[tuple[np.ndarray, np.ndarray]]]:
    """The distinct words of some queries, and for each query which it has and how often."""
    words, sizes = split_words(pa.array(texts, pa.string()))
    words, ends = words.to_pylist(), np.append(0, np.cumsum(sizes))
    place = {w: i for i, w in enumerate(dict.fromkeys(words))}
    counts = [Counter(place[w] for w in words[a:b]) for a, b in zip(ends, ends[1:])]
    return list(place), [(np.array(list(c), np.int64), np.array(list(c.values()), np.int64)) for c in counts]


def _search_block(docs: DataFrame, queries: list, size: int) -> DataFrame:
    terms, asked = _query_terms([q.text or "" for q in queries])
    counted = stored(count_terms(docs, terms), "term-counts")
    total = counted.agg(F.count(F.lit(1)).alias("docs"), F.sum("words").alias("words")).first()
    number, length = total.docs, total.words or 0
    weights = np.full(len(terms), math.floor(1000 * math.log(2 * number + 2)), np.int64)
    for term, having in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * number + 2) / (2 * having + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(size) for _ in asked]
        for batch in batches:
            for start in range(0, batch.num_rows, SEGMENT):
                part = batch.slice(start, SEGMENT)
                ids = part.column("doc_id").to_numpy()
                order = np.argsort(ids, kind="stable")
                sizes = pc.list_value_length(part.column("terms")).to_numpy()
                doc = np.repeat(np.argsort(order), sizes)
                term, times = (part.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "times"))
                norm = np.repeat(75 + 25 * part.column("words").to_numpy() * number // length, sizes)
                impact = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm))
                segment = Segment(ids[order], term, doc, impact, len(terms))
                for (query, repeats), found in zip(asked, best):
                    if len(query):
                        segment.search(query, repeats, found)
        query = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        columns = [query, *(np.concatenate([getattr(b, c) for b in best]) for c in ("ids", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["query", "doc_id", "score"])

    spark = docs.sparkSession
    names = spark.createDataFrame([(i, q.item_id) for i, q in enumerate(queries)], "query long, item_id long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    found = counted.mapInArrow(search, "query long, doc_id long, score long").withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= size).join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, size: int = 20) -> DataFrame:
    """The ``size`` best documents for each query: ``item_id, rank, doc_id, score``.

    ``docs`` has doc_id and text, ``queries`` item_id and text.  Words are runs of digits, letters and
    characters beyond ASCII; only A-Z are lower-cased.  With N documents that have a word, L words in
    them, n words in one document, df documents that have a term and tf its places in the document, a
    term adds floor(1000 ln((2N+2)/(2df+1))) * (10**9 tf div (1000 tf + 12 m)) with m = 75 + 25 n N div L,
    once for each time the query has it.  Only scores above 0 count; equal scores go by smaller doc_id.

    Null texts have no words, and a query without a known word has no rows.  Equal queries count once;
    repeated documents are documents of their own.  Rows without doc_id are left out.  Queries are looked
    up in blocks of about QUERY_BLOCK, each in a reading of its own.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    queries = queries.select(F.col("item_id").cast("long"), "text").distinct()
    blocks = queries.count() // QUERY_BLOCK + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    out = [_search_block(docs, queries.where(block == b).orderBy("item_id", "text").collect(), size) for b in range(blocks)]
    for more in out[1:]:
        out[0] = out[0].unionByName(more)
    return out[0]
