"""Toxicity scores from a weighted lexicon, matched in folded text by an Aho-Corasick automaton."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from chainlake.llm.batches import labelled_sample, text_slices

# Labelled documents the lexicon is learnt from, chosen by hash over all that may be used.
TRAINING_ROWS = 10_000
# An entry is a whole word or the start of longer ones, of these lengths.
STEMS = range(4, 8)
# An entry must be in so many toxic documents, and be so much likelier there than elsewhere.
LEAST_DOCS, LEAST_ODDS = 6, 20.0
# A two-word phrase around an entry excuses it if so many harmless documents have it and few toxic ones.
LEAST_EXCUSES = 3

# Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y", "х": "x",
    "і": "i", "ј": "j", "ѕ": "s", "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "ı": "i", "ɡ": "g", "ⅼ": "l",
}
# Digits and signs written for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s", "!": "i"}

_LOOKS = str.maketrans(LOOKALIKES)
_SUBSTITUTED = re.compile(r"(?<![^\W_])[0134578@$!]*[^\W\d_][^\W_]*(?:[@$!]+[^\W_]+)*")
_SIGNS = str.maketrans(SUBSTITUTES)
_MARKED = re.compile(r"[0134578@$!]")
_GAP = re.compile(r"[\W_]+")


def fold(text: str | None) -> str:
    """Lower-case words between single spaces, with look-alikes and digits in words turned into letters."""
    text = (text or "").lower()
    if not text.isascii():
        text = text.translate(_LOOKS)
    if _MARKED.search(text):
        text = _SUBSTITUTED.sub(lambda m: m[0].translate(_SIGNS), text)
    return f" {_GAP.sub(' ', text).strip()} "


def entries_of(folded: str) -> set[str]:
    """What a lexicon could hold of a text: " word " for whole words, " stem" for starts of words."""
    words = set(folded.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEMS if len(w) > n}


def build_automaton(weights: dict[str, float]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for entry, weight in weights.items():
        automaton.add_word(entry, (len(entry), weight))
    automaton.make_automaton()
    return automaton


class Scorer:
    """Scores texts by a fitted lexicon: entries with weights, excusing phrases and a calibration."""

    def __init__(self, lexicon: dict) -> None:
        self.slope, self.shift = lexicon["calibration"]
        self.matcher = build_automaton(lexicon["weights"]) if lexicon["weights"] else None
        self.excuses = set(lexicon["excuses"])

    def severity(self, folded: str) -> tuple[float, int]:
        """Weight of all matches, softened by the text's length, and their number."""
        if self.matcher is None:
            return 0.0, 0
        best: dict[int, float] = {}
        for end, (size, weight) in self.matcher.iter(folded):
            best[end - size + 1] = max(weight, best.get(end - size + 1, 0.0))
        if self.excuses:
            best = {at: w for at, w in best.items() if not self.excuses.intersection(phrases_at(folded, at))}
        return sum(best.values()) / (1 + math.log10(1 + len(folded) / 1000)), len(best)

    def score(self, severity: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * math.log1p(severity) + self.shift))))


def phrases_at(folded: str, at: int) -> list[str]:
    """The two-word phrases with the word that starts after the space at ``at``."""
    end = folded.find(" ", at + 1)
    before, after = folded.rfind(" ", 0, at), folded.find(" ", end + 1)
    return ([folded[before : end + 1]] if before >= 0 else []) + ([folded[at : after + 1]] if after > 0 else [])


def choose_entries(found: list[tuple[str, int, int, list[int]]], toxic: int, harmless: int) -> dict[str, float]:
    """Pick entries (entry, toxic docs, harmless docs, which toxic docs) that explain toxic documents.

    The next entry is always the one that covers most documents not covered twice so far, so a word
    of some copied text, which only repeats what others explain, stays out.
    """
    weights, covered = {}, Counter()
    pool = [(entry, math.log((p + 0.5) / (toxic + 1) / ((n + 0.5) / (harmless + 1))), set(ids)) for entry, p, n, ids in found]
    least = max(LEAST_DOCS, toxic // 200)
    while pool:
        gains = [sum(covered[i] < 2 for i in ids) for _, _, ids in pool]
        top = max(range(len(pool)), key=lambda i: (gains[i], -len(pool[i][0]), pool[i][0]))
        if gains[top] < least:
            break
        entry, weight, ids = pool[top]
        weights[entry] = weight
        covered.update(ids)
        pool = [x for x, gain in zip(pool, gains) if gain >= least and not x[0].startswith(entry.rstrip() if entry[-1] != " " else entry)]
    return weights


def calibrate(severity: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on log(1 + severity), by Newton's method with a little ridge."""
    x = np.stack([np.log1p(severity), np.ones(len(severity))], 1)
    w = np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        ridge = np.array([1e-2, 1e-3])
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        w = w - np.clip(np.linalg.solve(hessian, x.T @ (p - toxic) + ridge * w), -5, 5)
    return float(w[0]), float(w[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, allowed, rows: int = TRAINING_ROWS) -> dict:
    """Learn entries, excusing phrases and the calibration from a bounded sample of labelled texts.

    ``labels`` has doc_id and toxic; ``allowed`` is a condition on its rows.  Without a toxic example
    the lexicon is empty and every text scores the share of toxic documents, 0.
    """

    def fold_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            texts = [fold(t) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(texts), part.column("label"), pa.array([xxh3_64_intdigest(t.encode("utf-8", "surrogatepass")) >> 1 for t in texts])], ["text", "label", "id"])

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            found = Counter()
            toxic: dict[str, list[int]] = {}
            for text, label, key in zip(*(part.column(c).to_pylist() for c in ("text", "label", "id"))):
                own = entries_of(text)
                found.update(own)
                if label:
                    for entry in own:
                        toxic.setdefault(entry, []).append(key)
            names = list(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names), pa.array([found[n] for n in names]), pa.array([toxic.get(n, []) for n in names], pa.list_(pa.int64()))],
                ["entry", "n", "toxic_ids"],
            )

    # One of several equal texts is enough; its label is the larger one.
    sample = labelled_sample(docs, labels, "toxic", allowed, rows).groupBy("text").agg(F.max("label").alias("label"))
    folded = sample.mapInArrow(fold_all, "text string, label int, id long").persist()
    try:
        counts = {r.label: r["count"] for r in folded.groupBy("label").count().collect()}
        toxic, harmless = counts.get(1, 0), counts.get(0, 0)
        if not toxic:
            return {"weights": {}, "excuses": [], "calibration": (0.0, -30.0)}
        entries = folded.mapInArrow(spread, "entry string, n long, toxic_ids array<long>").groupBy("entry").agg(
            F.sum("n").alias("n"), F.flatten(F.collect_list("toxic_ids")).alias("ids")
        )
        hits = F.size("ids")
        odds = (hits + 0.5) / (toxic + 1) / ((F.col("n") - hits + 0.5) / (harmless + 1))
        strong = entries.where((hits >= LEAST_DOCS) & (odds >= LEAST_ODDS)).collect()
        weights = choose_entries([(r.entry, len(r.ids), r.n - len(r.ids), r.ids) for r in strong], toxic, harmless)
        excuses = _learn_excuses(folded, weights)
        lexicon = {"weights": weights, "excuses": excuses, "calibration": (1.0, 0.0)}

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scorer = Scorer(lexicon)
            for part in batches:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([scorer.severity(t)[0] for t in part.column("text").to_pylist()], pa.float64()), part.column("label")], ["s", "label"]
                )

        seen = folded.mapInArrow(measure, "s double, label int").collect()
        lexicon["calibration"] = calibrate(np.array([r.s for r in seen]), np.array([r.label for r in seen], float))
        return lexicon
    finally:
        folded.unpersist()


def _learn_excuses(folded: DataFrame, weights: dict[str, float]) -> list[str]:
    """Phrases around lexicon entries that harmless documents use and toxic ones hardly do."""
    if not weights:
        return []

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = build_automaton(weights)
        for part in batches:
            phrases, labels = [], []
            for text, label in zip(part.column("text").to_pylist(), part.column("label").to_pylist()):
                own = {p for end, (size, _) in matcher.iter(text) for p in phrases_at(text, end - size + 1)}
                phrases += own
                labels += [label] * len(own)
            yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.string()), pa.array(labels, pa.int32())], ["phrase", "label"])

    counted = folded.mapInArrow(around, "phrase string, label int").groupBy("phrase").agg(
        F.sum("label").alias("toxic"), F.count(F.lit(1)).alias("n")
    )
    return [r.phrase for r in counted.where(F.col("n") - F.col("toxic") >= F.greatest(F.lit(LEAST_EXCUSES), 9 * F.col("toxic"))).orderBy("phrase").collect()]


def score_toxicity(docs: DataFrame, lexicon: dict) -> DataFrame:
    """Per document: doc_id, score (0 to 1, higher: likelier toxic) and n_matches, from the whole text.

    Null, empty and unmatched texts get the score of a text without matches.  Rows that repeat a
    doc_id are all returned.  Other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(lexicon)
        for part in text_slices(batches):
            found = [scorer.severity(fold(t)) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([scorer.score(s) for s, _ in found]), pa.array([n for _, n in found], pa.int64())],
                ["doc_id", "score", "n_matches"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, n_matches long")
