"""Text quality by a linear classifier over n-gram indicators scaled by naive Bayes log-count ratios."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from chainlake.llm.batches import labelled_sample, text_slices
from chainlake.llm.near_dedup import list_array
from chainlake.llm.shingles import CACHED_WORDS, WordHashes, mix

# Labelled documents the classifier is fitted on, chosen by hash over all that may be used.
TRAINING_ROWS = 8_000
BUCKETS = 1 << 18
COST, EPOCHS = 0.1, 12
# An n-gram counts if so many training documents have it.
LEAST_DOCS = 5
_EDGE = re.compile(r"^(\W*)(.*?)(\W*)$", re.S)


class Shapes(WordHashes):
    """Word to the hash of its shape: case, length class and the signs at its ends."""

    def __missing__(self, word: str) -> int:
        before, core, after = _EDGE.match(word).groups()
        case = "A" if core.isupper() and len(core) > 1 else "a" if core.islower() else "Aa" if core[:1].isupper() else "0" if core else ""
        size = len(core).bit_length()
        shape = f"{before[-3:]}{case}{size}{after[:3]}"
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(shape.encode("utf-8", "surrogatepass"))
        return value


def indicators(text: str | None, words: WordHashes, shapes: Shapes) -> np.ndarray:
    """Buckets of the n-grams that a text has: single words, runs of one to three shapes, and repeats."""
    parts = (text or "").split()
    if not parts:
        return np.zeros(0, np.int32)
    plain = words.of(parts)
    shape = shapes.of(parts)
    same = np.zeros(len(parts), np.uint64)
    same[1:] = plain[1:] == plain[:-1]
    shape = mix(shape + same)
    two = mix(shape[1:] ^ (shape[:-1] << np.uint64(1)))
    three = mix(two[1:] ^ (shape[:-2] << np.uint64(2)))
    lines = [x for x in text.split("\n") if x.strip()]
    repeats = np.uint64(8 * (len(lines) - len(set(lines))) // len(lines)) if lines else np.uint64(0)
    found = np.concatenate([plain, shape, two, three, mix(np.array([repeats + np.uint64(11)]))])
    return np.unique((found >> np.uint64(20)).astype(np.int64) & (BUCKETS - 1)).astype(np.int32)


def fit(rows: list[np.ndarray], labels: np.ndarray, seed: int = 3) -> dict:
    """Fit on indicator rows with labels 0 and 1: log-count ratios, then a hinge loss by dual coordinate descent.

    Every fifth row is left out of the descent and calibrates the score.
    """
    y = np.where(labels == 1, 1.0, -1.0)
    have = [np.bincount(np.concatenate([r for r, s in zip(rows, y) if s == side] or [np.zeros(0, int)]), minlength=BUCKETS) for side in (1, -1)]
    ratio = np.log((have[0] + 1) / (have[0] + 1).sum()) - np.log((have[1] + 1) / (have[1] + 1).sum())
    ratio[have[0] + have[1] < LEAST_DOCS] = 0
    data = [(r[ratio[r] != 0], ratio[r[ratio[r] != 0]]) for r in rows]
    data = [(i, x / max(np.sqrt(x @ x), 1e-9)) for i, x in data]
    weights, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    # Both classes weigh the same in total.
    cap = COST * len(y) / 2 / np.where(y > 0, max(1, (y > 0).sum()), max(1, (y < 0).sum())) * 10
    learn = [i for i in range(len(rows)) if i % 5]
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        for i in rng.permutation(learn):
            at, x = data[i]
            gradient = y[i] * (weights[at] @ x + bias) - 1
            new = min(max(alpha[i] - gradient / 2, 0.0), cap[i])  # every row has norm 1, and 1 for the bias
            step = (new - alpha[i]) * y[i]
            if step:
                alpha[i] = new
                weights[at] += step * x
                bias += step
    rest = [i for i in range(len(rows)) if i % 5 == 0]
    margin = np.array([weights[data[i][0]] @ data[i][1] + bias for i in rest])
    slope, shift = _calibrate(margin, labels[rest]) if len(rest) else (1.0, 0.0)
    return {"ratio": ratio.astype(np.float32), "weights": (weights * ratio).astype(np.float32), "bias": bias, "slope": slope, "shift": shift}


def _calibrate(margin: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the labels on the margin, by Newton's method with a little ridge."""
    x, w = np.stack([margin, np.ones(len(margin))], 1), np.array([1.0, 0.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w = w - np.clip(np.linalg.solve(hessian, x.T @ (p - labels) + 1e-2 * w), -5, 5)
    return float(w[0]), float(w[1])


def score_rows(rows: list[np.ndarray], model: dict) -> np.ndarray:
    """Score between 0 and 1 of each indicator row."""
    out = np.empty(len(rows))
    for i, r in enumerate(rows):
        out[i] = model["weights"][r].sum(dtype=np.float64) / max(np.sqrt(np.square(model["ratio"][r], dtype=np.float64).sum()), 1e-9)
    return 1 / (1 + np.exp(-np.clip(model["slope"] * (out + model["bias"]) + model["shift"], -30, 30)))


def train(docs: DataFrame, labels: DataFrame, allowed, rows: int = TRAINING_ROWS) -> dict:
    """Fit on a bounded sample of labelled texts; ``labels`` has doc_id and quality, ``allowed`` is a condition on it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shapes = WordHashes(), Shapes()
        for part in text_slices(batches):
            found = [indicators(t, words, shapes) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([list_array(np.concatenate(found), np.array(list(map(len, found)))), part.column("label")], ["found", "label"])

    sample = labelled_sample(docs, labels, "quality", allowed, rows).mapInArrow(read, "found array<int>, label int").toArrow()
    found = [np.asarray(x.values, np.int32) for x in sample.column("found")]
    order = sorted(range(len(found)), key=lambda i: found[i].tobytes())
    return fit([found[i] for i in order], sample.column("label").to_numpy()[order])


def score_quality(docs: DataFrame, model: dict) -> DataFrame:
    """Per document: doc_id and score (0 to 1, higher: likelier good), from the whole text.

    Null and blank texts have no n-grams and get the score of an even margin.  Rows that repeat a
    doc_id are all returned.  Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shapes = WordHashes(), Shapes()
        for part in text_slices(batches):
            rows = [indicators(t, words, shapes) for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score_rows(rows, shared.value))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")
