"""Language identification by a bidirectional gated recurrent network over bytes, in numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainlake.llm.batches import hashed_sample, text_slices

UNKNOWN = "und"
UNITS = 16
# The network reads texts in windows of so many bytes, across words, signs and spaces.
WINDOW = 64
# Windows read at once: their states stay in the processor's cache.
READ_AT_ONCE = 1024
# The model is fitted on this many documents and windows, chosen by hash from all windows of their texts.
TRAINING_DOCS, TRAINING_WINDOWS = 3_000, 30_000
STEPS, BATCH, RATE = 400, 128, 0.01

_LETTER = re.compile(r"[^\W\d_]")
# Bytes that count when a text's positions are pooled: ASCII letters and all of longer characters.
IN_LETTERS = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])


def _run(byte, p, side, kept=None):
    """Hidden states (window, batch, units) of one direction; ``kept`` takes what back-propagation needs."""
    states = np.empty((*byte.shape, UNITS), np.float32)
    h = np.zeros((byte.shape[1], UNITS), np.float32)
    for column, state in zip(byte, states):
        gates = p[f"gates_{side}"].take(column, 0)
        gates += h @ p[f"inner_gates_{side}"]
        np.tanh(gates, out=gates)
        gates *= 0.5
        gates += 0.5
        keep, reset = gates[:, :UNITS], gates[:, UNITS:]
        u = h @ p[f"inner_new_{side}"]
        new = np.tanh(p[f"new_{side}"].take(column, 0) + reset * u)
        if kept is not None:
            kept.append((h, keep, reset, u, new))
        np.subtract(h, new, out=state)
        state *= keep
        state += new
        h = state
    return states


def _by_byte(byte, d):
    """Sums of the rows of ``d`` (window, batch, units) for each of the 256 bytes."""
    flat = byte.ravel()
    order = np.argsort(flat, kind="stable")
    found, first = np.unique(flat[order], return_index=True)
    out = np.zeros((256, d.shape[2]), np.float32)
    out[found] = np.add.reduceat(d.reshape(len(flat), -1)[order], first)
    return out


def _back(byte, p, side, kept, d_states):
    """Gradients of one direction by back-propagation through time."""
    inner_gates, inner_new = p[f"inner_gates_{side}"], p[f"inner_new_{side}"]
    d_gates = np.empty((*byte.shape, 2 * UNITS), np.float32)
    d_new = np.empty((*byte.shape, UNITS), np.float32)
    grads = {f"inner_gates_{side}": np.zeros_like(inner_gates), f"inner_new_{side}": np.zeros_like(inner_new)}
    carry = np.zeros_like(d_states[0])
    for i in reversed(range(len(byte))):
        h, keep, reset, u, new = kept[i]
        d = d_states[i] + carry
        d_new[i] = d * (1 - keep) * (1 - new * new)
        # Gates are half a tanh of half their input; the halves are in the weights.
        d_gates[i, :, :UNITS] = d * (h - new) * 2 * keep * (1 - keep)
        d_gates[i, :, UNITS:] = d_new[i] * u * 2 * reset * (1 - reset)
        d_u = d_new[i] * reset
        grads[f"inner_gates_{side}"] += h.T @ d_gates[i]
        grads[f"inner_new_{side}"] += h.T @ d_u
        carry = d * keep + d_gates[i] @ inner_gates.T + d_u @ inner_new.T
    return grads | {f"gates_{side}": _by_byte(byte, d_gates), f"new_{side}": _by_byte(byte, d_new)}


def _positions(byte, p, kept=(None, None)):
    """Language probabilities at every position (languages, window * batch), and both directions' states."""
    ahead, back = _run(byte, p, "a", kept[0]), _run(byte[::-1], p, "b", kept[1])[::-1]
    out = p["out_a"].T @ ahead.reshape(-1, UNITS).T + p["out_b"].T @ back.reshape(-1, UNITS).T + p["bias"][:, None]
    out -= out.max(0)
    np.exp(out, out=out)
    out /= out.sum(0)
    return out, ahead, back


def windows(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in rows of WINDOW bytes, the last of each text filled with zeros, and the text of each row."""
    raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    counts = [-(-len(r) // WINDOW) for r in raw]
    joined = b"".join(r.ljust(n * WINDOW, b"\0") for r, n in zip(raw, counts))
    return np.frombuffer(joined, np.uint8).reshape(-1, WINDOW), np.repeat(np.arange(len(texts)), counts)


def fit(byte: np.ndarray, languages: list[str], seed: int = 7) -> dict:
    """Train on windows with their documents' languages: every position in letters carries that label."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    near = lambda *shape: rng.normal(0, 0.15, shape).astype(np.float32)
    p = {"bias": np.zeros(len(names), np.float32)}
    for s in "ab":
        p |= {f"gates_{s}": near(256, 2 * UNITS), f"new_{s}": near(256, UNITS), f"out_{s}": near(UNITS, len(names))}
        p |= {f"inner_gates_{s}": near(UNITS, 2 * UNITS), f"inner_new_{s}": near(UNITS, UNITS)}
    target = np.array([names.index(x) for x in languages])
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, STEPS + 1) if len(names) > 1 else ():
        pick = rng.integers(0, len(target), BATCH)
        part, kept = byte[pick].T.astype(np.intp), ([], [])
        d, ahead, back = _positions(part, p, kept)
        d[np.tile(target[pick], WINDOW), np.arange(d.shape[1])] -= 1
        d *= IN_LETTERS[part].ravel() / max(1, IN_LETTERS[part].sum())
        d = d.astype(np.float32)
        grads = {"bias": d.sum(1), "out_a": (d @ ahead.reshape(-1, UNITS)).T, "out_b": (d @ back.reshape(-1, UNITS)).T}
        grads |= _back(part, p, "a", kept[0], (p["out_a"] @ d).T.reshape(ahead.shape))
        grads |= _back(part[::-1], p, "b", kept[1], (p["out_b"] @ d).T.reshape(ahead.shape)[::-1])
        for k, g in grads.items():  # Adam, with a rate that falls to zero
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            p[k] -= RATE * (1 - step / (STEPS + 1)) * first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return {"names": names, "weights": p}


def read(texts: list[str | None], model: dict) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its mean probability over all bytes in letters."""
    names, (byte, owner) = model["names"], windows(texts)
    pooled = np.zeros((len(names) + 1, len(texts)))
    for i in range(0, len(byte) if names else 0, READ_AT_ONCE):
        part = byte[i : i + READ_AT_ONCE].T.astype(np.intp)
        counted = IN_LETTERS[part]
        probs = _positions(part, model["weights"])[0].reshape(len(names), *part.shape)
        for total, values in zip(pooled, [*(probs * counted).sum(1), counted.sum(0)]):
            total += np.bincount(owner[i : i + READ_AT_ONCE], values, len(texts))
    known = [bool(names and _LETTER.search(t or "")) for t in texts]
    if not names:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    best = pooled[:-1].argmax(0)
    score = np.clip(pooled[best, np.arange(len(texts))] / np.maximum(pooled[-1], 1), 0, 1)
    return [names[b] if k else UNKNOWN for b, k in zip(best, known)], np.where(known, score, 0.0)


def train(docs: DataFrame, allowed=None, docs_limit: int = TRAINING_DOCS, windows_limit: int = TRAINING_WINDOWS) -> dict:
    """Fit the network on a bounded sample of the documents with a language, by text and lang alone.

    ``allowed`` is a condition on rows that may be learnt from.  Documents and windows are chosen by
    hash, so the sample is the same in every run and comes from whole texts.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (F.lit(True) if allowed is None else allowed))
    sample = hashed_sample(known.select("doc_id", "text", "lang"), docs_limit)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            byte, owner = windows(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in byte], pa.binary()), part.column("lang").take(pa.array(owner))], ["bytes", "lang"])

    rows = sample.select("text", "lang").mapInArrow(cut, "bytes binary, lang string").orderBy(F.xxhash64("bytes"), "bytes", "lang").limit(windows_limit).collect()
    return fit(np.frombuffer(b"".join(r["bytes"] for r in rows), np.uint8).reshape(-1, WINDOW), [r["lang"] for r in rows])


def identify(docs: DataFrame, model: dict) -> DataFrame:
    """Per document: doc_id, lang_pred and score (mean probability of that language over its letters).

    Null texts and texts without a letter are "und" with score 0, and so is all if the model was
    fitted on nothing.  Rows that repeat a doc_id are all returned.  Other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            names, scores = read(part.column("text").to_pylist(), model)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
