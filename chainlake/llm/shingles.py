"""Hashes of word windows, as numpy arrays."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_64_intdigest

CACHED_WORDS = 400_000
# A hash is quick to take again, so few are kept.
HASHED_WORDS = 100_000
PARITY_BITS = 1024
_A = np.uint64(0x9E3779B97F4A7C15)
_B = np.uint64(0xBF58476D1CE4E5B9)
_C = np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser (splitmix64): near inputs give unrelated outputs."""
    x = x + _A
    x = (x ^ (x >> np.uint64(30))) * _B
    x = (x ^ (x >> np.uint64(27))) * _C
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Word to 64-bit hash, remembered up to HASHED_WORDS words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= HASHED_WORDS:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value

    def of(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` words; a shorter text is one window, an empty one none."""
    n = len(hashes)
    if n == 0:
        return hashes
    width = min(size, n)
    out = np.full(n - width + 1, np.uint64(width))
    for i in range(width):
        out = mix(out ^ hashes[i : n - width + 1 + i])
    return out


def whole(hashes: np.ndarray) -> int:
    """One signed 64-bit hash of a sequence of word hashes."""
    return int(np.uint64(xxh3_64_intdigest(hashes.tobytes())).view(np.int64))


def with_repeats(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingles with the number of equal ones before each, so that a multiset becomes a set."""
    s = np.sort(shingles)
    at = np.arange(len(s))
    first = np.ones(len(s), bool)
    first[1:] = s[1:] != s[:-1]
    return s, at - np.maximum.accumulate(np.where(first, at, 0))


def as_set(shingles: np.ndarray) -> np.ndarray:
    """Distinct 32-bit codes of a shingle multiset; their Jaccard similarity is the weighted one."""
    s, repeat = with_repeats(shingles)
    return np.unique((mix(s + repeat.astype(np.uint64) * _C) >> np.uint64(32)).astype(np.uint32)).view(np.int32)


def parities(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, PARITY_BITS bits as 64-bit numbers: whether an odd number of its codes falls on that bit.

    Two sets differ in at least as many codes as their parities differ in bits.
    """
    out = np.zeros((len(sets), PARITY_BITS // 64), np.int64)
    for i in range(0, len(sets), 1000):
        some = sets[i : i + 1000]
        owner = np.repeat(np.arange(len(some)), [len(s) for s in some])
        odd = np.bincount(owner * PARITY_BITS + (np.concatenate(some) & (PARITY_BITS - 1)), minlength=len(some) * PARITY_BITS) & 1
        out[i : i + 1000] = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(some), -1)
    return out
