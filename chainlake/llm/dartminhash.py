"""DartMinHash: weighted MinHash signatures from darts thrown at the elements of a set.

Every element throws darts at the plane of weight and rank: its darts arrive along the rank axis
with exponential gaps, once per unit of weight, and each dart falls on one of ``k`` coordinates.
All of this is decided by hashes of the element, so two sets that share an element see the same
darts.  A set of total weight W only looks at ranks below about k ln k / W, which holds a fixed
expected number of darts whatever its size; the earliest dart of each coordinate is its signature
there.  Two sets agree on a coordinate with probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from chainlake.llm.shingles import mix

_UNIT = np.uint64(0xD6E8FEB86659FD93)
_DART = np.uint64(0xA0761D6478BD642F)


def _throw(key, unit, limit, owner, k):
    """Earliest dart for each (owner, coordinate) below the owner's rank limit: slots and dart ids."""
    seed, rank, turn = mix(key + unit * _UNIT), np.zeros(len(key)), 0
    slots, ranks, darts = [], [], []
    while len(seed):
        turn += 1
        dart = mix(seed + np.array(turn, np.uint64).reshape(1) * _DART)
        rank = rank - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53)
        near = rank < limit
        seed, rank, limit, owner, dart = seed[near], rank[near], limit[near], owner[near], dart[near]
        dart = mix(dart)
        slots.append(owner * k + (dart % np.uint64(k)).astype(np.int64))
        ranks.append(rank)
        darts.append(dart)
    slots, ranks, darts = np.concatenate(slots), np.concatenate(ranks), np.concatenate(darts)
    order = np.argsort(ranks)
    order = order[np.argsort(slots[order], kind="stable")]
    slots = slots[order]
    first = np.ones(len(slots), bool)
    first[1:] = slots[1:] != slots[:-1]
    return slots[first], darts[order][first]


def signatures(key: np.ndarray, repeat: np.ndarray, owner: np.ndarray, sets: int, k: int) -> np.ndarray:
    """Signatures (sets x k) of multisets given as unit elements.

    ``key`` and ``repeat`` name an element and which of its copies it is, ``owner`` the set it is
    in, from 0.  A set without elements gets zeros.
    """
    out = np.zeros(sets * k, np.uint64)
    weight = np.bincount(owner, minlength=sets).astype(np.float64)
    open_sets, darts = weight > 0, k * (np.log(k) + 3.0)
    while open_sets.any():
        use = open_sets[owner]
        mine = owner[use]
        slots, found = _throw(key[use], repeat[use].astype(np.uint64), darts / weight[mine], mine, k)
        out[slots] = found
        # The few sets with a coordinate that no dart hit look at twice as many ranks.
        open_sets = open_sets & (np.bincount(slots // k, minlength=sets) < k)
        darts *= 2
    return out.reshape(sets, k)


def tuned_bands(similarity: float, recall: float, rows: int) -> int:
    """Fewest bands of ``rows`` coordinates with which a pair of that similarity meets as often as ``recall``."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each band of ``rows`` coordinates, which differs between bands."""
    out = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), bands)).copy()
    for i in range(rows):
        out = mix(out ^ signature[:, i : bands * rows : rows])
    return out.view(np.int64)
