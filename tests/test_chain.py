"""Fork resolution equals a sequential top-down scan, for any bucket width."""

import datetime as dt
import random

import pytest

from chainlake.operators.chain import canonical_versions


def _versions(seed):
    """Made-up versions: runs of heights with gaps, sibling forks and missing parents."""
    rnd = random.Random(seed)
    rows, parent_of_height = [], {}
    t0 = dt.datetime(2025, 2, 3)
    heights = [h for h in range(100, 260) if rnd.random() > 0.1]
    for h in heights:
        for k in range(1 + (rnd.random() < 0.2) + (rnd.random() < 0.05)):
            hsh = f"0x{h:06d}{k}"
            rows.append([hsh, h, None, t0 + dt.timedelta(seconds=rnd.randint(0, 10**6))])
    by_height = {}
    for r in rows:
        by_height.setdefault(r[1], []).append(r)
    for r in rows:
        below = by_height.get(r[1] - 1)
        if below and rnd.random() > 0.1:
            r[2] = rnd.choice(below)[0]
        else:
            r[2] = f"0xmissing{r[1]}"
    return [tuple(r) for r in rows]


def _sequential(rows):
    by_height = {}
    for hsh, n, parent, landed in rows:
        by_height.setdefault(n, []).append((hsh, parent, landed))
    canonical = {}
    above = None  # (exists, parent hash) of the canonical version at n + 1
    for n in range(max(by_height), min(by_height) - 1, -1):
        versions = by_height.get(n)
        if not versions:
            above = None
            continue
        if above is None:
            pick = max(versions, key=lambda v: (v[2], v[0]))
        else:
            pick = next((v for v in versions if v[0] == above), None)
        if pick:
            canonical[n] = pick[0]
        above = pick[1] if pick else None
    return canonical


@pytest.mark.parametrize("seed,width", [(1, 1), (2, 3), (3, 16), (4, 1 << 16)])
def test_matches_sequential_scan(spark, seed, width):
    rows = _versions(seed)
    df = spark.createDataFrame(rows, "block_hash string, block_number bigint, parent_hash string, landed_at timestamp")
    got = {r.block_hash: (r.canonical, r.canonical_hash) for r in canonical_versions(df, width).collect()}
    expected = _sequential(rows)
    assert len(got) == len(rows)
    for hsh, n, _, _ in rows:
        assert got[hsh] == (expected.get(n) == hsh, expected.get(n)), (hsh, n)
