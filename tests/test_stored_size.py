"""Stored tables of hex text take little more than the bytes that the text stands for."""

import os
import random

from chainlake.plans.lakehouse import Lakehouse


def test_hex_text_is_stored_compactly(spark, tmp_path):
    rnd = random.Random(3)
    rows = [("0x" + rnd.randbytes(32).hex(),) for _ in range(20_000)]
    Lakehouse(spark, str(tmp_path)).write(spark.createDataFrame(rows, "tx_hash string").coalesce(1), "silver", "hashes")
    size = sum(os.path.getsize(tmp_path / "silver/hashes" / f) for f in os.listdir(tmp_path / "silver/hashes"))
    assert size < 1.25 * 32 * len(rows)
