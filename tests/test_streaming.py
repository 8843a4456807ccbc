"""Streams of landings, stopped and restarted, end equal to the batch models and touch only what changed."""

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chainlake.plans.warehouse import Warehouse
from chainlake.session import prepare
from chainlake.sources.landing import LandingZone
from chainlake.streaming.incremental import merge_landings
from tests.compare import rows


def _files(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_merge_equals_full_rebuild_and_rewrites_only_what_changed(spark, data_root):
    prepare(spark)
    zone = LandingZone.open(spark, f"{data_root}/odd")
    folder = tempfile.mkdtemp(prefix="merge-", dir="/tmp")
    last = zone.block_docs.where("object_key like 'blocks/%'").orderBy(F.desc("object_key")).first().object_key
    early = zone.block_docs.where(F.col("object_key") != last)
    merge_landings(spark, folder, early, zone.receipt_docs)
    before = _files(folder)
    merged = merge_landings(spark, folder, zone.block_docs, zone.receipt_docs)
    assert rows(merged.collect()) == rows(Warehouse(zone).fct_transactions.collect())
    after = _files(folder)
    assert len({os.path.dirname(f) for f in after - before}) == 1
    merge_landings(spark, folder, zone.block_docs, zone.receipt_docs)
    assert _files(folder) == after
