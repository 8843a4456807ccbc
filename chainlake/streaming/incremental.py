"""Incremental merge of new landings into the transaction facts, one UTC day of landings at a time.

A landing is new if it is later than the stored document of its key, however late it arrives.  A stop
loses nothing: what was not merged is still new to the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlake.streaming.documents import KINDS, CurrentDocuments


def merge_landings(spark: SparkSession, folder: str, block_docs: DataFrame, receipt_docs: DataFrame) -> DataFrame:
    """Merge what is new into the documents under ``folder``; returns the transaction facts over them.

    A block landing replaces the earlier version of its key and that version's transactions; a receipt
    landing replaces the earlier one and with it the gas used.
    """
    documents = CurrentDocuments(spark, folder)
    day = F.to_date("landed_at")
    new = {kind: documents.newer(docs, kind) for kind, docs in zip(KINDS, (block_docs, receipt_docs))}
    days = {r.d for docs in new.values() for r in docs.select(day.alias("d")).distinct().collect()}
    for d in sorted(days):
        for kind, docs in new.items():
            documents.apply(docs.where(day == F.lit(d)), kind)
    return documents.models().fct_transactions
