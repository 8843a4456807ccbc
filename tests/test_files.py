"""A zone of JSON files in every layout reads into the same tables as the landed rows."""

import os
import tempfile

from chainlake.plans.warehouse import Warehouse
from chainlake.session import prepare
from chainlake.sources import files
from tests import golden as G
from tests.compare import rows


def _write(root, key, text):
    path = os.path.join(root, key)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_documents_lines_and_broken_files(spark):
    prepare(spark)
    root = tempfile.mkdtemp(prefix="zone-", dir="/tmp")
    b, r, c = G.docs()
    # two blocks as single compact files, one indented, one inside a JSON Lines file
    _write(root, G.block_key(0), b[0][2])
    _write(root, G.block_key(1), G.block_body(1, "indented"))
    _write(root, "blocks/batch-0001.jsonl", b[2][2] + "\n" + b[3][2] + "\n")
    # receipts all in one JSON Lines file, codes one per file in both dialects
    _write(root, "transaction_receipts/part-0.jsonl", "\n".join(x[2] for x in r) + "\n")
    for key, _, body in c:
        _write(root, key, body)
    # made-up broken files: a truncated document and a JSON null
    _write(root, "blocks/block_0000390010.json", '{"hash":"0x1","number"')
    _write(root, "blocks/block_0000390011.json", "null")
    zone = files.open_file_zone(spark, root)
    from_files = Warehouse(zone)
    from_rows = Warehouse(G.zone(spark, b, r, c))
    for model in ("fct_blocks", "fct_transactions", "dim_addresses", "daily_metrics", "contract_usage"):
        assert rows(getattr(from_files, model).collect()) == rows(getattr(from_rows, model).collect()), model
    keys = {x.object_key for x in zone.block_docs.select("object_key").collect()}
    assert G.block_key(2) in keys and G.block_key(3) in keys and "blocks/block_0000390010.json" in keys


def test_written_documents_read_back(spark):
    prepare(spark)
    root = tempfile.mkdtemp(prefix="zone-", dir="/tmp")
    b, r, c = G.docs("indented")
    schema = "object_key string, landed_at timestamp, body string"
    docs = spark.createDataFrame(b + r + c, schema)
    files.write_documents(docs, root)
    zone = files.open_file_zone(spark, root)
    from_files = Warehouse(zone)
    from_rows = Warehouse(G.zone(spark, b, r, c))
    assert rows(from_files.blocks_metrics.collect()) == rows(from_rows.blocks_metrics.collect())
