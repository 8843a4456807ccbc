"""Reply classification, work lists and fetches over made-up reply logs."""

import datetime as dt
import json

from chainlake import jobs

T = dt.datetime(2024, 1, 3)
BLOCK_PARAMS = '["0x5f374",true]'


def _reply(i, method, params, status, body, seconds=0):
    return (i, 1, method, params, T + dt.timedelta(seconds=seconds), status, body)


def _block_result(number_hex, hash_):
    return json.dumps({"jsonrpc": "2.0", "id": 1, "result": {"hash": hash_, "number": number_hex, "transactions": []}})


def test_preview_run_prints_five_heights(spark, sf001, capsys):
    rows = jobs.elt_preview_run(spark, sf001).collect()
    shown = [line for line in capsys.readouterr().out.splitlines() if line.startswith("|") and "block_number" not in line]
    assert [int(line.split("|")[1]) for line in shown] == sorted(r.block_number for r in rows)[:5]
