"""The published daily table over several runs, stops and moved transactions.

All hand-made rows are made up for the tests (see tests/rows.py).
"""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import publish
from ledgerlens.plans.params import DEFAULTS
from ledgerlens.sources.storage import latest_commit, superseded_folders
from ledgerlens.sources.tables import Ledger
from tests.conftest import ODD, SF001
from tests.rows import OTHER, TRACKED, WALLET, logs, trade_payload, traces, txs


def rows(df):
    return [tuple(r) for r in df.collect()]


def until(ledger, day):
    early = F.unix_micros("inserted_timestamp") <= F.unix_micros(F.lit(f"{day} 12:34:56").cast("timestamp"))
    return replace(ledger, txs=ledger.txs.filter(early), traces=ledger.traces.filter(early), logs=ledger.logs.filter(early))


@pytest.mark.parametrize("folder", [SF001, ODD], ids=["sf0.001", "odd"])
def test_runs_and_stops_equal_a_single_run(spark, out_dir, folder, monkeypatch):
    ledger = Ledger.read(spark, folder)
    p = DEFAULTS.resolved(ledger)
    whole = rows(publish.publish_daily_ledger(spark, ledger, f"{out_dir}/whole", p.address, p.since))
    parts = f"{out_dir}/parts"
    monkeypatch.setattr(publish, "JOINED_FOLDERS", 2)

    def run(seen):
        return rows(publish.publish_daily_ledger(spark, seen, parts, p.address, p.since))

    def stop(*args):
        raise RuntimeError("stopped")

    for day in ("2023-08-20", "2023-08-21", "2023-10-05"):
        before = run(until(ledger, day))
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(publish, "commit", stop)
        run(ledger)
    assert rows(publish.read_daily_ledger(spark, parts)) == before
    assert run(ledger) == whole
    assert run(ledger) == whole and latest_commit(spark, parts).version == 4  # nothing new, nothing published
    assert len(latest_commit(spark, parts).paths) == 2  # the daily table and one folder of joined entries
    old = superseded_folders(spark, parts, keep=1)
    assert old and not set(old) & set(latest_commit(spark, parts).paths)


def test_late_rows_and_moved_calls_restate_their_days(spark, out_dir):
    def call(name, day, to, status, arrived):
        return (name, f"{day} 10:00:00", to, status, f"{arrived} 10:00:00", 0, 1, "0x")

    calls = [
        call("0x1", "2023-09-01", TRACKED, None, "2023-09-01"),
        call("0x2", "2023-09-02", TRACKED, "SUCCESS", "2023-09-02"),
        call("0x3", "2023-09-03", OTHER, "SUCCESS", "2023-09-03"),
        call("0x1", "2023-09-01", TRACKED, "FAIL", "2023-09-05"),  # its receipt
        call("0x2", "2023-09-02", OTHER, "SUCCESS", "2023-09-05"),  # goes elsewhere: its day has no row any more
        call("0x3", "2023-09-04", TRACKED, "SUCCESS", "2023-09-05"),  # comes here, on another day
        call("0x2", "2023-09-02", TRACKED, "FAIL", "2023-09-06"),  # and back again
    ]
    moves = [(1, "2023-09-01 10:00:00", WALLET, TRACKED, 2, "SUCCESS"), (2, "2023-09-04 10:00:00", TRACKED, WALLET, 1, "SUCCESS")]
    events = [(1, "2023-09-04 10:00:00", "Trade", trade_payload(eth=3, fee=1)), (2, "2023-09-05 10:00:00", None, None)]

    def run(n_calls, n_moves, n_events):
        ledger = Ledger(txs(spark, calls[:n_calls]), traces(spark, moves[:n_moves]), logs(spark, events[:n_events]), None)
        table = publish.publish_daily_ledger(spark, ledger, out_dir, TRACKED, DEFAULTS.since)
        return [(r.date.day, r.inflow, r.outflow, r.cumulative_balance, r.success, r.fail, r.volume, r.cumulative_fees) for r in table.collect()]

    assert run(0, 0, 0) == []
    assert run(3, 1, 0) == [(1, 2, 0, 2, 0, 0, 0, 0), (2, 0, 0, 2, 1, 0, 0, 0)]
    assert run(6, 2, 1) == [(1, 2, 0, 2, 0, 1, 0, 0), (4, 0, 1, 1, 1, 0, 3, 1)]
    assert run(7, 2, 2) == [(1, 2, 0, 2, 0, 1, 0, 0), (2, 0, 0, 2, 0, 1, 0, 0), (4, 0, 1, 1, 1, 0, 3, 1), (5, 0, 0, 1, 0, 0, 0, 1)]
