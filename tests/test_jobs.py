"""Jobs that write: curation, incremental merges, report sink, report sets and streams."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import balances, calls, jobs, trades
from ledgerlens.plans.params import DEFAULTS
from ledgerlens.sources import curate as curate_module
from ledgerlens.sources.curate import current_rows, merge_new_arrivals
from ledgerlens.sources.storage import latest_commit
from ledgerlens.sources.tables import Ledger, read_table, table_path
from ledgerlens.streaming import reports as streams
from tests.conftest import ODD, SF001, SF01
from tests.oracle import assert_same_rows

TABLES = ["chain_txs", "value_traces", "decoded_events"]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def arrival_batches(df, n: int):
    """Split a raw table into n slices by arrival time (bounds from the data itself)."""
    marks = (
        df.select(F.percentile_approx(F.unix_micros("inserted_timestamp"), [i / n for i in range(1, n)], 100000))
        .first()[0]
    )
    bounds = [None, *marks, None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        us = F.unix_micros("inserted_timestamp")
        if lo is not None:
            cond = cond & (us > lo)
        if hi is not None:
            cond = cond & (us <= hi)
        out.append(df.filter(cond))
    return out


@pytest.mark.parametrize("table", TABLES)
def test_curation_is_idempotent_under_copies(spark, out_dir, table):
    raw = read_table(spark, table_path(ODD, table), table)
    once = rows(current_rows(raw, table))
    doubled = rows(current_rows(raw.unionByName(raw.limit(50)), table))
    assert once == doubled
    first = rows(jobs.run_curate(spark, ODD, table, f"{out_dir}/{table}"))
    again = rows(jobs.run_curate(spark, ODD, table, f"{out_dir}/{table}"))  # a rerun replaces
    assert first == again == once


@pytest.mark.parametrize("table", TABLES)
def test_incremental_merge_equals_full_curation_after_a_stop(spark, out_dir, table, monkeypatch):
    raw = read_table(spark, table_path(SF001, table), table)
    batches = arrival_batches(raw, 3)
    table_dir = f"{out_dir}/merged_{table}"
    seen = batches[0]
    merge_new_arrivals(spark, seen, table, table_dir)
    seen = seen.unionByName(batches[1])

    # Stop between the data write and the commit: nothing becomes visible.
    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    before = latest_commit(spark, table_dir)
    monkeypatch.setattr(curate_module, "commit", stop)
    with pytest.raises(RuntimeError):
        merge_new_arrivals(spark, seen, table, table_dir)
    monkeypatch.undo()
    assert latest_commit(spark, table_dir) == before

    merge_new_arrivals(spark, seen, table, table_dir)
    seen = seen.unionByName(batches[2])
    merge_new_arrivals(spark, seen, table, table_dir)
    final = merge_new_arrivals(spark, seen, table, table_dir)  # nothing new: unchanged
    assert rows(final) == rows(current_rows(raw, table))


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_write_report_round_trip(spark, out_dir, fmt):
    expected = balances.run_tvl_daily(spark, SF001)
    path = f"{out_dir}/tvl_{fmt}"
    jobs.run_write_report(spark, SF001, DEFAULTS, fmt, path)
    back = jobs.run_write_report(spark, SF001, DEFAULTS, fmt, path)  # rewrite replaces
    assert back.schema == expected.schema
    assert_same_rows(back.collect(), back.columns, expected.collect(), expected.columns)


def test_trade_events_job_splits_quarantine(spark):
    df = jobs.run_trade_events(spark, SF01)
    direct = trades.run_trade_events(spark, SF01)
    assert df.schema == direct.schema
    assert_same_rows(df.collect(), df.columns, direct.collect(), direct.columns)
    assert df.filter(F.col("parse_ok").isNull() | ~F.col("parse_ok")).count() > 0


def test_quarantine_holds_broken_and_missing_payloads(spark, out_dir):
    direct = trades.run_trade_events(spark, ODD)
    _, good, bad = jobs.publish_trade_events(direct, out_dir)
    kept = spark.read.parquet(good)
    held = spark.read.parquet(bad)
    assert kept.filter(~F.col("parse_ok")).count() == 0 and kept.filter(F.col("parse_ok").isNull()).count() == 0
    assert held.filter(F.col("parse_ok")).count() == 0
    assert kept.count() + held.count() == direct.count()
    assert held.filter(F.col("parse_ok").isNull()).count() == direct.filter(F.col("parse_ok").isNull()).count()


def test_report_jobs_write_every_report(spark, out_dir):
    ledger = Ledger.read(spark, SF001)
    summary = {r["report"]: r["rows"] for r in jobs.contract_report_job(spark, ledger, f"{out_dir}/c").collect()}
    assert summary["tvl_daily"] == balances.run_tvl_daily(spark, SF001).count()
    assert summary["tx_daily_by_status"] == calls.run_tx_daily_by_status(spark, SF001).count()
    assert len(summary) == 16
    staged = spark.read.parquet(f"{out_dir}/c/tvl_daily")
    assert_same_rows(staged.collect(), staged.columns, balances.run_tvl_daily(spark, SF001).collect(),
                     staged.columns)
    own = {
        "trade_stats_daily": trades.run_trade_stats_daily,
        "volume_fees_hourly": trades.run_volume_fees_hourly,
        "volume_fees_daily": trades.run_volume_fees_daily,
        "volume_heatmap_local": trades.run_volume_heatmap_local,
    }
    for name, run in own.items():
        written, alone = spark.read.parquet(f"{out_dir}/c/{name}"), run(spark, SF001)
        assert_same_rows(written.collect(), written.columns, alone.collect(), alone.columns)
    weekly_summary = jobs.weekly_report_job(spark, ledger, f"{out_dir}/w").collect()
    assert {r["report"] for r in weekly_summary} == {
        "reporting_week_calendar", "volume_fees_weekly", "tvl_weekly_snapshot", "tvl_weekly_growth"
    }


def test_ledger_sql_runs_caller_text(spark):
    ledger = Ledger.read(spark, SF001)
    df = jobs.ledger_sql(
        spark, ledger,
        "WITH t AS (SELECT status, count(*) AS n FROM chain_txs GROUP BY status) "
        "SELECT sum(n) AS n FROM t",
    )
    assert df.first()["n"] == ledger.txs.count()


# ---- streams --------------------------------------------------------------------


def _arrival_slices(spark, folder: str, table: str, n: int) -> list:
    """A raw table cut into n slices in arrival order."""
    return arrival_batches(read_table(spark, table_path(folder, table), table), n)


def _append(slice_df, target: str) -> None:
    slice_df.coalesce(1).write.mode("append").parquet(target)


STREAM_CASES = [
    ("value_traces", streams.stream_tvl_daily, balances.run_tvl_daily, False),
    ("chain_txs", streams.stream_tx_daily_by_status, calls.run_tx_daily_by_status, False),
    ("decoded_events", streams.stream_trade_stats_daily, trades.run_trade_stats_daily, True),
    ("decoded_events", streams.stream_volume_fees_hourly, trades.run_volume_fees_hourly, True),
]


@pytest.mark.parametrize("table,stream_fn,batch_fn,with_since", STREAM_CASES,
                         ids=[c[1].__name__ for c in STREAM_CASES])
def test_stream_equals_batch_across_micro_batches_and_restart(spark, out_dir, table, stream_fn, batch_fn,
                                                              with_since):
    address = DEFAULTS.resolved(Ledger.read(spark, SF01)).address
    source = f"{out_dir}/source"
    slices = _arrival_slices(spark, SF01, table, 4)
    work = f"{out_dir}/work"
    args = (address, DEFAULTS.since) if with_since else (address,)
    for s in slices[:2]:
        _append(s, source)
    stream_fn(spark, source, *args, work, max_files_per_trigger=1)  # first run, then stop
    for s in slices[2:]:
        _append(s, source)
    final = stream_fn(spark, source, *args, work, max_files_per_trigger=1)  # restart from the checkpoint
    expected = batch_fn(spark, SF01)
    assert_same_rows(final.collect(), final.columns, expected.collect(), expected.columns)


def test_merge_follows_a_transaction_to_another_block_date(spark, out_dir):
    from tests.rows import OTHER, TRACKED, txs

    first = txs(spark, [
        ("0xa", "2023-08-10 23:59:00", TRACKED, None, "2023-08-11 00:00:05", None, None, "0x1"),
        ("0xb", "2023-08-10 10:00:00", OTHER, "SUCCESS", "2023-08-10 10:00:05", 0.1, 5, "0x1"),
    ])
    later = txs(spark, [
        # a later delivery names the next day's block and another recipient
        ("0xa", "2023-08-11 00:00:10", OTHER, "SUCCESS", "2023-08-11 00:01:00", 0.2, 7, "0x1"),
        ("0xb", "2023-08-10 10:00:00", TRACKED, "FAIL", "2023-08-11 00:02:00", 0.1, 5, "0x1"),
        ("0xc", "2023-08-12 10:00:00", TRACKED, "SUCCESS", "2023-08-12 10:00:05", 0.1, 5, "0x2"),
    ])
    table_dir = f"{out_dir}/moves"
    merge_new_arrivals(spark, first, "chain_txs", table_dir)
    merged = merge_new_arrivals(spark, first.unionByName(later), "chain_txs", table_dir)
    assert rows(merged) == rows(current_rows(first.unionByName(later), "chain_txs"))
    assert merged.count() == 3


def test_ledger_from_catalog_tables(spark):
    ledger = Ledger.read(spark, SF001)
    for name, df in (("chain_txs", ledger.txs), ("value_traces", ledger.traces),
                     ("decoded_events", ledger.logs), ("address_labels", ledger.labels)):
        df.createOrReplaceTempView(name)
    from_catalog = Ledger.from_catalog(spark)
    address = DEFAULTS.resolved(from_catalog).address
    assert rows(balances.tvl_daily(from_catalog.traces, address)) == rows(balances.run_tvl_daily(spark, SF001))


def test_call_stream_follows_recipient_changes_across_batches(spark, out_dir):
    address = DEFAULTS.resolved(Ledger.read(spark, ODD)).address
    source = f"{out_dir}/source"
    slices = _arrival_slices(spark, ODD, "chain_txs", 5)
    for s in slices[:3]:
        _append(s, source)
    streams.stream_tx_daily_by_status(spark, source, address, f"{out_dir}/work", max_files_per_trigger=1)
    for s in slices[3:]:
        _append(s, source)
    final = streams.stream_tx_daily_by_status(spark, source, address, f"{out_dir}/work", max_files_per_trigger=2)
    expected = calls.run_tx_daily_by_status(spark, ODD)
    assert_same_rows(final.collect(), final.columns, expected.collect(), expected.columns)


def test_call_stream_keeps_any_status_text(spark, out_dir):
    from tests.rows import OTHER, TRACKED, txs

    # made-up statuses: one holding a '|', one empty, one missing until a receipt arrives
    first = txs(spark, [
        ("0xa", "2023-08-10 10:00:00", TRACKED, "FAIL|reverted", "2023-08-10 10:00:05", 0.1, 5, "0x1"),
        ("0xb", "2023-08-10 11:00:00", TRACKED, "", "2023-08-10 11:00:05", 0.1, 5, "0x1"),
        ("0xc", "2023-08-10 12:00:00", TRACKED, None, "2023-08-10 12:00:05", None, None, "0x1"),
        ("0xd", "2023-08-10 13:00:00", OTHER, "SUCCESS", "2023-08-10 13:00:05", 0.1, 5, "0x1"),
    ])
    later = txs(spark, [
        ("0xc", "2023-08-10 12:00:00", TRACKED, "SUCCESS", "2023-08-11 00:00:05", 0.1, 5, "0x1"),
        ("0xa", "2023-08-10 10:00:00", TRACKED, "FAIL|reverted", "2023-08-11 00:00:06", 0.1, 5, "0x1"),
    ])
    source = f"{out_dir}/source"
    _append(first, source)
    mid = streams.stream_tx_daily_by_status(spark, source, TRACKED, f"{out_dir}/work", max_files_per_trigger=1)
    assert {r["status"] for r in mid.collect()} == {"FAIL|reverted", "", None}
    _append(later, source)
    final = streams.stream_tx_daily_by_status(spark, source, TRACKED, f"{out_dir}/work", max_files_per_trigger=1)
    expected = calls.tx_daily_by_status(first.unionByName(later), TRACKED)
    assert_same_rows(final.collect(), final.columns, expected.collect(), expected.columns)
    assert {r["status"] for r in final.collect()} == {"FAIL|reverted", "", "SUCCESS"}


@pytest.mark.parametrize("table,stream_fn,batch_fn,with_since", STREAM_CASES,
                         ids=[c[1].__name__ for c in STREAM_CASES])
def test_streams_count_rows_that_come_months_late(spark, out_dir, table, stream_fn, batch_fn, with_since):
    address = DEFAULTS.resolved(Ledger.read(spark, SF001)).address
    source, work = f"{out_dir}/source", f"{out_dir}/work"
    args = (address, DEFAULTS.since) if with_since else (address,)
    slices = _arrival_slices(spark, SF001, table, 3)[::-1]  # the newest arrivals are read first
    for s in slices[:2]:
        _append(s, source)
    stream_fn(spark, source, *args, work, max_files_per_trigger=1)
    _append(slices[2], source)
    final = stream_fn(spark, source, *args, work, max_files_per_trigger=1)
    expected = batch_fn(spark, SF001)
    assert_same_rows(final.collect(), final.columns, expected.collect(), expected.columns)


def test_call_stream_keeps_its_state_without_python(spark):
    """A Python call for every transaction would take most of the time of a long history."""
    moves = streams.tx_status_moves(streams.arrival_stream(spark, f"{SF001}/chain_txs.parquet", "chain_txs"), "0xa")
    plan = moves._jdf.queryExecution().analyzed().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan


def test_call_stream_keeps_a_winner_that_goes_elsewhere(spark, out_dir):
    from tests.rows import OTHER, TRACKED, txs

    # two deliveries with one arrival time; the one with a receipt wins, whichever is read first
    winner = txs(spark, [("0xa", "2023-08-10 10:00:00", OTHER, "SUCCESS", "2023-08-10 10:00:05", 0.1, 5, "0x1")])
    weaker = txs(spark, [
        ("0xa", "2023-08-10 10:00:00", TRACKED, None, "2023-08-10 10:00:05", None, None, "0x1"),
        ("0xb", "2023-08-10 10:00:00", TRACKED, None, "2023-08-10 10:00:05", None, None, "0x1"),
    ])
    source, work = f"{out_dir}/source", f"{out_dir}/work"
    for part in (winner, weaker):
        _append(part, source)
        final = streams.stream_tx_daily_by_status(spark, source, TRACKED, work, max_files_per_trigger=1)
    assert [r["tx"] for r in final.collect()] == [1]


def test_merge_marks_do_not_follow_the_time_zone(spark, out_dir, monkeypatch):
    import time

    from tests.rows import OTHER, txs

    # clocks go back an hour at 06:00 UTC on this day in New York
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        first = txs(spark, [("0xa", "2023-11-05 05:29:00", OTHER, "SUCCESS", "2023-11-05 05:30:00.123456", 0.1, 5, "0x1")])
        later = txs(spark, [("0xb", "2023-11-05 05:44:00", OTHER, "SUCCESS", "2023-11-05 05:45:00", 0.1, 5, "0x1")])
        merge_new_arrivals(spark, first, "chain_txs", out_dir)
        assert merge_new_arrivals(spark, first.unionByName(later), "chain_txs", out_dir).count() == 2
        before = latest_commit(spark, out_dir)
        merge_new_arrivals(spark, first.unionByName(later), "chain_txs", out_dir)
        assert latest_commit(spark, out_dir) == before
    finally:
        monkeypatch.undo()
        time.tzset()


def test_stopped_merge_leaves_the_table_as_it_was(spark, out_dir, monkeypatch):
    batches = arrival_batches(read_table(spark, table_path(SF001, "chain_txs"), "chain_txs"), 2)
    before = rows(merge_new_arrivals(spark, batches[0], "chain_txs", out_dir))
    monkeypatch.setattr(curate_module, "commit", lambda *args: (_ for _ in ()).throw(RuntimeError("stopped")))
    with pytest.raises(RuntimeError):
        merge_new_arrivals(spark, batches[0].unionByName(batches[1]), "chain_txs", out_dir)
    assert rows(curate_module.read_merged(spark, out_dir, "chain_txs")) == before


def test_crowded_dates_are_joined(spark, out_dir, monkeypatch):
    monkeypatch.setattr(curate_module, "MAX_FOLDERS", 2)
    raw = read_table(spark, table_path(SF001, "value_traces"), "value_traces")
    seen = None
    for batch in arrival_batches(raw, 4):
        seen = batch if seen is None else seen.unionByName(batch)
        merged = merge_new_arrivals(spark, seen, "value_traces", out_dir)
    assert rows(merged) == rows(current_rows(raw, "value_traces"))


def test_payloads_are_one_json_object(spark):
    from ledgerlens.functions.payload import parse_trade_payload, payload_is_object

    # made-up texts: two objects, then everything that only looks like one
    good = ['{"ethAmount":"5"}', ' { "ethAmount" : 5 , "x": {"y": [1]} } ', "{}"]
    bad = ["", "  ", '{"ethAmount":"5"} trailing', "{'ethAmount':'5'}", "[]", "5", "null", '{"ethAmount":"5"', '{"a":1},{"b":2}',
           '{"ethAmount":NaN}', "[{}]", '"text"']
    texts = spark.createDataFrame([(t,) for t in [*good, *bad, None]], "t string").coalesce(1)
    parsed = parse_trade_payload("t")
    got = texts.select(payload_is_object(parsed, F.col("t")).alias("ok"), parsed["ethAmount"].alias("amount")).collect()
    assert [r.ok for r in got] == [True] * len(good) + [False] * len(bad) + [None]
    assert [r.amount for r in got][:3] == ["5", "5", None] and not any(r.amount for r in got[3:])


def test_trade_events_of_an_address_without_logs(spark):
    from dataclasses import replace

    assert jobs.run_trade_events(spark, SF001, replace(DEFAULTS, address="0x" + "0" * 40)).count() == 0
