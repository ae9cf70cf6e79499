"""Audits, restatements and the weekly scorecard: exception tables, laws, and rare cases.

All hand-made rows are made up for the tests (see tests/rows.py).
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.inputs import contract_trades
from ledgerlens.plans import audits, balances, trades, weekly
from ledgerlens.plans.params import DEFAULTS
from ledgerlens.plans.trades import volume_fees_exact
from ledgerlens.sources.tables import Ledger
from tests.conftest import ODD, SF01
from tests.rows import OTHER, TRACKED, WALLET, logs, trade_payload, traces, ts, txs

SINCE = DEFAULTS.since


@pytest.mark.parametrize("folder", [SF01, ODD], ids=["sf0.01", "odd"])
def test_final_figures_equal_the_daily_reports(spark, folder):
    ledger = Ledger.read(spark, folder)
    p = DEFAULTS.resolved(ledger)
    rows = audits.report_restatements_daily(ledger.logs, ledger.traces, p.address, p.since).filter("is_final").collect()
    volume = {r.date: r.volume or 0 for r in trades.volume_fees_daily(ledger.logs, p.address, p.since).collect()}
    inflow = {r.date: r.net_inflow for r in balances.tvl_daily(ledger.traces, p.address).collect()}
    assert {r.date: r.volume for r in rows} == {r.date: volume.get(r.date, 0) for r in rows}
    assert {r.date: r.net_inflow for r in rows} == {r.date: inflow.get(r.date, 0) for r in rows}
    assert {r.date for r in rows} == set(volume) | set(inflow)


def test_figures_are_restated_by_late_rows(spark):
    late = logs(spark, [(i, "2023-09-01 10:00:00", "Trade", trade_payload(eth=i)) for i in (1, 2, 2)])
    late = late.withColumn("inserted_timestamp", F.when(F.col("log_id") == 1, ts("2023-09-01 11:00:00")).otherwise(ts("2023-09-04 01:00:00")))
    moves = traces(spark, [(7, "2023-09-01 10:00:00", WALLET, TRACKED, 5, "SUCCESS")]).withColumn("inserted_timestamp", F.lit(ts("2023-09-02 01:00:00")))
    rows = audits.report_restatements_daily(late, moves, TRACKED, SINCE).orderBy("known_on").collect()
    day = date(2023, 9, 1)
    assert [tuple(r) for r in rows] == [
        (day, day, 1, 0, 1.0, 0.0, False),
        (day, date(2023, 9, 2), 0, 1, 1.0, 5.0, False),
        (day, date(2023, 9, 4), 1, 0, 3.0, 5.0, True),
    ]


# ---- settlement -----------------------------------------------------------------------


def one_tx(df, *pairs):
    """Put rows (by identifier) into the same transactions: pairs of identifier and tx_hash."""
    key = df.columns[0]
    tx = F.coalesce(*[F.when(F.col(key) == i, h) for i, h in pairs])
    return df.withColumn("tx_hash", tx)


def test_verdicts_and_exceptions_table(spark, out_dir):
    events = one_tx(
        logs(
            spark,
            [
                (1, "2023-07-01 10:00:00", "Trade", trade_payload(eth=3)),
                (2, "2023-07-01 10:00:00", "Trade", trade_payload(eth=1, is_buy=False)),
                (3, "2023-07-01 10:00:00", "Trade", trade_payload(eth=1)),
                (4, "2023-07-01 10:00:00", "Trade", trade_payload(eth=1, drop=("isBuy",))),
                (5, "2023-07-01 10:00:00", "Swap", trade_payload(eth=1)),
            ],
        ),
        (1, "settled"), (2, "settled"), (3, "short"), (4, "unreadable"), (5, "no trade"),
    )
    moves = one_tx(
        traces(
            spark,
            [
                (1, "2023-07-01 10:00:00", WALLET, TRACKED, "3.15", "SUCCESS"),
                (2, "2023-07-01 10:00:00", TRACKED, OTHER, "1.15", "SUCCESS"),
                (2, "2023-07-01 10:00:00", TRACKED, OTHER, "1.15", "SUCCESS"),  # exact copy
                (3, "2023-07-01 10:00:00", WALLET, TRACKED, "0.999999999999999999", "SUCCESS"),  # one wei short
                (5, "2023-07-01 10:00:00", WALLET, TRACKED, 2, "SUCCESS"),
                (6, "2023-07-01 10:00:00", TRACKED, TRACKED, 2, "SUCCESS"),
            ],
        ),
        (1, "settled"), (2, "settled"), (3, "short"), (5, "no trade"), (6, "idle"),
    )
    audit = audits.trade_settlement_audit(events, moves, TRACKED)
    table, exceptions = audits.publish_settlement(audit, out_dir)
    rows = {r.tx_hash: r for r in spark.read.parquet(table).collect()}
    assert {t: r.verdict for t, r in rows.items()} == {
        "settled": "settled", "short": "mismatch", "unreadable": "unreadable", "no trade": "no_trade", "idle": "idle",
    }
    assert rows["short"].difference == -1e-18
    assert rows["unreadable"].expected_eth is None and rows["no trade"].difference is None
    assert {r.tx_hash for r in spark.read.parquet(exceptions).collect()} == {"short", "unreadable", "no trade"}


@pytest.mark.parametrize("folder", [SF01, ODD], ids=["sf0.01", "odd"])
def test_settled_eth_adds_up_to_the_balance(spark, folder):
    last = balances.run_tvl_daily(spark, folder).collect()[-1].cumulative_balance
    total = audits.run_trade_settlement_audit(spark, folder).agg(F.sum("actual_eth")).first()[0]
    assert total == pytest.approx(last, rel=1e-9)


# ---- agreement of the tables ----------------------------------------------------------


def test_violations_are_written_apart(spark, out_dir):
    calls = txs(
        spark,
        [
            ("0xa", "2023-09-01 10:00:00", TRACKED, "SUCCESS", "2023-09-01 10:00:01", 0, 1, "0x"),
            ("0xb", "2023-09-01 10:00:00", TRACKED, None, "2023-09-01 10:00:01", None, None, "0x"),
            ("0xb", "2023-09-01 10:00:00", TRACKED, "FAIL", "2023-09-02 10:00:01", 0, 1, "0x"),  # a later, complete delivery
        ],
    )
    moves = one_tx(
        traces(
            spark,
            [
                (1, "2023-09-01 10:00:00", WALLET, TRACKED, 0, "SUCCESS"),
                (2, "2023-09-01 10:00:01", WALLET, TRACKED, 1, "SUCCESS"),  # other second, status and value
                (3, "2023-09-01 10:00:00", WALLET, TRACKED, 0, "SUCCESS"),  # no transaction
            ],
        ),
        (1, "0xa"), (2, "0xb"), (3, "0xc"),
    ).withColumns({"block_number": F.lit(1).cast("bigint"), "trace_index": F.lit(0)})
    events = one_tx(logs(spark, [(7, "2023-09-01 10:00:00", "Trade", None)]), (7, "0xb"))

    def report(folder, again):
        found = audits.integrity_outcomes(*(t.unionByName(t) if again else t for t in (calls, moves, events)))
        table, violations = audits.publish_integrity(found, f"{out_dir}/{folder}")
        counts = audits.ledger_integrity_audit(spark.read.schema(found.schema).parquet(table).select(*found.columns))
        rows = spark.read.parquet(violations).select("check_name", "record_id").collect()
        return sorted(tuple(r) for r in counts.collect()), sorted(tuple(r) for r in rows)

    counts, violations = report("once", False)
    assert counts == [
        ("log_has_tx", 1, 0), ("log_same_block", 1, 0), ("log_succeeded", 1, 1),
        ("top_value", 2, 1), ("trace_has_tx", 3, 1), ("trace_same_block", 2, 1), ("trace_same_status", 2, 1),
    ]
    assert violations == [
        ("log_succeeded", 7), ("top_value", 2), ("trace_has_tx", 3), ("trace_same_block", 2), ("trace_same_status", 2),
    ]
    assert report("twice", True) == (counts, violations)


def test_seven_checks_on_empty_tables(spark):
    found = audits.integrity_outcomes(txs(spark, []), traces(spark, []), logs(spark, []))
    rows = audits.ledger_integrity_audit(found).collect()
    assert sorted(r.check_name for r in rows) == sorted(audits.CHECKS)
    assert {(r.checked, r.violations) for r in rows} == {(0, 0)}


def test_tables_meet_in_one_shuffle_on_either_side(spark):
    ledger = Ledger.read(spark, SF01)
    plan = audits.integrity_outcomes(ledger.txs, ledger.traces, ledger.logs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(tx_hash") == 2
    assert plan.count("Exchange hashpartitioning") == 3


# ---- scorecard ------------------------------------------------------------------------


def scorecard(spark, events, moves):
    table = logs(spark, events)
    flows = balances.daily_flows_exact(traces(spark, moves), TRACKED)
    volume = volume_fees_exact(table, TRACKED, SINCE, "date")
    rows = weekly.weekly_scorecard(volume, contract_trades(table, TRACKED, SINCE), flows, DEFAULTS.launch_date).collect()
    return [tuple(r)[:1] + tuple(r)[2:] for r in rows]


def test_scorecard_follows_the_calendar(spark):
    events = [
        (1, "2023-08-09 10:00:00", "Trade", trade_payload(eth=1, fee=0.1)),  # before the first Friday: week 0
        (2, "2023-08-11 10:00:00", "Trade", trade_payload(eth=2, fee=0.1)),
        (3, "2023-08-17 10:00:00", "Trade", trade_payload(trader=OTHER, eth=3, fee=0.1)),
        (4, "2023-08-29 10:00:00", "ReferralPoints", None),  # week 3; week 2 has no log
    ]
    moves = [
        (1, "2023-08-01 10:00:00", WALLET, TRACKED, 4, "SUCCESS"),
        (2, "2023-08-12 10:00:00", WALLET, TRACKED, 4, "SUCCESS"),  # the week's Thursday has no transfer
        (3, "2023-08-18 10:00:00", TRACKED, WALLET, 6, "SUCCESS"),
        (4, "2023-09-01 10:00:00", WALLET, TRACKED, 50, "SUCCESS"),  # after the last week's Thursday
    ]
    assert scorecard(spark, events, moves) == [
        (0, 1.0, 0.1, 1, 1, 4.0, 0.0), (1, 5.0, 0.2, 2, 1, 8.0, 100.0), (3, 0.0, 0.0, 0, 0, 2.0, -75.0),
    ]


def test_scorecard_without_friday_or_transfers(spark):
    assert scorecard(spark, [(1, "2023-08-15 10:00:00", "Trade", trade_payload())], []) == []
    events = [(1, "2023-08-11 10:00:00", "Trade", trade_payload(eth=1, fee=0)), (2, "2023-08-18 10:00:00", "Trade", None)]
    assert scorecard(spark, events, []) == [(1, 1.0, 0.0, 1, 1, 0.0, 0.0), (2, 0.0, 0.0, 0, 0, 0.0, None)]
