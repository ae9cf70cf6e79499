"""Hand-worked cases for the rules the generated tables do not reach.

All rows are made up for the tests (see tests/rows.py).
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerlens.plans import balances, calls, subjects, trades, weekly
from ledgerlens.operators.inputs import contract_trades
from ledgerlens.sources.tables import latest_deliveries
from tests.rows import (
    OTHER, SUBJECT, SUBJECT2, TRACKED, TRACKED_MIXED, WALLET, WALLET2, logs, trade_payload, traces, txs,
)

SINCE = "2023-08-05 00:00:00"
LAUNCH = "2023-08-10"


def d(text: str) -> date:
    return date.fromisoformat(text)


# ---- balances -------------------------------------------------------------------


@pytest.fixture()
def balance_traces(spark):
    return traces(
        spark,
        [
            (1, "2023-08-10 12:00:00", WALLET, TRACKED, 10, "SUCCESS"),  # launch day: in the balance only
            (2, "2023-08-11 09:00:00", WALLET, TRACKED, 99, "FAIL"),  # failed: dropped
            (3, "2023-08-12 09:00:00", TRACKED, TRACKED, 5, "SUCCESS"),  # self-transfer: both sides
            (4, "2023-08-17 08:00:00", WALLET, TRACKED, 40, "SUCCESS"),
            (4, "2023-08-17 08:00:00", WALLET, TRACKED, 40, "SUCCESS"),  # exact copy: counted once
            (5, "2023-08-17 23:59:59", TRACKED, WALLET, 10, "SUCCESS"),  # last second of the week
            (6, "2023-08-24 10:00:00", WALLET, OTHER, 77, "SUCCESS"),  # other contract: Thursday missing
            (7, "2023-08-31 10:00:00", TRACKED, WALLET, 10, "SUCCESS"),  # negative growth
            (8, "2023-09-07 10:00:00", TRACKED, WALLET, 30, "SUCCESS"),  # balance reaches zero
            (9, "2023-09-14 10:00:00", WALLET, TRACKED, 8, "SUCCESS"),  # growth from zero
            (10, "2023-09-14 11:00:00", WALLET, TRACKED, None, "SUCCESS"),  # no value: adds 0
        ],
    )


def test_tvl_daily_flows_and_balance(balance_traces):
    rows = [tuple(r) for r in balances.tvl_daily(balance_traces, TRACKED_MIXED).collect()]
    assert rows == [
        (d("2023-08-10"), 10.0, 0.0, 10.0, 10.0),
        (d("2023-08-12"), 5.0, 5.0, 0.0, 10.0),
        (d("2023-08-17"), 40.0, 10.0, 30.0, 40.0),
        (d("2023-08-31"), 0.0, 10.0, -10.0, 30.0),
        (d("2023-09-07"), 0.0, 30.0, -30.0, 0.0),
        (d("2023-09-14"), 8.0, 0.0, 8.0, 8.0),
    ]


def test_net_inflow_by_sign_drops_zero_days(balance_traces):
    rows = [tuple(r) for r in balances.net_inflow_by_sign(balance_traces, TRACKED).collect()]
    assert [(r[0], r[1]) for r in rows] == [
        (d("2023-08-10"), "positive"),
        (d("2023-08-17"), "positive"),
        (d("2023-08-31"), "negative"),
        (d("2023-09-07"), "negative"),
        (d("2023-09-14"), "positive"),
    ]


def test_series_extent(balance_traces):
    r = balances.series_extent(balances.tvl_daily(balance_traces, TRACKED)).first()
    assert tuple(r) == (6, -30.0, 30.0, 0.0, 40.0)


def test_series_extent_of_no_rows(spark, balance_traces):
    r = balances.series_extent(balances.tvl_daily(balance_traces, "0x" + "9" * 40)).first()
    assert tuple(r) == (0, None, None, None, None)


def test_weekly_snapshots_and_growth_labels(balance_traces):
    snaps = weekly.tvl_weekly_snapshot(balance_traces, TRACKED, LAUNCH)
    rows = [tuple(r) for r in weekly.tvl_weekly_growth(snaps).collect()]
    assert rows == [
        (1, "Week 1", d("2023-08-17"), 40.0, 0.0, "40.00"),
        (2, "Week 2", d("2023-08-31"), 30.0, -25.0, "30.00\n(-25.00%)"),
        (3, "Week 3", d("2023-09-07"), 0.0, -100.0, "0.00\n(-100.00%)"),
        (4, "Week 4", d("2023-09-14"), 8.0, None, "8.00"),
    ]


def test_contract_balances_sum_to_zero_per_date(balance_traces):
    df = balances.contract_balances_daily(balance_traces)
    per_date = {r["date"]: r["n"] for r in df.groupBy("date").agg({"net_inflow": "sum"})
                .withColumnRenamed("sum(net_inflow)", "n").collect()}
    assert all(abs(v) < 1e-9 for v in per_date.values())
    tracked = sorted(tuple(r)[1:] for r in df.filter(df.address == TRACKED).collect())
    expected = sorted(tuple(r) for r in balances.tvl_daily(balance_traces, TRACKED).collect())
    assert tracked == expected


def test_exact_decimals_keep_all_eighteen_digits(spark):
    t = traces(spark, [(1, "2023-08-10 00:00:00", WALLET, TRACKED, "0.000000000000000001", "SUCCESS"),
                       (2, "2023-08-10 00:00:01", TRACKED, WALLET, "123456789.123456789012345678", "SUCCESS")])
    exact = balances.daily_flows_exact(t, TRACKED).first()
    assert exact["net_inflow"] == Decimal("-123456789.123456789012345677")


# ---- calls ----------------------------------------------------------------------


@pytest.fixture()
def call_txs(spark):
    return txs(
        spark,
        [
            ("0xa", "2023-08-11 03:10:00", TRACKED, None, "2023-08-11 03:10:05", None, None, "0x1"),
            ("0xa", "2023-08-11 03:10:00", TRACKED, "SUCCESS", "2023-08-11 03:11:00", 0.01, 100, "0x1"),
            ("0xb", "2023-08-11 03:10:00", TRACKED, "SUCCESS", "2023-08-11 03:10:30", 0.02, 200, "0x1"),
            ("0xb", "2023-08-11 03:10:00", TRACKED, "SUCCESS", "2023-08-11 03:10:30", 0.02, 200, "0x1"),
            ("0xc", "2023-08-11 03:50:00", TRACKED, "FAIL", "2023-08-11 03:50:10", 0.03, 300, "0x2"),
            ("0xd", "2023-08-12 15:00:00", TRACKED, "SUCCESS", "2023-08-12 15:00:10", 0.01, 100, "0x1"),
            ("0xe", "2023-08-12 15:00:00", TRACKED, "SUCCESS", "2023-08-12 15:00:10", 0.01, 100, "0x1"),
            ("0xf", "2023-08-12 15:00:00", TRACKED, "SUCCESS", "2023-08-12 15:00:10", 0.01, 100, "0x1"),
            ("0xg", "2023-08-18 03:00:00", OTHER, "SUCCESS", "2023-08-18 03:00:10", 0.01, 100, "0x1"),
            ("0xh", "2023-08-25 03:00:00", TRACKED, "SUCCESS", "2023-08-25 03:00:10", 0.01, 100, "0x1"),
            ("0xi", "2023-08-25 04:00:00", TRACKED, None, "2023-08-25 04:00:10", None, None, "0x"),
            # a tie on arrival time: the delivery with a receipt wins
            ("0xj", "2023-08-25 04:10:00", TRACKED, None, "2023-08-25 04:10:10", None, None, "0x2"),
            ("0xj", "2023-08-25 04:10:00", TRACKED, "FAIL", "2023-08-25 04:10:10", 0.05, 50, "0x2"),
        ],
    )


def test_tx_daily_by_status_running_total_spans_statuses(call_txs):
    rows = [tuple(r) for r in calls.tx_daily_by_status(call_txs, TRACKED).collect()]
    assert rows == [
        (d("2023-08-11"), "FAIL", 1, 3),
        (d("2023-08-11"), "SUCCESS", 2, 3),
        (d("2023-08-12"), "SUCCESS", 3, 6),
        (d("2023-08-25"), None, 1, 9),
        (d("2023-08-25"), "FAIL", 1, 9),
        (d("2023-08-25"), "SUCCESS", 1, 9),
    ]


def test_tx_status_pivot_and_labels(call_txs):
    rows = [tuple(r) for r in calls.tx_status_pivot(call_txs, TRACKED).collect()]
    assert rows == [
        (d("2023-08-11"), 2, 1, "Friday"),
        (d("2023-08-12"), 3, 0, "Saturday"),
        (d("2023-08-25"), 1, 1, "Friday"),
    ]
    labels = [r["label"] for r in calls.date_label(call_txs, TRACKED).collect()]
    assert labels == ["11-Aug", "12-Aug", "25-Aug"]


def test_tx_status_pivot_has_fail_column_without_failures(spark):
    only_ok = txs(spark, [("0x1", "2023-08-11 03:10:00", TRACKED, "SUCCESS", "2023-08-11 03:11:00", 0.1, 1, "0x")])
    assert calls.tx_status_pivot(only_ok, TRACKED).columns == ["date", "success", "fail", "day"]
    assert tuple(calls.tx_status_pivot(only_ok, TRACKED).first())[1:3] == (1, 0)


def test_tx_heatmap_normalises_by_occurrence(call_txs):
    hm = {r["hour_of_day"]: tuple(r)[1:] for r in calls.tx_heatmap(calls.tx_hourly(call_txs, TRACKED)).collect()}
    assert sorted(hm) == [3, 4, 15]
    # Friday 3h: two hourly rows (3 and 1 calls), M = 2 -> 4 / 2 * 2
    assert hm[3] == (0.0, 0.0, 0.0, 0.0, 4.0, 0.0, 0.0)
    assert hm[15] == (0.0, 0.0, 0.0, 0.0, 0.0, 6.0, 0.0)
    assert hm[4] == (0.0, 0.0, 0.0, 0.0, 4.0, 0.0, 0.0)


def test_local_heatmap_counts_the_repeated_autumn_hour_twice(spark):
    rows = []
    for i, (t, n) in enumerate([("2023-11-05 05:30:00", 1), ("2023-11-05 06:30:00", 3), ("2023-11-05 07:30:00", 5)]):
        for j in range(n):
            rows.append((f"0x{i}{j}", t, TRACKED, "SUCCESS", t, 0.01, 1, "0x"))
    hourly = calls.tx_hourly(txs(spark, rows), TRACKED)
    local = {r["hour_of_day"]: r["sunday"] for r in calls.tx_heatmap(hourly, "US/Eastern").collect()}
    assert local == {1: 4.0, 2: 10.0}
    utc = {r["hour_of_day"]: r["sunday"] for r in calls.tx_heatmap(hourly).collect()}
    assert utc == {5: 1.0, 6: 3.0, 7: 5.0}


def test_caller_fees_and_function_failure_rates(call_txs):
    g = {r["date"]: tuple(r)[1:] for r in calls.caller_gas_fees_daily(call_txs, TRACKED).collect()}
    assert g[d("2023-08-11")] == (3, 1, pytest.approx(0.06), pytest.approx(0.03), 200.0, 1)
    f = {r["origin_function_signature"]: tuple(r)[1:5] for r in calls.function_failure_rates(call_txs, TRACKED)
         .collect()}
    assert f["0x1"] == (6, 0, 6, 0.0)
    assert f["0x2"] == (2, 2, 0, 1.0)
    assert f["0x"] == (1, 0, 0, None)


def test_contract_calls_daily_leaves_out_contract_creation(spark, call_txs):
    created = txs(spark, [("0xz", "2023-08-11 03:10:00", None, "SUCCESS", "2023-08-11 03:11:00", 0.1, 1, "0x")])
    df = calls.contract_calls_daily(call_txs.unionByName(created))
    assert df.filter(df.to_address.isNull()).count() == 0
    t = {r["date"]: (r["success"], r["fail"], r["pending"], r["tx"], r["cumulative_tx"])
         for r in df.filter(df.to_address == TRACKED).collect()}
    assert t[d("2023-08-25")] == (1, 1, 1, 3, 9)


# ---- trades ---------------------------------------------------------------------


@pytest.fixture()
def trade_logs(spark):
    # Made-up payloads covering the dirty variants of the feed.
    return logs(
        spark,
        [
            (1, "2023-08-05 00:00:00", "Trade", trade_payload(eth=7)),  # equals since: dropped
            (2, "2023-08-09 10:00:00", "Transfer", '{"from": "0x1", "to": "0x2", "value": "5"}'),
            (3, "2023-08-10 10:00:00", "Trade", trade_payload(eth=1)),
            (3, "2023-08-10 10:00:00", "Trade", trade_payload(eth=1)),  # exact copy
            (4, "2023-08-11 10:00:00", "Trade", trade_payload(eth=12, quoted=False)),  # bare, beyond int64
            (5, "2023-08-11 10:30:00", "Trade",
             trade_payload(trader=WALLET2, is_buy="false", eth=4).replace('": ', '":  ')),
            (6, "2023-08-11 11:00:00", "Trade", '{"trader":"0xabc","subj'),  # cut off
            (7, "2023-08-11 12:00:00", "Trade",
             trade_payload(eth=3, rename=("ethAmount", "EthAmount"), drop=("protocolEthAmount",))),
            (8, "2023-08-18 00:00:00", "Trade", trade_payload(is_buy=False, eth=2.5, fee=0.125)),
            (9, "2023-10-13 10:00:00", "Trade", trade_payload(eth=0.0000625, fee=0.000003125)),
            (10, "2023-08-12 10:00:00", None, None),  # undecoded
        ],
    )


def test_trade_stats_daily_rules(trade_logs):
    rows = {r["date"]: tuple(r)[1:] for r in trades.trade_stats_daily(trade_logs, TRACKED, SINCE).collect()}
    assert rows[d("2023-08-09")] == (1, None, None, 0.0, 0, None, 0.0, 0, None)
    assert rows[d("2023-08-10")] == (1, 1.0, 1.0, 1.0, 1, 1.0, 0.0, 0, None)
    assert rows[d("2023-08-11")] == (4, 16.0, 8.0, 12.0, 2, 12.0, 4.0, 1, 4.0)
    assert rows[d("2023-08-18")] == (1, 2.5, 2.5, 0.0, 0, None, 2.5, 1, 2.5)
    assert rows[d("2023-10-13")] == (1, 0.0000625, 0.0000625, 0.0000625, 1, 0.0000625, 0.0, 0, None)
    assert rows[d("2023-08-12")] == (1, None, None, 0.0, 0, None, 0.0, 0, None)


def test_shares_add_to_100(trade_logs):
    stats = trades.trade_stats_daily(trade_logs, TRACKED, SINCE)
    counts = {r["date"]: tuple(r)[1:] for r in trades.trade_count_share(stats).collect()}
    assert counts[d("2023-08-09")] == (0, None, None)
    assert counts[d("2023-08-11")] == (3, pytest.approx(200 / 3), pytest.approx(100 / 3))
    vols = {r["date"]: tuple(r)[1:] for r in trades.trade_volume_share(stats).collect()}
    assert vols[d("2023-08-11")] == (16.0, 75.0, 25.0)


def test_volume_fees_weekly_calendar_and_rounding(trade_logs):
    rows = [tuple(r) for r in weekly.volume_fees_weekly(trade_logs, TRACKED, SINCE, LAUNCH).collect()]
    assert rows == [("Week 0", 0.0, 0.0), ("Week 1", 17.0, 0.85), ("Week 2", 2.5, 0.12), ("Week 10", 0.0, 0.0)]
    cal = {r["date"]: (r["week_number"], r["rep_week"])
           for r in weekly.reporting_week_calendar(trade_logs, TRACKED, SINCE, LAUNCH).collect()}
    assert cal[d("2023-08-09")] == (0, "Week 0")
    assert cal[d("2023-08-10")] == (1, "Week 1")
    assert cal[d("2023-10-13")] == (10, "Week 10")


def test_calendar_without_friday_is_null(spark):
    only_thursday = logs(spark, [(1, "2023-08-10 10:00:00", "Trade", trade_payload(eth=1))])
    rows = [tuple(r) for r in weekly.volume_fees_weekly(only_thursday, TRACKED, SINCE, None).collect()]
    assert rows == [(None, 1.0, 0.05)]


def test_calendar_before_anchor_goes_negative(spark):
    early = logs(spark, [(1, "2023-08-01 10:00:00", "Trade", trade_payload(eth=1)),
                         (2, "2023-08-18 10:00:00", "Trade", trade_payload(eth=1))])
    cal = {r["date"]: r["rep_week"] for r in weekly.reporting_week_calendar(early, TRACKED, "2023-07-01", None)
           .collect()}
    # 17 days before the anchor: 1 + floor(-17 / 7) = -2 (floor, not truncation)
    assert cal == {d("2023-08-01"): "Week -2", d("2023-08-18"): "Week 1"}


def test_volume_fees_hourly_running_totals_are_null_until_a_value(trade_logs):
    rows = [tuple(r) for r in trades.volume_fees_hourly(trade_logs, TRACKED, SINCE).collect()]
    assert rows[0] == (datetime(2023, 8, 9, 10), None, None, None, None)
    assert rows[1][1:] == (1.0, 0.05, 1.0, 0.05)


def test_volume_heatmap_scales_exact_sums(trade_logs):
    hm = {r["hour_of_day"]: tuple(r)[1:] for r in trades.volume_heatmap(trade_logs, TRACKED, SINCE).collect()}
    # Friday 10h holds 08-11 (16 ETH) and 10-13 (0.0000625 ETH); M = 2
    assert hm[10][4] == pytest.approx(16.0000625)
    assert hm[0][4] == pytest.approx(2 * 2.5)


def test_payload_quality_counts(trade_logs):
    rows = {r["date"]: tuple(r)[1:] for r in trades.payload_quality_daily(trade_logs, TRACKED).collect()}
    assert rows[d("2023-08-11")] == (4, 0, 1, 4, 1, 0, 1)
    assert rows[d("2023-08-12")] == (1, 1, 0, 0, 0, 0, 0)


def test_trade_events_typing(trade_logs):
    ev = {r["log_id"]: r for r in trades.trade_events(trade_logs, TRACKED).collect()}
    assert len(ev) == 10
    assert ev[4]["eth_amount_wei"] == Decimal(12 * 10**18)
    assert ev[5]["is_buy"] is False and ev[5]["trader"] == WALLET2
    assert ev[6]["parse_ok"] is False and ev[6]["trader"] is None
    assert ev[7]["eth_amount_wei"] is None and ev[7]["protocol_fee_wei"] is None
    assert ev[10]["parse_ok"] is None


# ---- subjects -------------------------------------------------------------------


@pytest.fixture()
def subject_trades(spark):
    lg = logs(
        spark,
        [
            (1, "2023-08-10 10:00:00", "Trade", trade_payload(subject=SUBJECT, eth=2, shares=2), 1),
            (2, "2023-08-10 10:00:00", "Trade", trade_payload(subject=SUBJECT, eth=3, shares=1), 0),
            (3, "2023-08-10 11:00:00", "Trade", trade_payload(subject=SUBJECT, is_buy=False, eth=1, shares=1)),
            (4, "2023-08-11 11:00:00", "Trade", trade_payload(trader=WALLET2, subject=SUBJECT2.upper(), eth=6)),
            (5, "2023-08-11 12:00:00", "Trade", trade_payload(trader=WALLET2, subject=SUBJECT2, is_buy=False,
                                                              eth=0.5, shares=3)),
        ],
    )
    return contract_trades(lg, TRACKED, SINCE, ["share_amount", "protocol_fee_wei", "subject_fee_wei"],
                           ("block_number", "event_index"))


def test_top_k_ranks_by_volume_then_name(subject_trades):
    top = [tuple(r) for r in subjects.top_subjects_by_volume(subject_trades, 1).collect()]
    assert top == [(1, SUBJECT2, 6.5, 2, 1)]
    both = [r["subject"] for r in subjects.top_subjects_by_volume(subject_trades, 5).collect()]
    assert both == [SUBJECT2, SUBJECT]
    traders = [tuple(r) for r in subjects.top_traders_by_volume(subject_trades, 5).collect()]
    assert traders[0] == (1, WALLET2, 6.5, 6.0, 0.5, 2, 1)


def test_holdings_can_go_negative(subject_trades):
    h = {(r["trader"], r["subject"]): tuple(r)[2:6] for r in subjects.trader_holdings(subject_trades).collect()}
    assert h[(WALLET2, SUBJECT2)] == (Decimal(1), Decimal(3), Decimal(-2), 5.5)
    assert h[(WALLET, SUBJECT)] == (Decimal(3), Decimal(1), Decimal(2), 4.0)


def test_price_open_close_follow_event_order(subject_trades):
    p = {(r["subject"], r["date"]): tuple(r)[2:] for r in subjects.subject_price_daily(subject_trades).collect()}
    # same block time: event_index 0 (3 ETH / 1 share) opens, the sell at 11:00 closes
    assert p[(SUBJECT, d("2023-08-10"))] == (3.0, 3.0, 1.0, 1.0, 3, Decimal(4))


def test_daily_active_traders_law(subject_trades):
    rows = [tuple(r) for r in subjects.daily_active_traders(subject_trades).collect()]
    assert rows == [(d("2023-08-10"), 1, 1, 1, 1), (d("2023-08-11"), 1, 1, 1, 2)]
    approx = [tuple(r) for r in subjects.approx_daily_active_traders(subject_trades).collect()]
    assert approx == [(d("2023-08-10"), 1, 1), (d("2023-08-11"), 1, 1)]


def test_quantiles_are_ordered(subject_trades):
    for r in subjects.approx_trade_size_quantiles(subject_trades).collect():
        assert r["p50"] <= r["p90"] <= r["p99"] <= r["max_size"]


def test_week_labels_sort_naturally(spark):
    from ledgerlens.operators.weeks import order_by_week_label

    df = spark.createDataFrame([("Week 10",), ("Week 2",), ("Week -1",), (None,), ("Week 0",)], "rep_week string")
    assert [r[0] for r in order_by_week_label(df).collect()] == ["Week -1", "Week 0", "Week 2", "Week 10", None]


def test_trader_net_flows_pay_and_earn_fees(spark):
    no_fees = ("protocolEthAmount", "subjectEthAmount")
    lg = logs(
        spark,
        [
            (1, "2023-08-10 10:00:00", "Trade", trade_payload(trader=WALLET, subject=SUBJECT, eth=2, fee=0.1)),
            (2, "2023-08-10 11:00:00", "Trade", trade_payload(trader=WALLET, subject=SUBJECT, is_buy=False,
                                                              eth=1, fee=0.05)),
            # a subject buying its own shares pays the fees and earns the subject fee back
            (3, "2023-08-10 12:00:00", "Trade", trade_payload(trader=SUBJECT, subject=SUBJECT, eth=1, fee=0.05)),
            # fees missing from the payload count as 0; the subject is listed without trades
            (4, "2023-08-11 09:00:00", "Trade", trade_payload(trader=WALLET2, subject=SUBJECT2, eth=3,
                                                              drop=no_fees)),
            (4, "2023-08-11 09:00:00", "Trade", trade_payload(trader=WALLET2, subject=SUBJECT2, eth=3,
                                                              drop=no_fees)),
        ],
    )
    t = contract_trades(lg, TRACKED, SINCE, ["protocol_fee_wei", "subject_fee_wei"])
    got = {r["address"]: tuple(r)[1:] for r in subjects.trader_net_flows(t).collect()}
    want = {
        WALLET: (2, 1, 1, 2.2, 0.9, 0.3, 0.0, -1.3),
        SUBJECT: (1, 1, 0, 1.1, 0.0, 0.1, 0.2, -0.9),
        WALLET2: (1, 1, 0, 3.0, 0.0, 0.0, 0.0, -3.0),
        SUBJECT2: (0, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
    }
    assert got.keys() == want.keys()
    for address, row in want.items():
        assert got[address] == pytest.approx(row), address
    # traders and subjects together lose exactly the protocol fees plus the net of buys over sells
    assert sum(r[-1] for r in got.values()) == pytest.approx(1 - 6 - 0.2)


def test_subject_holders_follow_positions_across_days(spark):
    lg = logs(
        spark,
        [
            (1, "2023-08-10 09:00:00", "Trade", trade_payload(trader=WALLET, subject=SUBJECT, shares=2)),
            # a buy and a sell on the same day: never a holder at a day's close
            (2, "2023-08-10 10:00:00", "Trade", trade_payload(trader=WALLET2, subject=SUBJECT, shares=1)),
            (3, "2023-08-10 11:00:00", "Trade", trade_payload(trader=WALLET2, subject=SUBJECT, is_buy=False,
                                                              shares=1)),
            # the subject holding its own share; the second row is a repeated delivery
            (4, "2023-08-10 12:00:00", "Trade", trade_payload(trader=SUBJECT, subject=SUBJECT, shares=1)),
            (4, "2023-08-10 12:00:00", "Trade", trade_payload(trader=SUBJECT, subject=SUBJECT, shares=1)),
            # no share amount: left out of positions and trade counts
            (5, "2023-08-10 13:00:00", "Trade", trade_payload(trader=WALLET2, subject=SUBJECT,
                                                              drop=("shareAmount",))),
            (6, "2023-08-11 09:00:00", "Trade", trade_payload(trader=WALLET, subject=SUBJECT, is_buy=False,
                                                              shares=2)),
            # selling more than was bought leaves a negative position, not a holder
            (7, "2023-08-11 10:00:00", "Trade", trade_payload(trader=WALLET2, subject=SUBJECT, is_buy=False,
                                                              shares=1)),
            (8, "2023-08-11 11:00:00", "Trade", trade_payload(trader=WALLET, subject=SUBJECT, shares=0)),
            (9, "2023-08-13 09:00:00", "Trade", trade_payload(trader=WALLET2, subject=SUBJECT, shares=2)),
            (10, "2023-08-13 10:00:00", "Trade", trade_payload(trader=WALLET, subject=SUBJECT2, shares=1)),
        ],
    )
    t = contract_trades(lg, TRACKED, SINCE, ["share_amount"])
    got = sorted(tuple(r) for r in subjects.subject_holders_daily(t).collect())
    assert got == [
        (SUBJECT, d("2023-08-10"), 4, 2, 0, 2),
        (SUBJECT, d("2023-08-11"), 3, 0, 1, 1),
        (SUBJECT, d("2023-08-13"), 1, 1, 0, 2),
        (SUBJECT2, d("2023-08-13"), 1, 1, 0, 1),
    ]
    # holders at each close equal the traders with a positive net position up to that day
    holdings = subjects.trader_holdings(t.filter("block_timestamp < '2023-08-12'"))
    assert holdings.filter("subject = '%s' AND net_shares > 0" % SUBJECT).count() == 1


def test_trade_size_bands_have_exact_edges(spark):
    # decimal text: one wei below 10 ETH and below 0.1 ETH would round to the edge as floats
    sizes = ["1", "9.999999999999999999", "10", "0.1", "0.099999999999999999", "0.001", "0"]
    lg = logs(
        spark,
        [(i + 1, "2023-08-10 10:00:00", "Trade", trade_payload(eth=e, fee=0, is_buy=i % 2 == 0))
         for i, e in enumerate(sizes)]
        + [(20, "2023-08-11 10:00:00", "Trade", trade_payload(eth=2, is_buy=False))],
    )
    t = contract_trades(lg, TRACKED, SINCE)
    got = {(r["date"], r["size_decade"]): tuple(r)[2:] for r in subjects.trade_size_buckets_daily(t).collect()}
    day = d("2023-08-10")
    assert got[(day, 0)] == pytest.approx((1.0, 2, 1, 1, 11.0, 200 / 7), rel=1e-12)
    assert got[(day, 1)] == pytest.approx((10.0, 1, 1, 0, 10.0, 100 / 7))
    assert got[(day, -1)][:4] == (0.1, 1, 0, 1)
    assert got[(day, -2)][:4] == (0.01, 1, 1, 0)
    assert got[(day, -3)][:4] == (0.001, 1, 0, 1)
    # a zero-size trade has no band
    assert got[(day, None)][:5] == (0.0, 1, 1, 0, 0.0)
    assert got[(d("2023-08-11"), 0)] == pytest.approx((1.0, 1, 0, 1, 2.0, 100.0))
    assert len(got) == 7


# ---- payloads that are not exactly one object, and deliveries that tie ------------


@pytest.mark.parametrize("tail", ["]", "] trailing", "],[1", ",", " {}", "}", ",{}"])
def test_payload_with_anything_behind_its_object_is_broken(spark, tail):
    table = logs(
        spark,
        [(1, "2023-09-01 10:00:00", "Trade", trade_payload(eth=5) + tail), (2, "2023-09-01 10:00:00", "Trade", trade_payload() + " \n")],
    )
    first, second = trades.trade_events(table, TRACKED).orderBy("log_id").collect()
    assert (first.parse_ok, first.eth_amount_wei, first.trader) == (False, None, None)
    assert second.parse_ok and second.eth_amount_wei == 10**18
    assert trades.payload_quality_daily(table, TRACKED).first().invalid_json == 1
    assert trades.volume_fees_daily(table, TRACKED, SINCE).first().volume == 1.0


def test_fully_tied_deliveries_give_the_same_row_in_any_order(spark):
    rows = [("0x1", "2023-09-01 10:00:00", to, "SUCCESS", "2023-09-01 10:00:05", 1, 2, sig)
            for to, sig in [(OTHER, "0x01"), (TRACKED, "0x02"), (TRACKED, "0x01")]]
    kept = [latest_deliveries(txs(spark, order).coalesce(1)).collect() for order in (rows, rows[::-1])]
    assert kept[0] == kept[1] and len(kept[0]) == 1
