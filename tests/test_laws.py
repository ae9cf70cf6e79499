"""Laws the reports must satisfy on the generated tables, checked with Spark itself."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.time import utc_day
from ledgerlens.operators.heatmap import weekday_hour_cells
from ledgerlens.plans import balances, calls, subjects, trades, weekly
from ledgerlens.plans.params import DEFAULTS
from ledgerlens.sources.tables import Ledger
from tests.conftest import SF01


@pytest.fixture(scope="module")
def ledger(spark):
    return Ledger.read(spark, SF01)


@pytest.fixture(scope="module")
def address(ledger):
    return DEFAULTS.resolved(ledger).address


def test_last_balance_is_the_sum_of_net_flows(ledger, address):
    tvl = balances.tvl_daily(ledger.traces, address)
    last = tvl.orderBy(F.col("date").desc()).first()["cumulative_balance"]
    total = tvl.agg(F.sum("net_inflow")).first()[0]
    assert math.isclose(last, total, rel_tol=1e-9, abs_tol=1e-9)


def test_hourly_calls_roll_up_to_daily(ledger, address):
    hourly = calls.tx_hourly(ledger.txs, address).groupBy(utc_day("hour").alias("date")).agg(F.sum("tx").alias("h"))
    daily = calls.tx_daily_by_status(ledger.txs, address).groupBy("date").agg(F.sum("tx").alias("d"))
    assert hourly.join(daily, "date", "full_outer").filter(~F.col("h").eqNullSafe(F.col("d"))).count() == 0
    last = calls.tx_daily_by_status(ledger.txs, address).agg(F.max("cumulative_tx")).first()[0]
    assert last == daily.agg(F.sum("d")).first()[0]


def test_hourly_volume_rolls_up_to_daily(ledger, address):
    hourly = trades.volume_fees_hourly(ledger.logs, address, DEFAULTS.since)
    per_day = {r["date"]: r["v"] for r in hourly.groupBy(utc_day("hour").alias("date")).agg(F.sum("volume").alias("v"))
               .collect()}
    for r in trades.volume_fees_daily(ledger.logs, address, DEFAULTS.since).collect():
        if r["volume"] is None:
            assert per_day[r["date"]] is None
        else:
            assert math.isclose(per_day[r["date"]], r["volume"], rel_tol=1e-9)


def test_shares_add_to_100(ledger, address):
    stats = trades.trade_stats_daily(ledger.logs, address, DEFAULTS.since)
    for r in trades.trade_count_share(stats).collect():
        if r["buy_count_pct"] is not None:
            assert math.isclose(r["buy_count_pct"] + r["sell_count_pct"], 100.0, rel_tol=1e-9)
    for r in trades.trade_volume_share(stats).collect():
        if r["buy_vol_pct"] is not None:
            assert math.isclose(r["buy_vol_pct"] + r["sell_vol_pct"], 100.0, rel_tol=1e-9)


def test_local_and_utc_cells_hold_the_same_totals(ledger, address):
    hourly = calls.tx_hourly(ledger.txs, address)
    utc = weekday_hour_cells(hourly, "hour", F.col("tx")).agg(F.sum("total"), F.sum("occurrence")).first()
    local = weekday_hour_cells(hourly, "hour", F.col("tx"), "US/Eastern").agg(F.sum("total"), F.sum("occurrence")).first()
    assert tuple(utc) == tuple(local)


def test_new_traders_add_up_to_the_running_count(ledger, address):
    t = subjects.trades_since(ledger.logs, address, DEFAULTS.since)
    rows = subjects.daily_active_traders(t).collect()
    running = 0
    for r in rows:
        running += r["new_traders"]
        assert running == r["cumulative_traders"]
    assert running == t.select("trader").distinct().count()


def test_approximate_distinct_counts_are_close(ledger, address):
    t = subjects.trades_since(ledger.logs, address, DEFAULTS.since)
    exact = {r["date"]: (r["traders"], r["subjects"]) for r in subjects.daily_active_traders(t).collect()}
    for r in subjects.approx_daily_active_traders(t).collect():
        for est, true in zip((r["traders"], r["subjects"]), exact[r["date"]]):
            assert est == true if true < 100 else abs(est - true) <= 0.05 * true


def test_cohorts_start_at_full_retention(ledger, address):
    for r in weekly.trader_cohort_retention_weekly(ledger.logs, address, DEFAULTS.since, DEFAULTS.launch_date) \
            .filter(F.col("week_number") == F.col("cohort_week")).collect():
        assert r["retention_pct"] == 100.0


def test_weeks_sort_by_number_not_text(ledger, address):
    labels = [r["rep_week"] for r in weekly.volume_fees_weekly(ledger.logs, address, DEFAULTS.since,
                                                               DEFAULTS.launch_date).collect()]
    numbers = [int(x.split()[1]) for x in labels]
    assert numbers == sorted(numbers) and len(numbers) > 10


def test_repartitioning_the_input_changes_nothing(ledger, address):
    base = sorted(tuple(r) for r in balances.tvl_daily(ledger.traces, address).collect())
    shuffled = ledger.traces.repartition(13, "tx_hash")
    assert sorted(tuple(r) for r in balances.tvl_daily(shuffled, address).collect()) == base
    txs_base = sorted(tuple(r) for r in calls.tx_status_pivot(ledger.txs, address).collect())
    assert sorted(tuple(r) for r in calls.tx_status_pivot(ledger.txs.repartition(7), address).collect()) == txs_base


def test_quantiles_are_within_one_percent_of_the_exact_rank(ledger, address):
    t = subjects.trades_since(ledger.logs, address, DEFAULTS.since)
    sizes: dict = {}
    for r in t.select(utc_day("block_timestamp").alias("date"), "eth_amount_wei").collect():
        sizes.setdefault(r["date"], []).append(float(r["eth_amount_wei"]) / 1e18)
    for r in subjects.approx_trade_size_quantiles(t).collect():
        day = sorted(sizes[r["date"]])
        n = len(day)
        assert r["trades"] == n and r["max_size"] == day[-1]
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(day) if v == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (q, value)


def test_growth_labels_match_a_plain_computation(ledger, address):
    snaps = weekly.tvl_weekly_snapshot(ledger.traces, address, DEFAULTS.launch_date)
    rows = weekly.tvl_weekly_growth(snaps).collect()
    prev = None
    for r in rows:
        tvl = r["tvl"]
        if r["week_number"] == 1:
            growth = 0.0
        elif prev == 0:
            growth = None
        else:
            growth = (tvl - prev) / prev * 100
        if growth is None:
            assert r["growth_pct"] is None
        else:
            assert math.isclose(r["growth_pct"], growth, rel_tol=1e-12, abs_tol=1e-12)
        label = "%.2f" % (round(tvl * 100) / 100)
        if r["week_number"] > 1 and growth is not None:
            label += "\n(%+.2f%%)" % (round(growth * 100) / 100)
        assert r["label"] == label
        prev = tvl
