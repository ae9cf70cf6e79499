"""Plan shapes that matter at scale: pushdown, pruning, no Python, no cross products."""

from __future__ import annotations

import contextlib
import io

import pytest

from ledgerlens.plans import balances, calls, subjects, trades, weekly
from tests.conftest import SF001

BATCH_RUNNERS = {
    "tvl_daily": balances.run_tvl_daily,
    "net_inflow_by_sign": balances.run_net_inflow_by_sign,
    "contract_balances_daily": balances.run_contract_balances_daily,
    "labelled_flows_daily": balances.run_labelled_flows_daily,
    "fee_reconciliation_daily": balances.run_fee_reconciliation_daily,
    "tx_daily_by_status": calls.run_tx_daily_by_status,
    "tx_heatmap_local": calls.run_tx_heatmap_local,
    "contract_calls_daily": calls.run_contract_calls_daily,
    "caller_gas_fees_daily": calls.run_caller_gas_fees_daily,
    "trade_stats_daily": trades.run_trade_stats_daily,
    "volume_heatmap_local": trades.run_volume_heatmap_local,
    "payload_quality_daily": trades.run_payload_quality_daily,
    "subject_trade_stats": subjects.run_subject_trade_stats,
    "top_traders_by_volume": subjects.run_top_traders_by_volume,
    "subject_price_daily": subjects.run_subject_price_daily,
    "daily_active_traders": subjects.run_daily_active_traders,
    "subject_holders_daily": subjects.run_subject_holders_daily,
    "trade_size_buckets_daily": subjects.run_trade_size_buckets_daily,
    "approx_trade_size_quantiles": subjects.run_approx_trade_size_quantiles,
    "volume_fees_weekly": weekly.run_volume_fees_weekly,
    "tvl_weekly_growth": weekly.run_tvl_weekly_growth,
    "trader_cohort_retention_weekly": weekly.run_trader_cohort_retention_weekly,
}


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", sorted(BATCH_RUNNERS))
def test_no_python_and_no_cross_products(spark, name):
    plan = plan_of(BATCH_RUNNERS[name](spark, SF001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_balance_filters_reach_the_scan(spark):
    plan = plan_of(balances.run_tvl_daily(spark, SF001))
    assert "EqualTo(tx_status,SUCCESS)" in plan
    assert "EqualTo(to_address,0x" in plan and "EqualTo(from_address,0x" in plan
    read = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")][0]
    assert "trace_type" not in read and "inserted_timestamp" not in read
    assert "SortAggregate" not in plan


def test_log_filters_reach_the_scan_and_text_stays_behind(spark):
    plan = plan_of(trades.run_trade_stats_daily(spark, SF001))
    assert "EqualTo(contract_address,0x" in plan and "GreaterThan(block_timestamp" in plan
    read = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")][0]
    assert "origin_from_address" not in read
    shuffles = [ln for ln in plan.splitlines() if "hashpartitioning(" in ln]
    assert shuffles and all("decoded_log" not in ln for ln in shuffles)


def test_latest_delivery_limits_rows_before_the_shuffle(spark):
    plan = plan_of(calls.run_tx_daily_by_status(spark, SF001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    read = [ln for ln in plan.splitlines() if ln.startswith("ReadSchema")][0]
    assert "input_data" not in read


def test_top_k_does_not_sort_everything_in_one_task(spark):
    plan = plan_of(subjects.run_top_subjects_by_volume(spark, SF001))
    assert "TakeOrderedAndProject" in plan


def test_lookup_gives_the_same_rows_broadcast_or_salted(spark):
    from pyspark.sql import functions as F

    from ledgerlens.operators.joins import lookup

    # made up: one hot key holding most rows, a key without a label, a label without rows
    big = spark.createDataFrame(
        [(i, "hot") for i in range(200)] + [(1000, "cold"), (1001, "nolabel")], "id long, address string"
    )
    table = spark.createDataFrame([("hot", "dex"), ("cold", "bridge"), ("unused", "cex")], "address string, kind string")
    for how in ("left", "inner", "left_semi"):
        fast = sorted(tuple(r) for r in lookup(big, table, "address", how, broadcast=True).collect())
        salted = lookup(big, table, "address", how, broadcast=False, salt_buckets=8)
        assert "_salt" not in salted.columns
        assert sorted(tuple(r) for r in salted.collect()) == fast, how
    # the hot key's rows are spread over several salts
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in big.columns]), F.lit(8))
    assert big.filter("address = 'hot'").select(salt.alias("s")).distinct().count() > 4


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_labelled_flows_same_with_salted_labels(spark, folder):
    from tests.conftest import DATA
    from ledgerlens.sources.tables import Ledger

    ledger = Ledger.read(spark, str(DATA / folder))
    fast = sorted(tuple(r) for r in balances.labelled_flows_daily(ledger.traces, ledger.labels, True).collect())
    # without Spark's own small-table broadcast, the salted path is a shuffle join
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        salted = balances.labelled_flows_daily(ledger.traces, ledger.labels, broadcast_labels=False)
        plan = plan_of(salted)
        assert "BroadcastHashJoin" not in plan and "CartesianProduct" not in plan
        assert "SortMergeJoin" in plan
        got = sorted(tuple(r) for r in salted.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == fast


def test_label_join_sees_pairs_not_transfers(spark):
    plan = plan_of(balances.run_labelled_flows_daily(spark, SF001))
    tree = plan.split("\n\n")[0].splitlines()
    joins = [i for i, ln in enumerate(tree) if "Join" in ln]
    pair_sums = [i for i, ln in enumerate(tree) if "HashAggregate" in ln]
    # the first join from the bottom sits above the per-(day, sender, receiver) aggregation
    assert joins and pair_sums and max(pair_sums) > max(joins)
    details = plan.split("\n\n", 1)[1]
    assert "Keys [3]: [_groupingexpression" in details or "Keys [3]:" in details
