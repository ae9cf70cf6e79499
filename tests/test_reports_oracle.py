"""Every report with a DuckDB SQL statement equals DuckDB's answer over the same files."""

from __future__ import annotations

import pytest

from ledgerlens.plans import accounts, audits, balances, calls, jobs, portfolios, publish, related, subjects, trades, weekly
from ledgerlens.plans.trades import HEATMAP_VOLUME_LOCAL_SQL, HEATMAP_VOLUME_SQL
from ledgerlens.plans.weekly import VOLUME_FEES_WEEKLY_SQL
from tests.conftest import ODD, SF001, SF01
from tests.oracle import compare

CASES = [
    ("tvl_daily", balances.run_tvl_daily, balances.TVL_DAILY_SQL),
    ("net_inflow_by_sign", balances.run_net_inflow_by_sign, balances.NET_INFLOW_BY_SIGN_SQL),
    ("series_extent", balances.run_series_extent, balances.SERIES_EXTENT_SQL),
    ("contract_balances_daily", balances.run_contract_balances_daily, balances.CONTRACT_BALANCES_DAILY_SQL),
    ("labelled_flows_daily", balances.run_labelled_flows_daily, balances.LABELLED_FLOWS_DAILY_SQL),
    ("fee_reconciliation_daily", balances.run_fee_reconciliation_daily, balances.FEE_RECONCILIATION_DAILY_SQL),
    ("tx_daily_by_status", calls.run_tx_daily_by_status, calls.TX_DAILY_BY_STATUS_SQL),
    ("tx_status_pivot", calls.run_tx_status_pivot, calls.TX_STATUS_PIVOT_SQL),
    ("date_label", calls.run_date_label, calls.DATE_LABEL_SQL),
    ("tx_hourly", calls.run_tx_hourly, calls.TX_HOURLY_SQL),
    ("tx_heatmap", calls.run_tx_heatmap, calls.TX_HEATMAP_SQL),
    ("tx_heatmap_local", calls.run_tx_heatmap_local, calls.TX_HEATMAP_LOCAL_SQL),
    ("contract_calls_daily", calls.run_contract_calls_daily, calls.CONTRACT_CALLS_DAILY_SQL),
    ("caller_gas_fees_daily", calls.run_caller_gas_fees_daily, calls.CALLER_GAS_FEES_DAILY_SQL),
    ("function_failure_rates", calls.run_function_failure_rates, calls.FUNCTION_FAILURE_RATES_SQL),
    ("trade_stats_daily", trades.run_trade_stats_daily, trades.TRADE_STATS_DAILY_SQL),
    ("trade_count_share", trades.run_trade_count_share, trades.TRADE_COUNT_SHARE_SQL),
    ("trade_volume_share", trades.run_trade_volume_share, trades.TRADE_VOLUME_SHARE_SQL),
    ("volume_fees_hourly", trades.run_volume_fees_hourly, trades.VOLUME_FEES_HOURLY_SQL),
    ("volume_fees_daily", trades.run_volume_fees_daily, trades.VOLUME_FEES_DAILY_SQL),
    ("volume_heatmap", trades.run_volume_heatmap, HEATMAP_VOLUME_SQL),
    ("volume_heatmap_local", trades.run_volume_heatmap_local, HEATMAP_VOLUME_LOCAL_SQL),
    ("payload_quality_daily", trades.run_payload_quality_daily, trades.PAYLOAD_QUALITY_DAILY_SQL),
    ("trade_events", trades.run_trade_events, trades.TRADE_EVENTS_SQL),
    ("subject_trade_stats", subjects.run_subject_trade_stats, subjects.SUBJECT_TRADE_STATS_SQL),
    ("top_subjects_by_volume", subjects.run_top_subjects_by_volume, subjects.TOP_SUBJECTS_BY_VOLUME_SQL),
    ("top_traders_by_volume", subjects.run_top_traders_by_volume, subjects.TOP_TRADERS_BY_VOLUME_SQL),
    ("trader_holdings", subjects.run_trader_holdings, subjects.TRADER_HOLDINGS_SQL),
    ("subject_price_daily", subjects.run_subject_price_daily, subjects.SUBJECT_PRICE_DAILY_SQL),
    ("daily_active_traders", subjects.run_daily_active_traders, subjects.DAILY_ACTIVE_TRADERS_SQL),
    ("subject_fees_daily", subjects.run_subject_fees_daily, subjects.SUBJECT_FEES_DAILY_SQL),
    ("share_supply_daily", subjects.run_share_supply_daily, subjects.SHARE_SUPPLY_DAILY_SQL),
    ("volume_concentration_daily", subjects.run_volume_concentration_daily,
     subjects.VOLUME_CONCENTRATION_DAILY_SQL),
    ("trader_net_flows", subjects.run_trader_net_flows, subjects.TRADER_NET_FLOWS_SQL),
    ("subject_holders_daily", subjects.run_subject_holders_daily, subjects.SUBJECT_HOLDERS_DAILY_SQL),
    ("trade_size_buckets_daily", subjects.run_trade_size_buckets_daily, subjects.TRADE_SIZE_BUCKETS_DAILY_SQL),
    ("portfolio_value_weekly", portfolios.run_portfolio_value_weekly, portfolios.PORTFOLIO_VALUE_WEEKLY_SQL),
    ("report_restatements_daily", audits.run_report_restatements_daily, audits.REPORT_RESTATEMENTS_DAILY_SQL),
    ("trade_settlement_audit", audits.run_trade_settlement_audit, audits.TRADE_SETTLEMENT_AUDIT_SQL),
    ("ledger_integrity_audit", audits.run_ledger_integrity_audit, audits.LEDGER_INTEGRITY_AUDIT_SQL),
    ("weekly_scorecard", weekly.run_weekly_scorecard, weekly.WEEKLY_SCORECARD_SQL),
    ("account_statements", accounts.run_account_statements, accounts.ACCOUNT_STATEMENTS_SQL),
    ("publish_daily_ledger", publish.run_publish_daily_ledger, publish.DAILY_LEDGER_SQL),
    ("related_subjects", related.run_related_subjects, related.RELATED_SUBJECTS_SQL),
    ("reporting_week_calendar", weekly.run_reporting_week_calendar, weekly.REPORTING_WEEK_CALENDAR_SQL),
    ("volume_fees_weekly", weekly.run_volume_fees_weekly, VOLUME_FEES_WEEKLY_SQL),
    ("tvl_weekly_snapshot", weekly.run_tvl_weekly_snapshot, weekly.TVL_WEEKLY_SNAPSHOT_SQL),
    ("trader_cohort_retention_weekly", weekly.run_trader_cohort_retention_weekly,
     weekly.TRADER_COHORT_RETENTION_WEEKLY_SQL),
    ("ledger_sql", jobs.run_ledger_sql, balances.TVL_DAILY_SQL),
]


@pytest.mark.parametrize("name,runner,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", [SF001, SF01, ODD], ids=["sf0.001", "sf0.01", "odd"])
def test_report_matches_its_sql(spark, name, runner, sql, folder):
    assert compare(runner(spark, folder), folder, sql) > 0


@pytest.mark.parametrize(
    "runner,sql",
    [
        (trades.run_volume_fees_hourly, trades.VOLUME_FEES_HOURLY_SQL),
        (trades.run_trade_stats_daily, trades.TRADE_STATS_DAILY_SQL),
        (weekly.run_volume_fees_weekly, VOLUME_FEES_WEEKLY_SQL),
        (balances.run_tvl_daily, balances.TVL_DAILY_SQL),
        (calls.run_tx_daily_by_status, calls.TX_DAILY_BY_STATUS_SQL),
    ],
)
def test_ordered_reports_come_in_key_order(spark, runner, sql):
    compare(runner(spark, SF01), SF01, sql, ordered=True)
