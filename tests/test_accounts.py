"""Account statements: equal in any number of chunks, and in line with the balance and fee reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlens.plans import accounts, balances, calls
from ledgerlens.plans.params import DEFAULTS
from ledgerlens.sources.tables import Ledger
from tests.conftest import ODD, SF01
from tests.oracle import assert_same_rows


def test_busy_accounts_reach_over_chunks(spark):
    ledger = Ledger.read(spark, SF01)
    p = DEFAULTS.resolved(ledger)
    lines = accounts.account_lines(ledger.txs, ledger.traces, ledger.logs, p.address, p.since)
    whole, cut = (accounts.account_statements(lines, n) for n in (1, 9))
    assert_same_rows(cut.collect(), cut.columns, whole.collect(), whole.columns)


@pytest.mark.parametrize("folder", [SF01, ODD], ids=["sf0.01", "odd"])
def test_totals_equal_the_balance_and_fee_reports(spark, folder):
    total = accounts.run_account_statements(spark, folder).agg(F.sum("paid"), F.sum("received"), F.sum("network_fee")).first()
    balance = balances.run_tvl_daily(spark, folder).collect()[-1].cumulative_balance
    fees = calls.run_caller_gas_fees_daily(spark, folder)
    column = next(c for c in fees.columns if "fee" in c)
    assert total[0] - total[1] == pytest.approx(balance, rel=1e-9)
    assert total[2] == pytest.approx(fees.agg(F.sum(column)).first()[0], rel=1e-9)
