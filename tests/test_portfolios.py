"""Portfolio snapshots: carried positions, last known prices, and earlier snapshots that stay.

All rows are made up for the tests (see tests/rows.py).
"""

from __future__ import annotations

from datetime import date

from ledgerlens.operators.inputs import contract_trades
from ledgerlens.plans import portfolios
from ledgerlens.plans.params import DEFAULTS
from tests.rows import SUBJECT, SUBJECT2, TRACKED, WALLET, WALLET2, logs, trade_payload

LAUNCH = "2023-08-10"


def report(spark, rows):
    trades = contract_trades(logs(spark, rows), TRACKED, DEFAULTS.since, ["share_amount"], ("block_number", "event_index"))
    got = portfolios.portfolio_value_weekly(trades, LAUNCH).orderBy("date", "trader").collect()
    return [(r.date, r.trader, r.subjects, int(r.shares), round(r.value, 9)) for r in got]


TRADES = [
    (1, "2023-08-09 10:00:00", "Trade", trade_payload(eth=2, shares=2)),  # held at the launch day, which has no snapshot
    (2, "2023-08-17 23:59:59", "Trade", trade_payload(trader=WALLET2, eth=9, shares=3)),  # last second of a Thursday
    (3, "2023-08-18 00:00:00", "Trade", trade_payload(subject=SUBJECT2, eth=5, shares=1)),
    (4, "2023-09-01 10:00:00", "Trade", trade_payload(trader=WALLET2, is_buy=False, eth=6, shares=3)),  # sold out
    (5, "2023-09-01 10:00:00", "Trade", trade_payload(trader=WALLET2, subject=SUBJECT2, is_buy=False, eth=7, shares=1)),  # oversold
    (6, "2023-09-07 00:00:00", "Trade", trade_payload(is_buy=False, eth=4, shares=1)),
]


def test_quiet_weeks_keep_positions_and_prices(spark):
    assert report(spark, TRADES) == [
        (date(2023, 8, 17), WALLET, 1, 2, 6.0),
        (date(2023, 8, 17), WALLET2, 1, 3, 9.0),
        (date(2023, 8, 24), WALLET, 2, 3, 11.0),
        (date(2023, 8, 24), WALLET2, 1, 3, 9.0),
        (date(2023, 8, 31), WALLET, 2, 3, 11.0),
        (date(2023, 8, 31), WALLET2, 1, 3, 9.0),
        (date(2023, 9, 7), WALLET, 2, 2, 11.0),
    ]


def test_later_trades_change_no_earlier_snapshot(spark):
    whole = report(spark, TRADES)
    for n in range(1, len(TRADES)):
        part = report(spark, TRADES[:n])
        assert part == [r for r in whole if r[0] <= max((p[0] for p in part), default=date.min)]


def test_no_trades(spark):
    assert report(spark, []) == []
