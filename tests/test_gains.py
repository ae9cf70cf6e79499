"""Realised gains against a plain queue of purchases for each trader and subject.

All hand-made rows are made up for the tests (see tests/rows.py).
"""

from __future__ import annotations

import math
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.inputs import contract_trades
from ledgerlens.plans import gains
from ledgerlens.plans.params import DEFAULTS
from ledgerlens.sources.tables import Ledger
from tests.conftest import ODD, SF001, SF01
from tests.rows import SUBJECT, SUBJECT2, TRACKED, WALLET, WALLET2, logs, trade_payload

FIELDS = ["share_amount", "protocol_fee_wei", "subject_fee_wei"]
EXTRA = ("block_number", "event_index")


def by_queue(trades):
    """FIFO matching, one trade after another."""
    lots, out = defaultdict(deque), {}
    for t in sorted(trades, key=lambda t: (t.block_timestamp, t.block_number, t.event_index, t.log_id)):
        if t.share_amount is None or t.share_amount <= 0:
            continue
        fees = (t.protocol_fee_wei or 0) + (t.subject_fee_wei or 0)
        queue, left = lots[t.trader, t.subject], t.share_amount
        if t.is_buy:
            queue.append([t, left, t.eth_amount_wei + fees])
            continue
        while left:
            lot = queue[0] if queue else None
            used = min(left, lot[1]) if lot else left
            proceeds = float(t.eth_amount_wei - fees) * float(used) / float(t.share_amount) / 1e18
            cost = float(lot[2]) * float(used) / float(lot[0].share_amount) / 1e18 if lot else None
            held = int((t.block_timestamp - lot[0].block_timestamp).total_seconds() // 1) if lot else None
            out[t.log_id, lot[0].log_id if lot else None] = (t.trader, t.subject, used, cost, proceeds, held)
            left -= used
            if lot:
                lot[1] -= used
                if not lot[1]:
                    queue.popleft()
    return out


def check(trades, chunks):
    rows = gains.realised_gains_by_lot(trades, chunks).collect()
    expected = by_queue(trades.collect())
    assert len(rows) == len(expected)
    for r in rows:
        trader, subject, shares, cost, proceeds, held = expected[r.sell_log_id, r.buy_log_id]
        assert (r.trader, r.subject, r.shares, r.held_seconds) == (trader, subject, shares, held)
        assert math.isclose(r.proceeds, proceeds, rel_tol=1e-12, abs_tol=1e-15)
        if cost is None:
            assert r.cost is None and r.gain is None
        else:
            assert math.isclose(r.cost, cost, rel_tol=1e-12, abs_tol=1e-15)
            assert math.isclose(r.gain, proceeds - cost, rel_tol=1e-9, abs_tol=1e-12)
    return rows


@pytest.mark.parametrize("folder,chunks", [(SF001, None), (SF01, 7), (ODD, 3)], ids=["sf0.001", "sf0.01", "odd"])
def test_equals_a_queue_on_the_tables(spark, folder, chunks):
    ledger = Ledger.read(spark, folder)
    p = DEFAULTS.resolved(ledger)
    trades = contract_trades(ledger.logs, p.address, p.since, FIELDS, EXTRA)
    assert check(trades, chunks)


@pytest.mark.parametrize("chunks", [1, 5, 40])
def test_equals_a_queue_with_one_busy_pair(spark, chunks):
    # One pair with sales before purchases, sales over many purchases and the reverse, and equal times.
    rows, state = [], 12345
    for i in range(400):
        state = (state * 1103515245 + 12345) % 2**31
        buy = state % 100 < (30 if i % 80 < 40 else 62)
        subject = SUBJECT2 if i % 11 == 0 else SUBJECT
        payload = trade_payload(is_buy=buy, subject=subject, eth=0.5 + state % 7, shares=1 + state // 128 % (40 if i % 9 == 0 else 4))
        rows.append((i, f"2023-09-{1 + i // 20:02d} 10:00:{i // 3 % 60:02d}", "Trade", payload, i % 4))
    trades = contract_trades(logs(spark, rows), TRACKED, DEFAULTS.since, FIELDS, EXTRA)
    got = check(trades, chunks)
    assert sum(r.buy_log_id is None for r in got) > 5 and sum(r.buy_log_id is not None for r in got) > 100


def test_worked_example(spark):
    trades = [
        (1, "2023-09-01 10:00:00", "Trade", trade_payload(is_buy=False, eth=2, fee=0.1, shares=2)),  # nothing held yet
        (2, "2023-09-01 11:00:00", "Trade", trade_payload(eth=3, fee=0.15, shares=3)),
        (3, "2023-09-01 12:00:00", "Trade", trade_payload(eth=4, shares=1, drop=("protocolEthAmount", "subjectEthAmount"))),
        (4, "2023-09-02 11:00:00", "Trade", trade_payload(is_buy=False, eth=10, fee=0.5, shares=5)),  # one share too many
        (4, "2023-09-02 11:00:00", "Trade", trade_payload(is_buy=False, eth=10, fee=0.5, shares=5)),  # exact copy
        (5, "2023-09-03 11:00:00", "Trade", trade_payload(eth=1, shares=1)),  # covers no earlier sale
        (6, "2023-09-03 12:00:00", "Trade", trade_payload(trader=WALLET2, is_buy=False, eth=1, fee=0, shares=0)),
    ]
    table = contract_trades(logs(spark, trades), TRACKED, DEFAULTS.since, FIELDS, EXTRA)
    rows = gains.realised_gains_by_lot(table).orderBy("sell_log_id", F.col("buy_log_id").asc_nulls_last()).collect()
    got = [(r.trader, r.sell_log_id, r.buy_log_id, int(r.shares), r.cost, round(r.proceeds, 9), r.held_seconds) for r in rows]
    assert got == [
        (WALLET, 1, None, 2, None, 1.8, None),
        (WALLET, 4, 2, 3, 3.3, 5.4, 86400),
        (WALLET, 4, 3, 1, 4.0, 1.8, 82800),
        (WALLET, 4, None, 1, None, 1.8, None),
    ]


def test_no_trades(spark):
    table = contract_trades(logs(spark, []), TRACKED, DEFAULTS.since, FIELDS, EXTRA)
    assert gains.realised_gains_by_lot(table).count() == 0
