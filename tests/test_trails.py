"""The outflow trail against one pass over all transfers in their order.

All hand-made rows are made up for the tests (see tests/rows.py).
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerlens.operators import joins
from ledgerlens.plans import trails
from ledgerlens.plans.params import DEFAULTS
from ledgerlens.sources.schemas import ADDRESS_LABELS
from ledgerlens.sources.storage import discard
from ledgerlens.sources.tables import Ledger
from tests.conftest import ODD, SF01
from tests.rows import TRACKED, traces, ts


def plain(moves, kinds, contract):
    moves = {m.trace_id: m for m in moves if m.tx_status == "SUCCESS" and (m.eth_value or 0) > 0}.values()
    found = {}
    for m in sorted(moves, key=lambda m: (m.block_timestamp, m.block_number, m.tx_hash, m.trace_index, m.trace_id)):
        a, b = m.from_address, m.to_address
        if a == b or not (a == contract or (a in found and a not in kinds)):
            continue
        if b != contract:
            hops = 1 if a == contract else found[a][2] + 1
            first = found.setdefault(b, [m.block_timestamp, a, hops, Decimal(0)])
            first[3] += m.eth_value
    return sorted((k, t, via, hops, float(total), kinds.get(k) or "") for k, (t, via, hops, total) in found.items())


def rows(df):
    return sorted((r.address, r.reached_at, r.via, r.hops, r.traced_eth, r.label_type or "") for r in df.collect())


@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_MAX_ROWS, 0], ids=["broadcast", "shuffled"])
@pytest.mark.parametrize("folder", [SF01, ODD], ids=["sf0.01", "odd"])
def test_equals_one_pass_in_order(spark, folder, broadcast_rows, monkeypatch):
    monkeypatch.setattr(joins.fits_broadcast, "__defaults__", (broadcast_rows,))
    ledger = Ledger.read(spark, folder)
    contract = DEFAULTS.resolved(ledger).address
    kinds = {r.address: r.label_type for r in ledger.labels.collect()}
    expected = plain(ledger.traces.collect(), kinds, contract)
    assert max(r[3] for r in expected) > 2
    assert rows(trails.outflow_trail(ledger.traces, ledger.labels, contract)) == expected


# Wallet names: any text does for an address here.
MOVES = [
    (1, "2023-09-01 09:00:00", "a", "early", 1, "SUCCESS"),  # before the trail reaches a
    (2, "2023-09-01 10:00:00", TRACKED, "a", 2, "SUCCESS"),
    (2, "2023-09-01 10:00:00", TRACKED, "a", 2, "SUCCESS"),  # exact copy
    (3, "2023-09-01 11:00:00", "a", "b", 1, "SUCCESS"),
    (4, "2023-09-01 12:00:00", "b", "c", 1, "SUCCESS"),
    (5, "2023-09-01 13:00:00", "c", "d", 1, "SUCCESS"),
    (6, "2023-09-01 14:00:00", TRACKED, "c", 5, "SUCCESS"),  # nearer, but later than through b
    (7, "2023-09-01 15:00:00", "d", "pool", 1, "SUCCESS"),
    (8, "2023-09-01 16:00:00", "pool", "beyond", 1, "SUCCESS"),  # the trail ends at labelled addresses
    (9, "2023-09-01 17:00:00", "d", "a", 3, "SUCCESS"),  # a circle
    (10, "2023-09-01 18:00:00", "d", "e", 0, "SUCCESS"),
    (11, "2023-09-01 18:00:00", "d", "e", 1, "FAIL"),
    (12, "2023-09-01 18:00:00", "d", TRACKED, 1, "SUCCESS"),
    (13, "2023-09-01 18:00:00", "d", "d", 1, "SUCCESS"),
]


def labels(spark):
    return spark.createDataFrame([("pool", None, "a pool", "dex", None, ts("2023-01-01"))], ADDRESS_LABELS)


def test_order_circles_and_ends(spark):
    got = [(r[0], *r[2:]) for r in rows(trails.outflow_trail(traces(spark, MOVES), labels(spark), TRACKED.upper().replace("0X", "0x")))]
    assert got == [
        ("a", TRACKED, 1, 5.0, ""), ("b", "a", 2, 1.0, ""), ("c", "b", 3, 6.0, ""), ("d", "c", 4, 1.0, ""), ("pool", "d", 5, 1.0, "dex"),
    ]


def test_later_transfers_change_no_arrival(spark):
    def arrivals(n):
        return {r[:4] for r in rows(trails.outflow_trail(traces(spark, MOVES[:n]), labels(spark), TRACKED))}

    steps = [arrivals(n) for n in (1, 5, 8, len(MOVES))]
    assert steps[0] == set() and all(a <= b for a, b in zip(steps, steps[1:]))


def test_only_own_work_folders_are_removed(spark, out_dir):
    with pytest.raises(ValueError):
        discard(spark, out_dir)
