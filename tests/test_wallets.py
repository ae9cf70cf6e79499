"""Funding clusters against a plain search for first transfers and union-find.

All hand-made rows are made up for the tests (see tests/rows.py).
"""

from __future__ import annotations

import random

import pytest

from ledgerlens.operators.components import _towards_minimum, component_of
from ledgerlens.operators.inputs import contract_trades
from ledgerlens.plans import wallets
from ledgerlens.plans.params import DEFAULTS
from ledgerlens.sources.schemas import ADDRESS_LABELS
from ledgerlens.sources.tables import Ledger
from tests.conftest import ODD, SF01
from tests.rows import TRACKED, logs, trade_payload, traces, ts


def by_union(links):
    """Smallest member of each node's component."""
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        if a is not None and b is not None:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {x: find(x) for x in root}


@pytest.mark.parametrize("hub_links", [3, 1_000_000])
def test_components_equal_union_find(spark, hub_links):
    rnd = random.Random(5)
    links = [(f"n{i:04d}", f"n{i + 1:04d}") for i in range(300)]  # a long chain
    links += [("hub", f"leaf{i:03d}") for i in range(200)] + [(f"x{rnd.randint(0, 99)}", f"x{rnd.randint(0, 99)}") for _ in range(70)]
    links += [("hub", "leaf001"), ("leaf001", "hub"), (None, "a"), ("b", None)]
    rnd.shuffle(links)
    got = component_of(spark.createDataFrame(links, "a string, b string"), hub_links=hub_links).collect()
    expected = {n: c for n, c in by_union(links).items() if any(n in link and link[0] != link[1] and None not in link for link in links)}
    assert len(got) == len(expected)
    assert {r.node: r.component for r in got} == expected


def test_no_task_of_a_round_is_handed_several_partitions(spark):
    """Such a task would hold the sort and hash memory of all of them at once."""
    links = spark.range(100).selectExpr("id + 1 AS a", "id AS b")
    for larger in (True, False):
        plan = _towards_minimum(links, larger=larger, hub_links=10)._jdf.queryExecution().toString()
        assert "Exchange" in plan and "Coalesce " not in plan and "Repartition " not in plan


def plain(trades, moves, labelled):
    """Clusters by scanning all transfers for each trader."""
    first_trade = {}
    for t in trades:
        first_trade[t.trader] = min(t.block_timestamp, first_trade.get(t.trader, t.block_timestamp))
    funders = dict.fromkeys(first_trade)
    for m in sorted(moves, key=lambda m: (m.block_timestamp, m.block_number, m.trace_index, m.trace_id)):
        a, b = m.from_address, m.to_address
        if m.tx_status == "SUCCESS" and (m.eth_value or 0) > 0 and a != b and a not in labelled:
            if b in funders and funders[b] is None and m.block_timestamp < first_trade[b]:
                funders[b] = a
    cluster = by_union([(t, f if f is not None else t) for t, f in funders.items()])
    members = [cluster[t] for t in funders]
    return sorted((t, f or "", cluster[t], members.count(cluster[t])) for t, f in funders.items())


@pytest.mark.parametrize("folder", [SF01, ODD], ids=["sf0.01", "odd"])
def test_equals_a_plain_search_on_the_tables(spark, folder):
    ledger = Ledger.read(spark, folder)
    p = DEFAULTS.resolved(ledger)
    trades = contract_trades(ledger.logs, p.address, p.since)
    got = wallets.trader_funding_clusters(trades, ledger.traces, ledger.labels).collect()
    labelled = {r.address for r in ledger.labels.collect()}
    assert sorted((r.trader, r.funder or "", r.cluster, r.cluster_size) for r in got) == plain(
        trades.collect(), ledger.traces.collect(), labelled
    )


def test_chains_hubs_and_unlinked_traders(spark):
    a, b, c, d, e, f = (f"0x{k}" for k in "abcdef")
    trades = contract_trades(
        logs(spark, [(i, "2023-09-05 10:00:00", "Trade", trade_payload(trader=t)) for i, t in enumerate([a, b, c, d, e, f])]),
        TRACKED, DEFAULTS.since,
    )
    moves = traces(
        spark,
        [
            (1, "2023-07-01 10:00:00", "0x1", b, 1, "SUCCESS"),  # long before the first report day
            (2, "2023-09-01 10:00:00", b, a, 1, "SUCCESS"),
            (3, "2023-09-01 09:00:00", "0xex", a, 1, "SUCCESS"),  # a labelled exchange: doesn't count
            (4, "2023-09-01 10:00:00", "0x2", c, 1, "SUCCESS"),
            (5, "2023-09-02 10:00:00", "0x2", d, 1, "SUCCESS"),
            (5, "2023-09-02 10:00:00", "0x2", d, 1, "SUCCESS"),  # exact copy
            (6, "2023-09-05 10:00:00", "0x2", e, 1, "SUCCESS"),  # not before the first trade
            (7, "2023-09-01 10:00:00", "0x2", f, 0, "SUCCESS"),  # no value
            (8, "2023-09-01 10:00:00", "0x2", f, 1, "FAIL"),
            (9, "2023-09-01 10:00:00", f, f, 1, "SUCCESS"),
        ],
    )
    labels = spark.createDataFrame([("0xex", None, "exchange", "cex", None, ts("2023-01-01"))], ADDRESS_LABELS)
    got = sorted(tuple(r) for r in wallets.trader_funding_clusters(trades, moves, labels).collect())
    assert got == [(a, b, "0x1", 2), (b, "0x1", "0x1", 2), (c, "0x2", "0x2", 2), (d, "0x2", "0x2", 2), (e, None, e, 1), (f, None, f, 1)]
