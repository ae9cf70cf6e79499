"""Related subjects against counting every pair, with and without collectors.

All holdings are made up for the tests.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from ledgerlens.plans.related import related_subjects


def plain(holdings, k):
    holders = defaultdict(set)
    for trader, subject, n in holdings:
        if n > 0:
            holders[subject].add(trader)
    out = []
    for s, mine in holders.items():
        others = [(-len(mine & theirs), len(theirs), o) for o, theirs in holders.items() if o != s and mine & theirs]
        out += [(s, i, o, -n, len(mine), -n / len(mine) * 100) for i, (n, _, o) in enumerate(sorted(others)[:k], 1)]
    return sorted(out)


def report(spark, holdings, **kwargs):
    df = spark.createDataFrame(holdings, "trader string, subject string, net_shares bigint")
    return sorted(tuple(r) for r in related_subjects(df, **kwargs).collect())


@pytest.mark.parametrize("collector_holdings", [500, 12, 2], ids=["none", "some", "more than there are bits for"])
@pytest.mark.parametrize("k", [1, 4])
def test_equals_counting_every_pair(spark, k, collector_holdings):
    rnd = random.Random(k)
    holdings = {(f"t{rnd.randint(0, 40):02d}", f"s{int(rnd.paretovariate(0.7)) % 60:02d}") for _ in range(250)}
    for bot in range(4):
        holdings |= {(f"bot{bot}", f"s{rnd.randint(0, 80):02d}") for _ in range(30)}
    rows = [(t, s, rnd.choice([1, 1, 5, 0, -2])) for t, s in sorted(holdings)]
    got, expected = report(spark, rows, k=k, collector_holdings=collector_holdings), plain(rows, k)
    assert [r[:5] for r in got] == [r[:5] for r in expected]
    assert [r[5] for r in got] == pytest.approx([r[5] for r in expected])


def test_lone_holdings_and_own_shares(spark):
    rows = [("s1", "s1", 1), ("s1", "s2", 1), ("x", "s3", 1), ("y", "s1", 0), ("y", "s3", 4)]
    assert report(spark, rows) == [("s1", 1, "s2", 1, 1, 100.0), ("s2", 1, "s1", 1, 1, 100.0)]
    assert report(spark, rows[2:3]) == []
