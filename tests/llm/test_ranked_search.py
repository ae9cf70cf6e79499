"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import ranked_search as rs

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def plain(docs, items, k):
    """Top k of each item by scoring all documents, straight from the formula."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    documents = sum(bool(c) for _, c in held)
    total = sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    own = {}
    for item, text in items:
        own.setdefault(item, set()).update(terms(text))
    out = []
    for item, wanted in own.items():
        scores = []
        for doc, counts in held:
            m = 10 + 90 * sum(counts.values()) * documents // total
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
                * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m))
                for t in wanted if counts[t]
            )
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def made_up_texts(rnd, n):
    words = [f"w{i}" for i in range(40)] + ["Été", "straße", "x1y", "A-B"]
    shares = [1 / (i + 1) for i in range(len(words))]
    return [" ".join(rnd.choices(words, shares, k=rnd.randint(1, 30))) for _ in range(n)]


@pytest.mark.parametrize("block_chars,shard", [(4_000_000, 1 << 16), (150, 37)])
def test_equals_scoring_all_documents(spark, monkeypatch, block_chars, shard):
    monkeypatch.setattr(rs, "FIRST_READS", 4)
    monkeypatch.setattr(rs, "SHARD_DOCUMENTS", shard)
    rnd = random.Random(7)
    docs = list(enumerate(made_up_texts(rnd, 300)))
    # Made-up odd rows: copies that tie, a missing text, one without terms, a very long one, a missing id.
    docs += [(900 + i, docs[3][1]) for i in range(20)]
    docs += [(1000, None), (1001, " -- "), (1002, "w1 w39 " * 20_000), (None, "w1 w2"), (1003, "w5")]
    items = list(enumerate(made_up_texts(rnd, 12))) + [(3, "w39 w38"), (20, None), (21, "nowhere"), (22, "")]
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, rank int")
    got = rs.ranked_search(table.repartition(3), spark.createDataFrame(items, "item_id long, text string"), 7, block_chars)
    assert sorted(tuple(r) for r in got.collect()) == plain(docs, items, 7)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert rs.ranked_search(docs.limit(0), items).count() == 0
    assert rs.ranked_search(docs, items.limit(0)).count() == 0


def test_reading_stops_before_the_lists_end():
    class Counted(np.ndarray):
        """Gains that note how far they were read."""

        deepest = 0

        def __getitem__(self, part):
            if isinstance(part, slice) and part.stop:
                Counted.deepest = max(Counted.deepest, part.stop)
            return np.asarray(super().__getitem__(part))

    documents = 200_000
    gains = np.arange(documents, 0, -1).view(Counted)
    found, scores = rs.best_documents([(np.arange(documents), gains)], documents, 5)
    assert found.tolist() == [0, 1, 2, 3, 4]
    assert scores.tolist() == [documents - i for i in range(5)]
    assert Counted.deepest < documents / 50
