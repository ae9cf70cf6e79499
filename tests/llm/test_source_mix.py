"""Source mixing: targets against a plain water-filling loop, and how near the mix comes."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import source_mix as sm


def plain_targets(sizes):
    """Share by weight, cap, and share the excess again until no source is above its cap."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: sm.WEIGHTS[i % 3] for i, s in enumerate(names)}
    budget, fixed = 1.5 * sum(sizes.values()), {}
    while True:
        free = [s for s in names if s not in fixed]
        level = (budget - sum(fixed.values())) / max(sum(weight[s] for s in free), 1)
        over = [s for s in free if weight[s] * level > 2 * sizes[s]]
        if not over:
            return fixed | {s: weight[s] * level for s in free}
        fixed |= {s: 2.0 * sizes[s] for s in over}


def corpus(seed, sources, docs):
    """Made-up documents, a third of them from one source."""
    rnd = random.Random(seed)
    return [
        (i, rnd.choice(sources) if rnd.random() < 0.66 else sources[0], " w\n" * rnd.choice([0, 3, 40, 200]))
        for i in range(docs)
    ]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_targets_and_taken_words(spark, seed, monkeypatch):
    monkeypatch.setattr(sm, "STRETCH_DOCUMENTS", 50)
    rows = corpus(seed, ["b", "a", None, "", "\U0001f600", "\uffee", "c"], 3000)
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    plan = sm.mix_plan(docs.repartition(5)).collect()
    assert len(plan) == len(rows)
    sizes, taken, got = {}, {}, {}
    for r in plan:
        assert 0 <= r.copies <= 2
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        got[r.source] = r.target
    assert got == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - got[s]) <= 400 for s in sizes)
    assert sum(taken.values()) <= 1.5 * sum(sizes.values()) + 1
    assert sorted(sm.mix_plan(docs.repartition(2)).collect()) == sorted(plan)


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100},
        {f"s{i:02}": 1000 + i for i in range(20)},
        {f"s{i:02}": 10_000 if i == 6 else 900 + 10 * i for i in range(20)},
    ],
    ids=["three even", "twenty even", "one hot"],
)
def test_targets_with_several_sources_below_their_limit(spark, sizes):
    found = sm.source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    got = {r.source: r.target for r in found}
    assert got == pytest.approx(plain_targets(sizes))
    assert sum(got.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert sum(got[s] < 2 * sizes[s] for s in sizes) > 1


def test_words_are_counted_by_ascii_white_space(spark):
    texts = [None, "", " ", "a b", "a\u00a0b", "a\x0bb\x0cc\rd\x85e", "\x1ca"]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in frame.select(sm.word_count("text")).collect()] == [0, 0, 0, 2, 1, 4, 1]


def test_odd_tables(spark):
    schema = "doc_id long, source string, text string, copies int, target int"
    assert sm.mix_plan(spark.createDataFrame([], schema)).count() == 0
    blank = spark.createDataFrame([(1, None, None, 0, 0), (2, "a", "", 0, 0)], schema)
    assert sorted(r.copies for r in sm.mix_plan(blank).collect()) == [1, 1]
    twice = spark.createDataFrame([(1, "a", "x y", 7, 8), (1, "a", "x y", 7, 8), (2, "b", "z", 7, 8)], schema)
    assert sm.mixed(twice).columns == twice.columns
    assert sm.mixed(twice).agg(F.count("*")).first()[0] >= 2
