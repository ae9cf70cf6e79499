"""Benchmark decontamination: tiling against a plain greedy search, and leaks in small corpora."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from ledgerlens.llm import benchmark_overlap as bo


def plain_tiling(item, text, least):
    """Greedy string tiling by comparing every pair of positions; the first of equally long runs is marked first."""
    used_item, used_text, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while (i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n]
                       and i + n not in used_item and j + n not in used_text):
                    n += 1
                if n > best[0]:
                    best = (n, i, j)
        n, i, j = best
        if n < least:
            return tiles
        used_item |= set(range(i, i + n))
        used_text |= set(range(j, j + n))
        tiles.append((i, j, n))


@pytest.mark.parametrize("seed", range(12))
def test_tiles_equal_a_plain_greedy_search(seed):
    rnd = random.Random(seed)
    item = np.array([rnd.randrange(9) for _ in range(40)], np.uint64)
    parts = [item[10:25], item[0:10], item[22:40], np.array([rnd.randrange(9) for _ in range(20)], np.uint64)]
    rnd.shuffle(parts)
    text = np.concatenate(parts)
    assert bo.tile(item, text) == plain_tiling(list(item), list(text), bo.TILE_WORDS)


def test_long_repetitive_text_needs_little_memory():
    words = " ".join(["again"] * 30)
    items = bo._Items(list(range(50)), pa.array([f"{words} o{i} p{i} q{i}" for i in range(50)]))
    text = pa.array(["again " * 160_000 + "o7 p7 q7"])
    tracemalloc.start()
    found = {item: share for _, item, _, share in items.leaks(text, 0.5)}
    assert tracemalloc.get_traced_memory()[1] < 500_000_000
    tracemalloc.stop()
    assert {item: round(share * 33) for item, share in found.items()} == {i: 33 if i == 7 else 30 for i in range(50)}


def test_whole_reordered_and_partial_items(spark):
    words = [f"w{i}" for i in range(40)]
    other = [f"o{i}" for i in range(300)]
    benchmark = spark.createDataFrame(
        [(1, " ".join(words), 0), (2, None, 0), (3, "too short", 0), (4, "", 0)], "item_id long, text string, doc_id int"
    )
    moved = words[20:] + other[:50] + words[:20]
    rows = [
        (10, " ".join(other[:100] + words + other[100:])), (11, "\n".join(moved).upper()), (12, " ".join(other)),
        (13, " ".join(words[:12] + other)), (14, None), (15, ""), (16, "too short"), (17, " ".join(words[::-1])),
        (18, " ".join(other * 100 + words)),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, item_id string")
    for block in (bo.BLOCK_CHARS, 20):
        found = {r.doc_id: r for r in bo.benchmark_overlap(docs, benchmark, block_chars=block).collect()}
        assert set(found) == {10, 11, 18} and found[10].coverage == 1 and found[11].tiles == 2
    clean = bo.without_benchmark(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {12, 13, 14, 15, 16, 17}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert bo.benchmark_overlap(docs, none).count() == 0
    assert bo.benchmark_overlap(docs.limit(0), none).count() == 0
