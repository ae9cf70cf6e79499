"""Exact search against a plain sort of all inner products."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import vector_search as vs
from tests.conftest import SF1


def plain(rows, k):
    """Top k of every row whose id is divisible by 10, by sorting all scores."""
    good = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for q, a in dict(r for r in good if r[0] % 10 == 0).items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in good if i != q)[:k]
        out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores)]
    return sorted(out)


@pytest.mark.parametrize("block", [4, 50_000])
def test_equals_sorting_all_scores(spark, block):
    rnd = random.Random(4)
    # Made-up vectors with ties, repeats, missing and non-finite components and other lengths.
    rows = [(i, [float(np.float32(rnd.gauss(0, 1 + d))) for d in range(8)]) for i in range(400)]
    rows += [(i, rows[3][1]) for i in range(400, 520)]
    rows += [(600, None), (610, [1.0, None]), (620, [float("nan")] * 8), (630, [float("inf")] * 8), (640, []), (651, [2.0])]
    docs = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    got = vs.top_k(docs.repartition(5), F.col("vec_id") % 10 == 0, 7, block).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, 7)


def test_few_candidates_and_empty_table(spark):
    rows = spark.createDataFrame([(10, [1.0]), (11, [0.5])], "vec_id long, embedding array<double>")
    got = vs.top_k(rows, F.col("vec_id") % 10 == 0).collect()
    assert [tuple(r) for r in got] == [(10, 1, 11, 524288)]
    assert vs.top_k(rows.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_terms_beyond_the_essential_ones_are_probed_for_few():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(0, 1, (4000, 32)) * np.geomspace(1000, 10, 32))
    best = vs.BestScores(8, 5)
    vs.search_block(best, 0, np.arange(8), vectors[:8], np.arange(2000), vectors[:2000])
    probed = vs.search_block(best, 0, np.arange(8), vectors[:8], np.arange(2000, 4000), vectors[2000:])
    assert probed < 8 * 2000 / 20


def test_most_pairs_of_real_embeddings_skip_terms(spark):
    table = spark.read.parquet(f"{SF1}/embeddings.parquet").select("vec_id", "embedding").toArrow().combine_chunks()
    ids, vectors = vs.scaled_vectors(*(table.column(c).combine_chunks() for c in range(2)))
    queries = ids % 100 == 0
    start = vs.starting_scores(ids[queries], vectors[queries], ids[:1000], vectors[:1000], 10)
    best = vs.BestScores(int(queries.sum()), 10, start)
    probed = vs.search_block(best, 0, ids[queries], vectors[queries], ids, vectors)
    assert 0 < probed < 0.2 * queries.sum() * len(ids)
    for q, query in enumerate(np.flatnonzero(queries)):
        scores = sorted((-s, i) for s, i in zip(vectors @ vectors[query], ids, strict=True) if i != ids[query])[:10]
        assert [(-s, i) for s, i in zip(best.scores[q], best.ids[q], strict=True)] == scores
