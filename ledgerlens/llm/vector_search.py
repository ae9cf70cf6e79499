"""Exact top-k inner-product search with MaxScore.

Components are terms, and a block of vectors holds a posting list for each: the
vectors' values in it. What a term can add to a score in the block is its bound. For
each query the terms with the smallest bounds, as many as together stay well below
the query's k-th best score so far, are non-essential: no vector gets among the best
through them alone. The essential terms' lists are read for every vector. The others
are probed one after another, only for vectors whose score so far plus the bounds of
the terms still missing reaches the k-th best score.

Vectors are searched where they lie, each partition a shard with its own best k;
the shards' lists are then merged. All shards start from the k-th best score among a
few vectors, so they are selective from the first block on and return few rows.
Queries are sent to the shards in blocks of bounded size, one pass over the vectors each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.sources.tables import table_path

SCALE = 1024
TOP_K = 10
# Queries that every worker holds during one pass: about 25 MB at 64 components.
BLOCK_QUERIES = 50_000
_ROWS, _QUERIES = 4096, 512
# Share of the k-th best score that non-essential terms may reach together.
NON_ESSENTIAL = 0.35
# Vectors among which each query finds the score that it starts from.
START_VECTORS = 2000

RESULT = "query_id long, vec_id long, score long"


def scaled_vectors(ids: pa.Array, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Ids and components as floor(SCALE * x), whole numbers; shorter vectors end in zeros.

    Vectors that are null or hold a null or non-finite component are left out.
    """
    vectors = vectors.cast(pa.list_(pa.float64()))
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    flat = pc.fill_null(vectors.flatten(), float("nan")).to_numpy(zero_copy_only=False)
    out = np.zeros((len(lengths), max(int(lengths.max(initial=0)), 1)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    good = np.isfinite(out).all(axis=1) & pc.is_valid(vectors).to_numpy(zero_copy_only=False)
    good &= pc.is_valid(ids).to_numpy(zero_copy_only=False)
    return ids.filter(pa.array(good)).to_numpy(), np.floor(SCALE * out[good])


def _fit(vectors: np.ndarray, width: int) -> np.ndarray:
    """The same vectors with `width` components: zeros added, or those beyond cut."""
    if vectors.shape[1] >= width:
        return vectors[:, :width]
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


class BestScores:
    """The k best (score, vec_id) of each query so far; ties go to the smaller vec_id."""

    def __init__(self, queries: int, k: int, start: np.ndarray | None = None):
        self.k = k
        # Scores that k vectors are known to reach, wherever they lie.
        self.start = np.full(queries, -np.inf) if start is None else start
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def bar(self, rows: slice) -> np.ndarray:
        """The score that a vector must reach to count for each of these queries."""
        return np.maximum(self.scores[rows, -1], self.start[rows])

    def add(self, first: int, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in scores of queries first + query."""
        met, own = np.unique(query, return_inverse=True)
        rows = first + met
        query = np.concatenate([own, np.repeat(np.arange(len(met)), self.k)])
        ids = np.concatenate([ids, self.ids[rows].reshape(-1)])
        scores = np.concatenate([scores, self.scores[rows].reshape(-1)])
        order = np.lexsort((ids, -scores, query))
        begins = np.searchsorted(query[order], np.arange(len(met)))
        best = order[begins[:, None] + np.arange(self.k)]
        self.ids[rows], self.scores[rows] = ids[best], scores[best]


def search_block(
    best: BestScores, first: int, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray
) -> int:
    """MaxScore of some queries over a block of vectors; returns for how many pairs a non-essential term was probed."""
    bar = best.bar(slice(first, first + len(queries)))
    bound = np.maximum(queries * vectors.min(axis=0), queries * vectors.max(axis=0))
    # Each query's terms by falling bound, and what those from each place on can add together.
    order = np.argsort(-bound, axis=1, kind="stable")
    left = np.cumsum(np.take_along_axis(bound, order, axis=1)[:, ::-1], axis=1)[:, ::-1]
    left = np.pad(left, ((0, 0), (0, 1)))
    cut = (left[:, :-1] >= NON_ESSENTIAL * np.maximum(bar, 0)[:, None]).sum(axis=1)
    essential = np.zeros(queries.shape, dtype=bool)
    np.put_along_axis(essential, order, np.arange(queries.shape[1]) < cut[:, None], axis=1)
    partial = vectors @ np.where(essential, queries, 0).T
    row, query = np.nonzero(partial + left[np.arange(len(queries)), cut] >= bar)
    scores, term = partial[row, query], cut[query]
    probed = int((term < queries.shape[1]).sum())
    done = []
    while len(row):
        ended = term == queries.shape[1]
        done.append((row[ended], query[ended], scores[ended]))
        row, query, scores, term = (part[~ended] for part in (row, query, scores, term))
        which = order[query, term]
        scores = scores + vectors[row, which] * queries[query, which]
        term = term + 1
        competes = scores + left[query, term] >= bar[query]
        row, query, scores, term = (part[competes] for part in (row, query, scores, term))
    if done:
        row, query, scores = (np.concatenate(parts) for parts in zip(*done, strict=True))
        wanted = ids[row] != query_ids[query]
        if wanted.any():
            best.add(first, query[wanted], ids[row[wanted]], scores[wanted])
    return probed


def starting_scores(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """The k-th best score of each query among some of the vectors that it will meet."""
    start = np.full(len(queries), -np.inf)
    for lo in range(0, len(queries), _QUERIES):
        scores = queries[lo : lo + _QUERIES].astype(float) @ vectors.T
        scores[query_ids[lo : lo + _QUERIES, None] == ids] = -np.inf
        if len(ids) >= k:
            start[lo : lo + _QUERIES] = np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k]
    return start


def _search(shared, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries, start = shared.value
        best = BestScores(len(queries), k, start)
        for batch in batches:
            ids, vectors = scaled_vectors(batch.column(0), batch.column(1))
            vectors = _fit(vectors, queries.shape[1])
            for lo in range(0, len(ids), _ROWS):
                for first in range(0, len(queries), _QUERIES):
                    part = slice(first, first + _QUERIES)
                    search_block(
                        best, first, query_ids[part], queries[part].astype(float), ids[lo : lo + _ROWS], vectors[lo : lo + _ROWS]
                    )
        query, place = np.nonzero(np.isfinite(best.scores))
        columns = [query_ids[query], best.ids[query, place], best.scores[query, place].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = TOP_K, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The k highest inner products of each query row with all other rows.

    `vectors` has vec_id and embedding; components count as floor(1024 * x), so
    scores are whole numbers, exact below 2 ** 53. Returns query_id, rank (from 1),
    vec_id, score; ties go to the smaller vec_id, and a query has fewer rows if
    there are fewer candidates. Rows that share the query's vec_id are its own.
    Repeated rows of a query count once, repeated candidates each.
    """
    spark = vectors.sparkSession
    table = vectors.select("vec_id", "embedding")
    queries = table.filter(is_query).dropDuplicates(["vec_id"])
    blocks = queries.count() // block_queries + 1
    found = []
    for b in range(blocks):
        own = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow().combine_chunks()
        if own.num_rows:
            ids, scaled = scaled_vectors(*(own.column(c).combine_chunks() for c in range(2)))
            start = starting_scores(ids, scaled, ids[:START_VECTORS], scaled[:START_VECTORS], k)
            held = scaled.astype(np.float32) if abs(scaled).max(initial=0) < 2**24 else scaled
            shared = spark.sparkContext.broadcast((ids, held, start))
            found.append(table.mapInArrow(_search(shared, k), RESULT))
    if not found:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    by_score = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(by_score))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding of a folder."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return top_k(vectors, F.col("vec_id") % 100 == 0)
