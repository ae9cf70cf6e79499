"""Ranked lexical search with NRA, the threshold algorithm that needs no random access.

Every shard of documents keeps a posting list per term, sorted by falling gain. A
query reads its terms' lists from the top, side by side. What a document has shown
so far is its lower bound; adding, for each term not seen in it, the last gain read
from that term's list gives its upper bound. Reading goes on while a document that
may still be among the best k has bounds that differ, so members, ties and scores
are exact when it stops. A list is left alone once no such document waits for it.

The corpus is read once: term counts of whole documents, for the words of the
queries, are written as a table from which document frequencies and shards are made.
Queries are handled in blocks of bounded size, so there may be any number of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlens.llm.vector_search import BestScores
from ledgerlens.llm.words import split_words, text_slices
from ledgerlens.sources.storage import new_work_dir
from ledgerlens.sources.tables import table_path

TOP_K = 10
# Characters of query text held by every worker during one pass.
BLOCK_CHARS = 4_000_000
# Postings and documents of a shard: about 40 bytes a posting, 1 a document and query term.
SHARD_POSTINGS, SHARD_DOCUMENTS = 4_000_000, 1 << 16
# Postings read from each list in the first round; later rounds read twice as many as the one before.
FIRST_READS = 1024

_COUNTS = "doc_id long, n long, terms array<int>, counts array<int>"
_FOUND = "item_id long, doc_id long, score long"


class Queries:
    """The distinct terms of some queries, as numbers into their joint vocabulary."""

    def __init__(self, rows: pa.Table):
        ids = rows.column("item_id").to_pylist()
        owners, hashes = [], []
        for lo, _, buffer, offsets in text_slices(rows.column("text").combine_chunks()):
            words = split_words(buffer, offsets, punctuation=False)
            owners += [ids[lo + t] for t in np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))]
            hashes.append(words.hashes)
        self.vocabulary, terms = np.unique(np.concatenate([*hashes, np.zeros(0, np.uint64)]), return_inverse=True)
        own: dict[int | None, set[int]] = {}
        for owner, term in zip(owners, terms.tolist(), strict=True):
            own.setdefault(owner, set()).add(term)
        self.ids = list(own)
        self.terms = [np.array(sorted(t)) for t in own.values()]


def _count_terms(shared):
    """Of each document: its number of terms, and its counts of the queries' terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value.vocabulary
        for batch in batches:
            for lo, hi, buffer, offsets in text_slices(batch.column(1)):
                words = split_words(buffer, offsets, punctuation=False)
                slot = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[slot] == words.hashes)
                text = np.searchsorted(words.first, known, side="right") - 1
                pairs, times = np.unique(text * len(vocabulary) + slot[known], return_counts=True)
                text, term = np.divmod(pairs, len(vocabulary))
                bounds = pa.array(np.searchsorted(text, np.arange(hi - lo + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(v.astype(np.int32))) for v in (term, times)]
                columns = [batch.column(0).slice(lo, hi - lo), pa.array(np.diff(words.first).astype(np.int64)), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "counts"])

    return count


def best_documents(lists: list[tuple[np.ndarray, np.ndarray]], documents: int, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """NRA over posting lists (documents, gains by falling gain) of documents 0 .. documents - 1.

    Returns the documents whose score is at least `least` and the k-th best one, with
    their exact scores: the best k and all that tie with the last of them.
    """
    lower = np.zeros(documents, dtype=np.int64)
    seen = np.zeros((len(lists), documents), dtype=bool)
    last = np.array([gains[0] for _, gains in lists], dtype=np.int64)
    place = [0] * len(lists)
    waiting, reads = range(len(lists)), FIRST_READS
    while True:
        for t in waiting:
            docs, gains = (part[place[t] : place[t] + reads] for part in lists[t])
            lower[docs] += gains
            seen[t, docs] = True
            place[t] += len(docs)
            last[t] = gains[-1] if place[t] < len(lists[t][0]) else 0
        kth = int(np.partition(lower, documents - k)[documents - k]) if documents >= k else 0
        bar = max(kth, least)
        rivals = np.flatnonzero(lower + last.sum() >= bar)
        unseen = ~seen[:, rivals]
        rivals_in = lower[rivals] + sum((last[t] * unseen[t] for t in np.flatnonzero(last)), np.int64(0)) >= bar
        rivals, unseen = rivals[rivals_in], unseen[:, rivals_in]
        waiting = np.flatnonzero((last > 0) & unseen.any(axis=1))
        if not len(waiting):
            return rivals, lower[rivals]
        reads *= 2


class Shard:
    """Postings of some documents, each term's by falling gain (before the term's weight)."""

    def __init__(self, doc_ids: np.ndarray, sizes: np.ndarray, held: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 total_documents: int, total_terms: int, vocabulary: int):
        self.doc_ids = doc_ids
        # Python integers: the product of three corpus counts may pass 64 bits.
        distinct, which = np.unique(sizes, return_inverse=True)
        norms = np.array([100 - 90 + 90 * n * total_documents // total_terms for n in distinct.tolist()], dtype=np.int64)
        owner = np.repeat(np.arange(len(doc_ids)), held)
        times = counts.astype(np.int64)
        gain = 1_000_000_000 * times // (1000 * times + 8 * norms[which][owner])
        order = np.lexsort((-gain, terms))
        self.docs, self.gains = owner[order], gain[order]
        self.first = np.searchsorted(terms[order], np.arange(vocabulary + 1))

    def lists(self, terms: np.ndarray, weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """The posting lists of these terms, with weighted gains; terms without postings or weight have none."""
        spans = [(slice(self.first[t], self.first[t + 1]), weights[t]) for t in terms if weights[t] > 0]
        return [(self.docs[s], self.gains[s] * w) for s, w in spans if s.stop > s.start]


def _search(shared, weights: np.ndarray, documents: int, terms: int, k: int):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
        parts, postings, rows = [], 0, 0

        def shard() -> Shard:
            columns = [np.concatenate([p[c] for p in parts]) for c in range(5)]
            return Shard(*columns, documents, terms, len(weights))

        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                ids, sizes, own, counts = batch.slice(lo, 1000).columns
                held = np.diff(own.offsets.to_numpy())
                parts.append((ids.to_numpy(), sizes.to_numpy(), held, own.flatten().to_numpy(), counts.flatten().to_numpy()))
                postings, rows = postings + int(held.sum()), rows + len(held)
                if postings >= SHARD_POSTINGS or rows >= SHARD_DOCUMENTS:
                    yield shard()
                    parts, postings, rows = [], 0, 0
        if parts:
            yield shard()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        best = BestScores(len(queries.ids), k)
        for shard in shards(batches):
            for q, own in enumerate(queries.terms):
                lists = shard.lists(own, weights)
                if lists:
                    least = max(best.scores[q, -1], 1)
                    found, scores = best_documents(lists, len(shard.doc_ids), k, int(least))
                    if len(found):
                        best.add(q, np.zeros(len(found), np.int64), shard.doc_ids[found], scores)
        query, place = np.nonzero(np.isfinite(best.scores))
        columns = [pa.array([queries.ids[q] for q in query], pa.int64()), pa.array(best.ids[query, place])]
        columns.append(pa.array(best.scores[query, place].astype(np.int64)))
        yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return search


def term_weights(frequencies: dict[int, int], documents: int, vocabulary: int) -> np.ndarray:
    """floor(1000 ln((2N + 2) / (2df + 1))) for every term that occurs, 0 for others."""
    weights = np.zeros(vocabulary, dtype=np.int64)
    for term, df in frequencies.items():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
    return weights


def ranked_search(docs: DataFrame, items: DataFrame, k: int = TOP_K, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The k best documents of `docs` (doc_id, text) for each row of `items` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score, a whole number above 0; equal
    scores are ranked by doc_id, and an item has fewer rows if fewer documents share a
    term with it. Terms are runs of ASCII letters and digits and of all characters
    beyond ASCII; only A-Z are lower-cased. Null texts have no terms. Items that share
    an item_id count as one with the terms of all. Rows of `docs` that share a doc_id
    are documents of their own; those without one are left out of the ranking but
    count in the corpus statistics.
    """
    spark = docs.sparkSession
    queries = items.select(F.col("item_id").cast("long"), "text").filter("text IS NOT NULL")
    blocks = (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // block_chars + 1
    found = []
    for b in range(blocks):
        block = Queries(queries.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b).toArrow())
        if not len(block.vocabulary):
            continue
        shared = spark.sparkContext.broadcast(block)
        folder = new_work_dir(spark, "term-counts")
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_count_terms(shared), _COUNTS).write.parquet(folder)
        counted = spark.read.schema(_COUNTS).parquet(folder)
        documents, terms = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        # One row for each query term at most.
        frequencies = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
        if not frequencies:
            continue
        weights = term_weights({r["term"]: r["count"] for r in frequencies}, documents, len(block.vocabulary))
        holding = counted.filter((F.size("terms") > 0) & F.col("doc_id").isNotNull())
        found.append(holding.mapInArrow(_search(shared, weights, documents, terms, k), _FOUND))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    by_score = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(by_score))
    return ranked.filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents of a folder for each of its benchmark items."""
    documents = spark.read.parquet(table_path(folder, "documents"))
    return ranked_search(documents, spark.read.parquet(table_path(folder, "benchmark")))
