"""Benchmark decontamination by greedy string tiling.

A benchmark item leaks into a document when enough of its words reappear there,
also as several passages in another order. Documents and items that share a run
of five words are tiled: the longest run of words common to both is marked,
then the longest among the words still free, and so on, down to runs of five
words. The longest run is found with running Karp-Rabin hashes: whether two texts
share a run of a given length takes one pass, and a binary search gives the length.

The benchmark is handled in blocks of bounded size, each one pass over the corpus,
so it may be of any size and the corpus is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.passes import documents_where
from ledgerlens.llm.words import concatenated_ranges, run_hashes, split_words, text_slices, window_hashes
from ledgerlens.sources.tables import table_path

TILE_WORDS = 5
# Share of an item's words that tiles must cover.
MIN_COVERAGE = 0.5
# Characters of benchmark text held by every worker during one pass.
BLOCK_CHARS = 32_000_000
_FILTER_BITS = 22

RESULT = "doc_id long, item_id long, item_words long, tiles int, coverage double"


def _longest_run(item: np.ndarray, free_item: np.ndarray, text: np.ndarray, free_text: np.ndarray, most: int):
    """The longest run of free words in both: its length and hash windows of that length."""

    def windows(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        taken = np.concatenate([[0], np.cumsum(~free)])
        at = np.flatnonzero(taken[length:] == taken[: len(taken) - length])
        return at, window_hashes(words, length)[at]

    low, high, best = TILE_WORDS, most, None
    while low <= high:
        length = (low + high) // 2
        at_item, own = windows(item, free_item, length)
        at_text, other = windows(text, free_text, length)
        shared = np.isin(own, other)
        if shared.any():
            best = length, at_item[shared], own[shared], at_text, other
            low = length + 1
        else:
            high = length - 1
    return best


def tile(item: np.ndarray, text: np.ndarray) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word-hash sequences: (place in item, place in text, length).

    Tiles don't overlap in either; of equally long ones the first in the item is
    marked first, at its first free place in the text.
    """
    free_item, free_text = np.ones(len(item), bool), np.ones(len(text), bool)
    tiles = []
    most = min(len(item), len(text))
    while found := _longest_run(item, free_item, text, free_text, most):
        most, at_item, own, at_text, other = found
        for i, value in zip(at_item, own, strict=True):
            if not free_item[i : i + most].all():
                continue
            for j in at_text[other == value]:
                if free_text[j : j + most].all():
                    free_item[i : i + most] = False
                    free_text[j : j + most] = False
                    tiles.append((int(i), int(j), most))
                    break
    return tiles


def _near_seeds(text: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The words of `text` that runs starting at `seeds` cover, with a gap mark between stretches."""
    covered = np.zeros(len(text) + 1, bool)
    for k in range(TILE_WORDS):
        covered[seeds + k] = True
    at = np.flatnonzero(covered)
    gaps = np.flatnonzero(np.diff(at) > 1) + 1
    return np.insert(text[at], gaps, np.arange(1, len(gaps) + 1, dtype=np.uint64))


class _Items:
    """Benchmark items of one block, with an index from word runs to items."""

    def __init__(self, ids: list[int], column: pa.Array):
        self.ids, self.words = ids, []
        for _, _, buffer, offsets in text_slices(column):
            words = split_words(buffer, offsets)
            self.words += [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        # The distinct runs of each item, and at how many places of the item each stands.
        runs = [np.unique(run_hashes(w, TILE_WORDS), return_counts=True) for w in self.words]
        owner = np.repeat(np.arange(len(runs)), [len(r) for r, _ in runs])
        joined = np.concatenate([*(r for r, _ in runs), np.zeros(0, np.uint64)])
        times = np.concatenate([*(n for _, n in runs), np.zeros(0, np.int64)])
        order = np.lexsort((owner, joined))
        self.seeds, self.owner, self.times = joined[order], owner[order], times[order]
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.seeds & np.uint64((1 << _FILTER_BITS) - 1)] = True

    def shared(self, runs: np.ndarray) -> np.ndarray:
        """Places of `runs` that occur in some item."""
        at = np.flatnonzero(self.filter[runs & np.uint64((1 << _FILTER_BITS) - 1)])
        slot = np.minimum(np.searchsorted(self.seeds, runs[at]), max(len(self.seeds) - 1, 0))
        return at[self.seeds[slot] == runs[at]] if len(self.seeds) else at[:0]

    def matches(self, text: np.ndarray, runs: np.ndarray, places: np.ndarray, least: float) -> Iterator[tuple]:
        """Items that tiles cover enough of: position of the item, tiles, coverage.

        Runs are looked up once each, however often they repeat in the text, so this
        holds at most one entry for each run of the block's items and for each place.
        """
        found = runs[places]
        distinct = np.unique(found)
        first = np.searchsorted(self.seeds, distinct, side="left")
        slots = concatenated_ranges(first, np.searchsorted(self.seeds, distinct, side="right") - first)
        slots = slots[np.argsort(self.owner[slots], kind="stable")]
        edges = np.flatnonzero(np.diff(self.owner[slots])) + 1
        for own in np.split(slots, edges) if len(slots) else []:
            item = self.words[self.owner[own[0]]]
            # A shared run covers five of the item's words at most, so too few cannot reach the share.
            if TILE_WORDS * self.times[own].sum() < least * len(item):
                continue
            tiles = tile(item, _near_seeds(text, places[np.isin(found, self.seeds[own])]))
            coverage = sum(t[2] for t in tiles) / len(item)
            if coverage >= least:
                yield int(self.owner[own[0]]), len(tiles), coverage

    def leaks(self, column: pa.Array, least: float) -> Iterator[tuple]:
        """Items found in a column of texts: row, position of the item, tiles, coverage."""
        for lo, _, buffer, offsets in text_slices(column):
            words = split_words(buffer, offsets)
            runs = run_hashes(words.hashes, TILE_WORDS)
            places = self.shared(runs)
            text = np.searchsorted(words.first, places, side="right") - 1
            inside = places + TILE_WORDS <= words.first[text + 1]
            places, text = places[inside], text[inside]
            edges = np.flatnonzero(np.diff(text)) + 1
            for own, at in zip(np.split(text, edges), np.split(places, edges), strict=True):
                if len(own):
                    a, b = words.first[own[0]], words.first[own[0] + 1]
                    for found in self.matches(words.hashes[a:b], runs[a:b], at - a, least):
                        yield lo + int(own[0]), *found


def _find(items, least: float):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = _Items(*items.value)
        for batch in batches:
            rows = [
                (batch.column(0)[row].as_py(), block.ids[item], len(block.words[item]), tiles, share)
                for row, item, tiles, share in block.leaks(batch.column(1), least)
            ]
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                ["doc_id", "item_id", "item_words", "tiles", "coverage"],
            )

    return find


def _without(items, least: float) -> Callable[[pa.Array], np.ndarray]:
    held: list[_Items] = []

    def clean(texts: pa.Array) -> np.ndarray:
        if not held:
            held.append(_Items(*items.value))
        stays = np.ones(len(texts), dtype=bool)
        stays[[row for row, *_ in held[0].leaks(texts, least)]] = False
        return stays

    return clean


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[Broadcast]:
    """The benchmark in blocks of about block_chars characters, each sent to all workers: ids and texts."""
    items = benchmark.select("item_id", "text").filter("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(math.ceil(chars / block_chars), 1)
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k).toArrow()
        held = block["item_id"].to_pylist(), pa.array(block["text"].to_pylist(), pa.string())
        yield benchmark.sparkSession.sparkContext.broadcast(held)


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, least: float = MIN_COVERAGE, block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, item_words, tiles, coverage.

    A row for every document and item whose tiles cover at least the share
    `least` of the item's words; clean documents have none. Words ignore the case
    of A-Z. Null or empty texts match nothing, and so do items under five words.
    A repeated document or item gives repeated rows.
    """
    texts = docs.select("doc_id", "text")
    return reduce(DataFrame.union, [texts.mapInArrow(_find(block, least), RESULT) for block in _blocks(benchmark, block_chars)])


def without_benchmark(docs: DataFrame, benchmark: DataFrame, least: float = MIN_COVERAGE, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; they are filtered as they are read."""
    for block in _blocks(benchmark, block_chars):
        docs = documents_where(docs, _without(block, least))
    return docs


def run_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of a folder."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return benchmark_overlap(docs, spark.read.parquet(table_path(folder, "benchmark")))
