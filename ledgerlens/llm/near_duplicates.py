"""Near-duplicate groups by a chosen-path set similarity join.

Documents are sets of word shingles. Each gets a sketch of minwise hashes, and
several independent trees branch documents on them: at every step a node picks
sketch positions by a hash of its own path, and a document moves on to the child
named by the value it has there. Similar documents share many values, so they
meet in some node with high probability. Nodes with few documents are compared
exhaustively on the full shingle sets; larger nodes branch further.

Documents with equal sets are one class, represented by the smallest doc_id, and
take part once, so thousands of copies cost no more than one document.

Two branches at each step make the trees supercritical: a pair that agrees on a share
p of its sketch misses a tree with probability q at most, however deep the tree is (the
smallest root of q = (1 - p + p q) ** 2; 0.11 for p = 0.75). All trees read the same
sketch, so their misses go together when p happens to be low. With that counted in, a
pair at the threshold similarity 0.75 misses all eight trees with probability 0.0000015
at most, for ideal hash functions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.shingles import text_shingles
from ledgerlens.llm.words import concatenated_ranges, mix
from ledgerlens.operators.components import component_of
from ledgerlens.operators.joins import fits_broadcast, lookup
from ledgerlens.sources.storage import new_work_dir, written
from ledgerlens.sources.tables import table_path

# Two sets are linked when 100 * shared >= SIMILAR_PERCENT * (size of their union).
SIMILAR_PERCENT = 75
SKETCH_SIZE = 128
TREES = 8
BRANCHES = 2
FIRST_DEPTH = 3
# A node with more documents branches again, to MAX_DEPTH at most. A long document counts
# once for every LONG_DOCUMENT shingles, so the sets that one task holds are bounded too.
NODE_DOCUMENTS = 3000
LONG_DOCUMENT = 2000
STEPS = 2
MAX_DEPTH = 9

_rng = np.random.Generator(np.random.PCG64(75))
_FACTORS = _rng.integers(0, 2**31, SKETCH_SIZE, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, SKETCH_SIZE, dtype=np.uint32)
_SEEDS = mix(np.arange(1, TREES + 1, dtype=np.uint64))

PROFILE = "doc_id long, n_shingles long, set_a long, set_b long, sketch binary"


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of SKETCH_SIZE hash functions over each non-empty set."""
    joined = np.concatenate(sets)
    low = (joined >> np.uint64(16)).astype(np.uint32)
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    out = np.empty((len(sets), SKETCH_SIZE), np.uint32)
    for k in range(SKETCH_SIZE):
        x = low * _FACTORS[k] + _SHIFTS[k]
        x ^= x >> np.uint32(15)
        out[:, k] = np.minimum.reduceat(x, first)
    return out


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, 128-bit fingerprint and sketch of each document's shingle set."""

    def row_batch(ids: pa.Array, sets: list[np.ndarray]) -> pa.RecordBatch:
        sizes = np.array([len(s) for s in sets], np.int64)
        values: list[bytes | None] = [None] * len(sets)
        sums = np.zeros((2, len(sets)), np.uint64)
        if filled := np.flatnonzero(sizes).tolist():
            own = [sets[i] for i in filled]
            for i, sketch in zip(filled, sketches(own), strict=True):
                values[i] = sketch.tobytes()
            first = np.concatenate([[0], np.cumsum(sizes[filled])[:-1]])
            joined = np.concatenate(own)
            sums[0, filled] = np.add.reduceat(mix(joined ^ np.uint64(1)), first)
            sums[1, filled] = np.add.reduceat(mix(joined + np.uint64(2)), first)
        columns = [ids, pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), pa.array(values, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "sketch"])

    for batch in batches:
        sets, begun, held = [], 0, 0
        for own in text_shingles(batch.column(1)):
            sets.append(own)
            held += len(own)
            if held > 200_000:
                yield row_batch(batch.column(0).slice(begun, len(sets)), sets)
                begun, sets, held = begun + len(sets), [], 0
        if sets:
            yield row_batch(batch.column(0).slice(begun, len(sets)), sets)


def _branch(paths: np.ndarray, sketch: np.ndarray, steps: int) -> np.ndarray:
    """Follow `steps` more steps of the trees from each document's paths (documents x paths)."""
    rows = np.arange(len(sketch))[:, None]
    for _ in range(steps):
        children = []
        for branch in range(BRANCHES):
            chosen = mix(paths + np.uint64(branch + 1))
            position = (chosen % np.uint64(SKETCH_SIZE)).astype(np.int64)
            children.append(mix(chosen ^ (sketch[rows, position].astype(np.uint64) << np.uint64(17))))
        paths = np.concatenate(children, axis=1)
    return paths


def _tree_nodes(steps: int, rooted: bool):
    """A mapper from (doc_id, weight, sketch[, node]) to the nodes that each document reaches."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 4096):
                part = batch.slice(lo, 4096)
                sketch = np.frombuffer(b"".join(part.column(2).to_pylist()), np.uint32).reshape(-1, SKETCH_SIZE)
                if rooted:
                    paths = np.tile(_SEEDS, (len(sketch), 1))
                else:
                    paths = part.column(3).to_numpy().view(np.uint64)[:, None]
                reached = np.sort(_branch(paths, sketch, steps), axis=1)
                new = np.ones(reached.shape, dtype=bool)
                new[:, 1:] = reached[:, 1:] != reached[:, :-1]
                ids, weights = (pa.array(np.repeat(part.column(k).to_numpy(), new.sum(axis=1))) for k in (0, 1))
                yield pa.RecordBatch.from_arrays([ids, weights, pa.array(reached[new].view(np.int64))], ["doc_id", "weight", "node"])

    return walk


def links_in_node(ids: np.ndarray, sets: list[np.ndarray], percent: int = SIMILAR_PERCENT) -> list[tuple[int, int]]:
    """Links that connect exactly what all similar pairs among these sets connect.

    A document is compared with all others at once, by counting how often each
    occurs in the lists of its shingles. The smallest group goes first, and the
    rest is spared once all documents not yet compared belong to one group: any
    pair across groups then has a compared end.
    """
    sizes = np.array([len(s) for s in sets])
    _, shingle, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(shingle, kind="stable")]
    first = np.cumsum(counts) - counts
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    group, waiting, links = np.arange(len(sets)), np.ones(len(sets), bool), []
    while True:
        left = np.flatnonzero(waiting)
        if not (group[left] != group[left[:1]]).any():
            return links
        i = left[np.argmin(np.bincount(group[left])[group[left]])]
        waiting[i] = False
        own = shingle[bounds[i] : bounds[i + 1]]
        shared = np.bincount(holders[concatenated_ranges(first[own], counts[own])], minlength=len(sets))
        similar = 100 * shared >= percent * (sizes + sizes[i] - shared)
        near, example = np.unique(group[similar], return_index=True)
        for g, j in zip(near, np.flatnonzero(similar)[example], strict=True):
            if g != group[i]:
                links.append((int(ids[i]), int(ids[j])))
                group[group == g] = group[i]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each node's documents; rows (node, doc_id, shingles) arrive sorted by node."""
    node, ids, sets, links = None, [], [], []
    for batch in batches:
        for key, doc, value in zip(*(batch.column(k) for k in range(3)), strict=True):
            if key.as_py() != node:
                links += links_in_node(np.array(ids), sets) if len(ids) > 1 else []
                node, ids, sets = key.as_py(), [], []
            ids.append(doc.as_py())
            sets.append(np.frombuffer(value.as_py(), np.uint64))
        yield _link_batch(links)
        links = []
    yield _link_batch(links_in_node(np.array(ids), sets) if len(ids) > 1 else [])


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(text_shingles(batch.column(1)))
        for lo in range(0, len(sets), 500):
            values = pa.array([s.tobytes() for s in sets[lo : lo + 500]], pa.binary())
            part = batch.slice(lo, 500)
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(2), values], ["doc_id", "nodes", "shingles"])


def similar_links(docs: DataFrame, classes: DataFrame, node_documents: int = NODE_DOCUMENTS) -> DataFrame:
    """Links between documents with similar but different shingle sets: a, b.

    `classes` has a row (doc_id, n_shingles, sketch) for each distinct set. A node that is
    still too large at MAX_DEPTH holds documents alike in nearly everything. It is
    dealt into parts first, which joins most of it into one group; each document
    outside that group is then compared with the whole node, in blocks.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    weight = F.ceil(F.col("n_shingles") / LONG_DOCUMENT).cast("int").alias("weight")
    classes = classes.select("doc_id", weight, "sketch")
    members = classes.mapInArrow(_tree_nodes(FIRST_DEPTH, True), "doc_id long, weight int, node long")
    small, oversized = [], None
    for depth in range(FIRST_DEPTH, MAX_DEPTH + 1, STEPS):
        members.write.parquet(f"{folder}/members-{depth}")
        members = spark.read.parquet(f"{folder}/members-{depth}")
        # Nodes are renamed by what they hold, so those with equal members become one.
        content = F.xxhash64(F.count("*"), F.bit_xor(F.xxhash64("doc_id")))
        sizes = members.groupBy("node").agg(F.sum("weight").alias("n"), content.alias("content"), F.count("*").alias("documents"))
        shared = members.join(sizes.filter("documents > 1"), "node").select("doc_id", "n", F.col("content").alias("node"))
        shared.write.parquet(f"{folder}/shared-{depth}")
        shared = spark.read.parquet(f"{folder}/shared-{depth}")
        small.append(shared.filter(F.col("n") <= node_documents).select("node", "doc_id"))
        large = shared.filter(F.col("n") > node_documents).distinct()
        if large.isEmpty():
            break
        if depth + STEPS > MAX_DEPTH:
            oversized = large.join(classes.select("doc_id", "weight"), "doc_id")
            small.append(_dealt(large, node_documents))
            break
        with_sketch = large.join(classes, "doc_id").select("doc_id", "weight", "sketch", "node")
        members = with_sketch.mapInArrow(_tree_nodes(STEPS, False), "doc_id long, weight int, node long")
    links = _links_in_nodes(docs, reduce(DataFrame.union, small))
    if oversized is None:
        return links
    links.write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    _blocks(oversized, component_of(links), node_documents).write.parquet(f"{folder}/blocks")
    return links.union(_links_in_nodes(docs, spark.read.parquet(f"{folder}/blocks")))


def _links_in_nodes(docs: DataFrame, placed: DataFrame) -> DataFrame:
    """Compare the documents of each node of `placed` (node, doc_id) on their full shingle sets."""
    # Each document's text is fetched once for all its nodes.
    nodes_of = placed.groupBy("doc_id").agg(F.collect_set("node").alias("nodes"))
    texts = docs.select("doc_id", "text").join(nodes_of, "doc_id").select("doc_id", "text", "nodes")
    sets = texts.mapInArrow(_shingle_sets, "doc_id long, nodes array<long>, shingles binary")
    dealt = sets.select(F.explode("nodes").alias("node"), "doc_id", "shingles").repartition("node")
    return dealt.sortWithinPartitions("node", "doc_id").mapInArrow(_compare, "a long, b long")


def _dealt(rest: DataFrame, node_documents: int) -> DataFrame:
    """Parts of oversized nodes, whose documents weigh `n`; the lowest-hashed documents are in every part."""
    parts = F.ceil(F.col("n") / (node_documents // 2)).cast("int")
    hashed = F.xxhash64("node", "doc_id")
    common = F.pmod(hashed, F.col("n")) < node_documents // 8
    part = F.when(common, F.sequence(F.lit(0), parts - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id", "node"), parts).cast("int"))
    )
    return rest.select("node", "doc_id", F.explode(part).alias("part")).select(
        F.xxhash64("node", "part").alias("node"), "doc_id"
    )


def _blocks(oversized: DataFrame, groups: DataFrame, node_documents: int) -> DataFrame:
    """Blocks in which every document outside its node's largest group meets the whole node.

    Any two documents of a node that no link connects yet include one outside the
    largest group, so no link between groups is lost. `oversized` has (node, doc_id,
    weight, n), where n is the weight of the whole node, and `groups` has (node, component).
    """
    half = node_documents // 2
    grouped = oversized.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "node", "doc_id", "weight", "n", F.coalesce("component", "doc_id").alias("component")
    )
    counts = grouped.groupBy("node", "n", "component").agg(F.sum("weight").alias("held"))
    largest = counts.groupBy("node", "n").agg(F.max(F.struct("held", "component")).alias("top"))
    split = largest.filter("top.held < n").select(
        "node",
        F.col("top.component").alias("largest"),
        F.ceil(F.col("n") / half).cast("int").alias("columns"),
        F.ceil((F.col("n") - F.col("top.held")) / half).cast("int").alias("rows"),
    )
    met = lookup(grouped, split, "node", "inner")
    column, row = F.pmod(F.xxhash64("doc_id"), "columns"), F.pmod(F.xxhash64("doc_id", "node"), "rows")
    down = met.select("node", "doc_id", column.alias("column"), F.explode(F.expr("sequence(0, rows - 1)")).alias("row"))
    across = met.filter("component <> largest").select(
        "node", "doc_id", F.explode(F.expr("sequence(0, columns - 1)")).alias("column"), row.alias("row")
    )
    return down.union(across).select(
        F.xxhash64("node", F.col("column").cast("int"), F.col("row").cast("int")).alias("node"), "doc_id"
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) linked by similar shingle sets.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over
    links) and kept (the document is its group's smallest). Documents without
    words have no shingles and stand alone. Rows without a doc_id are kept and
    have no group; further columns of `docs` are not used.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    docs.select("doc_id", "text").mapInArrow(_profiles, PROFILE).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    keys = ["set_a", "set_b", "n_shingles"]
    classes = profiles.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*keys).agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.min("sketch").alias("sketch")
    )
    classes.write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    # A doc_id that several texts share stands for all of them, so they form one group.
    links = similar_links(docs, classes.select(F.col("first_id").alias("doc_id"), "n_shingles", "sketch"))
    groups = component_of(links).withColumnRenamed("node", "first_id")
    # Only sets with copies or links have anything to tell their documents.
    told = classes.join(groups, "first_id", "left").filter("copies > 1 OR component IS NOT NULL")
    told = told.select(*keys, F.coalesce("component", "first_id").alias("component"))
    return profiles.join(told, keys, "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def first_of_groups(docs: DataFrame) -> DataFrame:
    """The documents that near_duplicates keeps, with all their columns; copies of a kept row stay too."""
    copies = near_duplicates(docs).filter("NOT kept").select(F.col("doc_id").alias("copy_id")).distinct()
    copies = written(copies, "copies")
    # Up to the limit of a broadcast, documents are filtered where they lie.
    known = F.broadcast(copies) if fits_broadcast(copies) else copies
    return docs.join(known, docs["doc_id"] == copies["copy_id"], "left_anti")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents of a folder."""
    return near_duplicates(spark.read.parquet(table_path(folder, "documents")))
