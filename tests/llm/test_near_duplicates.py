"""Near-duplicate groups against brute force over all pairs."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from ledgerlens.llm import near_duplicates as nd
from ledgerlens.operators.components import component_of


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = {i: shingle_set(t) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in combinations(sorted(sets), 2):
        both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
        if either and 100 * both >= 75 * either and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i], group[i] == i) for i in sets}


def corpus(seed, bases, copies):
    """Made-up documents: random words, exact copies and copies with a few words changed."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(4))
    texts = []
    for _ in range(bases):
        base = [word() for _ in range(rnd.choice([3, 6, 40, 120]))]
        texts.append(" ".join(base))
        for _ in range(rnd.randint(0, copies)):
            own = list(base)
            for _ in range(rnd.randint(0, max(len(base) // 25, 1))):
                own[rnd.randrange(len(own))] = word()
            texts.append("\n".join(own).upper() if rnd.random() < 0.1 else " ".join(own))
    texts += [None, "", " \t ", "one two", "ONE  two", "one two three four five", "one two three four"]
    rnd.shuffle(texts)
    return [(3 * i, t) for i, t in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_groups_equal_brute_force(spark, seed):
    rows = corpus(seed, 40, 12)
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, component_id long")
    got = nd.near_duplicates(docs.repartition(4)).collect()
    assert {tuple(r) for r in got} == brute_force(rows) and len(got) == len(rows)


@pytest.mark.parametrize(("node_documents", "long_document"), [(6, 2000), (16, 2000), (60, 10)])
def test_large_nodes_branch_and_are_compared_in_blocks(spark, monkeypatch, node_documents, long_document):
    monkeypatch.setattr(nd, "LONG_DOCUMENT", long_document)
    rows = corpus(3, 3, 90)
    docs = spark.createDataFrame(rows, "doc_id long, text string").filter("length(trim(text)) > 30").cache()
    leaders = docs.dropDuplicates(["text"])
    sketch = leaders.mapInArrow(nd._profiles, nd.PROFILE).select("doc_id", "n_shingles", "sketch")
    links = nd.similar_links(leaders, sketch, node_documents=node_documents)
    got = {r.node: r.component for r in component_of(links).collect()}
    want = {i: g for i, _, g, _ in brute_force([tuple(r) for r in leaders.collect()])}
    assert {i: got.get(i, i) for i in want} == want


def test_blocks_bring_each_stray_document_to_its_whole_node(spark):
    # Node 1: documents 0-29 are one group, 30-39 stand alone. Node 2 is one group already.
    members = [(i, 1, 40, 1) for i in range(40)] + [(i, 1, 20, 2) for i in range(20)]
    oversized = spark.createDataFrame(members, "doc_id long, weight int, n long, node long")
    groups = spark.createDataFrame([(i, 0) for i in range(30)], "node long, component long")
    blocks = {}
    for r in nd._blocks(oversized, groups, 8).collect():
        blocks.setdefault(r.node, set()).add(r.doc_id)
    met = {pair for ids in blocks.values() for pair in combinations(sorted(ids), 2)}
    assert met >= {(a, b) for b in range(30, 40) for a in range(b)}
    assert max(map(len, blocks.values())) < 40


def test_long_documents_share_no_task_in_large_numbers(spark, monkeypatch):
    # Made-up near copies of one long text: 60 documents of 6,000 words with one word changed.
    rnd = random.Random(4)
    base = [f"w{rnd.randrange(10**6)}" for _ in range(6000)]
    rows = [(i, " ".join([*base[: 100 * i], f"x{i}", *base[100 * i + 1 :]])) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").cache()
    classes = docs.mapInArrow(nd._profiles, nd.PROFILE).select("doc_id", "n_shingles", "sketch")
    placed, compare = [], nd._links_in_nodes
    monkeypatch.setattr(nd, "_links_in_nodes", lambda texts, nodes: placed.append(nodes) or compare(texts, nodes))
    links = nd.similar_links(docs, classes, node_documents=60)
    assert {r.component for r in component_of(links).collect()} == {0} and component_of(links).count() == 60
    # Each counts as three, so no task gets all of them.
    assert placed[0].distinct().groupBy("node").count().agg({"count": "max"}).first()[0] < 50


def test_empty_table_and_null_id(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    rows = [(None, "a b c d e f"), (5, "a b c d e f"), (4, "a b c d e f")]
    got = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in got} >= {(5, 4, False), (4, 4, True)} and len(got) == 3


def test_components_of_long_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(1000, i) for i in range(1001, 1100)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in component_of(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 1000 for i in range(1000, 1100)}


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(5)
    common, parts = rng.integers(0, 2**63, 600, dtype=np.uint64), []
    for _ in range(100):
        own = rng.integers(0, 2**63, 200, dtype=np.uint64)
        parts += [np.sort(np.concatenate([common, own[:100]])), np.sort(np.concatenate([common, own[100:]]))]
    found = nd.sketches(parts)
    assert abs((found[::2] == found[1::2]).mean() - 0.75) < 0.03


def test_trees_miss_hardly_any_pair_at_the_threshold():
    rng = np.random.default_rng(9)
    missed = 0
    for _ in range(10):
        one, other = rng.integers(0, 2**32, (2, 5000, nd.SKETCH_SIZE), dtype=np.uint32)
        other = np.where(rng.random(one.shape) < 0.75, one, other)
        a, b = (nd._branch(np.tile(nd._SEEDS, (len(s), 1)), s, nd.FIRST_DEPTH) for s in (one, other))
        missed += int((a != b).all(axis=1).sum())
    assert missed <= 1
