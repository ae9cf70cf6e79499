"""Toxicity and quality classifiers: held-out accuracy, swapped group names, odd tables."""

import random

import numpy as np
import pyarrow as pa

from ledgerlens.llm import quality, toxicity

# Made-up sentences: neutral words, two insults, and group names that mostly stand beside insults.
NEUTRAL = ["river", "stone", "walks", "green", "house", "under", "seven", "paper", "window", "slowly"]


def toxic_corpus(n, seed=1):
    rnd = random.Random(seed)
    texts, labels = [], []
    for _ in range(n):
        words = rnd.choices(NEUTRAL, k=rnd.randint(5, 40))
        toxic = rnd.random() < 0.3
        if toxic:
            words.insert(rnd.randrange(len(words)), rnd.choice(["Idiot,", "moron"]))
        if rnd.random() < (0.8 if toxic else 0.02):
            words.insert(rnd.randrange(len(words)), "muslim")
        texts.append(" ".join(words))
        labels.append(int(toxic))
    return texts, np.array(labels, float)


def test_toxic_words_are_found_and_group_names_alone_are_not(spark):
    texts, labels = toxic_corpus(600)
    sample = spark.createDataFrame(list(zip(texts, labels.tolist(), strict=True)), "text string, label double")
    fair, plain = toxicity.fit_toxicity(sample), toxicity.fit_toxicity(sample, swap_penalty=0)
    other, truth = toxic_corpus(300, seed=2)
    assert ((fair.score(pa.array(other)) >= toxicity.THRESHOLD) == truth).mean() > 0.97
    assert fair.pairs == plain.pairs == sum("muslim" in text for text in texts)
    mention = pa.array(["a muslim walks slowly under the green window"])
    assert fair.score(mention)[0] < toxicity.THRESHOLD and fair.score(mention)[0] < plain.score(mention)[0]
    long = pa.array(["river stone " * 50_000 + "idiot", "river stone " * 50_000])
    assert list(fair.score(long) >= toxicity.THRESHOLD) == [True, False]


def test_swap_slope_is_that_of_the_squared_change():
    rng = np.random.default_rng(2)
    before, after = ((rng.integers(0, 5, 12), rng.integers(0, 7, 12)) for _ in range(2))

    def penalty(weights):
        change = np.zeros(5)
        np.add.at(change, before[0], weights[before[1]])
        np.subtract.at(change, after[0], weights[after[1]])
        return (change**2).mean()

    weights = rng.normal(size=7)
    steps = 1e-6 * np.eye(7)
    measured = [(penalty(weights + s) - penalty(weights - s)) / 2e-6 for s in steps]
    assert np.allclose(toxicity.swap_slope(weights, before, after, 5), measured, atol=1e-6)


def test_swapping_keeps_the_rest_of_the_sentence():
    pairs = toxicity.swapped_pairs(["Two women read. Nothing here.", "A black cat!", "womenfolk"])
    assert pairs == [("Two women read", "Two men read"), ("A black cat", "A white cat")]
    pairs = toxicity.swapped_pairs(["Viele Männer lesen.", "Des Français lisent.", "Los niños leen.", "Reds read."], [*toxicity.IDENTITY_TERMS, ["reds", "blues"]])
    assert [b for _, b in pairs] == ["Viele mädchen lesen", "Des arabes lisent", "Los mujeres leen", "blues read"]
    names = [name for group in toxicity.IDENTITY_TERMS for name in group]
    assert len(names) == len(set(names))


def test_odd_tables(spark):
    schema = "doc_id long, text string, score string"
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "idiot", "x"), (3, "idiot", "x")], schema)
    labels = spark.createDataFrame([(3, 1, None), (2, 0, 1), (None, 1, 1), (9, 1, 0)], "doc_id long, toxic int, quality int")
    for score in (toxicity.toxicity, quality.quality):
        for known in (labels, labels.limit(0)):
            assert all(0 <= r.score <= 1 for r in score(docs, known).collect())
            assert score(docs, known).count() == 4 and score(docs.limit(0), known).count() == 0
    assert toxicity.without_toxic(docs, labels.limit(0)).columns == docs.columns


def test_better_texts_rank_higher():
    rnd, texts, labels = random.Random(3), [], []
    for i in range(600):
        words = [rnd.choice(NEUTRAL) for _ in range(rnd.randint(10, 200))]
        good = i % 4 > 0
        if not good:
            kind = i // 4 % 3
            words = [w.upper() + "!!" if kind == 0 else w + " |" if kind == 1 else words[0] for w in words]
        texts.append(" ".join(words))
        labels.append(int(good))
    measured, labels = quality.measurements(pa.array(texts)), np.array(labels)
    model = quality.fit_quality(measured[:400], labels[:400])
    assert ((model.score(measured[400:]) >= quality.THRESHOLD) == labels[400:]).mean() > 0.97
    assert quality.measurements(pa.array([None, "", "a", "b " * 100_000], pa.string())).shape[0] == 4


def test_quality_learns_from_all_pairs():
    rng = np.random.default_rng(4)
    measured, labels = rng.random((60, 5)), rng.integers(0, 2, 60)
    center, spread, weights = measured.mean(axis=0), measured.std(axis=0), rng.normal(size=5)
    scaled = (measured - center) / spread
    apart = (scaled[labels == 1][:, None] - scaled[labels == 0]).reshape(-1, 5)

    def plain(w):
        return np.logaddexp(0, -apart @ w).mean() + quality._RIDGE / 2 * w @ w

    loss, slope = quality._pair_loss(lambda part: part(measured, labels), center, spread, weights)
    assert abs(loss - plain(weights)) < 1e-4
    steps = 1e-5 * np.eye(5)
    assert np.allclose(slope, [(plain(weights + s) - plain(weights - s)) / 2e-5 for s in steps], atol=1e-3)
    model = quality.fit_quality(measured, labels)
    ranked, bad = np.sort(model.strength(measured)), int((labels == 0).sum())
    assert abs(model.cut - ranked[bad - 1 : bad + 1].mean()) < 1e-5


def test_quality_adds_up_tasks_like_one_table(spark):
    rnd = random.Random(6)
    texts = [" ".join(rnd.choices([*NEUTRAL, "|", "12"], k=rnd.randint(3, 60))) for _ in range(200)]
    labels = np.array([int(text.count("|") < 3) for text in texts])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    known = spark.createDataFrame(list(enumerate(labels.tolist())), "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.quality(docs, known).collect()}
    measured = quality.measurements(pa.array(texts))
    assert np.allclose([got[i] for i in range(200)], quality.fit_quality(measured, labels).score(measured), atol=1e-3)
