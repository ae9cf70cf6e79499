"""Personal data: patterns against their plain definitions, the tagger against all label sequences, values side by side."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import personal_data as pd

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
]


def number(rnd, size=16):
    """A made-up card number with a right check digit."""
    head = "4" + "".join(rnd.choices("0123456789", k=size - 2))
    return next(head + d for d in "0123456789" if pd.luhn(head + d))


def value(rnd, kind):
    """A made-up value of each kind."""
    return [
        lambda: f"{''.join(rnd.choices('abcdef', k=6))}.{rnd.randrange(99)}@mail{rnd.randrange(9)}.example.com",
        lambda: ".".join(str(rnd.randrange(256)) for _ in range(4)),
        lambda: number(rnd),
        lambda: f"+1 ({rnd.randrange(200, 999)}) 555-{rnd.randrange(1000, 9999)}",
    ][kind]()


@pytest.mark.parametrize("seed", range(5))
def test_patterns_equal_their_definitions(seed):
    rnd = random.Random(seed)
    for _ in range(3000):
        text = "".join(rnd.choices("12.@+- (a_)é9", k=rnd.randint(0, 40)))
        want = [(k, *m.span()) for k, p in enumerate(PLAIN) for m in re.finditer(p, text) if pd._right(k, m[0])]
        assert pd.pattern_spans(text) == want, text


def test_checks():
    assert pd.luhn("4111111111111111") and not pd.luhn("4111111111111112")
    assert pd.pattern_spans("255.1.1.1 256.1.1.1 0000255.1.1.1") == [(1, 0, 9), (1, 20, 33)]
    long = "1" * 200_000 + " " + "a" * 50_000 + "@" * 1000
    assert pd.pattern_spans(long) == []


def test_gradients_equal_finite_differences():
    tagger, rng = pd.SpanTagger(), np.random.default_rng(0)
    x, y = rng.integers(0, pd._SYMBOLS, (4, 9)), rng.integers(0, pd._LABELS, (4, 9))
    _, slopes = tagger.slopes(x, y)
    for name, values in tagger.p.items():
        for at in map(tuple, np.argwhere(np.abs(slopes[name]) > 0.5 * np.abs(slopes[name]).max())[:3]):
            kept, sides = values[at], []
            for shift in (1e-5, -1e-5):
                values[at] = kept + shift
                sides.append(tagger.slopes(x, y)[0])
            values[at] = kept
            assert abs((sides[0] - sides[1]) / 2e-5 - slopes[name][at]) < 1e-5


def sequence_scores(tagger, scores):
    """Every label sequence over a few places with its score."""
    p, places = tagger.p, range(len(scores))
    for labels in itertools.product(range(pd._LABELS), repeat=len(scores)):
        steps = sum(p["follow"][a, b] for a, b in itertools.pairwise(labels))
        yield p["first"][labels[0]] + sum(scores[t, labels[t]] for t in places) + steps, labels


def random_tagger(seed):
    tagger, rng = pd.SpanTagger(seed), np.random.default_rng(seed)
    for name in ("follow", "first", "bias"):
        tagger.p[name][:] = rng.normal(0, 1, tagger.p[name].shape)
    return tagger, rng


def test_likelihood_sums_over_all_label_sequences():
    tagger, rng = random_tagger(1)
    x, y = rng.integers(0, pd._SYMBOLS, (2, 4)), rng.integers(0, pd._LABELS, (2, 4))
    want = 0
    for scores, labels in zip(tagger.scores(x), y, strict=True):
        every = {labels: score for score, labels in sequence_scores(tagger, scores)}
        want += np.log(np.exp(list(every.values())).sum()) - every[tuple(labels)]
    assert tagger.slopes(x, y)[0] == pytest.approx(want / 2)


def test_decoding_finds_the_best_label_sequence():
    tagger, rng = random_tagger(2)
    first, size = np.array([0, 2, 6, 7]), np.array([2, 4, 1, 3])
    scores = rng.normal(0, 1, (10, pd._LABELS))
    got = tagger.decode(scores, first, size)
    for a, n in zip(first, size, strict=True):
        assert tuple(got[a : a + n]) == max(sequence_scores(tagger, scores[a : a + n]))[1]


def test_windows_are_decoded_together():
    tagger, _ = random_tagger(3)
    rnd = random.Random(3)
    texts = ["".join(rnd.choices("12.@ ab", k=n)) for n in (0, 1, 31, 64, 65, 500)] + ["a" * 300 + "7" + "b" * 300 + "@", "no sign"]
    for text, got in zip(texts, pd.text_labels(tagger, texts), strict=True):
        # The same from scores kept per place: a weighted mean over the windows that show it.
        total, weight = np.zeros((len(text) + 200, pd._LABELS)), np.zeros(len(text) + 200)
        for s in pd._window_starts(text):
            symbols = np.zeros(len(text) + 200, np.int64)
            symbols[64 : 64 + len(text)] = pd._symbols(text)
            for place, found in enumerate(tagger.scores(symbols[None, s + 64 : s + 128])[0]):
                near = min(place + 1, 64 - place)
                total[s + 64 + place] += near * found
                weight[s + 64 + place] += near
        want = np.zeros(len(weight), np.int64)
        for shown, places in itertools.groupby(range(len(weight)), lambda at: weight[at] > 0):
            places = list(places)
            if shown:
                want[places] = tagger.decode(total[places] / weight[places, None], np.array([0]), np.array([len(places)]))
        assert (got == want[64 : 64 + len(text)]).all()


def test_model_adds_values_that_run_together(spark):
    rnd = random.Random(8)
    prose = lambda n: " ".join(rnd.choices(["river", "Stone,", "walks.", "über", "4.0", "version 3."], k=n))
    rows = [(i, f"{prose(rnd.randint(3, 60))} {value(rnd, i % 4)} {prose(5)}") for i in range(600)]
    pairs = {1000 + i: (f"{prose(9)} ", value(rnd, 3), number(rnd)) for i in range(100)}
    rows += [(i, f"{a}{b} {c} {prose(3)}") for i, (a, b, c) in pairs.items()]
    rows += [(2000, None), (2001, ""), (2002, prose(5000).replace("4.0", "").replace("3", ""))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, spans int")
    got = {r.doc_id: r for r in pd.personal_data(docs).collect()}
    assert len(got) == len(rows) and [got[i].spans for i in (2000, 2001, 2002)] == ["", "", ""]
    found = 0
    for i, (before, phone, card) in pairs.items():
        a, b = len(before), len(before) + len(phone)
        found += got[i].spans == f"card:{b + 1}:{b + 1 + len(card)},phone:{a}:{b}"
    assert found >= 90
    for i, text in rows[:600]:
        # Nothing but the value is found, also where a number after it hides it from the patterns.
        assert got[i].base_spans == pd._joined(pd.pattern_spans(text)) and got[i].spans.count(":") <= 2
        assert set(got[i].base_spans.split(",")) <= {*got[i].spans.split(","), ""}
    assert pd.personal_data(docs.limit(0)).agg(F.count("*")).first()[0] == 0


def test_counts_are_those_of_the_patterns(spark, out_dir):
    rnd = random.Random(9)
    rows = [(i, f"river Stone, {value(rnd, i % 4)} walks.") for i in range(400)]
    rows += [(1000 + i, f"river {value(rnd, 3)} {number(rnd)} walks.") for i in range(50)]  # only the tagger tells these apart
    rows += [(2000, None), (2001, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{out_dir}/documents.parquet")
    got = {r.doc_id: r for r in pd.run_personal_data(spark, out_dir).collect()}
    assert any(got[i].spans and not pd.pattern_spans(text) for i, text in rows[400:450])
    for i, text in rows:
        base = pd.pattern_spans(text or "")
        assert [got[i][f"n_{kind}"] for kind in pd.KINDS] == [sum(k == kind for k, _, _ in base) for kind in range(4)]
        assert got[i].base_sha256 == hashlib.sha256(pd._joined(base).encode()).hexdigest()


def test_training_windows_come_from_the_whole_text():
    windows, _ = pd._examples(["7 a " * 1000 + "@ b " * 1000], np.random.default_rng(0))
    assert len(windows) == pd.TRAIN_WINDOWS
    assert all((windows == pd._symbols(sign)[0]).any() for sign in "7@")
