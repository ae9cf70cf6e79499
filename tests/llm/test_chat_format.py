"""Formatted conversations read back: turns, and the texts under the loss mask."""

import hashlib
import os

import numpy as np
import pytest

from ledgerlens.llm import chat_format as cf

PATH = os.path.join(os.environ["TOKENIZER_DIR"], cf.TOKENIZER)
# Made-up turns: control strings, their escaped forms, several scripts, blank and missing texts.
TURNS = {
    1: [("system", "Be brief."), ("user", "Hi <|endoftext|> there"), ("assistant", " <|endoftext|>\n\n"), ("assistant", "é 🎵")],
    2: [("user", "<\\|endoftext|>"), ("assistant", "<\\\\| and <| and <"), ("user", "|>"), ("assistant", "<\\"), ("assistant", "|x")],
    3: [("assistant", ""), ("assistant", None), (None, "no role")],
    4: [("user<|", "x"), ("assistant", "  spaces  \n")],
    5: [("assistant", "long 語 text. " * 30_000), ("user", "ok")],
}


@pytest.fixture()
def table(spark):
    rows = [(c, i, role, text, 0) for c, turns in TURNS.items() for i, (role, text) in enumerate(turns)]
    return spark.createDataFrame(rows[::-1], "conv_id long, turn int, role string, text string, ids int").repartition(3)


def test_turns_and_trained_texts_come_back(table):
    chats = cf.format_conversations(table, PATH)
    read = {r.conv_id: r for r in cf.read_conversations(chats, PATH).collect()}
    assert set(read) == set(TURNS)
    for conv, turns in TURNS.items():
        assert [tuple(t) for t in read[conv].turns] == [(role or "", text or "") for role, text in turns]
        assert read[conv].trained == [text for role, text in turns if role == "assistant" and text]


def test_digests(table):
    rows = {r.conv_id: r for r in cf.digests(cf.read_conversations(cf.format_conversations(table, PATH), PATH)).collect()}
    for conv, turns in TURNS.items():
        every = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
        trained = "".join(text or "" for role, text in turns if role == "assistant")
        assert rows[conv].n_turns == len(turns)
        assert rows[conv].turns_sha256 == hashlib.sha256(every.encode()).hexdigest()
        assert rows[conv].loss_chars == len(trained)
        assert rows[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()


def test_repeated_turns_and_empty_table(spark):
    schema = "conv_id long, turn int, role string, text string"
    twice = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (None, None, None, None)], schema)
    rows = {r.conv_id: r for r in cf.read_conversations(cf.format_conversations(twice, PATH), PATH).collect()}
    assert len(rows[1].turns) == 2
    assert [tuple(t) for t in rows[None].turns] == [("", "")]
    assert cf.format_conversations(twice.limit(0), PATH).count() == 0


def test_mask_is_overlap_of_tokens_and_spans():
    rng = np.random.default_rng(3)
    for _ in range(200):
        edges = np.unique(rng.integers(0, 60, 12))
        offsets = np.stack([edges[:-1], edges[1:]], axis=1)
        cuts = np.unique(rng.integers(0, 60, 6))
        spans = cuts[: len(cuts) // 2 * 2].reshape(-1, 2)
        plain = [any(a < e and s < b for a, b in spans) for s, e in offsets]
        assert cf.loss_mask(offsets, spans).tolist() == plain
