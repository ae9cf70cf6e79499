"""Conversations as single training texts with a loss mask over the assistant's words.

A conversation is rendered whole, every turn as a control string, the role, the
control string and the text, with a control string at the end. It is encoded once,
with the offsets of its tokens, and the sorted spans of the assistant's texts are
laid over the tokens by binary search. The control string is a special token of
the tokenizer, so no token reaches from a text into what surrounds it.

Inside roles and texts, `<|` is escaped as `<\\|`, and each longer run of
backslashes between the two signs gets one more, so texts can hold anything.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TOKENIZER = "byte_bpe_50k.json"
CONTROL = "<|endoftext|>"
TRAINED_ROLE = "assistant"
# Characters encoded at once; a worker holds about 100 bytes for each of their tokens.
_GROUP_CHARS = 1 << 20

RESULT = "conv_id long, formatted string, ids array<int>, loss array<boolean>"


def escaped(text: Column) -> Column:
    """Text that holds no control string; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """What `escaped` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def rendered(conversations: DataFrame) -> DataFrame:
    """One text for each conversation: conv_id, formatted.

    A conversation is the unit that a model reads, so one task holds all of its turns.
    Turns are ordered by turn, then role and text, nulls first.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = conversations.groupBy(F.col("conv_id").cast("long")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    control = F.lit(CONTROL)
    texts = F.transform("turns", lambda t: F.concat(control, escaped(t["role"]), control, escaped(t["text"])))
    return turns.select("conv_id", F.concat(F.array_join(texts, ""), control).alias("formatted"))


def trained_spans(formatted: str) -> np.ndarray:
    """Code-point spans of the assistant's texts in a rendered conversation, in order: rows of start, end."""
    pieces = formatted.split(CONTROL)
    ends = np.cumsum([len(p) + len(CONTROL) for p in pieces]) - len(CONTROL)
    texts = [i for i in range(2, len(pieces), 2) if pieces[i - 1] == TRAINED_ROLE and pieces[i]]
    return np.array([(ends[i] - len(pieces[i]), ends[i]) for i in texts], dtype=np.int64).reshape(-1, 2)


def loss_mask(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Whether each token (rows of start, end, in order) overlaps one of the sorted spans."""
    first = np.searchsorted(offsets[:, 1], spans[:, 0], side="right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], side="left")
    steps = np.zeros(len(offsets) + 1, dtype=np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, last, -1)
    return np.cumsum(steps[:-1]) > 0


def _tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_file(path)


def _groups(batch: pa.RecordBatch, chars: int = _GROUP_CHARS) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of about `chars` characters of `formatted`, one row at least."""
    sizes = np.array([len(t) for t in batch.column("formatted").to_pylist()])
    group = (np.cumsum(sizes) - sizes) // chars
    edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(sizes)]])
    for lo, hi in zip(edges[:-1], edges[1:], strict=True):
        if hi > lo:
            yield batch.slice(lo, hi - lo)


def _lists(values: np.ndarray, lengths: list[int], kind: pa.DataType) -> pa.Array:
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(values, kind))


def _encode(path: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for group in (g for batch in batches for g in _groups(batch)):
            texts = group.column("formatted").to_pylist()
            encodings = tokenizer.encode_batch(texts, add_special_tokens=False)
            masks = [
                loss_mask(np.array(e.offsets, dtype=np.int64), trained_spans(text))
                for e, text in zip(encodings, texts, strict=True)
            ]
            ids = np.concatenate([np.array(e.ids, dtype=np.int32) for e in encodings])
            lengths = [len(m) for m in masks]
            columns = [group.column("conv_id"), group.column("formatted")]
            columns += [_lists(ids, lengths, pa.int32()), _lists(np.concatenate(masks), lengths, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "ids", "loss"])

    return encode


def format_conversations(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Training texts of `conversations` (conv_id, turn, role, text), one row for each conv_id.

    Returns conv_id, formatted (the rendered text), ids (its tokens) and loss (whether
    the model is trained on each token, true for the texts of the role `assistant`).
    The tokenizer must know CONTROL as a special token. Null texts and roles count as
    empty, repeated turns are all kept, rows without a conv_id are one conversation.
    """
    return rendered(conversations).mapInArrow(_encode(tokenizer_path), RESULT)


def _trained_texts(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(path)
        for group in (g for batch in batches for g in _groups(batch)):
            runs, counts = [], []
            for ids, loss in zip(group.column("ids"), group.column("loss"), strict=True):
                ids = ids.values.to_numpy()
                mask = loss.values.to_numpy(zero_copy_only=False).astype(np.int8)
                edges = np.flatnonzero(np.diff(mask, prepend=0, append=0)).reshape(-1, 2)
                runs += [ids[a:b].tolist() for a, b in edges]
                counts.append(len(edges))
            texts = np.array(tokenizer.decode_batch(runs, skip_special_tokens=False), dtype=object)
            columns = [group.column("conv_id"), group.column("formatted"), _lists(texts, counts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "formatted", "trained"])

    return decode


def read_conversations(chats: DataFrame, tokenizer_path: str) -> DataFrame:
    """What training texts say: conv_id, formatted, turns (role, text), trained (texts under the loss mask).

    `trained` is decoded from the token ids where the mask is set. Texts are unescaped;
    empty ones have no token, so only `turns` shows them.
    """
    texts = chats.mapInArrow(_trained_texts(tokenizer_path), "conv_id long, formatted string, trained array<string>")
    # Rendered turns lie between an empty piece before the first and one after the last.
    pieces = F.split("formatted", F.lit(CONTROL.replace("|", r"\|")), F.lit(-1))
    places = F.sequence(F.lit(1), F.size(pieces) - 3, F.lit(2))
    turns = F.transform(
        places,
        lambda i: F.struct(unescaped(F.get(pieces, i)).alias("role"), unescaped(F.get(pieces, i + 1)).alias("text")),
    )
    return texts.select("conv_id", "formatted", turns.alias("turns"), F.transform("trained", unescaped).alias("trained"))


def digests(read: DataFrame) -> DataFrame:
    """Sizes and checksums of read conversations: turns_sha256 covers each role and text, with a line end after both."""
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    trained = F.array_join("trained", "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
