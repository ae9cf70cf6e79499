"""Token ids of whole texts, each distinct word encoded once per worker.

Most words of a corpus repeat. Where a tokenizer drops white space, the ids of a
text are those of its words one after another, so a worker keeps the ids of the
words it has met and encodes only new ones. Tokenizers that keep white space are
given whole texts instead.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from ledgerlens.llm.words import Words, concatenated_ranges, split_words, text_slices

# Words whose ids a worker keeps (about 80 bytes each); when full it starts afresh.
MEMO_WORDS = 1_500_000
SLICE_BYTES = 1 << 20

_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
# Bytes that end a letter or digit: ASCII ones, and the second byte of U+00C0 to U+00FF.
_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[c for c in range(128) if chr(c).isalnum()]] = True
_CASED = np.zeros(256, dtype=bool)
_CASED[[0xCC, 0xCD, ord("<")]] = True
_PLAIN = re.compile("[A-Za-z\u00e0-\u00f6\u00f8-\u00ff]+")
_PROBES = ["Ab, c", "a  b\n", "It's, fine!! 10.5%", "x (y) z"]


def _pieces(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words cut before their final punctuation: starts, ends, first piece of each text.

    Only a run of ASCII punctuation right after a letter or digit is cut off, which
    is where the tokenizer cuts too. Words that may hold a special token stay whole.
    """
    buffer, starts = words.buffer, words.starts
    cut = words.ends.copy()
    rest = np.arange(len(cut))
    while len(rest):
        rest = rest[(cut[rest] > starts[rest]) & _PUNCTUATION[buffer[cut[rest] - 1]]]
        cut[rest] -= 1
    last = buffer[np.maximum(cut - 1, 0)]
    before = buffer[np.maximum(cut - 2, 0)]
    letter = _ALNUM[last] | ((before == 0xC3) & (last >= 0x80) & (last != 0x97) & (last != 0xB7))
    whole = (cut == starts) | (cut == words.ends) | ~letter
    marks = np.flatnonzero(buffer == ord("<"))
    whole[np.searchsorted(starts, marks, side="right") - 1] = True
    split = np.flatnonzero(~whole)
    ends = words.ends.copy()
    ends[split] = cut[split]
    order = np.argsort(np.concatenate([starts, cut[split]]), kind="stable")
    all_starts = np.concatenate([starts, cut[split]])[order]
    all_ends = np.concatenate([ends, words.ends[split]])[order]
    more = np.zeros(len(starts) + 1, dtype=np.int64)
    np.cumsum(~whole, out=more[1:])
    return all_starts, all_ends, words.first + more[words.first]


def binary_column(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column whose values lie one after another in `data`, cut at byte `bounds`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def joined_values(column: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of a binary column as one array, and where each begins in it."""
    width = np.dtype(dtype).itemsize
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
    if not len(bounds) or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return data, (bounds - bounds[0]).astype(np.int64) // width


class WordEncoder:
    """Encodes texts with one tokenizer file and remembers words' ids.

    Known words are found in an open-addressing table over their hashes, probed for
    all words of a slice at once.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = all(
            self._encode([text])[0] == [i for ids in self._encode(text.split()) for i in ids] for text in _PROBES
        )
        self.folds_case = self._encode(["Ab CD"]) == self._encode(["ab cd"])
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, dtype=bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self._forget()

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words and how many each has.

        Where the vocabulary marks the ends of words, plain words are encoded many at
        a time, which spares most of the cost of a call.
        """
        plain = np.fromiter((_PLAIN.fullmatch(w) is not None for w in words), bool, len(words))
        count = np.zeros(len(words), np.int64)
        parts = []
        if self.ends_word.any() and plain.any():
            chosen = [words[i] for i in np.flatnonzero(plain)]
            lines = [" ".join(chosen[i : i + 256]) for i in range(0, len(chosen), 256)]
            flat = np.concatenate([np.array(ids, np.uint32) for ids in self._encode(lines)])
            ends = np.flatnonzero(self.ends_word[flat]) + 1
            if len(ends) == len(chosen):
                count[plain] = np.diff(ends, prepend=0)
                parts.append((np.flatnonzero(plain), flat))
            else:
                plain[:] = False
        else:
            plain[:] = False
        single = np.flatnonzero(~plain)
        encoded = self._encode([words[i] for i in single])
        count[single] = [len(ids) for ids in encoded]
        parts.append((single, np.fromiter((i for ids in encoded for i in ids), np.uint32)))
        at = np.cumsum(count) - count
        out = np.empty(int(count.sum()), np.uint32)
        for own, flat in parts:
            out[concatenated_ranges(at[own], count[own])] = flat
        return out, count

    def _forget(self) -> None:
        self.size = 0
        self.known = np.zeros(2 * MEMO_WORDS, np.uint64)
        self.at = np.zeros(2 * MEMO_WORDS, np.int32)
        self.count = np.zeros(2 * MEMO_WORDS, np.int32)
        self.ids = np.zeros(0, np.uint32)
        self.table = np.full(8 * MEMO_WORDS, -1, np.int32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add new distinct words."""
        ids, count = self._encode_words(words)
        slots = np.arange(self.size, self.size + len(words), dtype=np.int32)
        self.known[slots], self.count[slots] = hashes, count
        self.ids = np.concatenate([self.ids, ids])
        self.at[slots] = len(self.ids) - len(ids) + np.cumsum(count) - count
        self.size += len(words)
        place = hashes % np.uint64(len(self.table))
        while len(slots):
            free = self.table[place] < 0
            self.table[place[free]] = slots[free]
            left = self.table[place] != slots
            slots, place = slots[left], (place[left] + np.uint64(1)) % np.uint64(len(self.table))

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Slot of each word, -1 for unknown ones."""
        place = hashes % np.uint64(len(self.table))
        slots = self.table[place]
        wrong = np.flatnonzero((slots >= 0) & (self.known[slots] != hashes))
        while len(wrong):
            place[wrong] = (place[wrong] + np.uint64(1)) % np.uint64(len(self.table))
            slots[wrong] = self.table[place[wrong]]
            wrong = wrong[(slots[wrong] >= 0) & (self.known[slots[wrong]] != hashes[wrong])]
        return slots

    def _encode_whole(self, buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        texts = [buffer[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        encoded = self._encode(texts)
        bounds = np.concatenate([[0], np.cumsum([len(x) for x in encoded], dtype=np.int64)])
        return np.fromiter((i for x in encoded for i in x), np.uint32, int(bounds[-1])), bounds

    def encode(self, buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts buffer[offsets[t]:offsets[t + 1]], and where each text's begin."""
        if not self.by_word:
            return self._encode_whole(buffer, offsets)
        # Case matters beside combining marks (lead bytes CC and CD) and in special tokens.
        lower = self.folds_case and not _CASED[buffer].any()
        words = split_words(buffer, offsets, lower)
        starts, ends, first = _pieces(words)
        hashes = words.hash_ranges(starts, ends)
        if self.size > MEMO_WORDS:
            self._forget()
        slots = self._find(hashes)
        new = np.flatnonzero(slots < 0)
        if len(new):
            distinct, example = np.unique(hashes[new], return_index=True)
            if len(distinct) > MEMO_WORDS:  # one enormous text
                return self._encode_whole(buffer, offsets)
            spans = zip(starts[new[example]], ends[new[example]], strict=True)
            self._learn(distinct, [buffer[a:b].tobytes().decode() for a, b in spans])
            slots[new] = self._find(hashes[new])
        lengths = self.count[slots]
        bounds = np.concatenate([[0], np.cumsum(lengths)])[first]
        return self.ids[concatenated_ranges(self.at[slots], lengths)], bounds


_encoders: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for the later tasks of a worker."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """doc_id and `ids`: the text's token ids and end_id, as little-endian unsigned 32-bit integers.

    Null text counts as empty and gives end_id alone. tokenizer_path must be
    readable on every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        for batch in batches:
            for lo, hi, buffer, offsets in text_slices(batch.column(1), SLICE_BYTES):
                ids, bounds = encoder.encode(buffer, offsets)
                ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
                ends = (bounds + np.arange(hi - lo + 1)) * 4
                column = binary_column(ids, ends)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(lo, hi - lo), column], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")
