"""Vectorised word splitting and hashing of Arrow string columns.

Operators on words run over whole corpora, so the words of a record batch are
found and hashed with a few numpy passes over the batch's UTF-8 buffer instead
of one Python string per word. A word is a maximal run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return; the empty
text and null have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text bytes handled at once: the passes below hold about 40 bytes per text byte.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[c for c in range(128) if not chr(c).isalnum()]] = True
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES[_LOWER]

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept between calls."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        steps = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        table = _powers[base] = np.multiply.accumulate(steps)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of consecutive texts: word i of text t is at first[t] <= i < first[t + 1]."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray
    buffer: np.ndarray
    sums: np.ndarray

    def hash_ranges(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of arbitrary byte ranges of the buffer; equal bytes hash alike."""
        return mix((self.sums[ends] - self.sums[starts]) * _power_table(_BASE_INVERSE, len(self.sums))[starts])

    def text(self, i: int) -> bytes:
        return self.buffer[self.starts[i] : self.ends[i]].tobytes()


def split_words(buffer: np.ndarray, offsets: np.ndarray, lower: bool = True, punctuation: bool = True) -> Words:
    """Words of the texts buffer[offsets[t]:offsets[t + 1]]; `lower` folds A-Z into a-z.

    Without `punctuation`, every ASCII character but letters and digits separates words.
    """
    n = len(buffer)
    inside = np.zeros(n + 2, dtype=bool)
    inside[1:-1] = ~(_SPACE if punctuation else _BREAK)[buffer]
    # A word starts where the byte before is white space or belongs to another text.
    starts_here = inside[1:-1] & ~inside[:-2]
    ends_after = inside[1:-1] & ~inside[2:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    starts_here[edges] = inside[1:-1][edges]
    ends_after[edges - 1] = inside[1:-1][edges - 1]
    starts = np.flatnonzero(starts_here)
    ends = np.flatnonzero(ends_after) + 1
    sums = np.zeros(n + 1, dtype=np.uint64)
    values = (_LOWER_VALUES if lower else _BYTE_VALUES)[buffer]
    np.cumsum(values * _power_table(_BASE, n), out=sums[1:])
    words = Words(starts, starts, ends, np.searchsorted(starts, offsets), buffer, sums)
    words.hashes = words.hash_ranges(starts, ends)
    return words


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about slice_bytes, never inside a text.

    Yields (first row, row after the last, UTF-8 bytes, offsets of the texts in
    them). Null counts as the empty text. A single longer text is a slice of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if len(column) == 0:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    lo = 0
    while lo < len(column):
        hi = int(np.searchsorted(offsets, offsets[lo] + slice_bytes, side="right")) - 1
        hi = min(max(hi, lo + 1), len(column))
        yield lo, hi, whole[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        lo = hi


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of `length` consecutive words (order matters)."""
    count = max(len(hashes) - length + 1, 0)
    out = np.full(count, length, dtype=np.uint64)
    for k in range(length):
        out = (out ^ hashes[k : k + count]) * np.uint64(0xA24BAED4963EE407) + np.uint64(k + 1)
        out ^= out >> np.uint64(29)
    return mix(out)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Rolling hashes of every window of `length` words, in time independent of `length`."""
    n = len(hashes)
    if length > n:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * _power_table(_BASE, n), out=sums[1:])
    return (sums[length:] - sums[: n - length + 1]) * _power_table(_BASE_INVERSE, n)[: n - length + 1]


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices starts[0] .. starts[0] + lengths[0] - 1, starts[1] .. and so on."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
