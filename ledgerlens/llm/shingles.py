"""Word shingles of whole texts as sorted sets of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from ledgerlens.llm.words import run_hashes, split_words, text_slices

SHINGLE_WORDS = 5


def text_shingles(column: pa.Array, length: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of `length` words.

    A text with fewer words has its whole sequence as one shingle, which equals
    no longer run; null and texts without words have none. A-Z count as a-z.
    """
    for lo, hi, buffer, offsets in text_slices(column):
        words = split_words(buffer, offsets)
        runs = run_hashes(words.hashes, length)
        for a, b in zip(words.first[:-1], words.first[1:], strict=True):
            if b - a >= length:
                own = np.sort(runs[a : b - length + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            else:
                yield run_hashes(words.hashes[a:b], b - a) if b > a else np.zeros(0, np.uint64)
