"""Fill-in-the-middle training texts: a text's middle moved behind its ends.

A text is cut into prefix, middle and suffix, and the parts are written in an
order from which a model learns to fill the gap: prefix, suffix, middle ("psm") or
suffix, prefix, middle ("spm"), each part behind its marker. Some texts stay plain.

Cuts are counted in code points, text is kept in UTF-8. A sparse exception index
converts between the two: it holds only the characters of several bytes, with the
bytes they have in excess, so a stretch of ASCII costs nothing and a cut takes one
binary search.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.words import text_slices
from ledgerlens.sources.tables import table_path

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_PERCENT = 10
SPM_PERCENT = 20
SEED = 1
# Text bytes arranged at once, and so about the size of a result batch.
_SLICE_BYTES = 1 << 22

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[c for c in range(128) if chr(c).isalpha()]] = True

RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


@dataclass
class CharIndex:
    """Code-point and byte positions of UTF-8 text, from its multibyte characters alone."""

    at_byte: np.ndarray
    at_char: np.ndarray
    # Excess bytes of all multibyte characters before each one, and after the last.
    excess: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray) -> CharIndex:
        at = np.flatnonzero(text >= 0xC0)
        lead = text[at]
        more = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        excess = np.concatenate([[0], np.cumsum(more)])
        return cls(at, at - excess[:-1], excess)

    def to_chars(self, byte: np.ndarray) -> np.ndarray:
        """Code points before each byte position (the start of a character, or the end)."""
        return byte - self.excess[np.searchsorted(self.at_byte, byte)]

    def to_bytes(self, char: np.ndarray) -> np.ndarray:
        """Bytes before each code-point position."""
        return char + self.excess[np.searchsorted(self.at_char, char)]


def unit_starts(text: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions where the units of consecutive texts begin.

    A unit is a run of the letters A-Z and a-z or one other character. Every text
    that isn't empty begins with one.
    """
    letter = _LETTER[text]
    after_letter = np.concatenate([[False], letter[:-1]]) if len(text) else letter
    after_letter[offsets[offsets < len(text)]] = False
    return np.flatnonzero(np.where(letter, ~after_letter, text & 0xC0 != 0x80))


def arrange(text: bytes, form: str, prefix_end: int, middle_end: int) -> bytes:
    """The text with its parts, cut at two byte positions, in the order of `form`."""
    prefix, middle, suffix = text[:prefix_end], text[prefix_end:middle_end], text[middle_end:]
    if form == "psm":
        return b"".join([PREFIX.encode(), prefix, SUFFIX.encode(), suffix, MIDDLE.encode(), middle])
    return b"".join([SUFFIX.encode(), suffix, PREFIX.encode(), prefix, MIDDLE.encode(), middle])


def _arrange_batches(plain_percent: int, spm_percent: int):
    markers = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def arrange_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            draws = np.stack([batch.column(k).to_numpy() for k in range(2, 6)])
            for lo, hi, text, offsets in text_slices(batch.column(1), _SLICE_BYTES):
                index = CharIndex.of(text)
                bounds = np.append(unit_starts(text, offsets), len(text))
                first = np.searchsorted(bounds[:-1], offsets)
                n = np.diff(first)
                h1, h2, h3, h4 = draws[:, lo:hi]
                units = np.sort([h1 % (n + 1), h2 % (n + 1)], axis=0)
                chars = index.to_chars(bounds[first[:-1] + units])
                cuts = index.to_bytes(chars) - offsets[:-1]
                lengths = np.diff(chars, axis=0, prepend=index.to_chars(offsets[:-1])[None])
                chosen = np.where(h4 % 100 < spm_percent, "spm", "psm")
                plain = (n == 0) | (h3 % 100 >= 100 - plain_percent)
                forms, outputs = [], []
                for i in range(hi - lo):
                    own = text[offsets[i] : offsets[i + 1]].tobytes()
                    if plain[i] or any(m in own for m in markers):
                        plain[i] = True
                        forms.append("plain")
                        outputs.append(own)
                    else:
                        forms.append(str(chosen[i]))
                        outputs.append(arrange(own, forms[-1], int(cuts[0, i]), int(cuts[1, i])))
                columns = [batch.column(0).slice(lo, hi - lo), pa.array(n), pa.array(forms)]
                columns += [pa.array(part, pa.int64(), mask=plain) for part in lengths]
                columns.append(pa.array(outputs, pa.binary()).cast(pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return arrange_batches


def fill_in_middle(
    docs: DataFrame, seed: int = SEED, plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT
) -> DataFrame:
    """Arrange every text of `docs` (doc_id, text) for fill-in-the-middle training.

    Returns doc_id, n (units of the text: runs of A-Z and a-z, and single other
    characters), form, prefix_chars and middle_chars (code points; null for plain)
    and output. Cuts fall between units. Cuts and forms are drawn from a hash of the
    seed and the doc_id, so reruns agree, and rows that share a doc_id are drawn alike;
    a null doc_id draws like an empty one. A text stays plain if it is null or empty,
    if it holds a marker, or by plain_percent; of the others spm_percent are "spm".
    """
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long").alias(f"h{k + 1}") for k in range(4)]
    table = docs.select(F.col("doc_id").cast("long"), "text", *draws)
    return table.mapInArrow(_arrange_batches(plain_percent, spm_percent), RESULT)


def restored(output: Column | str, form: Column | str) -> Column:
    """The text that an output was made from, rebuilt from the output and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    # An arranged text holds no other marker, so it falls into an empty part and its three parts.
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    psm = F.concat(F.get(parts, F.lit(1)), F.get(parts, F.lit(3)), F.get(parts, F.lit(2)))
    spm = F.concat(F.get(parts, F.lit(2)), F.get(parts, F.lit(3)), F.get(parts, F.lit(1)))
    return F.when(form == "psm", psm).when(form == "spm", spm).otherwise(output)


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Arrange the documents of a folder and sum up each output and the text rebuilt from it."""
    arranged = fill_in_middle(spark.read.parquet(table_path(folder, "documents")))
    return arranged.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
