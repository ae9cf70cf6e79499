"""Cuts against a plain version over Python strings, and the exact way back."""

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from ledgerlens.llm import fill_in_middle as fim

# Made-up texts: several scripts, characters of two to four bytes, markers, and a very long one.
TEXTS = [
    "plain words, twice", "Été à la mer", "日本語 and 𝄞 music 🎵!", "", None, "x", "é", "holds <M> already", "<P", "a<S>b",
    "ends with <", "\n\t  ", "naïve\u0000null", "long é 語 text. " * 40_000,
]


def plain(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[8 * k : 8 * k + 8], 16) for k in range(4))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(p) for p in (units[:a], units[a:b], units[b:]))
    if h4 % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_equals_cutting_strings_and_rebuilds_the_text(spark):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(280)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, form string")
    result = fim.fill_in_middle(docs).withColumn("restored", fim.restored("output", "form")).collect()
    assert sorted(tuple(r)[:6] for r in result) == [plain(i, t) for i, t in rows]
    assert all(r.restored == (TEXTS[r.doc_id % len(TEXTS)] or "") for r in result)
    assert {r.form for r in result} == {"plain", "psm", "spm"}


def test_repeated_rows_empty_table_and_missing_id(spark):
    docs = spark.createDataFrame([(1, "some text here"), (1, "some text here"), (None, "ab c")], "doc_id long, text string")
    rows = fim.fill_in_middle(docs).orderBy("doc_id").collect()
    assert rows[0].doc_id is None and rows[1] == rows[2]
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


def test_all_or_no_texts_plain(spark):
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"))
    assert {r.form for r in fim.fill_in_middle(docs, plain_percent=100).collect()} == {"plain"}
    assert {r.form for r in fim.fill_in_middle(docs, plain_percent=0, spm_percent=100).collect()} == {"spm"}


def test_positions_both_ways():
    text = "aé語𝄞b".encode()
    index = fim.CharIndex.of(np.frombuffer(text, np.uint8))
    chars = np.arange(6)
    starts = np.array([0, 1, 3, 6, 10, 11])
    assert index.to_bytes(chars).tolist() == starts.tolist()
    assert index.to_chars(starts).tolist() == chars.tolist()
    assert len(index.at_byte) == 3
