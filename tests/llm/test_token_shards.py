"""Token shards: exact round trips against encoding each whole text on its own."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import token_ids, token_shards

FILES = os.environ["TOKENIZER_DIR"]
# Made up to exercise word boundaries, special tokens, combining marks and white space.
TEXTS = [
    None, "", "   \n", "Hello, world!! It's the dog's.", "a<|endoftext|>b <|startoftext|>", "é, è. n\u0303? H\u0331, x",
    "no\u00a0break\u2003space,", "100% %%% --- ...", "it's' don't, ''s", "WORD!! Word. word&&&", "x" * 5000, "tab\tand\x0bfeed\x0c.",
    "<|ENDOFTEXT|> Plain", "\u0130stanbul I\u0307 K\u0307 Y\u030a T\u0308",
    "don't 'll 're", "ß… 漢字, 漢字。", "a" * 3 + " " * 70000 + "b", "×, ÷. ¿qué?",
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_whole_text_encoding(spark, name):
    path = os.path.join(FILES, name)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    got = {r.doc_id: list(np.frombuffer(r.ids, "<u4")) for r in token_ids.token_ids(docs, path, 1).collect()}
    whole = Tokenizer.from_file(path)
    assert got == {i: whole.encode(t or "", add_special_tokens=False).ids + [1] for i, t in enumerate(TEXTS)}


def test_ranks_of_every_width_survive():
    ranks = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], np.uint32)
    for n in range(len(ranks) + 1):
        for cut in range(n + 1):
            control, data, starts, _ = token_shards.pack_ranks(ranks[:n], np.array([0, cut, cut, n]))
            assert list(starts) == [0, -(-cut // 4), -(-cut // 4), len(control)]
            assert (token_shards.unpack_ranks(control, data, np.array([cut, 0, n - cut])) == ranks[:n]).all()


def test_shards_follow_doc_id_order_and_repeat_ids_stay(spark, out_dir):
    path = os.path.join(FILES, "word_bpe_49k.json")
    rows = [(97 - i, t) for i, t in enumerate(TEXTS)] + [(500, "same id"), (500, "same id"), (None, "lost")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    folder = f"{out_dir}/shards"
    ids = token_ids.token_ids(docs.filter("doc_id IS NOT NULL"), path, 1).cache()
    shards = token_shards.write_shards(ids, folder, shard_ids=50).cache()
    assert shards.count() > 3
    got = token_shards.digests(token_shards.read_shards(shards, folder)).orderBy("start").collect()
    whole, start, want = Tokenizer.from_file(path), 0, []
    for i, t in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        own = np.array(whole.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        want.append((i, start, len(own), zlib.crc32(own.tobytes())))
        start += len(own)
    assert [tuple(r) for r in got] == want


def test_no_documents_give_no_shards(spark, out_dir):
    empty = spark.createDataFrame([], "doc_id long, text string")
    shards = token_shards.write_corpus(empty, f"{out_dir}/none", os.path.join(FILES, "word_bpe_49k.json"))
    assert token_shards.read_shards(shards, f"{out_dir}/none").agg(F.count("*")).first()[0] == 0
