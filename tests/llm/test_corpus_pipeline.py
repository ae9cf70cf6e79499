"""The corpus pipeline on a small made-up corpus: what goes, what stays, what is written."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def prose(rnd, n):
    return " ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(n))


@pytest.fixture()
def folder(spark, tmp_path):
    rnd = random.Random(6)
    item = prose(rnd, 40)
    docs = [(i, prose(rnd, 60), "en", f"s{i % 3}", 1) for i in range(60)]
    docs += [(100 + i, prose(rnd, 60) + " idiot " + prose(rnd, 5), "en", "s0", 1) for i in range(30)]
    docs += [(200 + i, docs[i][1], "en", "s1", 1) for i in range(5)] + [(300, f"{prose(rnd, 30)} {item} end", "en", "s2", 1)]
    docs += [(400, None, None, None, None), (401, "", "en", "s0", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(docs, schema).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(60)] + [(100 + i, 1, 1) for i in range(20)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_stages_keep_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        kept.append({r.doc_id for r in docs.collect()})
    clean = set(range(60)) | {400, 401}
    assert kept[0] == clean | set(range(200, 205)) | {300}
    assert kept[1] == clean | {300}
    assert kept[2] == clean
    assert kept[3] <= clean and len(kept[3]) > 50


def test_whole_run_covers_the_mix(spark, folder):
    rows = corpus_pipeline.run(spark, folder).orderBy("start").collect()
    assert [r.start for r in rows] == [sum(x.n_tokens for x in rows[:i]) for i in range(len(rows))]
    assert len(rows) > 60


def test_odd_columns_copies_and_long_texts(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    long = " ".join(f"m{i}" for i in range(50_000))
    # Made-up columns whose names the stages use themselves or read as nested fields.
    more = spark.createDataFrame([(500, long, "en", "s0", 1), (501, long, "en", "s0", 1)], docs.schema)
    docs = docs.unionByName(docs).unionByName(more).withColumns({"_id": F.lit(1), "meta.url": F.lit("u"), "copies": F.lit("x"), "copy_id": F.lit(2)})
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == columns
        kept.append(sorted(r.doc_id for r in docs.collect() if r.doc_id in (0, 200, 500, 501)))
    assert kept[:3] == [[0, 0, 200, 200, 500, 501], [0, 0, 500], [0, 0, 500]]


def test_empty_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0
