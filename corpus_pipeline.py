"""Prepare a document corpus for language-model training.

Five stages, each over everything that the one before kept: toxic documents go, one
document of each near-duplicate group stays, documents that hold benchmark items
go, sources are mixed to their target weights, and the mix is written as token shards.

Every stage takes (spark, docs, folder), where `folder` holds the tables `labels`
and `benchmark`, and returns a DataFrame; all but the last return the columns of
the documents they were given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm import benchmark_overlap, near_duplicates, source_mix, token_shards, toxicity
from ledgerlens.sources.storage import new_work_dir
from ledgerlens.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier, trained on the folder's labels, lets pass."""
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group; documents without words all stay."""
    return near_duplicates.first_of_groups(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    return benchmark_overlap.without_benchmark(docs, spark.read.parquet(table_path(folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mix of all sources by weight; a document taken twice has two rows."""
    return source_mix.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents as token shards and read them back: doc_id, start, n_tokens, ids_crc32."""
    out = new_work_dir(spark, "token-shards")
    shards = token_shards.write_corpus(docs, out, os.path.join(os.environ["TOKENIZER_DIR"], token_shards.TOKENIZER))
    return token_shards.digests(token_shards.read_shards(shards, out))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is a written table."""
    out = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
