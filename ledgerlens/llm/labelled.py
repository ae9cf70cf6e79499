"""Bounded samples of documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents that a classifier is trained on at most; they are those with the
# smallest hash of their doc_id, so reruns train on the same ones.
TRAIN_DOCUMENTS = 12_000


def fold(doc_id: str, folds: int) -> Column:
    """The fold of a document: crc32 of its doc_id as text, modulo the number of folds."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(folds))


def bounded_sample(rows: DataFrame, limit: int) -> DataFrame:
    """The rows with the `limit` smallest hashes of doc_id, which is unique.

    Only ids are sorted; the texts are then fetched where they lie.
    """
    chosen = rows.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return rows.join(F.broadcast(chosen), "doc_id", "left_semi")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int = TRAIN_DOCUMENTS) -> DataFrame:
    """Up to `limit` labelled documents: doc_id, text, label (0 or 1).

    The sample is drawn from the small label table first, so only its ids travel to
    the documents and texts are never shuffled. Rows with a null id or label are left out.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).filter("doc_id IS NOT NULL AND label IS NOT NULL")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
