"""Text quality by Bradley-Terry pairwise ranking.

Every document has a strength, a weighted sum of measurements of its text, and the
better of two documents wins with probability sigmoid(difference of strengths).
The weights are learned from all pairs of a good and a bad document by logistic loss on
the differences of their measurements. Documents are then judged by where their
strength lies among those of the training documents: the cut is the quantile at
the share of bad ones.

A pair's loss depends on its two strengths only. Spark therefore adds up the documents of
each label by strength, in narrow steps, and the pairs are summed over steps: every
labelled document meets every one of the other label, at the cost of one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import fold
from ledgerlens.llm.words import split_words, text_slices
from ledgerlens.sources.storage import written
from ledgerlens.sources.tables import table_path

THRESHOLD = 0.3
# Width of a step of strength. A document counts towards both ends of its step, by nearness,
# which puts the loss of a pair off by less than 0.0001.
STEP = 1 / 32
_PASSES = 60
_RIDGE = 1e-3

_UPPER, _SIGN, _DIGIT, _LINE, _STOP = (np.zeros(256, np.int32) for _ in range(5))
_UPPER[ord("A") : ord("Z") + 1] = 1
_SIGN[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in ".,"]] = 1
_DIGIT[ord("0") : ord("9") + 1] = 1
_LINE[10] = 1
_STOP[[ord(c) for c in ".,"]] = 1


def _shares(column: pa.Array) -> np.ndarray:
    out = []
    for _, _, buffer, offsets in text_slices(column):
        words = split_words(buffer, offsets)
        sizes = np.maximum(np.diff(offsets), 1)
        counts = np.maximum(np.diff(words.first), 1)

        def share(table: np.ndarray) -> np.ndarray:
            sums = np.concatenate([[0], np.cumsum(table[buffer])])
            return np.diff(sums[offsets])

        def repeated(lag: int) -> np.ndarray:
            same = np.zeros(len(words.hashes) + 1, np.int64)
            same[1 : len(words.hashes) - lag + 1] = words.hashes[lag:] == words.hashes[: max(len(words.hashes) - lag, 0)]
            sums = np.cumsum(same)
            last = np.maximum(words.first[1:] - lag, words.first[:-1])
            return sums[last] - sums[words.first[:-1]]

        lengths = np.concatenate([[0], np.cumsum(words.ends - words.starts)])
        columns = [share(t) / sizes for t in (_UPPER, _SIGN, _DIGIT, _STOP)]
        columns += [np.minimum(share(_SIGN) / counts, 1), np.minimum(share(_LINE) / counts, 1)]
        columns += [np.minimum(repeated(k) / counts, 1) for k in (1, 2, 3)]
        columns += [np.minimum(np.diff(lengths[words.first]) / counts / 20, 1), np.minimum(np.log1p(np.diff(words.first)) / 10, 1)]
        out.append(np.stack(columns, axis=1))
    return np.concatenate(out) if out else np.zeros((0, 11))


def _curves(base: np.ndarray) -> np.ndarray:
    """Steps and curves let a linear strength saturate."""
    return np.concatenate([base, np.sqrt(base), base / (base + 0.05)], axis=1)


def measurements(column: pa.Array) -> np.ndarray:
    """One row of measurements, all from 0 to 1, for each text; null counts as empty."""
    return _curves(_shares(column))


@dataclass
class QualityModel:
    """Strength is (measurements - center) / spread @ weights; `cut` divides bad from good."""

    center: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    cut: float

    def strength(self, measured: np.ndarray) -> np.ndarray:
        return (measured - self.center) / self.spread @ self.weights

    def score(self, measured: np.ndarray) -> np.ndarray:
        """From 0 to 1; documents at the cut get THRESHOLD."""
        offset = np.log(THRESHOLD / (1 - THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(self.strength(measured) - self.cut + offset, -500, 500)))


# Sums over documents: a function of their measurements and labels gives keys and a row of
# values for each; a Total applies it to all documents and adds up the rows of equal keys.
Part = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
Total = Callable[[Part], tuple[np.ndarray, np.ndarray]]


def _added(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of equal keys added up."""
    order = np.argsort(keys, kind="stable")
    keys, first = np.unique(keys[order], return_index=True)
    return keys, np.add.reduceat(values[order], first, axis=0) if len(keys) else values


def _pair_loss(total: Total, center: np.ndarray, spread: np.ndarray, weights: np.ndarray) -> tuple[float, np.ndarray]:
    """Mean logistic loss over all pairs of a good and a bad document, and its slope."""

    def by_strength(measured: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        scaled = (measured - center) / spread
        place = scaled @ weights / STEP
        low = np.floor(place).astype(np.int64)
        near = (place - low)[:, None]
        rows = np.concatenate([np.ones((len(scaled), 1)), scaled], axis=1)
        return _added(np.concatenate([2 * low + labels, 2 * low + 2 + labels]), np.concatenate([rows * (1 - near), rows * near]))

    keys, sums = total(by_strength)
    good, bad = keys % 2 == 1, keys % 2 == 0
    pairs = sums[good, 0].sum() * sums[bad, 0].sum()
    loss, slope = _RIDGE / 2 * weights @ weights, _RIDGE * weights
    against, rows = (keys[bad] // 2) * STEP, sums[bad]
    for strength, row in zip((keys[good] // 2) * STEP, sums[good], strict=True):
        behind = against - strength
        lost = rows[:, 0] / (1 + np.exp(-np.clip(behind, -500, 500)))
        loss += row[0] * (rows[:, 0] @ np.logaddexp(0, behind)) / pairs
        # Sums of measurements of the bad ones, each weighted by how surely it would win.
        share = lost / np.maximum(rows[:, 0], 1e-300)
        slope = slope - (lost.sum() * row[1:] - row[0] * (share @ rows[:, 1:])) / pairs
    return float(loss), slope


def _ranked(total: Total, strength: Callable[[np.ndarray], np.ndarray], ranks: np.ndarray) -> np.ndarray:
    """The strengths at these ranks (from 0) among all documents, by narrowing down where they lie."""
    low, high = np.full(len(ranks), -1e6), np.full(len(ranks), 1e6)
    while (high - low).max() > 1e-9:
        edges = np.linspace(low, high, 2049)

        def below(measured: np.ndarray, labels: np.ndarray, edges: np.ndarray = edges) -> tuple[np.ndarray, np.ndarray]:
            found = np.searchsorted(np.sort(strength(measured)), edges.T.reshape(-1), side="right")
            return np.zeros(1, np.int64), found[None].astype(float)

        counts = total(below)[1].reshape(len(ranks), -1)
        at = np.maximum((counts > ranks[:, None]).argmax(axis=1), 1)
        each = np.arange(len(ranks))
        low, high = edges[at - 1, each], edges[at, each]
    return high


def _fit(total: Total, width: int) -> QualityModel:
    def moments(measured: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rows = np.concatenate([np.ones((len(measured), 1)), measured], axis=1)
        return np.arange(2), np.stack([(rows[labels == k].T @ rows[labels == k]).reshape(-1) for k in (0, 1)])

    sums = total(moments)[1].reshape(-1, width + 1, width + 1)
    if len(sums) < 2 or not sums[0, 0, 0] or not sums[1, 0, 0]:
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), -5.0)
    whole = sums.sum(axis=0) / sums[:, 0, 0].sum()
    center = whole[0, 1:]
    spread = np.sqrt(np.maximum(np.diag(whole)[1:] - center**2, 0)) + 1e-3
    # The loss bends at most a quarter as much as the squared differences of pairs: a safe first step.
    means = sums[:, 0, 1:] / sums[:, :1, 0]
    inner = sum(s[1:, 1:] / s[0, 0] - np.outer(m, m) for s, m in zip(sums, means, strict=True))
    bend = (inner + np.outer(means[1] - means[0], means[1] - means[0])) / np.outer(spread, spread) / 4
    inverse = np.linalg.inv(bend + _RIDGE * np.eye(width))
    weights = np.zeros(width)
    loss, slope = _pair_loss(total, center, spread, weights)
    # Quasi-Newton steps (BFGS), halved while the loss would grow.
    for _ in range(_PASSES):
        step = -inverse @ slope
        if -step @ slope < 1e-5:
            break
        after, turned = _pair_loss(total, center, spread, weights + step)
        while after > loss and np.abs(step).max() > 1e-4:
            step = step / 2
            after, turned = _pair_loss(total, center, spread, weights + step)
        change = turned - slope
        if (along := change @ step) > 1e-12:
            turn = np.eye(width) - np.outer(step, change) / along
            inverse = turn @ inverse @ turn.T + np.outer(step, step) / along
        weights, loss, slope = weights + step, after, turned
    # Sums over tasks differ in their last digits from run to run.
    model = QualityModel(center.round(9), spread.round(9), weights.round(6), 0.0)
    # The cut lies between the weakest good place and the strongest bad one by rank.
    bad = sums[0, 0, 0]
    model.cut = float(_ranked(total, model.strength, np.array([bad - 1, bad])).mean().round(6))
    return model


def fit_quality(measured: np.ndarray, labels: np.ndarray) -> QualityModel:
    """Learn strengths from all pairs of a document labelled 1 and one labelled 0.

    Without both labels there are no pairs, and every document counts as good.
    """
    return _fit(lambda part: part(measured, labels), measured.shape[1])


def quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents: doc_id and score, from 0 to 1, higher for better text.

    `labels` has doc_id and quality (0 or 1); all its documents are learned from. Texts are
    read once: their measurements are a table that learning and scoring share.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(_shares(batch.column(1))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), rows], ["doc_id", "measured"])

    def curves(column: pa.Array) -> np.ndarray:
        return _curves(column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 11)))

    measured = written(docs.select("doc_id", "text").mapInArrow(measure, "doc_id long, measured array<double>"), "measured")
    known = labels.select("doc_id", F.col("quality").cast("long").alias("label")).filter("label IN (0, 1)")
    training = written(measured.join(known, "doc_id").select("measured", "label"), "quality-training")

    def total(part: Part) -> tuple[np.ndarray, np.ndarray]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys, values = part(curves(batch.column(0)), batch.column(1).to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(list(values), pa.list_(pa.float64()))], ["key", "sums"])

        parts = training.mapInArrow(add, "key long, sums array<double>")
        rows = parts.groupBy("key").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).orderBy("key").collect()
        return np.array([r.key for r in rows], np.int64), np.array([r.sums.toArray() for r in rows])

    shared = docs.sparkSession.sparkContext.broadcast(_fit(total, _curves(np.zeros((1, 11))).shape[1]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = shared.value.score(curves(batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["doc_id", "score"])

    return measured.mapInArrow(score, "doc_id long, score double")


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score the documents of a folder; a fifth of the labels is held out of training."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    held_out = fold("doc_id", 5) == 0
    scored = quality(docs, labels.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
