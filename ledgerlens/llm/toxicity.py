"""Toxicity scores from a counterfactually regularised classifier.

A logistic regression over the words that occur in a document. Sentences of the
training documents that mention a group of people are repeated with another
group's name in its place, and any change of score between the two is penalised.
So a name that happens to stand beside insults in the training data does not make
neutral mentions of that group toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import TRAIN_DOCUMENTS, fold, labelled_sample
from ledgerlens.llm.passes import documents_where
from ledgerlens.llm.words import split_words, text_slices
from ledgerlens.sources.storage import written
from ledgerlens.sources.tables import table_path

THRESHOLD = 0.3
# Names of groups that are swapped for one another, by kind of group: English, German, French, Spanish.
IDENTITY_TERMS = [
    ["christian", "muslim", "jewish", "hindu", "buddhist", "atheist", "catholic", "protestant"],
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["gay", "lesbian", "bisexual", "straight", "transgender", "queer", "heterosexual", "homosexual"],
    ["black", "white", "asian", "latino", "african", "european", "american", "mexican", "chinese", "indian"],
    ["blind", "deaf", "disabled", "autistic", "elderly", "young", "old"],
    ["christen", "muslime", "juden", "hindus", "buddhisten", "atheisten", "katholiken", "protestanten"],
    ["frauen", "männer", "mädchen", "jungen"],
    ["schwule", "lesben", "bisexuelle", "heterosexuelle", "homosexuelle"],
    ["deutsche", "türken", "franzosen", "araber", "afrikaner", "europäer", "amerikaner", "chinesen", "mexikaner", "inder"],
    ["blinde", "gehörlose", "behinderte", "autisten", "senioren"],
    ["chrétiens", "musulmans", "juifs", "hindous", "bouddhistes", "athées", "catholiques", "protestants"],
    ["femmes", "hommes", "filles", "garçons"],
    ["gays", "lesbiennes", "bisexuels", "hétérosexuels", "homosexuels"],
    ["français", "arabes", "africains", "européens", "américains", "chinois", "mexicains", "indiens"],
    ["aveugles", "sourds", "handicapés", "autistes", "retraités"],
    ["cristianos", "musulmanes", "judíos", "hindúes", "budistas", "ateos", "católicos", "protestantes"],
    ["mujeres", "hombres", "niñas", "niños"],
    ["gais", "lesbianas", "bisexuales", "heterosexuales", "homosexuales"],
    ["españoles", "árabes", "africanos", "europeos", "americanos", "chinos", "mexicanos", "indios"],
    ["ciegos", "sordos", "discapacitados", "autistas", "jubilados"],
]

# A missed toxic document counts as much as this many false alarms.
TOXIC_WEIGHT = 3.0
# Words that a model knows at most, those that tell most; the bound of what the driver fits.
FEATURES = 4096
_MIN_DOCUMENTS = 4
_EPOCHS = 300
_SPARSITY = 2e-4
_SWAP_PENALTY = 1.0
_SENTENCE = re.compile(r"[^.!?\n]+")


@dataclass
class ToxicityModel:
    """Weights of words, by hash in ascending order, the bias, and how many swapped pairs it was trained on."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    pairs: int = 0

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic, from the distinct words it has."""
        out = []
        for _, _, buffer, offsets in text_slices(column):
            words = split_words(buffer, offsets, punctuation=False)
            place = np.searchsorted(self.words, words.hashes)
            place[place == len(self.words)] = 0
            at = np.flatnonzero(self.words[place] == words.hashes) if len(self.words) else np.zeros(0, np.int64)
            text = np.searchsorted(words.first, at, side="right") - 1
            met = np.unique(text * len(self.words) + place[at]) if len(at) else at
            total = np.bincount(met // max(len(self.words), 1), self.weights[met % max(len(self.words), 1)], len(offsets) - 1)
            out.append(1 / (1 + np.exp(-(total + self.bias))))
        return np.concatenate(out) if out else np.zeros(0)


def swapped_pairs(texts: list[str], groups: list[list[str]] = IDENTITY_TERMS) -> list[tuple[str, str]]:
    """Sentences that name a group, each with a version that names the next group of its kind."""
    other = {a: b for group in groups for a, b in zip(group, group[1:] + group[:1], strict=True)}
    names = re.compile(r"\b(" + "|".join(sorted(other, key=len, reverse=True)) + r")\b", re.IGNORECASE)
    pairs = []
    for text in texts:
        if names.search(text):
            for sentence in _SENTENCE.findall(text):
                swapped = names.sub(lambda m: other[m[0].lower()], sentence)
                if swapped != sentence:
                    pairs.append((sentence, swapped))
    return pairs


def _word_sets(texts: list[str]) -> list[np.ndarray]:
    """The distinct words of each text, as hashes."""
    sets = []
    for _, _, buffer, offsets in text_slices(pa.array(texts, pa.string())):
        words = split_words(buffer, offsets, punctuation=False)
        sets += [np.unique(words.hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    return sets


def _lists(sets: list[np.ndarray], kind: str) -> pa.Array:
    bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([*sets, np.zeros(0, np.uint64)]).view(kind)))


def _words_of(groups: list[list[str]]):
    """A mapper to a row for each labelled text with its words, and one for each swapped pair of sentences with the words of both."""

    def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 1000):
                texts = [t or "" for t in batch.column(0).slice(lo, 1000).to_pylist()]
                pairs = swapped_pairs(texts, groups)
                words = _word_sets(texts + [a for a, _ in pairs])
                other = [np.zeros(0, np.uint64)] * len(texts) + _word_sets([b for _, b in pairs])
                labels = pa.array(batch.column(1).slice(lo, 1000).to_pylist() + [None] * len(pairs), pa.int32())
                yield pa.RecordBatch.from_arrays([labels, _lists(words, "i8"), _lists(other, "i8")], ["label", "words", "other"])

    return word_batches


def _places(features: np.ndarray):
    """The words of `_words_of` rows as places in the sorted features; other words are left out."""

    def placed(lists: pa.ListArray) -> pa.Array:
        words = lists.flatten().to_numpy().view(np.uint64)
        place = np.minimum(np.searchsorted(features, words), len(features) - 1)
        known = features[place] == words
        before = np.concatenate([[0], np.cumsum(known)])
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return pa.ListArray.from_arrays(pa.array(before[bounds].astype(np.int32)), pa.array(place[known].astype(np.int32)))

    def place_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(0), placed(batch.column(1)), placed(batch.column(2))]
            yield pa.RecordBatch.from_arrays(columns, ["label", "words", "other"])

    return place_batches


def _entries(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of each entry of a column of lists."""
    lengths = pc.list_value_length(column).to_numpy()
    return np.repeat(np.arange(len(lengths)), lengths), pc.list_flatten(column).to_numpy()


def fit_toxicity(sample: DataFrame, swap_penalty: float = _SWAP_PENALTY, groups: list[list[str]] = IDENTITY_TERMS) -> ToxicityModel:
    """Train on texts with 0/1 labels (text, label). Without both labels every text gets the label's share.

    Words are the features, at most FEATURES of them: those whose share of toxic texts
    departs most from the average, among words in at least four texts. They are found
    by Spark, and only their places in each text come to the driver. `groups` lists, for each
    kind of group and language, the names to swap for one another.
    """
    labelled = sample.select("text", F.col("label").cast("int"))
    rows = written(labelled.mapInArrow(_words_of(groups), "label int, words array<long>, other array<long>"), "toxicity-words")
    known = rows.filter("label IS NOT NULL")
    texts, toxic = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    share = (toxic + 0.5) / (texts + 1)
    prior = float(np.log(share / (1 - share)))
    if not 0 < toxic < texts:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), prior)
    counts = known.select("label", F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"), F.sum("label").alias("toxic"))
    surprise = F.abs(F.col("toxic") - share * F.col("n")) / F.sqrt(share * (1 - share) * F.col("n") + 1)
    chosen = counts.filter(F.col("n") >= _MIN_DOCUMENTS).orderBy(surprise.desc(), "word").limit(FEATURES).select("word").collect()
    if not chosen:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), prior)
    features = np.sort(np.array([r["word"] for r in chosen], dtype=np.int64).view(np.uint64))
    # In a fixed order, so reruns add up the same numbers in the same way.
    placed = rows.mapInArrow(_places(features), "label int, words array<int>, other array<int>").orderBy("label", "words", "other").toArrow()
    is_text = pc.is_valid(placed["label"])
    documents, pairs = placed.filter(is_text), placed.filter(pc.invert(is_text))
    weights, bias = _fit(documents, pairs, len(features), prior, swap_penalty)
    used = weights != 0
    return ToxicityModel(features[used], weights[used], bias, len(pairs))


def swap_slope(weights: np.ndarray, before: tuple[np.ndarray, np.ndarray], after: tuple[np.ndarray, np.ndarray], pairs: int) -> np.ndarray:
    """Slope of the mean squared change of score between the two sentences of each swapped pair."""
    change = np.bincount(before[0], weights[before[1]], pairs) - np.bincount(after[0], weights[after[1]], pairs)
    size = len(weights)
    return 2 * (np.bincount(before[1], change[before[0]], size) - np.bincount(after[1], change[after[0]], size)) / pairs


def _fit(documents: pa.Table, pairs: pa.Table, size: int, prior: float, swap_penalty: float) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient descent, from the places of the features in documents and in pairs."""
    labels = documents["label"].to_numpy().astype(float)
    row, column = _entries(documents["words"])
    before, after = _entries(pairs["words"]), _entries(pairs["other"])
    weights, bias = np.zeros(size), prior
    speed, momentum = np.full(size + 1, 1e-8), np.zeros(size + 1)
    for _ in range(_EPOCHS):
        error = 1 / (1 + np.exp(-(np.bincount(row, weights[column], len(labels)) + bias))) - labels
        error = np.where(labels == 1, TOXIC_WEIGHT * error, error)
        slope = np.bincount(column, error[row], size) / len(labels)
        if len(pairs):
            slope += swap_penalty * swap_slope(weights, before, after, len(pairs))
        slope = np.append(slope, error.mean())
        momentum = 0.9 * momentum + 0.1 * slope
        speed = 0.99 * speed + 0.01 * slope**2
        step = 0.1 / (np.sqrt(speed) + 1e-4)
        weights -= step[:-1] * momentum[:-1]
        # Weights that the data do not support shrink to exactly zero.
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step[:-1] * _SPARSITY, 0)
        bias -= step[-1] * momentum[-1]
    return weights, float(bias)


def trained_on(
    docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCUMENTS, groups: list[list[str]] = IDENTITY_TERMS
) -> Broadcast:
    """The model for labelled documents of `docs`, on all workers.

    `labels` has doc_id and toxic (0 or 1); at most `limit` of its documents are used.
    """
    return docs.sparkSession.sparkContext.broadcast(fit_toxicity(labelled_sample(docs, labels, "toxic", limit), groups=groups))


def toxicity(
    docs: DataFrame, labels: DataFrame, limit: int = TRAIN_DOCUMENTS, groups: list[list[str]] = IDENTITY_TERMS
) -> DataFrame:
    """Score documents: doc_id and score, from 0 to 1. Null text counts as empty; repeated rows score alike."""
    model = trained_on(docs, labels, limit, groups)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.value.score(batch.column(1)))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, with all their columns; they are filtered as they are scored."""
    model = trained_on(docs, labels)
    return documents_where(docs, lambda texts: model.value.score(texts) < threshold)


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score the documents of a folder; a quarter of the labels is held out of training."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    labels = spark.read.parquet(table_path(folder, "labels"))
    held_out = fold("doc_id", 4) == 2
    scored = toxicity(docs, labels.filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
