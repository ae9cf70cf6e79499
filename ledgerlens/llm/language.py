"""Language identification with a bidirectional gated recurrent network over bytes.

One network reads stretches of a text forwards, another backwards, and together
they give a probability for each language at every byte. A document's
probabilities are the average over all its bytes, so passages in a second language
count by their length. The network is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import bounded_sample, fold
from ledgerlens.llm.recurrent import Adam, sigmoid
from ledgerlens.llm.words import concatenated_ranges, text_slices
from ledgerlens.sources.tables import table_path

UNKNOWN = "und"
# Documents trained on at most: those with the smallest hash of their doc_id.
TRAIN_DOCUMENTS = 4_000
STRETCH = 48
HIDDEN = 8
_STEPS = 500
_BATCH = 256
_ROWS = 2048


class ByteNetwork:
    """Gated recurrent units in both directions over stretches of STRETCH bytes.

    Arrays lead with the direction; the backward one reads its bytes in reverse.
    """

    def __init__(self, labels: int, seed: int = 3):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        self.p = {
            "byte": draw(2, 256, 3 * HIDDEN), "state": draw(2, HIDDEN, 2 * HIDDEN), "new": draw(2, HIDDEN, HIDDEN),
            "out": draw(2, HIDDEN, labels), "bias": np.zeros(labels, np.float32),
        }

    def states(self, stretches: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states (direction, position, stretch, unit), positions in reading order."""
        p = self.p
        both = np.stack([stretches.T, stretches.T[::-1]])
        h = np.zeros((2, len(stretches), HIDDEN), np.float32)
        out = np.empty((2, stretches.shape[1], len(stretches), HIDDEN), np.float32)
        for t in range(stretches.shape[1]):
            x = np.stack([p["byte"][0][both[0, t]], p["byte"][1][both[1, t]]])
            gates = sigmoid(x[..., : 2 * HIDDEN] + h @ p["state"])
            update, reset = gates[..., :HIDDEN], gates[..., HIDDEN:]
            new = np.tanh(x[..., 2 * HIDDEN :] + (reset * h) @ p["new"])
            if keep is not None:
                keep.append((h, update, reset, new))
            h = h + update * (new - h)
            out[:, t] = h
        return out

    def probabilities(self, stretches: np.ndarray, states: np.ndarray | None = None) -> np.ndarray:
        """Probability of each label at each position: (position, stretch, label)."""
        states = self.states(stretches) if states is None else states
        scores = states[0] @ self.p["out"][0] + states[1, ::-1] @ self.p["out"][1] + self.p["bias"]
        scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
        return scores / scores.sum(axis=-1, keepdims=True)

    def totals(self, stretches: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probabilities summed over the first `lengths` positions of each stretch: (stretch, label).

        The same network as `probabilities`, written for speed: tables are halved
        beforehand so that a gate is one tanh, and steps reuse their buffers.
        """
        p, (count, width) = self.p, stretches.shape
        half = np.concatenate([np.full(2 * HIDDEN, 0.5), np.ones(HIDDEN)]).astype(np.float32)
        scores = np.zeros((width * count, len(p["bias"])), np.float32)
        for d, order in enumerate((range(width), range(width - 1, -1, -1))):
            byte, state, new_state = p["byte"][d] * half, p["state"][d] * np.float32(0.5), p["new"][d]
            gate_byte, new_byte = (np.ascontiguousarray(t) for t in np.split(byte, [2 * HIDDEN], axis=1))
            states = np.zeros((width, count, HIDDEN), np.float32)
            h = np.zeros((count, HIDDEN), np.float32)
            for t in order:
                column = stretches[:, t]
                gates = gate_byte.take(column, axis=0)
                gates += h @ state
                np.tanh(gates, out=gates)
                gates *= np.float32(0.5)
                gates += np.float32(0.5)
                new = new_byte.take(column, axis=0)
                new += (gates[:, HIDDEN:] * h) @ new_state
                np.tanh(new, out=new)
                new -= h
                new *= gates[:, :HIDDEN]
                h = np.add(h, new, out=states[t])
            scores += states.reshape(-1, HIDDEN) @ p["out"][d]
        chances = np.exp(np.minimum(np.ascontiguousarray(scores.T) + p["bias"][:, None], 60))
        chances = (chances / chances.sum(axis=0)).reshape(-1, width, count)
        chances *= np.arange(width)[:, None] < lengths
        return chances.sum(axis=1).T

    def slopes(self, stretches: np.ndarray, labels: np.ndarray, lengths: np.ndarray | None = None) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over the first `lengths` positions of each stretch, or over all."""
        p, keep = self.p, []
        states = self.states(stretches, keep)
        error = self.probabilities(stretches, states)
        error[:, np.arange(len(labels)), labels] -= 1
        if lengths is None:
            error /= error.shape[0] * error.shape[1]
        else:
            inside = np.arange(len(error))[:, None] < lengths
            error *= inside[..., None]
            error /= inside.sum()
        error = np.stack([error, error[::-1]])
        g = {k: np.zeros_like(v) for k, v in p.items()}
        g["out"] = np.einsum("dtbh,dtbl->dhl", states, error, optimize=True)
        g["bias"] = error[0].sum(axis=(0, 1))
        from_out = error @ p["out"][:, None].swapaxes(-1, -2)
        both = np.stack([stretches.T, stretches.T[::-1]])
        back = np.zeros_like(states[:, 0])
        inputs = np.empty((2, stretches.shape[1], len(stretches), 3 * HIDDEN), np.float32)
        for t in range(stretches.shape[1] - 1, -1, -1):
            h, update, reset, new = keep[t]
            back = back + from_out[:, t]
            d_new = back * update * (1 - new**2)
            d_gated = d_new @ p["new"].swapaxes(-1, -2)
            d_update = back * (new - h) * update * (1 - update)
            d_gates = np.concatenate([d_update, d_gated * h * reset * (1 - reset)], axis=-1)
            g["new"] += (reset * h).swapaxes(-1, -2) @ d_new
            g["state"] += h.swapaxes(-1, -2) @ d_gates
            inputs[:, t, :, : 2 * HIDDEN], inputs[:, t, :, 2 * HIDDEN :] = d_gates, d_new
            back = back * (1 - update) + d_gated * reset + d_gates @ p["state"].swapaxes(-1, -2)
        for d in (0, 1):
            order = np.argsort(both[d], axis=None, kind="stable")
            values, first = np.unique(both[d].reshape(-1)[order], return_index=True)
            g["byte"][d][values] = np.add.reduceat(inputs[d].reshape(-1, 3 * HIDDEN)[order], first)
        return g


def _stretches(buffer: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut into stretches of STRETCH bytes, padded with spaces; their text and length."""
    counts = -(-np.diff(offsets) // STRETCH)
    text = np.repeat(np.arange(len(counts)), counts)
    start = offsets[text] + STRETCH * concatenated_ranges(np.zeros(len(counts), np.int64), counts)
    length = np.minimum(offsets[text + 1] - start, STRETCH)
    at = start[:, None] + np.arange(STRETCH)
    inside = np.arange(STRETCH) < length[:, None]
    padded = np.append(buffer, np.uint8(32))
    return padded[np.where(inside, at, len(buffer))], text, length


def document_probabilities(network: ByteNetwork, column: pa.Array, labels: int) -> np.ndarray:
    """Average probabilities over all bytes of each text; zeros for empty texts."""
    out = []
    for _, _, buffer, offsets in text_slices(column):
        stretches, text, length = _stretches(buffer, offsets)
        total = np.zeros((len(offsets) - 1, labels))
        for lo in range(0, len(stretches), _ROWS):
            part = slice(lo, lo + _ROWS)
            sums = network.totals(stretches[part], length[part])
            edges = np.flatnonzero(np.diff(text[part], prepend=-1))
            total[text[part][edges]] += np.add.reduceat(sums, edges)
        out.append(total / np.maximum(np.diff(offsets), 1)[:, None])
    return np.concatenate(out) if out else np.zeros((0, labels))


def fit_languages(texts: list[str], languages: list[str], steps: int = _STEPS) -> tuple[list[str], ByteNetwork]:
    """Train on texts and their languages; every language is drawn equally often.

    Short texts and the ends of texts are padded as in prediction, and the padding has no part in the loss.
    """
    names = sorted(set(languages))
    network = ByteNetwork(max(len(names), 1))
    if len(names) < 2:
        return names, network
    stretches, owner, lengths = [], [], []
    for lo, _, buffer, offsets in text_slices(pa.array(texts, pa.string())):
        own, text, length = _stretches(buffer, offsets)
        stretches.append(own)
        owner.append(lo + text)
        lengths.append(length)
    stretches, owner, lengths = map(np.concatenate, (stretches, owner, lengths))
    label = np.array([names.index(language) for language in languages])[owner]
    by_label = [np.flatnonzero(label == k) for k in range(len(names))]
    rng, adam = np.random.default_rng(11), Adam(network.p, 0.02)
    for step in range(steps):
        adam.rate = 0.02 * (1 - step / steps) + 0.001
        drawn = np.concatenate([rng.choice(own, _BATCH // len(names) + 1) for own in by_label if len(own)])
        adam.step(network.slopes(stretches[drawn], label[drawn], lengths[drawn]))
    return names, network


def languages(docs: DataFrame, known: DataFrame, limit: int = TRAIN_DOCUMENTS) -> DataFrame:
    """Predict the language of documents: doc_id, lang_pred, score (its probability).

    `known` has doc_id, text and lang; at most `limit` of its rows with both text and
    language are used for training. Texts without a letter are `und` with score 0, as
    are all texts when no language is known.
    """
    rows = known.select("doc_id", "text", "lang").filter("lang IS NOT NULL AND length(text) > 0")
    sample = bounded_sample(rows, limit).orderBy("doc_id", "text", "lang").toArrow()
    names, network = fit_languages(sample["text"].to_pylist(), sample["lang"].to_pylist())
    shared = docs.sparkSession.sparkContext.broadcast((names, network))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, network = shared.value
        for batch in batches:
            letters = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\p{L}"), False)
            found = document_probabilities(network, batch.column(1), max(len(names), 1))
            known = letters.to_numpy(zero_copy_only=False) & bool(names)
            best = np.where(known, found.argmax(axis=1), len(names))
            score = np.where(known, np.minimum(found.max(axis=1), 1), 0.0)
            picked = pa.array([*names, UNKNOWN]).take(pa.array(best))
            yield pa.RecordBatch.from_arrays([batch.column(0), picked, pa.array(score)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")


def run_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the languages of the documents of a folder; a quarter is held out of training."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    held_out = fold("doc_id", 4) == 2
    return languages(docs, docs.filter(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
