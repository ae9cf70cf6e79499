"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Patterns with checks find the plain cases. They miss values that run into one
another, such as a phone number followed by a card number: the pattern takes both
as one and the check then fails. A sequence model adds those. It is a bidirectional
long short-term memory over characters with a conditional random field (CRF) on top,
trained in numpy on spans that the patterns label, also put side by side.

The model reads overlapping windows around every digit and at sign, as no span is without
one. Where windows overlap, their scores for a character are averaged, weighted by how much
of its surroundings each shows. The most likely labels are then found once for every whole
stretch that windows cover, however long, so a span never depends on where a window ends.
A span counts only if it passes the same checks as a pattern's match and touches no other span.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.labelled import bounded_sample
from ledgerlens.llm.recurrent import Adam, sigmoid
from ledgerlens.sources.tables import table_path

KINDS = ("email", "ip", "card", "phone")
# Documents with digits or at signs that the model is trained on at most (smallest hashes of doc_id).
TRAIN_DOCUMENTS = 3_000
# Windows of one document that the model is trained on at most, drawn at random from its
# whole text, so that a long list of numbers does not outweigh the other documents.
TRAIN_WINDOWS = 20
WINDOW = 64
_HALF = WINDOW // 2
HIDDEN = 12
_STEPS = 350
_BATCH = 64

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits, so starts there are ruled out at once.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _right(kind: int, found: str) -> bool:
    if kind == 1:
        return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in found.split("."))
    digits = _NOT_DIGIT.sub("", found)
    if kind == 2:
        return 16 <= len(digits) <= 19 and luhn(digits)
    return kind == 0 or 8 <= len(digits) <= 15


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses in time linear in the text: from each at sign to both sides."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and _LOCAL.fullmatch(text, start - 1, start):
            start -= 1
        domain = _DOMAIN.match(text, at)
        if domain and start < at:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Matches of the patterns that pass their checks: (kind, start, end), in that order."""
    spans = [(0, *span) for span in _emails(text)]
    for kind, pattern in ((1, _IP), (2, _CARD), (3, _PHONE)):
        spans += [(kind, *m.span()) for m in pattern.finditer(text) if _right(kind, m[0])]
    return spans


# Characters as the model sees them: digits, letters by case, other scripts, and each ASCII sign.
_SYMBOL = np.array([
    1 if chr(c).isdigit() else 2 if chr(c).islower() else 3 if chr(c).isupper() else 5 + c % 32 + 32 * (c > 63) for c in range(128)
] + [4], np.uint8)
_SYMBOLS = int(_SYMBOL.max()) + 1
_LABELS = 1 + 2 * len(KINDS)  # outside, then begin and inside of each kind


def _symbols(text: str) -> np.ndarray:
    return _SYMBOL[np.minimum(np.frombuffer(text.encode("utf-32-le"), np.uint32), 128)]


class SpanTagger:
    """Two directions of long short-term memory cells and a linear-chain CRF."""

    def __init__(self, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape)
        self.p = {
            "symbol": draw(2, _SYMBOLS, 4 * HIDDEN), "state": draw(2, HIDDEN, 4 * HIDDEN), "out": draw(2, HIDDEN, _LABELS),
            "bias": np.zeros(_LABELS), "follow": np.zeros((_LABELS, _LABELS)), "first": np.zeros(_LABELS),
        }
        self.p["symbol"][..., HIDDEN : 2 * HIDDEN] += 1  # remember at first

    def _read(self, windows: np.ndarray, keep: list | None = None) -> np.ndarray:
        both = np.stack([windows.T, windows.T[::-1]])
        h = c = np.zeros((2, len(windows), HIDDEN))
        states = np.empty((2, windows.shape[1], len(windows), HIDDEN))
        for t in range(windows.shape[1]):
            x = np.stack([self.p["symbol"][d].take(both[d, t], axis=0) for d in (0, 1)]) + h @ self.p["state"]
            gates = sigmoid(x[..., : 3 * HIDDEN])
            enter, stay, leave = np.split(gates, 3, axis=-1)
            new = np.tanh(x[..., 3 * HIDDEN :])
            before, c = c, stay * c + enter * new
            shown = np.tanh(c)
            if keep is not None:
                keep.append((h, before, enter, stay, leave, new, shown))
            h = states[:, t] = leave * shown
        return states

    def _emissions(self, states: np.ndarray) -> np.ndarray:
        return states[0] @ self.p["out"][0] + states[1, ::-1] @ self.p["out"][1] + self.p["bias"]

    def slopes(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log-likelihood per window, and its gradients."""
        p, keep, (count, width) = self.p, [], windows.shape
        states = self._read(windows, keep)
        scores = self._emissions(states)
        scores[0] += p["first"]
        top = scores.max(axis=-1, keepdims=True)
        emit, follow = np.exp(scores - top), np.exp(p["follow"])
        # Forward and backward sums, scaled at every position.
        ahead, scale = np.empty_like(emit), np.empty((width, count, 1))
        for t in range(width):
            ahead[t] = emit[t] * (ahead[t - 1] @ follow if t else 1)
            scale[t] = ahead[t].sum(axis=-1, keepdims=True)
            ahead[t] /= scale[t]
        behind = np.ones_like(emit)
        expected = np.zeros_like(p["follow"])
        for t in range(width - 1, 0, -1):
            reached = emit[t] * behind[t] / scale[t]
            behind[t - 1] = reached @ follow.T
            expected += ahead[t - 1].T @ reached * follow
        error = ahead * behind
        rows, places = np.arange(count), np.arange(width)[:, None]
        gold = scores[places, rows, labels.T].sum() + p["follow"][labels[:, :-1], labels[:, 1:]].sum()
        loss = (np.log(scale).sum() + top.sum() - gold) / count
        error[places, rows, labels.T] -= 1
        np.add.at(expected, (labels[:, :-1], labels[:, 1:]), -1)
        g = {"follow": expected / count, "first": error[0].sum(axis=0) / count, "bias": error.sum(axis=(0, 1)) / count}
        error = np.stack([error, error[::-1]]) / count
        g["out"] = np.einsum("dtbh,dtbl->dhl", states, error, optimize=True)
        from_out = error @ p["out"][:, None].swapaxes(-1, -2)
        both = np.stack([windows.T, windows.T[::-1]])
        g["state"], g["symbol"] = np.zeros_like(p["state"]), np.zeros_like(p["symbol"])
        back_h = back_c = np.zeros((2, count, HIDDEN))
        one = np.eye(_SYMBOLS)
        for t in range(width - 1, -1, -1):
            h, before, enter, stay, leave, new, shown = keep[t]
            back_h = back_h + from_out[:, t]
            back_c = back_c + back_h * leave * (1 - shown**2)
            x = np.concatenate(
                [back_c * new * enter * (1 - enter), back_c * before * stay * (1 - stay), back_h * shown * leave * (1 - leave),
                 back_c * enter * (1 - new**2)], axis=-1,
            )
            g["state"] += h.swapaxes(-1, -2) @ x
            g["symbol"] += one[both[:, t]].swapaxes(-1, -2) @ x
            back_h, back_c = x @ p["state"].swapaxes(-1, -2), back_c * stay
        return loss, g

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """Score of each label at each place of each window, transitions left out."""
        return self._emissions(self._read(windows)).swapaxes(0, 1)

    def decode(self, scores: np.ndarray, first: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The most likely labels (Viterbi) of stretches of `scores`, given by first row and size."""
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        # Stretches that reach place t are the first reach[t] ones.
        reach = np.searchsorted(-size, -np.arange(size[0]), side="left")
        best, origin = scores[first] + self.p["first"], np.zeros(scores.shape, np.int8)
        for t in range(1, size[0]):
            at = first[: reach[t]] + t
            options = best[: reach[t], :, None] + self.p["follow"]
            origin[at] = options.argmax(axis=1)
            best[: reach[t]] = options.max(axis=1) + scores[at]
        labels = np.zeros(len(scores), np.int8)
        labels[first + size - 1] = best.argmax(axis=1)
        for t in range(size[0] - 1, 0, -1):
            at = first[: reach[t]] + t
            labels[at - 1] = origin[at, labels[at]]
        return labels


def _window_starts(text: str) -> np.ndarray:
    """Starts of windows that overlap by half and cover every digit and at sign with its surroundings."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    at = np.flatnonzero(((codes >= 48) & (codes <= 57)) | (codes == 64))
    return np.unique(np.concatenate([at // _HALF - 1, at // _HALF])) * _HALF


def text_labels(tagger: SpanTagger, texts: list[str]) -> list[np.ndarray]:
    """The label of every character of each text, decoded over all its windows together."""
    # All texts in one row of half windows, with free ones between them, so that no stretch spans two texts.
    sizes = np.array([-(-len(t) // _HALF) + 3 for t in texts])
    offsets = np.cumsum(sizes) - sizes + 1
    symbols = np.zeros((sizes.sum(), _HALF), np.uint8)
    for text, offset in zip(texts, offsets, strict=True):
        symbols.reshape(-1)[offset * _HALF : offset * _HALF + len(text)] = _symbols(text)
    labels = np.zeros(symbols.shape, np.int8)
    starts = np.concatenate([_window_starts(t) // _HALF + offset for t, offset in zip(texts, offsets, strict=True)])
    if len(starts):
        covered = np.union1d(starts, starts + 1)
        scores = np.zeros((len(covered), _HALF, _LABELS), np.float32)
        weights = np.zeros((len(covered), _HALF, 1), np.float32)
        near = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None]
        for lo in range(0, len(starts), 512):
            some = starts[lo : lo + 512]
            found = tagger.scores(np.concatenate([symbols[some], symbols[some + 1]], axis=1)) * near
            for side in (0, 1):
                at, part = np.searchsorted(covered, some + side), slice(side * _HALF, (side + 1) * _HALF)
                scores[at] += found[:, part]
                weights[at] += near[part]
        first = np.flatnonzero(np.diff(covered, prepend=-2) > 1)
        size = np.diff(first, append=len(covered))
        found = tagger.decode((scores / weights).reshape(-1, _LABELS), first * _HALF, size * _HALF)
        labels[covered] = found.reshape(-1, _HALF)
    labels = labels.reshape(-1)
    return [labels[offset * _HALF : offset * _HALF + len(text)] for text, offset in zip(texts, offsets, strict=True)]


def tagged_spans(tagger: SpanTagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger sees in each text."""
    out = []
    for label in text_labels(tagger, texts):
        label = np.append(label, 0)
        begins = np.flatnonzero((label > 0) & ((label % 2 == 1) | ((label + 1) // 2 != (np.roll(label, 1) + 1) // 2)))
        spans = []
        for s in begins:
            kind, e = int(label[s] - 1) // 2, int(s) + 1
            while label[e] == 2 * kind + 2:
                e += 1
            spans.append((kind, int(s), e))
        out.append(spans)
    return out


def all_spans(text: str, tagged: list[Span]) -> tuple[list[Span], list[Span]]:
    """The patterns' spans, and those together with the tagged spans that are right and touch none."""
    base = pattern_spans(text)
    spans = list(base)
    for kind, start, end in tagged:
        whole = (_EMAIL, _IP, _CARD, _PHONE)[kind].fullmatch(text[start:end])
        if whole and _right(kind, text[start:end]) and all(end <= s or e <= start for _, s, e in spans):
            spans.append((kind, start, end))
    return base, sorted(spans)


def _examples(texts: list[str], rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Windows with a label for each character: found values in place, and put side by side."""
    values, scenes = [], []
    for text in texts:
        spans = pattern_spans(text)
        values += [(kind, text[s:e]) for kind, s, e in spans]
        # Long numbers that fail the checks may be values run together; they teach nothing.
        long = [(k, m) for k, p in ((2, _CARD), (3, _PHONE)) for m in p.finditer(text) if len(_NOT_DIGIT.sub("", m[0])) > 15]
        unclear = [m.span() for kind, m in long if not _right(kind, m[0])]
        chosen = _window_starts(text)
        if len(chosen) > TRAIN_WINDOWS:
            chosen = rng.choice(chosen, TRAIN_WINDOWS, replace=False)
        starts = [int(s) + int(rng.integers(0, _HALF)) for s in chosen]
        scenes += [(text, spans, s) for s in starts if all(e <= s or s + WINDOW <= b for b, e in unclear)]
    for _ in range(4_000 if values and scenes else 0):
        text, _, around = scenes[rng.integers(len(scenes))]
        made, spans = text[max(around, 0) : max(around, 0) + int(rng.integers(0, 30))] + " ", []
        made = re.sub("[0-9@+]+", "", made)
        for _ in range(rng.integers(1, 4)):
            kind, value = values[rng.integers(len(values))]
            spans.append((kind, len(made), len(made) + len(value)))
            made += value + (" ", " ", ", ", "\n")[rng.integers(4)]
        scenes.append((made + re.sub("[0-9@+]+", "", text[-20:]), spans, int(rng.integers(-8, 24))))
    windows, labels = np.zeros((len(scenes), WINDOW), np.int64), np.zeros((len(scenes), WINDOW), np.int64)
    for row, (text, spans, start) in enumerate(scenes):
        part = _symbols(text[max(start, 0) : start + WINDOW])
        windows[row, max(-start, 0) : max(-start, 0) + len(part)] = part
        for kind, s, e in spans:
            lo, hi = max(s - start, 0), min(e - start, WINDOW)
            if lo < hi:
                labels[row, lo:hi] = 2 * kind + 2
                if s >= start:
                    labels[row, lo] = 2 * kind + 1
    return windows, labels


def fit_tagger(texts: list[str], steps: int = _STEPS) -> SpanTagger | None:
    """Train on the spans that the patterns find in these texts; None if there are none."""
    rng = np.random.default_rng(17)
    windows, labels = _examples(texts, rng)
    if not labels.any():
        return None
    tagger = SpanTagger()
    adam = Adam(tagger.p, 0.02)
    for step in range(steps):
        adam.rate = 0.02 * (1 - step / steps) + 0.0005
        drawn = rng.integers(0, len(windows), _BATCH)
        adam.step(tagger.slopes(windows[drawn], labels[drawn])[1])
    return tagger


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def personal_data(docs: DataFrame, limit: int = TRAIN_DOCUMENTS) -> DataFrame:
    """Spans of personal data in documents (doc_id, text): doc_id, spans, base_spans.

    Spans read `kind:start:end`, ordered by kind and start and joined by commas, in
    code points with the end exclusive; base_spans has those of the patterns alone.
    Null text counts as empty. Repeated rows each have a row of their own.
    """
    marked = docs.select("doc_id", "text").filter(F.col("text").rlike("[0-9@]"))
    sample = bounded_sample(marked, limit).orderBy("doc_id", "text").toArrow()
    shared = docs.sparkSession.sparkContext.broadcast(fit_tagger(sample["text"].to_pylist()))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.flatnonzero(pc.fill_null(pc.match_substring_regex(batch.column(1), "[0-9@]"), False).to_numpy(zero_copy_only=False))
            spans, base = [""] * batch.num_rows, [""] * batch.num_rows
            for lo in range(0, len(at), 200):
                rows = at[lo : lo + 200]
                texts = batch.column(1).take(pa.array(rows)).to_pylist()
                tagged = tagged_spans(shared.value, texts) if shared.value else [[]] * len(texts)
                for row, text, own in zip(rows, texts, tagged, strict=True):
                    base[row], spans[row] = map(_joined, all_spans(text, own))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans), pa.array(base)], ["doc_id", "spans", "base_spans"])

    return docs.select("doc_id", "text").mapInArrow(find, "doc_id long, spans string, base_spans string")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count the patterns' finds in the documents of a folder, and list those together with the tagger's."""
    found = personal_data(spark.read.parquet(table_path(folder, "documents")))
    counts = [F.regexp_count("base_spans", F.lit(kind + ":")).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2("base_spans", 256).alias("base_sha256"), "spans")
