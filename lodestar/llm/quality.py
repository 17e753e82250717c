"""Document quality from a linear-chain conditional random field over lines.

Every line is described by the shape of its characters and words and by its
neighbours' shapes. The field labels lines good or bad. The probability that a
line is good (forward-backward) is averaged over the document, weighted by line
length, and scaled to the share of good documents. Lines learn from the label of
the document they stand in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm import textbytes

TRAINING_DOCUMENTS = 6000  # labelled documents that the model is fitted on, at most
TRAINING_BYTES = 100_000  # longer documents are scored but not learnt from
STEPS = 200
PRIOR = 1e-3  # weight decay

_PLAIN = {ord(c) for c in " \t\r.,;:?'\"()-"}
_KINDS = {
    "upper": [*range(65, 91)],
    "digit": [*range(48, 58)],
    "symbol": [c for c in range(33, 127) if not chr(c).isalnum() and c not in _PLAIN],
    "space": [32, 9, 13],
    "stop": [46, 63],
}
FEATURES = [*_KINDS, "length", "word length", "distinct words", "one word"]


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of all lines of a slice (a text has one more than line breaks) and each text's first line."""
    breaks = np.flatnonzero(data == 10) + 1
    # A text boundary is a line boundary too, also where it follows a line break or an empty text.
    starts = np.concatenate([breaks, offsets[:-1]])
    owner = np.concatenate([np.searchsorted(offsets, breaks - 1, "right") - 1, np.arange(len(offsets) - 1)])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    first = np.searchsorted(owner, np.arange(len(offsets)))
    ends = np.append(starts[1:], offsets[-1])
    ends[first[1:] - 1] = offsets[1:]
    return np.stack([starts, ends]), first


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line, its length in bytes, and the first line of each text."""
    (starts, ends), first = _lines(data, offsets)
    length = ends - starts
    columns = []
    for codes in _KINDS.values():
        table = np.zeros(256, bool)
        table[codes] = True
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int32)])
        columns.append((sums[ends] - sums[starts]) / np.maximum(length, 1))
    found = textbytes.words(data, offsets, textbytes.lower_class(" \t\n\x0b\x0c\r"))
    line_of = np.searchsorted(starts, found.starts, "right") - 1
    words = np.bincount(line_of, minlength=len(starts))
    pairs = np.unique(found.hashes ^ textbytes.mix(line_of.astype(np.uint64)), return_index=True)[1]
    distinct = np.bincount(line_of[pairs], minlength=len(starts))
    columns += [
        np.log1p(length) / 8,
        length / np.maximum(words, 1) / 16,
        distinct / np.maximum(words, 1),
        words <= 1,
    ]
    return np.minimum(np.stack(columns, axis=1), 4).astype(np.float32), length, first


def with_neighbours(features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Each line's own features, those of the lines before and after it in its text, and a constant."""
    blank = np.zeros((1, features.shape[1]), np.float32)
    above, below = np.concatenate([blank, features[:-1]]), np.concatenate([features[1:], blank])
    above[first[:-1]] = 0
    below[first[1:] - 1] = 0
    return np.concatenate([features, above, below, np.ones((len(features), 1), np.float32)], axis=1)


def _passed(odds: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Log odds that a message with the given log odds carries over a transition; steps[from, to]."""
    return np.logaddexp(odds + steps[1, 1], steps[0, 1]) - np.logaddexp(odds + steps[1, 0], steps[0, 0])


def messages(evidence: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward log odds (own evidence included) and backward log odds (own evidence excluded) of every line."""
    forward, backward = evidence.astype(float), np.zeros(len(evidence))
    size = np.diff(first)
    order = np.argsort(-size, kind="stable")
    start, stop, size = first[:-1][order], first[1:][order] - 1, size[order]
    for k in range(1, int(size.max(initial=0))):
        n = int(np.searchsorted(-size, -k))  # texts with more than k lines
        at = start[:n] + k
        forward[at] += _passed(forward[at - 1], steps)
        at = stop[:n] - k
        backward[at] = _passed(evidence[at + 1] + backward[at + 1], steps.T)
    return forward, backward


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class LineField:
    """A fitted field: weights of line features, transition scores, and the scaling of document scores."""

    weights: np.ndarray
    steps: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def document_odds(self, features: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Log odds of the length-weighted share of good lines."""
        forward, backward = messages(with_neighbours(features, first) @ self.weights, first, self.steps)
        weight = length + 1.0
        good = np.add.reduceat(_sigmoid(forward + backward) * weight, first[:-1]) / np.add.reduceat(weight, first[:-1])
        good = np.clip(good, 1e-4, 1 - 1e-4)
        return np.log(good / (1 - good))

    def scores(self, features: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
        return _sigmoid(self.slope * self.document_odds(features, length, first) + self.shift)


def _adam(values: np.ndarray, gradient, steps: int, rate: float) -> np.ndarray:
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for k in range(1, steps + 1):
        g = gradient(values)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        values = values - rate * (mean / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-8)
    return values


def fit(features: np.ndarray, length: np.ndarray, first: np.ndarray, good: np.ndarray) -> LineField:
    """Maximise the likelihood of line labels, each line taking the label of its document."""
    x = with_neighbours(features, first)
    size = np.diff(first)
    label = np.repeat(good, size).astype(float)
    share = np.repeat(1 / size, size) / len(size)  # every document counts the same
    inner = np.setdiff1d(np.arange(len(x) - 1), first[1:] - 1)  # lines followed by one of their text
    told = np.zeros((2, 2))
    np.add.at(told, (label[inner].astype(int), label[inner + 1].astype(int)), share[inner])

    def gradient(values: np.ndarray) -> np.ndarray:
        weights, steps = values[:-4], values[-4:].reshape(2, 2)
        evidence = x @ weights
        forward, backward = messages(evidence, first, steps)
        surplus = share * (_sigmoid(forward + backward) - label)
        after = (evidence + backward)[inner + 1]
        joint = np.stack([np.zeros(len(inner)), after, forward[inner], forward[inner] + after]) + steps.reshape(4, 1)
        joint = np.exp(joint - joint.max(axis=0, initial=-np.inf))
        pairs = (joint / joint.sum(axis=0) * share[inner]).sum(axis=1) - told.ravel()
        return np.concatenate([x.T @ surplus, pairs]) + PRIOR * values

    values = _adam(np.zeros(x.shape[1] + 4), gradient, STEPS, 0.1)
    field = LineField(values[:-4], values[-4:].reshape(2, 2))
    odds = field.document_odds(features, length, first)

    def scaling(values: np.ndarray) -> np.ndarray:
        surplus = _sigmoid(values[0] * odds + values[1]) - good
        return np.array([(surplus * odds).mean(), surplus.mean()]) + PRIOR * values

    field.slope, field.shift = _adam(np.array([1.0, 0.0]), scaling, STEPS, 0.05)
    return field


def _training_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in textbytes.slices(batch.column(1)):
            features, length, first = line_features(data, offsets)
            packed = [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            sizes = [length[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
            good = batch.column(0).slice(row, len(packed))
            yield pa.RecordBatch.from_arrays([good, pa.array(packed), pa.array(sizes)], ["good", "features", "lengths"])


def train(documents: DataFrame, labels: DataFrame, id_column: str, text_column: str, label_column: str) -> LineField:
    """Fit the field on at most ``TRAINING_DOCUMENTS`` labelled documents, picked by a hash of their id.

    Labels of one id are averaged; null labels and ids are left out. Without
    any labelled document the field is neutral.
    """
    known = labels.where(F.col(label_column).isNotNull() & F.col(id_column).isNotNull())
    picked = (
        known.groupBy(F.col(id_column).alias("id"))
        .agg((F.avg(label_column) >= 0.5).cast("int").alias("good"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(TRAINING_DOCUMENTS)
    )
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    texts = texts.where(F.octet_length("text") <= TRAINING_BYTES)
    rows = (
        texts.join(F.broadcast(picked), "id")
        .dropDuplicates(["id"])
        .select("good", "text")
        .mapInArrow(_training_lines, "good int, features binary, lengths binary")
        .collect()
    )
    if not rows:
        return LineField(np.zeros(3 * len(FEATURES) + 1), np.zeros((2, 2)))
    rows.sort(key=lambda r: (r.good, r.features))
    lengths = [np.frombuffer(r.lengths, np.int64) for r in rows]
    features = np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(-1, len(FEATURES))
    first = np.concatenate([[0], np.cumsum([len(x) for x in lengths])])
    return fit(features, np.concatenate(lengths), first, np.array([r.good for r in rows], float))


def score_documents(documents: DataFrame, field: LineField, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """Add the probability that each text is good, from the text alone. Null counts as an empty text."""
    sent = documents.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in textbytes.slices(batch.column(text_column)):
                scores = sent.value.scores(*line_features(data, offsets))
                part = batch.slice(row, len(scores))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(scores)], part.schema.names)

    rows = documents.drop(score_column).withColumn(score_column, F.lit(0.0))
    return rows.mapInArrow(run, rows.schema)
