"""The language of a text by multinomial naive Bayes over hashed character trigrams.

Texts are lower-cased, and whatever lies between words counts as one blank. Every
trigram falls into one of a fixed number of buckets. The model is a matrix of log
probabilities, one row for each language, which is sent to all executors; a
batch of texts is scored by one lookup and one segmented sum for each language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm import textbytes

BUCKET_BITS = 16
TRAINING_DOCUMENTS = 2000  # about how many documents of each language are learnt from
SMOOTHING = 0.1
UNKNOWN = "und"

_BLANK = np.array([0 if c < 65 or 90 < c < 97 or 122 < c else c for c in range(128)], np.uint32)


def trigrams(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, buckets, offsets): the trigrams of runs of texts, one ending at each kept character."""
    lowered = pc.utf8_lower(texts.cast(pa.large_string()).fill_null(""))
    for row, data, offsets in textbytes.slices(lowered):
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        begin = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
        points = np.where(points < 128, _BLANK[np.minimum(points, 127)], points)
        # Two blanks before each text keep its trigrams apart from the text before it.
        points = np.insert(points, np.repeat(begin[:-1], 2), 0)
        begin = begin + 2 * np.arange(len(begin))
        kept = points != 0
        kept[1:] |= points[:-1] != 0
        first = np.zeros(len(points) + 1, bool)
        first[np.concatenate([begin[:-1], begin[:-1] + 1])] = True
        kept |= first[:-1]
        bounds = np.concatenate([[0], np.cumsum(kept)])[begin]
        points = points[kept].astype(np.uint64)
        code = points.copy()
        code[1:] |= points[:-1] << np.uint64(21)
        code[2:] |= points[:-2] << np.uint64(42)
        buckets = textbytes.mix(code) >> np.uint64(64 - BUCKET_BITS)
        real = np.ones(len(points), bool)
        real[np.concatenate([bounds[:-1], bounds[:-1] + 1])] = False
        yield row, buckets[real].astype(np.int64), bounds - 2 * np.arange(len(bounds))


@dataclass
class LanguageModel:
    """Known languages, the log share of each, and log probabilities by language and bucket."""

    languages: list[str]
    shares: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the likeliest language of each text, and its probability."""
        odds = np.repeat(self.shares[:, None], len(texts), axis=1)
        for row, buckets, offsets in trigrams(texts):
            filled = np.flatnonzero(np.diff(offsets))
            for known, weights in zip(odds, self.weights, strict=True):
                if len(filled):
                    known[row + filled] += np.add.reduceat(weights[buckets], offsets[filled])
        best = odds.argmax(axis=0)
        return best, 1 / np.exp(odds - odds.max(axis=0)).sum(axis=0)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket counts of a task's texts, by language."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = np.array(batch.column(0).to_pylist(), object)
        for row, buckets, offsets in trigrams(batch.column(1)):
            own = np.repeat(labels[row : row + len(offsets) - 1], np.diff(offsets))
            for label in set(own):
                found = np.bincount(buckets[own == label], minlength=1 << BUCKET_BITS)
                counts[label] = counts.get(label, 0) + found
    for label, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array([label] * len(used), pa.string()), pa.array(used), pa.array(found[used])], ["label", "bucket", "n"])


def train(documents: DataFrame, text_column: str, label_column: str) -> LanguageModel:
    """Fit the model on whole texts of labelled documents.

    Of a language with more than ``TRAINING_DOCUMENTS`` documents, about that many
    are picked by a hash of the whole row. How common a language is counts all its
    documents. Rows without text or label are left out. The driver receives one
    number for each language and bucket at most.
    """
    rows = documents.where(F.col(text_column).isNotNull() & F.col(label_column).isNotNull())
    label = F.col(label_column).cast("string")
    totals = {r.label: r.n for r in rows.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("n")).collect()}
    languages = sorted(totals)
    weights = np.full((len(languages), 1 << BUCKET_BITS), SMOOTHING)
    if languages:
        part = F.create_map(*[F.lit(v) for name in languages for v in (name, TRAINING_DOCUMENTS / totals[name])])
        drawn = F.pmod(F.xxhash64(*documents.columns), F.lit(1 << 30)) / float(1 << 30)
        sample = rows.where(drawn < part[label]).select(label.alias("label"), F.col(text_column).alias("text"))
        found = (
            sample.mapInArrow(_counted, "label string, bucket long, n long")
            .groupBy("label", "bucket").agg(F.sum("n").alias("n")).toArrow()
        )
        number = {name: n for n, name in enumerate(languages)}
        at = np.array([number[name] for name in found["label"].to_pylist()], np.int64)
        weights[at, found["bucket"].to_numpy()] += found["n"].to_numpy()
    shares = np.log(np.array([totals[name] for name in languages], float) / max(sum(totals.values()), 1))
    return LanguageModel(languages, shares, np.log(weights / weights.sum(axis=1, keepdims=True)))


def with_language(documents: DataFrame, model: LanguageModel, text_column: str = "text", out: str = "language") -> DataFrame:
    """Add ``out``: struct of the likeliest ``name`` and its ``probability``, from the text alone.

    Texts that are NULL or hold no letter are ``und`` with probability 0, as is
    every text if the model knows no language.
    """
    sent = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<name:string,probability:double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, probability = sent.value.predict(texts)
        return pa.StructArray.from_arrays([pa.array(sent.value.languages, pa.string()).take(pa.array(best)), pa.array(probability)], ["name", "probability"])

    unknown = F.struct(F.lit(UNKNOWN).alias("name"), F.lit(0.0).alias("probability"))
    if not model.languages:
        return documents.withColumn(out, unknown)
    spoken = F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))
    return documents.withColumn(out, F.when(spoken, predict(F.col(text_column))).otherwise(unknown))
