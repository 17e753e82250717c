"""Find benchmark passages inside documents with a prefix-filtered set join.

Every benchmark item is cut into windows of 13 words (one window if shorter).
A window is contained in a document only if all its word shingles are, so it is
enough to look for its rarest one: all shingles are counted over every document
first. Where that shingle occurs, its place in the window fixes where the window
would begin. Starts outside the document are dropped, and the rest are compared
on the whole window.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm import textbytes
from lodestar.llm.groups import saved

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
# Benchmark text sent to every executor at once; a larger benchmark takes several passes.
PASS_BYTES = 16 << 20

# Letters, digits and everything beyond ASCII belong to words.
SEPARATORS = "".join(map(chr, [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))

HITS_TYPE = "array<struct<start:long,end:long>>"


class Windows:
    """Windows of some benchmark items and the shingles each of them holds."""

    def __init__(self, items: list[tuple[str, str]]):
        self.items = [item for item, _ in items]
        size, whole, owner, shingles, window, place = [], [], [], [], [], []
        split, count = textbytes.lower_class(SEPARATORS), 0
        for first, data, offsets in textbytes.slices(pa.array([text for _, text in items], pa.string())):
            found = textbytes.words(data, offsets, split)
            for k, (a, b) in enumerate(zip(found.offsets[:-1], found.offsets[1:], strict=True)):
                length = min(WINDOW_WORDS, b - a)
                if not length:
                    continue
                starts = np.arange(a, b - length + 1)
                part = min(SHINGLE_WORDS, length)
                each = length - part + 1
                whole.append(found.ngrams(starts, length))
                size.append(np.full(len(starts), length))
                owner.append(np.full(len(starts), first + k))
                shingles.append(found.ngrams((starts[:, None] + np.arange(each)).ravel(), part))
                window.append(count + np.repeat(np.arange(len(starts)), each))
                place.append(np.tile(np.arange(each), len(starts)))
                count += len(starts)

        def join(parts: list[np.ndarray], kind: type) -> np.ndarray:
            return np.concatenate(parts) if parts else np.zeros(0, kind)

        self.size, self.whole, self.owner = join(size, np.int64), join(whole, np.uint64), join(owner, np.int64)
        self._window, self._place = join(window, np.int64), join(place, np.int64)
        self.shingles, self._code = np.unique(join(shingles, np.uint64), return_inverse=True)
        # Shingles of short items are shorter; each length is looked up on its own.
        self.lengths = np.minimum(self.size, SHINGLE_WORDS)[self._window]
        self.length_of = np.zeros(len(self.shingles), np.int64)
        self.length_of[self._code] = self.lengths

    def anchor(self, frequency: np.ndarray) -> None:
        """Keep only the rarest shingle of every window, given how often each occurs."""
        order = np.lexsort((self._place, frequency[self._code], self._window))
        first = order[np.unique(self._window[order], return_index=True)[1]]
        by_code = first[np.argsort(self._code[first], kind="stable")]
        self.anchored, self.offset = self._window[by_code], self._place[by_code]
        self.begin = np.searchsorted(self._code[by_code], np.arange(len(self.shingles) + 1))
        del self._window, self._place, self._code


def _occurrences(found: textbytes.Words, windows: Windows) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word positions and codes of the benchmark shingles that occur in a slice of documents."""
    last = np.repeat(found.offsets[1:], np.diff(found.offsets))
    for length in np.unique(windows.length_of):
        codes = np.flatnonzero(windows.length_of == length)
        wanted = windows.shingles[codes]
        seen = np.zeros(1 << 20, bool)
        seen[wanted >> np.uint64(44)] = True
        at = np.flatnonzero(np.arange(len(last)) + length <= last)
        hashes = found.ngrams(at, int(length))
        likely = seen[hashes >> np.uint64(44)]
        at, hashes = at[likely], hashes[likely]
        near = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
        equal = wanted[near] == hashes
        yield at[equal], codes[near[equal]]


def _count_shingles(windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split = windows.value, textbytes.lower_class(SEPARATORS)
        counts = np.zeros(len(known.shingles), np.int64)
        for batch in batches:
            for _, data, offsets in textbytes.slices(batch.column(0)):
                for _, codes in _occurrences(textbytes.words(data, offsets, split), known):
                    counts += np.bincount(codes, minlength=len(counts))
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(counts[held])], ["shingle", "n"])

    return run


def _find_windows(windows):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, split = windows.value, textbytes.lower_class(SEPARATORS)
        for batch in batches:
            for first, data, offsets in textbytes.slices(batch.column("text")):
                found = textbytes.words(data, offsets, split)
                rows, words = len(offsets) - 1, np.diff(found.offsets)
                text_of = np.repeat(np.arange(rows), words)
                edges = np.zeros(len(text_of) + 1, np.int64)
                pairs = [np.zeros(0, np.int64)]
                for at, codes in _occurrences(found, known):
                    n = known.begin[codes + 1] - known.begin[codes]
                    entry = np.arange(n.sum()) + np.repeat(known.begin[codes] - np.cumsum(n) + n, n)
                    window, text = known.anchored[entry], np.repeat(text_of[at], n)
                    start, size = np.repeat(at, n) - known.offset[entry], known.size[window]
                    fits = (start >= found.offsets[text]) & (start + size <= found.offsets[text + 1])
                    start, size, window, text = start[fits], size[fits], window[fits], text[fits]
                    same = found.ngrams(start, size) == known.whole[window]
                    start, size, window, text = start[same], size[same], window[same], text[same]
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + size, -1)
                    pairs.append(np.unique(text * len(known.items) + known.owner[window]))
                pairs = np.unique(np.concatenate(pairs))
                texts, items = np.divmod(pairs, max(len(known.items), 1))
                hit = np.cumsum(edges[:-1]) > 0
                before = np.concatenate([[False], hit[:-1]])
                before[found.offsets[:-1][words > 0]] = False
                begins = np.flatnonzero(hit & ~before)
                after = np.concatenate([hit[1:], [False]])
                after[found.offsets[1:][words > 0] - 1] = False
                ends = np.flatnonzero(hit & ~after) + 1
                base = found.offsets[text_of[begins]] if len(begins) else begins
                ranges = pa.StructArray.from_arrays([pa.array(begins - base), pa.array(ends - base)], ["start", "end"])
                part = batch.slice(first, rows)
                new = {
                    "n_words": pa.array(words),
                    "hits": pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(begins, found.offsets), pa.int32()), ranges
                    ),
                    "items": pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(texts, np.arange(rows + 1)), pa.int32()),
                        pa.array([known.items[i] for i in items], pa.string()),
                    ),
                }
                columns = [new.get(name, part.column(k)) for k, name in enumerate(part.schema.names)]
                yield pa.RecordBatch.from_arrays(columns, part.schema.names)

    return run


def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Word ranges of every document that repeat a window of a benchmark item.

    Returns ``id``, ``n_words``, ``n_hit``, ``hits`` (ranges of word positions),
    ``items`` (ids, as text, of items found) and ``contaminated``: at least a
    twentieth of the words are hit. Null and empty texts have no words and no
    hits; items without words or id match nothing; repeated items count once.
    """
    spark = documents.sparkSession
    items = benchmark.where(F.col(item_column).isNotNull() & F.col(item_text_column).isNotNull()).select(
        F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text")
    )
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(total / PASS_BYTES))
    texts = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    empty = {
        "n_words": F.lit(0).cast("long"),
        "hits": F.array().cast(HITS_TYPE),
        "items": F.array().cast("array<string>"),
    }
    found = texts.withColumns(empty)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k).distinct().collect()
        windows = Windows([(row.item, row.text) for row in part])
        sent = spark.sparkContext.broadcast(windows)
        counts = texts.select("text").mapInArrow(_count_shingles(sent), "shingle long, n long")
        frequency = np.zeros(len(windows.shingles), np.int64)
        for row in counts.groupBy("shingle").agg(F.sum("n").alias("n")).collect():
            frequency[row.shingle] = row.n
        windows.anchor(frequency)
        earlier = found.select("*", F.col("hits").alias("hits_before"), F.col("items").alias("items_before"))
        found = earlier.mapInArrow(_find_windows(spark.sparkContext.broadcast(windows)), earlier.schema)
        if passes > 1:
            found = saved(
                found.withColumns(
                    {
                        "hits": F.concat("hits_before", "hits"),
                        "items": F.array_union("items_before", "items"),
                    }
                ).drop("hits_before", "items_before"),
                "overlap",
            )
    if passes > 1:
        found = found.withColumn("hits", _merged(F.col("hits")))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return found.select("id", "n_words", n_hit.alias("n_hit"), "hits", "items").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    )


def _merged(hits):
    """Ranges of several passes with overlaps cut away."""
    start = F.struct(F.lit(0).cast("long").alias("reach"), F.array().cast(HITS_TYPE).alias("ranges"))
    return F.aggregate(
        F.array_sort(hits),
        start,
        lambda state, hit: F.struct(
            F.greatest(state["reach"], hit["end"]).alias("reach"),
            F.when(hit["end"] <= state["reach"], state["ranges"])
            .otherwise(
                F.concat(
                    state["ranges"],
                    F.array(F.struct(F.greatest(hit["start"], state["reach"]).alias("start"), hit["end"].alias("end"))),
                )
            )
            .alias("ranges"),
        ),
        lambda state: state["ranges"],
    )
