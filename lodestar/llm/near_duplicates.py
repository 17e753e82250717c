"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes its set of word shingles. The minima of many hash
   functions give band keys, and only the two low bits of each minimum are kept
   as a packed signature.
2. Documents with equal sets form one class and go on as one representative.
3. Representatives that share a band key are compared by counting differing
   signature bits, corrected for chance agreement. Each bucket yields links
   that connect its similar members, never all pairs. Buckets too large for one
   task are cut into parts, and every pair of parts is compared.
4. The components of those links bound where true links can be. Inside each,
   full sets are compared exactly. Components too large for one task are cut
   into blocks, and every pair of blocks is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm import textbytes
from lodestar.llm.components import components
from lodestar.llm.groups import saved, spanning_links, whole_groups

WHITE_SPACE = " \t\n\x0b\x0c\r"

BANDS, BAND_ROWS = 32, 5  # a pair of similarity 0.8 shares no band in 3 of a million cases
BITS = 2
CHANCE = 2.0**-BITS  # share of low bits that agree for unequal minima
# A pair goes on if its estimate is within five standard deviations of the threshold.
MARGIN_DEVIATIONS = 5

BUCKET_ROWS = 4096  # members of one part of a bucket; two parts are compared in one task
BLOCK_SHINGLES = 2_000_000  # shingles of one component block

_PAIRED = np.uint64(0x5555555555555555)


def _multipliers() -> np.ndarray:
    return textbytes.mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _minima(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    least = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for a in range(0, len(shingles), 1024):
        np.minimum(least, np.multiply.outer(multipliers, shingles[a : a + 1024]).min(axis=1), out=least)
    return textbytes.mix(least)


def _packed(minima: np.ndarray) -> np.ndarray:
    """Low bits of the minima, 32 to a 64-bit word."""
    low = (minima & np.uint64(2**BITS - 1)).reshape(-1, 32)
    return (low << (np.arange(32, dtype=np.uint64) * np.uint64(BITS))).sum(axis=1, dtype=np.uint64)


def _sketches(shingle_size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = _multipliers()
        split = textbytes.lower_class(WHITE_SPACE)
        weights = textbytes.mix(np.arange(1000, 1000 + BAND_ROWS, dtype=np.uint64)) | np.uint64(1)
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            for first, data, offsets in textbytes.slices(batch.column(1)):
                sizes, set_ids, signatures, bands = [], [], [], []
                for shingles in textbytes.shingle_sets(data, offsets, split, shingle_size):
                    sizes.append(len(shingles))
                    if not len(shingles):
                        for column in (set_ids, signatures, bands):
                            column.append(None)
                        continue
                    minima = _minima(shingles, multipliers)
                    set_ids.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                    signatures.append(_packed(minima).tobytes())
                    keys = textbytes.mix((minima.reshape(BANDS, BAND_ROWS) * weights).sum(axis=1, dtype=np.uint64) + band)
                    bands.append(keys.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(sizes)),
                        batch.column(2).slice(first, len(sizes)),
                        pa.array(sizes, pa.int64()),
                        pa.array(set_ids, pa.binary()),
                        pa.array(signatures, pa.binary()),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    ["id", "text_hash", "n_shingles", "set_id", "signature", "bands"],
                )

    return run


def similarity_estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Similarity from packed signatures: agreeing low bits, less those that agree by chance."""
    differing = one ^ many
    differing = (differing | (differing >> np.uint64(1))) & _PAIRED
    agreeing = 1 - np.bitwise_count(differing).sum(axis=1) / (BANDS * BAND_ROWS)
    return (agreeing - CHANCE) / (1 - CHANCE)


def lowest_estimate(similarity: float) -> float:
    """Estimates below this are left out; a pair at ``similarity`` falls there by under one in a million."""
    agreeing = similarity + (1 - similarity) * CHANCE
    deviation = (agreeing * (1 - agreeing) / (BANDS * BAND_ROWS)) ** 0.5 / (1 - CHANCE)
    return similarity - MARGIN_DEVIATIONS * deviation


def _bucket_links(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "bucket"):
            ids = table.column("node").to_numpy()
            signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(len(ids), -1)
            sizes = np.diff(bounds)
            heads = np.repeat(bounds[:-1], sizes)
            close = similarity_estimate(signatures[heads], signatures) >= least
            all_close = np.logical_and.reduceat(close, bounds[:-1])
            stars = np.repeat(all_close | (sizes == 2), sizes) & close & (heads != np.arange(len(ids)))
            a, b = [ids[heads[stars]]], [ids[stars]]
            for k in np.flatnonzero(~all_close & (sizes > 2)):
                own, names = signatures[bounds[k] : bounds[k + 1]], ids[bounds[k] : bounds[k + 1]]
                links = spanning_links(
                    len(own), lambda i, own=own: np.flatnonzero(similarity_estimate(own[i], own) >= least)
                )
                if links:
                    pairs = np.array(links)
                    a.append(names[pairs[:, 0]])
                    b.append(names[pairs[:, 1]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    return run


def linked_sets(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Connecting links among shingle sets whose exact similarity reaches the threshold."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    order = np.argsort(codes, kind="stable")
    holders, begin = owner[order], np.concatenate([[0], np.cumsum(np.bincount(codes))])
    first = np.concatenate([[0], np.cumsum(sizes)])
    percent = round(similarity * 100)

    def linked_to(i: int) -> np.ndarray:
        own = codes[first[i] : first[i + 1]]
        lengths = begin[own + 1] - begin[own]
        at = np.arange(lengths.sum()) + np.repeat(begin[own] - np.cumsum(lengths) + lengths, lengths)
        common = np.bincount(holders[at], minlength=len(sets))
        return np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))

    return spanning_links(len(sets), linked_to)


def _exact_links(shingle_size: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = textbytes.lower_class(WHITE_SPACE)
        for table, bounds in whole_groups(batches, "block"):
            ids = table.column("node").to_numpy()
            texts = table.column("text").combine_chunks()
            texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
            links = []
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                sets = []
                for _, data, offsets in textbytes.slices(texts.slice(a, b - a)):
                    sets += textbytes.shingle_sets(data, offsets, split, shingle_size)
                links += [(ids[a + i], ids[a + j]) for i, j in linked_sets(sets, similarity)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"]
            )

    return run


def _meetings(key: str, own: Column, parts: str) -> Column:
    """Groups that a row of part ``own`` joins, so that every two of the key's parts meet in one; a single part is a group."""
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1), lambda j: j != own)
    return F.when(F.col(parts) == 1, F.array(F.xxhash64(key))).otherwise(
        F.transform(others, lambda j: F.xxhash64(key, F.least(own, j), F.greatest(own, j)))
    )


def near_duplicates(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_size: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group documents that are linked by shingle sets of at least the given similarity.

    Returns one row per document: ``id``, ``text_hash`` (``xxhash64`` of the
    text), ``n_shingles``, ``component`` (the smallest id that links lead to) and
    ``kept`` (whether that is its own id). Null and empty texts have no shingles
    and stay alone. Rows that repeat an id are judged by their own texts, which
    ``text_hash`` tells apart. Rows without an id take no part: their component
    is null and they are kept.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), F.xxhash64(text_column).alias("text_hash")
    )
    sketches = saved(
        texts.mapInArrow(
            _sketches(shingle_size),
            "id long, text_hash long, n_shingles long, set_id binary, signature binary, bands array<long>",
        ),
        "sketches",
    )
    # One row per set, with a number of its own, as an id may stand on several texts.
    classes = (
        sketches.where("id is not null and set_id is not null")
        .groupBy("set_id")
        .agg(F.min(F.struct("id", "text_hash")).alias("first"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"))
        .select("set_id", "first.*", "copies", "n_shingles", F.monotonically_increasing_id().alias("node"))
    )
    chosen = saved(classes, "classes")
    members = (
        sketches.join(chosen.select("set_id", "id", "text_hash", "node"), ["set_id", "id", "text_hash"])
        .dropDuplicates(["node"])
        .select("node", "signature", F.explode("bands").alias("band"))
    )
    members = saved(members, "buckets")
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    buckets = (
        members.join(shared, "band")
        .withColumn("parts", F.ceil(F.col("n") / BUCKET_ROWS))
        .select(F.explode(_meetings("band", F.pmod(F.xxhash64("node"), "parts"), "parts")).alias("bucket"), "node", "signature")
    )
    candidates = components(
        buckets.repartition("bucket")
        .sortWithinPartitions("bucket", "node")
        .mapInArrow(_bucket_links(lowest_estimate(similarity)), "a long, b long")
    )
    sized = candidates.join(chosen.select("node", "id", "text_hash", "n_shingles"), "node")
    blocks = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).alias("blocks"))
    placed = sized.join(blocks, "component").select(
        "node",
        "id",
        "text_hash",
        F.explode(_meetings("component", F.pmod(F.xxhash64("node"), "blocks"), "blocks")).alias("block"),
    )
    exact = (
        texts.join(placed, ["id", "text_hash"])
        .dropDuplicates(["node", "block"])
        .select("node", "text", "block")
        .repartition("block")
        .sortWithinPartitions("block", "node")
        .mapInArrow(_exact_links(shingle_size, similarity), "a long, b long")
    )
    found = chosen.join(components(exact).withColumnRenamed("component", "root"), "node", "left")
    smallest = found.where("root is not null").groupBy("root").agg(F.min("id").alias("component"))
    answers = (
        found.join(smallest, "root", "left")
        .where("copies > 1 or component is not null")
        .select("set_id", F.coalesce("component", "id").alias("component"))
    )
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return sketches.join(answers, "set_id", "left").select(
        "id",
        "text_hash",
        "n_shingles",
        component.alias("component"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
