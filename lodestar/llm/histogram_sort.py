"""Shards of nearly equal bytes by histogram sort.

Keys stay where they are while boundaries are searched: every round counts the
exact bytes below many probe keys and narrows the interval around each wanted
boundary. Rows then move once, straight to their shard. A shard is itself cut
into parts, so that no task holds a whole one: first at boundaries of equal bytes,
and where these parts are still large, into even ranges of keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.groups import saved

PART_BYTES = 64 << 20
MAX_PARTS = 64  # of equal bytes in one shard
PROBES = 64  # for each boundary and round
TOLERANCE = 0.0005  # of a shard's bytes


def _histogram(probes: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            slot = np.searchsorted(probes, batch.column(0).to_numpy(), "right")
            rows += np.bincount(slot, minlength=len(rows))
            np.add.at(size, slot, batch.column(1).to_numpy())
        held = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(rows[held]), pa.array(size[held])], ["slot", "n", "size"])

    return run


def boundaries(keys: DataFrame, cuts: int, tolerance: float) -> list[int]:
    """``cuts`` keys that divide the bytes of ``keys`` (``key``, ``size``) evenly; rows below a key lie before it."""
    low, high, total = keys.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    if low is None or not cuts:
        return [0] * cuts
    targets = [total * (i + 1) // (cuts + 1) for i in range(cuts)]
    # Each interval: key and bytes below it at either end, and the rows between.
    around = [(low, 0, high + 1, total, math.inf)] * cuts
    while True:
        open_cuts = {
            (a, b) for a, below_a, b, below_b, rows in around if b - a > 1 and rows > 1 and below_b - below_a > tolerance
        }
        if not open_cuts:
            break
        probes = np.array(sorted({a + (b - a) * k // PROBES for a, b in open_cuts for k in range(PROBES + 1)} - {high + 1}))
        rows, size = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        counted = keys.mapInArrow(_histogram(probes), "slot long, n long, size long")
        for row in counted.groupBy("slot").agg(F.sum("n").alias("n"), F.sum("size").alias("size")).collect():
            rows[row.slot], size[row.slot] = row.n, row["size"]
        below, count = np.cumsum(size), np.cumsum(rows)
        for i, target in enumerate(targets):
            a, _, b, *_ = around[i]
            if (a, b) not in open_cuts:
                continue
            k = int(np.searchsorted(below[:-1], target, "right")) - 1
            k = max(k, 0)
            end = k + 1 < len(probes)
            around[i] = (
                int(probes[k]),
                int(below[k]),
                int(probes[k + 1]) if end else high + 1,
                int(below[k + 1]) if end else total,
                int(count[k + 1] - count[k]),
            )
    return [a if target - below_a <= below_b - target else b for (a, below_a, b, below_b, _), target in zip(around, targets, strict=True)]


def balanced_shards(rows: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (place in the shard, from 0) to every row.

    Shards are ranges of the long column ``key``; their sums of the long column
    ``size`` differ by little more than one row. Neither may be null. An empty
    table stays empty. Rows of equal key stay together, so mix some bits of a
    row id into a key that very many rows may share.
    """
    keys = saved(rows.select(F.col(key).alias("key"), F.col(size).alias("size")), "shard-keys")
    total = keys.agg(F.sum("size")).first()[0] or 0
    wanted = max(1, math.ceil(total / shards / PART_BYTES))
    parts = min(MAX_PARTS, wanted)
    pieces = math.ceil(wanted / parts)  # of each part
    cuts = boundaries(keys, shards * parts - 1, TOLERANCE * total / shards)
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    ends = F.array(*[F.lit(c).cast("long") for c in (low or 0, *cuts, high or 0)])
    firsts = F.array(*[F.lit(c).cast("long") for c in cuts[parts - 1 :: parts]]) if shards > 1 else F.array().cast("array<long>")
    inner = F.array(
        *[F.array(*[F.lit(c).cast("long") for c in cuts[s * parts : s * parts + parts - 1]]).cast("array<long>") for s in range(shards)]
    )

    def placed(df: DataFrame, column: str) -> DataFrame:
        at_or_below = lambda bounds: F.size(F.filter(bounds, lambda bound: bound <= F.col(column)))
        df = df.withColumn("shard", at_or_below(firsts)).withColumn("part", at_or_below(F.element_at(inner, F.col("shard") + 1)))
        if pieces == 1:
            return df
        # As doubles, so that no difference of keys is too large; equal keys still fall into one piece.
        number = F.col("shard") * parts + F.col("part")
        first, last = (F.get(ends, number + n).cast("double") for n in (0, 1))
        piece = F.floor((F.col(column).cast("double") - first) / F.greatest(last - first, F.lit(1.0)) * pieces)
        return df.withColumn("part", F.col("part") * pieces + F.greatest(F.least(piece, F.lit(pieces - 1)), F.lit(0)))

    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed(keys, "key").groupBy("shard", "part").count()
    offsets = counts.select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("shard", "part").orderBy(key)
    return (
        placed(rows, key)
        .withColumn("slot", F.row_number().over(inside).cast("long") - 1)
        .join(F.broadcast(offsets), ["shard", "part"])
        .withColumn("slot", F.col("slot") + F.col("before"))
        .drop("part", "before")
    )
