"""Nearest vectors by learnt partitions.

A neighbour graph over a bounded sample is cut into balanced partitions, each
cut halving a part along its smoothest graph direction. A small classifier
learns which partition a vector belongs to and files every row. A query goes to
its most probable partitions, where it is compared exactly. Partitions are
compared block by block, so their size does not matter to a task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.groups import saved, whole_groups

SAMPLE_ROWS = 8192  # vectors that the partitions are fitted on, at most
GRAPH_NEIGHBOURS = 10
PARTITION_ROWS = 4096  # wanted rows of a partition
MOST_PARTITIONS = 256
HIDDEN = 128
TRAINING_STEPS = 300
PROBABILITY = 0.995  # a query goes to partitions until they hold its neighbours this surely
LEAST_PROBES = 3
MEASURED_PAIRS = 1 << 16  # near ties measured exactly at once
BLOCK_ROWS, BLOCK_QUERIES = 8192, 2048


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows of the k nearest other vectors of each unit vector."""
    k = min(k, len(vectors) - 1)
    found = np.empty((len(vectors), k), np.int64)
    for a in range(0, len(vectors), 1024):
        near = vectors[a : a + 1024] @ vectors.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        found[a : a + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return found


def balanced_partition(graph: np.ndarray, depth: int) -> np.ndarray:
    """Partition numbers below 2**depth, sizes at most one apart at each halving, with few graph edges cut."""
    part = np.zeros(len(graph), np.int64)
    rng = np.random.default_rng(0)
    for _ in range(depth):
        inside = part[graph] == part[:, None]
        degree = inside.sum(axis=1) + np.bincount(graph[inside], minlength=len(graph)) + 1.0
        sizes = np.bincount(part)
        x = rng.standard_normal(len(graph))
        for _ in range(60):  # smooth along edges, and take out each part's mean
            spread = (x[graph] * inside).sum(axis=1)
            spread += np.bincount(graph[inside], np.repeat(x, inside.sum(axis=1)), len(graph))
            x = (x + spread) / degree
            x -= (np.bincount(part, x * degree) / np.bincount(part, degree))[part]
            x /= np.sqrt(np.bincount(part, x * x) / sizes + 1e-30)[part]
        order = np.lexsort((x, part))
        place = np.arange(len(x)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part[order] = 2 * part[order] + (place >= (sizes[part[order]] + 1) // 2)
    return part


class Router:
    """A classifier with one hidden layer from unit vectors to partitions."""

    def __init__(self, vectors: np.ndarray, part: np.ndarray, partitions: int):
        rng = np.random.default_rng(0)
        size = vectors.shape[1]
        self.layers = [
            rng.standard_normal((size, HIDDEN)) * 2 / math.sqrt(size),
            np.zeros(HIDDEN),
            rng.standard_normal((HIDDEN, partitions)) / math.sqrt(HIDDEN),
            np.zeros(partitions),
        ]
        means, squares = [np.zeros_like(w) for w in self.layers], [np.zeros_like(w) for w in self.layers]
        for step in range(1, TRAINING_STEPS + 1):
            rows = rng.integers(0, len(vectors), 1024)
            x = vectors[rows]
            hidden = np.maximum(x @ self.layers[0] + self.layers[1], 0)
            surplus = self._probabilities(hidden)
            surplus[np.arange(len(rows)), part[rows]] -= 1
            surplus /= len(rows)
            back = (surplus @ self.layers[2].T) * (hidden > 0)
            for w, g, mean, square in zip(
                self.layers, [x.T @ back, back.sum(0), hidden.T @ surplus, surplus.sum(0)], means, squares, strict=True
            ):
                mean += 0.1 * (g - mean)
                square += 0.01 * (g * g - square)
                w -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def _probabilities(self, hidden: np.ndarray) -> np.ndarray:
        odds = hidden @ self.layers[2] + self.layers[3]
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)

    def __call__(self, vectors: np.ndarray) -> np.ndarray:
        return self._probabilities(np.maximum(vectors @ self.layers[0] + self.layers[1], 0))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _route(router, every: int):
    """File each row in its partition, and send each query to its likeliest ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            likely = router.value(_unit(_matrix(batch.column(1))))
            asking = np.flatnonzero(ids % every == 0)
            order = np.argsort(-likely[asking], axis=1)
            held = np.cumsum(np.take_along_axis(likely[asking], order, axis=1), axis=1)
            probes = np.maximum((held < PROBABILITY).sum(axis=1) + 1, LEAST_PROBES)
            row, rank = np.nonzero(np.arange(order.shape[1]) < probes[:, None])
            take = np.concatenate([np.arange(len(ids)), asking[row]])
            parts = np.concatenate([likely.argmax(axis=1), order[row, rank]])
            asks = np.arange(len(take)) >= len(ids)
            columns = [batch.column(0).take(pa.array(take)), batch.column(1).take(pa.array(take)), pa.array(parts), pa.array(asks)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "part", "asks"])

    return run


def _first_copies(vectors: np.ndarray, most: int) -> np.ndarray:
    """Rows left when of equal vectors only the first few stay; later ones can never be among the nearest."""
    whole = np.ascontiguousarray(vectors).view(f"V{vectors.shape[1] * 8}").ravel()
    code = np.unique(whole, return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    sizes = np.bincount(code)
    place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.sort(order[place < most])


def nearest(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, row ids and cosines of every query's k nearest rows other than itself, ties to the smaller id.

    ``ids`` must be ascending and distinct.
    """
    kept = _first_copies(rows, k + 1)
    ids, rows = ids[kept], rows[kept]
    near = _unit(queries) @ _unit(rows).T
    near[query_ids[:, None] == ids] = -np.inf
    most = min(k, len(ids))
    least = np.partition(near, len(ids) - most, axis=1)[:, len(ids) - most]
    # The product may round equal rows differently, so near ties go on and are measured alike.
    near = (near >= least[:, None] - 1e-9) & np.isfinite(near)
    query_size, row_size = np.sqrt((queries * queries).sum(axis=1)), np.sqrt((rows * rows).sum(axis=1))
    # Multiples of one vector tie without being equal, so a query can have a whole block of ties.
    first, kept = 0, []
    while first < len(near):
        last = first + max(int(np.searchsorted(np.cumsum(near[first:].sum(axis=1)), MEASURED_PAIRS, "right")), 1)
        q, r = np.nonzero(near[first:last])
        q += first
        score = (queries[q] * rows[r]).sum(axis=1) / (query_size[q] * row_size[r])
        order = np.lexsort((r, -score, q))
        q, r, score = q[order], r[order], score[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < k
        kept.append((q[best], r[best], score[best]))
        first = last
    q, r, score = (np.concatenate(parts) for parts in zip(*kept, strict=True))
    return query_ids[q], ids[r], score


def _compare(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "cell"):
            ids, asks = table.column("id").to_numpy(), table.column("asks").to_numpy()
            vectors = _matrix(table.column("vector"))
            for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                own, asking = slice(a, b), asks[a:b]
                if asking.all() or not asking.any():
                    continue
                found = nearest(ids[own][asking], vectors[own][asking], ids[own][~asking], vectors[own][~asking], k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "id", "score"])

    return run


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Distinct ids with their vectors, without null, zero, odd-sized and non-finite ones.

    Of rows that repeat an id the smallest vector stays. The size that most rows have counts.
    """
    values = F.col(vector_column).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), values.alias("vector")).where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    )
    common = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (common["size"] if common else 0)).groupBy("id").agg(F.min("vector").alias("vector"))


def nearest_vectors(vectors: DataFrame, every: int = 50, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k nearest other vectors, by cosine, of every vector whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``; ties go to the
    smaller id. The search is approximate in where it looks and exact in what it
    compares. Unusable vectors (see ``usable_vectors``) take no part.
    """
    spark = vectors.sparkSession
    rows = saved(usable_vectors(vectors, id_column, vector_column), "vectors")
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("vector").collect()
    depth = math.ceil(math.log2(max(1, min(total / PARTITION_ROWS, MOST_PARTITIONS, len(sample) / 32))))
    if sample:
        fitted = _unit(np.array([r.vector for r in sample]))
        part = balanced_partition(neighbour_graph(fitted, GRAPH_NEIGHBOURS), depth) if depth else np.zeros(len(fitted), np.int64)
        router = spark.sparkContext.broadcast(Router(fitted, part, 2**depth))
    else:
        router = None
    routed = saved(rows.mapInArrow(_route(router, every), "id long, vector array<double>, part long, asks boolean"), "routed")
    # Row blocks meet query blocks in cells; the sizes have one row for each partition.
    sizes = routed.groupBy("part").agg(
        F.ceil(F.count_if(~F.col("asks")) / BLOCK_ROWS).alias("row_blocks"),
        F.ceil(F.count_if("asks") / BLOCK_QUERIES).alias("query_blocks"),
    )
    steps = lambda n: F.sequence(F.lit(0).cast("long"), F.greatest(F.col(n), F.lit(1)) - 1)
    own = lambda n: F.pmod(F.xxhash64("id"), F.greatest(F.col(n), F.lit(1)))
    cell = F.when(F.col("asks"), F.transform(steps("row_blocks"), lambda j: F.xxhash64("part", j, own("query_blocks")))).otherwise(
        F.transform(steps("query_blocks"), lambda j: F.xxhash64("part", own("row_blocks"), j))
    )
    found = (
        routed.join(F.broadcast(sizes), "part")
        .select(F.explode(cell).alias("cell"), "asks", "id", "vector")
        .repartition("cell")
        .sortWithinPartitions("cell", "asks", "id")
        .mapInArrow(_compare(k), "query_id long, id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
