"""Approximate nearest vectors against all vectors compared."""

from __future__ import annotations

import numpy as np

from lodestar.llm import neighbours
from lodestar.llm.queries import embedding_neighbours


def brute_force(ids, vectors, every=50, k=5):
    unit = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    want = {}
    for q in np.flatnonzero(ids % every == 0):
        near = np.round(unit @ unit[q], 12)
        order = [i for i in np.lexsort((ids, -near)) if i != q][:k]
        want[int(ids[q])] = [int(ids[i]) for i in order]
    return want


def recall(found, want):
    pairs = {(q, i) for q, ids in want.items() for i in ids}
    return len(pairs & {(r[0], r[2]) for r in found}) / len(pairs)


def test_recall_and_scores(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = embedding_neighbours(spark, folder).collect()
    want = brute_force(ids, vectors)
    assert recall(found, want) >= 0.95
    place = {int(i): v for i, v in zip(ids, vectors, strict=True)}
    by_query = {}
    for r in found:
        a, b = place[r.query_id], place[r.vec_id]
        assert abs(r.score - a @ b / np.linalg.norm(a) / np.linalg.norm(b)) < 1e-12
        by_query.setdefault(r.query_id, []).append((r["rank"], -r.score, r.vec_id))
    for q, own in by_query.items():
        assert sorted(own) == sorted(own, key=lambda x: x[1:]) and [x[0] for x in sorted(own)] == [1, 2, 3, 4, 5]
    assert set(by_query) == set(want)


def test_many_partitions_blocks_and_copies(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PARTITION_ROWS", 300)
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 5)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((20, 16))
    vectors = centres[rng.integers(0, 20, 3000)] + 0.4 * rng.standard_normal((3000, 16))
    vectors[rng.random(3000) < 0.33] = vectors[0]  # a third are copies of one vector
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = [(r.query_id, r["rank"], r.id) for r in neighbours.nearest_vectors(df).collect()]
    want = brute_force(np.arange(3000), vectors)
    assert recall(found, want) >= 0.9
    copies = [q for q in want if (vectors[q] == vectors[0]).all()]
    assert all([i for p, _, i in sorted(found) if p == q] == want[q] for q in copies)


def test_odd_vectors(spark, odd):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (50, [1.0, 1.0]), (50, [1.0, 1.0]), (1, [2.0, 0.0]), (2, [3.0, 0.0]), (3, [0.0, 0.0]), (4, None)]
    rows += [(5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (8, [1.0]), (None, [1.0, 0.0]), (9, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as id", "2 as part")
    found = [(r.query_id, r["rank"], r.id) for r in neighbours.nearest_vectors(df).collect()]
    assert sorted(found) == [(0, 1, 1), (0, 2, 2), (0, 3, 50), (50, 1, 0), (50, 2, 1), (50, 3, 2)]
    assert neighbours.nearest_vectors(df.limit(0)).count() == 0
    assert embedding_neighbours(spark, odd).count() > 0


def test_multiples_of_one_vector_give_k_rows_a_query():
    base = np.array([1.0, 2.0, 2.0, 4.0])  # powers of two as factors, so all cosines are exactly equal
    rows = base * 2.0 ** (np.arange(4000) % 60)[:, None]
    rows[7] = [1.0, 2.0, 2.0, 4.1]
    ids = np.arange(4000)
    q, r, score = neighbours.nearest(ids[::40], rows[::40], ids, rows, 5)
    assert len(q) == 5 * 100
    assert all(r[q == i].tolist() == [x for x in range(8) if x not in (i, 7)][:5] for i in ids[::40]) and score.min() > 1 - 1e-12
