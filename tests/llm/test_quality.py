"""The line field: exact marginals, held-out accuracy and odd texts."""

from __future__ import annotations

import itertools
import zlib

import numpy as np

from lodestar.llm.quality import messages, score_documents, train
from lodestar.llm.queries import document_quality


def test_marginals_equal_a_sum_over_all_labelings():
    rng = np.random.default_rng(5)
    first, steps = np.array([0, 1, 6, 9]), rng.standard_normal((2, 2))
    evidence = rng.standard_normal(9)
    forward, backward = messages(evidence, first, steps)
    found = 1 / (1 + np.exp(-(forward + backward)))
    for a, b in itertools.pairwise(first):
        total, good = 0.0, np.zeros(b - a)
        for labels in itertools.product((0, 1), repeat=b - a):
            weight = np.exp(evidence[a:b] @ labels + sum(steps[x, y] for x, y in itertools.pairwise(labels)))
            total, good = total + weight, good + weight * np.array(labels)
        assert np.allclose(found[a:b], good / total)


def test_held_out_documents_are_told_apart(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    quality = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = document_quality(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    judged = [(r.predicted, quality[r.doc_id]) for r in rows if r.held_out and r.doc_id in quality]
    assert len(judged) > 500
    assert sum(a == b for a, b in judged) / len(judged) > 0.95


def test_odd_texts_and_missing_labels(spark, odd):
    rows = [(1, None), (2, ""), (3, "\n"), (3, "\n\n"), (None, "a\n\nb\n"), (4, "line\n" * 3000), (5, "x" * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'s' as score", "1 as good", "2 as features")
    labels = spark.createDataFrame([(1, None), (2, 1), (2, 1), (3, 0), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        found = score_documents(df, train(df, known, "doc_id", "text", "quality")).collect()
        assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert score_documents(df.limit(0), train(df.limit(0), labels, "doc_id", "text", "quality")).count() == 0
    assert document_quality(spark, odd).where("score is null").isEmpty()
