"""Ranked documents against a plain search through all pairs."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from lodestar.llm import ranked_search
from lodestar.llm.queries import documents_for_benchmark_items

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]


def _expected(documents, items, k=20):
    """Rows (item number, rank, doc_id, score) by the definition of the score."""
    counts = [(i, Counter(_terms(text))) for i, text in documents]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    rows = []
    for number, (_, text) in enumerate(items):
        asked, scored = _terms(text), []
        for i, c in counts:
            m = 75 + 25 * c.total() * n_docs // max(n_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t in asked if t in c
            )
            if score > 0 and i is not None:
                scored.append((-score, i))
        rows += [(number, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]
    return rows


def test_whole_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        read = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
        items = read("benchmark", "item_id")
        expected = [(items[n][0], *rest) for n, *rest in _expected(read("documents", "doc_id"), items)]
        found = [tuple(r) for r in documents_for_benchmark_items(spark, folder).collect()]
        assert sorted(found) == sorted(expected)


def test_odd_rows(spark):
    documents = [(n % 90, "same words here, SAME") for n in range(200)] + [
        (500, None), (501, ""), (502, "?!"), (None, "rare words"), (503, "Éa éa 12a x" * 50), (504, "only " * 300_000), (505, "rare")]
    items = [(1, "same words"), (1, "rare"), (None, "éa 12A"), (2, None), (3, "--"), (4, "unheard of"), (5, "words words ONLY")]
    table = spark.createDataFrame(documents, "doc_id long, text string").selectExpr("*", "1 as score", "2 as item", "3 as id")
    asked = spark.createDataFrame(items, "item_id int, text string")
    found = Counter(tuple(r) for r in ranked_search.best_documents(table, asked, 7).collect())
    assert found == Counter((items[n][0], *rest) for n, *rest in _expected(documents, items, 7))
    assert ranked_search.best_documents(table, asked.limit(0)).count() == 0
    assert ranked_search.best_documents(table.limit(0), asked).count() == 0


def test_blocks_of_items_give_the_same_rows(spark, monkeypatch):
    documents = spark.createDataFrame([(n, f"w{n % 7} w{n % 11} w{n % 3}") for n in range(300)], "doc_id long, text string")
    items = spark.createDataFrame([(n, f"w{n} w{n + 1} w2") for n in range(9)], "item_id long, text string")
    whole = sorted(map(tuple, ranked_search.best_documents(documents, items).collect()))
    monkeypatch.setattr(ranked_search, "ITEM_BYTES", 40)
    assert sorted(map(tuple, ranked_search.best_documents(documents, items).collect())) == whole


def test_bounds_leave_out_most_pairs():
    """Texts on 40 topics: once an item's best documents are known, few of another topic are scored."""
    rng = np.random.default_rng(3)
    texts = [" ".join([*(f"w{x}" for x in rng.integers(0, 20, 20)), *(f"t{n % 40}w{x}" for x in rng.integers(0, 50, 20))]) for n in range(4000)]
    items = ranked_search.Items(texts[:40])
    parts = list(ranked_search._terms(pa.array(texts)))
    terms = [ranked_search._known_terms(s, h, items.vocabulary)[0] for _, s, h in parts]
    holders = np.bincount(np.concatenate(terms), minlength=len(items.vocabulary))
    statistics = ranked_search.Statistics(len(texts), sum(len(h) for _, _, h in parts), holders)
    search = ranked_search.Search(items, statistics, 5)
    for first in range(0, len(texts), 200):
        for row, sizes, hashes in ranked_search._terms(pa.array(texts[first : first + 200])):
            search.add(np.arange(first + row, first + row + len(sizes)), sizes, hashes)
    assert (search.ids[:, 0] == np.arange(40)).all()
    assert search.measured < 0.4 * 40 * len(texts)
