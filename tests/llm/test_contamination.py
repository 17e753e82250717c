"""Benchmark windows found in documents, against a plain search of every word position."""

from __future__ import annotations

import hashlib
import re

from lodestar.llm import contamination
from lodestar.llm.queries import document_benchmark_overlap


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items):
    windows = {}
    for item, text in items:
        own = words(text) if item is not None else []
        size = min(13, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(str(item))
    sizes = {len(w) for w in windows}
    for doc, text in documents:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if owners := windows.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= owners
        yield doc, len(own), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(own)


def test_tables_match_plain_search(spark, sf001, odd):
    for folder in (sf001, odd):
        read = lambda name, *columns: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(*columns).collect()]
        want = sorted(
            (doc, n, hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest(), bad)
            for doc, n, hit, items, bad in expected(read("documents", "doc_id", "text"), read("benchmark", "item_id", "text"))
        )
        assert sorted(tuple(r) for r in document_benchmark_overlap(spark, folder).collect()) == want
        assert any(row[2] for row in want)


def test_short_items_edges_and_several_passes(spark, monkeypatch):
    long_item = " ".join(f"q{i}" for i in range(20))
    items = [(1, "Alpha"), (2, "beta gamma"), (3, long_item), (3, "delta"), (4, ""), (5, None), (None, "omega"), (6, "...")]
    documents = [
        (1, "alpha, beta; gamma alpha"),
        (2, "beta"),  # ends before the item does
        (3, "gamma"),
        (4, None),
        (5, ""),
        (6, "x " * 500 + " ".join(f"Q{i}" for i in range(4, 18)) + " y" * 500),
        (7, "omega é1 delta"),
        (7, "omega é1 delta"),
    ]
    docs = spark.createDataFrame([(i, t, "h") for i, t in documents], "doc_id long, text string, hits string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    want = sorted(expected(documents, items))
    for size in (contamination.PASS_BYTES, 30):
        monkeypatch.setattr(contamination, "PASS_BYTES", size)
        found = contamination.benchmark_overlap(docs, bench).collect()
        assert sorted((r.id, r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in found) == want
    assert contamination.benchmark_overlap(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert contamination.benchmark_overlap(docs.limit(0), bench).count() == 0
