"""Shards of nearly equal bytes."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest

from lodestar.llm import histogram_sort
from lodestar.llm.histogram_sort import balanced_shards
from lodestar.llm.queries import document_shards


def check(rows, shards):
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert set(slots) <= set(range(shards))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_documents_keep_texts_and_fill_shards(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = document_shards(spark, folder).collect()
        check(rows, 40)
        texts = [(r.doc_id, (r.text or "").encode()) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
        assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == Counter((i, len(t) + 16, zlib.crc32(t)) for i, t in texts)
        total = Counter()
        for r in rows:
            total[r.shard] += r.size
        largest = max(r.size for r in rows)
        assert max(abs(total[s] - sum(total.values()) / 40) for s in range(40)) <= largest * 1.01


@pytest.mark.parametrize("most_parts", [64, 2])
def test_parts_repeated_keys_and_few_rows(spark, monkeypatch, most_parts):
    monkeypatch.setattr(histogram_sort, "MAX_PARTS", most_parts)
    monkeypatch.setattr(histogram_sort, "PART_BYTES", 200)
    df = spark.range(3000).selectExpr("id * id % 977 as key", "1 + id % 7 as size", "id as slot_before", "'x' as part_name")
    rows = balanced_shards(df, "key", "size", 5).collect()
    check(rows, 5)
    assert len(rows) == 3000
    assert [r.key for r in sorted(rows, key=lambda r: (r.shard, r.slot))] == sorted(r.key for r in rows)
    totals = Counter()
    for r in rows:
        totals[r.shard] += r.size
    assert max(totals.values()) - min(totals.values()) < 60
    assert balanced_shards(df.limit(0), "key", "size", 5).count() == 0
    few = balanced_shards(df.limit(2), "key", "size", 5).collect()
    check(few, 5)
    assert len(few) == 2
