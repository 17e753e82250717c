"""Near-duplicate groups against all pairs compared in plain Python."""

from __future__ import annotations

import re

import pytest

from lodestar.llm.near_duplicates import near_duplicates
from lodestar.llm.queries import document_duplicate_groups


def shingles(text, size):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected(rows, size, percent):
    sets = {i: shingles(text, size) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(i for i in sets if sets[i])
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if 100 * small < percent * large:
                continue
            common = len(sets[a] & sets[b])
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                a_root, b_root = find(a), find(b)
                root[max(a_root, b_root)] = min(a_root, b_root)
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_groups_match_all_pairs(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in document_duplicate_groups(spark, sf001).collect()}
    assert found == expected(rows, 4, 80)


def test_edge_rows(spark):
    base = [f"w{i}" for i in range(60)]
    rows = [
        (9, " ".join(base)),
        (4, " ".join(base).upper()),  # equal once lower-cased
        (4, " ".join(base).upper()),  # a repeated row
        (7, " ".join(base[:-2] + ["x", "y"])),  # similar
        (5, " ".join(reversed(base))),
        (1, None),
        (2, ""),
        (3, "two words"),
        (6, "two\twords"),
        (8, " \n "),
        (None, " ".join(base)),
    ]
    df = spark.createDataFrame([(i, t, "en", 0) for i, t in rows], "doc_id long, text string, component string, n_shingles int")
    found = {(r.id, r.component, r.kept) for r in near_duplicates(df, shingle_size=5).collect()}
    components = {4: 4, 9: 4, 7: 4, 5: 5, 1: 1, 2: 2, 3: 3, 6: 3, 8: 8}
    assert found == {(i, c, i == c) for i, c in components.items()} | {(None, None, True)}
    assert near_duplicates(df.limit(0)).count() == 0


@pytest.mark.parametrize("bucket_rows,block_shingles", [(8, 1500), (3, 200)])
def test_large_groups_are_divided_without_losing_links(spark, monkeypatch, bucket_rows, block_shingles):
    """A chain of near copies, each linked to its neighbours only, far larger than a block."""
    from lodestar.llm import near_duplicates as module

    monkeypatch.setattr(module, "BUCKET_ROWS", bucket_rows)
    monkeypatch.setattr(module, "BLOCK_SHINGLES", block_shingles)
    rows = [(i, " ".join(f"w{k}" for k in range(i * 4, i * 4 + 80))) for i in range(40)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: r.component for r in near_duplicates(df).collect()}
    assert found == {i: v[1] for i, v in expected(rows, 5, 80).items()} == dict.fromkeys(range(40), 0)


def test_copies_meet_in_buckets_full_of_other_texts(spark, monkeypatch):
    """Two near copies of a passage that stands in far more, less similar texts than a part of a bucket holds."""
    from lodestar.llm import near_duplicates as module

    monkeypatch.setattr(module, "BUCKET_ROWS", 8)
    rows, copies = [], []
    for p in range(20):
        passage = [f"p{p}w{k}" for k in range(204)]
        for k in range(150):
            rows.append((len(rows), " ".join(passage + [f"p{p}t{k}w{i}" for i in range(50)])))
        copies.append((len(rows), len(rows) + 1))
        rows += [(i, " ".join([*passage, f"end{i}"])) for i in copies[-1]]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.id: r.component for r in near_duplicates(df, similarity=0.95).collect()}
    assert found == {i: i for i, _ in rows} | {b: a for a, b in copies}
