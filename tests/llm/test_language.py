"""Language prediction: trigrams against a plain version, held-out accuracy and odd texts."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from lodestar.llm.language import trigrams, train, with_language
from lodestar.llm.queries import document_languages


def test_equal_trigrams_share_a_bucket_whatever_text_they_stand_in():
    texts = ["The cat", None, "", "the  CAT!", "x", "é the", "...", "naïve the cat"]
    found = {}
    for row, buckets, offsets in trigrams(pa.array(texts)):
        for n, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
            found[row + n] = buckets[a:b]
    seen = {}
    for n, text in enumerate(texts):
        plain = "  " + re.sub(r"[\x00-@\[-`{-\x7f]+", " ", (text or "").lower()).lstrip(" ")
        expected = [plain[i - 2 : i + 1] for i in range(2, len(plain))]
        assert len(found[n]) == len(expected), text
        for gram, bucket in zip(expected, found[n], strict=True):
            assert seen.setdefault(gram, bucket) == bucket
    assert len(set(seen.values())) == len(seen)


def test_held_out_documents_get_their_language(spark, sf001):
    folder = sf001.replace("sf0.01", "sf0.1")
    told = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    rows = document_languages(spark, folder).collect()
    assert Counter(r.doc_id for r in rows) == Counter(told.keys())
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and 0 <= r.score <= 1 for r in rows)
    judged = [r.lang_pred == told[r.doc_id] for r in rows if r.held_out and told[r.doc_id] and r.lang_pred != "und"]
    assert len(judged) > 2000 and np.mean(judged) > 0.97


def test_odd_texts_and_labels(spark, odd):
    rows = [(1, None, "a"), (2, "", "a"), (3, "12 !?", "b"), (4, "hello there", "a"), (5, "schön hier", "b"), (6, "schön", None),
            (6, "日本", "c"), (None, "hello " * 200_000, "a")]
    table = spark.createDataFrame(rows, "doc_id long, text string, name string")
    model = train(table, "text", "name")
    found = [(r.doc_id, r.language.name) for r in with_language(table, model).collect()]
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "a"), (5, "b"), (6, "b"), (6, "c"), (None, "a")]
    unlabelled = with_language(table, train(table.where("name = '?'"), "text", "name"))
    assert {tuple(r.language) for r in unlabelled.collect()} == {("und", 0.0)}
    assert with_language(table.limit(0), model).count() == 0
    assert document_languages(spark, odd).where("lang_pred is null or score is null").isEmpty()
