"""Cuts between units and the rearranged texts, against a regular expression."""

from __future__ import annotations

import hashlib
import re

from lodestar.llm.fill_middle import fill_in_middle
from lodestar.llm.queries import fill_in_middle_texts

# Made up: letters beside every kind of neighbour, units that end at each byte of a word, and markers.
ODD = [None, "", "a", "é", "aé", "éa", "abcdefgh", "abcdefghi", "abcdefg h", "日本語abc日本", "😀😀x😀", "@[`{AZaz", "\n\n a\r\n",
       "x<P>y", "a<S", "<", "<P<S<M", "\x7f\x80", "naïve café", "a" * 3_000_000 + "é", "é1 " * 40_000]


def _expected(key, text, share=90):
    text = text or ""
    h = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(h[i : i + 8], 16) for i in (0, 8, 16, 24))
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= share:
        return len(units), "plain", None, None, text
    a, b = sorted(h % (len(units) + 1) for h in (h1, h2))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def _digest(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def test_odd_texts(spark):
    rows = [(n * 100 + k, text, "kept") for n, text in enumerate(ODD) for k in range(3 if len(text or "") > 999 else 40)]
    table = spark.createDataFrame(rows, "doc_id long, text string, fim_text string")
    found = fill_in_middle(table, table.doc_id).select("doc_id", "text", "fim_text", "fim.*").collect()
    assert len(found) == len(rows)
    for r in found:
        units, form, prefix, middle, output = _expected(r.doc_id, r.text)
        assert (r.units, r.form, r.output, r.fim_text) == (units, form, output, "kept")
        assert (r.prefix is None, r.prefix and len(r.prefix) or None) == (prefix is None, prefix or None)
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert fill_in_middle(table.limit(0), table.doc_id).count() == 0


def test_whole_tables(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
        expected = []
        for r in texts:
            *facts, output = _expected(r.doc_id, r.text)
            expected.append((r.doc_id, *facts, _digest(output), _digest(r.text)))
        found = [tuple(r) for r in fill_in_middle_texts(spark, folder).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)
