"""Personal data found in texts. All addresses, numbers and secrets here are made up."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from lodestar.llm.personal_data import find_personal_data, redact, reliabilities
from lodestar.llm.queries import document_personal_data


def luhn(number):
    total = 0
    for k, c in enumerate(reversed(number)):
        d = int(c) * (1 + k % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def digits(text):
    return re.sub("[^0-9]", "", text)


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
}


def base(text):
    return [(kind, m.start(), m.end()) for kind, (rule, test) in RULES.items() for m in re.finditer(rule, text or "") if test(m[0])]


ODD = [
    None, "", "a@b.c_d@e.f a@b a.b@c..d x@y.z@w.v", "1.2.3.4.5.6.7.8 001.2.3.255 256.1.1.1 1.2.3 0000000000001.2.3.4",
    "4111 1111 1111 1111 4111-1111-1111-1111x4111111111111111", "+1 (017) 555-7713+49 30 123456 +1 2 3", "🙂🙂 é a.b@c.de +1 (017) 555-7713",
    "1 " * 3000, "a" * 30_000, "7" * 30_000, "x@" + "a." * 4000 + "b", "퟿ 12.13.14.15\n4111 1111 1111 1111",
]


def test_base_spans_match_the_plain_patterns(spark, sf001, odd):
    for folder in (sf001, odd):
        want = []
        for r in spark.read.parquet(f"{folder}/documents.parquet").collect():
            spans = base(r.text)
            named = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
            counts = [sum(k == kind for k, _, _ in spans) for kind in RULES]
            want.append((r.doc_id, *counts, hashlib.sha256(named.encode()).hexdigest(), named))
        found = document_personal_data(spark, folder).collect()
        assert sorted(tuple(r)[:6] for r in found) == sorted(w[:6] for w in want)
        by_doc = {w[0]: w[6] for w in want}
        assert all(r.spans.startswith(by_doc[r.doc_id]) for r in found)
        assert any(":".join(["secret", ""]) in r.spans for r in found)


def test_odd_texts(spark):
    df = spark.createDataFrame(list(enumerate(ODD)), "id long, text string").selectExpr("*", "1 as base", "2 as spans")
    found = {r.id: [tuple(s) for s in r.base] for r in find_personal_data(df, keep=["id"]).collect()}
    assert found == {k: base(t) for k, t in enumerate(ODD)}
    assert find_personal_data(df.limit(0), keep=["id"]).count() == 0


def test_redaction_and_clean_texts(spark):
    secret = "9fceb02d0ae598e95dc970b74767f19372d61af8"
    rows = [(k, f'the token = "{secret[k:] + secret[:k]}" is here') for k in range(40)]
    rows += [(100, "write to é.a@b.com, or +1 (017) 555-7713 now"), (101, "Version 3.2 of the plain text, page 12")]
    df = find_personal_data(spark.createDataFrame(rows, "id long, text string"))
    found = {r.id: r.clean for r in df.select("id", redact(F.col("text"), F.col("spans")).alias("clean")).collect()}
    assert all(found[k] == 'the token = "[SECRET]" is here' for k in range(40))
    assert found[100] == "write to é.[EMAIL], or [PHONE] now" or found[100] == "write to é[EMAIL], or [PHONE] now"
    assert found[101] == rows[-1][1]


def test_reliable_labelers_win():
    counts = {(1, 1, 0): 50, (1, 1, 1): 50, (-1, -1, 1): 50, (-1, -1, 0): 50, (1, 1, -1): 50, (-1, -1, -1): 50}
    truth = reliabilities(counts)
    assert truth[1, 1, -1] > 0.9 and truth[-1, -1, 1] < 0.1


def _made_up_records():
    """Made-up sentences, each with what should be found in it beyond the base spans, if anything."""
    given = "Laura Thomas Petra José Camille Daniel Ingrid Pablo Emily Hans Marta Olivier".split()
    family = "Harrow Lindqvist Okafor Brandt Moreau Castellan Whitlow Varga".split()
    places = ["Apache License", "New Harbour", "Green Valley", "Data Center", "River Street", "Public Domain"]
    rows = []
    for n in range(480):
        name = f"{given[n % 12]} {family[n // 12 % 8]}"
        number = f"{7_000_000_000_000 + n * 7_919_337_331:d}"
        word = places[n % 6]
        rows += [
            (f"yesterday Mr. {name} wrote to the office", ("name", name)),
            (f"we then asked {name} about the report", ("name", name)),
            (f"it is covered by the {word} as before", None),
            (f"{word} was closed. {word} opens again", None),
            (f"please pay to account {number} by friday", ("account", number)),
            (f"the build of commit 4{n:03d}a9{number}bcd{n:04d}ef0{number[:9]} failed", None),
            (f"see order {100_000_000 + n} and page {n}", None),
        ]
    return rows


def test_names_and_accounts_are_found(spark):
    records = _made_up_records()
    df = spark.createDataFrame([(n, text) for n, (text, _) in enumerate(records)], "id long, text string")
    right = found = wanted = 0
    for r in find_personal_data(df).collect():
        spans = sorted((s.start, s.end, s.kind) for s in r.spans)
        assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:])), r.text
        answers = {(kind, r.text[a:b]) for a, b, kind in spans if kind in ("name", "account")}
        expected = {records[r.id][1]} - {None}
        right, found, wanted = right + len(answers & expected), found + len(answers), wanted + len(expected)
    assert right / found > 0.95 and right / wanted > 0.95
