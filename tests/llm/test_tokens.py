"""Token ids, their grammar store and packed windows, against the tokenizer run on whole texts."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from lodestar.llm import grammar_store, packing, tokens
from lodestar.llm.queries import packed_documents, stored_document_tokens
from lodestar.llm.tokens import default_tokenizer, encode

ODD_TEXTS = [
    "", None, "a  b\n\nc", 'İstanbul. ΣΑΣ, it\'s don\'t "x." <|endoftext|> a<|endoftext|>b 12,3 été. H̱!', " x y\tz",
    "😀!! ...", "word.'s", "#", "é,", "\x1cabc", "ﬁ. ǆ, a̸= ≠", "ᄀ", "가, 각", "x" * 20_000, "! " * 9000,
]


def whole(text):
    return Tokenizer.from_file(default_tokenizer()).encode(text or "", add_special_tokens=False).ids + [2]


def documents(spark, folder):
    encoder = Tokenizer.from_file(default_tokenizer())
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: encoder.encode(r.text or "", add_special_tokens=False).ids + [2] for r in rows}


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_ids_equal_those_of_whole_texts():
    found = {}
    for first, ids, offsets in encode(default_tokenizer(), pa.array(ODD_TEXTS, pa.string())):
        for k in range(len(offsets) - 1):
            found[first + k] = ids[offsets[k] : offsets[k + 1]].tolist()
    assert [found[k] for k in range(len(ODD_TEXTS))] == [whole(t) for t in ODD_TEXTS]


def test_words_of_earlier_batches_are_not_encoded_again(monkeypatch):
    encoded = []
    first_time = tokens._new_word_ids
    monkeypatch.setattr(tokens, "_new_word_ids", lambda path, words: encoded.extend(words.to_pylist()) or first_time(path, words))
    monkeypatch.setattr(tokens, "_known", {})
    for text in ("one two, three 4.5 été", "Two one, six 4.5 été one", *ODD_TEXTS, *ODD_TEXTS):
        ((_, ids, _),) = encode(default_tokenizer(), pa.array([text], pa.string()))
        assert ids.tolist() == whole(text)
    assert "six" in encoded and len(encoded) == len(set(encoded))


def test_kept_words_are_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "_known", {})
    monkeypatch.setattr(tokens, "_KNOWN_BYTES", 200)
    for text in ("one two three four", "five six seven eight one", "x" * 300, "one five"):
        ((_, ids, _),) = encode(default_tokenizer(), pa.array([text], pa.string()))
        assert ids.tolist() == whole(text)
        assert sum(part.nbytes for kept in tokens._known.values() for part in kept) <= 200


@pytest.mark.parametrize("n,kinds", [(0, 5), (1, 5), (5000, 3), (60_000, 40), (30_000, 1)])
def test_grammar_decodes_any_range(n, kinds):
    ids = np.random.default_rng(n).integers(0, kinds, n).astype(np.uint16)
    symbols, rules, sizes = grammar_store.compress(ids)
    assert len(symbols) <= len(ids)
    grammar = grammar_store.Grammar(symbols, rules, sizes)
    for a, b in [(0, n), (n // 3, n // 3 + 1), (n // 7, n // 2), (n - 1, n)]:
        if 0 <= a < b <= n:
            assert grammar.ids(a, b).tolist() == ids[a:b].tolist()


def test_a_long_repeated_passage_becomes_few_symbols():
    passage = np.random.default_rng(1).integers(0, 40_000, 3000).astype(np.uint16)
    ids = np.tile(passage, 64)
    symbols, rules, sizes = grammar_store.compress(ids)
    assert len(symbols) < 64
    assert grammar_store.Grammar(symbols, rules, sizes).ids(0, len(ids)).tolist() == ids.tolist()


def test_store_returns_every_document(spark, sf001, odd):
    for folder in (sf001, odd):
        want, start = [], 0
        for doc, ids in sorted(documents(spark, folder).items()):
            want.append((doc, start, len(ids), crc(ids)))
            start += len(ids)
        assert sorted(tuple(r) for r in stored_document_tokens(spark, folder).collect()) == want


def check_pieces(pieces, want):
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert set(by_doc) == set(want)
    for doc, own in by_doc.items():
        at = 0
        for p in sorted(own, key=lambda p: p.start):
            assert (p.start, p.doc_tokens, p.ids_crc32) == (at, len(want[doc]), crc(want[doc][at : at + p.length]))
            at += p.length
        assert at == len(want[doc])
    filled = []
    for own in by_sequence.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at and length > 0
            at += length
        assert at <= packing.WINDOW
        filled.append(at)
    return filled


def test_every_id_is_packed_once(spark, sf001, odd):
    for folder in (sf001, odd):
        filled = check_pieces(packed_documents(spark, folder).collect(), documents(spark, folder))
        assert sum(filled) / len(filled) > 0.98 * packing.WINDOW


def test_odd_texts_and_empty_table(spark):
    df = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string").coalesce(1)
    from pyspark.sql import functions as F

    pieces = packing.pack_documents(df, default_tokenizer())
    named = pieces.select(F.col("id").alias("doc_id"), "start", "length", "doc_tokens", "sequence_id", "offset", F.crc32("tokens").alias("ids_crc32"))
    check_pieces(named.collect(), {k: whole(t) for k, t in enumerate(ODD_TEXTS)})
    assert packing.pack_documents(df.limit(0), default_tokenizer()).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(60):
        places = np.unique(np.concatenate([[0], np.cumsum(rng.integers(1, 9, 30))]))
        costs = rng.integers(0, 5, len(places))
        best = [0] + [10**9] * (len(places) - 1)
        for j in range(1, len(places)):
            for i in range(j):
                if places[j] - places[i] <= 12:
                    best[j] = min(best[j], best[i] + 12 - (places[j] - places[i]) + costs[j])
        cuts = packing.best_cuts(places, costs, 12)
        cost = dict(zip(places.tolist(), costs.tolist(), strict=True))
        assert sum(12 - (b - a) + cost[b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)) == best[-1]
