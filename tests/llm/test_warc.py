"""WARC round trips, and salvage of archives that the tests damage on purpose."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import time

import pytest

from lodestar.llm import warc
from lodestar.llm.queries import page_archives
from lodestar.llm.warc import salvage


def digest(data):
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


@pytest.mark.parametrize("most_broadcast", [warc.MAX_BROADCAST_ROWS, 0])
def test_pages_round_trip(spark, sf001, odd, monkeypatch, most_broadcast):
    monkeypatch.setattr(warc, "MAX_BROADCAST_ROWS", most_broadcast)
    for folder in (sf001, odd):
        pages = [(r.page_id, (r.html or "").encode()) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
        last = {}
        for page, html in pages:
            if page is not None:
                last[html] = max(page, last.get(html, page))
        key = lambda row: tuple((x is None, x) for x in row)
        want = []
        for page, html in pages:
            first = last.get(html, page) == page
            want.append((page, len(html), digest(html), "response" if first else "revisit", None if first else last[html]))
        assert sorted((tuple(r) for r in page_archives(spark, folder).collect()), key=key) == sorted(want, key=key)


def record(name, body):
    head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <{name}>\r\nWARC-Block-Digest: sha1:{digest(body)}\r\n"
    return head.encode() + f"Content-Length: {len(body)}\r\n\r\n".encode() + body + b"\r\n\r\n"


@pytest.mark.parametrize("packed", [False, True])
def test_damage_costs_only_the_records_it_touches(packed):
    pack = gzip.compress if packed else bytes
    records = [pack(record(f"r{i}", b"body WARC/1.1 " + bytes([65 + i]) * 50)) for i in range(6)]
    damaged = list(records)
    damaged[1] = damaged[1][:40] + b"\x00" + damaged[1][41:]  # one byte changed
    damaged[3] = damaged[3][:-30]  # cut short
    data = b"junk" + b"".join(damaged) + records[0][:25]
    entries = list(salvage(data))
    assert [e["record_id"] for e in entries if e["kind"] != "gap"] == ["r0", "r2", "r4", "r5"]
    assert [e["kind"] for e in entries] == ["gap", "resource", "gap", "resource", "gap", "resource", "resource", "gap"]
    at = 0
    for e in entries:  # records and gaps cover every byte once
        assert e["start"] == at
        at += e["bytes"]
    assert at == len(data)
    assert list(salvage(b"")) == []


def test_a_damaged_member_gives_its_other_records():
    """Archives compressed in one go, damaged here on purpose."""
    bodies = [hashlib.sha512(bytes([i])).hexdigest().encode() * 3 for i in range(6)]
    records = [record(f"r{i}", body) for i, body in enumerate(bodies)]
    names = lambda data: [e["record_id"] if e["kind"] != "gap" else None for e in salvage(data)]
    last = gzip.compress(record("last", b"end"))
    one_bad = [*records[:2], records[2].replace(bodies[2][:9], b"?" * 9, 1), *records[3:]]
    assert names(gzip.compress(b"".join(one_bad)) + last) == ["r0", "r1", None, "r3", "r4", "r5", "last"]
    packed = gzip.compress(b"".join(records))
    wrong_sum = packed[:-8] + bytes(4) + packed[-4:]
    assert names(wrong_sum + last) == ["r0", "r1", "r2", "r3", "r4", "r5", None, "last"]
    for data in (packed[: len(packed) * 2 // 3], packed[: len(packed) * 2 // 3] + last):
        found = names(data)
        cut = found.index(None)
        assert cut >= 2 and found == [f"r{i}" for i in range(cut)] + [None] + ["last"] * data.endswith(last)


def test_files_stay_small_whatever_the_pages_hold(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 4 << 20)
    pages = [(n, f"http://x/{n}", chr(97 + n % 7) * size) for n, size in enumerate([5_000_000, 3_000_000, 3_000_001, 200_000, 200_000, 10, 0] * 6)]
    warc.write_archives(spark.createDataFrame(pages, "id long, uri string, html string").repartition(1), tmp_dir + "/a", "id", "uri", "html")
    sizes = [f.length for f in spark.read.format("binaryFile").load(tmp_dir + "/a").select("length").collect()]
    assert max(sizes) < 5_100_000 and len(sizes) > 3
    found = warc.read_archives(spark, tmp_dir + "/a").select("record_id", "kind", "payload_bytes").collect()
    assert sorted((int(r.record_id), r.payload_bytes) for r in found) == [(n, len(text)) for n, _, text in pages]
    assert sum(r.kind == "response" for r in found) == len({text for _, _, text in pages})


def test_reading_gzip_members_takes_time_in_proportion():
    record = b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 4000\r\n\r\n" + random.Random(1).randbytes(4000) + b"\r\n\r\n"
    member = gzip.compress(record)

    def seconds(members):
        start = time.process_time()
        assert sum(1 for entry in warc.salvage(member * members) if entry["kind"] == "resource") == members
        return time.process_time() - start

    seconds(100)
    assert seconds(8000) < 16 * seconds(1000)
