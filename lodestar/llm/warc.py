"""WARC archives of pages: a writer that stores equal payloads once, and a salvage reader.

The writer emits plain WARC 1.1 records through Spark's text writer. The reader
takes plain and gzip archives. When a record fails its checks, it looks for the
next gzip member or version line that holds a valid record, goes on from there,
and reports the bytes between as a quarantined gap. A damaged gzip member gives
the valid records among the bytes that it still decompresses to.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from lodestar.llm.groups import saved
from lodestar.session import MAX_BROADCAST_ROWS

RECORD_END = "\r\n\r\n"
# Pages are written in classes by payload size, so that no file holds more than
# FILE_BYTES of payloads unless it holds a single page. A reading task holds one file.
FILE_BYTES = 256 << 20
PAGE_BYTES = (128 << 10, 8 << 20, 1 << 31)
CAPTURE_DATE = "1970-01-01T00:00:00Z"

ENTRY = "file string, start long, bytes long, kind string, record_id string, uri string, refers_to string, payload_bytes long, payload_digest string, payload binary, problem string"

_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32, five bytes at a time."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), _DIGITS, _BASE32)


@F.pandas_udf(BinaryType())
def deflated(payload: pd.Series) -> pd.Series:
    return payload.map(zlib.compress)


@F.pandas_udf(BinaryType())
def inflated(packed: pd.Series) -> pd.Series:
    return packed.map(zlib.decompress)


def write_archives(pages: DataFrame, path: str, id_column: str, uri_column: str, payload_column: str, capture_date: str = CAPTURE_DATE) -> None:
    """Write one record per page. Of pages with equal payloads, the one of the largest id holds it.

    The others are revisit records that name it. Rows that repeat that id are
    all written in full, as are pages whose group has no id. A null payload is
    empty, and a null address or id leaves its header empty. Payloads stay where
    they are while the list of repeated ones is short enough to broadcast, and are
    otherwise shuffled once, compressed.
    """
    columns = [F.col(id_column).alias("id"), F.coalesce(uri_column, F.lit("")).alias("uri"), F.coalesce(payload_column, F.lit("")).alias("payload")]
    pages, size, least = pages.select(*columns), F.octet_length("payload"), 0
    largest = pages.agg(F.max(size)).first()[0] or 0
    # Equal payloads are of one size, so classes have no page in common.
    for most in PAGE_BYTES:
        lines = _lines(pages.where(size.between(least, most)), capture_date).write.mode("append" if least else "errorifexists")
        lines.option("lineSep", RECORD_END).option("maxRecordsPerFile", max(FILE_BYTES // most, 1)).text(path)
        least = most + 1
        if largest <= most:
            break


def _lines(pages: DataFrame, capture_date: str) -> DataFrame:
    """One record per page (``id``, ``uri``, ``payload``), without the line ends that close it."""
    rows = pages.select(
        F.col("id").cast("string").alias("id"),
        F.col("id").alias("order"),
        F.regexp_replace("uri", r"[\r\n]", " ").alias("uri"),
        F.col("payload").cast("binary").alias("payload"),
    ).withColumn("digest", sha1_base32(F.col("payload")))
    holders = rows.groupBy("digest").agg(F.max("order").alias("holder"), F.count("*").alias("n")).where("n > 1").drop("n")
    holders = saved(holders, "payload-holders")
    if holders.count() <= MAX_BROADCAST_ROWS:
        rows = rows.join(F.broadcast(holders), "digest", "left")
    else:
        rows = rows.withColumn("payload", deflated("payload")).join(holders, "digest", "left").withColumn("payload", inflated("payload"))
    revisit = F.coalesce(~F.col("holder").eqNullSafe(F.col("order")) & F.col("holder").isNotNull(), F.lit(False))
    rows = rows.withColumns({"payload": F.col("payload").cast("string"), "revisit": revisit})
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.octet_length("payload"),
        F.lit("\r\n\r\n"),
    )
    block = F.concat(http, F.when(F.col("revisit"), F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response")),
        F.lit("\r\nWARC-Record-ID: <urn:page:"),
        F.coalesce("id", F.lit("")),
        F.lit(">\r\nWARC-Target-URI: "),
        F.col("uri"),
        F.lit(f"\r\nWARC-Date: {capture_date}\r\nWARC-Payload-Digest: sha1:"),
        F.col("digest"),
        F.lit("\r\nWARC-Block-Digest: sha1:"),
        sha1_base32(block.cast("binary")),
        F.when(
            F.col("revisit"),
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:"),
                F.col("holder").cast("string"),
                F.lit(">"),
            ),
        ).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block),
        F.lit("\r\n\r\n"),
        block,
    )
    return rows.select(record.alias("value"))


_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)[ \t]*\r?$")


def _sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(data: bytes, start: int) -> tuple[dict, int]:
    """The valid record that begins at ``start`` and the place after it; raises ValueError if there is none."""
    head_end = data.find(b"\r\n\r\n", start)
    if not data.startswith(b"WARC/", start) or head_end < 0:
        raise ValueError("no record header")
    head = data[start:head_end]
    length = _LENGTH.search(head)
    if not length:
        raise ValueError("no length")
    begin = head_end + 4
    end = begin + int(length[1])
    if data[end : end + 4] != b"\r\n\r\n":
        raise ValueError("record does not end where its length says")
    names = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    fields = {name.strip().lower(): value.strip().decode("utf-8", "replace") for name, _, value in names}
    if not fields.get(b"warc-record-id") or not fields.get(b"warc-type"):
        raise ValueError("a required header is missing")
    block = data[begin:end]
    if (claimed := fields.get(b"warc-block-digest", "")).startswith("sha1:") and claimed[5:] != _sha1(block):
        raise ValueError("block digest differs")
    kind, payload, size = fields.get(b"warc-type", ""), block, len(block)
    if fields.get(b"content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        told = _LENGTH.search(http)
        size = int(told[1]) if told and kind == "revisit" else len(payload)
    digest = fields.get(b"warc-payload-digest", "").removeprefix("sha1:")
    if kind != "revisit":
        if digest and digest != _sha1(payload):
            raise ValueError("payload digest differs")
        digest = _sha1(payload)
    named = lambda key: fields[key].strip("<>").removeprefix("urn:page:") if key in fields else None
    entry = {"kind": kind, "record_id": named(b"warc-record-id"), "uri": fields.get(b"warc-target-uri"), "refers_to": named(b"warc-refers-to")}
    return entry | {"payload_bytes": size, "payload_digest": digest, "payload": payload}, end + 4


def _member(data: bytes, start: int) -> tuple[list[dict], int]:
    """Records of the gzip member at ``start``; its checksum must hold."""
    stream, parts, read, view = zlib.decompressobj(31), [], start, memoryview(data)
    try:
        # In pieces, so that a member does not copy all members behind it.
        while read < len(data) and not stream.eof:
            parts.append(stream.decompress(view[read : read + MEMBER_PIECE]))
            read += MEMBER_PIECE
    except zlib.error as error:
        raise ValueError(f"bad gzip member: {error}") from None
    if not stream.eof:
        raise ValueError("gzip member is cut off")
    inner, entries, at = b"".join(parts), [], 0
    while at < len(inner):
        entry, at = _record(inner, at)
        entries.append(entry)
    return entries, min(read, len(data)) - len(stream.unused_data)


MEMBER_PIECE = 16 << 10  # compressed bytes taken at once
PIECE = 64  # compressed bytes taken at once from a damaged member; too few to hold a whole record


def _inflated(data: bytes, start: int) -> tuple[bytes, int | None]:
    """All that the gzip member at ``start`` still decompresses to, and the place after it if it is whole."""
    stream, parts, at = zlib.decompressobj(31), [], start
    try:
        while at < len(data) and not stream.eof:
            parts.append(stream.decompress(data[at : at + PIECE]))
            at += PIECE
    except zlib.error:
        # The failed call gave nothing; byte by byte, all before the fault comes out.
        stream = zlib.decompressobj(31)
        stream.decompress(data[start:at])
        with suppress(zlib.error):
            for k in range(at, at + PIECE):
                parts.append(stream.decompress(data[k : k + 1]))
        return b"".join(parts), None
    return b"".join(parts), min(at, len(data)) - len(stream.unused_data) if stream.eof else None


def _place_of(data: bytes, start: int, wanted: int) -> int:
    """Start of the piece that brings the member's decompressed bytes to ``wanted``."""
    stream, made, at = zlib.decompressobj(31), 0, start
    while at + PIECE < len(data):
        with suppress(zlib.error):
            made += len(stream.decompress(data[at : at + PIECE]))
            if made < wanted:
                at += PIECE
                continue
        break
    return at


def _salvaged_member(data: bytes, start: int, problem: str) -> tuple[list[dict], int, bool]:
    """Valid records and gaps of a damaged gzip member, the place after them, and whether the member ends there.

    Places inside a member are those of the member. If its own bytes are damaged,
    its records carry the problem, as only their digests vouch for them.
    """
    inner, after = _inflated(data, start)
    found = list(salvage(inner))
    whole = after is not None
    while found and found[-1]["kind"] == "gap" and not whole:
        found.pop()
    if all(entry["kind"] == "gap" for entry in found):
        return [], start, False
    if not whole:
        after = _place_of(data, start, found[-1]["start"] + found[-1]["bytes"])
    entries = []
    for entry in found:
        if entry["kind"] == "gap":
            inside = f"decompressed bytes {entry['start']} to {entry['start'] + entry['bytes']}: {entry['problem']}"
            entry = entry | {"problem": inside}
        elif not whole:
            entry = entry | {"problem": problem}
        entries.append(entry | {"start": start, "bytes": after - start})
    return entries, after, whole


_CANDIDATE = re.compile(rb"\x1f\x8b\x08|WARC/\d")


def salvage(data: bytes) -> Iterator[dict]:
    """Entries of an archive in order: its valid records, and a ``gap`` for each run of other bytes."""
    at, gap, problem = 0, None, None
    while at < len(data):
        try:
            if data.startswith(b"\x1f\x8b", at):
                entries, after = _member(data, at)
            else:
                entry, after = _record(data, at)
                entries = [entry]
        except ValueError as error:
            packed = data.startswith(b"\x1f\x8b", at)
            entries, after, whole = _salvaged_member(data, at, str(error)) if packed else ([], at, False)
            if entries and gap is not None:
                yield {"kind": "gap", "start": gap, "bytes": at - gap, "problem": problem}
                gap = None
            yield from entries
            if whole:
                at = after
                continue
            if gap is None:
                gap, problem = after, str(error)
            following = _CANDIDATE.search(data, max(after, at + 1))
            at = following.start() if following else len(data)
            continue
        if gap is not None:
            yield {"kind": "gap", "start": gap, "bytes": at - gap, "problem": problem}
            gap = None
        for entry in entries:
            yield entry | {"start": at, "bytes": after - at}
        at = after
    if gap is not None:
        yield {"kind": "gap", "start": gap, "bytes": at - gap, "problem": problem}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records and gaps of the archives in a folder, one row each; empty files have none."""
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    schema = spark.createDataFrame([], ENTRY).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"start": pa.int64(), "bytes": pa.int64(), "payload_bytes": pa.int64(), "payload": pa.binary()}
        shape = pa.schema([(name, kinds.get(name, pa.string())) for name in names])
        for batch in batches:
            for k in range(batch.num_rows):
                file, content = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                rows: list[dict] = []
                for entry in salvage(content):
                    rows.append({"file": file} | entry)
                    if len(rows) == 256:
                        yield pa.RecordBatch.from_pylist(rows, shape)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, shape)

    return files.mapInArrow(run, schema)
