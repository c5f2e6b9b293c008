"""Web pages as WARC files, and back.

Long records are cut into segments, each a record of its own, and payloads
travel in chunked transfer framing. Spark's text source writes the files, with
the blank lines that end a WARC record between its rows, and reads them with
the start of a record as its line end.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import partial
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.runtime import keyed_rows

SEGMENT_BYTES = 1 << 15
CHUNK_BYTES = 1 << 13
_END = "\r\n\r\n"
_VERSION = "WARC/1.1\r\n"
# Only the last of a record's line ends is part of this. With more of them, a record that ends in several
# blank lines could hide the next one from Spark's reader, where its read buffer ends between them.
_NEXT = "\r\n" + _VERSION
# Chunks end inside this text wherever a payload holds it, so only records begin with it.
_BEFORE_VERSION_END = re.compile(rb"(?<=WARC/1)(?=\.1\r\n)")
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_PAGE = "urn:page:"
_PART = "record_id string, segment int, total_bytes long, record_type string, url string, refers_to string, digest string, block binary"
_PAGES = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, html string"


class ArchiveError(ValueError):
    """A WARC record is damaged or incomplete."""


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _between_characters(text: bytes, at: int) -> int:
    """The next place that does not cut a UTF-8 character in two."""
    while at < len(text) and text[at] & 0xC0 == 0x80:
        at += 1
    return at


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """A payload in HTTP's chunked transfer framing."""
    places = [*range(0, len(payload), size), *(m.start() for m in _BEFORE_VERSION_END.finditer(payload)), len(payload)]
    cuts = sorted({_between_characters(payload, at) for at in places})
    parts = [payload[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def dechunked(body: bytes) -> bytes:
    """The payload of a chunked body; framing that does not fit raises ArchiveError."""
    parts, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            size = -1
        end = line + 2 + size
        if size < 0 or body[end:end + 2] != b"\r\n":
            raise ArchiveError("chunked body is damaged")
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2:end])
        at = end + 2


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"{_VERSION}{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def records(page: str, url: str | None, payload: bytes, original: str | None, segment_bytes: int) -> Iterator[bytes]:
    """The records of one page: a revisit of ``original``, or a response with as many continuations as its length needs."""
    fields = {"WARC-Type": "revisit" if original else "response", "WARC-Record-ID": f"<{page}>",
              "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%-._~"), "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}"}
    if original:
        fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", "WARC-Refers-To": f"<{original}>"}
        yield _record(fields, f"{_HTTP}Content-Length: {len(payload)}\r\n\r\n".encode())
        return
    block = f"{_HTTP}Transfer-Encoding: chunked\r\n\r\n".encode() + chunked(payload)
    cuts = [0]
    while cuts[-1] < len(block):
        cuts.append(_between_characters(block, min(cuts[-1] + segment_bytes, len(block))))
    if len(cuts) == 2:
        yield _record(fields, block)
        return
    for number, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True), 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{page}:{number}>", "WARC-Segment-Origin-ID": f"<{page}>"}
        last = {"WARC-Segment-Total-Length": len(block)} if b == len(block) else {}
        yield _record(fields | {"WARC-Segment-Number": number} | last, block[a:b])


def _written(batches: Iterator[pa.RecordBatch], segment_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 200):
            out = []
            for page, url, html, original in zip(*(c.to_pylist() for c in batch.slice(first, 200).columns), strict=True):
                out += [r.decode() for r in records(page, url, (html or "").encode(), original, segment_bytes)]
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.string())], ["value"])


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, segment_bytes: int = SEGMENT_BYTES, id_col: str = "page_id",
                  url_col: str = "url", html_col: str = "html") -> None:
    """Write a WARC record for every page to files under ``path``.

    Of pages with the same payload of at least ``least_bytes`` bytes, the one
    with the smallest id is stored and the others become revisits of it. Only
    digests are shuffled to find them. A NULL page has an empty payload. Rows
    with equal ids are pages of their own; those without an id come last. A
    missing URL is written as an empty one. Other columns are not read.
    """
    rows = keyed_rows(pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")),
                      "id", "html", "row_key")
    name = F.concat(F.lit(_PAGE), F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit(":"), F.col("row_key").cast("string"))
    payload = F.coalesce("html", F.lit(""))
    rows = rows.select("row_key", name.alias("page"), "url", "html", F.when(F.octet_length(payload) >= least_bytes, F.sha1(payload)).alias("hash"))
    # One row for each payload that several pages have.
    shared = rows.where("hash IS NOT NULL").groupBy("hash").agg(
        F.count("*").alias("n"), F.min(F.struct("row_key", "page"))["page"].alias("original")).where("n > 1").drop("n")
    rows.join(shared, "hash", "left").select(
        "page", "url", "html", F.when(F.col("original") != F.col("page"), F.col("original")).alias("original")).mapInArrow(
        partial(_written, segment_bytes=segment_bytes), "value string").write.option("lineSep", _END).option("compression", "gzip").text(path)


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records to rows; a continuation names the record that it continues."""
    names = [field.split()[0] for field in _PART.split(", ")]
    kinds = (pa.string(), pa.int32(), pa.int64(), *[pa.string()] * 4, pa.binary())
    for batch in batches:
        out = []
        for value in batch.column(0):
            head, _, block = value.as_py().removeprefix(_VERSION.encode()).partition(b"\r\n\r\n")
            field = _fields(head)
            size = int(field.get("content-length", -1))
            if size < 0 or block[size:] not in (b"\r\n", b"\r\n\r\n") or len(block) < size:
                raise ArchiveError(f"record {field.get('warc-record-id')} is cut short or has no length")
            number, total = field.get("warc-segment-number"), field.get("warc-segment-total-length")
            out.append((field.get("warc-segment-origin-id", field.get("warc-record-id")), int(number) if number else None,
                        int(total) if total else None, field.get("warc-type"), field.get("warc-target-uri"), field.get("warc-refers-to"),
                        field.get("warc-payload-digest"), block[:size]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)], names)


def _page_id(record_id: str | None) -> int | None:
    """The page's id in a record id of ours."""
    own = (record_id or "").strip("<>").removeprefix(_PAGE).split(":")[0]
    return int(own) if own.lstrip("-").isdigit() else None


def _payload(record_id: str, segments: list[dict], total: int | None) -> tuple[dict[str, str], bytes]:
    """The HTTP header and decoded body of a record's segments, given in order."""
    block = b"".join(s["block"] for s in segments)
    if len(segments) > 1 or segments[0]["segment"]:
        if [s["segment"] for s in segments] != list(range(1, len(segments) + 1)) or total != len(block):
            raise ArchiveError(f"record {record_id} lacks segments")
    head, _, body = block.partition(b"\r\n\r\n")
    field = _fields(head)
    return field, dechunked(body) if field.get("transfer-encoding", "").lower() == "chunked" else body


def _restored(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 200):
            out = []
            for row in batch.slice(first, 200).to_pylist():
                field, payload = _payload(row["record_id"], row["segments"], row["total_bytes"])
                digest, revisit = (row["digest"] or "").removeprefix("sha1:"), row["record_type"] == "revisit"
                if not revisit and digest and digest != sha1_base32(payload):
                    raise ArchiveError(f"payload of record {row['record_id']} does not match its digest")
                out.append((_page_id(row["record_id"]), unquote(row["url"] or ""), row["record_type"],
                            int(field.get("content-length", 0)) if revisit else len(payload), digest or sha1_base32(payload),
                            _page_id(row["refers_to"]), payload.decode("utf-8", "replace") if payloads and not revisit else None))
            kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out, strict=True), kinds, strict=True)],
                                             [field.split()[0] for field in _PAGES.split(", ")])


def read_archive(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read WARC files back: one row per page, with its html if ``payloads`` asks for it.

    Returns page_id, url, record_type (response or revisit), payload_bytes and
    payload_digest (bare base32 SHA-1) of the full payload, refers_to (the
    page that a revisit repeats) and html (NULL for a revisit). Segments are
    grouped by the record they belong to and put in order; a record that lacks
    some, or does not match its length or digest, raises ArchiveError. A page
    written without an id has a NULL page_id; ids of archives made elsewhere
    are NULL too.
    """
    lines = spark.read.option("lineSep", _NEXT).text(path)
    cut = F.col("value").contains("\r\nWARC-Segment-Number:")  # also true where only a payload says so: a group of one

    def rows(chosen: DataFrame) -> DataFrame:
        return chosen.select(F.col("value").cast("binary").alias("value")).mapInArrow(_parsed, _PART)

    segment = F.struct("segment", "block")
    whole = rows(lines.where(~cut)).select("record_id", "record_type", "url", "refers_to", "digest", "total_bytes", F.array(segment).alias("segments"))
    parts = rows(lines.where(cut)).groupBy("record_id").agg(
        *(F.max(F.when(F.col("record_type") != "continuation", F.col(c))).alias(c) for c in ("record_type", "url", "refers_to", "digest")),
        F.max("total_bytes").alias("total_bytes"), F.array_sort(F.collect_list(segment)).alias("segments"))
    return whole.unionByName(parts).mapInArrow(partial(_restored, payloads=payloads), _PAGES)
