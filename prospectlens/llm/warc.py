"""Web archives (WARC): one gzip member per record, equal payloads stored once.

``write_archives`` stores pages as ``response`` records. Where several pages have the same long payload, one keeps
it and the others become ``revisit`` records that refer to it. ``records`` reads an archive from start to end:
it inflates member by member, frames records by their Content-Length and checks their digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prospectlens.llm.files import new_file, open_output, open_sequential
from prospectlens.session import materialize

READ_SIZE = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The high half of record ids; the low half is the page id.
RECORD_SPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:prospectlens:page").int >> 64 << 64


@dataclass
class Record:
    """A record as read: its kind, headers, HTTP headers and payload (empty for revisits)."""

    kind: str
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def digest(data: bytes) -> str:
    """SHA-1 as archives write it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None) -> str:
    """The id of a page's record; pages without an id get a random one."""
    number = uuid.uuid4() if page_id is None else uuid.UUID(int=RECORD_SPACE | page_id % 2**64)
    return f"<urn:uuid:{number}>"


def page_of(record: str | None) -> int | None:
    """The page id in a record id of ``record_id``; null if it has none."""
    if record is None:
        return None
    number = uuid.UUID(record.strip("<>").removeprefix("urn:uuid:")).int
    if number >> 64 << 64 != RECORD_SPACE:
        return None
    low = number % 2**64
    return low - 2**64 if low >= 2**63 else low


def _member(headers: dict[str, str], block: bytes) -> bytes:
    headers = headers | {"WARC-Block-Digest": digest(block), "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(head.encode() + block + b"\r\n\r\n") + squeeze.flush()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A page as one gzip member: a response, or a revisit if ``refers_to`` names the page that has the payload."""
    own = record_id(page_id)
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url) if url else own.strip("<>")
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": own, "WARC-Date": date}
    headers |= {"WARC-Target-URI": target, "WARC-Payload-Digest": digest(payload)}
    headers |= {"Content-Type": "application/http;msgtype=response"}
    if refers_to is not None:
        headers |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to)}
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _member(headers, http.encode() + (payload if refers_to is None else b""))


def _members(stream) -> Iterator[bytes]:
    """The gzip members of a stream, inflated piece by piece."""
    inflate, content, data, begun = zlib.decompressobj(31), bytearray(), b"", False
    while data := data or stream.read(READ_SIZE):
        content += inflate.decompress(data)
        data, begun = inflate.unused_data, not inflate.eof
        if inflate.eof:
            yield bytes(content)
            inflate, content = zlib.decompressobj(31), bytearray()
    if begun:
        raise ValueError("the archive ends within a record")


def _headers(lines: str) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines.split("\r\n")[1:])}


def _differs(written: str | None, data: bytes) -> bool:
    """Whether ``data`` has another SHA-1 than the one written; other digests are not checked."""
    return (written or "").lower().startswith("sha1:") and written[5:].upper() != digest(data)[5:]


def records(stream) -> Iterator[Record]:
    """Read an archive sequentially; a wrong length is an error, and so is a wrong SHA-1 digest where a record has one."""
    for member in _members(stream):
        end = member.index(b"\r\n\r\n")
        headers = _headers(member[:end].decode())
        length = int(headers["content-length"])
        block = member[end + 4 : end + 4 + length]
        if len(block) != length or member[end + 4 + length :] != b"\r\n\r\n":
            raise ValueError(f"{headers.get('warc-record-id')}: the block is not {length} bytes long")
        if _differs(headers.get("warc-block-digest"), block):
            raise ValueError(f"{headers.get('warc-record-id')}: the block does not match its digest")
        http, payload = {}, block
        if headers.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            http = _headers(head.decode())
        if headers["warc-type"] == "response" and _differs(headers.get("warc-payload-digest"), payload):
            raise ValueError(f"{headers.get('warc-record-id')}: the payload does not match its digest")
        yield Record(headers["warc-type"], headers, http, payload)


def revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload another page stores: ``page_id``, ``digest`` and ``refers_to``.

    Of the pages with equal payloads of at least ``least_bytes`` bytes, that with the largest id stores it. Only ids
    and digests are shuffled, and each task sends one row per digest at most.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    narrow = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("bytes"))
    narrow = narrow.where((F.col("bytes") >= least_bytes) & F.col("page_id").isNotNull()).select("page_id", "digest")
    stored = narrow.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n"))
    shared = stored.where("n > 1").drop("n")
    return narrow.join(shared, "digest").where("page_id < refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, date: datetime | None = None) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives, one per task; returns their paths.

    A null page is empty, a page without a URL is named by its record id, and a page without an id is a response
    of its own. ``date`` is the capture time, by default now.
    """
    when = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream = "", None
        for batch in batches:
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if stream is None:
                    path = new_file(folder, ".warc.gz")
                    stream = open_output(path)
                    about = {"WARC-Type": "warcinfo", "WARC-Record-ID": record_id(None), "WARC-Date": when}
                    about["Content-Type"] = "application/warc-fields"
                    stream.write(_member(about, b"software: prospectlens\r\nformat: WARC File Format 1.1\r\n"))
                stream.write(page_record(page_id, url, (html or "").encode(), refers_to, when))
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    keyed = pages.withColumn("digest", F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8")))
    marked = keyed.join(revisits(pages, least_bytes), ["page_id", "digest"], "left")
    return materialize(marked.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string"), "archives")


def read_archives(archives: DataFrame) -> DataFrame:
    """Read archives back: a row per page with the size, digest and kind of its record."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows = []
                with open_sequential(path) as stream:
                    for record in records(stream):
                        if record.kind != "warcinfo":
                            rows.append(_row(record))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=PAGES)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=PAGES)

    def _row(record: Record) -> dict:
        written = record.headers.get("warc-payload-digest", "")
        known = written.lower().startswith("sha1:")
        size = record.http.get("content-length") if record.kind == "revisit" else len(record.payload)
        return {
            "page_id": page_of(record.headers["warc-record-id"]),
            "payload_bytes": None if size is None else int(size),
            "payload_digest": base64.b32decode(written[5:].upper()).hex() if known else hashlib.sha1(record.payload).hexdigest(),
            "record_type": record.kind,
            "refers_to": page_of(record.headers.get("warc-refers-to")),
        }

    PAGES = pa.schema(
        [("page_id", "int64"), ("payload_bytes", "int64"), ("payload_digest", "string"), ("record_type", "string")]
        + [("refers_to", "int64")]
    )
    spread = archives.select("path").repartition(max(1, archives.count()))
    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
    return spread.mapInArrow(read, schema)
