"""Writing web pages as WARC archives and reading archives record by record.

An archive holds one gzip member per record.  The reader inflates a file bit by
bit, frames each record by its Content-Length and verifies the payload's SHA-1
digest.  Pages with equal payloads are stored once: the page with the smallest id
is a response record, the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotflow.llm.common import text_of
from depotflow.session import new_work_dir
from depotflow.sources.tables import read_table

READ_BYTES = 1 << 16
RECORDS_PER_FILE = 2000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = ("record_id string, record_type string, target_uri string, refers_to string, payload_bytes long, "
                 "payload_digest string, payload binary, digest_ok boolean")


class Record(NamedTuple):
    record_id: str
    record_type: str
    target_uri: str | None
    refers_to: str | None
    payload_bytes: int
    payload_digest: str
    payload: bytes
    digest_ok: bool


def digest_of(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member.  A revisit has the HTTP headers but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z", "Content-Type: application/http; msgtype=response",
        f"WARC-Payload-Digest: sha1:{digest_of(payload)}",
    ]
    if url:
        headers.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    headers.append(f"Content-Length: {len(block)}")
    return gzip.compress("\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=6, mtime=0)


def inflate(data: memoryview) -> Iterator[bytes]:
    """The bytes of a file of gzip members, a bounded piece at a time."""
    at = 0
    while at < len(data):
        member = zlib.decompressobj(wbits=31)
        while not member.eof:
            if at >= len(data) and not member.unconsumed_tail:
                raise ValueError("the archive ends inside a gzip member")
            piece = member.unconsumed_tail or data[at:at + READ_BYTES]
            at += 0 if member.unconsumed_tail else len(piece)
            yield member.decompress(piece, READ_BYTES)
        at -= len(member.unused_data)


class Stream:
    """Reads lines and exact lengths from an iterator of byte pieces."""

    def __init__(self, pieces: Iterator[bytes]):
        self.pieces, self.held = pieces, bytearray()

    def more(self) -> bool:
        piece = next(self.pieces, None)
        self.held += piece or b""
        return piece is not None

    def exactly(self, size: int) -> bytes:
        while len(self.held) < size:
            if not self.more():
                raise ValueError("the archive ends inside a record")
        out = bytes(self.held[:size])
        del self.held[:size]
        return out

    def headers(self) -> dict[str, str] | None:
        """The lines up to the next empty one by lower-case name, or None at the end of the file."""
        while (end := self.held.find(b"\r\n\r\n")) < 0:
            if not self.more():
                if self.held.strip():
                    raise ValueError("the archive ends inside a record's headers")
                return None
        lines = self.exactly(end + 4).decode("utf-8", "replace").strip().split("\r\n")
        pairs = (line.partition(":") for line in lines[1:])
        return {name.strip().lower(): value.strip() for name, _, value in pairs} | {"": lines[0]}


def read_records(data: bytes) -> Iterator[Record]:
    """The records of one archive, in order, with at most one of them in memory."""
    stream = Stream(inflate(memoryview(data)))
    while (headers := stream.headers()) is not None:
        if not headers[""].startswith("WARC/"):
            raise ValueError(f"not a WARC record: {headers['']!r}")
        block = stream.exactly(int(headers["content-length"]))
        stream.exactly(4)
        payload, size = block, len(block)
        kind, stated = headers.get("warc-type", ""), headers.get("warc-payload-digest", "").removeprefix("sha1:")
        if headers.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(b"\r\n\r\n")
            sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
            # Only a revisit leaves out its payload, so only there the header knows better.
            size = int(sizes[0]) if sizes and kind == "revisit" else len(payload)
        found = stated if kind == "revisit" else digest_of(payload)
        yield Record(headers.get("warc-record-id", ""), kind, headers.get("warc-target-uri"), headers.get("warc-refers-to"),
                     size, found, payload, not stated or stated == found)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives in a folder: see ``RECORD_SCHEMA``.

    Spark hands each file whole to one task, so files must be under 2 GB.  A
    payload that does not match its digest has digest_ok false; a file that
    breaks off fails the read.
    """
    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(rows: list[Record]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([r._asdict() for r in rows], schema=ARROW_SCHEMA)

        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in read_records(content.as_buffer()):
                    rows.append(record)
                    size += len(record.payload)
                    if size > 1 << 24:
                        yield batch_of(rows)
                        rows, size = [], 0
                yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD_SCHEMA)


ARROW_SCHEMA = pa.schema([
    ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()), ("refers_to", pa.string()),
    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()), ("digest_ok", pa.bool_())])


def write_archives(pages: DataFrame, path: str) -> None:
    """Write pages (page_id, url, html) as archives of up to ``RECORDS_PER_FILE`` records in a new folder.

    Other columns are ignored; a NULL html is an empty payload.  Rows that repeat
    a page_id are written one by one.

    Spark's text writer puts the files where any task's retry replaces them
    whole.  It ends every value with a separator: the zero byte that closes a gzip
    member, as the last byte of its length, which is zero for records below 16 MB.
    Longer records get an empty member behind them to end in that byte.
    """
    rows = pages.select("page_id", "url", text_of("html").alias("html"))
    digests = rows.select("page_id", F.sha2("html", 256).alias("digest"))
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = digests.join(first, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                member = record_bytes(row["page_id"], row["url"], row["html"].encode(), row["first"])
                out.append((member if member[-1] == 0 else member + gzip.compress(b"", mtime=0))[:-1])
            yield pa.record_batch([pa.array(out, pa.binary())], names=["value"])

    keyed = rows.withColumn("digest", F.sha2("html", 256)).join(revisits, ["page_id", "digest"], "left").drop("digest")
    written = keyed.mapInArrow(members, "value binary")
    written.select(F.col("value").cast("string")).write.option("lineSep", "\0").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages under ``root`` in the shared work folder and list the records read back."""
    path = new_work_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    number = lambda column: F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).cast("long")
    return read_archives(spark, path).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"), "digest_ok")
