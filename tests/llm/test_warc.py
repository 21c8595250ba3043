"""WARC archives: exact round trips, digests and broken files."""

import base64
import gzip
import hashlib
import os

import pytest

from conftest import data_dir
from depotflow.llm import warc

SCHEMA = "page_id long, url string, html string"


def expected(rows):
    first = {}
    for page_id, _, html in rows:
        first[html or ""] = min(page_id, first.get(html or "", page_id))
    out = []
    for page_id, _, html in rows:
        payload, holder = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((page_id, len(payload), digest, "response" if holder == page_id else "revisit", None if holder == page_id else holder))
    return sorted(out, key=str)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_all_pages(spark, scale):
    root = os.path.join(data_dir(), scale)
    if not os.path.isdir(root):
        pytest.skip("no such tables")
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url", "html")
    found = warc.archived_pages(spark, root)
    assert found.where("not digest_ok").count() == 0
    assert sorted(map(tuple, found.drop("digest_ok").collect()), key=str) == expected([tuple(p) for p in pages.collect()])


def test_payloads_come_back(spark, tmp_path):
    texts = [None, "", "\0\0", "\r\n\r\nWARC/1.1\r\n", "é\U0001F600", "\x1f", "x" * (17 << 20), "twice", "twice"]
    rows = [(i, "http://a.example/\r\nX: 1" if i % 2 else None, text) for i, text in enumerate(texts)]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"))
    records = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "a")).collect()}
    assert len(records) == len(texts) and all(r.digest_ok for r in records.values())
    for i, text in enumerate(texts[2:8], 2):
        assert bytes(records[f"<urn:page:{i}>"].payload).decode() == text
    assert records["<urn:page:8>"].refers_to == "<urn:page:7>" and not records["<urn:page:8>"].payload
    for name in os.listdir(tmp_path / "a"):
        if name.startswith("part-"):
            gzip.decompress((tmp_path / "a" / name).read_bytes())


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path / "a"))
    assert warc.read_archives(spark, str(tmp_path / "a")).count() == 0


def test_broken_archives():
    """The damage is made on purpose for the test."""
    good = warc.record_bytes(1, None, b"payload", None)
    assert [r.payload for r in warc.read_records(good + good)] == [b"payload"] * 2
    plain = gzip.decompress(good)
    assert not next(warc.read_records(gzip.compress(plain.replace(b"\r\n\r\npayload", b"\r\n\r\npaylord")))).digest_ok
    for bad in (good[:-20], gzip.compress(plain[:-9]), gzip.compress(b"HTTP/1.1\r\n\r\n")):
        with pytest.raises(ValueError):
            list(warc.read_records(bad))


def test_repeated_page_ids_lose_nothing(spark, tmp_path):
    rows = [(1, None, "shared"), (2, None, "shared"), (2, None, "only here"), (2, None, "shared"), (3, None, "only here")]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"))
    records = warc.read_archives(spark, str(tmp_path / "a")).collect()
    assert len(records) == 5 and {bytes(r.payload) for r in records if r.record_type == "response"} == {b"shared", b"only here"}


def test_sizes_of_foreign_archives():
    """An invented response whose own header states a wrong length."""
    block = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\n" + b"x" * 20
    head = f"WARC/1.1\r\nWARC-Type: response\r\nContent-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n".encode()
    assert [r.payload_bytes for r in warc.read_records(gzip.compress(head + block + b"\r\n\r\n"))] == [20]
