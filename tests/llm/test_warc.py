"""WARC archives of our own and of others. All pages are made up."""

from __future__ import annotations

import gzip
import re
import tempfile
from pathlib import Path

import pytest

from tillroll.llm import warc

PAGES = "page_id bigint, url string, html string, name string, row int"


def _folder() -> Path:
    return Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _record(version: str, number: int, kind: str, block: bytes) -> bytes:
    head = f"WARC/{version}\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{number}>\r\nContent-Length: {len(block)}\r\n\r\n"
    return head.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("version", ["1.0", "1.1"])
def test_archives_of_other_writers(spark, version):
    blocks = [b"software: x\r\n", b"HTTP/1.1 200 OK\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n", b"\r\n\r\r\n" * 3 + b"\n"]
    records = [_record(version, i, k, b) for i, (k, b) in enumerate(zip(["warcinfo", "response", "resource"], blocks, strict=True))]
    folder = _folder()
    (folder / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (folder / "b.warc").write_bytes(b"".join(records))
    found = [(r.record_id, r.record_type, bytes(r.block)) for r in warc.read_records(spark, str(folder)).collect()]
    expected = [(f"urn:uuid:{i}", k, b) for i, (k, b) in enumerate(zip(["warcinfo", "response", "resource"], blocks, strict=True))]
    assert sorted(found) == sorted(expected * 2)


def test_revisits_name_records_that_exist(spark):
    long = "Long text \r\n\r\n WARC/1.1\r\n ü" * 2000
    rows = [(5, "u", long), (3, "u v", long), (9, None, "short"), (9, None, "short"), (10, "w", "short"), (11, "x", None), (None, "y", ""), (12, "z", "own")]
    folder = str(_folder() / "archive")
    warc.write_archive(spark.createDataFrame([(*r, "n", 1) for r in rows], PAGES).repartition(3), folder)
    text = b"".join(gzip.decompress(p.read_bytes()) for p in Path(folder).glob("*.gz"))
    ids = re.findall(rb"\r\nWARC-Record-ID: <(urn:page[^>]*)>", text)
    named = set(re.findall(rb"\r\nWARC-Refers-To: <([^>]*)>", text)) | set(re.findall(rb"\r\nWARC-Segment-Origin-ID: <([^>]*)>", text))
    assert len(ids) == len(set(ids)) and named and named <= set(ids)
    assert text.count(b"WARC-Type: continuation") >= 5
    found = sorted((r.page_id is None, r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archive(spark, folder).collect())
    size = len(long.encode())
    assert found == [
        (False, 3, "response", None, size), (False, 5, "revisit", 3, size), (False, 9, "response", None, 5), (False, 9, "response", None, 5),
        (False, 10, "revisit", 9, 5), (False, 11, "response", None, 0), (False, 12, "response", None, 3), (True, None, "revisit", 11, 0),
    ]


def test_no_pages(spark):
    folder = str(_folder() / "archive")
    warc.write_archive(spark.createDataFrame([], PAGES), folder)
    assert warc.read_archive(spark, folder).count() == 0
