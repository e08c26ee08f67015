"""Web archives: round trips through written packages, and ZIP files of other makers. All pages are made up."""

import base64
import gzip
import hashlib
import io
import zipfile

import pyarrow as pa
import pytest

from windvane.llm import web_archives
from windvane.llm.web_archives import archived_pages, parse_record, read_packages, record_places, stored_members, write_packages

PAGES = [
    (5, "http://a.example/5", "<p>same</p>"),
    (2, "http://a.example/2", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (1, "http://a.example/1", None),
    (7, "http://a.example/\r\n7", ""),
    (3, "", "Côte\r\n\r\nWARC/1.1\r\n𝄞"),
    (None, "http://a.example/none", "<p>same</p>"),
    (8, "http://a.example/8", "x" * 300_000),
    (8, "http://a.example/8", "x" * 300_000),
    (4, "http://a.example/4", "only one"),
]


def table(spark, rows):
    return spark.createDataFrame([(*r, "zz", b"0") for r in rows], "page_id bigint, url string, html string, digest string, first binary")


def expected(rows, least_bytes=0):
    out = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        same = [p for p, _, h in rows if (h or "").encode() == payload and p is not None]
        first = min(same) if same and len(payload) >= least_bytes else page_id
        repeat = first is not None and first != page_id
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        out.append((page_id, len(payload), digest, "revisit" if repeat else "response", first if repeat else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("broadcast_payloads, least_bytes", [(500_000, 0), (0, 0), (500_000, 5)])
def test_pages_come_back_from_archives(spark, tmp_path, monkeypatch, broadcast_payloads, least_bytes):
    monkeypatch.setattr(web_archives, "BROADCAST_PAYLOADS", broadcast_payloads)
    found = archived_pages(table(spark, PAGES), f"file://{tmp_path}/archives", least_bytes=least_bytes).collect()
    assert sorted([tuple(r)[:5] for r in found], key=str) == expected(PAGES, least_bytes)
    assert all(r.intact is (None if r.record_type == "revisit" else True) for r in found)


def test_payloads_and_addresses_come_back_in_small_packages_and_spans(spark, tmp_path):
    packages = write_packages(table(spark, PAGES).coalesce(1), str(tmp_path), package_bytes=600)
    assert packages.count() > 1 and packages.groupBy().sum("records").first()[0] == len(PAGES)
    listed = spark.read.format("binaryFile").option("pathGlobFilter", "*.wacz").load(str(tmp_path)).select("path")
    records = read_packages(listed, span_bytes=400).collect()
    payloads = {r.record_id: bytes(r.payload).decode() for r in records if r.record_type == "response"}
    assert payloads["urn:page:3"] == PAGES[5][2] and payloads["urn:page:8"] == "x" * 300_000
    assert {r.target_uri for r in records} == {u.replace("\r\n", "%0D%0A") if u else None for _, u, _ in PAGES}


def test_empty_table(spark, tmp_path):
    assert archived_pages(table(spark, []), f"{tmp_path}/none").collect() == []


def record(text, packed):
    data = f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {len(text)}\r\n\r\n{text}\r\n\r\n".encode()
    return gzip.compress(data) if packed else data


@pytest.mark.parametrize("zip64", [False, True])
@pytest.mark.parametrize("packed", [False, True])
def test_foreign_packages_without_index(monkeypatch, zip64, packed):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    texts = ["one", "two\r\n\r\n", "", "x" * 70_000]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.writestr("pages/pages.jsonl", "squeezed " * 50, zipfile.ZIP_DEFLATED)
        package.writestr("archive/a.warc" + ".gz" * packed, b"".join(record(t, packed) for t in texts))
        package.comment = b"PK\5\6 is no end record here"
    data = buffer.getvalue()
    assert (b"PK\6\6" in data) is zip64
    file = pa.BufferReader(data)
    assert [m.name for m in stored_members(file)] == ["archive/a.warc" + ".gz" * packed]
    found = [parse_record(data[start : start + length]) for start, length in record_places(file)]
    assert [r["payload"].decode() for r in found] == texts


def test_a_file_that_is_no_package():
    with pytest.raises(ValueError, match="not a ZIP file"):
        stored_members(pa.BufferReader(b"nothing"))
