"""Web pages as WARC records in ZIP packages: a writer, and a reader that fetches byte ranges.

A package is a ZIP file whose members are stored, not compressed: ``archive/data.warc.gz`` holds the
records, each a gzip member of its own, and ``indexes/index.cdxj`` says where each record lies. The
reader finds the members through the ZIP's central directory (ZIP64 included), turns the index into
spans of neighbouring records, and reads each span by its byte range. No package is unpacked or read
as a whole, and one package's spans may go to many tasks.

Packages lie in a folder that every executor can reach. Python opens them through
``pyarrow.fs``, so the folder may be a mounted path, S3, GCS, ABFS or HDFS.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.session import scratch_path
from windvane.sources.tables import read_table

#: A package is closed once its records reach this many bytes.
PACKAGE_BYTES = 256 << 20
#: Bytes of neighbouring records that are read at once; a longer record is read by itself.
SPAN_BYTES = 8 << 20
#: Spans that a task reads.
TASK_SPANS = 4
#: Repeated payloads that are looked up in a broadcast table; beyond that, in a shuffled one.
BROADCAST_PAYLOADS = 500_000
#: A payload that more than this share of the pages have is common. There are at most 1,000 of those.
COMMON_SHARE = 1 / 1000

_RECORDS, _INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_ID = "urn:page:"
_RANGE_ROWS = 10_000


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


# --- writing ---------------------------------------------------------------------------------------


def first_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, payload) with the columns digest (SHA-1 in binary) and first: the smallest
    page_id with that payload if several pages have it and it has ``least_bytes`` or more, else null."""
    pages = pages.withColumn("digest", F.unhex(F.sha1("payload")))
    repeated = (
        pages.where(F.length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .checkpoint()
    )
    if repeated.count() <= BROADCAST_PAYLOADS:
        return pages.join(F.broadcast(repeated.drop("n")), "digest", "left")
    # Pages with a common payload are settled before the shuffle, so no key of the shuffle is hot.
    common = repeated.where(F.col("n") > pages.count() * COMMON_SHARE).select("digest", F.col("first").alias("known"))
    rest = repeated.select(F.col("digest").alias("key"), "first").hint("shuffle_hash")
    own_key = F.unhex(F.sha1(F.concat_ws(" ", F.hex("digest"), "page_id", "url").cast("binary")))
    return (
        pages.join(F.broadcast(common), "digest", "left")
        .withColumn("payload", F.when(F.col("known").isNull() | (F.col("known") == F.col("page_id")), F.col("payload")))
        .withColumn("key", F.when(F.col("known").isNull(), F.col("digest")).otherwise(own_key))
        .join(rest, "key", "left")
        .withColumn("first", F.coalesce("known", "first"))
        .drop("key", "known")
    )


def _record(page_id: int | None, url: str | None, payload: bytes, n_bytes: int, digest: bytes, first: int | None, date: str) -> bytes:
    """One WARC record. Pages that revisit another keep the HTTP header, which tells the payload's length."""
    revisit = first is not None and first != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_PAGE_ID}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": re.sub(r"[\r\n]", lambda m: f"%{ord(m[0]):02X}", url) if url else None,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
        "WARC-Refers-To": f"<{_PAGE_ID}{first}>" if revisit else None,
        "WARC-Profile": _REVISIT if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _write_package(target: str, records: Iterator[tuple[str | None, str, bytes]], date: str, package_bytes: int) -> int:
    """Write the next records (url, digest, record), one at least, to a new package; return their number."""
    store, path = _open(target)
    stamp, index, at = re.sub(r"\D", "", date)[:14], [], 0
    with store.open_output_stream(path) as file, zipfile.ZipFile(file, "w", zipfile.ZIP_STORED) as package:
        with package.open(_RECORDS, "w", force_zip64=True) as member:
            for url, digest, record in records:
                packer = zlib.compressobj(1, zlib.DEFLATED, 16 + zlib.MAX_WBITS)
                packed = packer.compress(record) + packer.flush()
                member.write(packed)
                place = {"url": url, "digest": digest, "filename": _RECORDS, "offset": str(at), "length": str(len(packed))}
                index.append(f"{re.sub(r'\s', '', url or '') or '-'} {stamp} {json.dumps(place)}\n")
                at += len(packed)
                if at >= package_bytes:
                    break
        package.writestr(_INDEX, "".join(index))
    return len(index)


def write_packages(pages: DataFrame, folder: str, *, least_bytes: int = 0, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html, ...) as packages under ``folder``: rows (path, records).

    Each page becomes one record with its html in UTF-8 as payload; null counts as empty. Of the pages
    with equal payloads of ``least_bytes`` or more, the one with the smallest page_id is a response and
    the others revisit it without storing the payload again. Rows repeated under that page_id are
    responses too. Pages without a url have a record without an address, and pages without a page_id
    never come first. Other columns are ignored.

    A task that is repeated writes new packages. Only those of the finished attempt are in the result,
    which is also stored as a table in ``folder``.
    """
    spark = pages.sparkSession
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    content = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), content.alias("payload"))
    rows = first_pages(rows.withColumn("n_bytes", F.length("payload")), least_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[tuple[str | None, str, bytes]]:
            for batch in batches:
                for k in range(batch.num_rows):
                    row = {name: batch.column(name)[k].as_py() for name in ("page_id", "url", "payload", "n_bytes", "digest", "first")}
                    yield row["url"], "sha1:" + base64.b32encode(row["digest"]).decode(), _record(**row, date=date)

        waiting = records()
        for first in waiting:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            n = _write_package(path, itertools.chain([first], waiting), date, package_bytes)
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    store, path = _open(folder)
    store.create_dir(path, recursive=True)
    rows.select("page_id", "url", "payload", "n_bytes", "digest", "first").mapInArrow(write, "path string, records bigint").write.parquet(f"{folder}/packages")
    return spark.read.schema("path string, records bigint").parquet(f"{folder}/packages")


# --- reading ---------------------------------------------------------------------------------------


class Member(NamedTuple):
    """A stored member of a ZIP file: its name, and the place of its bytes in the file."""

    name: str
    start: int
    size: int


def _directory_place(file: pa.NativeFile) -> tuple[int, int]:
    """Where the central directory starts, and its size."""
    size = file.size()
    tail_start = max(0, size - (1 << 16) - 22 - 20)  # the longest comment, the end record, the ZIP64 locator
    tail = file.read_at(size - tail_start, tail_start)
    at = len(tail)
    while (at := tail.rfind(b"PK\5\6", 0, at)) >= 0:
        if at + 22 <= len(tail) and at + 22 + struct.unpack_from("<H", tail, at + 20)[0] == len(tail):
            break
    if at < 0:
        raise ValueError("not a ZIP file: it has no end record")
    length, start = struct.unpack_from("<LL", tail, at + 12)
    if at >= 20 and tail[at - 20 : at - 16] == b"PK\6\7":
        (end64,) = struct.unpack_from("<Q", tail, at - 12)
        head = file.read_at(56, end64)
        if head[:4] != b"PK\6\6":
            raise ValueError("damaged ZIP file: its ZIP64 end record is missing")
        length, start = struct.unpack_from("<QQ", head, 40)
    return start, length


def stored_members(file: pa.NativeFile) -> list[Member]:
    """The members of a ZIP file that are stored as they are, from its central directory."""
    start, length = _directory_place(file)
    directory, at, found = file.read_at(length, start), 0, []
    while at + 46 <= len(directory) and directory[at : at + 4] == b"PK\1\2":
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, size, n_name, n_extra, n_comment = struct.unpack_from("<LLHHH", directory, at + 20)
        (header,) = struct.unpack_from("<L", directory, at + 42)
        name = directory[at + 46 : at + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<HH", extra)
            if kind == 1:  # ZIP64: 8 bytes for each of these numbers that does not fit 4, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                size, packed, header = (next(wide) if v == 0xFFFFFFFF else v for v in (size, packed, header))
            extra = extra[4 + n :]
        if method == 0 and not flags & 1:
            n_name_here, n_extra_here = struct.unpack_from("<HH", file.read_at(30, header), 26)
            found.append(Member(name, header + 30 + n_name_here + n_extra_here, size))
        at += 46 + n_name + n_extra + n_comment
    return found


def _walk(file: pa.NativeFile, member: Member) -> Iterator[tuple[int, int]]:
    """Places of the records of a member without an index, found by passing through them."""
    at, end = member.start, member.start + member.size
    while at < end:
        here = at
        if file.read_at(2, at) == b"\x1f\x8b":
            unpacker = zlib.decompressobj(16 + zlib.MAX_WBITS)
            while not unpacker.eof and at < end:
                data = file.read_at(min(1 << 20, end - at), at)
                at += len(data)
                while data and not unpacker.eof:
                    unpacker.decompress(data, 1 << 20)
                    data = unpacker.unconsumed_tail
            at -= len(unpacker.unused_data)
        else:
            head = file.read_at(min(1 << 16, end - at), at)
            stop = head.find(b"\r\n\r\n")
            length = re.search(rb"(?im)^content-length:\s*(\d+)", head[: stop + 2])
            if stop < 0 or not length:
                raise ValueError(f"damaged record at byte {at}")
            at += stop + 4 + int(length[1]) + 4
        yield here, at - here


def _indexed(file: pa.NativeFile, index: Member, archives: dict[str, Member]) -> Iterator[tuple[int, int]]:
    """Places of the records that an index names."""
    data = file.read_at(index.size, index.start)
    for line in (gzip.decompress(data) if index.name.endswith(".gz") else data).split(b"\n"):
        if b"{" in line:
            entry = json.loads(line[line.index(b"{") :])
            archive = archives.get(entry["filename"]) or archives.get("archive/" + entry["filename"])
            if archive:
                yield archive.start + int(entry["offset"]), int(entry["length"])


def record_places(file: pa.NativeFile) -> list[tuple[int, int]]:
    """Start and length of every record of a package, in file order."""
    members = stored_members(file)
    archives = {m.name: m for m in members if re.search(r"\.warc(\.gz)?$", m.name)}
    places = {p for m in members if re.search(r"\.cdxj?(\.gz)?$", m.name) for p in _indexed(file, m, archives)}
    for archive in archives.values():
        if not any(archive.start <= start < archive.start + archive.size for start, _ in places):
            places.update(_walk(file, archive))
    return sorted(places)


def _spans(places: list[tuple[int, int]], span_bytes: int) -> Iterator[list[tuple[int, int]]]:
    span: list[tuple[int, int]] = []
    for start, length in places:
        if span and (start + length - span[0][0] > span_bytes or len(span) == _RANGE_ROWS):
            yield span
            span = []
        span.append((start, length))
    if span:
        yield span


def parse_record(data: bytes) -> dict:
    """The fields of one WARC record, packed or not; field names are in lower case."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    block = rest[: int(fields.get("content-length", len(rest)))]
    kind, digest = fields.get("warc-type"), fields.get("warc-payload-digest")
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    n_bytes = len(payload)
    if kind == "revisit":
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        n_bytes, payload = int(length[1]) if length else None, None
    return {
        "record_id": fields.get("warc-record-id", "").strip("<>") or None,
        "record_type": kind,
        "target_uri": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "payload_digest": digest.removeprefix("sha1:") if digest else None,
        "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
        "payload_bytes": n_bytes,
        "intact": base64.b32encode(hashlib.sha1(payload).digest()).decode() == digest[5:] if payload is not None and (digest or "").startswith("sha1:") else None,
        "payload": payload,
    }


_COLUMNS = (
    "record_id string, record_type string, target_uri string, date string, payload_digest string, refers_to string, "
    "payload_bytes bigint, intact boolean, payload binary"
)


def read_packages(packages: DataFrame, *, payloads: bool = True, span_bytes: int = SPAN_BYTES) -> DataFrame:
    """All records of the ZIP packages at ``packages.path``, one row each.

    Columns: record_id, record_type, target_uri, date, payload_digest (SHA-1 in base32), refers_to (for
    revisits, the record_id of the response), payload_bytes (of the full payload, for revisits too),
    intact (whether a response's payload has its digest; null if it has none) and payload (null for
    revisits; left out without ``payloads``). Missing fields are null.

    Paths of stored packages come from
    ``spark.read.format("binaryFile").load(folder).select("path")``, which reads no content. Members that
    are compressed in the ZIP are skipped. Archives without an index are passed through once to find
    their records. A file that is no ZIP raises an error.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for uri in batch.column("path").to_pylist():
                store, path = _open(uri)
                with store.open_input_file(path) as file:
                    spans = list(_spans(record_places(file), span_bytes))
                for span in spans:
                    starts, lengths = zip(*span)
                    schema = pa.schema([("path", pa.string()), ("starts", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64()))])
                    yield pa.RecordBatch.from_pydict({"path": [uri], "starts": [starts], "lengths": [lengths]}, schema)

    columns = _COLUMNS if payloads else _COLUMNS.rpartition(",")[0]
    names = [c.split()[0] for c in columns.split(",")]
    kinds = {"string": pa.string(), "bigint": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary()}
    schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in columns.split(",")])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in batch.to_pylist():
                store, path = _open(span["path"])
                begin, end = span["starts"][0], span["starts"][-1] + span["lengths"][-1]
                with store.open_input_file(path) as file:
                    data = memoryview(file.read_at(end - begin, begin))
                rows: list[dict] = []
                waiting = 0
                for start, length in zip(span["starts"], span["lengths"]):
                    record = parse_record(bytes(data[start - begin : start - begin + length]))
                    rows.append({name: record[name] for name in names})
                    waiting += record["payload_bytes"] or 0
                    if waiting >= span_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, waiting = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)

    spans = packages.select("path").mapInArrow(locate, "path string, starts array<bigint>, lengths array<bigint>")
    # Spans are short rows with much work behind them, so their number sets the number of tasks.
    spans = spans.checkpoint()
    return spans.repartition(max(1, spans.count() // TASK_SPANS)).mapInArrow(fetch, columns)


def archived_pages(pages: DataFrame, folder: str, *, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as packages under ``folder`` and read their records back:
    page_id, payload_bytes, payload_digest, record_type, refers_to, intact."""
    records = read_packages(write_packages(pages, folder, least_bytes=least_bytes), payloads=False)

    def page(record_id: str) -> Column:
        return F.substring(record_id, len(_PAGE_ID) + 1, 20).try_cast("bigint").alias("page_id" if record_id == "record_id" else record_id)

    return records.select(page("record_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to"), "intact")


def archived_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored page as the archives return it: its payload's length and digest, and whether its
    record holds the payload or refers to an earlier page with the same one."""
    return archived_pages(read_table(spark, tables_dir, "pages"), scratch_path(spark, "archives"))
