"""Secrets in texts: credential patterns, and strings of high entropy.

Three patterns find assigned passwords and keys, cloud access keys and long hexadecimal strings.
Other secrets follow no pattern but look random. For these, a window slides over every long string
of letters, digits and key symbols. Its Shannon entropy comes from character counts that each step
updates, and the windows above the limit of their own character class form a finding, so a key
counts the same alone and behind a name or a path. What is on the allow-list, such as UUIDs and
alphabets, is not reported, but what stands beside it is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.sources.tables import read_table

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

#: Kinds of findings, in the order in which those that start together are listed.
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Character classes from the narrowest, and the bits per character from which a window is random.
CLASSES = tuple((re.compile(f"[{letters}]{{{WINDOW},}}"), bits) for letters, bits in (("0-9a-fA-F", 3.2), ("0-9A-Za-z", 3.8), ("0-9A-Za-z+/_=-", 3.9)))
#: Strings that look random but are no secrets: UUIDs, alphabets and digits in order, and samples.
ALLOWED = (
    re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", re.IGNORECASE),
    re.compile(r"abcdefghi?j?k?l?m?n?o?p?q?r?s?t?u?v?w?x?y?z?|ijklmnopq?r?s?t?u?v?w?x?y?z?|12345678|01234567", re.IGNORECASE),
    re.compile(r"example|sample|placeholder|dummy", re.IGNORECASE),
)

_CANDIDATE = CLASSES[-1][0]
_NLOGN = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 1))]


def random_spans(text: str, limit: float) -> list[tuple[int, int]]:
    """The parts of ``text`` covered by windows whose entropy is ``limit`` bits or more."""
    counts = Counter(text[:WINDOW])
    weight = sum(_NLOGN[n] for n in counts.values())
    spans: list[tuple[int, int]] = []
    for end in range(WINDOW, len(text) + 1):
        if end > WINDOW:
            old, new = text[end - WINDOW - 1], text[end - 1]
            weight -= _NLOGN[counts[old]] - _NLOGN[counts[old] - 1]
            counts[old] -= 1
            weight += _NLOGN[counts[new] + 1] - _NLOGN[counts[new]]
            counts[new] += 1
        if math.log2(WINDOW) - weight / WINDOW >= limit:
            start = end - WINDOW
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], end)
            else:
                spans.append((start, end))
    return spans


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The places that ``spans`` cover, as spans in order that neither overlap nor touch."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def random_parts(string: str) -> list[tuple[int, int]]:
    """The parts of ``string`` that look random, each stretch of a character class by its own limit."""
    spans = []
    for letters, bits in CLASSES:
        for part in letters.finditer(string):
            # Words without digits, and plain numbers, are no keys.
            if re.search("[0-9]", part[0]) and re.search("[A-Za-z]", part[0]):
                spans += [(start + part.start(), end + part.start()) for start, end in random_spans(part[0], bits)]
    return merged(spans)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """Findings as (start, index of the kind, end) in order, in code points."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known, next_known = merged((start, end) for start, _, end in found), 0
    for match in _CANDIDATE.finditer(text):
        at, stop = match.span()
        while next_known < len(known) and known[next_known][1] <= at:
            next_known += 1
        past = next_known
        while past < len(known) and known[past][0] < stop:
            past += 1
        cuts = known[next_known:past]
        cuts += [(at + m.start(), at + m.end()) for allowed in ALLOWED for m in allowed.finditer(match[0])]
        # What is reported or allowed is cut out, and the rest on either side is judged by itself.
        for a, b in [*sorted(cuts), (stop, stop)]:
            found += [(at + start, 3, at + end) for start, end in random_parts(text[at:a])]
            at = max(at, b)
    return sorted(found)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Findings in every text of ``documents`` (doc_id, text): doc_id, findings.

    ``findings`` is an array of (kind, start, end), ordered by start, then as in ``KINDS``; ``end``
    is exclusive and both count code points. Entropy findings never overlap others. It is empty for
    null texts and those without secrets. Other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t.as_py() or "")] for t in batch.column("text")
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, kind)], ["doc_id", "findings"])

    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return columns.mapInArrow(run, "doc_id bigint, findings array<struct<kind:string,start:bigint,end:bigint>>")


def scan_secrets_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of the pattern findings of every document, a digest of their places, and all findings."""

    def count(kind):
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    def listed(findings):
        return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    found = F.col("findings")
    by_pattern = F.filter(found, lambda f: f["kind"] != "entropy")
    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(found).alias("spans")
    )
