"""Document fingerprints by winnowing.

Every run of ``GRAM`` characters has a rolling hash. From each ``WINDOW`` consecutive hashes the
smallest is chosen, the rightmost of equals, and kept with its position. Two texts that share a
passage of ``GRAM + WINDOW - 1`` characters therefore share a chosen hash, and the positions tell
where the passage stands in either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from windvane.llm.arrays import SLICE_BYTES, SpanHashes, slices, utf8

GRAM = 20
WINDOW = 45

_ENTRY = np.dtype([("hash", "<u4"), ("position", "<u4")])


def _lowest(hashes: np.ndarray, window: int) -> np.ndarray:
    """For each run of ``window`` hashes where the smallest stands, the rightmost of equals."""
    at, span = np.arange(len(hashes)), 1
    while span < window:
        step = min(span, window - span)
        left, right = at[: len(at) - step], at[step:]
        at = np.where(hashes[right] <= hashes[left], right, left)
        span += step
    return at


def winnow(texts: pa.Array, gram: int = GRAM, window: int = WINDOW) -> list[np.ndarray]:
    """Chosen hashes of each text with their positions in code points, in order.

    Texts shorter than a window choose one hash from all they have, and texts shorter than ``gram``
    have the hash of the whole text. Null and empty texts have none.
    """
    data, offsets = utf8(texts)
    chars = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))  # where each character starts
    limits = np.searchsorted(chars[:-1], offsets)
    length = np.diff(limits)
    spans = SpanHashes(data)
    grams = (spans.of(chars[: max(0, len(chars) - gram)], chars[gram:]) >> np.uint64(32)).astype(np.uint32)
    chosen = []
    if len(grams) >= window:
        text = np.repeat(np.arange(len(length)), length)
        inside = text[: len(grams) - window + 1] == text[window + gram - 2 : len(grams) + gram - 1]
        chosen = np.unique(_lowest(grams, window)[inside])
    edges = np.searchsorted(chosen, limits)
    out = []
    for k, (start, size) in enumerate(zip(limits[:-1], length)):
        if size >= gram + window - 1:
            at = chosen[edges[k] : edges[k + 1]]
            hashes = grams[at]
        elif size >= gram:
            own = grams[start : start + size - gram + 1]
            at = start + np.flatnonzero(own == own.min())[-1:]
            hashes = grams[at]
        else:
            at = np.arange(start, start + min(size, 1))
            hashes = (spans.of(chars[at], chars[at + size]) >> np.uint64(32)).astype(np.uint32)
        entries = np.empty(len(at), _ENTRY)
        entries["hash"], entries["position"] = hashes, at - start
        out.append(entries)
    return out


def fingerprint(text: str | Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint of a text column: for each chosen hash four bytes of hash and four of position,
    little-endian, in order of position. Null and empty texts have an empty fingerprint."""

    @F.arrow_udf(BinaryType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SLICE_BYTES // 2):
            found += [entries.tobytes() for entries in winnow(part.column("text"), gram, window)]
        return pa.array(found, pa.binary())

    return fingerprints(text)


def shared_part(left: np.ndarray, right: np.ndarray) -> float:
    """Jaccard similarity of the hashes of two fingerprints from :func:`winnow`; 1 for two empty ones."""
    a, b = np.unique(left["hash"]), np.unique(right["hash"])
    both = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def likeness(left: str | Column, right: str | Column) -> Column:
    """:func:`shared_part` of two fingerprint columns; null counts as empty."""

    @F.arrow_udf(DoubleType())
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = ([np.frombuffer(x.as_py() or b"", _ENTRY) for x in side] for side in (left, right))
        return pa.array([shared_part(a, b) for a, b in zip(*sides)], pa.float64())

    return compare(left, right)
