"""Text as numpy arrays: the vectorised steps that the operators share inside Spark tasks.

All functions take an Arrow string array and work on its UTF-8 bytes at once, without a Python loop
over rows. Nulls count as empty text. Callers cut large batches with :func:`slices` first, so that
the temporary arrays stay small whatever the length of the texts.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once. A longer text forms a slice of its own.
SLICE_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of at most ``max_bytes`` of text in ``column``, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        base = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, base + max_bytes, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def release_memory() -> None:
    """Give memory that a task no longer uses back to the system. Python workers wait for further
    tasks, and would hold it meanwhile."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts one after another, and the ``len(texts) + 1`` limits between them."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, limits, data = texts.buffers()
    offsets = np.frombuffer(limits, np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    if data is None or offsets[0] == offsets[-1]:
        return np.empty(0, np.uint8), np.zeros(len(offsets), np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers whose output bits all depend on all input bits."""
    x = x.astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(n: int, stream: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit numbers; each ``stream`` gives others."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(stream << 32))


_BYTE = seeds(256, 1)
_BASE = 0x5851F42D4C957F2D


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> np.ndarray:
    factors = np.full(size, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


def _powers_to(n: int, base: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64; short tables are kept, long ones are not."""
    kept = SLICE_BYTES + SLICE_BYTES // 8  # lower-casing can lengthen a slice a little
    return _powers(kept, base)[:n] if n <= kept else _powers.__wrapped__(n, base)


class SpanHashes:
    """Hashes of any byte spans of one piece of text, from a single pass over its bytes.

    Equal spans have equal hashes wherever they stand: prefix sums of a polynomial in the bytes give
    each span's value, and the inverse power of its start removes the position.
    """

    def __init__(self, data: np.ndarray):
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * _powers_to(len(data), _BASE), out=self._sums[1:])
        self._back = _powers_to(len(data) + 1, pow(_BASE, -1, 1 << 64))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._back[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, that is runs of bytes other than ASCII white space: their starts, their ends, and the
    limits between the words of one text and the next."""
    inside = ~_SPACE[data]
    limit = np.zeros(len(data) + 1, bool)
    limit[offsets] = True
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    starts = np.flatnonzero(inside & (limit[:-1] | ~before))
    ends = np.flatnonzero(inside & (limit[1:] | ~after)) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, repeats included, and the limits between the texts.

    A text of one to ``width - 1`` words has one shingle of all its words; a text without words has
    none.
    """
    data, offsets = utf8(texts)
    starts, ends, limits = word_spans(data, offsets)
    words = SpanHashes(data).of(starts, ends)
    counts = np.diff(limits)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(limits[:-1] - out[:-1], made) + np.arange(out[-1])
    stop = np.repeat(limits[1:], made)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    total = np.zeros(len(first), np.uint64)
    for k in range(width):
        word = padded[first + k]
        word[first + k >= stop] = 0
        total = total * np.uint64(_BASE) + word
    return mix(total), out


def letters_only(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """:func:`utf8` of the lower-cased texts, with a space for every ASCII character but letters."""
    data, offsets = utf8(pc.utf8_lower(pc.fill_null(texts, "")))
    return np.where((data >= 128) | ((data >= 97) & (data <= 122)), data, np.uint8(32)), offsets
