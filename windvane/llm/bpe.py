"""Byte-pair encoding and decoding of whole texts with a stored tokenizer's vocabulary and merges.

Reads the JSON file of a tokenizer whose words end in a marker and that drops white space. Each word
becomes a doubly linked list of symbols. A priority queue holds the possible merges by rank, then by
position. A merge changes its neighbours, so entries whose symbols have changed meanwhile are
skipped when they come up. Decoding joins the vocabulary strings of the ids.

Words repeat, so every task keeps the encodings of recent words, up to a fixed number.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.arrays import release_memory
from windvane.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: Encoded words that a task keeps at most.
KEPT_WORDS = 240_000

#: Letters and numbers that Unicode added after version 16. The tokenizer takes them for symbols.
LATER_LETTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
#: Capitals of Unicode 16 and 17, first to last, with the small letter of the first. Python may not know them yet.
LATER_CAPITALS = """
1C89-1C89:1C8A A7CB-A7CB:264 A7CC-A7CC:A7CD A7CE-A7CE:A7CF A7D2-A7D2:A7D3 A7D4-A7D4:A7D5 A7DA-A7DA:A7DB A7DC-A7DC:19B
10D50-10D65:10D70 16EA0-16EB8:16EBB
"""

_ID_BITS = 32
_POSITION = (1 << _ID_BITS) - 1
_NONE = 1 << _ID_BITS


def _small_letters() -> dict[int, int]:
    out = {}
    for entry in LATER_CAPITALS.split():
        first, last, small = (int(x, 16) for x in entry.replace(":", "-").split("-"))
        out |= {c: c - first + small for c in range(first, last + 1)}
    return out


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


class WordBpe:
    """Encoder and decoder for one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self._ids: dict[str, int] = model["vocab"]
        self._end = model["end_of_word_suffix"] or ""
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._strings = {i: s for s, i in (self._ids | self._special).items()}
        self._decimals = {i: str(i) for i in self._strings}
        # A pair of ids is one number; its rank leads to the id of the merged symbol.
        self._ranks = {self._ids[a] << _ID_BITS | self._ids[b]: rank for rank, (a, b) in enumerate(model["merges"])}.get
        self._merged = [self._ids[a + b] for a, b in model["merges"]]
        self._inner, self._last = ([self._ids[c + e] for _, c in sorted(_byte_letters().items())] for e in ("", self._end))
        steps = spec["pre_tokenizer"]["pretokenizers"]
        self._words = regex.compile(next(s["pattern"]["Regex"] for s in steps if s["type"] == "Split"))
        later = "".join("-".join(chr(int(x, 16)) for x in r.split("-")) for r in LATER_LETTERS.split())
        self._small = _small_letters()
        self._later = re.compile(f"[{later}{''.join(map(chr, self._small))}]")
        # Most texts have no letter from the first of these on, which is quick to see.
        self._beyond = re.compile(f"[{later[0]}-\U0010FFFF]")
        # The same words, with letters and numbers of later versions as symbols.
        known = regex.sub(r"\\p\{[LN]\}", lambda m: f"[{m[0]}--[{later}]]", self._words.pattern)
        self._words_known = regex.compile(known, regex.V1)
        self._marks = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        self._known: dict[str, tuple[int, str, str]] = {}
        self._older: dict[str, tuple[int, str, str]] = {}

    def merge(self, word: str) -> list[int]:
        """Ids of one word: the merge of lowest rank first, the leftmost of equals."""
        data = word.encode()
        inner, ranks = self._inner, self._ranks
        symbols = [inner[b] for b in data]
        symbols[-1] = self._last[data[-1]]
        n = len(symbols)
        # The rank of the merge that starts at each symbol, or _NONE.
        rank_at = [ranks(a << _ID_BITS | b, _NONE) for a, b in zip(symbols, symbols[1:])]
        queue = [rank << _ID_BITS | k for k, rank in enumerate(rank_at) if rank < _NONE]
        if not queue:
            return symbols
        heapq.heapify(queue)
        rank_at.append(_NONE)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merged = self._merged
        while queue:
            entry = heapq.heappop(queue)
            rank, at = entry >> _ID_BITS, entry & _POSITION
            if rank_at[at] != rank:
                continue  # one of the two symbols has been merged since
            right = after[at]
            symbols[at] = joined = merged[rank]
            symbols[right] = -1
            rank_at[at] = rank_at[right] = _NONE
            after[at] = far = after[right]
            if far < n:
                before[far] = at
                rank_at[at] = rank = ranks(joined << _ID_BITS | symbols[far], _NONE)
                if rank < _NONE:
                    heapq.heappush(queue, rank << _ID_BITS | at)
            near = before[at]
            if near >= 0:
                rank_at[near] = rank = ranks(symbols[near] << _ID_BITS | joined, _NONE)
                if rank < _NONE:
                    heapq.heappush(queue, rank << _ID_BITS | near)
        return [s for s in symbols if s >= 0]

    def _encoded(self, word: str) -> tuple[int, str, str]:
        """Number of ids of a word, the ids as decimals, and their vocabulary strings."""
        found = self._older.get(word)
        if not found:
            ids = self.merge(word)
            found = (len(ids), " ".join([self._decimals[i] for i in ids]), self.decode(ids))
        if len(self._known) >= KEPT_WORDS // 2:  # words not seen for long go with the older half
            self._older, self._known = self._known, {}
        self._known[word] = found
        return found

    def _split(self, text: str) -> list[tuple[int, str, str]]:
        out = []
        for k, part in enumerate(self._marks.split(text) if self._marks else [text]):
            if k % 2:
                out.append((1, str(self._special[part]), part))
                continue
            # Letters are lowered one by one: a final capital sigma gets no special form.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            words = self._words
            if self._beyond.search(part) and self._later.search(part):
                part, words = part.translate(self._small), self._words_known
            out += [self._known.get(word) or self._encoded(word) for word in words.findall(part)]
        return out

    def encode(self, text: str) -> list[int]:
        return [int(i) for _, ids, _ in self._split(text) for i in ids.split()]

    def decode(self, ids: list[int]) -> str:
        """The vocabulary strings of the ids, joined by spaces as the tokenizer, which has no decoder
        of its own, does."""
        return " ".join([self._strings[i] for i in ids])

    def encode_and_decode(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids as decimals joined by spaces, and the decoded text."""
        parts = self._split(text)
        return sum([p[0] for p in parts]), " ".join([p[1] for p in parts]), " ".join([p[2] for p in parts])


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode(documents: DataFrame, path: str, *, digests: bool = False) -> DataFrame:
    """``documents`` (doc_id, text, ...) as token ids: doc_id, n_tokens, ids, decoded.

    ``path`` names the tokenizer file on every machine. ``ids`` holds the decimal ids joined by
    spaces. With ``digests``, the columns ids_sha256 and decoded_sha256 hold the SHA-256 in hex of
    ``ids`` and of ``decoded`` in UTF-8 instead. Null texts count as empty and have no ids. Special tokens
    written in a text become their ids. One output row per input row; other columns are left out.
    """
    names = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(path)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [bpe.encode_and_decode(t.as_py() or "") for t in part.column("text")]
                if digests:
                    rows = [(n, *(hashlib.sha256(s.encode()).hexdigest() for s in both)) for n, *both in rows]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", "n_tokens", *names])
        del bpe
        release_memory()

    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return columns.mapInArrow(run, f"doc_id bigint, n_tokens bigint, {names[0]} string, {names[1]} string")


def encode_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    return encode(read_table(spark, tables_dir, "documents"), vocabulary_path(), digests=True)
