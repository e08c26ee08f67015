"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one would give other tokens at their borders. So each text is encoded once,
every token gets the span of characters that it stands for, and an interval join assigns the tokens
to sections. A token that crosses a border goes to one section by a stated rule, so the counts of a
document's sections add up to the tokens that lie in any of them.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.arrays import slices
from windvane.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: "first": a token counts where its first character lies. "most": where most of its bytes lie, the
#: earlier section of equals.
RULES = ("first", "most")

_ENCODED_BYTES = 1 << 19


def lines(text: bytes) -> np.ndarray:
    """Lines of a UTF-8 text as byte spans, each with its line end; one empty line for an empty text."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    limits = np.unique(np.concatenate([[0], ends, [len(text)]]))
    return np.stack([limits[:-1], limits[1:]], axis=1) if len(text) else np.zeros((1, 2), np.int64)


@lru_cache(maxsize=2)
def _tokenizer(path: str):
    """A byte-level tokenizer, and the bytes that each of its tokens stands for, counted."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    sizes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab().items():
        sizes[number] = len(token)  # byte-level vocabularies write each byte as one letter
    return tokenizer, sizes


def assign(ends: np.ndarray, sections: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens in each section. ``ends`` holds where each token ends, the next one begins there;
    ``sections`` holds spans in order that don't overlap. Tokens outside all sections don't count."""
    starts = np.concatenate([[0], ends[:-1]])
    at = np.searchsorted(sections[:, 0], starts, "right") - 1
    if rule == "most":
        # Only the sections from the token's first byte to its last can hold most of it.
        best = np.where(at >= 0, np.minimum(sections[at, 1], ends) - starts, 0)
        last = np.searchsorted(sections[:, 0], ends, "left") - 1
        for token in np.flatnonzero(last > at):
            for section in range(at[token] + 1, last[token] + 1):
                share = min(sections[section, 1], ends[token]) - sections[section, 0]
                if share > best[token]:
                    at[token], best[token] = section, share
        inside = best > 0
    else:
        inside = (at >= 0) & (starts < sections[at, 1])
    return np.bincount(at[inside], minlength=len(sections))


def count_section_tokens(
    documents: DataFrame, path: str, *, sections: Callable[[bytes], np.ndarray] = lines, rule: str = "first"
) -> DataFrame:
    """Tokens in every section of ``documents`` (doc_id, text): doc_id, section, start, end, n_tokens.

    ``path`` names the file of a byte-level tokenizer on every machine. ``sections`` gives the spans
    of a text's sections in UTF-8 bytes, in order and without overlap, on character borders; by
    default each line is one. ``section`` counts from 0; ``start`` and ``end`` (exclusive) count code
    points. Null texts count as empty. Other columns are left out.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}, not {rule!r}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, sizes = _tokenizer(path)
        for whole in batches:
            for batch in slices(whole, "text", _ENCODED_BYTES):
                texts = [t or "" for t in batch.column("text").to_pylist()]
                found = []
                for text, encoded in zip(texts, tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
                    data = text.encode()
                    spans = sections(data)
                    ends = np.cumsum(sizes[np.array(encoded.ids, np.int64)])
                    chars = np.concatenate([[0], np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)])
                    found.append((np.arange(len(spans)), chars[spans[:, 0]], chars[spans[:, 1]], assign(ends, spans, rule)))
                ids = batch.column("doc_id").take(pa.array(np.repeat(np.arange(len(found)), [len(f[0]) for f in found])))
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found)]
                yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "section", "start", "end", "n_tokens"])

    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    return columns.mapInArrow(run, "doc_id bigint, section bigint, start bigint, end bigint, n_tokens bigint")


def count_section_tokens_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens in every line of every document."""
    return count_section_tokens(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
