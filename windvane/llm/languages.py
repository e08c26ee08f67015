"""Language identification of texts that may mix languages.

Counts of letter trigrams in labelled documents give each language's trigram probabilities. A text
is a mixture of languages: expectation-maximisation estimates the share of each. More languages
always fit a little better, so a set of languages is chosen by its likelihood less a penalty for
every language in it. The prediction is the language with the largest share.

Trigrams are taken from the UTF-8 bytes of the lower-cased text and hashed to a table of fixed size,
so the model has one row of that size per language whatever the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.arrays import letters_only, slices
from windvane.llm.folds import held_out
from windvane.sources.tables import read_table

#: Trigram table entries per language; a power of 2.
TABLE = 1 << 15
#: Log-likelihood that one more language must add, for each trigram kind in the text, and at least.
PENALTY = 0.02
LEAST_PENALTY = 6.0
ROUNDS = 12
UNKNOWN = "und"

_SMOOTHING = 0.5


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table entries of all trigrams with a letter in them, and the text that each is from."""
    data, offsets = letters_only(texts)
    if len(data) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.int64), np.diff(offsets))
    a, b, c = data[:-2].astype(np.uint32), data[1:-1].astype(np.uint32), data[2:].astype(np.uint32)
    # Two spaces in a row say nothing, and a trigram must not cross from one text to the next.
    good = (text[:-2] == text[2:]) & ~((b == 32) & ((a == 32) | (c == 32)))
    code = ((a << 16 | b << 8 | c) * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE.bit_length() + 1)
    return code[good].astype(np.int64), text[:-2][good]


def trigram_counts(labelled: DataFrame) -> DataFrame:
    """Trigram counts over all texts of ``labelled`` (lang, text): rows (lang, entry, n).

    Every task sums its own texts first, so what it sends is bounded by the table size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for whole in batches:
            for batch in slices(whole, "text"):
                entries, text = trigrams(batch.column("text"))
                langs = np.array(batch.column("lang").to_pylist(), object)
                for lang in dict.fromkeys(langs):
                    own = entries[(langs == lang)[text]]
                    totals[lang] = totals.get(lang, 0) + np.bincount(own, minlength=TABLE)
        for lang, total in totals.items():
            some = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(some), pa.string()), pa.array(some), pa.array(total[some])], ["lang", "entry", "n"])

    counted = labelled.select("lang", "text").mapInArrow(count, "lang string, entry bigint, n bigint")
    return counted.groupBy("lang", "entry").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the probability of each table entry in each (language, entry).

    ``labelled`` has the columns lang (not null) and text. The model holds ``TABLE`` numbers for each
    language, and only that reaches the driver.
    """
    rows = trigram_counts(labelled).toPandas()
    langs = sorted(rows.lang.unique())
    counts = np.full((len(langs), TABLE), _SMOOTHING)
    counts[[langs.index(x) for x in rows.lang], rows.entry.to_numpy(np.int64)] += rows.n.to_numpy(float)
    return langs, (counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _mixture(chance: np.ndarray, n: np.ndarray, first: np.ndarray, text: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and their log-likelihood.

    ``chance`` (languages x trigram kinds) and ``n`` hold the probabilities of a trigram kind and its
    count, ``text`` its text, and ``first`` where each text begins. Shares and ``allowed`` are
    languages x texts.
    """
    share = allowed / allowed.sum(axis=0)
    total = np.add.reduceat(n, first)
    for _ in range(ROUNDS if (allowed.sum(axis=0) > 1).any() else 0):
        part = chance * share[:, text]
        part *= n / part.sum(axis=0)
        share = np.add.reduceat(part, first, axis=1) / total
    return share, np.add.reduceat(n * np.log((chance * share[:, text]).sum(axis=0)), first)


def proportions(texts: pa.Array, table: np.ndarray) -> np.ndarray:
    """Share of each language (rows of ``table``) in each text; zeros for texts without trigrams."""
    out = np.zeros((len(texts), len(table)))
    entries, text = trigrams(texts)
    if not len(entries) or not len(table):
        return out
    kinds, n = np.unique(text * TABLE + entries, return_counts=True)
    text, entries = kinds // TABLE, kinds % TABLE
    rows, first = np.unique(text, return_index=True)
    sizes = np.diff(np.append(first, len(text)))
    text = np.repeat(np.arange(len(rows)), sizes)
    chance, n = table[:, entries], n.astype(table.dtype)
    penalty = np.maximum(LEAST_PENALTY, PENALTY * sizes)
    full = _mixture(chance, n, first, text, np.ones((len(table), len(rows)), table.dtype))
    rank = np.argsort(np.argsort(-full[0], axis=0, kind="stable"), axis=0)
    best, value = None, None
    going = np.arange(len(rows))  # texts for which a further language may still pay
    for size in range(1, len(table) + 1):
        if size == len(table):
            share, fitted = full[0][:, going], full[1][going]
        else:
            inside = np.repeat(np.isin(np.arange(len(rows)), going), sizes)
            kept = np.repeat(np.arange(len(going)), sizes[going])
            start = np.cumsum(sizes[going]) - sizes[going]
            share, fitted = _mixture(chance[:, inside], n[inside], start, kept, (rank[:, going] < size).astype(table.dtype))
        fitted = fitted - size * penalty[going]
        if best is None:
            best, value = share, fitted
            continue
        better = fitted > value[going]
        going = going[better]
        best[:, going], value[going] = share[:, better], fitted[better]
        if not len(going):
            break
    out[rows] = best.T
    return out


def identify_languages(documents: DataFrame, langs: list[str], table: np.ndarray) -> DataFrame:
    """Language of every text of ``documents`` (doc_id, text) by a model from :func:`fit`.

    Returns doc_id, lang_pred, score (the share of that language in the text, 0 to 1) and shares (a
    map of the languages found to their shares). Texts that are null or have no letter get
    ``UNKNOWN``, score 0 and no shares; so do all texts if the model knows no language. A text too
    short for a trigram gets the first language. Other columns are left out.
    """
    model = documents.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                shares = proportions(batch.column("text"), model.value)
                lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool) & bool(langs)
                top = shares.argmax(axis=1) if langs else np.zeros(len(shares), int)
                score = np.where(lettered, shares[np.arange(len(shares)), top] if langs else 0.0, 0.0)
                pred = [langs[k] if known else UNKNOWN for k, known in zip(top, lettered)]
                found = [[(langs[k], row[k]) for k in np.flatnonzero(row)] if known else [] for row, known in zip(shares, lettered)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(pred, pa.string()), pa.array(np.clip(score, 0.0, 1.0)), pa.array(found, pa.map_(pa.string(), pa.float64()))],
                    ["doc_id", "lang_pred", "score", "shares"],
                )

    columns = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return columns.mapInArrow(run, "doc_id bigint, lang_pred string, score double, shares map<string,double>")


def identify_languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model of the documents that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    langs, table = fit(documents.where(~held_out() & F.col("lang").isNotNull()))
    return identify_languages(documents, langs, table).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "shares")
