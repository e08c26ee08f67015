"""Toxicity scores by non-negative positive-unlabelled learning.

Moderators confirm toxic documents, but nobody has read all others, so the classifier learns from
confirmed toxic examples and from unlabelled text that holds some toxic documents too. Given the
share of toxic text (the class prior), the risk on clean text is the risk of calling unlabelled text
toxic, less the part of it that toxic text causes. That estimate must not turn negative: where it
does, the step goes the other way, which keeps the classifier from learning its examples by heart.

The features of a text are its words, the beginnings of its words, and which of these it repeats,
hashed to 32 bits. A logistic model in numpy weighs those whose frequency differs most between the two samples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from windvane.llm.arrays import SpanHashes, letters_only, mix, release_memory, slices, word_spans
from windvane.llm.folds import held_out
from windvane.sources.tables import read_table

#: Bounds of the samples that the model is fitted on, in documents. Scores cover all documents.
TOXIC_EXAMPLES = 3000
UNLABELLED_EXAMPLES = 6000
#: Most features, the texts that must have one, and the standard errors by which its frequency differs.
FEATURES = 4096
LEAST_TEXTS = 4
CONTRAST = 6.0
THRESHOLD = 0.3

_BEGINNINGS = (4, 5, 7)  # bytes
_TIMES = 3
_SLOTS = 20
_STEPS = 400
_PENALTY = 1e-3


@dataclass
class Model:
    """A logistic model over hashed features; without features it gives every text ``prior``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def table(self) -> np.ndarray:
        """Feature number by the leading bits of the hash, or -1: a quick way to pass over other words."""
        slots = np.full(1 << _SLOTS, -1, np.int32)
        slots[self.features >> np.uint32(32 - _SLOTS)] = np.arange(len(self.features))
        return slots


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct features of each text, and the text that each is from.

    A word, or a beginning of words, is one feature if it occurs, another if it occurs twice or more,
    and so on up to ``_TIMES``.
    """
    data, offsets = letters_only(texts)
    starts, ends, limits = word_spans(data, offsets)
    spans = SpanHashes(data)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64) << np.uint64(32), np.diff(limits))
    found = [spans.of(starts, ends)]
    # Beginnings differ from whole words of the same letters.
    found += [mix(spans.of(starts, np.minimum(starts + n, ends)) + np.uint64(n)) for n in _BEGINNINGS]
    distinct, times = np.unique(np.concatenate([text | (f >> np.uint64(32)) for f in found]), return_counts=True)
    text, feature = distinct >> np.uint64(32), distinct & np.uint64(0xFFFFFFFF)
    more = [np.flatnonzero(times >= n) for n in range(2, _TIMES + 1)]
    again = [mix(feature[at] + np.uint64(n << 32)) >> np.uint64(32) for n, at in enumerate(more, 2)]
    return np.concatenate([feature, *again]).astype(np.uint32), np.concatenate([text, *(text[at] for at in more)]).astype(np.int64)


def _feature_sets(examples: DataFrame) -> DataFrame:
    """Distinct features of each example (confirmed, text), as 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                features, text = text_features(batch.column("text"))
                order = np.argsort(text, kind="stable")
                limits = np.searchsorted(text[order], np.arange(batch.num_rows + 1))
                sets = [features[order[a:b]].tobytes() for a, b in zip(limits[:-1], limits[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("confirmed"), pa.array(sets, pa.binary())], ["confirmed", "features"])

    return examples.select("confirmed", "text").mapInArrow(run, "confirmed boolean, features binary")


def _counts_of(names: np.ndarray, known: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The count of each name by a sorted table; 0 for names that it lacks."""
    at = np.minimum(np.searchsorted(known, names), max(len(known) - 1, 0))
    return np.where(known[at] == names, counts[at], 0) if len(known) else np.zeros(len(names), np.int64)


def fit_positive_unlabelled(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> Model:
    """A model from the feature sets of toxic and of unlabelled texts, and the share of toxic text."""
    if not positive or not unlabelled:
        return Model(np.empty(0, np.uint32), np.empty(0), float(np.log(max(prior, 1e-6) / (1 - min(prior, 1 - 1e-6)))))
    n_p, n_u = len(positive), len(unlabelled)
    names_p, in_p = np.unique(np.concatenate(positive), return_counts=True)
    names_u, in_u = np.unique(np.concatenate(unlabelled), return_counts=True)
    # Most features occur in a text or two and can be left out before the two samples are compared.
    names = np.union1d(names_p[in_p >= LEAST_TEXTS // 2], names_u[in_u >= LEAST_TEXTS // 2])
    in_p, in_u = _counts_of(names, names_p, in_p), _counts_of(names, names_u, in_u)
    share = (in_p + in_u + 1) / (n_p + n_u + 2)
    contrast = np.abs(in_p / n_p - in_u / n_u) / np.sqrt(share * (1 - share) * (1 / n_p + 1 / n_u))
    telling = (contrast >= CONTRAST) & (in_p + in_u >= LEAST_TEXTS)
    order = np.argsort(-np.where(telling, contrast, 0), kind="stable")[: min(FEATURES, int(telling.sum()))]
    # Of features with the same leading bits the one of greater contrast stays.
    order = order[np.sort(np.unique(names[order] >> np.uint32(32 - _SLOTS), return_index=True)[1])]
    chosen = np.sort(names[order])
    kept = [np.searchsorted(chosen, s[np.isin(s, chosen)]) for s in [*positive, *unlabelled]]
    rows = np.repeat(np.arange(n_p + n_u), [len(k) for k in kept])
    column = np.concatenate(kept)

    weights, bias = np.zeros(len(chosen)), float(np.log(prior / (1 - prior)))
    mean, spread = np.zeros(len(chosen) + 1), np.zeros(len(chosen) + 1)
    toxic = np.arange(n_p + n_u) < n_p
    for step in range(1, _STEPS + 1):
        score = 1 / (1 + np.exp(-np.clip(np.bincount(rows, weights[column], n_p + n_u) + bias, -30, 30)))
        called_toxic = -np.log(np.maximum(1 - score, 1e-12))
        clean_risk = called_toxic[~toxic].mean() - prior * called_toxic[toxic].mean()
        # Derivatives of the logistic losses by the linear score.
        by_clean = np.where(toxic, -prior * score / n_p, score / n_u)
        slope = by_clean + np.where(toxic, prior * (score - 1) / n_p, 0) if clean_risk >= 0 else -by_clean
        change = np.append(np.bincount(column, slope[rows], len(chosen)) + _PENALTY * weights, slope.sum())
        mean, spread = 0.9 * mean + 0.1 * change, 0.99 * spread + 0.01 * change**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(chosen, weights, bias)


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """A model from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic) that aren't held out.

    It uses at most ``TOXIC_EXAMPLES`` documents labelled toxic, and ``UNLABELLED_EXAMPLES`` of all
    documents without their labels, both drawn by a hash of doc_id. The class prior is the share of toxic ones
    among all labels.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select(F.col("doc_id").cast("bigint").alias("doc_id"), (F.col("toxic") == 1).alias("toxic"))
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    draw = F.xxhash64(F.lit(17), "doc_id")
    ids = documents.where(~held_out()).select(F.col("doc_id").cast("bigint").alias("doc_id"))
    toxic = known.where("toxic").select("doc_id").distinct().join(ids, "doc_id", "left_semi")
    # Both samples are bounded, so they fit on every executor and their texts need no shuffle.
    drawn = toxic.orderBy(draw, "doc_id").limit(TOXIC_EXAMPLES).withColumn("confirmed", F.lit(True)).unionByName(
        ids.orderBy(draw, "doc_id").limit(UNLABELLED_EXAMPLES).withColumn("confirmed", F.lit(False))
    )
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    # Rows arrive in no fixed order, and sums of floats depend on it.
    sets = sorted(map(tuple, _feature_sets(texts.join(F.broadcast(drawn), "doc_id")).collect()))
    positive, unlabelled = ([np.frombuffer(f, np.uint32) for c, f in sets if c == wanted] for wanted in (True, False))
    return fit_positive_unlabelled(positive, unlabelled, min(max(prior, 1e-3), 0.999))


def toxicity_score(spark: SparkSession, text: str, model: Model) -> Column:
    """The chance, from 0 to 1, that each text of a column is toxic.

    Null texts, and texts without letters, have no features and get the score of the model's bias.
    """
    shared = spark.sparkContext.broadcast((model, model.table()))

    @F.arrow_udf(DoubleType())
    def scores(texts: pa.Array) -> pa.Array:
        model, slots = shared.value
        out = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            features, text = text_features(part.column("text"))
            number = slots[features >> np.uint32(32 - _SLOTS)]
            near = np.flatnonzero(number >= 0)
            near = near[model.features[number[near]] == features[near]] if len(near) else near
            total = np.bincount(text[near], model.weights[number[near]], part.num_rows) + model.bias
            out.append(1 / (1 + np.exp(-np.clip(total, -30, 30))))
        release_memory()
        return pa.array(np.concatenate(out) if out else [], pa.float64())

    return scores(text)


def score_toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score and verdict for every document, by a model of those that are not held out."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit(documents, read_table(spark, tables_dir, "labels"))
    scored = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), toxicity_score(spark, "text", model).alias("score"))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
