"""Near-duplicate embeddings: cross-polytope hashing after fast Hadamard rotations.

A rotation multiplies a vector by random signs and a Hadamard matrix, three times over. The vertex
of the cross-polytope nearest to the rotated vector, that is the coordinate of largest magnitude
with its sign, is its hash. A few such hashes name a bucket of a table. Besides its own bucket a
vector also enters those that it misses by the least margin (multiprobe), so a few tables reach a
high recall. Vectors in a common bucket are compared by their exact cosine in double precision.

The more vectors there are, the more hashes name a bucket, so buckets don't fill up with unlike vectors
and the work per vector stays level. Longer names are missed more often, which more tables make up for.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.arrays import mix, seeds
from windvane.llm.linkage import candidate_blocks, connected_components, count_links
from windvane.sources.tables import read_table

THRESHOLD = 0.98
#: Chance that no table finds a pair just at the threshold.
MISSED = 1e-6
#: Buckets beside its own that a vector enters in each table.
PROBES = 3

#: Names of more hashes would be missed too often.
_MOST_HASHES = 6
_BATCH = 2048
#: Made-up pairs by which the chance of a common bucket is measured.
_TRIALS = 2000


def _rotated(x: np.ndarray, stream: int) -> np.ndarray:
    """Three rounds of random signs and a fast Walsh-Hadamard transform over rows of 2 ** k numbers."""
    n, size = x.shape
    for turn in range(3):
        x = x * np.where(seeds(size, stream * 3 + turn + 100) & np.uint64(1), 1.0, -1.0)
        width = 1
        while width < size:
            pairs = x.reshape(n, -1, 2, width)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, size)
            width *= 2
        x = x / np.sqrt(size)
    return x


def _size(width: int) -> int:
    return 1 << max(1, (width - 1).bit_length())


def _largest(x: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` largest magnitudes of each row, largest first."""
    left, rows, found = np.abs(x), np.arange(len(x)), []
    for _ in range(min(count, x.shape[1])):
        found.append(left.argmax(axis=1))
        left[rows, found[-1]] = -1
    return np.stack(found, axis=1)


@functools.lru_cache
def table_layout(n: int, width: int, threshold: float = THRESHOLD, probes: int = PROBES, missed: float = MISSED) -> tuple[int, int]:
    """Hashes per bucket and number of tables for ``n`` comparable vectors.

    A bucket holds about one of ``n`` evenly spread vectors, probes included. The chance that a table finds a
    pair at the threshold is measured on made-up pairs.
    """
    size = _size(width)
    hashes = min(_MOST_HASHES, max(1, math.ceil(math.log(max(1, n) * (1 + probes) ** 2, 2 * size))))
    draw = np.random.default_rng(1)
    a, b = _unit(draw.normal(size=(_TRIALS, size))), draw.normal(size=(_TRIALS, size))
    b = _unit(b - (a * b).sum(axis=1, keepdims=True) * a)
    b = threshold * a + math.sqrt(1 - threshold**2) * b
    left, right = (bucket_keys(x, hashes, 1, probes) for x in (a, b))
    chance = (left[:, :, None] == right[:, None]).any(axis=(1, 2)).mean()
    return hashes, math.ceil(math.log(missed) / math.log(1 - np.clip(chance, 0.001, 0.999)))


def bucket_keys(vectors: np.ndarray, hashes: int, tables: int, probes: int = PROBES) -> np.ndarray:
    """Buckets of unit vectors (rows): ``tables * (1 + probes)`` numbers each, own bucket first."""
    n, width = vectors.shape
    size = _size(width)
    padded = np.zeros((n, size))
    padded[:, :width] = vectors
    rows = np.arange(n)
    keys = []
    for table in range(tables):
        ranked, losses = [], []
        for k in range(hashes):
            x = _rotated(padded, table * hashes + k)
            near = _largest(x, probes + 1)
            reach = np.take_along_axis(x, near, axis=1)
            ranked.append(near * 2 + (reach > 0))
            losses.append(np.abs(reach[:, :1]) - np.abs(reach))
        # The other buckets differ in one of the hashes; the smallest losses come first.
        depth = ranked[0].shape[1]
        options = [(k, rank) for k in range(hashes) for rank in range(1, depth)]
        cost = np.stack([losses[k][:, rank] for k, rank in options], axis=1)
        chosen = np.argsort(cost, axis=1, kind="stable")[:, :probes]
        own = [r[:, 0] for r in ranked]
        for probe in range(-1, chosen.shape[1]):
            values = [v.copy() for v in own]
            if probe >= 0:
                for option, (k, rank) in enumerate(options):
                    at = chosen[:, probe] == option
                    values[k][at] = ranked[k][rows[at], rank]
            key = np.full(n, table, np.uint64)
            for v in values:
                key = mix(key ^ v.astype(np.uint64)) + np.uint64(table)
            keys.append(key)
    return np.stack(keys, axis=1)


def _keys(n: int, threshold: float, probes: int):
    """A UDF: sorted bucket numbers of each vector within the vectors of its label and length."""

    @F.pandas_udf("array<bigint>")
    def keys(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for vectors, labels in batches:
            out = np.empty(len(vectors), object)
            lengths = vectors.map(len).to_numpy()
            for length in np.unique(lengths):
                same = np.flatnonzero(lengths == length)
                layout = table_layout(n, int(length), threshold, probes)
                for at in (same[k : k + _BATCH] for k in range(0, len(same), _BATCH)):
                    scope = mix(labels.to_numpy()[at].astype(np.int64).view(np.uint64) ^ np.uint64(int(length) << 40))
                    buckets = mix(bucket_keys(_unit(np.stack(vectors.to_numpy()[at])), *layout, probes) ^ scope[:, None])
                    for row, values in zip(at, buckets.view(np.int64)):
                        out[row] = np.unique(values)
            yield pd.Series(out)

    return keys


def _unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first keeps squares finite."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Cosine of each left and right vector; -1 where labels or lengths differ."""
    sides = []
    for side in (left, right):
        scopes = np.array([(np.frombuffer(v, np.int64, 1)[0], len(v)) for v in side])
        width = max(map(len, [*left, *right]))
        x = np.frombuffer(b"".join(v.ljust(width, b"\0") for v in side), np.float64).reshape(len(side), -1)[:, 1:]
        sides.append((scopes, _unit(x)))
    (a_scope, a), (b_scope, b) = sides
    return np.where((a_scope[:, None] == b_scope[None]).all(axis=2), a @ b.T, -1.0)


def embedding_links(
    embeddings: DataFrame, *, threshold: float = THRESHOLD, probes: int = PROBES
) -> DataFrame:
    """One row per vector of ``embeddings`` (vec_id, embedding, label) with its links.

    Vectors are linked if their labels are equal and their cosine is ``threshold`` or more. Returns
    vec_id, n_links (other vectors linked directly), component_id (smallest vec_id reachable through
    links, itself included) and kept (vec_id = component_id). Vectors that are null, empty, all zero
    or hold a null or non-finite component, and those with a null label, link with nothing. Other
    columns are ignored. Rows need distinct vec_ids.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    sound = F.col("label").isNotNull() & F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = embeddings.select(
        F.col("vec_id").cast("bigint").alias("item"), F.when(sound, F.col("label").cast("bigint")).alias("label"), F.when(sound, vector).alias("vector")
    )
    comparable = embeddings.where("label IS NOT NULL").groupBy("label").count().agg(F.max("count")).first()[0] or 0
    # Equal vectors go on as one item: the one with the smallest vec_id.
    texts = (
        rows.where("vector IS NOT NULL")
        .groupBy("label", "vector")
        .agg(F.min("item").alias("item"), F.count("*").alias("copies"))
        .withColumn("keys", _keys(comparable, threshold, probes)("vector", "label"))
        .checkpoint()
    )
    keys = texts.select("item", F.explode("keys").alias("key"), (F.size("vector") * 8).alias("bytes"))
    members = candidate_blocks(keys).join(
        texts.select("item", "copies", _packed()("keys").alias("keys"), F.lit(b"").alias("settled"), _payload()("label", "vector").alias("payload")), "item"
    )
    found = count_links(members, cosines, threshold).checkpoint()
    components = connected_components(found.select(F.col("item").alias("a"), F.col("root").alias("b")))
    linked = (
        texts.join(found.groupBy("item").agg(F.sum("links").alias("links")), "item", "left")
        .join(components, "item", "left")
        .select(
            "label",
            "vector",
            F.coalesce("component", "item").alias("component_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    return rows.join(linked, ["label", "vector"], "left").select(
        F.col("item").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "item").alias("component_id"),
        (F.coalesce("component_id", "item") == F.col("item")).alias("kept"),
    )


def _packed():
    """A UDF: numbers as bytes."""

    @F.pandas_udf("binary")
    def packed(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: np.asarray(k, np.int64).tobytes())

    return packed


def _payload():
    """A UDF: label and vector as bytes."""

    @F.pandas_udf("binary")
    def payload(labels: pd.Series, vectors: pd.Series) -> pd.Series:
        return pd.Series([np.int64(k).tobytes() + np.asarray(v, np.float64).tobytes() for k, v in zip(labels, vectors)], dtype=object)

    return payload


def embedding_links_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all stored embeddings: vec_id, n_links, component_id, kept."""
    return embedding_links(read_table(spark, tables_dir, "embeddings"))
