"""Similarity joins against brute force. All texts and vectors are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from windvane.llm import linkage
from windvane.llm.embedding_links import bucket_keys, embedding_links, table_layout
from windvane.llm.near_duplicates import DEPTHS, near_duplicates


def components(items, links):
    parent = {i: i for i in items}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {i: root(i) for i in items}


def expected(items, links):
    counts = {i: sum(i in pair for pair in links) for i in items}
    classes = components(items, links)
    return {i: (counts[i], classes[i]) for i in items}


def edited_copies(draw):
    """Groups of texts that differ in a few words, exact copies, and odd texts."""
    words = ["".join(draw.choice("abcdefgh") for _ in range(4)) for _ in range(2000)]
    texts = [None, "", "  ", "one two", "one  two", "one two three", None]
    for size in (2, 5, 60):
        base = [draw.choice(words) for _ in range(120)]
        for _ in range(size):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(draw.choice(words) for _ in range(60)) for _ in range(40)]
    return [(k, t) for k, t in enumerate(texts)]


@pytest.mark.parametrize("depths", [DEPTHS, (12, 6, 3)])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, depths):
    monkeypatch.setattr(linkage, "BLOCK_ITEMS", 7)  # groups are cut into many blocks
    rows = edited_copies(random.Random(1))
    sets = {}
    for k, text in rows:
        words = (text or "").split()
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    documents = spark.createDataFrame([(k, t, "x", 0) for k, t in rows], "doc_id bigint, text string, item string, key int")
    found = {r.doc_id: (r.n_links, r.class_id) for r in near_duplicates(documents, depths=depths).collect()}
    assert found == expected(sets, links)


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_embedding_links_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = []
    for _ in range(12):
        centre = draw.normal(size=20)
        vectors += [(centre + draw.normal(size=20) * 0.12).tolist() for _ in range(12)]
    vectors += [vectors[0], [2 * x for x in vectors[0]], [1e300] * 20, [0.0] * 20, [float("nan")] * 20, [float("inf")] + [1.0] * 19, None, [], [None] * 20, [1.0] * 3]
    rows = [(k, v, None if k == 5 else k % 2) for k, v in enumerate(vectors)]

    def unit(v):
        sound = v and all(x is not None and np.isfinite(x) for x in v) and any(v)
        return np.array(v) / max(map(abs, v)) / np.linalg.norm(np.array(v) / max(map(abs, v))) if sound else None

    units = {k: (unit(v), label) for k, v, label in rows}
    links = [
        (a, b)
        for a, (x, i) in units.items()
        for b, (y, j) in units.items()
        if a < b and i is not None and i == j and x is not None and y is not None and len(x) == len(y) and x @ y >= 0.98
    ]
    assert links
    found = embedding_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == expected(units, links)
    assert all(r.kept == (r.vec_id == r.component_id) for r in found)


@pytest.mark.parametrize("n", [100, 5_000, 2_000_000])
def test_tables_find_pairs_at_the_threshold_whatever_the_number_of_vectors(n):
    draw = np.random.default_rng(8)
    a, b = np.linalg.qr(draw.normal(size=(3000, 48, 2)))[0].transpose(2, 0, 1)
    left, right = (bucket_keys(x, *table_layout(n, 48)) for x in (a, 0.98 * a + np.sqrt(1 - 0.98**2) * b))
    found = (left[:, :, None] == right[:, None]).any(axis=(1, 2))
    assert found.mean() > 0.999
    # Unlike vectors rarely meet: about one of n in each bucket entered.
    strangers = (left[:, :, None] == np.roll(left, 1, axis=0)[:, None]).sum(axis=(1, 2)).mean()
    assert strangers * n < 8 * left.shape[1]


@pytest.mark.parametrize("edges", [[], [(1, 1)], [(k, k + 1) for k in range(40)], [(0, k) for k in range(1, 30)] + [(50, 51), (51, 52)]])
def test_components(spark, edges):
    found = linkage.connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    want = components({x for e in edges if e[0] != e[1] for x in e}, edges and [e for e in edges if e[0] != e[1]])
    assert dict(found.select("item", "component").collect()) == want and found.count() == len(want)
    assert found.where(F.col("component") > F.col("item")).count() == 0


def test_overlaps_count_shared_values():
    draw = np.random.default_rng(1)
    left, right = ([np.unique(draw.integers(0, 9000, n)) for n in sizes] for sizes in ((0, 5, 6000), (3, 7000)))
    assert linkage.overlaps(left, right).tolist() == [[len(np.intersect1d(a, b)) for b in right] for a in left]
