"""Spelling variants against brute force over all pairs of words. All words are made up."""

import random

import numpy as np
import pytest

from windvane.llm import spelling
from windvane.llm.spelling import letter_runs, one_edit_apart, spelling_variants, word_counts


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts):
    forms, out = {}, {}
    for w, n in counts.items():
        close = [v for v in counts if near(v, w)]
        best = min(close, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * n else None
        out[w] = [forms[w], n, len(close), counts[best] if forms[w] else None]
    for w, row in out.items():
        root = w
        while forms[root]:
            root = forms[root]
        row.insert(1, root)
    return {w: tuple(row) for w, row in out.items()}


def variants(draw, letters, n):
    words = ["".join(draw.choice(letters) for _ in range(draw.randrange(5, 9))) for _ in range(n)]
    for _ in range(2 * n):
        w = draw.choice(words)
        k = draw.randrange(len(w))
        words.append(draw.choice([w[:k] + w[k + 1 :], w[:k] + draw.choice(letters) + w[k:], w[:k] + draw.choice(letters) + w[k + 1 :]]))
    return {w: draw.choice([3, 3, 5, 6, 12, 100]) for w in words}


@pytest.mark.parametrize("leaf_words", [20_000, 25])
def test_variants_equal_brute_force(spark, monkeypatch, leaf_words):
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf_words)
    monkeypatch.setattr(spelling, "SAMPLE_WORDS", 300)
    draw = random.Random(leaf_words)
    counts = variants(draw, "abcdefgh", 120) | variants(draw, "éèêyzÿ", 60) | {"a" * 3000: 9, "a" * 3001: 3, "x": 4, "": 7, "xy": 8}
    rows = [(w, n, "zz", 1) for w, n in counts.items()] + [(None, 5, "zz", 1)]
    found = spelling_variants(spark.createDataFrame(rows, "word string, n int, form string, leaf int")).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected(counts) and len(found) == len(counts)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []


def test_words_of_texts(spark):
    texts = [(1, "Straße, STRASSE 3x÷ÀB"), (2, None), (3, ""), (4, "b\u0153uf " * 3), (5, "Œuvre")]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    words = letter_runs(docs, "doc_id")
    assert sorted(r.word for r in words.collect()) == sorted(["straße", "strasse", "x÷Àb", *["b", "uf"] * 3, "uvre"])
    assert {tuple(r) for r in word_counts(words, least_length=2).collect()} == {("uf", 3)}


def test_one_edit_apart_equals_definition():
    draw = random.Random(5)
    words = ["".join(draw.choice("ab") for _ in range(draw.randrange(0, 6))) for _ in range(300)]
    a, b = words[:150], words[150:]
    (x, m), (y, n) = spelling._letters(a), spelling._letters(b)
    assert np.array_equal(one_edit_apart(x, m, y, n), [near(v, w) for v, w in zip(a, b)])
