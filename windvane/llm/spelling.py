"""Grouping of spelling variants: words that one edit separates, tied to their most frequent form.

Words become vectors of letter counts. One inserted, deleted or replaced letter moves such a vector by
one or two in total, so the words near a given one lie in a small box around it. K-d trees hold the
vectors of all words of one length, and each word searches the trees of its own length and of the
next one. Boxes too far away are passed over, and the letters of the remaining words are
compared in order.

The upper levels of each tree are split points found on a sample. They deal the vocabulary into leaves
of bounded size, one Spark task per leaf, and a word visits every leaf that its box touches. The task
builds the lower levels. All words are in some leaf, whatever the sample.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windvane.llm.arrays import release_memory

LETTERS = r"[A-Za-zÀ-ÿ]+"
LEAST_LENGTH = 5
LEAST_COUNT = 3
#: A form occurs at least so many times as often as its variants.
FORM_FACTOR = 2
#: Letter counts per word: a to z, and all other letters folded into the rest.
DIMENSIONS = 32
#: Words that a leaf of the upper levels holds on average.
LEAF_WORDS = 20_000
#: Words from which the upper levels are fitted, at most.
SAMPLE_WORDS = 200_000

_REACH = 2  # how far one edit moves a vector, at most
_NODE_WORDS = 256
_PAIRS = 1 << 18  # pairs of words that are compared at once
_QUERIES = 50_000  # words that search a leaf at once


# --- words -----------------------------------------------------------------------------------------


def lower_ascii(text: str | Column) -> Column:
    """``text`` with A to Z lower-cased and nothing else changed."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def letter_runs(texts: DataFrame, *others: str, least_length: int = 1) -> DataFrame:
    """Maximal runs of letters of ``texts.text``, lower-cased, one row each: column word, beside ``others``."""
    runs = F.filter(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0)), lambda run: F.char_length(run) >= least_length)
    return texts.select(*others, F.explode(runs).alias("word")).withColumn("word", lower_ascii("word"))


def word_counts(words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of at least ``least_length`` letters that occur at least ``least_count`` times: word, n."""
    return words.where(F.char_length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


# --- upper levels ----------------------------------------------------------------------------------


def _letters(words: np.ndarray | list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words as rows of code points, filled up with zeros, and their lengths."""
    fixed = np.array(words, dtype=np.str_)
    width = fixed.dtype.itemsize // 4
    return fixed.view(np.uint32).reshape(len(fixed), width), np.char.str_len(fixed)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter class occurs in each row of code points."""
    ascii_letter = (letters >= 97) & (letters <= 122)
    kind = np.where(ascii_letter, letters - 97, 26 + letters % (DIMENSIONS - 26)).astype(np.int64)
    cell = np.arange(len(letters))[:, None] * DIMENSIONS + kind
    return np.bincount(cell[letters > 0], minlength=len(letters) * DIMENSIONS).reshape(len(letters), DIMENSIONS).astype(np.int32)


class Split(NamedTuple):
    """An inner node: vectors with at most ``limit`` at ``dimension`` go left. Leaves are numbers."""

    dimension: int
    limit: int
    left: Split | int
    right: Split | int


def _best_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The most even split into two parts, as dimension and limit; None if all vectors are equal."""
    best, found = 0, None
    for d in np.flatnonzero(counts.min(axis=0) < counts.max(axis=0)):
        below = np.cumsum(np.bincount(counts[:, d]))[:-1]
        even = np.minimum(below, len(counts) - below)
        if even.max() > best:
            best, found = even.max(), (int(d), int(even.argmax()))
    return found


def plan_leaves(counts: np.ndarray, n_leaves: float, numbers: Iterator[int]) -> Split | int:
    """The upper levels of a tree over vectors like ``counts``, with about ``n_leaves`` leaves."""
    split = _best_split(counts) if n_leaves > 1.5 and len(counts) > 1 else None
    if not split:
        return next(numbers)
    left = counts[:, split[0]] <= split[1]
    share = left.mean()
    return Split(*split, plan_leaves(counts[left], n_leaves * share, numbers), plan_leaves(counts[~left], n_leaves * (1 - share), numbers))


def leaves_within(tree: Split | int, counts: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, int]]:
    """The leaves whose box lies within ``reach`` of each vector: (rows, leaf) pairs."""
    nodes = [(tree, np.arange(len(counts)), np.full(len(counts), reach), {})]
    while nodes:
        node, rows, left_over, paid = nodes.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield rows, node
            continue
        value = counts[rows, node.dimension].astype(np.int64)
        before = paid.get(node.dimension, np.zeros(len(counts), np.int64))
        for child, gap in ((node.left, value - node.limit), (node.right, node.limit + 1 - value)):
            # A box is as far away in one dimension as the farthest of its limits there.
            gap = np.maximum(gap, before[rows])
            rest = left_over - (gap - before[rows])
            some = rest >= 0
            now = before.copy()
            now[rows] = gap
            nodes.append((child, rows[some], rest[some], {**paid, node.dimension: now}))


def _plan(vocabulary: DataFrame) -> tuple[dict[int, Split | int], int]:
    """A tree of leaves for each word length, and the number of all leaves."""
    sizes = {r["length"]: r["n"] for r in vocabulary.groupBy(F.char_length("word").alias("length")).agg(F.count("*").alias("n")).collect()}
    total = sum(sizes.values())
    by_length: dict[int, list[str]] = {}
    if total > LEAF_WORDS:
        sampled = F.pmod(F.xxhash64("word"), F.lit(total)) < SAMPLE_WORDS
        for row in vocabulary.where(sampled).select("word").orderBy("word").collect():
            by_length.setdefault(len(row["word"]), []).append(row["word"])
    numbers = itertools.count()
    none = np.zeros((0, DIMENSIONS), np.int32)
    trees = {
        length: plan_leaves(letter_counts(_letters(by_length[length])[0]) if length in by_length else none, n / LEAF_WORDS, numbers)
        for length, n in sorted(sizes.items())
    }
    return trees, next(numbers)


# --- search in a leaf ------------------------------------------------------------------------------


def one_edit_apart(a: np.ndarray, a_length: np.ndarray, b: np.ndarray, b_length: np.ndarray) -> np.ndarray:
    """Whether exactly one letter is inserted, deleted or replaced between the rows of ``a`` and ``b``."""
    width = max(a.shape[1], b.shape[1])
    a, b = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) if x.shape[1] < width else x for x in (a, b))
    apart = np.zeros(len(a), bool)
    same = a_length == b_length
    apart[same] = (a[same] != b[same]).sum(axis=1) == 1
    for short, long, rows in ((a, b, a_length + 1 == b_length), (b, a, b_length + 1 == a_length)):
        rows = np.flatnonzero(rows)
        x, y = short[rows], long[rows]
        first = np.argmax(x != y, axis=1)  # the letter more in y stands here
        behind = np.arange(width - 1) >= first[:, None]
        apart[rows] = ((x[:, :-1] == y[:, 1:]) | ~behind).all(axis=1)
    return apart


def _bits(counts: np.ndarray) -> list[np.ndarray]:
    """Letter counts in 128 bits, 4 for each: a count of k sets k bits, and larger ones set all.

    Two vectors differ in no more bits than their distance.
    """
    bits = counts[:, :, None] > np.arange(128 // DIMENSIONS)
    return list(np.packbits(bits.reshape(len(counts), 128), axis=1).view(np.uint64).T.copy())


def candidates(queries: np.ndarray, points: np.ndarray, reach: int = _REACH) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, point) of vectors at most ``reach`` apart, and some others, by a k-d tree over ``points``.

    All queries go down the tree together. A node is left out for the queries whose distance to its
    box is larger than ``reach``. Large counts are taken for equal.
    """
    query_bits, point_bits = _bits(queries), _bits(points)
    queries, points = (np.minimum(x, 100).astype(np.int8) for x in (queries, points))
    nodes = [(np.arange(len(points)), np.arange(len(queries)))]
    while nodes:
        mine, asked = nodes.pop()
        if not len(mine) or not len(asked):
            continue
        box = points[mine]
        low, high = box.min(axis=0), box.max(axis=0)
        here = queries[asked]
        asked = asked[(np.maximum(low - here, 0) + np.maximum(here - high, 0)).sum(axis=1, dtype=np.int16) <= reach]
        split = _best_split(box) if len(mine) > _NODE_WORDS else None
        if split:
            left = box[:, split[0]] <= split[1]
            nodes += [(mine[left], asked), (mine[~left], asked)]
            continue
        for m in range(0, len(mine), _NODE_WORDS):
            some = mine[m : m + _NODE_WORDS]
            for k in range(0, len(asked), _PAIRS // _NODE_WORDS):
                part = asked[k : k + _PAIRS // _NODE_WORDS]
                apart = sum(np.bitwise_count(x[part][:, None] ^ y[some]) for x, y in zip(query_bits, point_bits))
                q, p = np.nonzero(apart <= reach)
                if len(q):
                    yield part[q], some[p]


_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])


def _most_frequent(of: np.ndarray, near: np.ndarray, words: np.ndarray, n: np.ndarray) -> pa.Table:
    """For each word in ``of``: the number of its pairs (of, near), and the most frequent near word."""
    order = np.lexsort((words[near], -n[near], of))
    of, near = of[order], near[order]
    first = np.flatnonzero(np.diff(of, prepend=-1))
    columns = [words[of[first]].tolist(), np.diff(np.append(first, len(of))), words[near[first]].tolist(), n[near[first]]]
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(columns, _NEAR.types)], schema=_NEAR)


def _near_in_leaf(leaf: pa.Table) -> pa.Table:
    """Near pairs between the leaf's own words and all that visit it, summed up for each word of a pair."""
    leaf = leaf.take(pc.sort_indices(leaf, [("home", "descending")]))
    n_home = pc.sum(leaf["home"].cast(pa.int64())).as_py()
    words, n = np.array(leaf["word"].to_pylist(), np.str_), leaf["n"].to_numpy()
    letters, length = _letters(words)
    counts = letter_counts(letters)
    pairs = [np.zeros((2, 0), np.int64)]
    for start in range(0, len(words), _QUERIES):
        for q, p in candidates(counts[start : start + _QUERIES], counts[:n_home]):
            q = q + start
            q, p = q[q > p], p[q > p]  # two words of the leaf meet twice
            near = one_edit_apart(letters[q], length[q], letters[p], length[p])
            pairs.append(np.stack([q[near], p[near]]))
    q, p = np.concatenate(pairs, axis=1)
    release_memory()
    return pa.concat_tables([_most_frequent(q, p, words, n), _most_frequent(p, q, words, n)])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Words of ``vocabulary`` (word, n) with near ones: word, n_near, and the most frequent near word
    with its count, form and form_n. Ties go to the smallest word in code-point order."""
    trees, n_leaves = _plan(vocabulary)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = pc.utf8_length(batch.column("word")).to_numpy()
            for own in np.unique(length):
                rows = np.flatnonzero(length == own)
                counts = letter_counts(_letters(batch.column("word").take(pa.array(rows)).to_pylist())[0])
                home = np.zeros(len(rows), np.int64)
                for inside, leaf in leaves_within(trees[own], counts, 0):
                    home[inside] = leaf
                # Of two leaves or lengths, the words of the lower one visit the other.
                visits = [(inside[home[inside] <= leaf], leaf) for inside, leaf in leaves_within(trees[own], counts, _REACH)]
                visits += leaves_within(trees[own + 1], counts, 1) if own + 1 in trees else []
                for inside, leaf in visits:
                    part = batch.take(pa.array(rows[inside]))
                    columns = [pa.array(np.full(len(inside), leaf)), pa.array(home[inside] == leaf), *part.columns]
                    yield pa.RecordBatch.from_arrays(columns, ["leaf", "home", "word", "n"])

    visits = vocabulary.select("word", "n").mapInArrow(visit, "leaf bigint, home boolean, word string, n bigint")

    # Leaves are short and take much work, so each has a partition of its own where hashing allows it.
    found = visits.repartition(max(1, n_leaves), "leaf").groupBy("leaf").applyInArrow(_near_in_leaf, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n")
    )


def follow_forms(words: DataFrame) -> DataFrame:
    """``words`` (word, form, ...) with the column root: the last word that forms lead to.

    Forms are more frequent than their words, so no chain turns back. Each round doubles the length of
    the chains that are followed.
    """
    ahead = words.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = ahead.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        ahead = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return words.join(ahead, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(vocabulary: DataFrame, factor: float = FORM_FACTOR) -> DataFrame:
    """The words of ``vocabulary`` (word, n) grouped by spelling: word, form, root, n, n_near, form_n.

    Two words are near if one inserted, deleted or replaced letter separates them; ``n_near`` counts the
    near words. ``form`` is the most frequent of them if it occurs at least ``factor`` times as often as
    the word, else null; ties go to the smallest in code-point order. ``root`` is where the forms lead in
    the end: the word itself if it has no form. Null words are left out; words need to be distinct.
    Other columns are ignored.
    """
    vocabulary = vocabulary.where("word IS NOT NULL").select("word", F.col("n").cast("bigint").alias("n")).checkpoint()
    is_form = F.col("form_n") >= factor * F.col("n")
    tied = vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word",
        F.when(is_form, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form_n")).alias("form_n"),
    )
    return follow_forms(tied.checkpoint()).select("word", "form", "root", "n", "n_near", "form_n")
