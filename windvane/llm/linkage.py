"""Links between similar items: candidate groups in bounded blocks, and connected components.

Similarity joins find items that share a key (a bucket of a hash table, a node of a prefix trie).
Listing all pairs of a group would grow with the square of its size, so a group is cut into blocks
of bounded size and a task compares two blocks at a time with matrix products. It returns one row
per item: the number of its links in that task, and one neighbour that leads to the group's other
items. Nothing else leaves the task. A pair that shares several keys counts under the smallest one
only, which each task works out from the keys that travel with the items.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windvane.llm.arrays import release_memory

#: Most items, and most payload bytes, that a block holds on average.
BLOCK_ITEMS = 400
BLOCK_BYTES = 8 << 20

_COLUMNS = 4096


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each left set shares with each right set. Sets hold no value twice."""
    sets = [*left, *right]
    values = np.concatenate(sets) if sets else np.empty(0)
    if not len(values):
        return np.zeros((len(left), len(right)), np.int64)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(values, kind="stable")
    values, rows = values[order], rows[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1
    rows, column = rows[shared], column[shared]
    column = np.cumsum(np.concatenate([[0], np.diff(column) > 0])) if len(column) else column
    total = np.zeros((len(left), len(right)), np.int64)
    n = int(column[-1]) + 1 if len(column) else 0
    for begin in range(0, n, _COLUMNS):
        a, b = np.searchsorted(column, [begin, begin + _COLUMNS])
        part = np.zeros((len(sets), min(_COLUMNS, n - begin)), np.float32)
        part[rows[a:b], column[a:b] - begin] = 1
        total += (part[: len(left)] @ part[len(left) :].T).astype(np.int64)
    return total


def candidate_groups(keys: DataFrame) -> DataFrame:
    """Groups of several items that share a key: rows (n, members, key, blocks).

    ``keys`` has a row (item, key, bytes) for each key of each item. ``n`` and ``members`` are the same for
    groups of the same items. Of these only the one with the smallest key stays.
    """
    return (
        keys.groupBy("key")
        .agg(F.count("*").alias("n"), F.sum("bytes").alias("bytes"), F.sum(F.xxhash64("item").cast("decimal(38,0)")).alias("members"))
        .where("n > 1")
        .groupBy("n", "members")
        .agg(F.min_by(F.struct("key", "bytes"), "key").alias("group"))
        .select("n", "members", "group.key", F.ceil(F.greatest(F.col("n") / BLOCK_ITEMS, F.col("group.bytes") / BLOCK_BYTES)).cast("int").alias("blocks"))
    )


def candidate_blocks(keys: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Tasks that together compare every two items which share a key.

    ``keys`` is that of :func:`candidate_groups`, and ``groups`` holds those of its groups that are to be
    compared, by default all. The result has the rows (item, key, own, left, right): the item belongs to
    block ``own`` of its key's group, and takes part in the comparison of blocks ``left`` and ``right``.
    """
    groups = (candidate_groups(keys) if groups is None else groups).select("key", "blocks")
    own = F.pmod(F.xxhash64("item", "key"), F.col("blocks")).cast("int")
    return (
        keys.join(groups, "key")
        .select("item", "key", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("item", "key", "own", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
    )


_LINKS = "item bigint, links bigint, root bigint, texts bigint, expected array<double>"
_TASK = ["key", "left", "right"]


def _compare(task: tuple, rows: dict[str, np.ndarray], similarity, threshold: float, chances) -> dict[str, np.ndarray] | None:
    """The links of one task; None if it has none."""
    key, left, right = task
    a, b = np.flatnonzero(rows["own"] == left), np.flatnonzero(rows["own"] == right)
    if not len(a) or not len(b) or len(a) == 1 and left == right:
        return None
    likeness = similarity(rows["payload"][a], rows["payload"][b])
    linked = likeness >= threshold
    if left == right:
        np.fill_diagonal(linked, False)
    for name, below in (("keys", key), ("settled", None)):
        if linked.any():
            sides = [[np.frombuffer(v, np.int64) for v in rows[name][side]] for side in (a, b)]
            linked &= overlaps(*([v if below is None else v[v < below] for v in side] for side in sides)) == 0
    if not linked.any():
        return None
    weights = [np.where(linked, 1 / chance(np.minimum(likeness, 1)), 0.0) for chance in chances]
    if left == right:
        at, ties = a, linked
    else:
        at, n = np.concatenate([a, b]), len(a)
        ties = np.zeros((len(at), len(at)), bool)
        ties[:n, n:], ties[n:, :n] = linked, linked.T
        weights = [np.concatenate([w.sum(axis=1), w.sum(axis=0)])[:, None] for w in weights]
    items = rows["item"][at]
    root = items
    while True:  # each item takes the smallest root among its neighbours until nothing changes
        least = np.minimum(root, np.where(ties, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (least == root).all():
            break
        root = least
    some = ties.any(axis=1)
    out = {"item": items, "links": ties @ rows["copies"][at], "root": root, "texts": ties.sum(axis=1), "expected": np.array([w.sum(axis=1) for w in weights]).reshape(-1, len(at)).T}
    return {k: v[some] for k, v in out.items()}


def count_links(
    members: DataFrame,
    similarity: Callable[[np.ndarray, np.ndarray], np.ndarray],
    threshold: float,
    chances: Sequence[Callable[[np.ndarray], np.ndarray]] = (),
) -> DataFrame:
    """Links of similarity ``threshold`` or more within the tasks of :func:`candidate_blocks`.

    ``members`` adds to those rows: copies (how many rows the item stands for), payload (what
    ``similarity`` compares), keys (sorted int64 array as bytes: all the item's keys) and settled
    (likewise: keys under which pairs were compared before). Returns per task and linked item: links
    (copies of its partners), root (the smallest item that the task's links lead to), texts (number
    of its partners), expected (for each of ``chances``, which tells the chance of finding a pair of given
    similarity: the number of such partners including those not found).
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # rows of the last task seen, which may go on in the next batch
        for batch in itertools.chain(batches, [None]):
            if batch is not None and not batch.num_rows:
                continue
            table = pa.Table.from_batches([*waiting, batch] if batch is not None else waiting) if waiting or batch is not None else None
            if table is None:
                return
            ids = np.stack([table.column(c).to_numpy() for c in _TASK], axis=1)
            cuts = np.concatenate([[0], np.flatnonzero((ids[1:] != ids[:-1]).any(axis=1)) + 1, [len(ids)]])
            if batch is None:
                waiting = []
            else:
                waiting = table.slice(cuts[-2]).combine_chunks().to_batches()
                cuts = cuts[:-1]
            rows = {c: table.column(c).slice(0, cuts[-1]).to_numpy() for c in ("own", "item", "copies", "payload", "keys", "settled")}
            found = []
            for start, stop in zip(cuts[:-1], cuts[1:]):
                task = {c: v[start:stop] for c, v in rows.items()}
                if links := _compare(tuple(ids[start]), task, similarity, threshold, chances):
                    found.append(links)
            if found:
                out = {c: np.concatenate([f[c] for f in found]) for c in found[0]}
                yield pa.RecordBatch.from_pydict(out | {"expected": pa.array(out["expected"].tolist(), pa.list_(pa.float64()))})
            del table, rows, found
        release_memory()

    return members.repartition(*_TASK).sortWithinPartitions(*_TASK, "item").mapInArrow(compare, _LINKS)


def _summary(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest item that each item of ``edges`` (a, b) reaches: rows (item, component).

    Items in no edge, or only in edges to themselves, don't appear. Rounds alternate between tying
    an item's larger neighbours and its smaller ones to the smallest neighbour, until every
    component is a star around its smallest item. All work is joins and minima over the edges, and
    each round's edges go to the shared checkpoint folder, so a lost executor costs one round.
    """

    def smallest(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("low"))

    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    edges = edges.checkpoint()
    state = _summary(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        low = smallest(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = smallest(large)
        small = large.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = small.union(low).distinct().checkpoint()
        now = _summary(edges)
        if now == state:
            return edges.select(F.col("a").alias("item"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("item"), F.col("b").alias("component")).distinct()
            )
        state = now
