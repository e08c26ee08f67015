"""Near-duplicate documents: an n-gram Jaccard join by a MinHash LSH forest.

Each text becomes the set of its runs of five words. Documents are linked if their sets have a
Jaccard similarity of 0.8 or more. Candidates come from an LSH forest: every tree is a prefix trie
over MinHash values, and documents below a common node are compared. The join starts with long
prefixes, which few dissimilar documents share, and shortens them level by level until the links
found account for the target recall. The similarities of the verified links tell how many others
the present prefixes must have missed. Every candidate pair is verified on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.llm.arrays import mix, release_memory, seeds, shingles, slices
from windvane.llm.linkage import candidate_blocks, candidate_groups, connected_components, count_links, overlaps
from windvane.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
TREES = 24
#: Prefix lengths of the trees, from the first one tried to the last.
DEPTHS = (7, 5, 4, 3)
TARGET_RECALL = 0.9999
#: Documents with candidates that are looked up in a broadcast list; beyond that, by a shuffle.
BROADCAST_ITEMS = 2_000_000


def _signatures(width: int, trees: int, depth: int):
    """Adds to (item, text_key, text) the MinHash values, 16 bits each, tree by tree."""
    n = trees * depth
    masks, factors = seeds(n, 2), seeds(n, 3) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, "text"):
                grams, limits = shingles(batch.column("text"), width)
                some = np.flatnonzero(np.diff(limits))
                values = np.zeros((len(some), n), np.uint16)
                for k in range(n if len(some) else 0):
                    least = np.minimum.reduceat((grams ^ masks[k]) * factors[k], limits[some])
                    values[:, k] = mix(least) & np.uint64(0xFFFF)
                signed = [None] * batch.num_rows
                for row, value in zip(some, values):
                    signed[row] = value.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("item"), batch.column("text_key"), pa.array(np.diff(limits)), pa.array(signed, pa.binary())],
                    ["item", "text_key", "n_shingles", "signature"],
                )
        release_memory()

    return sign


def _node_keys(trees: int, deepest: int, depth: int):
    """A UDF: the nodes of ``depth`` that a signature passes, one per tree, as sorted numbers."""

    @F.pandas_udf("binary")
    def nodes(signatures: pd.Series) -> pd.Series:
        if not len(signatures):
            return signatures
        values = np.frombuffer(b"".join(signatures), np.uint16).reshape(len(signatures), trees, deepest)
        key = np.broadcast_to(seeds(trees, 4 + depth), values.shape[:2])
        for level in range(depth):
            key = mix(key ^ values[:, :, level])
        key = np.sort(key.view(np.int64), axis=1)
        return pd.Series([row.tobytes() for row in key])

    return nodes


def _numbers(column: str) -> Column:
    """The numbers that a binary column of :func:`_node_keys` holds."""

    @F.pandas_udf("array<bigint>")
    def numbers(keys: pd.Series) -> pd.Series:
        return keys.map(lambda k: np.frombuffer(k, np.int64))

    return numbers(column)


def _shingle_sets(width: int):
    """A UDF: the distinct shingles of each text, as 64-bit numbers in order."""

    @F.pandas_udf("binary")
    def sets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for part in slices(pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"]), "text"):
                grams, limits = shingles(part.column("text"), width)
                out += [np.unique(grams[a:b]).tobytes() for a, b in zip(limits[:-1], limits[1:])]
            yield pd.Series(out, dtype=object)
        release_memory()

    return sets


def jaccard(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each left set with each right set (64-bit numbers as bytes)."""
    a, b = ([np.frombuffer(v, np.uint64) for v in side] for side in (left, right))
    both = overlaps(a, b)
    return both / (np.array([len(v) for v in a])[:, None] + np.array([len(v) for v in b])[None, :] - both)


def _chance(trees: int, depth: int):
    """The chance that a pair of given similarity shares a node of ``depth`` in any tree."""
    return lambda similarity: np.maximum(1 - (1 - similarity**depth) ** trees, 1e-9)


def near_duplicates(
    documents: DataFrame,
    *,
    width: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    trees: int = TREES,
    depths: tuple[int, ...] = DEPTHS,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """One row per document of ``documents`` (doc_id, text): doc_id, class_id, n_links.

    ``n_links`` counts the other documents whose similarity is ``threshold`` or more, equal texts
    included. ``class_id`` is the smallest doc_id that the document reaches through links. Texts
    shorter than ``width`` words count as one shingle. Texts that are null or have no words link
    with nothing. Words are separated by ASCII white space and compared as written. Other columns
    are ignored. Rows need distinct doc_ids.
    """
    deepest = depths[0]
    signed = (
        documents.select(F.col("doc_id").cast("bigint").alias("item"), F.md5(F.col("text").cast("binary")).alias("text_key"), "text")
        .mapInArrow(_signatures(width, trees, deepest), "item bigint, text_key string, n_shingles bigint, signature binary")
        .withColumn("text_key", F.unhex("text_key"))
        .checkpoint()
    )
    # Equal texts go on as one item: the document with the smallest doc_id stands for them.
    texts = (
        signed.where("signature IS NOT NULL")
        .groupBy("text_key")
        .agg(F.min("item").alias("item"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"))
        .checkpoint()
    )
    source = documents.select(F.col("doc_id").cast("bigint").alias("item"), "text")
    found = compared = None
    for step, depth in enumerate(depths):
        nodes = _node_keys(trees, deepest, depth)
        settled = _node_keys(trees, deepest, depths[step - 1])("signature") if step else F.lit(b"")
        items = texts.select("item", "copies", "n_shingles", nodes("signature").alias("keys"), settled.alias("settled"))
        keys = items.select("item", F.explode(_numbers("keys")).alias("key"), (F.col("n_shingles") * 8).alias("bytes"))
        groups = candidate_groups(keys)
        if compared is not None:  # groups of the same items as before hold no new pair
            groups = groups.join(compared, ["n", "members"], "left_anti")
        groups = groups.checkpoint()
        compared = groups.select("n", "members") if compared is None else compared.union(groups.select("n", "members"))
        tasks = candidate_blocks(keys, groups).groupBy("item").agg(F.collect_list(F.struct("key", "own", "left", "right")).alias("tasks")).checkpoint()
        # Only texts with candidates travel, as long as the list of these fits every executor.
        several = tasks.select("item")
        texts_of = source.join(F.broadcast(several), "item", "left_semi") if several.count() <= BROADCAST_ITEMS else source
        members = (
            tasks.join(items.drop("n_shingles"), "item")
            .join(texts_of, "item")
            .select("item", "copies", "keys", "settled", _shingle_sets(width)("text").alias("payload"), "tasks")
            .select("item", "copies", "keys", "settled", "payload", F.inline("tasks"))
        )
        # All links count by their chance at the present depth, those of longer prefixes included.
        links = count_links(members, jaccard, threshold, [_chance(trees, d) for d in depths[step:]]).checkpoint()
        links = links.withColumn("step", F.lit(step))
        found = links if found is None else found.union(links)
        weight = F.get("expected", F.lit(step) - F.col("step"))
        seen, expected = found.agg(F.coalesce(F.sum("texts"), F.lit(0)), F.coalesce(F.sum(weight), F.lit(0.0))).first()
        if seen >= target_recall * expected:
            break
    classes = connected_components(found.select(F.col("item").alias("a"), F.col("root").alias("b")))
    of_texts = (
        texts.select("text_key", "item", "copies")
        .join(found.groupBy("item").agg(F.sum("links").alias("links")), "item", "left")
        .join(classes, "item", "left")
        .select(
            F.col("text_key"),
            F.coalesce("component", "item").alias("class_id"),
            (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        )
    )
    shared = F.when(F.col("signature").isNotNull(), F.col("text_key"))
    return (
        signed.select(F.col("item").alias("doc_id"), shared.alias("text_key"))
        .join(of_texts, "text_key", "left")
        .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document: doc_id, class_id, n_links."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
