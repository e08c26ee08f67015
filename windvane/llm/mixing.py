"""Mixing sources to target weights by nested thresholds on a document hash.

Each source gets a budget of words. Every document has a fixed pseudo-random number, and a source
takes the documents below a threshold. To find it, words are summed by source and hash bucket. The
bucket in which a source's running total passes its budget is split again, and no other, until it
holds one document. That document would exceed the budget, so a second threshold below it admits
further documents that still fit, and so on until what is missing is negligible. The mix is then a
filter on hash and size: nothing is sorted, and reruns take the same documents.

A source whose budget exceeds its size is taken whole as often as it fits, up to three times, and the
thresholds choose what is taken once more.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.sources.tables import read_table

#: Weights of the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Share of its target by which a source may miss it while further documents would fit.
TOLERANCE = 0.002
MOST_THRESHOLDS = 8

_DRAW_BITS = 54
_BUCKET_BITS = 9
#: Sources up to this number are broadcast; more are joined by a shuffle.
_BROADCAST_SOURCES = 100_000


def word_count(text: str) -> Column:
    """Number of words, that is runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS) -> dict[str | None, float]:
    """Words that each source should give, together as many as all sources hold.

    Sources share by weight. None gives more than ``MOST_REPEATS`` times its size; the others share
    the excess by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = dict(zip(names, cycle(weights)))
    rest, still, out = float(sum(sizes.values())), names, {}
    while still:
        unit = rest / sum(weight[s] for s in still)
        full = [s for s in still if unit * weight[s] > MOST_REPEATS * sizes[s]]
        for s in full or still:
            out[s] = float(MOST_REPEATS * sizes[s]) if full else unit * weight[s]
            rest -= out[s]
        still = [s for s in still if s not in out] if full else []
    return out


def _by_source(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    table = spark.createDataFrame(rows, schema)
    return F.broadcast(table) if len(rows) <= _BROADCAST_SOURCES else table


def _threshold(pool: DataFrame, budgets: dict[str | None, int]) -> dict[str | None, tuple[int, int]]:
    """For each source the hash below which its documents in ``pool`` (source, size, draw) fill its
    budget, and the words that they hold."""
    spark = pool.sparkSession
    low, taken, bits = dict.fromkeys(budgets, 0), dict.fromkeys(budgets, 0), _DRAW_BITS
    still = set(budgets)
    while still and bits > 0:
        step = min(_BUCKET_BITS, bits)
        bits -= step
        limits = _by_source(spark, [(s, low[s], budgets[s] - taken[s]) for s in still], "s string, low bigint, budget bigint")
        width = 1 << (bits + step)
        bucket = F.shiftright(F.col("draw") - F.col("low"), bits)
        inside = pool.join(limits, F.col("source").eqNullSafe(F.col("s"))).where((F.col("draw") >= F.col("low")) & (F.col("draw") - F.col("low") < width))
        words = inside.groupBy("s", "budget", bucket.alias("bucket")).agg(F.sum("size").alias("words"), F.count("*").alias("n"))
        # A source has at most 2 ** _BUCKET_BITS buckets here.
        listed = words.groupBy("s", "budget").agg(F.array_sort(F.collect_list(F.struct("bucket", "words", "n"))).alias("buckets"))
        found = {row.s: row.buckets for row in listed.collect()}
        for s in list(still):
            for at, held, n in found.get(s, []):
                if taken[s] + held > budgets[s]:
                    low[s] += at << bits
                    if n == 1 or bits == 0:
                        still.discard(s)
                    break
                taken[s] += held
            else:
                low[s] += width
                still.discard(s)
    return {s: (low[s], taken[s]) for s in budgets}


def _measures(seed: int) -> list[Column]:
    """What the mix knows of a document: source, size and draw. Those without a doc_id draw by their text."""
    drawn = F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text")))
    return [
        F.col("source").cast("string").alias("source"),
        word_count("text").alias("size"),
        F.shiftrightunsigned(drawn, 64 - _DRAW_BITS).alias("draw"),
    ]


def _fit(sized: DataFrame, weights: tuple[float, ...]) -> Callable[[DataFrame], DataFrame]:
    """Finds the thresholds for ``sized`` (source, size, draw). The result adds source_size, target and
    times to any rows with these columns."""
    spark = sized.sparkSession
    sizes = {row.source: row.words for row in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    target = targets(sizes, weights)
    whole = {s: min(int(target[s] // n), MOST_REPEATS) if n else 0 for s, n in sizes.items()}
    missing = {s: round(target[s] - whole[s] * n) for s, n in sizes.items()}
    chosen: dict[str | None, list[tuple[int, int]]] = {s: [] for s in sizes}

    def again(documents: DataFrame) -> DataFrame:
        rows = [(s, sizes[s], target[s], whole[s], chosen[s]) for s in sizes]
        kind = "s string, source_size bigint, target double, whole int, thresholds array<struct<most:bigint,below:bigint>>"
        plan = documents.join(_by_source(spark, rows, kind), F.col("source").eqNullSafe(F.col("s")))
        return plan.withColumn("more", F.exists("thresholds", lambda t: (F.col("size") <= t["most"]) & (F.col("draw") < t["below"])))

    for _ in range(MOST_THRESHOLDS):
        budgets = {s: n for s, n in missing.items() if n > TOLERANCE * target[s] and n > 0}
        if not budgets:
            break
        fitting = _by_source(spark, list(budgets.items()), "fits string, most bigint")
        pool = again(sized).where(~F.col("more") & (F.col("size") > 0)).join(fitting, F.col("source").eqNullSafe(F.col("fits"))).where(F.col("size") <= F.col("most"))
        found = _threshold(pool.select("source", "size", "draw"), budgets)
        for s, (below, taken) in found.items():
            chosen[s].append((missing[s], below))
            missing[s] = missing[s] - taken if taken else 0  # nothing fits any more
    return lambda documents: again(documents).withColumn("times", F.col("whole") + F.col("more").cast("int"))


def mix_sources(documents: DataFrame, *, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How often the mix takes each document of ``documents`` (doc_id, source, text).

    Returns doc_id, size (words), source_size (words of its source), target (words that the mix should
    take from the source), times (how often it takes the document whole) and taken (size * times).
    Null sources form one source, the last in order. Documents without words are taken as often as
    the whole source. One row per source reaches the driver. Other columns are ignored.
    """
    sized = documents.select("doc_id", *_measures(seed)).checkpoint()
    taken = (F.col("size") * F.col("times")).alias("taken")
    return _fit(sized, weights)(sized).select("doc_id", "size", "source_size", "target", "times", taken)


def take_mix(documents: DataFrame, *, weights: tuple[float, ...] = WEIGHTS, seed: int = 7) -> DataFrame:
    """The rows of ``documents`` as often as :func:`mix_sources` takes them, with all their columns.

    The thresholds are applied to the rows themselves, so doc_ids may be null or repeated.
    """
    plan = _fit(documents.select(*_measures(seed)).checkpoint(), weights)
    taken = plan(documents.select(F.struct("*").alias("row"), *_measures(seed))).where("times > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")


def mix_sources_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix by source weights takes from every document: doc_id, size, source_size, target, taken."""
    return mix_sources(read_table(spark, tables_dir, "documents")).drop("times")
