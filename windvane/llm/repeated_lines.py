"""Removal of repeated passages by overlapping windows of three lines.

Every three consecutive lines of a text form a window, and a text of one or two lines is a window of
its own. A window that occurs anywhere in the corpus a second time is a repeat, and the lines that
repeats cover go. The first occurrence in the order of doc_id and line stays, so each removed line has
an earlier copy that stays.

All work is DataFrame functions. Windows are compared by a 128-bit hash, and the texts themselves
move once, to meet the positions of their repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.sources.tables import read_table

WINDOW_LINES = 3


def _lines(text: str | Column) -> Column:
    return F.split(text, "\n")


def line_windows(documents: DataFrame) -> DataFrame:
    """All windows of the texts of ``documents`` (doc_id, text): rows (doc_id, version, line, a, b).

    ``version`` is a hash of the text, which tells apart different texts under one doc_id. ``line`` counts
    from 0 and names the window's first line; ``a`` and ``b`` are its hash. White space around a line
    makes no difference. Windows of blank lines are left out.
    """

    def hashed(line: Column) -> Column:
        bare = F.btrim(line, F.lit(" \t\r"))
        return F.struct(F.xxhash64(bare).alias("a"), F.xxhash64(F.lit(1), bare).alias("b"), (bare != "").alias("filled"))

    def after(lines: str, n: int) -> Column:
        return F.slice(lines, n + 1, F.greatest(F.size(lines), F.lit(1)))

    pairs = F.zip_with("lines", after("lines", 1), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    threes = F.zip_with(
        pairs,
        after("lines", 2),
        lambda p, z: F.struct(
            F.xxhash64(p["x"]["a"], p["y"]["a"], z["a"]).alias("a"),
            F.xxhash64(p["x"]["b"], p["y"]["b"], z["b"]).alias("b"),
            (p["x"]["filled"] | p["y"]["filled"] | z["filled"]).alias("filled"),
            z.isNotNull().alias("whole"),
        ),
    )
    return (
        documents.where("text IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("version"), F.transform(_lines("text"), hashed).alias("lines"))
        .select("doc_id", "version", F.posexplode(threes).alias("line", "window"))
        # Only in texts of fewer than three lines is the first window not whole: it holds all their lines.
        .where("(window.whole OR line = 0) AND window.filled")
        .select("doc_id", "version", "line", "window.a", "window.b")
    )


def repeated_windows(documents: DataFrame) -> DataFrame:
    """First lines of the windows that repeat an earlier one: rows (doc_id, version, starts), in order."""
    windows = line_windows(documents)
    # The count and the first place of each window are sums and minima, so hot windows shrink before
    # they are shuffled; the join then splits whatever large partitions remain.
    first = windows.groupBy("a", "b").agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "version", "line")).alias("first")).where("n > 1")
    later = windows.join(first, ["a", "b"]).where(F.struct("doc_id", "version", "line") > F.col("first"))
    return later.groupBy("doc_id", "version").agg(F.array_sort(F.collect_set("line")).alias("starts"))


def drop_repeated_lines(documents: DataFrame, count_column: str = "lines_removed") -> DataFrame:
    """``documents`` (doc_id, text, ...) without the lines that repeat an earlier passage.

    All rows and columns stay; ``text`` changes, and the new column ``count_column`` counts the lines
    taken out. A column of that name in ``documents`` is replaced. Null texts stay as they are. A text of
    one or two lines goes if an earlier text is the same. A text whose lines all went becomes empty.
    Different texts under one doc_id are judged one by one, and equal rows are kept or cut alike. Texts
    without a doc_id come before all others.
    """

    def flags(start: Column, at: Column) -> Column:
        """Whether lines are covered: the gap since the window before, then the window's own lines."""
        done = F.when(at > 0, F.get("starts", at - 1) + WINDOW_LINES).otherwise(F.lit(0))
        gap = F.array_repeat(F.lit(False), F.greatest(start - done, F.lit(0)))
        return F.concat(gap, F.array_repeat(F.lit(True), start + WINDOW_LINES - F.greatest(start, done)))

    repeats = repeated_windows(documents.select("doc_id", "text")).select(
        "doc_id", "version", F.flatten(F.transform("starts", flags)).alias("covered")
    )
    # The columns of documents stay apart from all others, whatever their names.
    whole = documents.select(F.struct("*").alias("document"), F.xxhash64("text").alias("version"))
    same = F.col("document.doc_id").eqNullSafe(repeats["doc_id"]) & (whole["version"] == repeats["version"])
    old, covered = F.col("document.text"), F.col("covered")
    kept = F.zip_with(_lines(old), covered, lambda line, gone: F.when(~F.coalesce(gone, F.lit(False)), line))
    text = F.when(covered.isNull(), old).otherwise(F.array_join(F.filter(kept, lambda line: line.isNotNull()), "\n"))
    removed = F.when(covered.isNull(), 0).otherwise(F.least(F.size(F.filter(covered, lambda gone: gone)), F.size(_lines(old))))
    names = [c for c in documents.columns if c.lower() != count_column.lower()]
    columns = [text.alias(c) if c.lower() == "text" else F.col("document").getField(c).alias(c) for c in names]
    return whole.join(repeats, same, "left").select(*columns, removed.alias(count_column))


def drop_repeated_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without repeated passages: doc_id, text, lines_removed."""
    return drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
