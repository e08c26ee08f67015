"""Word splitting and word counts."""

import datetime as dt

from pyspark.sql import functions as F

from windvane.functions import split_words
from windvane.plans.words import batch_word_counts, preview, word_totals

# Made-up lines covering the split rule.
SPLITS = [
    ("a b a", ["a", "b", "a"]),
    ("a  b", ["a", "", "b"]),
    (" a", ["", "a"]),
    ("a b  ", ["a", "b"]),
    ("", [""]),
    ("   ", []),
    ("a\tb", ["a\tb"]),
    ("Émile, 42.", ["Émile,", "42."]),
]


def test_split_rule(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(SPLITS)], "i INT, line STRING")
    got = {r.i: r.w for r in df.select("i", split_words(F.col("line")).alias("w")).collect()}
    for i, (line, words) in enumerate(SPLITS):
        assert got[i] == words, line
        assert " ".join(got[i]) == line.rstrip(" ")


def test_counts_restart_each_batch(spark):
    t0 = dt.datetime(2021, 3, 15, 8, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame(
        [(t0, "a b a"), (t0 + dt.timedelta(milliseconds=999), "a"), (t0 + dt.timedelta(seconds=1), "b c")],
        "received_at TIMESTAMP, value STRING",
    )
    got = sorted((r.batch_start.second, r.word, r.n) for r in batch_word_counts(lines).collect())
    assert got == [(0, "a", 3), (0, "b", 1), (1, "b", 1), (1, "c", 1)]
    totals = {r.word: r.n for r in word_totals(lines).collect()}
    assert totals == {"a": 3, "b": 2, "c": 1}


def test_preview_shows_at_most_ten_exact_counts(spark):
    t0 = dt.datetime(2021, 3, 15, 8, tzinfo=dt.timezone.utc)
    words = " ".join(f"w{i}" for i in range(25))
    lines = spark.createDataFrame([(t0, words), (t0, "w3"), (t0 + dt.timedelta(seconds=2), "x y")], "received_at TIMESTAMP, value STRING")
    counts = batch_word_counts(lines)
    shown = preview(counts).collect()
    exact = {(r.batch_start, r.word): r.n for r in counts.collect()}
    per_batch = {}
    for r in shown:
        per_batch[r.batch_start] = per_batch.get(r.batch_start, 0) + 1
        assert exact[(r.batch_start, r.word)] == r.n
    assert sorted(per_batch.values()) == [2, 10]
