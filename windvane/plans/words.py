"""Word-count jobs over received text lines (``socket_lines``).

Counting is a partial-plus-final hash aggregation, so the very common word is combined map-side
and never gathers in one task. Per-second batches group on (second, word).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windvane.functions import split_words
from windvane.sources.tables import SOCKET_LINES, read_table

PREVIEW_ROWS = 10


def word_occurrences(lines: DataFrame, text: str = "value", time: str = "received_at") -> DataFrame:
    """One row per word occurrence: ``received_at, pos, word``."""
    return lines.select(time, F.posexplode(split_words(F.col(text))).alias("pos", "word"))


def word_totals(lines: DataFrame, text: str = "value") -> DataFrame:
    """``word, n`` over all lines."""
    words = lines.select(F.explode(split_words(F.col(text))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def batch_word_counts(lines: DataFrame, text: str = "value", time: str = "received_at", batch: str = "1 second") -> DataFrame:
    """``batch_start, word, n``: counts per tumbling batch of arrival time, restarting each batch."""
    words = lines.select(
        F.window(F.col(time), batch).start.alias("batch_start"), F.explode(split_words(F.col(text))).alias("word")
    )
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias("n"))


def preview(counts: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Up to ``rows`` word counts per batch (the first words in code-point order).

    The rank filter is planned as a group limit applied before and after the exchange, so each
    task forwards at most ``rows`` rows per batch.
    """
    rank = F.row_number().over(Window.partitionBy("batch_start").orderBy("word"))
    return counts.withColumn("_rank", rank).where(F.col("_rank") <= rows).drop("_rank")


# Queries over a tables folder.


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SOCKET_LINES)


def split_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_occurrences(_lines(spark, tables_dir))


def word_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_totals(_lines(spark, tables_dir))


def batch_word_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_word_counts(_lines(spark, tables_dir))


def word_count_preview_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return preview(batch_word_counts(_lines(spark, tables_dir)))


# Equivalent SQL (DuckDB dialect) over the stored tables, stating what each query returns.

_WORDS_SQL = """
words AS (
    SELECT received_at,
           CASE WHEN value = '' THEN ['']
                WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END AS words
    FROM socket_lines
),
occurrences AS (
    SELECT timezone('UTC', received_at) AS received_at,
           (generate_subscripts(words, 1) - 1)::INTEGER AS pos,
           unnest(words) AS word
    FROM words
)"""

SPLIT_WORDS_SQL = f"WITH {_WORDS_SQL} SELECT received_at, pos, word FROM occurrences"

WORD_TOTALS_SQL = f"WITH {_WORDS_SQL} SELECT word, count(*) AS n FROM occurrences GROUP BY word"

BATCH_WORD_COUNTS_SQL = f"""
WITH {_WORDS_SQL}
SELECT date_trunc('second', received_at) AS batch_start, word, count(*) AS n
FROM occurrences GROUP BY ALL
"""
