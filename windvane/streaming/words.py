"""The streaming word count: words of each 1-second batch of received lines, counts restarting.

Batches are 1-second tumbling windows of the arrival time, so the result does not depend on how
micro-batches happen to be cut. A batch is emitted once the watermark (latest arrival minus a short
allowance) passes its end. Each micro-batch prints, for every completed batch, its time and up to
ten of its word counts, like a console preview, and appends the counts to a folder named after
the micro-batch id (overwritten if replayed after a restart).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windvane.functions import split_words
from windvane.plans.words import PREVIEW_ROWS, preview
from windvane.sinks.files import write_result_csv


def word_counts_stream(lines: DataFrame, batch: str = "1 second", allowance: str = "1 second") -> DataFrame:
    """Streaming ``batch_start, word, n`` from ``received_at, value`` lines (append mode)."""
    words = lines.withWatermark("received_at", allowance).select(
        F.window("received_at", batch).alias("batch"), F.explode(split_words(F.col("value"))).alias("word")
    )
    counts = words.groupBy("batch", "word").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.col("batch.start").alias("batch_start"), "word", "n")


def print_preview(counts: DataFrame, rows: int = PREVIEW_ROWS) -> None:
    """Print each batch's time and up to ``rows`` of its word counts, in order. The driver holds one
    partition of them at a time, however many batches a backlog completes."""
    current = None
    for row in preview(counts, rows).orderBy("batch_start", "word").toLocalIterator():
        if row.batch_start != current:
            current = row.batch_start
            print("-------------------------------------------")
            print(f"Time: {current}")
            print("-------------------------------------------")
        print(f"({row.word},{row.n})")


def start_word_counts(
    counts: DataFrame,
    folder: str,
    checkpoint: str,
    trigger: str | None = "1 second",
    available_now: bool = False,
    preview_rows: int = PREVIEW_ROWS,
) -> StreamingQuery:
    """Start the word-count stream: preview printed and counts appended to ``folder``."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds two actions; persisting it runs the stateful plan once per micro-batch.
        batch.persist()
        try:
            print_preview(batch, preview_rows)
            write_result_csv(batch, f"{folder}/batch-{batch_id:012d}", mode="overwrite")
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(emit)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
