"""When each department's feed was live: unbroken runs of readings, one row per run.

A run ends with a silence longer than the gap, which by default is the length of the sliding windows: a
department that is silent for longer drops out of those statistics. Runs are session windows. A late
reading takes its place in them and may join two runs. A run is emitted once, when the watermark (latest
record time minus the allowance) has passed its end by more than the gap, so that nothing can join it
any more.

Copies of a record are dropped first, by one state entry per record until the watermark passes it. Readings
join their runs as they arrive.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windvane.functions.messages import well_formed
from windvane.plans.messages import DECODED_RECORDS_SQL
from windvane.sources.streams import RECORD_KEY
from windvane.streaming.sliding import decoded_stream

GAP = "10 seconds"
RUN_SCHEMA = "dep STRING, run_start TIMESTAMP, run_end TIMESTAMP, n_readings BIGINT, n_missing BIGINT"


def feed_runs_stream(messages: DataFrame, topics: str | Iterable[str] = ("meteo",), gap: str = GAP, allowance: str = "1 hour") -> DataFrame:
    """Runs of readings per department: dep, run_start, run_end, n_readings, n_missing.

    A reading that comes ``gap`` or less after the one before it belongs to the same run. Missing readings
    count, since their feeder is alive; malformed records don't.
    """
    readings = well_formed(decoded_stream(messages, topics)).select(*RECORD_KEY, "ts", "dep", "missing")
    records = readings.withWatermark("ts", allowance).dropDuplicates([*RECORD_KEY, "ts"])
    runs = records.groupBy(F.session_window("ts", gap), "dep").agg(
        F.min("ts").alias("run_start"),
        F.max("ts").alias("run_end"),
        F.count("*").alias("n_readings"),
        F.count(F.when(F.col("missing"), 1)).alias("n_missing"),
    )
    return runs.select("dep", "run_start", "run_end", "n_readings", "n_missing")


def start_feed_runs(
    runs: DataFrame, folder: str, checkpoint: str, trigger: str | None = "10 seconds", available_now: bool = False
) -> StreamingQuery:
    """Write completed runs to ``folder``, one folder per batch; a repeated batch writes its own again."""

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch-{batch_id:012d}")

    writer = runs.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(store)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_feed_runs(spark: SparkSession, folder: str) -> DataFrame:
    """All runs that :func:`start_feed_runs` has stored."""
    return spark.read.schema(RUN_SCHEMA).parquet(f"{folder}/batch-*")


# Equivalent SQL (DuckDB dialect) over the whole message table.
FEED_RUNS_SQL = f"""
WITH {DECODED_RECORDS_SQL},
readings AS (
    SELECT dep, ts, missing, lag(ts) OVER (PARTITION BY dep ORDER BY ts) AS before
    FROM decoded WHERE topic = 'meteo' AND status = 'ok'
),
numbered AS (
    SELECT *, count(*) FILTER (before IS NULL OR ts - before > INTERVAL 10 SECOND)
                  OVER (PARTITION BY dep ORDER BY ts) AS run
    FROM readings
)
SELECT dep, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_readings, count(*) FILTER (missing) AS n_missing
FROM numbered GROUP BY dep, run
"""
