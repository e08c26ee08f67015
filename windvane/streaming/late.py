"""Report of the readings that the sliding-statistics stream drops as too late.

The statistics stream drops a reading once all windows that hold it have ended at or before the
watermark: the latest reading time of all earlier micro-batches, over all topic partitions, minus the
lateness allowance. This stream reads the same feed, applies the same watermark to each micro-batch
and stores what it drops. Start it with the source settings and the trigger of the statistics stream,
so that both cut the feed into the same micro-batches.

Each micro-batch writes two folders named after its id, which a replay overwrites: the late readings,
and the latest time up to then, the only thing that the next micro-batch needs to know.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windvane.functions.messages import well_formed
from windvane.operators.stats import duration_micros
from windvane.streaming.sliding import RECORD_KEY, decoded_stream

_LATEST = "latest_us BIGINT"
_LATE = "topic STRING, partition INT, offset BIGINT, ts TIMESTAMP, dep STRING, temp DOUBLE, watermark TIMESTAMP, last_window_end TIMESTAMP"


def late_readings(readings: DataFrame, watermark_us: int, length: str = "10 seconds", slide: str = "2 seconds") -> DataFrame:
    """The rows of ``readings`` (ts, ...) whose windows have all ended at ``watermark_us``, with the
    columns ``watermark`` and ``last_window_end``."""
    length_us, slide_us = duration_micros(length), duration_micros(slide)
    last_start = F.unix_micros("ts") - F.pmod(F.unix_micros("ts"), F.lit(slide_us))
    return readings.select(
        "*", F.timestamp_micros(F.lit(watermark_us)).alias("watermark"), F.timestamp_micros(last_start + length_us).alias("last_window_end")
    ).where("last_window_end <= watermark")


def start_late_report(
    messages: DataFrame,
    folder: str,
    checkpoint: str,
    topics: str | Iterable[str] = ("meteo",),
    allowance: str = "1 hour",
    length: str = "10 seconds",
    slide: str = "2 seconds",
    available_now: bool = False,
    trigger: str | None = "2 seconds",
) -> StreamingQuery:
    """Start the report over the stream ``messages``; :func:`read_late_readings` reads ``folder``."""
    allowance_us = duration_micros(allowance)

    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        readings = well_formed(decoded_stream(batch, topics)).select(*RECORD_KEY, "ts", "dep", "temp").persist()
        try:
            before = spark.read.schema(_LATEST).parquet(f"{folder}/latest/batch-{batch_id - 1:012d}").first()[0] if batch_id else None
            now = readings.agg(F.max(F.unix_micros("ts"))).first()[0]
            watermark_us = max((before or 0) - allowance_us, 0)  # a watermark starts at the epoch
            late = late_readings(readings, watermark_us, length, slide).distinct()
            late.write.mode("overwrite").parquet(f"{folder}/late/batch-{batch_id:012d}")
            latest = max((t for t in (before, now) if t is not None), default=None)
            spark.createDataFrame([(latest,)], _LATEST).write.mode("overwrite").parquet(f"{folder}/latest/batch-{batch_id:012d}")
        finally:
            readings.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_late_readings(spark: SparkSession, folder: str) -> DataFrame:
    """All late readings stored under ``folder``: record position, ``ts, dep, temp, watermark,
    last_window_end``. A copy that arrives late is listed even if the record itself was in time."""
    return spark.read.schema(_LATE).option("recursiveFileLookup", "true").parquet(f"{folder}/late")
