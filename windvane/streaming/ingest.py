"""Continuous ingestion of the message topic into a table of decoded readings.

Every micro-batch is decoded; well-formed records are upserted into the readings table and
malformed ones into a quarantine table, both keyed by (topic, partition, offset). The upsert is an
anti-join against the rows already stored. The tables lie in folders by topic, partition and block of
offsets. A redelivered record lies in the block of its first delivery, so a batch lists and reads only
the folders of its own blocks, however long the table has grown, and adds one file to each. Of these
folders it compares only records within the batch's own ranges of offsets. A batch replayed after a
restart finds its own rows already stored and adds nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from windvane.functions.messages import STATUS_MALFORMED, STATUS_OK, decode_payload
from windvane.sources.streams import RECORD_KEY as MESSAGE_RECORD_KEY
from windvane.sources.streams import topic_list

RECORD_KEY = list(MESSAGE_RECORD_KEY)
#: Offsets of one topic partition that share a folder.
BLOCK_OFFSETS = 1_000_000
_FOLDERS = ["topic", "partition", "block"]
READING_COLUMNS = ["topic", "partition", "offset", "ts", "dep", "temp"]
QUARANTINE_COLUMNS = ["topic", "partition", "offset", "ts", "raw_value"]
_TYPES = {"topic": "string", "partition": "int", "offset": "bigint", "ts": "timestamp", "dep": "string", "temp": "double", "raw_value": "binary"}


def decoded_records(messages: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Records of the listed topics, decoded, one row per (topic, partition, offset)."""
    records = messages.where(F.col("topic").isin(topic_list(topics))).select(
        *RECORD_KEY, F.col("timestamp").alias("ts"), F.col("value").alias("raw_value")
    )
    return decode_payload(records, "raw_value").distinct()


def read_stored(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    """A table written by :func:`upsert`, or None if there is none yet.

    The types are stated, since those of folder names would be guessed: topic ``007`` is text.
    """
    try:
        return spark.read.schema(", ".join(f"{c} {_TYPES[c]}" for c in columns)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def upsert(rows: DataFrame, path: str, columns: list[str]) -> None:
    """Append the rows of ``rows`` whose record key is not stored at ``path`` yet."""
    spark = rows.sparkSession
    rows = rows.withColumn("block", F.floor(F.col("offset") / BLOCK_OFFSETS))
    blocks = rows.groupBy(*_FOLDERS).agg(F.min("offset").alias("first"), F.max("offset").alias("last")).collect()
    if not blocks:
        return
    folders = {"/".join([path, *(f"{name}={block[name]}" for name in _FOLDERS)]): block for block in blocks}
    folders = {f: block for f, block in folders.items() if read_stored(spark, f, ["offset"]) is not None}
    fresh = rows
    if folders:
        # One row per folder listed here. The range over all of them lets the scan skip whole files.
        ranges = F.broadcast(spark.createDataFrame(list(folders.values()), "topic STRING, partition INT, block BIGINT, first BIGINT, last BIGINT"))
        first, last = min(block["first"] for block in folders.values()), max(block["last"] for block in folders.values())
        stored = spark.read.schema("topic STRING, partition INT, block BIGINT, offset BIGINT").option("basePath", path).parquet(*folders)
        stored = stored.where(F.col("offset").between(first, last)).join(ranges, _FOLDERS).where("offset BETWEEN first AND last")
        # While records arrive in order, none is stored within the ranges of the batch, and its rows need no join.
        if not stored.isEmpty():
            fresh = rows.join(stored.select(*RECORD_KEY), RECORD_KEY, "left_anti")
    # All new rows of a block go to one file, so a block has as many files as batches touched it.
    fresh.select(*columns, "block").repartition(*_FOLDERS).write.mode("append").partitionBy(*_FOLDERS).parquet(path)


def ingest_batch(batch: DataFrame, readings_path: str, quarantine_path: str, topics: str | Iterable[str]) -> None:
    """Upsert one micro-batch into the readings and quarantine tables."""
    rows = decoded_records(batch, topics).persist()
    try:
        upsert(rows.where(F.col("status") == STATUS_OK), readings_path, READING_COLUMNS)
        upsert(rows.where(F.col("status") == STATUS_MALFORMED), quarantine_path, QUARANTINE_COLUMNS)
    finally:
        rows.unpersist()


def start_ingest(
    messages: DataFrame,
    readings_path: str,
    quarantine_path: str,
    checkpoint: str,
    topics: str | Iterable[str] = ("meteo", "meteo_dom"),
    available_now: bool = False,
    trigger: str | None = "2 seconds",
) -> StreamingQuery:
    """Start ingesting the stream ``messages`` into the readings and quarantine tables."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, readings_path, quarantine_path, topics)

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_readings(spark: SparkSession, readings_path: str) -> DataFrame:
    """The readings table with columns in their declared order; empty if nothing was stored yet."""
    stored = read_stored(spark, readings_path, READING_COLUMNS)
    return spark.createDataFrame([], ", ".join(f"{c} {_TYPES[c]}" for c in READING_COLUMNS)) if stored is None else stored.select(*READING_COLUMNS)
