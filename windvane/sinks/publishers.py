"""Publishers of feed messages: to a Kafka topic, or to a folder that keeps what was sent.

A publisher is a function of (messages, batch id). It delivers each unit of the feed, usually a file, in
order: one task sends all messages of a unit, sorted, and to one partition of the topic where their
number is given. Units are independent of each other, so a feed of many files is sent in parallel. A
batch that is repeated after a failure is sent again, so delivery is at least once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.sinks.kafka import kafka_sink_options

Publisher = Callable[[DataFrame, int], None]


def in_delivery_order(messages: DataFrame, unit: str, order: str) -> DataFrame:
    """``messages`` with every ``unit`` in one task, sorted by ``order``."""
    return messages.repartition(unit).sortWithinPartitions(unit, order)


def topic_records(messages: DataFrame, unit: str = "file_name", order: str = "line_no", partitions: int | None = None) -> DataFrame:
    """Keyless records in delivery order: ``value`` in UTF-8, and ``partition`` if the topic has ``partitions``."""
    rows = in_delivery_order(messages, unit, order)
    value = F.col("value").cast("binary").alias("value")
    if partitions is None:
        return rows.select(value)
    return rows.select(value, F.pmod(F.xxhash64(unit), F.lit(partitions)).cast("int").alias("partition"))


def kafka_publisher(
    brokers: str, topic: str = "meteo", unit: str = "file_name", order: str = "line_no", partitions: int | None = None
) -> Publisher:
    """Send message values to ``topic`` as keyless records.

    Kafka keeps the order within a partition only. With ``partitions``, the number of the topic's
    partitions, each unit goes to one of them; without, the producer spreads it over all.
    """

    def publish(messages: DataFrame, batch_id: int) -> None:
        records = topic_records(messages, unit, order, partitions)
        records.write.format("kafka").options(**kafka_sink_options(brokers, topic)).save()

    return publish


def folder_publisher(folder: str, unit: str = "file_name", order: str = "line_no") -> Publisher:
    """Write each batch's messages with their origin to ``folder/batch-<id>``, in delivery order."""

    def publish(messages: DataFrame, batch_id: int) -> None:
        in_delivery_order(messages, unit, order).write.mode("overwrite").parquet(f"{folder}/batch-{batch_id:012d}")

    return publish


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """All messages that a :func:`folder_publisher` has stored."""
    return spark.read.parquet(f"{folder}/batch-*")
