"""Stream sources: the message topic (Kafka), a text socket, and folders of arriving files.

The Kafka and socket readers only pass options through to Spark's own sources; they need the Kafka
connector on the classpath and a reachable broker or peer respectively.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's Kafka source schema, which the stored message table also follows.
MESSAGE_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
# A record's position in the log: copies of one record share it.
RECORD_KEY = ("topic", "partition", "offset")
LINE_SCHEMA = "received_at TIMESTAMP, value STRING"
EXPORT_LINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def topic_list(topics: str | Iterable[str]) -> list[str]:
    """Topics from a comma-separated list or an iterable; a topic named twice is kept once."""
    names = topics.split(",") if isinstance(topics, str) else list(topics)
    return sorted({name.strip() for name in names if name.strip()})


def kafka_options(
    brokers: str,
    topics: str | Iterable[str],
    group_id: str | None = None,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> dict[str, str]:
    """Reader options of the Kafka source for a subscription to ``topics``."""
    options = {
        "kafka.bootstrap.servers": brokers,
        "subscribe": ",".join(topic_list(topics)),
        "startingOffsets": starting_offsets,
    }
    if group_id:
        options["groupIdPrefix"] = group_id
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def kafka_messages(spark: SparkSession, brokers: str, topics: str | Iterable[str], group_id: str | None = None, **kwargs) -> DataFrame:
    """Records of the subscribed topics as a stream with :data:`MESSAGE_SCHEMA`."""
    return spark.readStream.format("kafka").options(**kafka_options(brokers, topics, group_id, **kwargs)).load()


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Text lines received on a socket, with their arrival time: ``received_at, value``."""
    raw = (
        spark.readStream.format("socket")
        .option("host", host)
        .option("port", str(port))
        .option("includeTimestamp", "true")
        .load()
    )
    return raw.select(F.col("timestamp").alias("received_at"), "value")


def file_stream(
    spark: SparkSession, folder: str, schema: str, max_files_per_trigger: int | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Files arriving in ``folder`` as a stream; each file is read whole within one micro-batch."""
    reader = spark.readStream.schema(schema).format(file_format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
