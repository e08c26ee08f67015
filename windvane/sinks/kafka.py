"""Options of the Kafka sink, which needs the Kafka connector on the classpath."""

from __future__ import annotations


def kafka_sink_options(brokers: str, topic: str) -> dict[str, str]:
    """Writer options of the Kafka sink for one topic."""
    return {"kafka.bootstrap.servers": brokers, "topic": topic}
