"""The feeder: publish one department's readings from export files, once or as files arrive.

Export files arrive whole, so every micro-batch holds complete files and each is bound by its own
header. A micro-batch is scanned like the batch export. The department's lines are encoded as message
values and handed to a publisher, which keeps each file's lines in order; rejected files and bad lines
are stored. Delivery is at least once, since a batch repeated after a restart is published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from windvane.plans.export import send_feed
from windvane.sinks.publishers import Publisher
from windvane.streaming.exports import scan_arrived


def start_feed_export(
    arrivals: DataFrame,
    department: str,
    publish: Publisher,
    checkpoint: str,
    rejects: str,
    available_now: bool = False,
    trigger: str | None = "1 second",
) -> StreamingQuery:
    """Start publishing ``department``'s readings from a stream of export lines or of arriving files.
    Files and lines that cannot be read go to the folder ``rejects``, batch by batch."""

    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the scan reads the batch several times
        try:
            send_feed(scan_arrived(batch), publish, f"{rejects}/batch-{batch_id:012d}", department, batch_id=batch_id)
        finally:
            batch.unpersist()

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(emit)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()
