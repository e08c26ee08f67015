"""Options of the Kafka source and sink (no broker is reachable in tests)."""

from pyspark.sql import functions as F

from windvane.sinks.kafka import kafka_sink_options
from windvane.sinks.publishers import topic_records
from windvane.sources.streams import kafka_options, topic_list


def test_topic_list_reads_each_topic_once():
    assert topic_list("meteo,meteo_dom,meteo") == ["meteo", "meteo_dom"]
    assert topic_list(["meteo", " meteo "]) == ["meteo"]


def test_kafka_source_options():
    options = kafka_options("b1:9092,b2:9092", "meteo,meteo", group_id="group1", max_offsets_per_trigger=1000)
    assert options == {
        "kafka.bootstrap.servers": "b1:9092,b2:9092",
        "subscribe": "meteo",
        "startingOffsets": "latest",
        "groupIdPrefix": "group1",
        "maxOffsetsPerTrigger": "1000",
    }


def test_kafka_sink_records(spark):
    assert kafka_sink_options("b:9092", "meteo") == {"kafka.bootstrap.servers": "b:9092", "topic": "meteo"}
    # Made-up messages of many files, in no order.
    rows = [(f"f{k % 40}", k, f"{k % 40}:{k}") for k in range(4000)]
    messages = spark.createDataFrame(rows, "file_name STRING, line_no INT, value STRING").orderBy(F.rand(1)).repartition(7)
    assert topic_records(messages).columns == ["value"]
    records = topic_records(messages, partitions=3).select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("at"))
    places, last = {}, {}
    for r in records.orderBy("at").collect():
        name, line = r.value.decode().split(":")
        places.setdefault(name, set()).add((r.task, r.partition))
        assert last.get(name, -1) < int(line)
        last[name] = int(line)
    assert len(places) == 40 and all(len(p) == 1 for p in places.values())
    assert {partition for p in places.values() for _, partition in p} == {0, 1, 2}
