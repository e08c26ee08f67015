"""Streaming jobs on file streams: restarts, late rows, per-batch resets, redelivery."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from windvane.plans.export import department_lines, feed_messages
from windvane.sinks.publishers import folder_publisher
from windvane.sources.delimited import scan_export
from windvane.sources.streams import EXPORT_LINE_SCHEMA, MESSAGE_SCHEMA, file_stream
from windvane.streaming.feed import start_feed_export
from windvane.streaming import ingest
from windvane.streaming.ingest import read_readings, start_ingest
from windvane.streaming.runs import feed_runs_stream, read_feed_runs, start_feed_runs

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
STATS = "window_start TIMESTAMP, window_end TIMESTAMP, dep STRING, temp_min DOUBLE, temp_max DOUBLE, temp_avg DOUBLE"


def _message(offset, seconds, text):
    value = None if text is None else text.encode("utf-8")
    return (None, value, "meteo", 0, offset, T0 + dt.timedelta(seconds=seconds), 0)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_feed_runs_join_across_late_readings(spark):
    folder = tempfile.mkdtemp()
    source, out = f"{folder}/in", f"{folder}/out"
    # Made-up messages: the late reading at 18 s joins the runs around it, and the last one ends the feed.
    files = [
        [_message(0, 0, '"A,280.0"'), _message(1, 10, '"A,nan"'), _message(2, 28, '"A,1.0"'), _message(3, 41, '"A,1.0"'), _message(4, 5, '"B,x"')],
        [_message(5, 18, '"A,281.0"')] * 3 + [_message(6, 60, '"B,1.0"')],
        [_message(7, 90000, '"Z,1.0"')],
    ]
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{source}/{i}")
        runs = feed_runs_stream(file_stream(spark, f"{source}/*", MESSAGE_SCHEMA))
        _run(start_feed_runs(runs, out, f"{folder}/checkpoint", available_now=True))
    found = {(r.dep, (r.run_start.minute * 60 + r.run_start.second), r.run_end.minute * 60 + r.run_end.second, r.n_readings, r.n_missing) for r in read_feed_runs(spark, out).collect()}
    assert found == {("A", 0, 28, 4, 1), ("A", 41, 41, 1, 0), ("B", 60, 60, 1, 0)}


def test_ingest_ignores_redelivered_records(spark):
    folder = tempfile.mkdtemp()
    source = f"{folder}/in"
    readings, quarantine, checkpoint = f"{folder}/readings", f"{folder}/quarantine", f"{folder}/checkpoint"
    first = [_message(0, 0, '"A,1.0"'), _message(1, 1, '"B,bad"'), _message(1, 1, '"B,bad"')]
    again = [_message(0, 0, '"A,1.0"'), _message(2, 2, '"C,nan"'), _message(1, 1, '"B,bad"')]
    for i, rows in enumerate([first, again]):
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{source}/{i}")
        stream = file_stream(spark, f"{source}/*", MESSAGE_SCHEMA)
        _run(start_ingest(stream, readings, quarantine, checkpoint, available_now=True))
    got = sorted((r.offset, r.dep, r.temp) for r in read_readings(spark, readings).collect())
    assert got == [(0, "A", 1.0), (2, "C", 0.0)]
    assert [r.offset for r in spark.read.parquet(quarantine).collect()] == [1]


def test_ingest_touches_only_the_blocks_of_its_batch(spark, monkeypatch):
    folder = tempfile.mkdtemp()
    monkeypatch.setattr(ingest, "BLOCK_OFFSETS", 10)
    listed = []
    read = ingest.read_stored
    monkeypatch.setattr(ingest, "read_stored", lambda spark, path, columns: listed.append(path) or read(spark, path, columns))

    def batch(*offsets):
        listed.clear()
        rows = spark.createDataFrame([_message(k, k, f'"A,{k}.0"') for k in offsets], MESSAGE_SCHEMA)
        ingest.ingest_batch(rows, f"{folder}/readings", f"{folder}/quarantine", "meteo")

    batch(*range(30))
    batch(5, 31, 32)
    assert sorted(listed) == [f"{folder}/readings/topic=meteo/partition=0/block={b}" for b in (0, 3)]
    batch(29, 30)
    found = sorted(r.offset for r in read_readings(spark, f"{folder}/readings").collect())
    assert found == list(range(33))


def test_ingest_compares_only_records_within_the_offsets_of_its_batch(spark, monkeypatch):
    folder = tempfile.mkdtemp()
    compared = []

    def batch(*positions):
        compared.clear()
        # Made-up messages; the two partitions have reached different offsets.
        rows = [(None, b'"A,1.0"', "meteo", partition, offset, T0, 0) for partition, offset in positions]
        ingest.ingest_batch(spark.createDataFrame(rows, MESSAGE_SCHEMA), f"{folder}/readings", f"{folder}/quarantine", "meteo")
        return sorted(compared)

    frame = type(spark.range(1))
    join = frame.join

    def watched(left, right, on, how="inner"):
        if how == "left_anti":
            compared.extend((r.partition, r.offset) for r in right.collect())
        return join(left, right, on, how)

    monkeypatch.setattr(frame, "join", watched)
    assert batch((0, 0), (0, 1), (1, 50), (1, 51)) == []
    assert batch((0, 2), (0, 50), (1, 52), (1, 53)) == []
    assert batch((0, 2), (0, 3), (1, 54)) == [(0, 2)]
    found = sorted((r.partition, r.offset) for r in read_readings(spark, f"{folder}/readings").collect())
    assert found == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 50), (1, 50), (1, 51), (1, 52), (1, 53), (1, 54)]


def test_stream_feed_export_equals_batch(spark):
    folder = tempfile.mkdtemp()
    source, outbox, checkpoint = f"{folder}/in", f"{folder}/outbox", f"{folder}/checkpoint"
    # Made-up export files for two departments.
    files = {
        "x.csv": ["station;Température;department (name)", "1;280.5;A", "2;;A", "3;281.0;B"],
        "y.csv": ["department (name);Température;station", "A;282.25;4", "A ;283.0;5"],
    }
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    lines = spark.createDataFrame(rows, EXPORT_LINE_SCHEMA)
    for i, name in enumerate(files):
        lines.where(F.col("file_name") == name).coalesce(1).write.parquet(f"{source}/{i}")
        stream = file_stream(spark, f"{source}/*", EXPORT_LINE_SCHEMA, max_files_per_trigger=1)
        _run(start_feed_export(stream, "A", folder_publisher(outbox), checkpoint, f"{folder}/rejects", available_now=True))
    got = sorted(tuple(r) for r in spark.read.parquet(f"{outbox}/batch-*").collect())
    want = sorted(tuple(r) for r in feed_messages(department_lines(scan_export(lines).accepted, "A")).collect())
    assert got == want and len(got) == 3


def _state_entries(query):
    """Entries that each stateful step of a finished stream holds, the fewest first."""
    _run(query)
    return sorted(step["numRowsTotal"] for step in query.lastProgress["stateOperators"])


def test_readings_join_their_run_as_they_arrive(spark):
    folder = tempfile.mkdtemp()
    # Made-up messages of one department, each delivered twice: one run, which is still open.
    spark.createDataFrame([_message(k, k, '"A,1.0"') for k in range(20)] * 2, MESSAGE_SCHEMA).write.parquet(f"{folder}/in")
    runs = feed_runs_stream(file_stream(spark, f"{folder}/in", MESSAGE_SCHEMA))
    assert _state_entries(start_feed_runs(runs, f"{folder}/out", f"{folder}/checkpoint", available_now=True)) == [1, 20]


def test_decoded_records_carry_their_payload_once(spark):
    rows = spark.createDataFrame([_message(0, 0, '"A,1.0"')] * 2, MESSAGE_SCHEMA)
    decoded = ingest.decoded_records(rows, "meteo")
    assert [name for name, kind in decoded.dtypes if kind == "binary"] == ["raw_value"]
    assert [bytes(r.raw_value) for r in decoded.collect()] == [b'"A,1.0"']
