"""Tables kept from arriving export files: corrections, any order of arrival, restarts."""

import random

import duckdb
import pytest

from windvane.sources.delimited import scan_export
from windvane.sources.streams import EXPORT_LINE_SCHEMA, file_stream
from windvane.streaming.exports import (
    DAILY_STATS_SQL,
    LATEST_OBSERVATIONS_SQL,
    arriving_files,
    read_daily_stats,
    read_observations,
    start_export_ingest,
)

HEADER = "station;date (UTC);Température;department (name)"


def made_up_files():
    """Four exports of the same stations and times with corrections, and one without temperatures."""
    draw = random.Random(7)
    files = {}
    for name in ("2021-a", "2021-b", "2022-é", "2022-z"):
        lines = [HEADER]
        for _ in range(80):
            time = f"2021-{draw.choice((1, 2, 3)):02d}-0{draw.randrange(1, 4)}T{draw.choice((0, 21)):02d}:00:00+00:00"
            lines.append(f"{draw.randrange(1, 5)};{time};{draw.choice(('281.5', '290.25', 'nan', '', '279.0'))};{draw.choice(('A', 'B', ''))}")
        files[name] = [*lines, "x;2021-01-01T00:00:00+00:00;1.0;A", "7;no time;1.0;A", "short"]
    files["2023"] = ["station;date (UTC);department (name)", "1;2021-01-01T00:00:00+00:00;A"]
    return files


def wanted(spark, lines):
    accepted = scan_export(lines).accepted.toPandas()
    accepted["station_id"] = accepted["station_id"].astype("Int64")
    connection = duckdb.connect()
    connection.register("accepted", accepted)
    latest = {(r[0], str(r[1])): (r[2], str(r[3]), r[4], r[5]) for r in connection.execute(LATEST_OBSERVATIONS_SQL).fetchall()}
    return latest, connection.execute(DAILY_STATS_SQL).fetchall()


@pytest.mark.parametrize("arrivals", [[(0, 1, 2, 3, 4)], [(3, 0), (4, 3), (2, 1)]])
def test_tables_from_files_in_any_order(spark, tmp_path, arrivals):
    files = made_up_files()
    names = list(files)
    lines = spark.createDataFrame([(f"{n}.csv", i + 1, x) for n, xs in files.items() for i, x in enumerate(xs)], EXPORT_LINE_SCHEMA)
    (tmp_path / "in").mkdir()
    for step, arriving in enumerate(arrivals):
        # A file delivered again comes in another folder, so the stream takes it for a new one.
        folder = tmp_path / "in" / str(step)
        folder.mkdir()
        for k in arriving:
            (folder / f"{names[k]}.csv").write_text("\n".join(files[names[k]]) + "\n", encoding="utf-8")
        query = start_export_ingest(
            arriving_files(spark, f"{tmp_path}/in/*"), f"{tmp_path}/table", f"{tmp_path}/checkpoint", f"{tmp_path}/rejects", f"{tmp_path}/daily", available_now=True
        )
        query.awaitTermination()
    latest, daily = wanted(spark, lines)
    found = read_observations(spark, f"{tmp_path}/table").collect()
    nothing = {"None": "nan"}  # pandas does not tell a missing number from not-a-number
    assert {(r.station_id, str(r.obs_time)): (r.dep, nothing.get(str(r.temp), str(r.temp)), r.file_name, r.line_no) for r in found} == {
        k: (d, nothing.get(t, t), f, n) for k, (d, t, f, n) in latest.items()
    }
    assert len(found) == len(latest)
    stats = {(r.dep, r.day): tuple(r)[2:6] for r in read_daily_stats(spark, f"{tmp_path}/daily").collect()}
    assert stats == {(r[0], r[1]): r[2:6] for r in daily}
    rejected = spark.read.parquet(f"{tmp_path}/rejects/batch-*/files").select("file_name").distinct().collect()
    assert [r.file_name for r in rejected] == ["2023.csv"]
    assert {r.line for r in spark.read.parquet(f"{tmp_path}/rejects/batch-*/lines").collect()} == {"short"}
    assert spark.read.parquet(f"{tmp_path}/rejects/batch-*/unplaced").select("file_name", "line_no").distinct().count() == 8


def test_withdrawn_readings_leave_the_statistics(spark, tmp_path):
    # Made-up exports: the second one moves the only reading of A to B.
    for step, dep in enumerate("AB"):
        rows = [("f" + str(step), 1, HEADER), ("f" + str(step), 2, f"1;2021-01-01T00:00:00+00:00;280.0;{dep}")]
        spark.createDataFrame(rows, EXPORT_LINE_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in/{step}")
        stream = file_stream(spark, f"{tmp_path}/in/*", EXPORT_LINE_SCHEMA)
        start_export_ingest(stream, f"{tmp_path}/t", f"{tmp_path}/c", f"{tmp_path}/r", f"{tmp_path}/d", available_now=True).awaitTermination()
    assert [r.dep for r in read_daily_stats(spark, f"{tmp_path}/d").collect()] == ["B"]
    stream = file_stream(spark, f"{tmp_path}/in/*", EXPORT_LINE_SCHEMA)
    other = start_export_ingest(stream, f"{tmp_path}/t", f"{tmp_path}/other", f"{tmp_path}/r", available_now=True)
    with pytest.raises(Exception, match="belongs to another stream"):
        other.awaitTermination()
