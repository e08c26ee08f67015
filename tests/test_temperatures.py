"""Estimates of missing temperatures, and readings beside those of nearby stations."""

import datetime as dt
import random

import pytest
from comparison import duckdb_frame, row_differences, tables_dir
from pyspark.sql import functions as F

from windvane.plans.temperatures import (
    STATION_NEIGHBOUR_CHECK_SQL,
    fill_missing_temperatures,
    fill_missing_temperatures_query,
    station_neighbour_check,
    station_neighbour_check_query,
)
from windvane.sources.tables import OBSERVATIONS, read_table

START = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_neighbours_equal_their_sql(spark, scale):
    found = station_neighbour_check_query(spark, tables_dir(scale)).toPandas()
    assert row_differences(found, duckdb_frame(STATION_NEIGHBOUR_CHECK_SQL, tables_dir(scale))) == []


def test_neighbours_all_over_the_globe(spark, tmp_path):
    # Made-up stations: a dense town, stations everywhere, shared places, both poles, both sides of the date line.
    draw = random.Random(5)
    places = [(48 + draw.random() / 50, 2 + draw.random() / 50) for _ in range(60)]
    places += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(60)]
    places += [(90.0, 0.0), (-90.0, 10.0), (0.0, 179.9), (0.0, -179.9), (10.0, 10.0), (10.0, 10.0), (None, 1.0), (float("nan"), 1.0)]
    rows = [
        (k, START + dt.timedelta(hours=3 * hour), draw.choice([None, float("nan"), 280.0, 290.5]), lat, lon, None if k == 7 else k)
        for k, (lat, lon) in enumerate(places)
        for hour, share in enumerate((1.0, 0.3, 0.03))
        if draw.random() < share
    ]
    rows.append((0, START + dt.timedelta(days=9), 280.0, *places[0], 0))  # nobody else reports then
    columns = "station_id BIGINT, obs_time TIMESTAMP, temperature DOUBLE, latitude DOUBLE, longitude DOUBLE, altitude_m INT"
    observations = spark.createDataFrame(rows, columns)
    observations.toPandas().to_parquet(tmp_path / "observations.parquet")
    found = station_neighbour_check(observations).toPandas()
    assert set(found.n_neighbours) >= {0, 5}
    assert row_differences(found, duckdb_frame(STATION_NEIGHBOUR_CHECK_SQL, str(tmp_path))) == []


NEARBY = "station_id BIGINT, obs_time TIMESTAMP, temperature DOUBLE, latitude DOUBLE, longitude DOUBLE, altitude_m INT"


def test_search_tries_few_of_many_stations_nearby(spark, monkeypatch):
    # Made-up stations that share one place and always report.
    rows = [(k, START + dt.timedelta(hours=hour), 280.0, 48.0, 2.0, 0) for k in range(60) for hour in range(4)]
    frame, tried = type(spark.range(1)), []
    join = frame.join

    def watched(left, right, *how):
        if "km" in right.columns:
            tried.append(right.groupBy("station_id").count().agg(F.max("count")).first()[0])
        return join(left, right, *how)

    monkeypatch.setattr(frame, "join", watched)
    found = station_neighbour_check(spark.createDataFrame(rows, NEARBY))
    assert found.where("n_neighbours = 5").count() == len(rows)
    assert len(tried) == 1 and 5 <= tried[0] < 20


def test_readings_without_a_time_have_no_neighbours(spark):
    rows = [(k, time, 280.0, 48.0, 2.0, 0) for k in range(3) for time in (None, None, START)]
    found = station_neighbour_check(spark.createDataFrame(rows, NEARBY)).collect()
    assert sorted((r.station_id, r.obs_time is None, r.n_neighbours, r.farthest_km) for r in found if r.obs_time is None) == [(k, True, 0, None) for k in range(3)]
    assert [r.n_neighbours for r in found if r.obs_time] == [2, 2, 2]


@pytest.mark.parametrize("check", [fill_missing_temperatures, station_neighbour_check])
def test_no_observations(spark, sf001, check):
    assert check(read_table(spark, sf001, OBSERVATIONS).limit(0)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_estimates_are_close(spark, scale):
    found = fill_missing_temperatures_query(spark, tables_dir(scale)).toPandas()
    sql = """SELECT station_id, timezone('UTC', obs_time) AS obs_time, avg(temperature) FILTER (isfinite(temperature)) AS temp
             FROM observations GROUP BY ALL"""
    assert row_differences(found.drop(columns="estimate"), duckdb_frame(sql, tables_dir(scale))) == []
    assert found.estimate.between(200, 350).all()
    assert (found.estimate - found.temp).abs().mean() < 0.6


def test_own_temperature_is_not_used(spark, sf001):
    observations = read_table(spark, sf001, OBSERVATIONS).withColumn("dew_point", F.lit(None).cast("double"))  # so all rest on other times
    keys = ["station_id", "obs_time"]
    before = fill_missing_temperatures(observations).toPandas().set_index(keys).estimate
    for station, time in before.index[[0, 700, len(before) - 1]]:
        own = (F.col("station_id") == int(station)) & (F.unix_timestamp("obs_time") == int(time.tz_localize("UTC").timestamp()))
        for temperature in (None, 999.0):
            changed = observations.withColumn("temperature", F.when(own, F.lit(temperature).cast("double")).otherwise(F.col("temperature")))
            after = fill_missing_temperatures(changed).toPandas().set_index(keys).estimate
            assert abs(after[(station, time)] - before[(station, time)]) < 1e-9
            assert temperature is None or (after != before).any()


def test_estimates_of_lonely_readings(spark):
    def at(hours):
        return START + dt.timedelta(hours=hours)

    rows = [
        (1, at(0), 280.0, None, None), (1, at(24), None, None, 50), (1, at(48), 284.0, None, None),  # the days around
        (1, at(3), float("nan"), 280.0, 100),  # saturated air is as warm as its dew point
        (2, at(6), 270.0, 1.0, 50), (2, at(9), None, None, None),  # only another hour; a dew point out of range
        (3, at(0), None, None, None),  # no temperature at all
    ]
    found = fill_missing_temperatures(spark.createDataFrame(rows, "station_id BIGINT, obs_time TIMESTAMP, temperature DOUBLE, dew_point DOUBLE, humidity_pct INT"))
    estimates = {(r.station_id, round((r.obs_time.astimezone(dt.timezone.utc) - START).total_seconds() / 3600)): round(r.estimate, 6) for r in found.collect()}
    assert estimates == {(1, 0): 284.0, (1, 24): 282.0, (1, 48): 280.0, (1, 3): 280.0, (2, 6): 282.0, (2, 9): 270.0, (3, 0): 282.0}
    alone = spark.createDataFrame(rows[:1], "station_id BIGINT, obs_time TIMESTAMP, temperature DOUBLE, dew_point DOUBLE, humidity_pct INT")
    assert [r.estimate for r in fill_missing_temperatures(alone).collect()] == [None]
