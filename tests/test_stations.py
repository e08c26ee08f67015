"""The register of stations and the feed against its normals."""

import datetime as dt

import pytest
from comparison import duckdb_frame, row_differences, tables_dir

from windvane.plans.stations import STATION_DIRECTORY_SQL, feed_against_normals, station_directory_query
from windvane.sources.streams import MESSAGE_SCHEMA


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_directory_equals_its_sql(spark, scale):
    found = station_directory_query(spark, tables_dir(scale)).toPandas()
    assert row_differences(found, duckdb_frame(STATION_DIRECTORY_SQL, tables_dir(scale))) == []


def test_feed_against_normals(spark):
    def at(month, day, hour, second=0):
        return dt.datetime(2021, month, day, hour, 0, second, tzinfo=dt.timezone.utc)

    # Made-up readings: copies, spellings of one name, missing and infinite readings, a department without observations.
    sent = [
        (0, at(3, 1, 6), '"Cote d\'Or,280.0"'), (0, at(3, 1, 6), '"Cote d\'Or,280.0"'), (1, at(3, 1, 8, 59), '" Cote d\'Or,284.0"'),
        (2, at(3, 1, 9), '"CotedOr,290.0"'), (3, at(3, 1, 6), '"CotedOr,nan"'), (4, at(3, 1, 6), '"CotedOr,inf"'),
        (5, at(3, 1, 0), '"New,270.5"'), (6, at(3, 1, 0), '"é,270.5"'), (7, at(3, 1, 0), "junk"), (8, at(3, 1, 0), '"New,NaN"'),
    ]
    messages = spark.createDataFrame([(None, v.encode(), "meteo", 0, k, t, 0) for k, t, v in sent], MESSAGE_SCHEMA)
    past = [("CotedOr", at(3, 5, 6), 279.0), ("Cote dOr", at(3, 9, 6), 281.0), ("CotedOr", at(4, 5, 6), 1.0), ("CotedOr", at(3, 5, 9), None), (None, at(3, 1, 0), 5.0)]
    observations = spark.createDataFrame(past, "department_name STRING, obs_time TIMESTAMP, temperature DOUBLE")
    found = {(r.dep, r.period_start.hour): tuple(r)[2:] for r in feed_against_normals(messages, observations).collect()}
    assert found == {("CotedOr", 6): (2, 282.0, 2, 280.0, 2.0), ("CotedOr", 9): (1, 290.0, 0, None, None), ("New", 0): (1, 270.5, 0, None, None)}
