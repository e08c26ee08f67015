"""Jobs that judge readings by what is usual: a register of stations, and the feed against its normals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions import clean_key
from windvane.functions.times import utc_day, utc_slot
from windvane.plans.messages import readings
from windvane.sources.streams import RECORD_KEY
from windvane.sources.tables import MESSAGES, OBSERVATIONS, read_table

#: What the register holds for each station, beside the times of its readings.
STATION_DETAILS = (
    "station_name", "commune_name", "department_name", "department_code", "region_name", "region_code",
    "latitude", "longitude", "altitude_m",
)
PERIOD_SECONDS = 3 * 3600
_DAY_PERIODS = 24 * 3600 // PERIOD_SECONDS


def usual_value(observations: DataFrame, name: str) -> Column:
    """Aggregate: the most frequent value of a column; ties go to the smallest, and NaN is no value."""
    number = observations.schema[name].dataType.simpleString() in ("double", "float")
    value = F.when(~F.isnan(name), F.col(name)) if number else F.col(name)
    return F.mode(value, deterministic=True).alias(name)


def station_directory(observations: DataFrame) -> DataFrame:
    """One row per station with its most frequent details, each column by itself; ties go to the smallest.

    NULL and NaN are no values. ``n_respelled`` counts the rows whose department name differs from the
    one chosen. ``first_time``, ``last_time`` and ``n_times`` describe the distinct times of its rows.
    """
    # Rows shrink to one per station and time before the distinct times are counted.
    times = observations.groupBy("station_id", "obs_time").agg(F.lit(1).alias("one")).groupBy("station_id")
    times = times.agg(F.min("obs_time").alias("first_time"), F.max("obs_time").alias("last_time"), F.count("*").alias("n_times"))
    spellings = observations.where("department_name IS NOT NULL").groupBy("station_id", "department_name").count()
    respelled = spellings.groupBy("station_id").agg((F.sum("count") - F.max("count")).alias("n_respelled"))
    return (
        observations.groupBy("station_id")
        .agg(*(usual_value(observations, name) for name in STATION_DETAILS))
        .join(respelled, "station_id", "left")
        .join(times, "station_id")
        .select("station_id", *STATION_DETAILS, F.coalesce("n_respelled", F.lit(0)).alias("n_respelled"), "first_time", "last_time", "n_times")
    )


def is_finite(value: str) -> Column:
    return F.abs(value) < float("inf")  # also false for NaN, which is above infinity


def _cleaned_means(rows: DataFrame, name: str, keys: list[str], value: str) -> DataFrame:
    """Number and mean of ``value`` per cleaned name and ``keys``: dep, keys, n, mean.

    Names are cleaned after a first aggregation, so each spelling is cleaned once per group, not per row.
    """
    partial = rows.where(is_finite(value)).groupBy(F.col(name).alias("dep"), *keys).agg(F.count("*").alias("n"), F.sum(value).alias("total"))
    merged = partial.withColumn("dep", clean_key(F.col("dep"))).where("dep != ''").groupBy("dep", *keys)
    return merged.agg(F.sum("n").alias("n"), F.sum("total").alias("total")).select("dep", *keys, "n", (F.col("total") / F.col("n")).alias("mean"))


def feed_against_normals(messages: DataFrame, observations: DataFrame) -> DataFrame:
    """The feed's mean temperature per department and 3-hour period beside the usual one.

    The normal is the mean of the department's observations in the same month and the same three hours
    of the day, of any year. Both sides are reduced to such groups before they meet. Departments are
    matched by their cleaned names, and those without observations keep their rows. Missing, NaN and
    infinite readings are left out.
    """
    feed = readings(messages, missing_as_zero=False).select(*RECORD_KEY, "ts", "dep", "temp").distinct()
    slots = feed.withColumn("slot", utc_slot("ts", PERIOD_SECONDS))
    start = F.timestamp_seconds(F.col("slot") * PERIOD_SECONDS)
    current = _cleaned_means(slots, "dep", ["slot"], "temp").select(
        "dep", start.alias("period_start"), F.month(utc_day(start)).alias("month"), F.pmod("slot", F.lit(_DAY_PERIODS)).alias("hours"), "n", "mean"
    )
    past = observations.select(
        "department_name", "temperature", F.month(utc_day("obs_time")).alias("month"), F.pmod(utc_slot("obs_time", PERIOD_SECONDS), F.lit(_DAY_PERIODS)).alias("hours")
    )
    normals = _cleaned_means(past, "department_name", ["month", "hours"], "temperature").withColumnsRenamed({"n": "n_normal", "mean": "normal_avg"})
    return current.join(normals, ["dep", "month", "hours"], "left").select(
        "dep",
        "period_start",
        F.col("n").alias("n_readings"),
        F.col("mean").alias("feed_avg"),
        F.coalesce("n_normal", F.lit(0)).alias("n_normal"),
        "normal_avg",
        (F.col("mean") - F.col("normal_avg")).alias("deviation"),
    )


def station_directory_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_directory(read_table(spark, tables_dir, OBSERVATIONS))


def feed_against_normals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed_against_normals(read_table(spark, tables_dir, MESSAGES), read_table(spark, tables_dir, OBSERVATIONS))


def usual_sql(name: str) -> str:
    value = f"CASE WHEN NOT isnan({name}) THEN {name} END" if name in ("latitude", "longitude") else name
    return f"""
{name}_usual AS (
    SELECT station_id, value AS {name} FROM (SELECT station_id, {value} AS value, count(*) AS n FROM observations GROUP BY 1, 2)
    WHERE value IS NOT NULL QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY n DESC, value) = 1
)"""


# Equivalent SQL (DuckDB dialect) over the stored table.
STATION_DIRECTORY_SQL = f"""
WITH {",".join(map(usual_sql, STATION_DETAILS))}
SELECT o.station_id, {", ".join(f"any_value(u{k}.{name}) AS {name}" for k, name in enumerate(STATION_DETAILS))},
       count(*) FILTER (o.department_name != u2.department_name) AS n_respelled,
       timezone('UTC', min(obs_time)) AS first_time, timezone('UTC', max(obs_time)) AS last_time, count(DISTINCT obs_time) AS n_times
FROM observations o {" ".join(f"LEFT JOIN {name}_usual u{k} USING (station_id)" for k, name in enumerate(STATION_DETAILS))}
GROUP BY o.station_id
"""
