"""Jobs that judge single temperatures: estimates for missing ones, and a comparison with nearby stations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windvane.plans.stations import is_finite, usual_sql, usual_value
from windvane.sources.tables import OBSERVATIONS, read_table

ZERO_CELSIUS = 273.15
#: Days before and after a reading whose temperatures at the same hour stand in for it.
NEAR_DAYS = 5

NEIGHBOURS = 5
EARTH_RADIUS_KM = 6371.0
#: Fall of the temperature with height, in kelvin per metre.
LAPSE_RATE = 0.0065
#: Stations are searched in cubes around the globe's centre; the smallest have sides of 2 ** -11 earth radii (3 km).
_FINEST = 12


def _from_humidity(dew_point: Column, humidity: Column) -> Column:
    """Temperature in kelvin of air with this dew point (kelvin) and relative humidity (percent).

    Inverts the Magnus formula, whose constants over water are 17.62 and 243.12 degrees Celsius. NULL
    if a measure is missing or out of any natural range.
    """
    dew = dew_point - ZERO_CELSIUS
    vapour = 17.62 * dew / (243.12 + dew) - F.log(humidity / 100)
    return F.when(dew.between(-100, 60) & humidity.between(1, 100), 243.12 * vapour / (17.62 - vapour) + ZERO_CELSIUS)


def fill_missing_temperatures(observations: DataFrame) -> DataFrame:
    """One row per station and time: station_id, obs_time, temp (the mean; NULL if missing), estimate.

    The estimate uses no temperature of its own station and time. It follows from dew point and humidity
    where both are known. Otherwise it is the mean at the same hour of the days around, else of the station's
    last reading before and the first one after. A station without any other temperature gets the mean of the
    station that reports most. The estimate is NULL only if no other temperature exists.
    """

    def mean(name: str) -> Column:
        return F.avg(F.when(is_finite(name), F.col(name).cast("double")))

    rows = observations.groupBy("station_id", "obs_time").agg(
        mean("temperature").alias("temp"), _from_humidity(mean("dew_point"), mean("humidity_pct")).alias("by_air")
    )
    # Two stations are enough: one of them is another than the reading's own.
    busiest = observations.where(is_finite("temperature")).groupBy("station_id").agg(F.count("*").alias("n"), F.avg("temperature").alias("mean"))
    busiest = busiest.orderBy(F.desc("n"), "station_id").limit(2).agg(F.sort_array(F.collect_list(F.struct("n", "station_id", "mean")), asc=False))
    elsewhere = F.filter("busiest", lambda s: s["station_id"] != F.col("station_id"))

    # Rows are one per station and time by now, so a station's share is bounded by its years of service.
    same_hour = Window.partitionBy("station_id", F.hour("obs_time")).orderBy("obs_time")
    before, after = same_hour.rowsBetween(-NEAR_DAYS, -1), same_hour.rowsBetween(1, NEAR_DAYS)
    station = Window.partitionBy("station_id").rowsBetween(Window.unboundedPreceding, -1)
    last, first = (F.last("temp", ignorenulls=True).over(station.orderBy(order)) for order in (F.col("obs_time"), F.desc("obs_time")))

    def middle(a: Column, b: Column) -> Column:
        return (F.coalesce(a, b) + F.coalesce(b, a)) / 2

    return (
        rows.withColumn("by_days", middle(F.avg("temp").over(before), F.avg("temp").over(after)))
        .withColumn("by_station", middle(last, first))
        .withColumn("busiest", busiest.scalar())
        .select("station_id", "obs_time", "temp", F.coalesce("by_air", "by_days", "by_station", F.get(elsewhere, F.lit(0))["mean"]).alias("estimate"))
    )


def _cell(name: str, level: int) -> Column:
    """Which cube of side ``2 ** (1 - level)`` a coordinate between -1 and 1 falls into."""
    return F.floor(F.col(name) * 2.0 ** (level - 1))


def _near_stations(some: DataFrame, stations: DataFrame, level: int) -> DataFrame:
    """Pairs (station_id, other, km) of ``some`` stations and those no farther away than the side of a cube; at level 0, all.

    Two such stations lie in the same cube or in adjacent ones, so only these are compared.
    """
    here = some.select("*", *(_cell(c, level).alias(f"cell_{c}") for c in "xyz"))
    around = stations.select(F.col("station_id").alias("other"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"), "x", "y", "z")
    for c in "xyz":
        around = around.withColumn(f"cell_{c}", F.explode(F.sequence(_cell(c, level) - 1, _cell(c, level) + 1)))
    pairs = here.drop("x", "y", "z").join(around.drop("x", "y", "z"), [f"cell_{c}" for c in "xyz"]).where("station_id != other")
    # Half the chord between the two points, squared, by the haversine formula.
    half = F.sin((F.col("other_lat") - F.col("lat")) / 2) ** 2 + F.cos("lat") * F.cos("other_lat") * F.sin((F.col("other_lon") - F.col("lon")) / 2) ** 2
    pairs = pairs.select("station_id", "other", F.least(half, F.lit(1.0)).alias("half"))
    if level:
        pairs = pairs.where(F.col("half") < 4.0**-level * (1 - 1e-9))
    return pairs.select("station_id", "other", (2 * EARTH_RADIUS_KM * F.asin(F.sqrt("half"))).alias("km"))


def station_neighbour_check(observations: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """Each temperature beside those of the nearest stations at the same time, all reduced to sea level.

    Returns station_id, obs_time, temp_sea, n_neighbours, neighbour_avg and farthest_km. Stations without a
    usual latitude, longitude or altitude are left out. At equal distance the lower station_id comes first.

    The search starts within a radius in which a station has about enough others. Readings that find too
    few there, since stations are sparse or silent at the time, go on with twice the radius. Each search tries
    only the nearest stations within its radius, and later ones try more of them.
    """
    places = observations.groupBy("station_id").agg(*(usual_value(observations, c) for c in ("latitude", "longitude", "altitude_m")))
    lat, lon = F.col("lat"), F.col("lon")
    stations = (
        places.where(is_finite("latitude") & is_finite("longitude") & is_finite("altitude_m"))
        .select("station_id", F.radians("latitude").alias("lat"), F.radians("longitude").alias("lon"), "altitude_m")
        .select("*", (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
        .checkpoint()
    )
    means = observations.where(is_finite("temperature")).groupBy("station_id", "obs_time").agg(F.avg("temperature").alias("temp"))
    # A reading wants as many neighbours as there are, up to the limit; none without a time.
    reporting = F.count("obs_time").over(Window.partitionBy("obs_time"))
    readings = (
        means.join(stations, "station_id")
        .select("station_id", "obs_time", (F.col("temp") + LAPSE_RATE * F.col("altitude_m")).alias("temp_sea"))
        .withColumn("wanted", F.least(reporting - 1, F.lit(neighbours)))
        .checkpoint()
    )

    cubes = [F.approx_count_distinct(F.struct(*(_cell(c, level) for c in "xyz"))) for level in range(_FINEST + 1)]
    n, *occupied = stations.agg(F.count("*"), *cubes).first()
    level = max([0, *(k for k, cells in enumerate(occupied) if n > neighbours * cells)])

    # A search tries about twice the stations that it takes to find enough, given the share that reports at a time.
    total, times = readings.agg(F.count("*"), F.approx_count_distinct("obs_time")).first()
    tried = 2 * neighbours * n * times // max(total, 1) + 1

    others = readings.select(F.col("station_id").alias("other"), "obs_time", F.col("temp_sea").alias("other_temp"))
    by_distance = Window.partitionBy("station_id").orderBy("km", "other")
    nearest = Window.partitionBy("station_id", "obs_time").orderBy("km", "other")
    searched = readings.selectExpr("*", "0L AS n_neighbours", "double(NULL) AS neighbour_avg", "double(NULL) AS farthest_km")
    settled = []
    while True:
        settled.append(searched.where("n_neighbours >= wanted").drop("wanted"))
        waiting = searched.where("n_neighbours < wanted").select(*readings.columns)
        if waiting.isEmpty():
            return reduce(DataFrame.union, settled)
        searching = stations.join(waiting.select("station_id").distinct(), "station_id", "left_semi")
        near = _near_stations(searching, stations, level).withColumn("place", F.row_number().over(by_distance)).where(F.col("place") <= tried)
        found = (
            waiting.select("station_id", "obs_time")
            .join(near.drop("place"), "station_id")
            .join(others, ["other", "obs_time"])
            .withColumn("rank", F.row_number().over(nearest))
            .where(F.col("rank") <= neighbours)
            .groupBy("station_id", "obs_time")
            .agg(F.count("*").alias("n_neighbours"), F.avg("other_temp").alias("neighbour_avg"), F.max("km").alias("farthest_km"))
        )
        searched = waiting.join(found, ["station_id", "obs_time"], "left").fillna(0, "n_neighbours").checkpoint()
        level, tried = max(level - 1, 0), 4 * tried


def fill_missing_temperatures_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_missing_temperatures(read_table(spark, tables_dir, OBSERVATIONS))


def station_neighbour_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return station_neighbour_check(read_table(spark, tables_dir, OBSERVATIONS))


# Equivalent SQL (DuckDB dialect) over the stored table: every pair of readings of one time is compared.
STATION_NEIGHBOUR_CHECK_SQL = f"""
WITH {",".join(map(usual_sql, ("latitude", "longitude", "altitude_m")))},
readings AS (
    SELECT station_id, obs_time, avg(temperature) + {LAPSE_RATE} * any_value(altitude_m) AS temp_sea,
           radians(any_value(latitude)) AS lat, radians(any_value(longitude)) AS lon
    FROM (SELECT station_id, obs_time, temperature FROM observations WHERE isfinite(temperature))
    JOIN latitude_usual USING (station_id) JOIN longitude_usual USING (station_id) JOIN altitude_m_usual USING (station_id)
    GROUP BY station_id, obs_time
),
pairs AS (
    SELECT a.station_id, a.obs_time, b.station_id AS other, b.temp_sea,
           {2 * EARTH_RADIUS_KM} * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2))) AS km
    FROM readings a JOIN readings b ON a.obs_time = b.obs_time AND a.station_id != b.station_id
),
nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY station_id, obs_time ORDER BY km, other) <= {NEIGHBOURS})
SELECT r.station_id, timezone('UTC', r.obs_time) AS obs_time, any_value(r.temp_sea) AS temp_sea, count(n.other) AS n_neighbours,
       avg(n.temp_sea) AS neighbour_avg, max(n.km) AS farthest_km
FROM readings r LEFT JOIN nearest n ON r.station_id = n.station_id AND r.obs_time = n.obs_time
GROUP BY r.station_id, r.obs_time
"""
