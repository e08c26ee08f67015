"""Tables kept current as export files arrive: station observations, and daily statistics from them.

Each micro-batch holds whole files. Their lines are scanned like the batch export, with rejected files
and bad lines set aside. An observation is known by station and time. Of several lines about it, the one
with the greatest file name counts, and within a file the last one. This choice is a maximum, so neither
the order of arrival nor a repeated file changes the table.

A batch rewrites the months that it touches. The daily statistics of those months are computed anew from
the corrected observations, so a value that a later export withdraws leaves no trace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windvane.functions.times import utc_day
from windvane.operators.stats import keyed_stats
from windvane.sinks.versioned import PeriodTable
from windvane.sources.delimited import ExportScan, read_export_files, scan_export

OBSERVATION_SCHEMA = "station_id BIGINT, obs_time TIMESTAMP, dep STRING, temp DOUBLE, file_name STRING, line_no BIGINT"
DAILY_SCHEMA = "dep STRING, day DATE, n_readings BIGINT, n_missing BIGINT, temp_min DOUBLE, temp_max DOUBLE, temp_avg DOUBLE"


def arriving_files(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving in ``folder`` as a stream of their paths; their content is not read here."""
    reader = spark.readStream.format("binaryFile").schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("path")


def scan_arrived(batch: DataFrame) -> ExportScan:
    """The export files of one micro-batch: either their paths, or their lines (file_name, line_no, line)."""
    if "path" not in batch.columns:
        return scan_export(batch)
    return read_export_files(batch.sparkSession, [r["path"] for r in batch.select("path").collect()]).scan()


def latest_observations(lines: DataFrame) -> DataFrame:
    """One row per station and time: that of the greatest file name and, within it, line number."""
    latest = F.max(F.struct("file_name", "line_no", "dep", "temp")).alias("latest")
    return lines.groupBy("station_id", "obs_time").agg(latest).select("station_id", "obs_time", "latest.dep", "latest.temp", "latest.file_name", "latest.line_no")


def daily_stats(observations: DataFrame) -> DataFrame:
    """Statistics per department and UTC day. Missing temperatures are counted and otherwise left out."""
    present = F.when(~F.isnan("temp"), F.col("temp"))
    rows = observations.where("dep IS NOT NULL").select("dep", utc_day("obs_time").alias("day"), present.alias("temp"))
    stats = keyed_stats(rows, ["dep", "day"], "temp", with_count=True)
    totals = rows.groupBy("dep", "day").agg(F.count("*").alias("n_all"))
    return totals.join(stats, ["dep", "day"]).select(
        "dep", "day", F.col("n_all").alias("n_readings"), (F.col("n_all") - F.col("n_readings")).alias("n_missing"), "temp_min", "temp_max", "temp_avg"
    )


def ingest_exports(scan: ExportScan, observations: PeriodTable, daily: PeriodTable | None, rejects: str, batch_id: int) -> None:
    """Bring the observations table, and the daily statistics if there are any, up to date with one batch."""
    placed = F.col("station_id").isNotNull() & F.col("obs_time").isNotNull()
    month = F.date_format(utc_day("obs_time"), "yyyy-MM")
    fresh = latest_observations(scan.accepted.where(placed)).withColumn("month", month).persist()
    try:
        months = sorted(r["month"] for r in fresh.select("month").distinct().collect())
        stored = observations.before(batch_id, months)
        observations.replace(latest_observations(fresh.drop("month").unionByName(stored)).withColumn("month", month), "month", months, batch_id)
        if daily is not None:
            current = observations.before(batch_id + 1, months)
            daily.replace(daily_stats(current).withColumn("month", F.date_format("day", "yyyy-MM")), "month", months, batch_id)
    finally:
        fresh.unpersist()
    folder = f"{rejects}/batch-{batch_id:012d}"
    scan.store_rejects(folder)
    scan.accepted.where(~placed).write.mode("overwrite").parquet(f"{folder}/unplaced")


def start_export_ingest(
    arrivals: DataFrame,
    observations: str,
    checkpoint: str,
    rejects: str,
    daily: str | None = None,
    available_now: bool = False,
    trigger: str | None = "1 minute",
) -> StreamingQuery:
    """Keep the table at ``observations``, and daily statistics at ``daily`` if given, current.

    ``arrivals`` is a stream of :func:`arriving_files`, or of export lines whose files arrive whole.
    Rejected files, bad lines and lines without station or time go to ``rejects``.
    """
    spark = arrivals.sparkSession
    table = PeriodTable(spark, observations, OBSERVATION_SCHEMA)
    daily_table = PeriodTable(spark, daily, DAILY_SCHEMA) if daily else None

    def ingest(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # the scan reads the batch several times
        try:
            ingest_exports(scan_arrived(batch), table, daily_table, rejects, batch_id)
        finally:
            batch.unpersist()

    writer = arrivals.writeStream.option("checkpointLocation", checkpoint).foreachBatch(ingest)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The observations table as of its last complete batch."""
    return PeriodTable(spark, path, OBSERVATION_SCHEMA).read()


def read_daily_stats(spark: SparkSession, path: str) -> DataFrame:
    """The daily statistics as of their last complete batch."""
    return PeriodTable(spark, path, DAILY_SCHEMA).read()


# Equivalent SQL (DuckDB dialect) over the scanned export lines, in a view named "accepted".

LATEST_OBSERVATIONS_SQL = """
SELECT station_id, obs_time, dep, temp, file_name, line_no FROM accepted
WHERE station_id IS NOT NULL AND obs_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_id, obs_time ORDER BY file_name DESC, line_no DESC) = 1
"""

DAILY_STATS_SQL = f"""
SELECT dep, obs_time::DATE AS day, count(*) AS n_readings, count(*) FILTER (temp IS NULL OR isnan(temp)) AS n_missing,
       min(temp) FILTER (NOT isnan(temp)) AS temp_min, max(temp) FILTER (NOT isnan(temp)) AS temp_max, avg(temp) FILTER (NOT isnan(temp)) AS temp_avg
FROM ({LATEST_OBSERVATIONS_SQL}) WHERE dep IS NOT NULL GROUP BY 1, 2
"""
