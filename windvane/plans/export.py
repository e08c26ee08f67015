"""Jobs over the raw ``;``-separated observation export (``export_lines``): the feeder's side.

The feeder reads the export, picks one department at random (weighted by its lines), keeps that
department's lines, matched exactly, and publishes each reading as a message. These jobs do each
step as a distributed DataFrame job over the whole export.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions import decode_payload, json_string_literal
from windvane.operators.ordering import with_global_index
from windvane.operators.sampling import pick_one, rows_of_key
from windvane.operators.stats import keyed_stats, sliding_stats
from windvane.session import scratch_path
from windvane.sinks.publishers import Publisher, folder_publisher, read_published
from windvane.sources.delimited import ExportScan, scan_export
from windvane.sources.tables import EXPORT_LINES, read_table

DEFAULT_SEED = 42
# The replayed feed starts at this instant and sends one reading per second.
REPLAY_START = datetime(2021, 3, 15, 6, 0, 0, tzinfo=timezone.utc)


def pick_department(accepted: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """One row ``dep``: the department of one accepted line drawn with equal chance per line."""
    return pick_one(accepted, "dep", seed)


def department_lines(accepted: DataFrame, department: str | DataFrame) -> DataFrame:
    """Accepted lines whose department equals ``department`` exactly."""
    return rows_of_key(accepted, "dep", department).select("file_name", "line_no", "dep", "temp_text")


def feed_messages(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, value``: each line's reading as the feeder's message text.

    The reading is the cell as written, or ``nan`` when empty.
    """
    text = F.concat(F.col("dep"), F.lit(","), F.coalesce(F.col("temp_text"), F.lit("nan")))
    return lines.select("file_name", "line_no", json_string_literal(text).alias("value"))


def feed_export(scan: ExportScan, department: str | DataFrame | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """The feeder job: messages for the chosen department (by default a random pick)."""
    key = department if department is not None else pick_department(scan.accepted, seed)
    return feed_messages(department_lines(scan.accepted, key))


def send_feed(
    scan: ExportScan, publish: Publisher, rejects: str, department: str | DataFrame | None = None, seed: int = DEFAULT_SEED, batch_id: int = 0
) -> None:
    """Publish the feed of one department, each file's lines in order, and store what cannot be read under
    ``rejects``."""
    publish(feed_export(scan, department, seed), batch_id)
    scan.store_rejects(rejects)


def department_stats(accepted: DataFrame) -> DataFrame:
    """``dep, n_readings, temp_min, temp_max, temp_avg`` per department straight from the export."""
    rows = accepted.where(F.col("dep").isNotNull())
    return keyed_stats(rows, ["dep"], "temp", with_count=True)


def replay_sliding_stats(messages: DataFrame, length: str = "10 seconds", slide: str = "2 seconds") -> DataFrame:
    """Replay a feed at one message per second in (file, line) order and window its readings."""
    start_us = int(REPLAY_START.timestamp()) * 1_000_000
    numbered = with_global_index(messages.select("file_name", "line_no", "value"), ["file_name", "line_no"])
    timed = numbered.select(F.timestamp_micros(F.lit(start_us) + F.col("k") * 1_000_000).alias("ts"), "value")
    readings = decode_payload(timed, "value").where(F.col("status") == "ok")
    return sliding_stats(readings, ["dep"], "ts", "temp", length, slide)


# Queries over a tables folder.


def _scan(spark: SparkSession, tables_dir: str) -> ExportScan:
    return scan_export(read_table(spark, tables_dir, EXPORT_LINES))


def delimited_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The accepted lines. Rejected files and bad lines are stored in the shared scratch folder."""
    scan = _scan(spark, tables_dir)
    scan.store_rejects(scratch_path(spark, "export-rejects"))
    return scan.accepted


def random_department_pick_query(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return pick_department(_scan(spark, tables_dir).accepted, seed)


def department_lines_query(
    spark: SparkSession, tables_dir: str, department: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    accepted = _scan(spark, tables_dir).accepted
    key = department if department is not None else pick_department(accepted, seed)
    return department_lines(accepted, key)


def feed_export_query(
    spark: SparkSession, tables_dir: str, department: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """The messages that the feeder sends, read back from the folder that it publishes to here."""
    sent = scratch_path(spark, "feed")
    send_feed(_scan(spark, tables_dir), folder_publisher(sent), f"{sent}-rejects", department, seed)
    return read_published(spark, sent)


def export_department_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_stats(_scan(spark, tables_dir).accepted)


def export_replay_sliding_stats_query(
    spark: SparkSession, tables_dir: str, department: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    return replay_sliding_stats(feed_export(_scan(spark, tables_dir), department, seed))


# Equivalent SQL (DuckDB dialect) over the stored tables, stating what each query returns.

ACCEPTED_LINES_SQL = r"""
cleaned AS (
    SELECT file_name, line_no,
           CASE WHEN line_no = 1 THEN regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', '')
                ELSE regexp_replace(line, '\r$', '') END AS text
    FROM export_lines
),
split AS (
    SELECT file_name, line_no, text,
           list_transform(regexp_extract_all(text, '(?:^|;)("[^"]*"|[^;"]*)', 1),
               lambda c: CASE WHEN c LIKE '"%"' AND length(c) >= 2 THEN replace(c[2:-2], '""', '"') ELSE c END) AS cells
    FROM cleaned
),
headers AS (
    SELECT file_name, len(cells) AS n_header,
           list_position(cells, 'station') AS p_station, list_position(cells, 'date (UTC)') AS p_time,
           list_position(cells, 'department (name)') AS p_dep, list_position(cells, 'Température') AS p_temp
    FROM split WHERE line_no = 1
),
accepted AS (
    SELECT s.file_name, s.line_no,
           TRY_CAST(s.cells[h.p_station] AS BIGINT) AS station_id,
           timezone('UTC', TRY_CAST(s.cells[h.p_time] AS TIMESTAMPTZ)) AS obs_time,
           nullif(s.cells[h.p_dep], '') AS dep,
           nullif(s.cells[h.p_temp], '') AS temp_text,
           CASE WHEN regexp_full_match(s.cells[h.p_temp],
                    '\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:inf(inity)?)|[+-]?NaN|(?i:nan))\s*')
                THEN TRY_CAST(trim(s.cells[h.p_temp]) AS DOUBLE) END AS temp
    FROM split s JOIN headers h USING (file_name)
    WHERE s.line_no > 1 AND s.text <> '' AND h.p_dep IS NOT NULL AND h.p_dep > 0
      AND h.p_temp IS NOT NULL AND h.p_temp > 0 AND len(s.cells) = h.n_header
)"""

DELIMITED_SCAN_SQL = f"WITH {ACCEPTED_LINES_SQL} SELECT * FROM accepted"

EXPORT_DEPARTMENT_STATS_SQL = f"""
WITH {ACCEPTED_LINES_SQL}
SELECT dep, count(temp) AS n_readings, min(temp) AS temp_min, max(temp) AS temp_max, avg(temp) AS temp_avg
FROM accepted WHERE dep IS NOT NULL GROUP BY dep
"""
