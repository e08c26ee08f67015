"""Jobs over the typed yearly observation table (``observations``).

Every row counts, exact repeats and late corrections included. Department names are compared
exactly unless a job cleans them; cleaning runs on distinct names or on per-name partials, never
row by row over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.functions import (
    ascii_only,
    clean_key,
    decode_payload,
    encode_payload,
    nfkc,
    reading_text,
    strip_spaces_and_apostrophes,
    trim_white_space,
)
from windvane.operators.sampling import pick_one, rows_of_key
from windvane.plans.messages import NUMBER_TEXT_SQL
from windvane.operators.stats import finished_stats, keyed_partials, merged_partials, sliding_stats
from windvane.session import scratch_path
from windvane.sinks.publishers import folder_publisher, read_published
from windvane.sources.tables import OBSERVATIONS, read_table


def encode_readings(observations: DataFrame) -> DataFrame:
    """Every row as a message payload: ``station_id, obs_time, value`` (UTF-8 bytes)."""
    payload = encode_payload(F.col("department_name"), reading_text(F.col("temperature")))
    return observations.select("station_id", "obs_time", payload.cast("binary").alias("value"))


def roundtrip_failures(observations: DataFrame) -> DataFrame:
    """Rows that do not survive encoding then decoding, with the decoded fields and status.

    A NULL name is expected back as ``nan`` and a NULL or NaN temperature as 0.
    """
    payload = encode_payload(F.col("department_name"), reading_text(F.col("temperature"))).cast("binary")
    encoded = observations.select("station_id", "obs_time", "department_name", "temperature", payload.alias("_value"))
    rows = decode_payload(encoded, "_value").select(
        "station_id", "obs_time", "department_name", "temperature", "dep", "temp", "status"
    )
    expected_dep = F.coalesce(F.col("department_name"), F.lit("nan"))
    expected_temp = F.when(F.col("temperature").isNull() | F.isnan("temperature"), F.lit(0.0)).otherwise(
        F.col("temperature")
    )
    survives = (
        (F.col("status") == "ok")
        & F.col("dep").eqNullSafe(expected_dep)
        & F.col("temp").eqNullSafe(expected_temp)
    )
    # Keep failing rows through a zero-or-one-row generator rather than a filter: a filter would be
    # pushed into the scan with the whole encode/decode chain inlined several times, while the
    # generator keeps each row encoded and decoded once inside one compiled stage.
    failures = F.explode(F.when(survives, F.array()).otherwise(F.array(F.lit(1))))
    return rows.select("*", failures.alias("_failure")).drop("_failure")


def department_readings(observations: DataFrame) -> DataFrame:
    """``dep, obs_time, temp`` for rows with a department name."""
    return observations.where(F.col("department_name").isNotNull()).select(
        F.col("department_name").alias("dep"), "obs_time", F.col("temperature").alias("temp")
    )


def window_stats(observations: DataFrame, length: str = "10 hours", slide: str = "2 hours") -> DataFrame:
    """Sliding temperature statistics per department name as stored."""
    return sliding_stats(department_readings(observations), ["dep"], "obs_time", "temp", length, slide)


def department_stats(observations: DataFrame) -> DataFrame:
    """Whole-table ``dep, n_readings, temp_min, temp_max, temp_avg`` per department name."""
    partials = keyed_partials(department_readings(observations), ["dep"], "temp")
    return partials.select("dep", *finished_stats(with_count=True))


def cleaned_department_stats(observations: DataFrame) -> DataFrame:
    """As :func:`department_stats`, after cleaning names so that spelling variants merge.

    Partials are computed per raw name first, so the cleaning runs once per distinct name.
    """
    partials = keyed_partials(department_readings(observations), ["dep"], "temp")
    cleaned = partials.withColumn("dep", clean_key(F.col("dep"))).where(F.col("dep") != "")
    merged = cleaned.groupBy("dep").agg(*merged_partials())
    return merged.select("dep", *finished_stats(with_count=True))


def distinct_names(observations: DataFrame) -> DataFrame:
    """Distinct non-NULL department names as ``raw_name``."""
    return (
        observations.select(F.col("department_name").alias("raw_name"))
        .where(F.col("raw_name").isNotNull())
        .distinct()
    )


def name_cleaning(observations: DataFrame, step) -> DataFrame:
    """``raw_name, clean_name`` for each distinct name under one cleaning step."""
    return distinct_names(observations).select("raw_name", step(F.col("raw_name")).alias("clean_name"))


def distinct_keys(observations: DataFrame) -> DataFrame:
    """Distinct department names as stored (NULL once if present)."""
    return observations.select(F.col("department_name").alias("dep")).distinct()


def distinct_clean_keys(observations: DataFrame) -> DataFrame:
    """Distinct department names after the full cleaning (NULL stays NULL)."""
    return distinct_keys(observations).select(clean_key(F.col("dep")).alias("dep")).distinct()


def feed_export(
    observations: DataFrame, department: str | None = None, seed: int = 42
) -> DataFrame:
    """The feeder over the table: rows of one department, encoded as message payloads.

    Without ``department`` one is drawn at random (``seed``) with a chance proportional to its rows.
    """
    if department is not None:
        key = department
    else:
        key = pick_one(observations, "department_name", seed)
    return encode_readings(rows_of_key(observations, "department_name", key))


# Queries over a tables folder.


def _observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, OBSERVATIONS)


def encode_readings_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_readings(_observations(spark, tables_dir))


def encode_decode_roundtrip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return roundtrip_failures(_observations(spark, tables_dir))


def observation_sliding_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_stats(_observations(spark, tables_dir))


def observation_department_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_stats(_observations(spark, tables_dir))


def cleaned_department_stats_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaned_department_stats(_observations(spark, tables_dir))


def observation_feed_export_query(
    spark: SparkSession, tables_dir: str, department: str | None = None, seed: int = 42
) -> DataFrame:
    """The messages that the feeder sends, read back from the folder that it publishes to here."""
    sent = scratch_path(spark, "feed")
    folder_publisher(sent, "station_id", "obs_time")(feed_export(_observations(spark, tables_dir), department, seed), 0)
    return read_published(spark, sent)


def trim_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_cleaning(_observations(spark, tables_dir), trim_white_space)


def strip_key_spaces_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_cleaning(_observations(spark, tables_dir), strip_spaces_and_apostrophes)


def nfkc_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_cleaning(_observations(spark, tables_dir), nfkc)


def ascii_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_cleaning(_observations(spark, tables_dir), ascii_only)


def clean_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_cleaning(_observations(spark, tables_dir), clean_key)


def distinct_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_keys(_observations(spark, tables_dir))


def distinct_clean_keys_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_clean_keys(_observations(spark, tables_dir))


# Equivalent SQL (DuckDB dialect) over the stored tables, stating what each query returns.

OBSERVATION_SLIDING_STATS_SQL = """
SELECT make_timestamp((epoch_us(obs_time) // 7200000000 - k) * 7200000000) AS window_start,
       make_timestamp((epoch_us(obs_time) // 7200000000 - k + 5) * 7200000000) AS window_end,
       department_name AS dep,
       min(temperature) AS temp_min, max(temperature) AS temp_max, avg(temperature) AS temp_avg
FROM observations, range(5) AS r(k)
WHERE department_name IS NOT NULL
GROUP BY ALL
"""

# Three separate per-department aggregates joined on the department.
OBSERVATION_DEPARTMENT_STATS_SQL = """
WITH named AS (SELECT department_name AS dep, temperature FROM observations WHERE department_name IS NOT NULL),
lows AS (SELECT dep, count(temperature) AS n_readings, min(temperature) AS temp_min FROM named GROUP BY dep),
highs AS (SELECT dep, max(temperature) AS temp_max FROM named GROUP BY dep),
means AS (SELECT dep, avg(temperature) AS temp_avg FROM named GROUP BY dep)
SELECT dep, n_readings, temp_min, temp_max, temp_avg
FROM lows JOIN highs USING (dep) JOIN means USING (dep)
"""

DISTINCT_KEYS_SQL = "SELECT DISTINCT department_name AS dep FROM observations"

STRIP_KEY_SPACES_SQL = """
SELECT DISTINCT department_name AS raw_name, replace(replace(department_name, ' ', ''), '''', '') AS clean_name
FROM observations WHERE department_name IS NOT NULL
"""

ASCII_KEYS_SQL = r"""
SELECT DISTINCT department_name AS raw_name, regexp_replace(department_name, '[^\x00-\x7F]', '', 'g') AS clean_name
FROM observations WHERE department_name IS NOT NULL
"""

# White space: the Unicode White_Space characters plus U+001C to U+001F.
TRIM_KEYS_SQL = r"""
SELECT DISTINCT department_name AS raw_name,
       regexp_replace(department_name,
           '^[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x0b\f\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$',
           '', 'g') AS clean_name
FROM observations WHERE department_name IS NOT NULL
"""

# The feeder's payload text, quoted as a JSON string literal with lower-case hex escapes.
_PAYLOAD_SQL = r"""
texts AS (
    SELECT station_id, timezone('UTC', obs_time) AS obs_time, department_name, temperature,
           coalesce(department_name, 'nan') || ',' ||
           CASE WHEN temperature IS NULL OR isnan(temperature) THEN 'nan' ELSE temperature::VARCHAR END AS text
    FROM observations
),
encoded AS (
    SELECT *, replace(replace(replace(replace(replace(replace(replace(replace(replace(to_json(text),
               '\u000B', '\u000b'), '\u000E', '\u000e'), '\u000F', '\u000f'), '\u001A', '\u001a'),
               '\u001B', '\u001b'), '\u001C', '\u001c'), '\u001D', '\u001d'), '\u001E', '\u001e'),
               '\u001F', '\u001f') AS payload
    FROM texts
)"""

ENCODE_READINGS_SQL = f"WITH {_PAYLOAD_SQL} SELECT station_id, obs_time, encode(payload) AS value FROM encoded"

# Rows whose payload does not decode back to their name and reading (NULL and NaN read as 0).
ENCODE_DECODE_ROUNDTRIP_SQL = f"""
WITH {_PAYLOAD_SQL},
fields AS (
    SELECT *, replace(string_split(payload, ',')[1], '"', '') AS key_field,
              replace(string_split(payload, ',')[2], '"', '') AS number_field
    FROM encoded
),
parsed AS (
    SELECT *, CASE WHEN regexp_full_match(replace(number_field, 'nan', '0'), '{NUMBER_TEXT_SQL}')
                   THEN TRY_CAST(trim(replace(number_field, 'nan', '0')) AS DOUBLE) END AS number
    FROM fields
)
SELECT station_id, obs_time, department_name, temperature,
       CASE WHEN number IS NOT NULL THEN key_field END AS dep, number AS temp,
       CASE WHEN number IS NOT NULL THEN 'ok' ELSE 'malformed' END AS status
FROM parsed
WHERE NOT coalesce(number IS NOT NULL
                   AND key_field = coalesce(department_name, 'nan')
                   AND number = CASE WHEN temperature IS NULL OR isnan(temperature) THEN 0.0 ELSE temperature END,
                   false)
"""
