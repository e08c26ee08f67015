"""Readers for the stored tables: one Parquet dataset per table under a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "meteo_messages"
OBSERVATIONS = "observations"
EXPORT_LINES = "export_lines"
SOCKET_LINES = "socket_lines"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet under ``tables_dir``; filters and projections on the
    result reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))

