"""Helpers that compare a Spark result with a DuckDB query result as multisets of rows."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ("meteo_messages", "observations", "export_lines", "socket_lines")


def tables_dir(scale: str) -> str:
    """Folder of one scale's tables, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normal(value):
    if value is None:
        return ("null",)
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("num", value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(value))
    if isinstance(value, pd.Timestamp):
        if value is pd.NaT:
            return ("null",)
        return ("ts", value.tz_convert("UTC").tz_localize(None) if value.tzinfo else value)
    if value is pd.NaT:
        return ("null",)
    if isinstance(value, datetime.date):
        return ("ts", pd.Timestamp(value))
    try:
        if pd.isna(value):
            return ("null",)
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _normal(value.item())
    return ("v", value)


def _rows(frame: pd.DataFrame) -> list[tuple]:
    frame = frame.astype(object)
    return [tuple(_normal(v) for v in row) for row in frame.itertuples(index=False, name=None)]


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    return a == b


def _sort_key(row: tuple) -> str:
    return repr(tuple(("num~", round(v[1], 6)) if v[0] == "num" else v for v in row))


def row_differences(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9) -> list[str]:
    """Rows missing from either side (floats compared within ``rel``), as readable lines."""
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} != {list(expected.columns)}"]
    left = sorted(_rows(actual), key=_sort_key)
    right = sorted(_rows(expected), key=_sort_key)
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: {len(left)} != {len(right)}")
    for a, b in zip(left, right):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"{a} != {b}")
            if len(problems) > 10:
                break
    return problems


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()
