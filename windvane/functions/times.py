"""Calendar parts of timestamps in UTC, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(time: str | Column) -> Column:
    """The calendar day."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86400).cast("int"))


def utc_slot(time: str | Column, seconds: int) -> Column:
    """The number of the interval of ``seconds`` since 1970 that holds the time."""
    return F.floor(F.unix_seconds(time) / seconds)
