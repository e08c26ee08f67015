"""Random choice of one key, and exact key filters.

A key is drawn with a chance proportional to its rows. Only the row counts matter: a key with n rows
gets the rank ``-ln(u) / n``, where u is hashed from the seed and the key, and the smallest rank
wins. Such ranks are exponential variables of rate n, whose minimum falls on each key in exact
proportion to n. Neither the order of rows nor their files make a difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pick_one(df: DataFrame, column: str, seed: int) -> DataFrame:
    """Exactly one row holding one value of ``column``, drawn by its number of rows (NULL if the table
    is empty). The draw depends only on the seed and on those numbers."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), column), 11) + F.lit(0.5)) / F.lit(2.0**53)
    ranked = df.groupBy(column).agg((-F.log(uniform) / F.count("*")).alias("_rank"))
    return ranked.agg(F.min_by(F.col(column), F.struct("_rank", column)).alias(column))


def rows_of_key(df: DataFrame, column: str, key: str | DataFrame) -> DataFrame:
    """Rows whose ``column`` equals the key exactly; NULL matches nothing.

    ``key`` is a value, or a one-row DataFrame such as the result of :func:`pick_one`. The one-row
    side is broadcast: its size is fixed at one row by construction.
    """
    if isinstance(key, DataFrame):
        chosen = key.select(F.col(key.columns[0]).alias("_chosen"))
        return df.join(F.broadcast(chosen), F.col(column) == F.col("_chosen"), "left_semi")
    return df.where(F.col(column) == F.lit(key))
