"""Contiguous row numbers in a global sort order, without funnelling rows through one task.

Rows are range-partitioned on the order columns and sorted within partitions, and that layout is
fixed by a reliable checkpoint in the shared checkpoint folder. One small job counts the rows of
each partition; the running totals (one number per partition) become the partition offsets, and a
row's number is its partition offset plus its position within the partition. This is the
two-pass scheme of ``zipWithIndex``, kept in DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_global_index(df: DataFrame, order: Sequence[str], name: str = "k") -> DataFrame:
    """``df`` plus a column ``name`` numbering rows 0, 1, 2, ... in ``order``."""
    order = list(order)
    laid_out = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint(eager=True)
    tagged = laid_out.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)
    )
    sizes = dict(tagged.groupBy("_pid").count().collect())
    n_partitions = laid_out.rdd.getNumPartitions()
    counts = [sizes.get(pid, 0) for pid in range(n_partitions)]
    offsets = list(enumerate([0, *accumulate(counts)][:n_partitions]))
    # One row per partition, so the table fits on every executor.
    starts = F.broadcast(df.sparkSession.createDataFrame(offsets, "_pid int, _start bigint"))
    return tagged.join(starts, "_pid").withColumn(name, F.col("_start") + F.col("_local")).drop("_pid", "_local", "_start")
