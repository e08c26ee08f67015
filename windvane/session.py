"""Where jobs keep intermediate tables and stream state.

Everything a job writes for itself (checkpoints, result folders it reads back) goes under the
folder that the cluster names in ``spark.checkpoint.dir``: a location every executor can reach.
Jobs never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (``spark.checkpoint.dir``)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by the cluster")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/windvane/{name}-{uuid.uuid4().hex}"
