"""A stored table that streaming batches correct period by period.

Rows belong to periods, such as months. A batch writes the whole new content of each period that it
touches beside the old one, then commits a small map from periods to the batches that hold them. Readers
see the periods of the last commit, so they never meet half a batch. A batch repeated after a failure
starts from the commit before it and writes the same again.

A table belongs to one stream, whose batches are numbered without gaps. Content that a later commit has
replaced stays in its folder until someone removes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_COMMIT = "period STRING, version BIGINT"


def _read_if_there(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class PeriodTable:
    """The table at ``path``, whose rows have the columns of ``schema``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark, self._path, self._schema = spark, path.rstrip("/"), schema
        self._columns = spark.createDataFrame([], schema).columns

    def _commit(self, batch_id: int) -> str:
        return f"{self._path}/commits/batch={batch_id:012d}"

    def _versions(self, batch_id: int) -> dict[str, int]:
        """Where each period lies as of a committed batch; one entry per period of the table."""
        commit = _read_if_there(self._spark, self._commit(batch_id), _COMMIT) if batch_id >= 0 else None
        return {r["period"]: r["version"] for r in commit.collect()} if commit else {}

    def _read(self, versions: dict[str, int], periods: list[str] | None) -> DataFrame:
        wanted = versions if periods is None else [p for p in periods if p in versions]
        folders = [f"{self._path}/data/batch={versions[p]:012d}/period={p}" for p in wanted]
        if not folders:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*folders).select(*self._columns)

    def read(self) -> DataFrame:
        """The table as of the last commit; empty if there is none."""
        commits = _read_if_there(self._spark, f"{self._path}/commits", "batch BIGINT, " + _COMMIT)
        last = commits.agg(F.max("batch")).first()[0] if commits else None
        return self._read({} if last is None else self._versions(last), None)

    def before(self, batch_id: int, periods: list[str]) -> DataFrame:
        """The rows of ``periods`` as they were before the batch. Only their folders are listed."""
        if batch_id == 0 and _read_if_there(self._spark, self._commit(1), _COMMIT):
            raise ValueError(f"the table at {self._path} belongs to another stream")
        return self._read(self._versions(batch_id - 1), periods)

    def replace(self, rows: DataFrame, period: str, periods: list[str], batch_id: int) -> None:
        """Make ``rows`` the new content of ``periods``; the column ``period`` names the one of each row.
        Periods without rows disappear."""
        folder = f"{self._path}/data/batch={batch_id:012d}"
        laid_out = rows.select(*self._columns, F.col(period).alias("period"))
        laid_out.repartition("period").write.mode("overwrite").partitionBy("period").parquet(folder)
        written = self._spark.read.schema(f"{self._schema}, period STRING").parquet(folder).select("period").distinct().collect()
        versions = {p: v for p, v in self._versions(batch_id - 1).items() if p not in periods} | {r["period"]: batch_id for r in written}
        commit = self._spark.createDataFrame(sorted(versions.items()), _COMMIT).coalesce(1)
        commit.write.mode("overwrite").parquet(self._commit(batch_id))
