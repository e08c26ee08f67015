"""Whitening of embeddings along their principal components, found by a block Jacobi-Davidson method.

The covariance matrix is never formed. Each step needs its product with a few columns, which one pass
over the centred vectors gives: every task adds up its share, and the sums are a few small columns. The
leading eigenvectors come from a growing subspace. Rayleigh-Ritz gives the best estimates in it, each
with its residual. For each open estimate, a projected correction equation is solved by a few steps of
MINRES, all of them side by side, so that one pass serves all. The solutions extend the subspace.
Estimates whose residual has reached double precision are locked and leave the work.

Vectors are rounded down to multiples of 1/SCALE before all else. They are integers from then on, so
equal vectors are found, counted once and summed exactly, whatever the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windvane.session import scratch_path
from windvane.sources.tables import read_table

COMPONENTS = 16
SCALE = 64
#: Entries of this size or more count as non-finite: their sums would not fit 64 bits.
TOO_LARGE = float(1 << 36)
#: MINRES steps for each correction.
INNER_STEPS = 4
#: Residuals, as a share of the largest eigenvalue, that double precision can't lower reliably.
PRECISION = 256 * np.finfo(float).eps

_TILE_BYTES = 1 << 20
#: Partial sums that the driver adds up; more of them are added up by tasks first.
_MOST_PARTS = 1000


# --- eigenvectors ----------------------------------------------------------------------------------


def _minres(apply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """For each column of ``right`` the combination of its first ``steps`` Krylov vectors that leaves the
    smallest residual. ``apply`` multiplies each column by a symmetric matrix of its own."""
    size = np.linalg.norm(right, axis=0)
    vectors = [right / np.where(size > 0, size, 1)]
    rows = np.zeros((right.shape[1], steps + 1, steps))
    before = np.zeros(right.shape[1])
    for j in range(steps):
        new = apply(vectors[j])
        rows[:, j, j] = (vectors[j] * new).sum(axis=0)
        new -= rows[:, j, j] * vectors[j] + (before * vectors[j - 1] if j else 0)
        before = np.linalg.norm(new, axis=0)
        rows[:, j + 1, j] = before
        if j + 1 < steps:
            rows[:, j, j + 1] = before
        vectors.append(new / np.where(before > 0, before, 1))
    out = np.zeros_like(right)
    for k in range(right.shape[1]):
        weights = np.linalg.lstsq(rows[k], np.eye(steps + 1)[0] * size[k])[0]
        out[:, k] = sum(w * v[:, k] for w, v in zip(weights, vectors))
    return out


def _new_directions(columns: np.ndarray, known: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``columns`` add to the orthonormal ``known``."""
    for _ in range(2):
        columns = columns - known @ (known.T @ columns)
        size = np.linalg.norm(columns, axis=0)
        columns = columns[:, size > 0] / size[size > 0]
        left, strength, _ = np.linalg.svd(columns, full_matrices=False)
        columns = left[:, strength > 1e-10]
    return columns[:, : known.shape[0] - known.shape[1]]


def leading_eigenvectors(product: Callable[[np.ndarray], np.ndarray], dimension: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric, non-negative matrix, falling, with their vectors.

    ``product`` multiplies the matrix by columns. The search starts from more columns than asked for, so
    that no eigenvector hides behind an equal or smaller one.
    """
    count = min(count, dimension)
    start = np.random.default_rng(0).standard_normal((dimension, min(dimension, count + 8)))
    basis = _new_directions(start, np.zeros((dimension, 0)))
    image = product(basis)
    locked, values = np.zeros((dimension, 0)), np.zeros(0)
    while True:
        small = basis.T @ image
        ritz_values, turn = np.linalg.eigh((small + small.T) / 2)
        ritz_values, turn = ritz_values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = image - basis * ritz_values
        residual -= locked @ (locked.T @ residual)
        complete = basis.shape[1] + locked.shape[1] == dimension
        top = max(values.max(initial=0), ritz_values[0])
        done = complete | (np.linalg.norm(residual, axis=0) <= PRECISION * top)
        ready = min(count - len(values), len(done) if done.all() else int(np.argmin(done)))
        locked, values = np.hstack([locked, basis[:, :ready]]), np.append(values, ritz_values[:ready])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        basis, image, residual, ritz_values = basis[:, ready:], image[:, ready:], residual[:, ready:], ritz_values[ready:]
        if basis.shape[1] > 6 * count:
            basis, image = basis[:, : 2 * count], image[:, : 2 * count]
        open_ = min(count - len(values) + 4, basis.shape[1])
        shifts, kept = ritz_values[:open_], np.hstack([locked, basis[:, :open_]])

        def project(columns: np.ndarray) -> np.ndarray:
            return columns - kept @ (kept.T @ columns)

        def correct(columns: np.ndarray) -> np.ndarray:
            return project(product(columns) - shifts * columns)

        found = _minres(correct, -project(residual[:, :open_]), INNER_STEPS)
        added = _new_directions(found, np.hstack([locked, basis]))
        if not added.shape[1]:  # the residuals lie in the subspace already: go on from fresh directions
            fresh = np.random.default_rng(basis.shape[1]).standard_normal((dimension, open_))
            added = _new_directions(fresh, np.hstack([locked, basis]))
        basis, image = np.hstack([basis, added]), np.hstack([image, product(added)])


# --- passes over the vectors -----------------------------------------------------------------------


class Vectors:
    """Distinct integer vectors in a stored table of tiles, with the sums that passes over them give."""

    def __init__(self, vectors: DataFrame, dimension: int, folder: str):
        """Store the arrays of ``vectors.x``, each of length ``dimension``, under ``folder``."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            step = max(1, _TILE_BYTES // (8 * dimension))
            for batch in batches:
                numbers = batch.column(0).flatten().to_numpy().reshape(-1, dimension)
                yield pa.RecordBatch.from_pydict({"tile": [numbers[k : k + step].tobytes() for k in range(0, len(numbers), step)]})

        vectors.select("x").distinct().mapInArrow(pack, "tile binary").write.option("compression", "zstd").parquet(folder)
        self._tiles = vectors.sparkSession.read.schema("tile binary").parquet(folder)
        self.dimension = dimension
        first = self._total(lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), np.int64, (dimension + 1,))
        self.n, self.sums = int(first[0]), first[1:]
        #: The mean is ``low + rest / n``, both integers, so that centring loses nothing.
        self.low = self.sums // max(self.n, 1)
        self.rest = self.sums - self.n * self.low

    def _total(self, part: Callable[[np.ndarray], np.ndarray], kind: type, shape: tuple[int, ...]) -> np.ndarray:
        """The sum over all tiles of what ``part`` returns for each."""
        dimension = self.dimension

        def add(numbers: Callable[[bytes], np.ndarray]):
            def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                total = np.zeros(shape, kind)
                for batch in batches:
                    for tile in batch.column(0):
                        total += numbers(tile.as_py())
                yield pa.RecordBatch.from_pydict({"part": [total.tobytes()]})

            return run

        parts = self._tiles.mapInArrow(add(lambda tile: part(np.frombuffer(tile, np.int64).reshape(-1, dimension))), "part binary")
        n_parts = self._tiles.rdd.getNumPartitions()
        if n_parts > _MOST_PARTS:
            parts = parts.repartition(isqrt(n_parts)).mapInArrow(add(lambda p: np.frombuffer(p, kind).reshape(shape)), "part binary")
        return sum((np.frombuffer(row["part"], kind).reshape(shape) for row in parts.collect()), np.zeros(shape, kind))

    def centre(self) -> Callable[[np.ndarray], np.ndarray]:
        """A function that takes the mean from integer vectors."""
        low, rest = self.low, self.rest / max(self.n, 1)
        return lambda x: (x - low) - rest

    def variance(self) -> np.ndarray:
        """The variance of each dimension."""
        centre = self.centre()
        return self._total(lambda x: (centre(x) ** 2).sum(axis=0), np.float64, (self.dimension,)) / max(self.n, 1)

    def covariance_times(self, columns: np.ndarray) -> np.ndarray:
        """The covariance matrix times ``columns``, without the matrix."""
        centre = self.centre()

        def part(x: np.ndarray) -> np.ndarray:
            x = centre(x)
            return x.T @ (x @ columns)

        return self._total(part, np.float64, columns.shape) / max(self.n, 1)


# --- whitening -------------------------------------------------------------------------------------


def _deviations(x: np.ndarray, n: int, low: np.ndarray, rest: np.ndarray) -> pa.Array:
    """The sum over dimensions of ``(n * (x - mean)) ** 2`` for each row, exactly."""
    x = x - low
    largest = n * (int(np.abs(x).max(initial=0)) + 1)
    if largest**2 * x.shape[1] >= 1 << 63:
        x, rest = x.astype(object), rest.astype(object)
    sums = ((n * x - rest) ** 2).sum(axis=1)
    return pa.array([v if v < 10**38 else None for v in sums.tolist()], pa.decimal128(38, 0))


def whiten(embeddings: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``embeddings`` (vec_id, embedding) along their leading principal components.

    One row per vector and component: vec_id, component (from 1, by falling variance), n (distinct
    vectors, from which mean and covariance come), deviation (the squared distance from the mean in units
    of 1 / (SCALE * n)), whitened (the coordinate, divided by its standard deviation), explained (the
    component's share of the whole variance) and identity_error (the largest entry of the coordinates'
    covariance matrix minus the identity).

    Vectors that are null or empty, hold entries that are null, not finite or of TOO_LARGE and more, or
    are of another length than most (the longest of equally frequent lengths) are left out. Components
    without variance are too, so fewer distinct vectors than dimensions give fewer components, and equal
    vectors alone give no rows. ``deviation`` is null beyond 38 digits. Repeated rows stay repeated, and
    other columns are ignored.
    """
    spark = embeddings.sparkSession
    finite = F.forall("embedding", lambda e: F.coalesce(F.abs(e) < TOO_LARGE, F.lit(False)))
    rows = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where((F.size("embedding") > 0) & finite)
    rows = rows.select("vec_id", F.transform("embedding", lambda e: F.floor(e * SCALE)).alias("x"))
    lengths = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    dimension = lengths["d"] if lengths else 1
    rows = rows.where(F.size("x") == dimension)

    vectors = Vectors(rows, dimension, scratch_path(spark, "vectors"))
    n, low, rest, centre = vectors.n, vectors.low, vectors.rest, vectors.centre()
    trace = vectors.variance().sum()
    values, directions = leading_eigenvectors(vectors.covariance_times, dimension, components) if trace > 0 else (np.zeros(0), np.zeros((dimension, 0)))
    some = values > dimension * PRECISION * trace
    values, directions = values[some], directions[:, some]
    scaled = directions / np.sqrt(values)
    error = float(np.abs(scaled.T @ vectors.covariance_times(scaled) - np.eye(len(values))).max()) if len(values) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, dimension)
            flat = pa.array((centre(x) @ scaled).ravel())
            whitened = pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * len(values), flat)
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), _deviations(x, n, low, rest), whitened], ["vec_id", "deviation", "whitened"])

    kind = embeddings.schema["vec_id"].dataType.simpleString()
    shares = F.array(*(F.lit(float(v / trace)) for v in values)).cast("array<double>")
    return (
        rows.mapInArrow(project, f"vec_id {kind}, deviation decimal(38,0), whitened array<double>")
        .select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
        .select(
            "vec_id",
            (F.col("at") + 1).alias("component"),
            F.lit(n).cast("bigint").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("at")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def whiten_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened coordinates of all stored embeddings; ``deviation`` is null where it doesn't fit a long."""
    return whiten(read_table(spark, tables_dir, "embeddings")).withColumn("deviation", F.col("deviation").try_cast("bigint"))
