"""Whitening embeddings: principal components of exact covariances, scaled to unit variance.

Vectors are put on a grid of whole numbers, so every sum is exact whatever the order of
the rows. For each dimension, and for the sum of each two dimensions, the squares of the
centred values are added up. The variance of a sum is the sum of the variances and twice
the covariance, so differences of these variances give all cross-covariances. Only
D * (D + 1) / 2 numbers leave a task.

Values are centred on the whole number next to their mean; what the mean has beyond it is
taken off the sums afterwards, in exact arithmetic. Equal vectors count once in all
statistics.

Defined results: rows whose vector is NULL, empty or holds NULL or non-finite components,
or some too large for the grid (2**55 and more), are dropped; vectors of each length are
whitened by themselves; on a component without variance, such as all of a single vector,
whitened values are NULL; repeated rows are returned each; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scoreline.llm.inputs import read, stored, unused, without

STEPS = 64  # grid steps per unit
OFFSET = 1_000_000
EXACT = 2**62  # results below fit 64 bits
DIGIT = 60  # bits of the digits in which tasks hand on whole numbers of any size
ADDED = ("component int, n bigint, deviation bigint, whitened double, explained double, "
         "identity_error double")


def on_grid(vector: Column) -> Column:
    """The components as whole numbers; NULL if one of them has no place on the grid."""
    value = vector.cast("array<double>")
    inside = F.forall(value, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < 2.0**55), F.lit(False)))
    return F.when(inside & (F.size(value) > 0),
                  F.transform(value, lambda c: F.floor(c * STEPS).cast("long") + OFFSET))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _wide(values: np.ndarray, largest: int) -> np.ndarray:
    """``values``, as Python's whole numbers if results of up to ``largest`` are to come."""
    return values.astype(object) if largest >= EXACT else values


def _largest(values: np.ndarray) -> int:
    return max(int(values.max()), -int(values.min()))


def _sums(rows: np.ndarray) -> np.ndarray:
    """The number of vectors and the sum of every dimension."""
    return np.append(_wide(rows, _largest(rows) * len(rows)).sum(axis=0).astype(object), len(rows))


def _squares(centre: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Sums of squares of (centred) dimension i plus dimension j, for all i <= j."""
    def sums(rows: np.ndarray) -> np.ndarray:
        rows = (rows - centre).T.copy()
        rows = _wide(rows, 4 * _largest(rows) ** 2 * rows.shape[1])
        pairs = (rows[i:] + rows[i] for i in range(len(rows)))
        return np.concatenate([(both * both).sum(axis=1) for both in pairs]).astype(object)
    return sums


def _total(vectors: DataFrame, sums: Callable[[np.ndarray], np.ndarray]) -> list[int]:
    """The whole numbers that ``sums`` gives for parts of ``vectors``, added up."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = sums(_matrix(batch.column(0).slice(at, 1024)))
                total = part if total is None else total + part
        if total is not None:
            low = 2**DIGIT - 1
            yield pa.RecordBatch.from_pydict({
                "place": pa.array(range(len(total)), pa.int32()), "a": [int(v) & low for v in total],
                "b": [int(v) >> DIGIT & low for v in total], "c": [int(v) >> 2 * DIGIT for v in total]})

    digits = (vectors.mapInArrow(run, "place int, a bigint, b bigint, c bigint").groupBy("place")
              .agg(*(F.sum(F.col(d).cast("decimal(38,0)")).alias(d) for d in "abc")).collect())
    return [int(r.a) + (int(r.b) << DIGIT) + (int(r.c) << 2 * DIGIT) for r in sorted(digits)]


def covariance(count: int, rest: list[int], squares: list[int]) -> np.ndarray:
    """The covariance matrix, rounded once, from the sums of :func:`_squares` and the sums
    ``rest`` of the same centred values."""
    size = len(rest)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    # Variances of the sum of two dimensions; on the diagonal a doubled one has four times its own.
    spread = {(i, j): count * square - (rest[i] + rest[j]) ** 2 for (i, j), square in zip(pairs, squares)}
    matrix = np.zeros((size, size))
    for i, j in pairs:
        cross = 4 * spread[i, j] - spread[i, i] - spread[j, j]
        matrix[i, j] = matrix[j, i] = float(Fraction(cross, 8 * count * count))
    return matrix


class Whitener:
    """The mean and the first components of the distinct vectors of one length."""

    def __init__(self, vectors: DataFrame, components: int):
        *self.sums, self.count = _total(vectors, _sums)
        self.centre = np.array([(2 * s + self.count) // (2 * self.count) for s in self.sums], np.int64)
        self.rest = [s - self.count * int(c) for s, c in zip(self.sums, self.centre)]
        matrix = covariance(self.count, self.rest, _total(vectors, _squares(self.centre)))
        values, directions = np.linalg.eigh(matrix)
        values, self.directions = values[::-1][:components], directions[:, ::-1][:, :components]
        trace = np.trace(matrix)
        # A variance within the rounding error of the largest is none.
        self.values = np.where(values > values[0] * len(matrix) * np.finfo(float).eps, values, 0)
        self.explained = self.values / (trace or 1)
        self.identity_error = self._identity_error(vectors)

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        """Every vector's value on each component, NaN on those without variance."""
        centred = (rows - self.centre) - np.array(self.rest, float) / self.count
        scale = np.sqrt(np.where(self.values > 0, self.values, np.nan))
        return centred @ self.directions / scale

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Squared distances from the mean times the squared number of vectors, exact;
        None where that takes more than 64 bits."""
        apart = rows - self.centre
        apart = _wide(apart, (self.count * (_largest(apart) + 1)) ** 2 * rows.shape[1])
        apart = apart * self.count - np.array(self.rest, apart.dtype)
        return [int(d) if d < 2**63 else None for d in (apart * apart).sum(axis=1)]

    def _identity_error(self, vectors: DataFrame) -> float:
        """How far the covariance of the whitened vectors is from the identity, at most."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = self.whiten(_matrix(batch.column(0)))
                yield pa.RecordBatch.from_pydict({"place": pa.array(range(values.shape[1] ** 2), pa.int32()),
                                                  "product": (values.T @ values).ravel()})

        products = (vectors.mapInArrow(run, "place int, product double").groupBy("place")
                    .agg(F.sum("product").alias("sum")).orderBy("place").collect())
        found = np.array([p["sum"] for p in products]).reshape(len(self.values), -1) / self.count
        error = np.abs(found - np.eye(len(found)))
        return float(np.nanmax(error, initial=0))


def whiten(vectors: DataFrame, components: int = 16) -> DataFrame:
    """For each row of ``vectors`` and each of its first ``components``, in place of
    ``embedding``: ``component`` (1 has the largest variance), ``n`` distinct vectors of the
    fit, ``deviation`` (see :meth:`Whitener.deviations`), the ``whitened`` value, the share
    of all variance ``explained`` by the component, and the fit's ``identity_error``."""
    added = StructType.fromDDL(ADDED)
    kept = without(vectors, "embedding", *added.names)
    names, grid = kept.columns, unused(vectors, "grid")
    placed = vectors.select(*[vectors[n] for n in names], on_grid(vectors["embedding"]).alias(grid)).where(
        F.col(grid).isNotNull())
    distinct = stored(placed.select(grid).distinct())
    lengths = [r.length for r in distinct.select(F.size(grid).alias("length")).distinct().collect()]
    fits = {length: Whitener(distinct.where(F.size(grid) == length), components) for length in lengths}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column(len(names)).value_lengths().to_numpy()
            for length in np.unique(sizes):
                fit, some = fits[int(length)], batch.filter(pa.array(sizes == length))
                for at in range(0, some.num_rows, 1024):
                    part = some.slice(at, 1024)
                    rows = _matrix(part.column(len(names)))
                    values = fit.whiten(rows)
                    count, width = values.shape
                    each = pa.array(np.repeat(np.arange(count), width))
                    yield pa.RecordBatch.from_arrays(
                        [*(c.take(each) for c in part.columns[:-1]),
                         pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), count)),
                         pa.array(np.full(count * width, fit.count)),
                         pa.array(fit.deviations(rows), pa.int64()).take(each),
                         pa.array(values.ravel(), from_pandas=True),
                         pa.array(np.tile(fit.explained, count)),
                         pa.array(np.full(count * width, fit.identity_error))], names=[*names, *added.names])

    return placed.mapInArrow(run, StructType([*kept.schema.fields, *added.fields]))


def run_embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every embedding."""
    return whiten(read(spark, folder, "embeddings").select("vec_id", "embedding"))
