"""Whiten vectors: turn them into uncorrelated components of unit variance.

Covariances come from variances alone, by polarisation: the variance of the sum of two dimensions exceeds the sum of
their variances by twice their covariance. Vectors hold integers, so all squares are summed exactly, however far the
values lie from zero. Each task sends one number for each pair of dimensions, whatever the number of vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.llm.batches import kept, lists

#: Larger entries would not fit the sums of a task, so they count as not finite.
LARGEST = 1e15
#: Vectors that a task sums up at least, so that it reads more than it sends.
LEAST = 10_000
COLUMNS = "id {id}, deviation decimal(38,0), whitened array<double>"


def _points(batch: pa.RecordBatch, column: str, dims: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy().reshape(-1, dims)


def _exact(values: np.ndarray, largest: int) -> np.ndarray:
    """``values`` in a type that holds a sum of ``largest`` for each of them."""
    return values if largest * len(values) < 1 << 62 else values.astype(object)


def _summed(points: DataFrame, dims: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sums of what ``part`` returns for the rows of each batch."""
    arrow = pa.decimal128(38) if kind == "decimal(38,0)" else pa.float64()

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                new = part(_points(batch, "x", dims)).astype(object)
                total = new if total is None else total + new
        if total is not None:
            yield pa.record_batch({"place": pa.array(range(len(total)), pa.int32()), "value": pa.array(total.tolist(), arrow)})

    parts = points.mapInArrow(task, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    return np.array([row["value"] for row in parts.orderBy("place").collect()])


def _squares(centred: np.ndarray) -> np.ndarray:
    """Sums of squares of every dimension, then of the sum of every two dimensions."""
    y = _exact(centred, 4 * int(abs(centred).max()) ** 2)
    pairs = [((y[:, :i] + y[:, i : i + 1]) ** 2).sum(0) for i in range(1, y.shape[1])]
    return np.concatenate([(y * y).sum(0), *pairs])


@dataclass
class Whitening:
    """The components of a set of integer vectors, the strongest first. Its size depends only on the dimensions.

    ``centre`` is the mean rounded down; the mean is ``centre + rest / n``.
    """

    n: int
    centre: np.ndarray
    rest: np.ndarray
    axes: np.ndarray  # one column for each component, divided by its deviation
    explained: list[float]  # share of the whole variance

    def apply(self, x: np.ndarray) -> np.ndarray:
        return ((x - self.centre) - self.rest / self.n) @ self.axes

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """n² times the squared distance from the mean, exactly; None from 10³⁸."""
        y = x - self.centre
        largest = int(abs(y).max(initial=0)) * max(int(abs(y).max(initial=0)), self.n) * y.shape[1]
        y, rest = _exact(y, largest), self.rest.astype(object if largest >= 1 << 62 else np.int64)
        squares, products = (y * y).sum(1).astype(object), (y * rest).sum(1).astype(object)
        own = sum(int(r) ** 2 for r in self.rest)
        return [v if v < 10**38 else None for v in self.n * self.n * squares - 2 * self.n * products + own]


def fitted(points: DataFrame, components: int = 16) -> Whitening | None:
    """The whitening of the distinct vectors ``x`` (arrays of long, one length); None without any variance."""
    first = points.select(F.size("x")).first()
    if first is None:
        return None
    dims, n = first[0], points.count()
    points = points.coalesce(-(-n // LEAST))
    sums = [int(v) for v in _summed(points, dims, lambda x: _exact(x, int(abs(x).max())).sum(0), "decimal(38,0)")]
    centre, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])
    squares = [int(v) for v in _summed(points, dims, lambda x: _squares(x - centre), "decimal(38,0)")]

    # n² times each variance, as whole numbers; divided only at the end.
    own = [n * squares[i] - int(rest[i]) ** 2 for i in range(dims)]
    covariance, at = np.empty((dims, dims)), dims
    for i in range(dims):
        covariance[i, i] = own[i] / n**2
        for j in range(i):
            both = n * squares[at] - int(rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / (2 * n**2)
            at += 1
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    real = values > max(values[0], 0) * dims * np.finfo(float).eps * 8
    if not real.any():
        return None
    return Whitening(n, centre, rest, axes[:, real] / np.sqrt(values[real]), (values[real] / np.trace(covariance)).tolist())


def identity_error(points: DataFrame, whitening: Whitening) -> float:
    """How far the covariances of the whitened vectors are from 1 on and 0 off the diagonal, at most."""
    def part(x: np.ndarray) -> np.ndarray:
        z = whitening.apply(x)
        return np.concatenate([z.sum(0), (z.T @ z).ravel()])

    points = points.coalesce(-(-whitening.n // LEAST))
    sums = _summed(points, len(whitening.centre), part, "double").astype(float) / whitening.n
    size = len(whitening.explained)
    means, products = sums[:size], sums[size:].reshape(size, size)
    return float(abs(products - np.outer(means, means) - np.eye(size)).max())


def whitened(vectors: DataFrame, components: int = 16, scale: float = 64, shift: int = 1_000_000,
             id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per vector and component: ``component`` from 1, ``whitened``, the component's share ``explained`` and figures of the fit.

    Each entry c becomes the whole number floor(scale * c) + shift. The components are fitted on each distinct
    vector once, so copies carry no weight; every row is returned, repeated ones too. Vectors that are null or empty
    or hold a null, infinite or huge entry take no part; of several lengths, only the vectors of the most frequent
    one do. Components without variance can't be whitened and are left out, so equal vectors give no rows.
    """
    usable = F.forall(vector_col, lambda c: F.coalesce(F.abs(c.cast("double")) < LARGEST, F.lit(False)))
    whole = F.transform(vector_col, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift))
    rows = vectors.where(usable & (F.size(vector_col) > 0)).select(F.col(id_col).alias("id"), whole.alias("x"))
    points = kept(rows.select("x").distinct())
    usual = points.groupBy(F.size("x").alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = usual["dims"] if usual else 0
    points, rows = points.where(F.size("x") == dims), rows.where(F.size("x") == dims)
    fit = fitted(points, components)
    error = identity_error(points, fit) if fit else None

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if fit and len(batch):
                x = _points(batch, "x", dims)
                z = fit.apply(x)
                yield pa.record_batch({
                    "id": batch.column("id"), "deviation": pa.array(fit.deviations(x), pa.decimal128(38)),
                    "whitened": lists(z.ravel(), [z.shape[1]] * len(z), pa.float64())})

    done = rows.mapInArrow(task, COLUMNS.format(id=rows.schema["id"].dataType.simpleString()))
    explained = F.array(*[F.lit(e) for e in fit.explained]) if fit else F.array().cast("array<double>")
    return done.select("id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        F.col("id").alias(id_col), (F.col("at") + 1).alias("component"), F.lit(fit.n if fit else 0).cast("long").alias("n"),
        "deviation", "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"))


def components(vectors: DataFrame) -> DataFrame:
    """The first 16 whitened components, with deviations as long (null where one does not fit)."""
    return whitened(vectors).withColumn("deviation", F.col("deviation").try_cast("long"))
