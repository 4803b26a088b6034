"""Vector arithmetic on ARRAY<DOUBLE> columns, kept inside Spark's generated code (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def dot_literal(arr: Column, weights: list[float]) -> Column:
    """arr . weights for a constant weight vector."""
    w = F.array(*[F.lit(float(v)) for v in weights])
    return _sum(F.zip_with(arr, w, lambda a, b: a * b))


def interpolate(a: Column, b: Column, u: Column) -> Column:
    """a + u * (b - a), element-wise."""
    return F.zip_with(a, b, lambda x, y: x + u * (y - x))


def standardize_array(arr: Column, means: list[float], sds: list[float]) -> Column:
    """(x - mean) / sd per element; elements with sd 0 become 0."""
    m = F.array(*[F.lit(float(v)) for v in means])
    inv = F.array(*[F.lit(0.0 if s == 0 else 1.0 / float(s)) for s in sds])
    return F.zip_with(F.zip_with(arr, m, lambda x, mu: x - mu), inv, lambda d, i: d * i)
