"""Column statistics that reach the driver as a handful of scalars.

``exact_medians`` gives the exact median (mean of the middle pair for an even
count) without holding a column in one buffer: an approximate quantile sketch
brackets the middle ranks, and only the distinct values inside that narrow
bracket, with their counts, are brought back and walked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def _middle_ranks(n: int) -> tuple[int, int]:
    return ((n + 1) // 2, (n + 1) // 2) if n % 2 else (n // 2, n // 2 + 1)


def _bracket_counts(df: DataFrame, c: str, lo: float, hi: float) -> tuple[int, int]:
    x = F.col(c).cast("double")
    row = df.agg(F.count_if(x < F.lit(lo)).alias("b"), F.count_if(x <= F.lit(hi)).alias("u")).first()
    return row["b"], row["u"]


def exact_medians(df: DataFrame, cols: list[str], accuracy: int = SKETCH_ACCURACY) -> dict[str, float | None]:
    """Exact median of each column over its non-NULL values; None for a column with none.

    The sketch's rank error is at most count / accuracy, so a bracket of
    2 / accuracy around the middle almost always holds the middle ranks; if a
    check shows it does not, the bracket is widened tenfold and checked again.
    """
    out: dict[str, float | None] = {c: None for c in cols}
    if not cols:
        return out
    counts = df.agg(*[F.count(c).alias(f"n_{i}") for i, c in enumerate(cols)]).first()
    for i, c in enumerate(cols):
        n = counts[f"n_{i}"]
        if n == 0:
            continue
        r1, r2 = _middle_ranks(n)
        x = F.col(c).cast("double")
        band = 2.0 / accuracy
        while True:
            qs = [max(0.0, 0.5 - band), min(1.0, 0.5 + band)]
            lo, hi = df.agg(F.percentile_approx(x, qs, accuracy)).first()[0]
            below, upto = _bracket_counts(df, c, lo, hi)
            if below < r1 and upto >= r2:
                break
            if band >= 0.5:
                raise RuntimeError(f"median bracket of {c} does not hold the middle ranks")
            band = min(0.5, band * 10)
        inside = df.where((x >= lo) & (x <= hi)).groupBy(x.alias("v")).count().orderBy("v").collect()
        seen, v1, v2 = below, None, None
        for row in inside:
            seen_next = seen + row["count"]
            if v1 is None and seen_next >= r1:
                v1 = row["v"]
            if seen_next >= r2:
                v2 = row["v"]
                break
            seen = seen_next
        out[c] = (v1 + v2) / 2.0
    return out


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = SKETCH_ACCURACY) -> dict[str, float | None]:
    """Approximate medians from a quantile sketch (rank error at most count / accuracy)."""
    if not cols:
        return {}
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def column_maxima(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    if not cols:
        return {}
    row = df.agg(*[F.max(F.col(c).cast("double")).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def means_and_deviations(df: DataFrame, cols: list[str]) -> tuple[list[float], list[float]]:
    """Per-column mean and population standard deviation, in one pass."""
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(cols)],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(cols)],
    ).first()
    return ([row[f"m_{i}"] or 0.0 for i in range(len(cols))], [row[f"s_{i}"] or 0.0 for i in range(len(cols))])
