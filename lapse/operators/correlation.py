"""Pairs of highly correlated numeric features, with pairwise-complete Pearson correlation.

One pass over the rows: rows are grouped by which columns are missing (a
handful of patterns), and per pattern the ``Summarizer`` sums every shifted
value, square and cross product. Each pair then combines the patterns in
which both of its columns are present. Only those sums (patterns x pairs
numbers) reach the driver, whatever the row count.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def correlated_pairs(df: DataFrame, cols: list[str], threshold: float = 0.8) -> DataFrame:
    """(feature_a, feature_b, correlation, complete_rows) for |Pearson r| >= threshold.

    Each pair uses the rows where both values are present; pairs with fewer
    than two such rows or a constant column over them are left out.
    """
    p = len(cols)
    x = [F.col(c).cast("double") for c in cols]
    # Shift each column by its mean so the sums of squares do not cancel.
    shifts = df.agg(*[F.avg(v) for v in x]).first()
    shifts = [float(s) if s is not None else 0.0 for s in shifts]
    z = [F.coalesce(v - F.lit(s), F.lit(0.0)) for v, s in zip(x, shifts)]
    pairs = list(combinations(range(p), 2))
    mask = sum((F.col(c).isNull().cast("bigint") * F.lit(1 << i) for i, c in enumerate(cols)), F.lit(0).cast("bigint"))
    parts = z + [a * a for a in z] + [z[i] * z[j] for i, j in pairs]
    summary = (
        df.select(mask.alias("_mask"), array_to_vector(F.array(*parts)).alias("_v"))
        .groupBy("_mask")
        .agg(Summarizer.metrics("sum", "count", "min", "max").summary(F.col("_v")).alias("_s"))
        .collect()
    )
    rows = []
    for a, b in combinations(range(p), 2):
        n = s_a = s_b = s_aa = s_bb = s_ab = 0.0
        lo_a = lo_b = math.inf
        hi_a = hi_b = -math.inf
        k = pairs.index((a, b))
        for r in summary:
            if (r["_mask"] >> a) & 1 or (r["_mask"] >> b) & 1:
                continue
            st = r["_s"]
            sums, mins, maxs = st["sum"].toArray(), st["min"].toArray(), st["max"].toArray()
            n += st["count"]
            s_a += sums[a]
            s_b += sums[b]
            s_aa += sums[p + a]
            s_bb += sums[p + b]
            s_ab += sums[2 * p + k]
            lo_a, hi_a = min(lo_a, mins[a]), max(hi_a, maxs[a])
            lo_b, hi_b = min(lo_b, mins[b]), max(hi_b, maxs[b])
        if n < 2 or lo_a == hi_a or lo_b == hi_b:
            continue
        cov = s_ab / n - (s_a / n) * (s_b / n)
        var_a = s_aa / n - (s_a / n) ** 2
        var_b = s_bb / n - (s_b / n) ** 2
        if var_a <= 0 or var_b <= 0:
            continue
        r_ab = max(-1.0, min(1.0, cov / math.sqrt(var_a * var_b)))
        if abs(r_ab) >= threshold:
            fa, fb = sorted((cols[a], cols[b]))
            rows.append((fa, fb, float(r_ab), int(n)))
    return df.sparkSession.createDataFrame(
        rows, "feature_a string, feature_b string, correlation double, complete_rows bigint")


def correlated_pairs_sql(cols: list[str], table: str = "feature_table", threshold: float = 0.8) -> str:
    """The same computation in plain SQL (DuckDB dialect), one SELECT per pair."""
    parts = []
    for a, b in (tuple(sorted(p)) for p in combinations(cols, 2)):
        both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
        parts.append(
            f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
            f"corr({a}::DOUBLE, {b}::DOUBLE) FILTER (WHERE {both}) AS correlation, "
            f"count(*) FILTER (WHERE {both})::BIGINT AS complete_rows, "
            f"stddev_pop({a}::DOUBLE) FILTER (WHERE {both}) AS sa, "
            f"stddev_pop({b}::DOUBLE) FILTER (WHERE {both}) AS sb FROM {table}"
        )
    return (
        "SELECT feature_a, feature_b, correlation, complete_rows FROM (\n"
        + "\nUNION ALL\n".join(parts)
        + f"\n) WHERE complete_rows >= 2 AND sa > 0 AND sb > 0 AND abs(correlation) >= {threshold}"
    )
