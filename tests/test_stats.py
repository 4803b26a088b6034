"""Exact median against numpy, with NULLs, ties and one value held by a third of the rows."""

import numpy as np
import pytest

from lapse.operators.stats import approx_medians, exact_medians


@pytest.mark.parametrize("n", [1, 2, 7, 100, 5001])
def test_exact_median(spark, n):
    rng = np.random.default_rng(n)
    values = np.round(rng.normal(size=n) * 100, 1).tolist()
    if n > 10:
        values[: n // 3] = [5.0] * (n // 3)
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,)], "a double")
    assert abs(exact_medians(df, ["a"])["a"] - float(np.median(values))) < 1e-9
    approx = approx_medians(df, ["a"])["a"]
    ranks = np.sort(values)
    assert approx in set(values)
    # The value's ranks (a span when it is tied) must come within 1% of the count of the middle rank.
    mid, tol = (n - 1) / 2, max(1, 0.01 * n)
    first, last = np.searchsorted(ranks, approx), np.searchsorted(ranks, approx, side="right") - 1
    assert first - tol <= mid <= last + tol


def test_median_of_empty_column_is_none(spark):
    df = spark.createDataFrame([(None,), (None,)], "a double")
    assert exact_medians(df, ["a"]) == {"a": None}
