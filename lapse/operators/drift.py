"""How far the distributions of features have moved between two sets of rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.ratios import safe_ratio
from lapse.operators.running import running_sums
from lapse.session import materialize


def _cells(rows: DataFrame, columns: list[str], value: Callable[[str], Column]) -> DataFrame:
    """``feature`` and ``value`` of every row, with ``is_current``."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), value(c).alias("value")) for c in columns])
    return rows.select("is_current", F.inline(pairs))


def _counts(cells: DataFrame) -> DataFrame:
    """Rows of both sets for every feature and value; equal values are summed up before any shuffle."""
    return cells.groupBy("feature", "value").agg(
        F.count_if("is_current").alias("now"), F.count_if(~F.col("is_current")).alias("before"))


def _totals(counts: DataFrame) -> DataFrame:
    present = F.col("value").isNotNull()
    total = lambda c, when: F.sum(F.when(when, F.col(c)).otherwise(0))
    return counts.groupBy("feature").agg(
        total("now", present).alias("n_now"), total("before", present).alias("n_before"),
        safe_ratio(total("now", ~present), F.sum("now")).alias("current_null_share"),
        safe_ratio(total("before", ~present), F.sum("before")).alias("previous_null_share"))


def _largest_gap(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """The greatest distance between the running shares of both sets."""
    running = running_sums(counts.where("value IS NOT NULL"), ["feature"], ["value"], ["now", "before"])
    share = lambda c: safe_ratio(F.col(f"{c}_so_far"), F.col(f"n_{c}"))
    return running.join(totals, "feature").groupBy("feature").agg(
        F.max(F.abs(share("now") - share("before"))).alias("distance"))


def _half_difference(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Half the sum of the differences between the shares of every value."""
    share = lambda c: safe_ratio(F.col(c), F.col(f"n_{c}"))
    return counts.where("value IS NOT NULL").join(totals, "feature").groupBy("feature").agg(
        (F.sum(F.abs(share("now") - share("before"))) / 2).alias("distance"))


def feature_drift(current: DataFrame, previous: DataFrame, numeric: list[str], attributes: list[str]) -> DataFrame:
    """Per feature: the distance between its two distributions, from 0 to 1, and its share of nulls in both.

    Numbers, rounded to six decimals, are compared by the Kolmogorov-Smirnov distance, attributes by the total variation.
    A share or distance over nothing is null.
    """
    rows = current.select(F.lit(True).alias("is_current"), *numeric, *attributes).unionByName(
        previous.select(F.lit(False).alias("is_current"), *numeric, *attributes))
    found = []
    for columns, value, distance in (
        (numeric, lambda c: F.round(F.col(c).cast("double"), 6), _largest_gap),
        (attributes, lambda c: F.col(c).cast("string"), _half_difference),
    ):
        counts = materialize(_counts(_cells(rows, columns, value)))
        totals = _totals(counts)
        known = rows.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
        found.append(known.join(totals, "feature", "left").join(distance(counts, totals), "feature", "left").select(
            "feature", "distance", "current_null_share", "previous_null_share"))
    return found[0].union(found[1])
