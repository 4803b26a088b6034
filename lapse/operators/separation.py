"""How well each feature alone tells two classes apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.ratios import safe_ratio
from lapse.operators.running import running_sums
from lapse.session import materialize


def churn_drivers(features: DataFrame, columns: list[str], label: str = "churn_label") -> DataFrame:
    """Per feature: the share of pairs in which the churned customer has the higher value, a tie counting one half.

    0.5 means no signal; values near 0 and 1 tell the classes apart, in either direction. Customers without a value are
    counted by their churn rate. Values are rounded to six decimals. What is ranked has one row per distinct value.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("feature"), F.round(F.col(c).cast("double"), 6).alias("value")) for c in columns])
    counts = materialize(
        features.where(F.col(label).isNotNull())
        .select((F.col(label) == 1).alias("has_churned"), F.inline(cells))
        .groupBy("feature", "value")
        .agg(F.count_if("has_churned").alias("churned"), F.count_if(~F.col("has_churned")).alias("retained"))
    )
    missing = counts.where("value IS NULL").select(
        "feature", safe_ratio(F.col("churned"), F.col("churned") + F.col("retained")).alias("missing_churn_rate"))
    lower = F.col("retained_so_far") - F.col("retained") / 2
    ranked = (
        running_sums(counts.where("value IS NOT NULL"), ["feature"], ["value"], ["retained"])
        .groupBy("feature")
        .agg(F.sum("churned").alias("churned"), F.sum("retained").alias("retained"), F.sum(F.col("churned") * lower).alias("higher"))
    )
    pairs = F.col("churned").cast("double") * F.col("retained")
    known = features.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    return known.join(ranked, "feature", "left").join(missing, "feature", "left").select(
        "feature", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("churned", "retained")],
        safe_ratio(F.col("higher"), pairs).alias("auc"), "missing_churn_rate")
