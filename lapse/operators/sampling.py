"""Class weights, stratified folds, the stratified holdout split and bounded training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.hashing import RANK_BUCKETS, hash_rank, key_hash

LABEL = "churn_label"


def labelled(df: DataFrame, label: str = LABEL) -> DataFrame:
    return df.where(F.col(label).isNotNull())


def balanced_weights(df: DataFrame, label: str = LABEL, key: str = "customer_id") -> DataFrame:
    """weight = n / (k * n_label): both labels get equal total weight. Unlabelled rows drop out."""
    rows = labelled(df, label)
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n_label"))
    # One row per distinct label: the totals are window sums over that tiny table, which is then broadcast.
    everything = Window.partitionBy()
    per_label = counts.select(
        label,
        (F.sum("_n_label").over(everything) / (F.count(F.lit(1)).over(everything) * F.col("_n_label")))
        .cast("double").alias("weight"),
    )
    return rows.join(F.broadcast(per_label), label, "inner").select(key, label, "weight", *[
        c for c in rows.columns if c not in (key, label)
    ])


def stratified_folds(df: DataFrame, folds: int = 5, seed: int = 42, label: str = LABEL,
                     key: str = "customer_id") -> DataFrame:
    """Assign each labelled row a fold in [0, folds); per label, fold sizes differ by at most one."""
    ranked = hash_rank(labelled(df, label), key, seed, "fold", [label])
    return ranked.withColumn("fold", (F.col("_rank") % folds).cast("int")).drop("_rank")


def stratified_holdout(df: DataFrame, holdout_share: float = 0.2, seed: int = 42, label: str = LABEL,
                       key: str = "customer_id") -> DataFrame:
    """Add ``is_holdout``: about ``holdout_share`` of each label, chosen by seeded hash rank."""
    every = max(1, round(1 / holdout_share))
    ranked = hash_rank(labelled(df, label), key, seed, "holdout", [label])
    return ranked.withColumn("is_holdout", (F.col("_rank") % every) == 0).drop("_rank")


def training_sample(df: DataFrame, most: int, seed: int = 42, label: str = LABEL,
                    features: str = "features") -> DataFrame:
    """About ``most`` labelled rows, each label in its share, as (features, label); all rows if there are no more.

    Rows are taken by the lowest seeded hash of their features, so the sample is the same for any partitioning.
    A label that has rows keeps at least one. Rows alike in features and label are counted once with their number
    before they are ordered, so many copies of one row do not meet in a task.
    """
    rows = labelled(df, label).select(features, label)
    sizes = {r[label]: r["n"] for r in rows.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(sizes.values())
    if total <= most:
        return rows
    quota = F.lit(0)
    for value, n in sizes.items():
        quota = F.when(F.col(label) == F.lit(value), F.lit(max(1, most * n // total))).otherwise(quota)
    copies = rows.groupBy(features, label).agg(F.count(F.lit(1)).alias("_n"))
    copies = copies.withColumn("_h", key_hash(seed, "training", F.col(features)))
    copies = copies.withColumn("_b", F.pmod(F.col("_h"), F.lit(RANK_BUCKETS)))
    earlier = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = copies.groupBy(label, "_b").agg(F.sum("_n").alias("_s")).select(
        label, "_b", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_off"))
    before = Window.partitionBy(label, "_b").orderBy("_h", features).rowsBetween(Window.unboundedPreceding, -1)
    # The offsets table has at most RANK_BUCKETS rows per label: a proven bound, so it is broadcast.
    taken = copies.join(F.broadcast(offsets), [label, "_b"], "inner").withColumn(
        "_take", F.least(F.col("_n"), quota - F.col("_off") - F.coalesce(F.sum("_n").over(before), F.lit(0))))
    return taken.where(F.col("_take") > 0).select(
        features, label, F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("_take"))).alias("_copy")).drop("_copy")
