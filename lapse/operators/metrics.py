"""Classification metrics over scored rows (label, score, predicted), all computed as Spark aggregates.

The exact ROC AUC is a rank statistic over every positive/negative pair. It is
computed from per-score label counts: scores are grouped (so repeated scores
collapse before any shuffle), cut into value-range buckets, and each score's
count of lower-scored negatives comes from a running sum inside its bucket
plus the bucket's offset. No step sorts all rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUC_BUCKETS = 1024
APPROX_GRID = 2 ** 16


def confusion_counts(scored: DataFrame, label: str = "churn_label", predicted: str = "is_high_risk") -> dict:
    row = scored.agg(
        F.count_if((F.col(label) == 1) & (F.col(predicted) == 1)).alias("tp"),
        F.count_if((F.col(label) == 0) & (F.col(predicted) == 1)).alias("fp"),
        F.count_if((F.col(label) == 1) & (F.col(predicted) == 0)).alias("fn"),
        F.count_if((F.col(label) == 0) & (F.col(predicted) == 0)).alias("tn"),
    ).first()
    return row.asDict()


def confusion_matrix(scored: DataFrame, label: str = "churn_label", predicted: str = "is_high_risk") -> DataFrame:
    """Four rows (actual, predicted, customers), empty cells included."""
    spark = scored.sparkSession
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = (
        scored.where(F.col(label).isNotNull())
        .groupBy(F.col(label).cast("int").alias("actual"), F.col(predicted).cast("int").alias("predicted"))
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    return (
        cells.join(F.broadcast(counts), ["actual", "predicted"], "left")
        .select("actual", "predicted", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"))
    )


def _ratio(a, b):
    return None if b == 0 else a / b


def churn_class_metrics(counts: dict) -> dict:
    tp, fp, fn = counts["tp"], counts["fp"], counts["fn"]
    precision, recall = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    f1 = None
    if precision is not None and recall is not None and precision + recall > 0:
        f1 = 2 * precision * recall / (precision + recall)
    return {**counts, "precision": precision, "recall": recall, "f1": f1}


def classification_metrics(scored: DataFrame, label: str = "churn_label", predicted: str = "is_high_risk") -> DataFrame:
    m = churn_class_metrics(confusion_counts(scored, label, predicted))
    schema = "tp bigint, fp bigint, fn bigint, tn bigint, precision double, recall double, f1 double"
    return scored.sparkSession.createDataFrame(
        [(m["tp"], m["fp"], m["fn"], m["tn"], m["precision"], m["recall"], m["f1"])], schema)


def _auc_parts(scored: DataFrame, label: str, score: F.Column) -> tuple[int, int, float]:
    per_score = (
        scored.where(F.col(label).isNotNull() & score.isNotNull())
        .groupBy(score.alias("s"))
        .agg(F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) == 0).alias("neg"))
    )
    lo, hi = per_score.agg(F.min("s"), F.max("s")).first()
    if lo is None:
        return 0, 0, 0.0
    span = (hi - lo) or 1.0
    bucketed = per_score.withColumn(
        "_b", F.least(F.floor((F.col("s") - F.lit(lo)) / F.lit(span) * AUC_BUCKETS), F.lit(AUC_BUCKETS - 1)))
    sizes = bucketed.groupBy("_b").agg(F.sum("neg").alias("_bneg"))
    offsets = sizes.select("_b", F.coalesce(
        F.sum("_bneg").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    ).alias("_off"))
    inner = Window.partitionBy("_b").orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    # At most AUC_BUCKETS offset rows: a proven bound, broadcast.
    wins = (
        bucketed.join(F.broadcast(offsets), "_b")
        .withColumn("_below", F.col("_off") + F.coalesce(F.sum("neg").over(inner), F.lit(0)))
        .agg(
            F.sum("pos").alias("P"),
            F.sum("neg").alias("N"),
            F.sum(F.col("pos") * (F.col("_below") + F.col("neg") * 0.5)).alias("W"),
        )
        .first()
    )
    return int(wins["P"] or 0), int(wins["N"] or 0), float(wins["W"] or 0.0)


def _auc_frame(spark: SparkSession, p: int, n: int, w: float) -> DataFrame:
    auc = None if p == 0 or n == 0 else w / (p * n)
    return spark.createDataFrame([(p, n, auc)], "positives bigint, negatives bigint, auc double")


def exact_auc(scored: DataFrame, label: str = "churn_label", score: str = "churn_probability") -> DataFrame:
    """Share of positive/negative pairs ranked correctly, ties counting one half, over all pairs."""
    return _auc_frame(scored.sparkSession, *_auc_parts(scored, label, F.col(score)))


def exact_auc_value(scored: DataFrame, label: str = "churn_label", score: str = "churn_probability") -> float | None:
    p, n, w = _auc_parts(scored, label, F.col(score))
    return None if p == 0 or n == 0 else w / (p * n)


def approx_auc(scored: DataFrame, label: str = "churn_label", score: str = "churn_probability",
               grid: int = APPROX_GRID) -> DataFrame:
    """AUC with scores snapped to a fine grid first, so at most ``grid`` distinct values are ranked.

    Only pairs whose scores differ but share a grid cell change (by one half),
    which bounds the error by half the share of such pairs.
    """
    lo, hi = scored.agg(F.min(score), F.max(score)).first()
    span = ((hi - lo) if lo is not None else 0.0) or 1.0
    snapped = F.floor((F.col(score) - F.lit(lo or 0.0)) / F.lit(span) * grid)
    return _auc_frame(scored.sparkSession, *_auc_parts(scored, label, snapped))


def with_risk_flag(df: DataFrame, prob: str = "churn_probability") -> DataFrame:
    """is_high_risk = 1 when the churn probability exceeds one half."""
    return df.withColumn("is_high_risk", (F.col(prob) > 0.5).cast("int"))


def model_summary_schema() -> T.StructType:
    return T.StructType([
        T.StructField("model", T.StringType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("auc", T.DoubleType()),
        T.StructField("fit_seconds", T.DoubleType()),
        T.StructField("is_best", T.IntegerType()),
    ])


def calibration_table(scored: DataFrame, bins: int = 10, label: str = "churn_label",
                      score: str = "churn_probability") -> DataFrame:
    """Per probability bin: rows, mean predicted probability and the observed churn rate."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    return (
        scored.where(F.col(label).isNotNull())
        .groupBy(b.alias("bin"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("customers"),
             F.avg(score).alias("mean_probability"),
             F.avg(F.col(label).cast("double")).alias("observed_churn_rate"))
    )
