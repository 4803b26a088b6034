"""The five base churn learners, fitted and applied on ARRAY<DOUBLE> features.

Settings follow the model definitions, not Spark's defaults:

* logistic: features standardised with training means and population
  deviations, balanced class weights, L2 penalty with inverse strength 1 on
  the summed weighted log loss, intercept unpenalised;
* decision_tree: weighted Gini tree grown to 30 levels;
* gaussian_nb: unweighted Gaussian naive Bayes;
* random_forest: 100 weighted bootstrap trees, sqrt(p) features per split,
  grown to 30 levels;
* boosted_trees: 100 rounds of depth-6 trees on log loss, learning rate 0.3.
"""

from __future__ import annotations

import json
import math
import os
from dataclasses import dataclass, field

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    GBTClassificationModel,
    LogisticRegressionModel,
    NaiveBayes,
    NaiveBayesModel,
    RandomForestClassificationModel,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.arrays import standardize_array
from lapse.operators.boosting import BoostedTrees, fit_boosted_trees
from lapse.operators.deep_trees import DeepTrees, fit_deep_trees
from lapse.operators.logistic import LogisticModel, fit_logistic
from lapse.operators.sampling import training_sample
from lapse.operators.stats import means_and_deviations
from lapse.session import materialize
from lapse.sources.sinks import read_text, write_text

LEARNERS = ("logistic", "decision_tree", "gaussian_nb", "random_forest", "boosted_trees")
DEEP = {"decision_tree", "random_forest"}
PARTITION_ROWS = 500_000  # about 350 MB while trees are fitted

_MODEL_CLASSES = {
    "logistic": LogisticRegressionModel,
    "decision_tree": DecisionTreeClassificationModel,
    "gaussian_nb": NaiveBayesModel,
    "random_forest": RandomForestClassificationModel,
    "boosted_trees": GBTClassificationModel,
}


def balanced_label_weights(df: DataFrame, label: str = "churn_label") -> dict[float, float]:
    """The weight n / (k * n_label) of each label. Only the per-label counts (one row per label) reach the driver."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    return {of: sum(counts.values()) / (len(counts) * n) for of, n in counts.items()}


def with_balanced_weight(df: DataFrame, label: str = "churn_label", weight_col: str = "_w") -> DataFrame:
    """Add each row's balanced label weight."""
    w = F.lit(None).cast("double")
    for of, weight in balanced_label_weights(df, label).items():
        w = F.when(F.col(label) == F.lit(of), F.lit(weight)).otherwise(w)
    return df.withColumn(weight_col, w.cast("double"))


def in_fixed_places(rows: DataFrame) -> DataFrame:
    """The same rows, dealt and ordered by their content alone.

    Trees draw their samples by partition and place. This way they are the same on every cluster. In each pass every
    partition sends statistics of all nodes that are being split, whatever its number of rows. So there are few: up to
    eight of 10,000 rows or more, and beyond that one for every ``PARTITION_ROWS``.
    """
    n = rows.count()
    parts = max(-(-n // PARTITION_ROWS), min(8, -(-n // 10_000)), 1)
    return rows.repartition(parts, *rows.columns).sortWithinPartitions(*rows.columns)


@dataclass
class FittedLearner:
    """A fitted base learner with the scaling it applies to its inputs."""

    name: str
    model: object
    means: list[float] = field(default_factory=list)
    sds: list[float] = field(default_factory=list)

    @property
    def vector_col(self) -> str:
        return f"_vec_{self.name}"

    def scaled(self, features: str = "features") -> Column:
        return standardize_array(F.col(features), self.means, self.sds) if self.means else F.col(features)

    def inputs(self, df: DataFrame, features: str = "features") -> DataFrame:
        return df.withColumn(self.vector_col, array_to_vector(self.scaled(features)))

    def predict(self, df: DataFrame, out_col: str, features: str = "features") -> DataFrame:
        """Add ``out_col``: the probability of label 1."""
        if isinstance(self.model, LogisticModel):
            return df.withColumn(out_col, self.model.probability(self.scaled(features)))
        if isinstance(self.model, (DeepTrees, BoostedTrees)):
            return df.withColumn(out_col, self.model.probability(F.col(features)))
        m = self.model.copy()
        tag = self.name
        m.setFeaturesCol(self.vector_col)
        m.setProbabilityCol(f"_prob_{tag}").setRawPredictionCol(f"_raw_{tag}").setPredictionCol(f"_pred_{tag}")
        scored = m.transform(self.inputs(df, features))
        return scored.withColumn(out_col, vector_to_array(F.col(f"_prob_{tag}"))[1]).drop(
            self.vector_col, f"_prob_{tag}", f"_raw_{tag}", f"_pred_{tag}")

    def save(self, spark, path: str) -> None:
        meta = {"name": self.name, "means": self.means, "sds": self.sds}
        if isinstance(self.model, LogisticModel):
            meta |= {"coefficients": self.model.coefficients.toArray().tolist(), "intercept": self.model.intercept}
        elif isinstance(self.model, BoostedTrees):
            meta |= self.model.to_lists()
        elif isinstance(self.model, DeepTrees):
            meta |= {"ends": self.model.ends, "trees": self.model.trees, "top": self.model.top}
            self.model.below.write.mode("overwrite").parquet(os.path.join(path, "model"))
        else:
            self.model.write().overwrite().save(os.path.join(path, "model"))
        write_text(spark, os.path.join(path, "learner.json"), json.dumps(meta))

    @classmethod
    def load(cls, spark, path: str) -> "FittedLearner":
        meta = json.loads(read_text(spark, os.path.join(path, "learner.json")))
        if "coefficients" in meta:
            model = LogisticModel(DenseVector(meta["coefficients"]), meta["intercept"])
        elif "boosted" in meta:
            model = BoostedTrees.from_lists(meta)
        elif "ends" in meta:
            below = spark.read.parquet(os.path.join(path, "model"))
            model = DeepTrees(meta["ends"], meta["trees"], meta["top"], below)
        else:  # logistic models and trees saved by earlier versions too
            model = _MODEL_CLASSES[meta["name"]].load(os.path.join(path, "model"))
        return cls(meta["name"], model, meta["means"], meta["sds"])


def _tree_rows(train: DataFrame, seed: int, label: str, features: str, max_training_rows: int | None) -> DataFrame:
    rows = train.select(features, F.col(label).cast("double").alias(label))
    if max_training_rows is not None:
        rows = training_sample(rows, max_training_rows, seed, label, features)
    return in_fixed_places(rows).checkpoint(eager=True)


def fit_boosted(frames: list[DataFrame], seed: int = 42, label: str = "churn_label", features: str = "features",
                max_training_rows: int | None = None) -> list[FittedLearner]:
    """Boosted trees for each of several training sets, fitted in the same passes."""
    rows = [_tree_rows(train, seed, label, features, max_training_rows) for train in frames]
    return [FittedLearner("boosted_trees", model) for model in fit_boosted_trees(rows, features, label, seed)]


def fit_learner(name: str, train: DataFrame, seed: int = 42, label: str = "churn_label",
                features: str = "features", max_training_rows: int | None = None) -> FittedLearner:
    """Fit one base learner on labelled rows with ARRAY<DOUBLE> ``features``.

    Trees grown on all rows get larger with the data, and a fitted tree is held by the driver. With
    ``max_training_rows`` tree learners see no more than about that many rows, a repeatable sample with the labels
    in their shares. The other learners always see all rows: the size of their models is fixed.
    """
    if name == "boosted_trees":
        return fit_boosted([train], seed, label, features, max_training_rows)[0]
    if name in DEEP:
        rows = _tree_rows(train, seed, label, features, max_training_rows)
        weights = balanced_label_weights(rows, label)
        forest = name == "random_forest"
        tried = math.ceil(math.sqrt(len(rows.select(features).first()[0]))) if forest else None
        model = fit_deep_trees(rows, features, label, (weights.get(0.0, 0.0), weights.get(1.0, 0.0)),
                               trees=100 if forest else 1, tried=tried, sampled=forest, seed=seed)
        return FittedLearner(name, model)
    if name not in LEARNERS:
        raise KeyError(f"unknown learner {name}")
    rows = train.select(features, F.col(label).cast("double").alias(label))
    means: list[float] = []
    sds: list[float] = []
    if name == "logistic":
        dim = len(rows.select(features).first()[0])
        elems = rows.select(*[F.col(features)[i].alias(f"_e{i}") for i in range(dim)])
        means, sds = means_and_deviations(elems, [f"_e{i}" for i in range(dim)])
    fitted = FittedLearner(name, None, means, sds)
    if name == "logistic":
        rows = with_balanced_weight(rows, label, "_w")
        rows = materialize(rows.select(fitted.scaled(features).alias(features), label, "_w"))
        fitted.model = fit_logistic(rows, features, label, "_w")
        return fitted
    bayes = NaiveBayes(modelType="gaussian", featuresCol=fitted.vector_col, labelCol=label)
    fitted.model = bayes.fit(fitted.inputs(rows, features))
    return fitted
