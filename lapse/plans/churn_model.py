"""Training, saving, loading and scoring the stacked churn model, and its holdout evaluation.

A saved model is one folder holding the preparation state (fill values,
category levels, boolean encodings, feature order) and the six fitted
models. Saves are versioned: a new version is written in full
and only then does the ``_CURRENT`` pointer move to it, so a stopped run never
leaves a half-written model in use.
"""

from __future__ import annotations

import os
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import ensembles as en
from lapse.operators import learners as le
from lapse.operators.metrics import churn_class_metrics, confusion_counts, exact_auc_value, with_risk_flag
from lapse.operators.prepare import Preparation, design_matrix, fit_preparation, with_scaling
from lapse.operators.sampling import stratified_holdout
from lapse.operators.smote import smote
from lapse.session import materialize
from lapse.sources.sinks import path_exists, read_text, replace_path, write_text

LABEL = "churn_label"
COMPARED = ("logistic", "decision_tree", "gaussian_nb", "random_forest", "boosted_trees", "voting", "stacking")


class NoSavedModel(FileNotFoundError):
    """Scoring was asked for, but no model has been saved at the given path."""


class CannotTrain(ValueError):
    """The labelled rows do not contain both churn labels."""


@dataclass
class ChurnModel:
    prep: Preparation
    stack: en.StackedModel

    def save(self, spark: SparkSession, path: str) -> str:
        version = os.path.join(path, f"v-{uuid.uuid4().hex[:12]}")
        write_text(spark, os.path.join(version, "preparation.json"), self.prep.to_json())
        self.stack.save(spark, os.path.join(version, "stack"))
        write_text(spark, f"{version}.name", os.path.basename(version))
        replace_path(spark, f"{version}.name", os.path.join(path, "_CURRENT"))
        return version

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ChurnModel":
        pointer = os.path.join(path, "_CURRENT")
        if not path_exists(spark, pointer):
            raise NoSavedModel(f"no saved churn model under {path}")
        version = os.path.join(path, read_text(spark, pointer).strip())
        prep = Preparation.from_json(read_text(spark, os.path.join(version, "preparation.json")))
        return cls(prep, en.StackedModel.load(spark, os.path.join(version, "stack")))

    def score(self, features: DataFrame) -> DataFrame:
        """(customer_id, churn_probability, is_high_risk, churn_label) for feature-table rows."""
        dm = design_matrix(features, self.prep)
        return with_risk_flag(self.stack.predict(dm)).select(
            "customer_id", "churn_probability", "is_high_risk", LABEL)


def require_both_labels(rows: DataFrame) -> None:
    present = {r[0] for r in rows.where(F.col(LABEL).isNotNull()).select(LABEL).distinct().collect()}
    if present != {0, 1}:
        raise CannotTrain(f"training needs both churn labels; found {sorted(present)}")


@dataclass
class Training:
    model: ChurnModel
    oversampled: DataFrame
    oof: DataFrame


def train_churn_model(features: DataFrame, seed: int = 42, k: int = 5, folds: int = 5,
                      exact_neighbours: bool = True, scale: bool = False,
                      max_training_rows: int | None = None) -> Training:
    """Prepare, oversample and fit the stack on the labelled rows of ``features``.

    With ``scale`` every feature is also standardised (saved with the model), so
    money columns do not dominate the neighbour distances of the oversampling.
    ``max_training_rows`` bounds the rows that each tree learner is fitted on; by default they see all.
    """
    require_both_labels(features)
    prep = fit_preparation(features)
    if scale:
        prep = with_scaling(features, prep)
    rows = design_matrix(features, prep).where(F.col(LABEL).isNotNull())
    oversampled = materialize(smote(rows, k=k, seed=seed, exact=exact_neighbours))
    stack, oof = en.fit_stacked(oversampled, folds=folds, seed=seed, max_training_rows=max_training_rows)
    return Training(ChurnModel(prep, stack), oversampled, oof)


def rank_by_risk(scores: DataFrame) -> DataFrame:
    """Highest churn probability first; ties broken by customer id."""
    return scores.orderBy(F.desc("churn_probability"), F.asc("customer_id"))


# ---------------------------------------------------------------- holdout evaluation

@dataclass
class Holdout:
    """Labelled rows split 80/20 by label; preparation fitted on the training part only."""

    prep: Preparation
    train: DataFrame  # customer_id, features, churn_label
    test: DataFrame


def holdout_split(features: DataFrame, seed: int = 42, share: float = 0.2) -> Holdout:
    split = materialize(stratified_holdout(features, share, seed))
    train_rows = split.where(~F.col("is_holdout"))
    prep = fit_preparation(train_rows)
    train = materialize(design_matrix(train_rows, prep))
    test = materialize(design_matrix(split.where(F.col("is_holdout")), prep))
    return Holdout(prep, train, test)


def fit_holdout_stack(h: Holdout, seed: int = 42) -> tuple[en.StackedModel, float]:
    start = time.time()
    oversampled = smote(h.train, k=5, seed=seed)
    stack, _ = en.fit_stacked(oversampled, seed=seed)
    return stack, time.time() - start


def holdout_predictions(stack: en.StackedModel, h: Holdout) -> DataFrame:
    return with_risk_flag(stack.predict(h.test)).select("customer_id", LABEL, "churn_probability", "is_high_risk")


def compare_models(h: Holdout, stack: en.StackedModel | None = None, stack_seconds: float | None = None,
                   seed: int = 42) -> list[tuple]:
    """(model, f1, auc, fit_seconds, is_best) for the seven models, trained on the training part."""
    results = []
    base = {}
    train = materialize(h.train.select("features", LABEL))
    for name in le.LEARNERS:
        start = time.time()
        base[name] = le.fit_learner(name, train, seed)
        secs = time.time() - start
        scored = with_risk_flag(base[name].predict(h.test, "churn_probability"))
        results.append((name, scored, secs))
    # Soft voting reuses the five fitted learners; its fit time is theirs combined.
    voting = en.VotingModel(base)
    vsecs = sum(secs for _, _, secs in results)
    results.append(("voting", with_risk_flag(voting.predict(h.test)), vsecs))
    if stack is None:
        stack, stack_seconds = fit_holdout_stack(h, seed)
    results.append(("stacking", holdout_predictions(stack, h), stack_seconds))
    rows = []
    for name, scored, secs in results:
        f1 = churn_class_metrics(confusion_counts(scored))["f1"]
        rows.append([name, f1, exact_auc_value(scored), float(secs), 0])
    best = max(range(len(rows)), key=lambda i: (rows[i][2] if rows[i][2] is not None else -1.0, -i))
    rows[best][4] = 1
    return [tuple(r) for r in rows]
