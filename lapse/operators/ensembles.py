"""Stacked and soft-voting ensembles over the five base learners.

Stacking fits every base learner out of fold (five stratified folds), trains a
class-weighted random forest on the out-of-fold probabilities only. The base
learners that score new rows are fitted on all rows. The training rows are checkpointed once
so the 31 fits restart from written data, and independent fits run as
concurrent Spark jobs.
"""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.operators.learners import LEARNERS, FittedLearner, fit_boosted, fit_learner
from lapse.operators.sampling import stratified_folds
from lapse.session import materialize
from lapse.sources.sinks import read_text, write_text

LABEL = "churn_label"
PARALLEL_FITS = None  # default: derived from the cluster's parallelism


# Relative fit cost, used only to start the slowest fits first.
_COST = {"random_forest": 4, "logistic": 3, "decision_tree": 2, "gaussian_nb": 1}


def _parallel(requested: int | None) -> int:
    """How many independent fits to run as concurrent jobs.

    Each fit is itself distributed; running a few at once hides the
    per-job scheduling latency of the many short jobs tree learners issue.
    """
    if requested is not None:
        return max(1, requested)
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    cores = active.sparkContext.defaultParallelism if active is not None else 4
    return max(2, min(8, cores))


def _fit_many(jobs: list[tuple[str, DataFrame]], seed: int, parallel: int | None,
              max_training_rows: int | None = None) -> list[FittedLearner]:
    """Fit (name, frame) pairs, several at a time as concurrent Spark jobs. All boosted trees share their passes."""
    boosted = [i for i, (name, _) in enumerate(jobs) if name == "boosted_trees"]
    # Longest fits first, so the slowest learners do not start last and leave the pool idle.
    others = sorted(set(range(len(jobs))) - set(boosted), key=lambda i: _COST.get(jobs[i][0], 0), reverse=True)
    results: list = [None] * len(jobs)

    def fit(places: list[int]) -> None:
        if places == boosted:
            fitted = fit_boosted([jobs[i][1] for i in places], seed, max_training_rows=max_training_rows)
        else:
            fitted = [fit_learner(*jobs[i], seed, max_training_rows=max_training_rows) for i in places]
        for i, model in zip(places, fitted):
            results[i] = model

    with ThreadPoolExecutor(max_workers=_parallel(parallel)) as pool:
        list(pool.map(fit, [boosted] * bool(boosted) + [[i] for i in others]))
    return results


def prob_col(name: str) -> str:
    return f"p_{name}"


def base_probabilities(df: DataFrame, base: dict[str, FittedLearner], features: str = "features") -> DataFrame:
    """Add one probability column per base learner (chained transforms, no joins)."""
    for name, learner in base.items():
        df = learner.predict(df, prob_col(name), features)
    return df


@dataclass
class VotingModel:
    """Soft voting averages the base probabilities; hard voting gives the share of learners voting churn."""

    base: dict[str, FittedLearner]
    mode: str = "soft"

    def predict(self, df: DataFrame, out_col: str = "churn_probability", features: str = "features") -> DataFrame:
        scored = base_probabilities(df, self.base, features)
        if self.mode == "hard":
            votes = [(F.col(prob_col(n)) > 0.5).cast("double") for n in self.base]
        elif self.mode == "soft":
            votes = [F.col(prob_col(n)) for n in self.base]
        else:
            raise ValueError(f"unknown voting mode {self.mode}")
        mean = sum(votes, F.lit(0.0)) / F.lit(float(len(self.base)))
        return scored.withColumn(out_col, mean).drop(*[prob_col(n) for n in self.base])


@dataclass
class StackedModel:
    base: dict[str, FittedLearner]
    meta: FittedLearner

    def predict(self, df: DataFrame, out_col: str = "churn_probability", features: str = "features",
                keep_base: bool = False) -> DataFrame:
        scored = base_probabilities(df, self.base, features)
        scored = scored.withColumn("_meta_x", F.array(*[F.col(prob_col(n)) for n in self.base]))
        out = self.meta.predict(scored, out_col, "_meta_x").drop("_meta_x")
        return out if keep_base else out.drop(*[prob_col(n) for n in self.base])

    def save(self, spark, path: str) -> None:
        for name, learner in self.base.items():
            learner.save(spark, os.path.join(path, "base", name))
        self.meta.save(spark, os.path.join(path, "meta"))
        write_text(spark, os.path.join(path, "stack.json"), json.dumps({"base": list(self.base)}))

    @classmethod
    def load(cls, spark, path: str) -> "StackedModel":
        names = json.loads(read_text(spark, os.path.join(path, "stack.json")))["base"]
        base = {n: FittedLearner.load(spark, os.path.join(path, "base", n)) for n in names}
        return cls(base, FittedLearner.load(spark, os.path.join(path, "meta")))


def fit_base(train: DataFrame, learners=LEARNERS, seed: int = 42, parallel: int | None = PARALLEL_FITS) -> dict[str, FittedLearner]:
    fitted = _fit_many([(n, train) for n in learners], seed, parallel)
    return dict(zip(learners, fitted))


def fit_voting(train: DataFrame, learners=LEARNERS, seed: int = 42, parallel: int | None = PARALLEL_FITS,
               mode: str = "soft") -> VotingModel:
    return VotingModel(fit_base(materialize(train.select("features", LABEL)), learners, seed, parallel), mode)


def out_of_fold(train: DataFrame, folds: int = 5, seed: int = 42, learners=LEARNERS, key: str = "row_id",
                parallel: int | None = PARALLEL_FITS,
                max_training_rows: int | None = None) -> tuple[DataFrame, dict[str, FittedLearner]]:
    """(key, churn_label, fold, p_<learner>...) where each probability comes from a model that never saw the row.

    Also returns the learners fitted on all rows, which share their passes with the others.
    """
    assigned = materialize(stratified_folds(train.select(key, LABEL, "features"), folds, seed, LABEL, key))
    jobs = [(n, assigned.where(F.col("fold") != k)) for k in range(folds) for n in learners]
    jobs += [(n, train) for n in learners]
    fitted = _fit_many(jobs, seed, parallel, max_training_rows)
    parts = []
    for k in range(folds):
        base = {n: fitted[k * len(learners) + i] for i, n in enumerate(learners)}
        parts.append(base_probabilities(assigned.where(F.col("fold") == k), base))
    oof = parts[0]
    for p in parts[1:]:
        oof = oof.unionByName(p)
    return oof.drop("features"), dict(zip(learners, fitted[-len(learners) :]))


def fit_stacked(train: DataFrame, folds: int = 5, seed: int = 42, learners=LEARNERS, key: str = "row_id",
                parallel: int | None = PARALLEL_FITS,
                max_training_rows: int | None = None) -> tuple[StackedModel, DataFrame]:
    """Fit the stack on ``train`` (key, churn_label, features); returns the model and its out-of-fold table.

    ``max_training_rows`` bounds what each tree learner is fitted on (see ``fit_learner``); every row still gets its
    out-of-fold probabilities.
    """
    rows = materialize(train.select(key, LABEL, "features"))
    oof, base = out_of_fold(rows, folds, seed, learners, key, parallel, max_training_rows)
    oof = materialize(oof)
    meta_rows = oof.select(F.array(*[F.col(prob_col(n)) for n in learners]).alias("features"), LABEL)
    model = StackedModel(base, fit_learner("random_forest", meta_rows, seed, max_training_rows=max_training_rows))
    return model, oof


def oof_long(oof: DataFrame, learners=LEARNERS, key: str = "row_id") -> DataFrame:
    """One row per (row, learner): the out-of-fold probability."""
    return oof.select(
        F.col(key).alias("row_id"), "fold",
        F.explode(F.array(*[F.struct(F.lit(n).alias("learner"), F.col(prob_col(n)).alias("p")) for n in learners]))
        .alias("_e"),
    ).select("row_id", F.col("_e.learner").alias("learner"), "fold", F.col("_e.p").alias("oof_probability"))
