"""Ready-to-run preparation, model, evaluation and explanation jobs: (session, table folder) -> DataFrame.

Fitted artefacts are expensive (the stack is 31 fits), so each job reuses
what an earlier job of the same run already fitted on the same tables, and
the daily model is saved under the shared checkpoint folder, where scoring
jobs load it from.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapse.operators import ensembles as en
from lapse.operators import explain as ex
from lapse.operators import learners as le
from lapse.operators import metrics as me
from lapse.operators import prepare as pr
from lapse.operators import sampling as sa
from lapse.operators.correlation import correlated_pairs
from lapse.operators.drift import feature_drift as drift_between
from lapse.operators.neighbours import minority_label, nearest_neighbours
from lapse.operators.separation import churn_drivers as drivers_among
from lapse.operators.smote import smote
from lapse.operators.stats import means_and_deviations
from lapse.plans import churn_model as cm
from lapse.plans import segments as sg
from lapse.plans import snapshot as sn
from lapse.plans import value as va
from lapse.plans.feature_table import FEATURE_COLUMNS, NUMERIC_FEATURES, build_feature_table
from lapse.plans.snapshots import build_snapshots, label_windows
from lapse.plans.validation import validate_over_time
from lapse.session import materialize, scratch_path
from lapse.sources.sinks import filesystem, publish_table, write_csv, write_text
from lapse.sources.tables import load_tables
from lapse.streaming.jobs import run_to_completion

_memo: dict = {}
_lock = threading.RLock()


def _key(path: str, *parts) -> tuple:
    active = SparkSession.getActiveSession()
    if active is None:
        return (None, path, *parts)
    return (active.sparkContext.applicationId, path, _state(active, path), *parts)


def _state(spark: SparkSession, path: str) -> str:
    """Changes whenever a file under ``path`` does, so that results of older tables are not used again."""
    fs, folder = filesystem(spark, path)
    files, found = fs.listFiles(folder, True), []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha1(repr(sorted(found)).encode()).hexdigest()


def _remember(key, build):
    with _lock:
        if key not in _memo:
            _memo[key] = build()
        return _memo[key]


def _digest(path: str) -> str:
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]


def default_model_path(spark: SparkSession, path: str) -> str:
    """Where the daily model for the tables under ``path`` is kept (shared checkpoint folder)."""
    return scratch_path(spark, "models", f"churn-{_digest(path)}")


# ---------------------------------------------------------------- features and preparation

def features(spark: SparkSession, path: str, cutoff_at: dt.datetime | None = None) -> DataFrame:
    """The feature table, written once to the shared folder so later stages restart from it."""
    def build():
        tables = load_tables(spark, path)
        clock = sn.load_clock(tables, cutoff_at=cutoff_at)
        return materialize(build_feature_table(tables, clock))
    return _remember(_key(path, "features", cutoff_at), build)


def preparation(spark: SparkSession, path: str) -> pr.Preparation:
    return _remember(_key(path, "prep"), lambda: pr.fit_preparation(features(spark, path)))


def design(spark: SparkSession, path: str) -> DataFrame:
    def build():
        prep = preparation(spark, path)
        write_text(spark, os.path.join(scratch_path(spark, "design", _digest(path)), "feature_names.json"),
                   pr.Preparation(feature_names=prep.feature_names).to_json())
        return materialize(pr.design_matrix(features(spark, path), prep))
    return _remember(_key(path, "design"), build)


def labelled_design(spark: SparkSession, path: str) -> DataFrame:
    return design(spark, path).where(F.col("churn_label").isNotNull())


def missing_indicators(spark: SparkSession, path: str) -> DataFrame:
    return pr.missing_indicators(features(spark, path))


def impute_features(spark: SparkSession, path: str) -> DataFrame:
    return pr.impute_features(features(spark, path))


def approx_median_impute(spark: SparkSession, path: str) -> DataFrame:
    return pr.approx_median_impute(features(spark, path))


def one_hot_attributes(spark: SparkSession, path: str) -> DataFrame:
    return pr.one_hot_attributes(features(spark, path))


def encode_remaining(spark: SparkSession, path: str) -> DataFrame:
    return pr.encode_remaining(features(spark, path))


def standardize_features(spark: SparkSession, path: str) -> DataFrame:
    return pr.standardize_features(features(spark, path))


def select_model_columns(spark: SparkSession, path: str) -> DataFrame:
    return pr.select_model_columns(features(spark, path))


def clean_feature_table(spark: SparkSession, path: str) -> DataFrame:
    return pr.clean_feature_table(features(spark, path))


def design_matrix(spark: SparkSession, path: str) -> DataFrame:
    return design(spark, path)


def balanced_weights(spark: SparkSession, path: str) -> DataFrame:
    return sa.balanced_weights(design(spark, path).select("customer_id", "churn_label")).select(
        "customer_id", "churn_label", "weight")


def stratified_folds(spark: SparkSession, path: str) -> DataFrame:
    return sa.stratified_folds(design(spark, path).select("customer_id", "churn_label")).select(
        "customer_id", "churn_label", "fold")


def correlated_feature_pairs(spark: SparkSession, path: str) -> DataFrame:
    return correlated_pairs(features(spark, path), NUMERIC_FEATURES, 0.8)


# ---------------------------------------------------------------- neighbours and oversampling

def _minority_rows(spark: SparkSession, path: str) -> DataFrame:
    rows = labelled_design(spark, path)
    label, _, _ = minority_label(rows)
    return rows.where(F.col("churn_label") == label)


def minority_neighbours(spark: SparkSession, path: str) -> DataFrame:
    return nearest_neighbours(_minority_rows(spark, path), 5, exact=True)


def approx_minority_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """Neighbours where a few may be missed, for fewer comparisons."""
    return nearest_neighbours(_minority_rows(spark, path), 5, exact=False)


def smote_oversample(spark: SparkSession, path: str) -> DataFrame:
    return smote(labelled_design(spark, path), k=5, seed=42).select(
        "row_id", "is_synthetic", "churn_label", "features")


# ---------------------------------------------------------------- single learners

def _learner(spark: SparkSession, path: str, name: str) -> le.FittedLearner:
    return _remember(_key(path, "learner", name),
                     lambda: le.fit_learner(name, materialize(labelled_design(spark, path)), 42))


def _scores(spark: SparkSession, path: str, name: str) -> DataFrame:
    scored = _learner(spark, path, name).predict(design(spark, path), "churn_probability")
    return me.with_risk_flag(scored).select("customer_id", "churn_probability", "is_high_risk")


def logistic_coefficients(spark: SparkSession, path: str) -> DataFrame:
    rows = ex.logistic_coefficients(_learner(spark, path, "logistic"), preparation(spark, path).feature_names)
    return spark.createDataFrame(rows, "feature string, coefficient double")


def logistic_churn_scores(spark: SparkSession, path: str) -> DataFrame:
    return _scores(spark, path, "logistic")


def decision_tree_churn_scores(spark: SparkSession, path: str) -> DataFrame:
    return _scores(spark, path, "decision_tree")


def gaussian_nb_churn_scores(spark: SparkSession, path: str) -> DataFrame:
    return _scores(spark, path, "gaussian_nb")


def random_forest_churn_scores(spark: SparkSession, path: str) -> DataFrame:
    return _scores(spark, path, "random_forest")


def boosted_trees_churn_scores(spark: SparkSession, path: str) -> DataFrame:
    return _scores(spark, path, "boosted_trees")


def voting_ensemble_scores(spark: SparkSession, path: str) -> DataFrame:
    voting = en.VotingModel({n: _learner(spark, path, n) for n in le.LEARNERS})
    return me.with_risk_flag(voting.predict(design(spark, path))).select(
        "customer_id", "churn_probability", "is_high_risk")


def linear_attributions(spark: SparkSession, path: str) -> DataFrame:
    return ex.linear_attributions(design(spark, path), _learner(spark, path, "logistic"),
                                  preparation(spark, path).feature_names)


# ---------------------------------------------------------------- the stacked model

def training(spark: SparkSession, path: str) -> cm.Training:
    """Train the stacked model on the current snapshot (once per run) and save it."""
    def build():
        result = cm.train_churn_model(features(spark, path))
        result.model.save(spark, default_model_path(spark, path))
        return result
    return _remember(_key(path, "training"), build)


def stacking_oof_scores(spark: SparkSession, path: str) -> DataFrame:
    return en.oof_long(training(spark, path).oof)


def stacked_ensemble_scores(spark: SparkSession, path: str) -> DataFrame:
    stack = training(spark, path).model.stack
    return me.with_risk_flag(stack.predict(design(spark, path))).select(
        "customer_id", "churn_probability", "is_high_risk")


def churn_model_training(spark: SparkSession, path: str) -> DataFrame:
    model = training(spark, path).model
    scored = model.score(features(spark, path).where(F.col("churn_label").isNotNull()))
    return scored.select("customer_id", "churn_probability", "is_high_risk", "churn_label")


def load_or_train(spark: SparkSession, path: str, model_path: str | None = None,
                  force_retrain: bool = False, scale: bool = False,
                  max_training_rows: int | None = None) -> cm.ChurnModel:
    model_path = model_path or default_model_path(spark, path)
    if not force_retrain:
        try:
            return cm.ChurnModel.load(spark, model_path)
        except cm.NoSavedModel:
            pass
    result = cm.train_churn_model(features(spark, path), scale=scale, max_training_rows=max_training_rows)
    result.model.save(spark, model_path)
    return result.model


def score_cohort(spark: SparkSession, path: str, model: cm.ChurnModel,
                 cutoff_at: dt.datetime | None = None) -> DataFrame:
    scored = model.score(features(spark, path, cutoff_at))
    return scored.select("customer_id", "churn_probability", "is_high_risk")


def daily_churn_scoring(spark: SparkSession, path: str, force_retrain: bool = False,
                        output: str | None = None, table: str = "churn_risk_list",
                        scale: bool = False, max_training_rows: int | None = None) -> DataFrame:
    """Build features, load or train the model, score and rank the cohort, write CSV and publish.

    The scores are written once to the shared folder; the CSV and the
    published table are then sorted from that written result.
    """
    model = load_or_train(spark, path, force_retrain=force_retrain, scale=scale, max_training_rows=max_training_rows)
    out = output or scratch_path(spark, "daily", _digest(path))
    ranked = cm.rank_by_risk(materialize(score_cohort(spark, path, model)))
    write_csv(ranked, os.path.join(out, "risk_list.csv"))
    publish_table(ranked, table, os.path.join(out, "published"))
    return ranked


def score_customers(spark: SparkSession, path: str, cutoff_at: dt.datetime | None = None,
                    model_path: str | None = None) -> DataFrame:
    """Score the cohort at ``cutoff_at`` with a saved model.

    The tables' own model is trained and saved first if there is none yet. A model named by ``model_path`` must exist.
    """
    model = cm.ChurnModel.load(spark, model_path) if model_path else load_or_train(spark, path)
    return score_cohort(spark, path, model, cutoff_at)


def risk_by_segment(spark: SparkSession, path: str) -> DataFrame:
    tables = load_tables(spark, path)
    clock = sn.load_clock(tables)
    cohort = sn.churn_cohort(tables.customers, tables.orders, clock)
    scored = score_cohort(spark, path, load_or_train(spark, path)).join(cohort, "customer_id", "inner")
    return sg.risk_by_segment(scored).select(
        "segment_type", "segment_value", "customers", "high_risk", "mean_probability")


# ---------------------------------------------------------------- holdout evaluation

def holdout(spark: SparkSession, path: str) -> cm.Holdout:
    return _remember(_key(path, "holdout"), lambda: cm.holdout_split(features(spark, path)))


def holdout_stack(spark: SparkSession, path: str):
    return _remember(_key(path, "holdout_stack"), lambda: cm.fit_holdout_stack(holdout(spark, path)))


def holdout_scores(spark: SparkSession, path: str) -> DataFrame:
    def build():
        stack, _ = holdout_stack(spark, path)
        return materialize(cm.holdout_predictions(stack, holdout(spark, path)))
    return _remember(_key(path, "holdout_scores"), build)


def confusion_matrix(spark: SparkSession, path: str) -> DataFrame:
    return me.confusion_matrix(holdout_scores(spark, path))


def classification_metrics(spark: SparkSession, path: str) -> DataFrame:
    return me.classification_metrics(holdout_scores(spark, path))


def roc_auc(spark: SparkSession, path: str) -> DataFrame:
    return me.exact_auc(holdout_scores(spark, path))


def approx_roc_auc(spark: SparkSession, path: str) -> DataFrame:
    return me.approx_auc(holdout_scores(spark, path))


def compare_models(spark: SparkSession, path: str) -> DataFrame:
    def build():
        stack, secs = holdout_stack(spark, path)
        return cm.compare_models(holdout(spark, path), stack, secs)
    rows = _remember(_key(path, "compare"), build)
    return spark.createDataFrame(rows, me.model_summary_schema())


# ---------------------------------------------------------------- explanations

def _stack_predict(spark: SparkSession, path: str):
    stack = training(spark, path).model.stack
    return lambda df: stack.predict(df)


def shapley_attributions(spark: SparkSession, path: str, error: float = 0.1) -> DataFrame:
    """What each feature adds to each customer's score.

    ``error`` is the largest standard error of an attribution; half of it takes four times the work.
    """
    return ex.shapley_attributions(design(spark, path), labelled_design(spark, path), _stack_predict(spark, path),
                                   preparation(spark, path).feature_names, error=error).drop("standard_error")


def local_surrogate_explanations(spark: SparkSession, path: str, samples: int = 200) -> DataFrame:
    rows = labelled_design(spark, path)
    dim = len(preparation(spark, path).feature_names)
    elems = rows.select(*[F.col("features")[i].alias(f"e{i}") for i in range(dim)])
    means, sds = means_and_deviations(elems, [f"e{i}" for i in range(dim)])
    return ex.local_surrogates(design(spark, path), _stack_predict(spark, path),
                               preparation(spark, path).feature_names, means, sds, samples=samples)


# ---------------------------------------------------------------- streams

def _stream(spark: SparkSession, path: str, name: str) -> DataFrame:
    return run_to_completion(spark, name, path, scratch_path(spark, "streams", name, _digest(path)))


def session_event_ingest(spark: SparkSession, path: str) -> DataFrame:
    return _stream(spark, path, "session_event_ingest")


def streaming_event_funnel(spark: SparkSession, path: str) -> DataFrame:
    return _stream(spark, path, "streaming_event_funnel")


def streaming_order_activity(spark: SparkSession, path: str) -> DataFrame:
    return _stream(spark, path, "streaming_order_activity")


def streaming_session_activity(spark: SparkSession, path: str) -> DataFrame:
    return _stream(spark, path, "streaming_session_activity")


def risk_calibration(spark: SparkSession, path: str) -> DataFrame:
    """Calibration of the stacked model on the holdout: predicted against observed churn per probability decile."""
    return me.calibration_table(holdout_scores(spark, path))


# ---------------------------------------------------------------- several snapshots

def rolling_windows(spark: SparkSession, path: str, days: tuple[int, ...] = (30, 45, 90)) -> DataFrame:
    """Features at one cutoff with churn labels for several windows after it, for choosing the window.

    The cutoff lies three months back, so that windows of up to 90 days are fully observed.
    """
    tables = load_tables(spark, path)
    clock = sn.load_clock(tables, months_back=3)
    table = build_feature_table(tables, clock).drop("churn_label").join(label_windows(tables, clock, list(days)), "customer_id", "left")
    labels = [f"churn_label_{d}" for d in days]
    return table.select(*FEATURE_COLUMNS[:-1], *[F.coalesce(c, F.lit(1)).alias(c) for c in labels])


def feature_drift(spark: SparkSession, path: str) -> DataFrame:
    """How far each feature's distribution has moved since the snapshot a month earlier: when to retrain."""
    tables = load_tables(spark, path)
    clocks = [sn.load_clock(tables, months_back=m) for m in (1, 2)]
    snapshots = materialize(build_snapshots(tables, clocks))
    current, previous = (snapshots.where(F.col("cutoff_at") == c.T) for c in clocks)
    return drift_between(current, previous, NUMERIC_FEATURES, FEATURE_COLUMNS[1:5])


def time_based_validation(spark: SparkSession, path: str) -> DataFrame:
    """Train on the snapshot of a year ago and measure every later month: does the model last, and how long?"""
    return validate_over_time(load_tables(spark, path), trained=13, tested=range(11, 0, -1))


# ---------------------------------------------------------------- drivers and value

def churn_drivers(spark: SparkSession, path: str) -> DataFrame:
    """How well each feature alone tells churned from retained customers: real drivers, and features without signal."""
    return drivers_among(features(spark, path), [*NUMERIC_FEATURES, *pr.BOOLEANS])


def revenue_at_risk(spark: SparkSession, path: str) -> DataFrame:
    """Customers by the yearly revenue that their churn would cost, so a retention budget reaches the right ones first."""
    tables = load_tables(spark, path)
    revenue = va.yearly_revenue(tables.orders, sn.load_clock(tables).cutoff)
    return va.revenue_at_risk(score_cohort(spark, path, load_or_train(spark, path)), revenue)


def customer_value_forecast(spark: SparkSession, path: str, report: str | None = None) -> DataFrame:
    """Each customer's revenue in the coming year, from what similar customers spent last year.

    ``report`` names the JSON file for the error on customers that a trial model did not learn from; by default it is
    ``value_forecast/<tables>/error.json`` in the shared checkpoint folder.
    """
    forecast, error = va.customer_value_forecast(load_tables(spark, path))
    write_text(spark, report or os.path.join(scratch_path(spark, "value_forecast", _digest(path)), "error.json"), json.dumps(error))
    return forecast
