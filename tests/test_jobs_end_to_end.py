"""The scoring and comparison jobs from tables to results, with a small saved model in place of the full stack."""

import csv
import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from lapse import model_jobs as mj
from lapse.operators import ensembles as en
from lapse.operators.metrics import churn_class_metrics, confusion_counts, exact_auc_value, with_risk_flag
from lapse.plans import churn_model as cm
from lapse.plans.snapshot import load_clock
from lapse.sources.tables import load_tables

QUICK = ("gaussian_nb", "decision_tree")


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def model(spark, tables):
    """Two fast learners, stacked on the real features and saved where the daily jobs look for their model."""
    rows = mj.labelled_design(spark, tables).withColumnRenamed("customer_id", "row_id")
    stack, _ = en.fit_stacked(rows, folds=2, learners=QUICK)
    fitted = cm.ChurnModel(mj.preparation(spark, tables), stack)
    fitted.save(spark, mj.default_model_path(spark, tables))
    return fitted


def _scores(rows):
    return {r["customer_id"]: (r["churn_probability"], r["is_high_risk"]) for r in rows}


def test_daily_scoring_writes_and_publishes_the_ranked_list(spark, tables, model, scratch):
    ranked = mj.daily_churn_scoring(spark, tables, output=scratch, table="daily_list_for_test").collect()
    assert _scores(ranked) == _scores(model.score(mj.features(spark, tables)).collect())
    order = [(-r["churn_probability"], r["customer_id"]) for r in ranked]
    assert order == sorted(order) and len(ranked) == mj.features(spark, tables).count()
    assert _scores(spark.table("daily_list_for_test").collect()) == _scores(ranked)
    spark.sql("DROP VIEW daily_list_for_test")
    written = []
    for path in sorted(glob.glob(f"{scratch}/risk_list.csv/*.csv") or glob.glob(f"{scratch}/risk_list.csv")):
        with open(path) as file:
            written += [int(row["customer_id"]) for row in csv.DictReader(file)]
    assert written == [r["customer_id"] for r in ranked]


def test_customers_are_scored_with_the_saved_model_at_any_cutoff(spark, tables, model, scratch):
    now = mj.score_customers(spark, tables).collect()
    assert _scores(now) == _scores(model.score(mj.features(spark, tables)).collect())
    cutoff = load_clock(load_tables(spark, tables)).cutoff - dt.timedelta(days=60)
    earlier = mj.score_customers(spark, tables, cutoff_at=cutoff).collect()
    assert earlier and len(earlier) == mj.features(spark, tables, cutoff).count()
    with pytest.raises(cm.NoSavedModel):
        mj.score_customers(spark, tables, model_path=f"{scratch}/none")


def test_first_scoring_trains_the_model(spark, tables, model, scratch, monkeypatch):
    """Without a model of these tables, one is trained and saved; later runs use it."""
    trained = []

    def train(features, **_):
        trained.append(features)
        return cm.Training(model, None, None)

    monkeypatch.setattr(cm, "train_churn_model", train)
    monkeypatch.setattr(mj, "default_model_path", lambda *_: f"{scratch}/new")
    first, second = (_scores(mj.score_customers(spark, tables).collect()) for _ in range(2))
    assert first == second == _scores(model.score(mj.features(spark, tables)).collect())
    assert len(trained) == 1


def test_segments_add_up_to_the_cohort(spark, tables, model):
    scores = _scores(mj.score_customers(spark, tables).collect())
    by_type = mj.risk_by_segment(spark, tables).groupBy("segment_type").agg(
        F.sum("customers").alias("n"), F.sum("high_risk").alias("high"),
        (F.sum(F.col("customers") * F.col("mean_probability"))).alias("total")).collect()
    assert by_type
    for r in by_type:
        assert (r["n"], r["high"]) == (len(scores), sum(flag for _, flag in scores.values()))
        assert abs(r["total"] - sum(p for p, _ in scores.values())) < 1e-6


def test_training_needs_both_labels(spark, tables):
    stayed = mj.features(spark, tables).where("churn_label = 0 OR churn_label IS NULL")
    with pytest.raises(cm.CannotTrain):
        cm.train_churn_model(stayed)


def test_compared_models_are_measured_on_the_holdout(spark, tables):
    holdout = mj.holdout(spark, tables)
    stack, _ = en.fit_stacked(holdout.train.withColumnRenamed("customer_id", "row_id"), folds=2, learners=QUICK)
    rows = {r[0]: r[1:] for r in cm.compare_models(holdout, stack, 1.0)}
    assert tuple(rows) == cm.COMPARED
    scored = with_risk_flag(stack.predict(holdout.test))
    assert rows["stacking"][:2] == (churn_class_metrics(confusion_counts(scored))["f1"], exact_auc_value(scored))
    best = [name for name, r in rows.items() if r[3]]
    assert len(best) == 1 and rows[best[0]][1] == max(r[1] for r in rows.values())


def test_soft_voting_is_the_mean_probability(spark, tables):
    rows = mj.labelled_design(spark, tables)
    base = en.fit_base(rows, QUICK)
    got = {r["customer_id"]: r["churn_probability"] for r in en.VotingModel(base).predict(rows).collect()}
    for r in en.base_probabilities(rows, base).collect():
        assert abs(got[r["customer_id"]] - (r["p_gaussian_nb"] + r["p_decision_tree"]) / 2) < 1e-12
