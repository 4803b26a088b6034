"""Learners, ensembles, oversampling and metrics on small generated data with known answers."""

import math
import os
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse import model_jobs as mj
from lapse.functions.hashing import uniform
from lapse.operators import ensembles as en
from lapse.operators import learners as le
from lapse.operators import metrics as me
from lapse.operators.neighbours import TooFewRows, nearest_neighbours
from lapse.operators.sampling import balanced_weights, stratified_folds, stratified_holdout, training_sample
from lapse.operators.smote import smote


def planted(spark, n=2000):
    """Made-up rows: label 1 when x1 + x2 > 0.6; ``noise`` carries no signal."""
    base = spark.range(n).select(F.col("id").alias("customer_id"))
    df = base.select(
        "customer_id",
        uniform(7, "x1", F.col("customer_id")).alias("x1"),
        uniform(7, "x2", F.col("customer_id")).alias("x2"),
        uniform(7, "noise", F.col("customer_id")).alias("noise"),
    )
    return df.select(
        "customer_id",
        F.array("x1", "x2", "noise").alias("features"),
        ((F.col("x1") + F.col("x2")) > 0.6).cast("int").alias("churn_label"),
    )


@pytest.fixture(scope="module")
def split(spark):
    rows = stratified_holdout(planted(spark)).cache()
    return rows.where(~F.col("is_holdout")), rows.where(F.col("is_holdout"))


@pytest.mark.parametrize("name", le.LEARNERS)
def test_learners_recover_planted_signal(split, name):
    train, test = split
    model = le.fit_learner(name, train)
    auc = me.exact_auc_value(model.predict(test, "churn_probability"))
    assert auc > 0.85, (name, auc)


def test_forest_does_not_depend_on_partitions(spark):
    rows = planted(spark, 2500)
    scores = [
        {r["customer_id"]: r["p"] for r in le.fit_learner("random_forest", rows.repartition(n)).predict(rows, "p").collect()}
        for n in (2, 5)
    ]
    assert scores[0] == scores[1]


def test_stacking_out_of_fold_law(spark, split):
    """No out-of-fold probability comes from a model that saw its row."""
    train, _ = split
    rows = train.withColumnRenamed("customer_id", "row_id")
    learners = ("logistic", "gaussian_nb")
    model, oof = en.fit_stacked(rows, folds=3, learners=learners)
    oof_rows = oof.collect()
    assert len(oof_rows) == rows.count()
    # Refit the fold-0 models and check they reproduce the fold-0 probabilities.
    folds = stratified_folds(rows.select("row_id", "churn_label", "features"), 3, 42, "churn_label", "row_id")
    fold0 = le.fit_learner("gaussian_nb", folds.where("fold != 0"))
    want = {r["row_id"]: r["p"] for r in fold0.predict(folds.where("fold = 0"), "p").collect()}
    got = {r["row_id"]: r["p_gaussian_nb"] for r in oof_rows if r["fold"] == 0}
    assert want.keys() == got.keys()
    assert all(abs(want[k] - got[k]) < 1e-12 for k in want)
    scored = model.predict(rows)
    assert scored.where((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0


def test_stacked_model_round_trip(spark, split, scratch):
    train, test = split
    model, _ = en.fit_stacked(train.withColumnRenamed("customer_id", "row_id"), folds=2,
                              learners=("gaussian_nb", "decision_tree"))
    path = f"{scratch}/stack"
    model.save(spark, path)
    again = en.StackedModel.load(spark, path)
    a = {r["customer_id"]: r["churn_probability"] for r in model.predict(test).collect()}
    b = {r["customer_id"]: r["churn_probability"] for r in again.predict(test.repartition(3)).collect()}
    assert a == b


def test_folds_and_weights(spark):
    rows = planted(spark, 503)
    folds = stratified_folds(rows).groupBy("churn_label", "fold").count().collect()
    by_label = {}
    for r in folds:
        by_label.setdefault(r["churn_label"], []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 5 for v in by_label.values())
    again = stratified_folds(rows.repartition(7)).select("customer_id", "fold").collect()
    first = stratified_folds(rows).select("customer_id", "fold").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, first))
    w = balanced_weights(rows).groupBy("churn_label").agg(F.sum("weight").alias("s")).collect()
    assert all(abs(r["s"] - 503 / 2) < 1e-9 for r in w)


def test_training_sample_is_the_same_for_any_partitioning(spark):
    """600 different rows and 300 copies of one; labels keep their shares, and no row is taken more often than it occurs."""
    rows = planted(spark, 600).select("features", "churn_label")
    copies = spark.range(300).select(F.array(F.lit(1.0), F.lit(2.0), F.lit(3.0)).alias("features"), F.lit(1).alias("churn_label"))
    rows = rows.union(copies)
    size = dict(rows.groupBy("churn_label").count().collect())
    number = lambda df: Counter((tuple(r["features"]), r["churn_label"]) for r in df.collect())
    first = number(training_sample(rows, 400))
    assert first == number(training_sample(rows.repartition(7), 400)) and not first - number(rows)
    for label, n in size.items():
        assert sum(k for (_, of), k in first.items() if of == label) == 400 * n // 900
    assert number(training_sample(rows, 900)) == number(rows)
    assert sum(number(training_sample(rows, 1)).values()) == 2  # one of each label


def test_bounded_trees_still_find_the_signal(split):
    train, test = split
    for name in ("decision_tree", "random_forest"):
        model = le.fit_learner(name, train, max_training_rows=500)
        assert me.exact_auc_value(model.predict(test, "churn_probability")) > 0.85


def test_smote_geometry(spark):
    """Six minority points on y = 2x and twenty majority points: fourteen new points on that segment."""
    minority = [(i, [float(i), 2.0 * i], 0) for i in range(1, 7)]
    majority = [(100 + i, [50.0 + i, -3.0 * i], 1) for i in range(20)]
    df = spark.createDataFrame(minority + majority, "customer_id bigint, features array<double>, churn_label int")
    out = smote(df, k=5, seed=42).collect()
    synth = [r for r in out if r["is_synthetic"]]
    assert len(synth) == 14 and len(out) == 40
    assert {r["churn_label"] for r in synth} == {0}
    assert len({r["row_id"] for r in out}) == 40
    for r in synth:
        x, y = r["features"]
        assert abs(y - 2 * x) < 1e-9 and 1 - 1e-9 <= x <= 6 + 1e-9
    again = smote(df.repartition(5), k=5, seed=42).collect()
    assert sorted((r["row_id"], tuple(r["features"])) for r in again) == \
        sorted((r["row_id"], tuple(r["features"])) for r in out)


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(120, 4)) * [1, 10, 100, 0.1]
    pts[10] = pts[11]  # an exact duplicate: distance 0
    rows = [(int(i), [float(v) for v in p]) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "customer_id bigint, features array<double>")
    got = nearest_neighbours(df, 5, exact=True).collect()
    by = {}
    for r in got:
        by.setdefault(r["customer_id"], []).append((r["rank"], r["neighbour_id"], r["distance"]))
    for i, p in enumerate(pts):
        d = np.sqrt(((pts - p) ** 2).sum(axis=1))
        order = sorted((d[j], j) for j in range(len(pts)) if j != i)[:5]
        mine = sorted(by[i])
        assert [n for _, n, _ in mine] == [j for _, j in order]
        assert np.allclose([x for _, _, x in mine], [x for x, _ in order])
    approx = nearest_neighbours(df, 5, exact=False).groupBy("customer_id").count().collect()
    assert all(r["count"] == 5 for r in approx) and len(approx) == 120
    with pytest.raises(TooFewRows):
        nearest_neighbours(df.limit(1), 5)


def test_metrics_fixture(spark):
    rows = [(1, 0.9), (1, 0.6), (0, 0.6), (1, 0.5), (0, 0.2)]
    df = me.with_risk_flag(spark.createDataFrame(rows, "churn_label int, churn_probability double"))
    m = me.classification_metrics(df).first()
    assert (m["tp"], m["fp"], m["fn"], m["tn"]) == (2, 1, 1, 1)
    assert abs(m["f1"] - 2 / 3) < 1e-12
    assert abs(me.exact_auc(df).first()["auc"] - 0.75) < 1e-12
    assert abs(me.approx_auc(df).first()["auc"] - 0.75) < 0.005
    cells = {(r["actual"], r["predicted"]): r["customers"] for r in me.confusion_matrix(df).collect()}
    assert cells == {(1, 1): 2, (0, 1): 1, (1, 0): 1, (0, 0): 1}
    flipped = df.withColumn("churn_probability", -F.col("churn_probability"))
    assert abs(me.exact_auc(flipped).first()["auc"] - 0.25) < 1e-12


def test_approximate_neighbours_miss_few(spark, data_dir):
    path = os.path.join(data_dir, "sf0.1")
    kth = {r["customer_id"]: r["distance"] for r in mj.minority_neighbours(spark, path).where("rank = 5").collect()}
    found = mj.approx_minority_neighbours(spark, path).collect()
    assert len(found) == 5 * len(kth)
    assert sum(r["distance"] <= kth[r["customer_id"]] for r in found) >= 0.9 * len(found)


def test_neighbours_with_a_hot_vector(spark):
    """A third of the rows share one vector (made-up rows); results still equal brute force."""
    rng = np.random.default_rng(11)
    pts = rng.normal(size=(90, 3))
    pts[:30] = pts[0]
    pts[40:42] = pts[40]
    rows = [(int(1000 - i), [float(v) for v in p]) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "customer_id bigint, features array<double>")
    ids = np.array([r[0] for r in rows])
    for exact in (True, False):
        got = nearest_neighbours(df, 5, exact=exact).collect()
        by = {}
        for r in got:
            by.setdefault(r["customer_id"], []).append((r["rank"], r["neighbour_id"], r["distance"]))
        assert len(by) == 90 and all(len(v) == 5 for v in by.values())
        if not exact:
            continue
        for i, p in enumerate(pts):
            d = np.sqrt(((pts - p) ** 2).sum(axis=1))
            order = sorted((d[j], ids[j]) for j in range(len(pts)) if j != i)[:5]
            mine = sorted(by[ids[i]])
            assert [n for _, n, _ in mine] == [j for _, j in order], i
            assert np.allclose([x for _, _, x in mine], [x for x, _ in order])


def test_calibration_table(spark):
    rows = [(1, 0.95), (0, 0.91), (1, 0.15), (0, 0.12), (0, 0.05), (1, 1.0)]
    df = spark.createDataFrame(rows, "churn_label int, churn_probability double")
    got = {r["bin"]: r for r in me.calibration_table(df).collect()}
    assert set(got) == {0, 1, 9}
    assert got[9]["customers"] == 3 and abs(got[9]["observed_churn_rate"] - 2 / 3) < 1e-12
    assert abs(got[1]["mean_probability"] - 0.135) < 1e-12


def test_hard_voting_is_the_share_of_churn_votes(spark, split):
    train, test = split
    base = {n: le.fit_learner(n, train) for n in ("gaussian_nb", "decision_tree", "logistic")}
    hard = en.VotingModel(base, "hard").predict(test).select("customer_id", "churn_probability")
    probs = en.base_probabilities(test, base)
    want = probs.select("customer_id", sum(((F.col(f"p_{n}") > 0.5).cast("double") for n in base), F.lit(0.0))
                        .alias("v"))
    joined = hard.join(want, "customer_id").collect()
    assert all(abs(r["churn_probability"] - r["v"] / 3) < 1e-12 for r in joined)
