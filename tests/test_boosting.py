"""Boosted trees for several sets of rows, fitted in the same passes."""

import numpy as np
from pyspark.sql import functions as F

from lapse.operators import boosting
from lapse.operators.learners import FittedLearner, fit_boosted, fit_learner


def test_counts_and_best_split_agree_with_trying_every_split():
    """Made-up ranges and residuals."""
    rng = np.random.default_rng(3)
    sizes, residual = [5, 2, 9], np.rint(rng.normal(size=400) * boosting.UNIT)
    bins = np.stack([rng.integers(0, size, 400) for size in sizes]).astype(np.uint8)
    trees, root = [boosting.Tree.unsplit()], [np.ones(1, bool)]
    parts = [(0, bins[:, :150], residual[:150]), (0, bins[:, 150:], residual[150:])]
    [(at, counts)] = boosting._counts(parts, trees, root, 0, [sizes])
    found = {}
    for j, size in enumerate(sizes):
        for last in range(size - 1):
            left = bins[j] <= last
            found[j, last] = sum(residual[side].sum() ** 2 / side.sum() for side in (left, ~left))
    feature, last, left, right = boosting._best_split(counts, sizes)
    assert at == (0, 0) and (feature, last) == max(found, key=found.get)
    side = bins[feature] <= last
    assert left == [side.sum(), residual[side].sum()] and right == [(~side).sum(), residual[~side].sum()]


def test_models_fitted_together_equal_those_fitted_alone(spark, scratch, monkeypatch):
    """Made-up rows, dealt differently."""
    monkeypatch.setattr(boosting, "ROUNDS", 12)
    x = F.pmod(F.col("id") * 37, F.lit(101)) / 101
    rows = spark.range(1500).select("id", F.array(x, F.pmod("id", F.lit(7)).cast("double")).alias("features"), (x > 0.4).cast("int").alias("churn_label"))
    frames = [rows.where("id % 3 > 0"), rows.where("id % 3 < 2")]
    together = fit_boosted(frames)
    for frame, model in zip(frames, together):
        alone = fit_learner("boosted_trees", frame.repartition(5))
        model.save(spark, f"{scratch}/model")
        again = FittedLearner.load(spark, f"{scratch}/model")
        scores = alone.predict(again.predict(model.predict(rows, "a"), "b"), "c").select("a", "b", "c", "churn_label").collect()
        assert all(r["a"] == r["b"] == r["c"] and (r["a"] > 0.5) == r["churn_label"] for r in scores)
