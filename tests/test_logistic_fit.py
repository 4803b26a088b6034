"""The logistic fit: the optimum in few passes, saved models and attributions."""

import numpy as np
from lapse.operators import learners as le
from lapse.operators import logistic


def _correlated(n=400):
    rng = np.random.default_rng(5)
    common = rng.normal(size=n)
    x = np.column_stack([common + 1e-3 * rng.normal(size=n), common, 1e4 * rng.exponential(size=n), np.ones(n)])
    return x, (rng.random(n) < 1 / (1 + np.exp(-common))).astype(int)


def test_logistic_fit_of_correlated_features_takes_few_passes(spark, monkeypatch):
    passes, sums = [], logistic._sums
    monkeypatch.setattr(logistic, "_sums", lambda *args: passes.append(1) or sums(*args))
    x, y = _correlated()
    rows = spark.createDataFrame([(r.tolist(), int(v)) for r, v in zip(x, y)], "features array<double>, churn_label int")
    fitted = le.fit_learner("logistic", rows)
    assert len(passes) <= 20
    # At the optimum the gradient of the penalised loss is zero.
    sd = x.std(axis=0)
    z = np.where(sd > 1e-12, (x - x.mean(axis=0)) / np.where(sd > 1e-12, sd, 1), 0.0)
    beta = fitted.model.coefficients.toArray()
    gap = (1 / (1 + np.exp(-(z @ beta + fitted.model.intercept))) - y) * len(y) / (2 * np.bincount(y)[y])
    assert np.abs(z.T @ gap + beta).max() < 1e-6 and abs(gap.sum()) < 1e-6


def test_logistic_model_is_the_same_after_saving(spark, tmp_path):
    x, y = _correlated(60)
    rows = spark.createDataFrame([(i, r.tolist(), int(v)) for i, (r, v) in enumerate(zip(x, y))],
                                 "customer_id bigint, features array<double>, churn_label int")
    fitted = le.fit_learner("logistic", rows)
    fitted.save(spark, str(tmp_path / "m"))
    again = le.FittedLearner.load(spark, str(tmp_path / "m"))
    assert fitted.predict(rows, "p").orderBy("customer_id").collect() == again.predict(rows, "p").orderBy("customer_id").collect()
