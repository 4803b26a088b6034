"""Model outputs against independent numpy computations, and the laws of the attribution jobs."""

import itertools
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse import model_jobs as mj


@pytest.fixture(scope="module")
def small_design(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    rows = mj.labelled_design(spark, path).toPandas()
    X = np.array(rows.features.tolist(), dtype=float)
    y = rows.churn_label.to_numpy(dtype=float)
    return path, rows, X, y


def _weighted_l2_logistic(Z, y, w, iters=100):
    """Newton's method for sum w_i logloss_i + 0.5 * |beta|^2 (intercept unpenalised)."""
    A = np.hstack([np.ones((len(Z), 1)), Z])
    beta = np.zeros(A.shape[1])
    pen = np.eye(A.shape[1])
    pen[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(A @ beta)))
        grad = A.T @ (w * (p - y)) + pen @ beta
        hess = A.T @ (A * (w * p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta


def test_logistic_coefficients_match_newton(spark, small_design):
    path, rows, X, y = small_design
    mean, sd = X.mean(axis=0), X.std(axis=0)
    Z = np.where(sd > 0, (X - mean) / np.where(sd > 0, sd, 1), 0.0)
    n, counts = len(y), {v: (y == v).sum() for v in (0.0, 1.0)}
    w = np.array([n / (2 * counts[v]) for v in y])
    beta = _weighted_l2_logistic(Z, y, w)
    got = {r["feature"]: r["coefficient"] for r in mj.logistic_coefficients(spark, path).collect()}
    names = mj.preparation(spark, path).feature_names
    assert abs(got["(intercept)"] - beta[0]) <= 1e-3 * max(1.0, abs(beta[0]))
    for i, name in enumerate(names):
        assert abs(got[name] - beta[i + 1]) <= 1e-3 * max(1.0, abs(beta[i + 1])), name


def test_gaussian_nb_matches_closed_form(spark, small_design):
    path, rows, X, y = small_design
    eps = 1e-9 * X.var(axis=0).max()
    logp = []
    for c in (0.0, 1.0):
        Xc = X[y == c]
        mu, var = Xc.mean(axis=0), Xc.var(axis=0) + eps
        ll = -0.5 * (np.log(2 * np.pi * var) + (X - mu) ** 2 / var).sum(axis=1)
        logp.append(np.log(len(Xc) / len(X)) + ll)
    m = np.maximum(logp[0], logp[1])
    p1 = np.exp(logp[1] - m) / (np.exp(logp[0] - m) + np.exp(logp[1] - m))
    want = dict(zip(rows.customer_id, p1))
    got = {r["customer_id"]: r["churn_probability"] for r in mj.gaussian_nb_churn_scores(spark, path).collect()}
    for cid, p in want.items():
        assert abs(got[cid] - p) < 1e-6 or (p < 1e-12 and got[cid] < 1e-9)


def _sigmoid_model(df):
    """A fixed model for the tests: uses the first two features only."""
    x = F.col("features")
    return df.withColumn("churn_probability", 1 / (1 + F.exp(-(2.0 * x[0] - 1.5 * x[1]))))
