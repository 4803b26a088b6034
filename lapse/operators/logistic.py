"""Logistic regression by Newton's method: about ten passes over the rows, however correlated the features are.

A pass adds up the gradient and the second derivatives of the loss. They have the size of the model, not of the data, so
the next step is solved at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.arrays import dot_literal

MOST_PASSES = 200
TOLERANCE = 1e-9  # of the last step, by coefficient


@dataclass
class LogisticModel:
    coefficients: DenseVector
    intercept: float

    def probability(self, features: Column) -> Column:
        """Of label 1, for features on the scale that the model was fitted on."""
        return 1 / (1 + F.exp(-(dot_literal(features, self.coefficients.toArray().tolist()) + F.lit(self.intercept))))


def _sums(rows: DataFrame, features: str, label: str, weight: str, beta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """The weighted log loss at ``beta`` (its last entry is the intercept), its gradient and second derivatives."""
    p = len(beta)

    def run(batches):
        total = np.zeros(1 + p + p * p)
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, p - 1)
            x = np.hstack([x, np.ones((len(x), 1))])
            y, w = (batch.column(i).to_numpy(zero_copy_only=False) for i in (1, 2))
            margin = x @ beta
            churn = np.exp(-np.logaddexp(0, -margin))
            total[0] += w @ (np.logaddexp(0, margin) - y * margin)
            total[1 : p + 1] += x.T @ (w * (churn - y))
            total[p + 1 :] += (x.T @ (x * (w * churn * (1 - churn))[:, None])).ravel()
        yield pa.RecordBatch.from_arrays([pa.array([total])], ["sums"])

    parts = rows.select(features, F.col(label).cast("double"), weight).mapInArrow(run, "sums array<double>").collect()
    total = np.sum([part["sums"] for part in parts], axis=0)
    return total[0], total[1 : p + 1], total[p + 1 :].reshape(p, p)


def fit_logistic(rows: DataFrame, features: str, label: str, weight: str) -> LogisticModel:
    """Minimise the weighted log loss plus half the sum of squared coefficients; the intercept is free.

    ``rows`` are read in every pass, so they should be written or cached. With a single label all are sure to have it.
    """
    size, least, greatest = rows.agg(F.max(F.size(features)), F.min(label), F.max(label)).first()
    if least == greatest:
        return LogisticModel(DenseVector(np.zeros(size)), float("inf") if least else float("-inf"))
    penalty = np.r_[np.ones(size), 0.0]
    beta, step, best = np.zeros(size + 1), np.zeros(size + 1), np.inf
    for _ in range(MOST_PASSES):
        loss, gradient, curvature = _sums(rows, features, label, weight, beta + step)
        loss += penalty @ (beta + step) ** 2 / 2
        if loss > best * (1 + 1e-12) and np.abs(step).max() > TOLERANCE:
            step = step / 2  # too far: the loss has grown
            continue
        beta, best = beta + step, loss
        step = -np.linalg.solve(curvature + np.diag(penalty), gradient + penalty * beta)
        if (np.abs(step) <= TOLERANCE * np.maximum(1, np.abs(beta))).all():
            break
    return LogisticModel(DenseVector(beta[:-1]), float(beta[-1]))
