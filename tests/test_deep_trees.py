"""Trees grown to their full depth: splits made together and within tasks, on small made-up tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapse.operators import deep_trees as dt


def brute(x, y, w, depth=30):
    """Each row's share of label 1 in its leaf, by trying every split of every node."""
    out, todo = np.zeros(len(y)), [(np.arange(len(y)), depth)]

    def purity(rows):
        one, every = w[rows][y[rows] == 1].sum(), w[rows].sum()
        return (one**2 + (every - one) ** 2) / every

    while todo:
        rows, left = todo.pop()
        best, choice = purity(rows) * (1 + 1e-12), None
        for f in range(x.shape[1]):
            for v in np.unique(x[rows, f])[:-1]:
                low = x[rows, f] <= v
                gain = purity(rows[low]) + purity(rows[~low])
                if gain > best * (1 + 1e-12):
                    best, choice = gain, low
        if choice is None or not left:
            out[rows] = w[rows][y[rows] == 1].sum() / w[rows].sum()
        else:
            todo += [(rows[choice], left - 1), (rows[~choice], left - 1)]
    return out


def table(spark, x, y):
    rows = [(i, [float(v) for v in a], float(b)) for i, (a, b) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "id bigint, features array<double>, label double").repartition(3, "id").sortWithinPartitions("id")


@pytest.mark.parametrize("node_rows", [200_000, 60])
def test_tree_takes_the_best_splits(spark, monkeypatch, node_rows):
    """Whether large nodes are split together or not, leaves are those of a plain search."""
    monkeypatch.setattr(dt, "NODE_ROWS", node_rows)
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.integers(0, 9, 300), rng.integers(0, 50, 300), rng.random(300).round(1)])
    y = ((x[:, 0] * x[:, 1] > 90) ^ (rng.random(300) < 0.1)).astype(int)
    rows = table(spark, x, y)
    for depth in (3, 30):
        model = dt.fit_deep_trees(rows, "features", "label", (0.8, 1.3), depth=depth)
        got = {r["id"]: r["p"] for r in rows.select("id", model.probability(F.col("features")).alias("p")).collect()}
        want = brute(x, y, np.where(y == 1, 1.3, 0.8), depth)
        assert np.allclose([got[i] for i in range(300)], want, atol=1e-6)
        assert (len(model.top) > 1) == (node_rows == 60)


def test_forest_splits_large_nodes_together(spark, monkeypatch):
    """No task gets more than a small node's rows, and the forest is as good."""
    monkeypatch.setattr(dt, "NODE_ROWS", 200)
    monkeypatch.setattr(dt, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(6)
    x = rng.random((1500, 4))
    y = (x[:, 0] + x[:, 1] > 1).astype(int)
    rows = table(spark, x[:1000], y[:1000])
    model = dt.fit_deep_trees(rows, "features", "label", (1.0, 1.0), trees=20, tried=2, sampled=True)
    assert len(model.top) > 100
    new = table(spark, x[1000:], y[1000:]).select("label", model.probability(F.col("features")).alias("p"))
    assert new.where((F.col("p") > 0.5).cast("double") == F.col("label")).count() > 450


def test_counting_ranges_and_sorting_rows_grow_the_same_tree(monkeypatch):
    """Made-up rows; large nodes are counted by range, small ones sorted."""
    rng = np.random.default_rng(7)
    bins = np.stack([rng.integers(0, n, 3000) for n in (2, 128, 2, 40)]).astype(np.uint8)
    label = ((bins[1] > 60) ^ (bins[0] == 1) ^ (rng.random(3000) < 0.2)).astype(np.uint8)
    trees = []
    for ranges in (0, 2, 1000):
        monkeypatch.setattr(dt, "RANGES_A_ROW", ranges)
        trees.append(dt.grown(bins, label, rng.integers(1, 2, 3000), (0.9, 1.2), 2, 30, np.random.default_rng(1)).tobytes())
    assert trees[0] == trees[1] == trees[2]
