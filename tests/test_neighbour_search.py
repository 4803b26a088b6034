"""The neighbour search compares each row with few others, however many there are, and still finds the nearest."""

import numpy as np

from lapse.operators import neighbours


def _points(n):
    """Two features with wide spread and two narrow ones, and whole numbers, so that distances tie."""
    x = np.random.default_rng(9).normal(size=(n, 4)) * [300, 200, 2, 1]
    return np.round(x)


def test_neighbours_of_twenty_times_the_rows_take_no_more_comparisons_each():
    compared = []
    for n in (1_000, 20_000):
        x = np.unique(_points(n), axis=0)
        np.random.default_rng(1).shuffle(x)
        cells = neighbours.Cells.cut(x[: len(x) // 5], 10)
        at = cells.of(x)
        cells = cells.bounded({c: (x[at == c].min(axis=0), x[at == c].max(axis=0)) for c in np.unique(at)})
        some = x[:200]
        reach = np.array([np.sort(np.sqrt(((x - row) ** 2).sum(axis=1)))[5] for row in some])
        _, visited = cells.within(some, reach)
        compared.append(np.bincount(at)[visited].sum() / len(some))
    assert compared[1] < 2 * compared[0]


def test_neighbours_across_many_cells_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 20)
    monkeypatch.setattr(neighbours, "AT_ONCE", 300)
    x = _points(500)
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(x)], "customer_id bigint, features array<double>")
    want = set()
    for i, row in enumerate(x):
        d = np.sqrt(((x - row) ** 2).sum(axis=1))
        order = [j for j in np.lexsort((np.arange(len(x)), d)) if j != i][:5]
        want |= {(i, rank + 1, int(j)) for rank, j in enumerate(order)}
    got = neighbours.nearest_neighbours(df, 5).collect()
    assert {(r["customer_id"], r["rank"], r["neighbour_id"]) for r in got} == want
    near = neighbours.nearest_neighbours(df, 5, exact=False).collect()
    assert len(near) == 2500
    assert len({(r["customer_id"], r["neighbour_id"]) for r in near} & {(i, j) for i, _, j in want}) >= 0.9 * 2500
