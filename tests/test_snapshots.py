"""Snapshots built together equal those built one by one, and what is made from them."""

import datetime as dt
import os
import random

import numpy as np
import pytest

from lapse import model_jobs as mj
from lapse.functions.time import cutoff_of
from lapse.operators.drift import feature_drift
from lapse.plans.feature_table import FEATURE_COLUMNS, build_feature_table
from lapse.plans.snapshot import latest_order_time, resolve_clock
from lapse.sources.tables import load_tables
from tests.oracle import assert_same_rows


def test_label_windows_nest(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    got = mj.rolling_windows(spark, folder).toPandas()
    tables = load_tables(spark, folder)
    cutoff = cutoff_of(latest_order_time(tables.orders), 3)
    want = build_feature_table(tables, resolve_clock(tables.orders, cutoff_at=cutoff)).toPandas()
    assert_same_rows(got.rename(columns={"churn_label_45": "churn_label"})[FEATURE_COLUMNS], want)
    assert (got.churn_label_90 <= got.churn_label_45).all() and (got.churn_label_45 <= got.churn_label_30).all()
    paid = tables.orders.where("payment_status = 'paid'").toPandas()
    for days in (30, 90):
        active = set(paid[(paid.created_at > cutoff) & (paid.created_at <= cutoff + dt.timedelta(days=days))].customer_id)
        assert (got[f"churn_label_{days}"] == [int(c not in active) for c in got.customer_id]).all()


def _distance(a, b):
    points = sorted(set(a) | set(b))
    return max(abs(np.mean([v <= x for v in a]) - np.mean([v <= x for v in b])) for x in points)


def test_drift_matches_a_plain_calculation(spark):
    rng = random.Random(4)
    draw = lambda shift: [(rng.choice([None, rng.randint(0, 30) + shift]), rng.gauss(shift, 1), None, rng.choice(["a", "A", "b ", None]))
                          for _ in range(300 + 50 * shift)]
    now, before = draw(0), draw(1)
    now[0] = (1, 0.12345649, 2.0, "only now")
    frame = lambda rows: spark.createDataFrame(rows, "n int, x double, gone double, kind string")
    got = {r[0]: tuple(r)[1:] for r in feature_drift(frame(now), frame(before), ["n", "x", "gone"], ["kind"]).collect()}
    swapped = {r[0]: tuple(r)[1:] for r in feature_drift(frame(before), frame(now), ["n", "x", "gone"], ["kind"]).collect()}
    present = lambda rows, k: [r[k] for r in rows if r[k] is not None]
    nulls = lambda rows, k: sum(r[k] is None for r in rows) / len(rows)
    for k, name in enumerate(["n", "x", "gone", "kind"]):
        a, b = present(now, k), present(before, k)
        if name == "gone":
            want = None
        elif name == "kind":
            want = sum(abs(a.count(v) / len(a) - b.count(v) / len(b)) for v in set(a + b)) / 2
        else:
            want = _distance([round(v, 6) for v in a], [round(v, 6) for v in b])
        assert got[name] == pytest.approx((want, nulls(now, k), nulls(before, k)))
        assert swapped[name] == pytest.approx((want, nulls(before, k), nulls(now, k)))
    empty = feature_drift(frame([]), frame([]), ["n"], ["kind"]).collect()
    assert sorted(map(tuple, empty)) == [("kind", None, None, None), ("n", None, None, None)]
