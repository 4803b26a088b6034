"""Waits for the next order, lost source rows, churn drivers and customer value (all rows are made up for the tests)."""

import datetime as dt
import os
import random

import pytest

from lapse import jobs
from lapse.operators.separation import churn_drivers
from lapse.plans.purchases import repurchase_curve
from lapse.plans.purchases_sql import REPURCHASE_CURVE_SQL
from lapse.plans.snapshot import load_clock
from lapse.plans.source_audit import LINKS, source_audit
from lapse.plans.source_audit_sql import SOURCE_AUDIT_SQL
from lapse.sources.tables import SCHEMAS, Tables
from tests.fixtures import money, ts
from tests.oracle import assert_same_rows, duck


def _orders(spark, rows):
    return spark.createDataFrame([(k, c, ts(t), s, money(v), None) for k, (c, t, s, v) in enumerate(rows)], SCHEMAS["shop_orders"])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", [(jobs.repurchase_curve, REPURCHASE_CURVE_SQL), (jobs.source_audit, SOURCE_AUDIT_SQL)])
def test_jobs_equal_their_sql(spark, data_dir, folder, job, sql):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip("these tables are not there")
    got = job(spark, path).toPandas()
    assert_same_rows(got, duck(path).sql(sql).df()[list(got.columns)])


def test_silent_customers_count_while_they_were_observed(spark):
    orders = _orders(spark, [
        (1, "2024-01-01 00:00:00", "paid", None), (1, "2024-01-01 00:00:00", "paid", None),  # bought again at once
        (1, "2024-01-02 23:59:59", "paid", None),  # after one whole day; then silent for 8
        (2, "2024-01-02 12:00:00", "paid", None), (2, "2024-01-03 11:00:00", "paid", None),  # next day, but 0 whole days
        (3, "2024-01-01 00:00:00", "failed", None), (None, "2024-01-01 00:00:00", "paid", None), (4, None, "paid", None),
        (5, "2024-01-11 00:00:00", "pending", None),
    ])
    got = [tuple(r) for r in repurchase_curve(orders, ts("2024-01-11 00:00:00")).orderBy("days").collect()]
    assert got == [(0, 5, 2, 0, pytest.approx(0.6)), (1, 3, 1, 0, pytest.approx(0.4)), (7, 2, 0, 1, pytest.approx(0.4)), (8, 1, 0, 1, pytest.approx(0.4))]
    assert repurchase_curve(orders.where("false"), None).count() == 0


def test_lost_rows_are_set_aside_unchanged(spark, scratch):
    frames = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    frames["product_variants"] = spark.createDataFrame([(1, 10), (2, 20)], SCHEMAS["product_variants"])
    frames["order_items"] = spark.createDataFrame(
        [(7, 1, 1, "a"), (7, 1, 1, "a"), (7, 9, 2, "b"), (8, None, 3, "c")], "order_id bigint, variant_id bigint, qty int, note string")
    frames["shop_orders"] = spark.createDataFrame([(8, None, ts("2024-01-01 00:00:00"), "paid", None, None)], SCHEMAS["shop_orders"])
    got = {r[0]: tuple(r)[1:] for r in source_audit(Tables(spark, frames=frames), f"{scratch}/quarantine").collect()}
    assert len(got) == len(LINKS)
    assert got["order_items.order_id"] == (4, 0, 3, 1)
    assert got["order_items.variant_id"] == (4, 1, 1, 1)
    assert got["product_variants.product_id"] == (2, 0, 2, 2)
    assert got["shop_orders.customer_id"] == (1, 1, 0, 0)
    assert got["refunds.order_id"] == (0, 0, 0, 0)
    lost = spark.read.parquet(f"{scratch}/quarantine/link=order_items.order_id")
    assert sorted(map(tuple, lost.collect())) == [(7, 1, 1, "a"), (7, 1, 1, "a"), (7, 9, 2, "b")]
    together = spark.read.option("mergeSchema", True).parquet(f"{scratch}/quarantine")
    assert together.groupBy("link").count().count() == 3 and together.count() == 6


def test_churn_drivers_count_every_pair(spark):
    rng = random.Random(8)
    rows = [(rng.choice([0, 1, 1, None]), rng.choice([None, 1, 2, 3, 4]), rng.gauss(0, 1), 5, rng.choice([True, False, None])) for _ in range(300)]
    rows = [(y, n, x + (y or 0), same, flag) for y, n, x, same, flag in rows]
    df = spark.createDataFrame(rows, "churn_label int, n int, x double, same int, flag boolean").selectExpr("*", "-x AS negated", "cast(null AS int) AS gone")
    names = ["n", "x", "same", "flag", "negated", "gone"]
    got = {r["feature"]: r for r in churn_drivers(df, names).collect()}
    for k, name in enumerate(names[:4], 1):
        churned, retained = ([round(float(r[k]), 6) for r in rows if r[0] == y and r[k] is not None] for y in (1, 0))
        higher = sum((a > b) + (a == b) / 2 for a in churned for b in retained)
        without = [r[0] for r in rows if r[0] is not None and r[k] is None]
        want = (len(churned), len(retained), higher / len(churned) / len(retained), sum(without) / len(without) if without else None)
        assert tuple(got[name])[1:] == pytest.approx(want)
    assert got["same"]["auc"] == 0.5 and got["negated"]["auc"] == pytest.approx(1 - got["x"]["auc"])
    assert tuple(got["gone"])[1:4] == (0, 0, None)
    assert [tuple(r)[1:] for r in churn_drivers(df.where("false"), names).collect()] == [(0, 0, None, None)] * 6
