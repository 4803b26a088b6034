"""Purchase cycles, retention cohorts and cart intent on hand-worked rows (all made up for the tests)."""

import datetime as dt

from lapse.plans.carts import cart_intent
from lapse.plans.purchases import churn_cycles, repeat_purchase_cohorts
from lapse.plans.snapshot import resolve_clock
from lapse.sources.tables import SCHEMAS
from tests.fixtures import money, ts


def _orders(spark, rows):
    return spark.createDataFrame([(k, c, ts(t), s, money(v), None) for k, (c, t, s, v) in enumerate(rows)], SCHEMAS["shop_orders"])


def test_a_cycle_ends_after_more_than_45_days(spark):
    orders = _orders(spark, [
        (1, "2024-01-01 00:00:00", "paid", "10.00"),
        (1, "2024-02-15 00:00:00", "paid", None),  # exactly 45 days later: same cycle
        (1, "2024-03-31 00:00:00.000001", "paid", "5.50"),  # a microsecond more: the next one
        (1, "2024-03-01 00:00:00", "Paid", "99.00"),  # not paid, so it bridges nothing
        (2, "2024-05-01 12:00:00", "paid", None),
        (2, "2024-05-01 12:00:00", "paid", None),
        (3, "2024-05-16 00:00:00", "paid", "1.00"),  # its 45 days end with the latest order
        (4, "2024-05-16 00:00:00.000001", "paid", "1.00"),
        (None, "2024-05-20 00:00:00", "paid", "1.00"),
        (5, None, "paid", "1.00"),
        (6, "2024-06-30 00:00:00", "pending", "1.00"),
    ])
    got = {(r[0], r[1]): tuple(r)[2:] for r in churn_cycles(orders, ts("2024-06-30 00:00:00")).collect()}
    day = lambda text: ts(f"2024-{text}")
    assert got == {
        (1, 1): (day("01-01 00:00:00"), day("02-15 00:00:00"), 2, 10.0, 45, "returned"),
        (1, 2): (day("03-31 00:00:00.000001"), day("03-31 00:00:00.000001"), 1, 5.5, None, "churned"),
        (2, 1): (day("05-01 12:00:00"), day("05-01 12:00:00"), 2, None, None, "churned"),
        (3, 1): (day("05-16 00:00:00"), day("05-16 00:00:00"), 1, 1.0, None, "churned"),
        (4, 1): (day("05-16 00:00:00.000001"), day("05-16 00:00:00.000001"), 1, 1.0, None, "open"),
    }
    assert churn_cycles(orders.where("false"), None).count() == 0


def test_orders_of_one_customer_are_summed_before_they_are_sorted(spark):
    start = dt.datetime(2023, 1, 1)
    rows = [(7, f"{start + dt.timedelta(hours=k)}", "paid", "1.00") for k in range(3000)]
    cycles = churn_cycles(_orders(spark, rows), start)
    assert [(r["paid_orders"], r["revenue"]) for r in cycles.collect()] == [(3000, 3000.0)]
    plan = cycles._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.rindex("HashAggregate")  # the plan reads from the last step down


def test_cohorts_have_every_month(spark):
    orders = _orders(spark, [
        (1, "2023-11-30 23:59:59", "paid", "10.00"), (1, "2024-02-01 00:00:00", "paid", "4.00"), (1, "2024-02-20 00:00:00", "paid", None),
        (2, "2023-11-01 00:00:00", "paid", None), (3, "2024-02-10 00:00:00", "paid", "3.00"), (4, "2024-03-01 00:00:00", "failed", "3.00"),
    ])
    got = {tuple(r)[:2]: tuple(r)[2:] for r in repeat_purchase_cohorts(orders, ts("2024-03-01 00:00:00")).collect()}
    november, february = dt.date(2023, 11, 1), dt.date(2024, 2, 1)
    assert got == {
        (november, 0): (2, 2, 1.0, 10.0), (november, 1): (2, 0, 0.0, None), (november, 2): (2, 0, 0.0, None),
        (november, 3): (2, 1, 0.5, 4.0), (november, 4): (2, 0, 0.0, None),
        (february, 0): (1, 1, 1.0, 3.0), (february, 1): (1, 0, 0.0, None),
    }
    assert repeat_purchase_cohorts(orders.where("false"), None).count() == 0


def test_cart_products_are_bought_removed_or_open(spark):
    # T is 2024-02-29 00:00. Products 1 to 9 have the variants 10 to 90.
    orders = _orders(spark, [
        (1, "2024-02-10 00:00:00", "paid", None), (1, "2024-02-29 00:00:00", "paid", None), (1, "2024-02-29 00:00:01", "paid", None),
        (1, "2024-02-20 00:00:00", "failed", None), (9, "2024-04-02 00:00:00", "pending", None)])
    items = spark.createDataFrame([(0, 10, 1), (0, 20, 1), (1, 30, 0), (1, 30, 0), (2, 40, 1), (3, 50, 1), (1, None, 1)], SCHEMAS["order_items"])
    variants = spark.createDataFrame([(10 * p, p) for p in range(1, 10)] + [(5, None)], SCHEMAS["product_variants"])
    clicks = [
        (1, "02-10 00:00:00", "add_to_cart", 1),  # bought in the same instant
        (1, "02-10 00:00:01", "add_to_cart", 2),  # bought only before
        (1, "02-05 00:00:00", "add_to_cart", 3),  # bought at T
        (1, "02-06 00:00:00", "add_to_cart", 4),  # bought only after T
        (1, "02-07 00:00:00", "add_to_cart", 5),  # its order failed
        (1, "02-08 00:00:00", "add_to_cart", 6), (1, "02-08 00:00:00", "remove_from_cart", 6),  # not removed later
        (1, "02-12 00:00:00", "add_to_cart", 7), (1, "02-12 00:00:01", "remove_from_cart", 7),
        (1, "02-01 00:00:00", "remove_from_cart", 8),  # never added
        (1, "02-15 00:00:00", "Add_To_Cart", 9), (1, "02-15 00:00:00", "add_to_cart", None), (1, "02-29 00:00:01", "add_to_cart", 9),
        (2, "02-28 12:00:00", "add_to_cart", 1), (2, "02-28 13:00:00", "remove_from_cart", 1),
        (None, "02-28 12:00:00", "add_to_cart", 1),
    ]
    rows = [(k, c, ts(f"2024-{t}"), kind, p, ts(f"2024-{t}")) for k, (c, t, kind, p) in enumerate(clicks)]
    rows += [(50, None, ts("2024-02-09 00:00:00"), "add_to_cart", 8, ts("2024-02-09 00:00:00")),  # a later copy names the customer
             (50, 3, ts("2024-02-09 00:00:00"), None, 8, ts("2024-02-09 00:00:09"))]
    events = spark.createDataFrame(rows, SCHEMAS["session_events"])
    got = {r[0]: tuple(r)[1:] for r in cart_intent(events, orders, items, variants, resolve_clock(orders)).collect()}
    assert got == {1: (7, 2, 4, 18), 2: (1, 0, 0, None), 3: (1, 0, 1, 20)}
