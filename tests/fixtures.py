"""Small hand-built source tables for semantic tests (all rows are made up for the tests)."""

import datetime as dt
from decimal import Decimal

from lapse.sources.tables import SCHEMAS, Tables


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def money(text):
    return None if text is None else Decimal(text)


def golden_tables(spark) -> Tables:
    """Five customers around a cutoff of 2024-02-29 00:00 (latest order 2024-04-20 10:00)."""
    customers = [
        (1, "organic", "US", ts("2024-01-01 00:00:00"), True, True),
        (2, "ads", "DE", ts("2024-01-10 12:00:00"), True, False),
        (3, "referral", "US", ts("2024-02-01 00:00:00"), False, False),
        (4, "ads", "FR", ts("2024-01-05 00:00:00"), True, True),
        (5, "organic", "US", ts("2024-03-05 00:00:00"), True, True),
    ]
    orders = [
        (101, 1, ts("2024-01-05 18:00:00"), "paid", money("100.00"), None),
        (102, 1, ts("2024-01-20 09:00:00"), "paid", money("50.00"), 7),
        (103, 1, ts("2024-02-10 06:00:00"), "paid", money("30.00"), None),
        (104, 1, ts("2024-02-15 00:00:00"), "failed", money("80.00"), 7),
        (105, 1, ts("2024-04-14 00:00:00"), "paid", money("20.00"), None),
        (201, 2, ts("2024-02-29 00:00:00"), "paid", money("40.00"), None),
        (202, 2, ts("2024-04-14 00:00:01"), "paid", money("10.00"), None),
        (203, 2, ts("2024-03-10 00:00:00"), "failed", money("10.00"), None),
        (301, 3, ts("2024-02-02 12:00:00"), "paid", money("0.00"), 9),
        (302, 3, ts("2024-02-29 08:00:00"), "paid", money("15.00"), None),
        (401, 4, ts("2024-01-15 00:00:00"), "failed", money("25.00"), None),
        (402, 4, ts("2024-04-20 10:00:00"), "pending", money("25.00"), None),
        (501, 5, ts("2024-02-20 00:00:00"), "paid", money("60.00"), None),
    ]
    items = [(101, 11, 2), (101, 12, 1), (102, 11, 1), (103, 21, 3), (104, 31, 5), (201, 99, 1)]
    variants = [(11, 1), (12, 1), (21, 2), (31, 3)]
    products = [(1, "c1", "b1"), (2, "c2", "b1"), (3, "c3", "b3")]
    sessions = [
        (1, 1, 1, ts("2024-02-01 10:00:00"), ts("2024-02-01 10:10:00")),
        (2, 1, 2, ts("2024-02-27 23:00:00"), None),
        (3, 1, 3, ts("2024-03-02 10:00:00"), ts("2024-03-02 10:30:00")),
        (4, 2, 9, ts("2024-02-28 23:50:00"), ts("2024-02-29 00:10:00")),
        (5, None, 1, ts("2024-02-03 08:00:00"), ts("2024-02-03 08:05:00")),
    ]
    ev = [
        (1, 1, "2024-02-01 10:01:00", "product_view", 1),
        (2, 1, "2024-02-01 10:02:00", "product_view", 1),
        (3, 1, "2024-02-01 10:03:00", "add_to_cart", 2),
        (4, 1, "2024-02-01 10:04:00", "begin_checkout", None),
        (5, 1, "2024-03-02 10:01:00", "search", None),
        (6, 2, "2024-02-28 23:55:00", "search", None),
    ]
    events = [(i, c, ts(t), k, p, ts(t)) for i, c, t, k, p in ev]
    refunds = [(101, money("10.00"), None), (101, money("5.00"), None), (104, money("30.00"), None),
               (105, money("20.00"), None), (301, money("5.00"), None)]
    devices = [(1, "mobile"), (2, "desktop"), (3, "tablet")]
    rows = {
        "customers": customers, "shop_orders": orders, "order_items": items, "product_variants": variants,
        "products": products, "sessions": sessions, "session_events": events, "refunds": refunds,
        "devices": devices,
    }
    frames = {name: spark.createDataFrame(data, SCHEMAS[name]) for name, data in rows.items()}
    return Tables(spark, frames=frames)
