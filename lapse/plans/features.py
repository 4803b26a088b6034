"""Per-customer feature families, each reduced to customer grain before any join.

Every family is one ``groupBy('customer_id')`` over one source (or one join of
sources keyed by order, variant or device), so partial aggregation happens on
the map side and hot accounts only ever ship one partial row per task.
Distinct counts are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.ratios import safe_ratio
from lapse.functions.time import elapsed_days, elapsed_seconds, epoch_micros
from lapse.plans.snapshot import FAILED, Clock, as_of, is_paid
from lapse.sources.tables import Tables

# Event types the funnel counts, compared exactly as stored.
FUNNEL_TYPES = {
    "product_views": "product_view",
    "add_to_cart": "add_to_cart",
    "checkouts": "begin_checkout",
    "search_count": "search",
}

# Largest catalogue (variants or products) that is shipped to every task instead of shuffled.
CATALOG_BROADCAST_ROWS = 5_000_000


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only when it is proven to hold at most ``max_rows`` rows.

    The bound is checked with a count (a cheap job on a dimension table);
    above it the join stays a shuffle join and AQE decides at run time.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def known_customer(df: DataFrame) -> DataFrame:
    """Drop anonymous rows early: a NULL customer is a hot key that never joins."""
    return df.where(F.col("customer_id").isNotNull())


# ---------------------------------------------------------------- orders

def order_facts(orders: DataFrame, clock: Clock) -> DataFrame:
    """One pass over the orders: history summary, payment attempts and label-window counts.

    Columns: customer_id, history_orders (any status, by T), total_orders,
    total_revenue (decimal), avg_order_value (decimal), first_order_at,
    last_order_at, coupon_usage_count, failed_payments, horizon_orders.
    """
    hist = F.col("created_at") <= clock.T
    paid_hist = hist & is_paid()
    window = (F.col("created_at") > clock.T) & (F.col("created_at") <= clock.H) & is_paid()
    return (
        known_customer(orders)
        .where(F.col("created_at") <= clock.H)
        .groupBy("customer_id")
        .agg(
            F.count_if(hist).alias("history_orders"),
            F.count_if(paid_hist).alias("total_orders"),
            F.sum(F.when(paid_hist, F.col("total"))).alias("total_revenue"),
            F.count(F.when(paid_hist, F.col("total"))).alias("_priced_orders"),
            F.min(F.when(paid_hist, F.col("created_at"))).alias("first_order_at"),
            F.max(F.when(paid_hist, F.col("created_at"))).alias("last_order_at"),
            F.count_if(hist & F.col("applied_coupon_id").isNotNull()).alias("coupon_usage_count"),
            F.count_if(hist & (F.col("payment_status") == F.lit(FAILED))).alias("failed_payments"),
            F.count_if(window).alias("horizon_orders"),
        )
        # Mean of the exact decimal sum, divided in double precision.
        .withColumn("avg_order_value", safe_ratio(F.col("total_revenue"), F.col("_priced_orders")))
        .drop("_priced_orders")
    )


def mean_order_gap(first: str, last: str, n: str) -> F.Column:
    """Whole days from first to last paid order divided by n - 1; NULL unless n > 1."""
    return F.when(F.col(n) > 1, elapsed_days(F.col(first), F.col(last)) / (F.col(n) - 1).cast("double"))


def order_summary(orders: DataFrame, clock: Clock) -> DataFrame:
    """Paid count, revenue, mean value, first/last paid time, recency and coupon use, by T."""
    return (
        order_facts(orders, clock)
        .where(F.col("history_orders") > 0)
        .select(
            "customer_id",
            F.col("total_orders").cast("bigint"),
            F.col("total_revenue").cast("double"),
            F.col("avg_order_value").cast("double"),
            "first_order_at",
            "last_order_at",
            elapsed_days(F.col("last_order_at"), clock.T).alias("recency_days"),
            F.col("coupon_usage_count").cast("bigint"),
        )
    )


def order_gap(orders: DataFrame, clock: Clock) -> DataFrame:
    """Mean whole days between paid orders by T, per customer with a paid order."""
    return (
        known_customer(as_of(orders, "created_at", clock))
        .where(is_paid())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("paid_orders"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
        .select(
            "customer_id",
            F.col("paid_orders").cast("bigint"),
            mean_order_gap("first_order_at", "last_order_at", "paid_orders").alias("avg_order_gap"),
        )
    )


def payment_summary(orders: DataFrame, clock: Clock) -> DataFrame:
    """Payment attempts (every order by T), failed attempts and the failure rate."""
    return (
        known_customer(as_of(orders, "created_at", clock))
        .groupBy("customer_id")
        .agg(
            F.count_if(F.col("payment_status") == F.lit(FAILED)).alias("failed_payments"),
            F.count(F.lit(1)).alias("total_payment_attempts"),
        )
        .select(
            "customer_id",
            F.col("failed_payments").cast("bigint"),
            F.col("total_payment_attempts").cast("bigint"),
            safe_ratio(F.col("failed_payments"), F.col("total_payment_attempts")).alias("payment_failure_rate"),
        )
    )


# ---------------------------------------------------------------- order lines

def paid_orders_by(orders: DataFrame, clock: Clock) -> DataFrame:
    return as_of(orders, "created_at", clock).where(is_paid())


def paid_order_lines(orders: DataFrame, items: DataFrame, clock: Clock) -> DataFrame:
    """Lines of paid orders placed by T, with the order's customer and time (repeats kept)."""
    heads = paid_orders_by(orders, clock).select("order_id", "customer_id", "created_at")
    return heads.join(items, "order_id", "inner").select(
        "order_id", "customer_id", "created_at", "variant_id", "qty"
    )


def catalog(variants: DataFrame, products: DataFrame) -> DataFrame:
    """Variant -> product -> category and brand; variants without a known product drop out."""
    prods = bounded_broadcast(products, CATALOG_BROADCAST_ROWS)
    return (
        variants.where(F.col("product_id").isNotNull())
        .join(prods, "product_id", "inner")
        .select("variant_id", "product_id", "category_id", "brand_id")
    )


def catalogued_paid_lines(orders, items, variants, products, clock: Clock) -> DataFrame:
    """Paid lines by T resolved to product, category and brand; uncatalogued lines drop out."""
    cat = bounded_broadcast(catalog(variants, products), CATALOG_BROADCAST_ROWS)
    return (
        paid_order_lines(orders, items, clock)
        .where(F.col("variant_id").isNotNull())
        .join(cat, "variant_id", "inner")
        .select("order_id", "customer_id", "variant_id", "product_id", "category_id", "brand_id", "qty")
    )


def basket_summary(orders: DataFrame, items: DataFrame, clock: Clock) -> DataFrame:
    """Distinct variants and total quantity over paid lines by T."""
    return (
        known_customer(paid_order_lines(orders, items, clock))
        .groupBy("customer_id")
        .agg(
            F.count_distinct("variant_id").alias("product_variety"),
            F.sum("qty").alias("total_items_purchased"),
        )
        .select("customer_id", F.col("product_variety").cast("bigint"),
                F.col("total_items_purchased").cast("bigint"))
    )


def catalog_diversity(orders, items, variants, products, clock: Clock) -> DataFrame:
    """Distinct categories and brands over catalogued paid lines by T."""
    return (
        known_customer(catalogued_paid_lines(orders, items, variants, products, clock))
        .groupBy("customer_id")
        .agg(
            F.count_distinct("category_id").alias("category_diversity"),
            F.count_distinct("brand_id").alias("brand_diversity"),
        )
        .select("customer_id", F.col("category_diversity").cast("bigint"),
                F.col("brand_diversity").cast("bigint"))
    )


def line_facts(orders, items, variants, products, clock: Clock) -> DataFrame:
    """Basket and catalogue families fused: one join of paid lines to the catalogue, one aggregate.

    Lines are left-joined to the catalogue so basket figures keep uncatalogued
    lines, while the diversity counts stay NULL for a customer none of whose
    lines is catalogued.
    """
    cat = bounded_broadcast(catalog(variants, products), CATALOG_BROADCAST_ROWS).withColumn(
        "_catalogued", F.lit(1)
    )
    lines = known_customer(paid_order_lines(orders, items, clock)).join(cat, "variant_id", "left")
    has_cat = F.max("_catalogued").isNotNull()
    return lines.groupBy("customer_id").agg(
        F.count_distinct("variant_id").cast("bigint").alias("product_variety"),
        F.sum("qty").cast("bigint").alias("total_items_purchased"),
        F.when(has_cat, F.count_distinct("category_id")).cast("bigint").alias("category_diversity"),
        F.when(has_cat, F.count_distinct("brand_id")).cast("bigint").alias("brand_diversity"),
    )


# ---------------------------------------------------------------- sessions and devices

def session_summary(sessions: DataFrame, clock: Clock) -> DataFrame:
    """Sessions started by T (open ones included), last start, its recency and mean length."""
    return (
        known_customer(as_of(sessions, "started_at", clock))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("total_sessions"),
            F.max("started_at").alias("last_session_at"),
            F.avg(elapsed_seconds(F.col("started_at"), F.col("ended_at"))).alias("avg_session_duration"),
        )
        .select(
            "customer_id",
            F.col("total_sessions").cast("bigint"),
            "last_session_at",
            elapsed_days(F.col("last_session_at"), clock.T).alias("recency_session"),
            F.col("avg_session_duration").cast("double"),
        )
    )


def session_devices(sessions: DataFrame, devices: DataFrame, clock: Clock) -> DataFrame:
    """Sessions started by T on a known device, with its type (anonymous sessions stay)."""
    return (
        as_of(sessions, "started_at", clock)
        .where(F.col("device_id").isNotNull())
        .select("session_id", "customer_id", "device_id")
        .join(devices, "device_id", "inner")
        .select("session_id", "customer_id", "device_id", "device_type")
    )


def device_diversity(sessions: DataFrame, devices: DataFrame, clock: Clock) -> DataFrame:
    """Distinct device types per customer over sessions started by T on known devices.

    Sessions are first reduced to distinct (customer, device) pairs, so a hot
    account with millions of sessions on two devices ships two rows into the
    join with the (large, growing) devices table.
    """
    pairs = (
        known_customer(as_of(sessions, "started_at", clock))
        .where(F.col("device_id").isNotNull())
        .select("customer_id", "device_id")
        .distinct()
    )
    return (
        pairs.join(devices, "device_id", "inner")
        .groupBy("customer_id")
        .agg(F.count_distinct("device_type").cast("bigint").alias("device_types_used"))
    )


# ---------------------------------------------------------------- click events

def earliest_present(col: str) -> F.Column:
    """``col`` on the earliest-received copy that has a value; ``min_by`` keeps this a hash aggregate."""
    return F.min_by(F.col(col), F.when(F.col(col).isNotNull(), F.col("received_at"))).alias(col)


# Event types the funnel distinguishes, coded 1..4; any other non-NULL type is 0.
_TYPE_CODES = {t: i + 1 for i, t in enumerate(FUNNEL_TYPES.values())}
_CODE_BITS = 8


def earliest_type_code(codes: dict[str, int] = _TYPE_CODES) -> F.Column:
    """Code of the event type on the earliest-received copy that has one; 0 for types without a code.

    The code is packed under the arrival time into one long, so the earliest
    copy wins a plain ``min`` (a fixed-width, hash-aggregated buffer).
    """
    code = F.lit(0)
    for t, c in codes.items():
        code = F.when(F.col("event_type") == F.lit(t), F.lit(c)).otherwise(code)
    arrival = epoch_micros(F.col("received_at"))
    packed = F.when(F.col("event_type").isNotNull(), arrival * _CODE_BITS + code)
    return F.pmod(F.min(packed), F.lit(_CODE_BITS)).cast("int").alias("_type_code")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id: customer_id, product_id and the funnel code of its type.

    A redelivered copy normally repeats its event exactly; when copies
    disagree (one copy lost its customer or type), each field takes its
    earliest non-NULL value by arrival time. The rule depends only on the
    rows, never on their order or partitioning.
    """
    return events.groupBy("event_id").agg(
        earliest_present("customer_id"), earliest_present("product_id"), earliest_type_code())


def event_funnel(events: DataFrame, clock: Clock) -> DataFrame:
    """Funnel counts and distinct products touched, per customer, over events by T."""
    evs = known_customer(distinct_events(
        as_of(events, "event_time", clock).select("event_id", "customer_id", "event_type", "product_id",
                                                  "received_at")
    ))
    counts = [
        F.count_if(F.col("_type_code") == F.lit(_TYPE_CODES[t])).cast("bigint").alias(name)
        for name, t in FUNNEL_TYPES.items()
    ]
    return evs.groupBy("customer_id").agg(
        *counts[:3],
        F.count_distinct("product_id").cast("bigint").alias("unique_products_viewed"),
        counts[3],
    )


def funnel_rate_columns() -> list:
    return [
        safe_ratio(F.col("add_to_cart"), F.col("product_views")).alias("view_to_cart_rate"),
        safe_ratio(F.col("checkouts"), F.col("add_to_cart")).alias("cart_to_checkout_rate"),
    ]


def funnel_rates(events: DataFrame, clock: Clock) -> DataFrame:
    """View-to-cart and cart-to-checkout rates; NULL on a zero denominator, may exceed 1."""
    return event_funnel(events, clock).select("customer_id", *funnel_rate_columns())


# ---------------------------------------------------------------- refunds

def refunded_orders(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Each refund with its order's customer and time; refunds of unknown orders drop out."""
    heads = orders.select("order_id", "customer_id", F.col("created_at").alias("order_created_at"))
    return refunds.join(heads, "order_id", "inner").select(
        "order_id", "customer_id", "order_created_at", "amount", "refunded_at"
    )


def refund_summary(refunds: DataFrame, orders: DataFrame, clock: Clock) -> DataFrame:
    """Refunded amount and distinct refunded orders over orders placed by T (any status, any refund time)."""
    heads = known_customer(as_of(orders, "created_at", clock)).select("order_id", "customer_id")
    return (
        refunds.select("order_id", "amount")
        .join(heads, "order_id", "inner")
        .groupBy("customer_id")
        .agg(
            F.sum("amount").cast("double").alias("total_refunds"),
            F.count_distinct("order_id").cast("bigint").alias("returned_orders"),
        )
    )


def return_rate_columns() -> list:
    return [
        safe_ratio(F.col("returned_orders"), F.col("total_orders")).alias("return_order_rate"),
        safe_ratio(F.col("total_refunds"), F.col("total_revenue")).alias("refund_rate"),
    ]


def history_default_columns() -> list:
    return [
        F.when(F.coalesce(F.col("returned_orders"), F.lit(0)) > 0, 1).otherwise(0).cast("int")
        .alias("has_return_history"),
        F.coalesce(F.col("device_types_used"), F.lit(0)).cast("bigint").alias("device_types_used"),
    ]


def families(tables: Tables, clock: Clock) -> dict[str, DataFrame]:
    """All per-customer families of the feature table, keyed by name."""
    return {
        "orders": order_facts(tables.orders, clock),
        "lines": line_facts(tables.orders, tables.order_items, tables.variants, tables.products, clock),
        "sessions": session_summary(tables.sessions, clock),
        "events": event_funnel(tables.events, clock),
        "refunds": refund_summary(tables.refunds, tables.orders, clock),
        "devices": device_diversity(tables.sessions, tables.devices, clock),
    }
