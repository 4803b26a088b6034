"""Products that customers put in the cart, and whether they bought them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.time import elapsed_days
from lapse.plans.features import earliest_present, earliest_type_code, known_customer
from lapse.plans.snapshot import Clock, as_of, is_paid

ADDED, REMOVED = 1, 2
CART_TYPES = {"add_to_cart": ADDED, "remove_from_cart": REMOVED}


def carted_products(events: DataFrame, clock: Clock) -> DataFrame:
    """Per customer and product in the cart by T: the latest add and the latest removal."""
    resolved = events.groupBy("event_id").agg(
        earliest_present("customer_id"), earliest_present("product_id"), earliest_present("event_time"),
        earliest_type_code(CART_TYPES))
    code, at = F.col("_type_code"), F.col("event_time")
    return (
        known_customer(as_of(resolved, "event_time", clock))
        .where(code.isin(ADDED, REMOVED) & F.col("product_id").isNotNull())
        .groupBy("customer_id", "product_id")
        .agg(F.max(F.when(code == ADDED, at)).alias("added_at"), F.max(F.when(code == REMOVED, at)).alias("removed_at"))
        .where(F.col("added_at").isNotNull())
    )


def last_purchases(orders: DataFrame, items: DataFrame, variants: DataFrame, clock: Clock) -> DataFrame:
    """Per customer and product: the latest paid order by T.

    Lines are reduced to customer and variant before the catalogue is joined, so repeated purchases cost nothing there.
    """
    heads = known_customer(as_of(orders, "created_at", clock)).where(is_paid()).select("order_id", "customer_id", "created_at")
    lines = items.where(F.col("variant_id").isNotNull()).select("order_id", "variant_id")
    bought = heads.join(lines, "order_id").groupBy("customer_id", "variant_id").agg(F.max("created_at").alias("bought_at"))
    known = variants.where(F.col("product_id").isNotNull()).select("variant_id", "product_id")
    return bought.join(known, "variant_id").groupBy("customer_id", "product_id").agg(F.max("bought_at").alias("bought_at"))


def cart_intent(events: DataFrame, orders: DataFrame, items: DataFrame, variants: DataFrame, clock: Clock) -> DataFrame:
    """Per customer: products put in the cart by T, those bought since, those still open, and the days since the last of these.

    A product is bought if a paid order between its latest add and T holds it. No purchase lies after T, so the latest
    purchase alone decides that, and the join is by equal keys instead of by intervals.
    """
    bought = F.coalesce(F.col("bought_at") >= F.col("added_at"), F.lit(False))
    removed = F.coalesce(F.col("removed_at") > F.col("added_at"), F.lit(False))
    left = F.max(F.when(F.col("open"), F.col("added_at")))
    return (
        carted_products(events, clock)
        .join(last_purchases(orders, items, variants, clock), ["customer_id", "product_id"], "left")
        .select("customer_id", "added_at", bought.alias("bought"), (~bought & ~removed).alias("open"))
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("carted_products"), F.count_if("bought").alias("bought_products"),
             F.count_if("open").alias("open_products"), elapsed_days(left, clock.T).alias("open_days"))
    )
