"""The 35-column point-in-time churn feature table, one row per cohort customer.

Plan shape: every family is aggregated to customer grain first (one shuffle on
``customer_id`` each), then left-joined onto the cohort. All aggregates are
hash-partitioned on ``customer_id`` with the same partition count, so the
joins that stitch them together need no further exchange.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapse.functions.time import elapsed_days
from lapse.plans.features import (
    families,
    funnel_rate_columns,
    history_default_columns,
    mean_order_gap,
    return_rate_columns,
)
from lapse.plans.snapshot import Clock, label_expr, load_clock
from lapse.sources.sinks import replace_path
from lapse.sources.tables import Tables

FEATURE_COLUMNS = [
    "customer_id", "acquisition_channel", "country", "is_email_verified", "marketing_opt_in",
    "customer_age_days", "total_orders", "total_revenue", "avg_order_value", "coupon_usage_count",
    "recency_days", "avg_order_gap", "total_sessions", "avg_session_duration", "recency_session",
    "product_views", "add_to_cart", "checkouts", "unique_products_viewed", "search_count",
    "view_to_cart_rate", "cart_to_checkout_rate", "product_variety", "total_items_purchased",
    "category_diversity", "brand_diversity", "failed_payments", "payment_failure_rate",
    "total_refunds", "returned_orders", "return_order_rate", "refund_rate",
    "has_return_history", "device_types_used", "churn_label",
]

# The 29 numeric feature columns (everything but the key, the four attributes and the label).
NUMERIC_FEATURES = FEATURE_COLUMNS[5:-1]


def feature_columns(T: Column, label: Column) -> list[Column | str]:
    """The 35 columns from a customer's attributes and families, as of the cutoff ``T``."""
    return [
        "customer_id",
        "acquisition_channel",
        "country",
        "is_email_verified",
        "marketing_opt_in",
        elapsed_days(F.col("created_at"), T).alias("customer_age_days"),
        F.col("total_orders").cast("bigint"),
        F.col("total_revenue").cast("double"),
        F.col("avg_order_value").cast("double"),
        F.col("coupon_usage_count").cast("bigint"),
        elapsed_days(F.col("last_order_at"), T).alias("recency_days"),
        mean_order_gap("first_order_at", "last_order_at", "total_orders").alias("avg_order_gap"),
        "total_sessions",
        "avg_session_duration",
        "recency_session",
        "product_views",
        "add_to_cart",
        "checkouts",
        "unique_products_viewed",
        "search_count",
        *funnel_rate_columns(),
        "product_variety",
        "total_items_purchased",
        "category_diversity",
        "brand_diversity",
        F.col("failed_payments").cast("bigint"),
        F.try_divide(F.col("failed_payments").cast("double"), F.col("history_orders").cast("double"))
        .alias("payment_failure_rate"),
        "total_refunds",
        "returned_orders",
        *return_rate_columns(),
        *history_default_columns(),
        label.alias("churn_label"),
    ]


def build_feature_table(tables: Tables, clock: Clock) -> DataFrame:
    """Cohort x families -> the 35 columns, in order."""
    fam = families(tables, clock)
    paid_facts = fam["orders"].where(F.col("total_orders") > 0)
    cohort = (
        tables.customers.where(F.col("created_at") <= clock.T)
        .join(paid_facts, "customer_id", "inner")
    )
    wide = cohort
    for name in ("lines", "sessions", "events", "refunds", "devices"):
        wide = wide.join(fam[name], "customer_id", "left")
    return wide.select(*feature_columns(clock.T, label_expr(F.col("horizon_orders"), clock)))


def churn_feature_table(tables: Tables, months_back: int = 1, horizon_days: int = 45) -> DataFrame:
    """Daily build: resolve the cutoff once from the orders, then build the table."""
    return build_feature_table(tables, load_clock(tables, months_back, horizon_days))


def feature_snapshot_at_cutoff(tables: Tables, cutoff_at: dt.datetime, horizon_days: int = 45) -> DataFrame:
    """The same table for a caller-given cutoff (backfills and past snapshots)."""
    return build_feature_table(tables, load_clock(tables, horizon_days=horizon_days, cutoff_at=cutoff_at))


def write_snapshot(df: DataFrame, root: str, cutoff: dt.datetime) -> str:
    """Write a snapshot under its cutoff date, replacing only that snapshot, and only once complete.

    The rows go to a fresh staging folder first; the dated folder is swapped
    in by a rename after the write has succeeded, so readers never see a
    partial snapshot and other dates are untouched.
    """
    target = os.path.join(root, f"cutoff={cutoff:%Y-%m-%d}")
    staging = os.path.join(root, f"_staging-{uuid.uuid4().hex[:12]}")
    df.write.mode("errorifexists").parquet(staging)
    replace_path(df.sparkSession, staging, target)
    return target
