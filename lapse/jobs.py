"""Ready-to-run jobs: each takes a session and the folder holding the source tables.

These are the entry points a scheduler or a notebook calls. Each opens the
tables with their declared schemas, resolves the clock once and returns a
lazy DataFrame (nothing is collected), using the documented defaults:
``months_back=1`` and a 45-day label window.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from lapse.plans import carts
from lapse.plans import feature_table as ft
from lapse.plans import features as fe
from lapse.plans import purchases as pu
from lapse.plans import segments as sg
from lapse.plans import snapshot as sn
from lapse.plans import source_audit as au
from lapse.plans import trends as tr
from lapse.session import scratch_path
from lapse.sources import sql_file
from lapse.sources.tables import Tables, load_tables

BACKFILL_CUTOFF = dt.datetime(2024, 3, 31)


def _open(spark: SparkSession, path: str) -> tuple[Tables, sn.Clock]:
    tables = load_tables(spark, path)
    return tables, sn.load_clock(tables)


def snapshot_clock(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return sn.snapshot_clock(spark, clock)


def eligible_customers(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return sn.eligible_customers(tables.orders, clock)


def churn_cohort(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return sn.churn_cohort(tables.customers, tables.orders, clock)


def horizon_orders(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return sn.horizon_orders(tables.orders, clock)


def churn_labels(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return sn.churn_labels(tables.customers, tables.orders, clock)


def rfm_snapshot(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return sn.rfm_snapshot(tables.customers, tables.orders, clock)


def order_summary(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return fe.order_summary(tables.orders, clock)


def order_gap(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return fe.order_gap(tables.orders, clock)


def payment_summary(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return fe.payment_summary(tables.orders, clock)


def paid_order_lines(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return fe.paid_order_lines(tables.orders, tables.order_items, clock)


def basket_summary(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return fe.basket_summary(tables.orders, tables.order_items, clock)


def catalogued_paid_lines(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return fe.catalogued_paid_lines(tables.orders, tables.order_items, tables.variants, tables.products, clock)


def catalog_diversity(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return fe.catalog_diversity(tables.orders, tables.order_items, tables.variants, tables.products, clock)


def refunded_orders(spark: SparkSession, path: str) -> DataFrame:
    tables = load_tables(spark, path)
    return fe.refunded_orders(tables.refunds, tables.orders)


def refund_summary(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return fe.refund_summary(tables.refunds, tables.orders, clock)


def session_summary(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return fe.session_summary(tables.sessions, clock)


def session_devices(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return fe.session_devices(tables.sessions, tables.devices, clock)


def device_diversity(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return fe.device_diversity(tables.sessions, tables.devices, clock)


def event_funnel(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return fe.event_funnel(tables.events, clock)


def funnel_rates(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return fe.funnel_rates(tables.events, clock)


def _snapshot_root(spark: SparkSession, path: str, kind: str) -> str:
    digest = hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:12]
    return scratch_path(spark, kind, digest)


def churn_feature_table(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Daily build: resolve T once, write the table under its cutoff date (only once complete), return it."""
    tables, clock = _open(spark, path)
    root = output or _snapshot_root(spark, path, "feature_table")
    target = ft.write_snapshot(ft.build_feature_table(tables, clock), root, clock.cutoff)
    return spark.read.parquet(target)


def feature_snapshot_at_cutoff(spark: SparkSession, path: str, cutoff_at: dt.datetime = BACKFILL_CUTOFF,
                               output: str | None = None) -> DataFrame:
    """Backfill: the same table at a given cutoff, replacing only that cutoff's snapshot."""
    tables = load_tables(spark, path)
    root = output or _snapshot_root(spark, path, "feature_snapshots")
    target = ft.write_snapshot(ft.feature_snapshot_at_cutoff(tables, cutoff_at), root, cutoff_at)
    return spark.read.parquet(target)


def return_rates(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return ft.build_feature_table(tables, clock).select("customer_id", "return_order_rate", "refund_rate")


def history_defaults(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return ft.build_feature_table(tables, clock).select("customer_id", "has_return_history", "device_types_used")


# ---------------------------------------------------------------- trends and segments


def activity_trend(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return tr.activity_trend(tables.customers, tables.orders, tables.sessions, clock)


def decayed_activity(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return tr.decayed_activity(tables.customers, tables.orders, clock)


def engagement_consistency(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return tr.engagement_consistency(tables.customers, tables.orders, tables.sessions, clock)


def class_balance(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    return sg.class_balance(sn.churn_labels(tables.customers, tables.orders, clock))


def churn_rate_by_segment(spark: SparkSession, path: str) -> DataFrame:
    tables, clock = _open(spark, path)
    cohort = sn.churn_cohort(tables.customers, tables.orders, clock)
    labels = sn.churn_labels(tables.customers, tables.orders, clock)
    return sg.churn_rate_by_segment(cohort.join(labels, "customer_id")).select(
        "segment_type", "segment_value", "customers", "churned", "churn_rate")


def run_sql_file(spark: SparkSession, path: str, sql_path: str | None = None) -> DataFrame:
    """Evaluate a SQL file over the registered source tables (the bundled monthly revenue report by default)."""
    return sql_file.run_sql_file(spark, path, sql_path or sql_file.EXAMPLE_SQL)


def signup_cohort_churn(spark: SparkSession, path: str) -> DataFrame:
    """Churn rate by signup month over labelled cohort customers."""
    tables, clock = _open(spark, path)
    cohort = sn.churn_cohort(tables.customers, tables.orders, clock)
    labels = sn.churn_labels(tables.customers, tables.orders, clock)
    return sg.signup_cohort_churn(cohort.join(labels, "customer_id"))


# ---------------------------------------------------------------- purchase histories


def churn_cycles(spark: SparkSession, path: str) -> DataFrame:
    """Each customer's active cycles, parted by lapses of more than 45 days: who churns, returns and churns again."""
    orders = load_tables(spark, path).orders
    return pu.churn_cycles(orders, sn.latest_order_time(orders))


def repeat_purchase_cohorts(spark: SparkSession, path: str) -> DataFrame:
    """Retention by month of first purchase: who bought again in each month since, and for how much."""
    orders = load_tables(spark, path).orders
    return pu.repeat_purchase_cohorts(orders, sn.latest_order_time(orders))


def cart_intent(spark: SparkSession, path: str) -> DataFrame:
    """Products each customer put in the cart by the cutoff: bought since, or still waiting there."""
    tables, clock = _open(spark, path)
    return carts.cart_intent(tables.events, tables.orders, tables.order_items, tables.variants, clock)


def repurchase_curve(spark: SparkSession, path: str) -> DataFrame:
    """How long customers take to buy again, those still silent included: after how many days is silence churn?"""
    orders = load_tables(spark, path).orders
    return pu.repurchase_curve(orders, sn.latest_order_time(orders))


def source_audit(spark: SparkSession, path: str, quarantine: str | None = None) -> DataFrame:
    """Before the daily build: count the rows that its joins would lose and copy them to a new folder for repair.

    By default that is a folder named for the time of the audit, under ``quarantine`` in the shared checkpoint folder.
    """
    folder = quarantine or os.path.join(_snapshot_root(spark, path, "quarantine"), f"{dt.datetime.now():%Y-%m-%dT%H%M%S.%f}")
    return au.source_audit(load_tables(spark, path), folder)
