"""Snapshot clock, eligibility, cohort and churn label.

The clock is resolved once per run with a single ``max`` aggregate and then
passed to every other plan as literals, so Catalyst can push the time
predicates down to the Parquet scans instead of carrying a cross-joined
one-row relation through every join.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapse.functions.time import cutoff_of, elapsed_days, horizon_end, ts_literal
from lapse.sources.tables import Tables

PAID = "paid"
FAILED = "failed"


@dataclass(frozen=True)
class Clock:
    """The point in time a snapshot is taken at.

    ``cutoff`` (T) bounds the history every feature sees; the label window is
    (T, ``horizon``]. ``latest`` is the latest order time of any status, which
    decides whether the window has been fully observed.
    """

    latest: dt.datetime | None
    cutoff: dt.datetime
    horizon: dt.datetime

    @property
    def T(self) -> Column:
        return ts_literal(self.cutoff)

    @property
    def H(self) -> Column:
        return ts_literal(self.horizon)

    @property
    def labels_observed(self) -> bool:
        """True when the whole label window lies at or before the latest order."""
        return self.latest is not None and self.horizon <= self.latest


def latest_order_time(orders: DataFrame) -> dt.datetime | None:
    """The greatest order time of any status (NULL times ignored); one scalar to the driver."""
    return orders.agg(F.max("created_at")).first()[0]


def resolve_clock(
    orders: DataFrame,
    months_back: int = 1,
    horizon_days: int = 45,
    cutoff_at: dt.datetime | None = None,
) -> Clock:
    """Resolve the clock. ``cutoff_at`` overrides the derived cutoff for backfills."""
    latest = latest_order_time(orders)
    if cutoff_at is None:
        if latest is None:
            raise ValueError("shop_orders has no order time; the cutoff cannot be derived")
        cutoff_at = cutoff_of(latest, months_back)
    return Clock(latest, cutoff_at, horizon_end(cutoff_at, horizon_days))


def snapshot_clock(spark: SparkSession, clock: Clock) -> DataFrame:
    """The clock as a one-row table: latest_order_at, cutoff_at, horizon_end."""
    schema = T.StructType([
        T.StructField("latest_order_at", T.TimestampNTZType()),
        T.StructField("cutoff_at", T.TimestampNTZType()),
        T.StructField("horizon_end", T.TimestampNTZType()),
    ])
    return spark.createDataFrame([(clock.latest, clock.cutoff, clock.horizon)], schema)


def as_of(df: DataFrame, time_col: str, clock: Clock) -> DataFrame:
    """History up to and including T; rows with a NULL time drop out."""
    return df.where(F.col(time_col) <= clock.T)


def in_horizon(df: DataFrame, time_col: str, clock: Clock) -> DataFrame:
    """Rows in the label window (T, T + horizon]."""
    return df.where((F.col(time_col) > clock.T) & (F.col(time_col) <= clock.H))


def is_paid(status: Column | str = "payment_status") -> Column:
    """Paid means exactly the string 'paid' (case, spaces and invisible characters count)."""
    return F.col(status) == F.lit(PAID) if isinstance(status, str) else status == F.lit(PAID)


def eligible_customers(orders: DataFrame, clock: Clock) -> DataFrame:
    """Distinct customers with at least one paid order by T."""
    return (
        as_of(orders, "created_at", clock)
        .where(is_paid() & F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
    )


def churn_cohort(customers: DataFrame, orders: DataFrame, clock: Clock) -> DataFrame:
    """Customers signed up by T who paid at least once by T, with attributes as stored."""
    return (
        customers.where(F.col("created_at") <= clock.T)
        .join(eligible_customers(orders, clock), "customer_id", "left_semi")
        .select(
            "customer_id",
            "acquisition_channel",
            "country",
            F.col("created_at").alias("customer_created_at"),
            "is_email_verified",
            "marketing_opt_in",
        )
    )


def horizon_orders(orders: DataFrame, clock: Clock) -> DataFrame:
    """Per customer, paid orders in the label window (customers need not be in the cohort)."""
    return (
        in_horizon(orders, "created_at", clock)
        .where(is_paid() & F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("horizon_orders"))
    )


def label_expr(window_orders: Column, clock: Clock) -> Column:
    """1 = churned (no paid order in the window), 0 = retained, NULL when the window is unobserved."""
    if not clock.labels_observed:
        return F.lit(None).cast("int")
    return F.when(F.coalesce(window_orders, F.lit(0)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("int")


def churn_labels(customers: DataFrame, orders: DataFrame, clock: Clock) -> DataFrame:
    """Label each cohort customer: churned, retained, or unknown."""
    return (
        churn_cohort(customers, orders, clock)
        .join(horizon_orders(orders, clock), "customer_id", "left")
        .select("customer_id", label_expr(F.col("horizon_orders"), clock).alias("churn_label"))
    )


def rfm_snapshot(customers: DataFrame, orders: DataFrame, clock: Clock) -> DataFrame:
    """Recency, frequency and spend of paid orders by T for each cohort customer, with the label.

    One pass over the orders computes both the history and the window counts.
    """
    facts = (
        orders.where(F.col("customer_id").isNotNull() & (F.col("created_at") <= clock.H) & is_paid())
        .groupBy("customer_id")
        .agg(
            F.count_if(F.col("created_at") <= clock.T).alias("total_orders"),
            F.sum(F.when(F.col("created_at") <= clock.T, F.col("total"))).alias("total_revenue"),
            F.max(F.when(F.col("created_at") <= clock.T, F.col("created_at"))).alias("last_order_at"),
            F.count_if(F.col("created_at") > clock.T).alias("horizon_orders"),
        )
        .where(F.col("total_orders") > 0)
    )
    return (
        customers.where(F.col("created_at") <= clock.T)
        .select("customer_id")
        .join(facts, "customer_id", "inner")
        .select(
            "customer_id",
            elapsed_days(F.col("last_order_at"), clock.T).alias("recency_days"),
            F.col("total_orders").cast("bigint").alias("total_orders"),
            F.col("total_revenue").cast("double").alias("total_revenue"),
            label_expr(F.col("horizon_orders"), clock).alias("churn_label"),
        )
    )


def load_clock(tables: Tables, months_back: int = 1, horizon_days: int = 45,
               cutoff_at: dt.datetime | None = None) -> Clock:
    return resolve_clock(tables.orders, months_back, horizon_days, cutoff_at)
