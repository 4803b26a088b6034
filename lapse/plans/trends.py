"""Activity trends around the cutoff: session momentum, decayed order activity, weekly consistency."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapse.functions.time import MICROS_PER_DAY, elapsed_fractional_days, elapsed_micros, ts_literal
from lapse.plans.snapshot import Clock, churn_cohort, is_paid


def _cohort_ids(customers: DataFrame, orders: DataFrame, clock: Clock) -> DataFrame:
    return churn_cohort(customers, orders, clock).select("customer_id")


def activity_trend(customers: DataFrame, orders: DataFrame, sessions: DataFrame, clock: Clock,
                   days: int = 30) -> DataFrame:
    """Sessions in (T - d, T] against (T - 2d, T - d], the change and its sign."""
    t0 = ts_literal(clock.cutoff - dt.timedelta(days=days))
    t00 = ts_literal(clock.cutoff - dt.timedelta(days=2 * days))
    s = F.col("started_at")
    counts = (
        sessions.where(F.col("customer_id").isNotNull() & (s > t00) & (s <= clock.T))
        .groupBy("customer_id")
        .agg(F.count_if(s > t0).alias("recent_sessions"), F.count_if(s <= t0).alias("prior_sessions"))
    )
    recent = F.coalesce(F.col("recent_sessions"), F.lit(0)).cast("bigint")
    prior = F.coalesce(F.col("prior_sessions"), F.lit(0)).cast("bigint")
    return (
        _cohort_ids(customers, orders, clock).join(counts, "customer_id", "left")
        .select("customer_id", recent.alias("recent_sessions"), prior.alias("prior_sessions"),
                (recent - prior).alias("activity_change"),
                F.signum(recent - prior).cast("int").alias("trend_direction"))
    )


def decayed_activity(customers: DataFrame, orders: DataFrame, clock: Clock, half_life: float = 30.0) -> DataFrame:
    """Sum over paid orders by T of 0.5 ** (age in days / half_life)."""
    age = elapsed_fractional_days(F.col("created_at"), clock.T)
    weights = (
        orders.where(F.col("customer_id").isNotNull() & is_paid() & (F.col("created_at") <= clock.T))
        .groupBy("customer_id")
        .agg(F.sum(F.pow(F.lit(0.5), age / F.lit(float(half_life)))).alias("decayed_orders"))
    )
    return _cohort_ids(customers, orders, clock).join(weights, "customer_id", "inner").select(
        "customer_id", F.col("decayed_orders").cast("double"))


def engagement_consistency(customers: DataFrame, orders: DataFrame, sessions: DataFrame, clock: Clock,
                           weeks: int = 12) -> DataFrame:
    """Share of the last ``weeks`` seven-day periods before T holding any session start."""
    week_us = 7 * MICROS_PER_DAY
    start = ts_literal(clock.cutoff - dt.timedelta(days=7 * weeks))
    age = elapsed_micros(F.col("started_at"), clock.T)
    week = F.floor(age / F.lit(float(week_us)))
    active = (
        sessions.where(F.col("customer_id").isNotNull() & (F.col("started_at") > start)
                       & (F.col("started_at") <= clock.T))
        .groupBy("customer_id")
        .agg(F.count_distinct(week).alias("active_weeks"))
    )
    n = F.coalesce(F.col("active_weeks"), F.lit(0)).cast("bigint")
    return _cohort_ids(customers, orders, clock).join(active, "customer_id", "left").select(
        "customer_id", n.alias("active_weeks"), (n / F.lit(float(weeks))).alias("engagement_consistency"))
