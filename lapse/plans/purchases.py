"""What paid orders say about coming back: cycles parted by lapses, time to the next order, retention by first month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapse.functions.ratios import safe_ratio
from lapse.functions.time import MICROS_PER_DAY, elapsed_days, elapsed_micros, epoch_micros, ts_literal
from lapse.plans.snapshot import is_paid


def dated_purchases(orders: DataFrame) -> DataFrame:
    """Paid orders with a customer and a time."""
    return orders.where(is_paid() & F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())


def churn_cycles(orders: DataFrame, latest: dt.datetime | None, lapse_days: int = 45) -> DataFrame:
    """Per customer and active cycle: its orders, revenue, the lapse after it and how it ended.

    A cycle ends when more than ``lapse_days`` pass without an order. Orders in the same stretch of that length are
    never parted, so they are summed up first. What is then put in order has one row per customer and stretch, however
    many orders a reseller places.
    """
    lapse = lapse_days * MICROS_PER_DAY
    stretches = (
        dated_purchases(orders)
        .groupBy("customer_id", F.floor(epoch_micros(F.col("created_at")) / F.lit(lapse)).alias("stretch"))
        .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"),
             F.count(F.lit(1)).alias("orders"), F.sum("total").alias("total"))
    )
    in_time = Window.partitionBy("customer_id").orderBy("stretch")
    lapsed = elapsed_micros(F.lag("last_at").over(in_time), F.col("first_at")) > lapse
    cycles = (
        stretches.withColumn("starts", F.coalesce(lapsed, F.lit(True)).cast("int"))
        .withColumn("cycle", F.sum("starts").over(in_time.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
        .groupBy("customer_id", "cycle")
        .agg(F.min("first_at").alias("first_order_at"), F.max("last_at").alias("last_order_at"),
             F.sum("orders").alias("paid_orders"), F.sum("total").cast("double").alias("revenue"))
    )
    next_at = F.lead("first_order_at").over(Window.partitionBy("customer_id").orderBy("cycle"))
    still_open = F.lit(False) if latest is None else F.col("last_order_at") > ts_literal(latest - dt.timedelta(days=lapse_days))
    outcome = F.when(F.col("lapse_days").isNotNull(), "returned").when(still_open, "open").otherwise("churned")
    return cycles.withColumn("lapse_days", elapsed_days(F.col("last_order_at"), next_at)).withColumn("outcome", outcome)


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def repeat_purchase_cohorts(orders: DataFrame, latest: dt.datetime | None) -> DataFrame:
    """Per month of first purchase and each month since: customers who bought again, their share and their spend.

    The grid of months is complete up to the month of ``latest``, so months without buyers appear too.
    """
    monthly = (
        dated_purchases(orders)
        .groupBy("customer_id", F.trunc(F.to_date("created_at"), "month").alias("month"))
        .agg(F.sum("total").alias("total"))
    )
    first = F.min("month").over(Window.partitionBy("customer_id"))  # one row for each month of a customer
    since = (_month_number(F.col("month")) - _month_number(F.col("cohort_month"))).cast("int")
    active = (
        monthly.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("buyers"), F.sum("total").cast("double").alias("revenue"))
    )
    last = F.lit(None if latest is None else latest.year * 12 + latest.month).cast("int")
    grid = (
        active.where("months_since = 0")
        .select("cohort_month", F.col("buyers").alias("cohort_customers"),
                F.explode(F.sequence(F.lit(0), last - _month_number(F.col("cohort_month")))).alias("months_since"))
    )
    buyers = F.coalesce("buyers", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_customers", buyers.alias("buyers"),
        safe_ratio(buyers, F.col("cohort_customers")).alias("buyer_share"), "revenue")


def repurchase_curve(orders: DataFrame, latest: dt.datetime | None) -> DataFrame:
    """Per number of days: the share of customers who wait longer than that for their next order.

    The wait after a customer's last order is open: it counts as silent for as long as it was observed, up to ``latest``
    (the estimate of Kaplan and Meier). Orders less than a day apart have waited 0 days, so those of one day are summed
    up first and a reseller's orders need no sort. The curve has at most one row per day of history.
    """
    days = (
        dated_purchases(orders)
        .groupBy("customer_id", F.floor(epoch_micros(F.col("created_at")) / F.lit(MICROS_PER_DAY)).alias("day"))
        .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at"), F.count(F.lit(1)).alias("orders"))
    )
    next_at = F.lead("first_at").over(Window.partitionBy("customer_id").orderBy("day"))
    until = F.lit(None).cast("timestamp_ntz") if latest is None else ts_literal(latest)
    ended = F.col("next_at").isNotNull().cast("int")
    waits = F.array(
        F.struct(F.lit(0).cast("bigint").alias("days"), (F.col("orders") - 1).alias("bought"), F.lit(0).alias("still_open")),
        F.struct(elapsed_days(F.col("last_at"), F.coalesce("next_at", until)).alias("days"), ended.cast("bigint").alias("bought"),
                 (1 - ended).alias("still_open")))
    lengths = (
        days.withColumn("next_at", next_at).select(F.inline(waits))
        .groupBy("days").agg(F.sum("bought").alias("bought"), F.sum("still_open").alias("still_open"))
        .where("bought + still_open > 0")
    )
    longer = Window.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    shorter = Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    stays = 1 - F.col("bought") / F.col("waiting")
    return lengths.withColumn("waiting", F.sum(F.col("bought") + F.col("still_open")).over(longer)).select(
        "days", "waiting", "bought", "still_open", F.product(stays).over(shorter).alias("silent_share"))
