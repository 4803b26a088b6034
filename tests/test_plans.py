"""Plan shape: time filters reach the scans, no Python in the feature plan, no cartesian products."""

import os

from lapse import jobs
from lapse.plans import snapshot as sn
from lapse.plans.feature_table import build_feature_table
from lapse.sources.tables import load_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_is_jvm_only_and_pushes_filters(spark, data_dir):
    tables = load_tables(spark, os.path.join(data_dir, "sf0.001"))
    ft = build_feature_table(tables, sn.load_clock(tables))
    plan = _plan(ft)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(created_at), LessThanOrEqual(created_at" in plan
    assert "PushedFilters: [IsNotNull(event_time), LessThanOrEqual(event_time" in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    summary = jobs.order_summary(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(summary)
    assert ("ReadSchema: struct<customer_id:bigint,created_at:timestamp_ntz,payment_status:string,"
            "total:decimal(18,2),appl") in plan  # order_id, never used, is not read


def test_day_counts_ignore_the_session_time_zone(spark):
    """Whole-day differences across a DST change are the same in any session zone."""
    from pyspark.sql import functions as F

    from lapse.functions.time import elapsed_days, elapsed_seconds

    df = spark.createDataFrame([("2024-03-09 12:00:00", "2024-03-10 11:30:00")], "a string, b string").select(
        F.to_timestamp_ntz("a").alias("a"), F.to_timestamp_ntz("b").alias("b"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(elapsed_days(F.col("a"), F.col("b")).alias("d"),
                            elapsed_seconds(F.col("a"), F.col("b")).alias("s")).first()
            assert (row["d"], row["s"]) == (0, 84600.0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
