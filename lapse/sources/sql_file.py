"""Run a caller's Spark SQL file over the nine source tables, registered as views under their names."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lapse.sources.tables import load_tables

EXAMPLE_SQL = os.path.join(os.path.dirname(__file__), "sql", "monthly_paid_revenue.sql")


def run_sql_file(spark: SparkSession, tables_path: str, sql_path: str) -> DataFrame:
    """Register the validated source tables as views, then evaluate the file's single statement."""
    load_tables(spark, tables_path).register_views()
    with open(sql_path, encoding="utf-8") as fh:
        text = fh.read().strip().rstrip(";")
    return spark.sql(text)
