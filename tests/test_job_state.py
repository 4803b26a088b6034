"""Week edges, tables that change between runs, and published lists that other sessions read."""

import datetime as dt

from lapse import model_jobs
from lapse.plans.snapshot import load_clock
from lapse.plans.trends import engagement_consistency
from lapse.sources.sinks import publish_table
from lapse.sources.tables import load_tables


def test_week_edges(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.001")
    clock = load_clock(tables)
    one = engagement_consistency(tables.customers, tables.orders, tables.sessions, clock).first()["customer_id"]
    # Sessions at T and T - 7 days lie in two periods; the one at T - 84 days is before the first.
    rows = [(one, clock.cutoff - dt.timedelta(days=d)) for d in (0, 7, 84)]
    sessions = spark.createDataFrame(rows, "customer_id bigint, started_at timestamp_ntz")
    found = engagement_consistency(tables.customers, tables.orders, sessions, clock)
    assert found.where(f"customer_id = {one}").first()["active_weeks"] == 2


def test_remembered_results_follow_the_files(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/t")
    before = model_jobs._key(str(tmp_path), "features")
    assert before == model_jobs._key(str(tmp_path), "features")
    spark.range(4).write.mode("append").parquet(f"{tmp_path}/t")
    assert before != model_jobs._key(str(tmp_path), "features")


def test_other_sessions_read_a_published_list(spark, tmp_path):
    for n in (2, 5):
        publish_table(spark.range(n), "risk_list_for_test", str(tmp_path))
        assert spark.newSession().table("risk_list_for_test").count() == n
    spark.sql("DROP VIEW risk_list_for_test")
