"""Streaming restarts, result writers, model storage and source checks."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from lapse.sources.sinks import publish_table, read_published, write_csv
from lapse.sources.tables import SCHEMAS, SchemaMismatch, Tables, load_tables
from lapse.streaming.batches import TotalsTable
from lapse.streaming.jobs import read_results, run_stream
from lapse.streaming.upsert import KeyedTable


def _drop_file(spark, pdf, folder, name, scratch):
    """Write rows with the declared schema as one Parquet file into the watched folder."""
    staging = os.path.join(scratch, f"staging-{name}")
    spark.createDataFrame(pdf, SCHEMAS["session_events"]).coalesce(1).write.parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def _run_streams(spark, src, root):
    for name in ("session_event_ingest", "streaming_event_funnel"):
        run_stream(spark, name, src, root + name, f"{root}{name}-checkpoint").awaitTermination()


def test_event_ingest_survives_restart_and_late_repeats(spark, data_dir, scratch):
    """Two arrivals of files; the second repeats events and brings late ones. No event_id is stored twice, not even on disk."""
    events = spark.read.parquet(os.path.join(data_dir, "sf0.001", "session_events.parquet"))
    pdf = events.toPandas().sort_values("received_at", ignore_index=True)
    half = len(pdf) // 2
    src = os.path.join(scratch, "src")
    folder = os.path.join(src, "session_events.parquet")
    os.makedirs(folder)
    pdf = pdf.astype({"customer_id": "Int64", "product_id": "Int64"})
    _drop_file(spark, pdf.iloc[:half], folder, "part-0", scratch)
    target = os.path.join(scratch, "t")
    _run_streams(spark, src, target)
    before = _files(target + "session_event_ingest")
    repeats = pdf.iloc[:200].copy()
    repeats["received_at"] = repeats["received_at"] + pd.Timedelta(days=3)
    _drop_file(spark, pd.concat([pdf.iloc[half:], repeats]), folder, "part-1", scratch)
    _run_streams(spark, src, target)
    assert before < _files(target + "session_event_ingest")  # appended, nothing rewritten
    stored = spark.read.parquet(os.path.join(target + "session_event_ingest", "batches", "*"))
    assert stored.count() == stored.select("event_id").distinct().count() == pdf.event_id.nunique()
    ingested = read_results(spark, "session_event_ingest", target + "session_event_ingest")
    earliest = pdf.groupby("event_id").received_at.min()
    got = ingested.select("event_id", "received_at").toPandas().set_index("event_id").received_at
    assert (got.sort_index() == earliest.sort_index()).all()
    funnel = read_results(spark, "streaming_event_funnel", target + "streaming_event_funnel")
    distinct = pdf[pdf.customer_id.notna()].drop_duplicates("event_id")
    assert funnel.agg(F.sum("all_events")).first()[0] == len(distinct)


@pytest.mark.parametrize("backwards", [False, True])
def test_funnel_does_not_depend_on_how_copies_arrive(spark, scratch, backwards):
    """Copies that disagree, one file each: later ones fill gaps, and earlier received ones correct what was counted."""
    at = pd.Timestamp("2024-01-05 23:59:00")
    copies = [  # event, customer, minutes after ``at``, type, minutes until received
        (1, None, 0, "search", 1), (1, 10, 0, None, 2), (1, 11, 0, "add_to_cart", 3),
        (2, 10, 0, "search", 1), (2, 10, 0, "search", 1), (2, 10, 0, "search", 9),
        (3, 12, 0, None, 5), (3, 10, 2, None, 4),
        (4, None, 0, "search", 1),
        (5, 10, 2, "product_view", 3),
    ]
    src = os.path.join(scratch, "src")
    folder = os.path.join(src, "session_events.parquet")
    os.makedirs(folder)
    for k, (event, customer, minutes, kind, wait) in enumerate(reversed(copies) if backwards else copies):
        row = {"event_id": event, "customer_id": customer, "event_time": at + pd.Timedelta(minutes=minutes), "event_type": kind,
               "product_id": None, "received_at": at + pd.Timedelta(minutes=wait)}
        rows = [tuple(None if v is None else v.to_pydatetime() if isinstance(v, pd.Timestamp) else v for v in row.values())]
        _drop_file(spark, rows, folder, f"part-{k}", scratch)
        if k % 3 == 2 or k == len(copies) - 1:  # restarts between
            query = run_stream(spark, "streaming_event_funnel", src, os.path.join(scratch, "t"), os.path.join(scratch, "ck"), 1)
            query.awaitTermination()
    got = {(r[0], str(r[1])): tuple(r)[2:] for r in read_results(spark, "streaming_event_funnel", os.path.join(scratch, "t")).collect()}
    assert got == {(10, "2024-01-05"): (0, 0, 0, 2, 2), (10, "2024-01-06"): (1, 0, 0, 0, 2)}


def test_stopped_writes_leave_totals_right(spark, scratch):
    batch = lambda *rows: spark.createDataFrame(rows, "k int, n bigint")
    table = lambda: TotalsTable(spark, scratch, ["k"], sum_after=3)
    totals = lambda: {r["k"]: r["n"] for r in table().read().collect()}
    table().add(batch((1, 5), (2, 1)), 0)
    half = os.path.join(scratch, "batches", "000000000001-half")
    batch((1, 99)).write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    assert totals() == {1: 5, 2: 1}
    for batch_id in range(1, 9):
        for _ in range(2):  # repeated after a restart
            table().add(batch((2, -1), (3, 1)), batch_id)
        assert totals() == {1: 5, 2: 1 - batch_id, 3: batch_id} if batch_id > 1 else {1: 5, 3: 1}


def _files(folder) -> set[str]:
    return {os.path.join(at, f) for at, _, files in os.walk(folder) for f in files}


def test_stopped_writes_leave_the_table_right(spark, scratch):
    """A stop during a batch, after it but before the stream notes it, and during a merge."""
    batch = lambda *rows: spark.createDataFrame(rows, "k int, v int")
    table = KeyedTable(spark, scratch, ["k"], merge_after=3)
    rows = lambda: {r["k"]: r["v"] for r in KeyedTable(spark, scratch, ["k"]).read().collect()}
    table.upsert(batch((1, 1), (2, 1)), 0)
    first = _files(scratch)
    table.upsert(batch((2, 2), (None, 2)), 1)
    assert first < _files(scratch)  # the earlier rows were not written again

    late = "9" * 20
    half = batch((1, 99), (7, 99)).withColumn("_version", F.lit("000000000002-" + late))
    for kind in ("changes", "merged"):
        folder = os.path.join(scratch, kind, "000000000002-" + late)
        half.write.parquet(folder)
        os.remove(os.path.join(folder, "_SUCCESS"))
    assert rows() == {1: 1, 2: 2, None: 2}

    again = KeyedTable(spark, scratch, ["k"], merge_after=3)
    again.upsert(batch((2, 3), (3, 3)), 2)
    again.upsert(batch((2, 3), (3, 3)), 2)  # repeated after a restart
    want = {1: 1, 2: 3, 3: 3, None: 2}
    for batch_id in range(3, 12):  # several merges
        again.upsert(batch((4, batch_id)), batch_id)
        found = KeyedTable(spark, scratch, ["k"]).read().collect()
        assert len(found) == 5 and {r["k"]: r["v"] for r in found} == want | {4: batch_id}


def test_csv_and_published_table_replace_only_when_complete(spark, scratch):
    first = spark.createDataFrame([(1, 0.9, 1)], "customer_id bigint, churn_probability double, is_high_risk int")
    second = spark.createDataFrame([(2, 0.1, 0), (3, 0.7, 1)], first.schema)
    out = os.path.join(scratch, "list.csv")
    write_csv(first, out)
    write_csv(second, out)
    back = spark.read.option("header", True).csv(out)
    assert sorted(int(r["customer_id"]) for r in back.collect()) == [2, 3]
    pub = os.path.join(scratch, "published")
    publish_table(first, "risk_list_test", pub)
    publish_table(second, "risk_list_test", pub)
    assert read_published(spark, pub).count() == 2
    assert spark.table("risk_list_test").count() == 2


def test_schema_check_rejects_bad_sources(spark):
    bad = spark.createDataFrame([(1, "x")], "customer_id bigint, country string")
    with pytest.raises(SchemaMismatch):
        Tables(spark, frames={"customers": bad}).table("customers")
    wrong = spark.createDataFrame([("1", 2)], "device_id string, device_type int")
    with pytest.raises(SchemaMismatch):
        Tables(spark, frames={"devices": wrong}).table("devices")
    good = spark.createDataFrame([(1, "mobile")], SCHEMAS["devices"])
    assert Tables(spark, frames={"devices": good}).table("devices").count() == 1


def test_scoring_without_saved_model_fails_clearly(spark, data_dir, scratch):
    from lapse import model_jobs as mj
    from lapse.plans.churn_model import NoSavedModel

    with pytest.raises(NoSavedModel):
        mj.score_customers(spark, os.path.join(data_dir, "sf0.001"), model_path=os.path.join(scratch, "none"))


def test_run_sql_file(spark, data_dir, scratch):
    from lapse.sources.sql_file import run_sql_file

    path = os.path.join(scratch, "q.sql")
    with open(path, "w") as fh:
        fh.write("SELECT count(*) AS n FROM shop_orders WHERE payment_status = 'paid';")
    folder = os.path.join(data_dir, "sf0.001")
    want = load_tables(spark, folder).orders.where("payment_status = 'paid'").count()
    assert run_sql_file(spark, folder, path).first()["n"] == want
