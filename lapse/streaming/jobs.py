"""Streaming jobs over the click-event, order and session streams.

Each job reads its source as a stream with the declared schema, keeps its
running aggregates in the streaming state store (checkpointed, so a restart
after a stop neither loses nor double-counts input), and adds what each
micro-batch changes to its result table.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapse.functions.time import elapsed_seconds
from lapse.plans.features import FUNNEL_TYPES
from lapse.plans.snapshot import FAILED, is_paid
from lapse.streaming.batches import BatchTable, TotalsTable
from lapse.streaming.sources import read_table_stream
from lapse.streaming.upsert import KeyedTable

EVENT_COLUMNS = ["event_id", "customer_id", "event_time", "event_type", "product_id", "received_at"]


def new_events(events: DataFrame) -> DataFrame:
    """Each event once, in the batch that brings its first copy; of several copies there, the earliest received.

    The state holds when an event was first and last seen, by the batch's own time. Both are now only in its first
    batch, so later repeats emit nothing, however late they arrive.
    """
    fields = ["received_at", *EVENT_COLUMNS[1:5]]
    seen = events.withColumn("_batch", F.current_timestamp()).groupBy("event_id").agg(
        F.min(F.struct(*fields)).alias("_e"), F.min("_batch").alias("_first"), F.max("_batch").alias("_last"))
    return seen.withColumn("_now", F.current_timestamp()).where("_first = _now AND _last = _now").select(
        "event_id", *[F.col(f"_e.{c}").alias(c) for c in EVENT_COLUMNS[1:]])


def _resolved(copies: Column) -> Column:
    """Customer, date and type of an event: of each, the earliest received value that is not null."""
    def earliest(field: str) -> Column:
        present = F.filter(copies, lambda c: c[field].isNotNull())
        return F.array_min(F.transform(present, lambda c: F.struct(c["received_at"], c[field].alias("value"))))["value"]

    return F.struct(earliest("customer_id").alias("customer_id"), F.to_date(earliest("event_time")).alias("event_date"),
                    earliest("event_type").alias("event_type"))


def funnel_changes(events: DataFrame) -> DataFrame:
    """What each batch changes in the daily funnel counts of customers: ``was`` and ``now`` of every event it touches.

    A later copy may fill an event's gaps or correct them, so the state keeps an event's differing copies with the time
    of their batch. Those of earlier batches tell how the event was counted until now.
    """
    copy = F.struct("received_at", "customer_id", "event_time", "event_type", "batch")
    copies = events.withColumn("batch", F.current_timestamp()).groupBy("event_id").agg(F.collect_set(copy).alias("copies"))
    earlier = F.filter("copies", lambda c: c["batch"] != F.col("_now"))
    return copies.withColumn("_now", F.current_timestamp()).select(_resolved(earlier).alias("was"), _resolved(F.col("copies")).alias("now"))


def as_totals(changes: DataFrame) -> DataFrame:
    """Funnel counts to add for each customer and date, negative where an event is counted elsewhere from now on."""
    signed = changes.where("NOT was <=> now").select(F.inline(F.array(
        F.struct("was.*", F.lit(-1).alias("sign")), F.struct("now.*", F.lit(1).alias("sign")))))
    counts = [F.sum(F.when(F.col("event_type") == F.lit(t), F.col("sign")).otherwise(0)).alias(n) for n, t in FUNNEL_TYPES.items()]
    return signed.where("customer_id IS NOT NULL").groupBy("customer_id", "event_date").agg(*counts, F.sum("sign").alias("all_events"))


def order_activity(orders: DataFrame) -> DataFrame:
    """Per customer: all, paid and failed orders, paid revenue and last paid time (order-independent)."""
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("all_orders"),
            F.count_if(is_paid()).cast("bigint").alias("paid_orders"),
            F.count_if(F.col("payment_status") == F.lit(FAILED)).cast("bigint").alias("failed_orders"),
            F.sum(F.when(is_paid(), F.col("total"))).alias("paid_revenue"),
            F.max(F.when(is_paid(), F.col("created_at"))).alias("last_paid_at"),
        )
        .withColumn("paid_revenue", F.col("paid_revenue").cast("double"))
    )


def session_activity(sessions: DataFrame) -> DataFrame:
    """Per customer: sessions (open ones included), last start and mean length of ended sessions."""
    return (
        sessions.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("total_sessions"),
            F.max("started_at").alias("last_session_at"),
            F.avg(elapsed_seconds(F.col("started_at"), F.col("ended_at"))).alias("avg_session_duration"),
        )
    )


@dataclass(frozen=True)
class StreamJob:
    """A source table, what is computed from it, and the table that its batches go to."""

    source: str
    transform: Callable[[DataFrame], DataFrame]
    table: Callable[[SparkSession, str], KeyedTable | BatchTable]
    write: Callable[[KeyedTable | BatchTable, DataFrame, int], None]


def _upserts(source: str, transform: Callable[[DataFrame], DataFrame], keys: list[str]) -> StreamJob:
    return StreamJob(source, transform, lambda spark, path: KeyedTable(spark, path, keys), KeyedTable.upsert)


STREAMS = {
    "session_event_ingest": StreamJob("session_events", new_events, BatchTable, BatchTable.add),
    "streaming_event_funnel": StreamJob(
        "session_events", funnel_changes, lambda spark, path: TotalsTable(spark, path, ["customer_id", "event_date"]),
        lambda table, changes, batch_id: table.add(as_totals(changes), batch_id)),
    "streaming_order_activity": _upserts("shop_orders", order_activity, ["customer_id"]),
    "streaming_session_activity": _upserts("sessions", session_activity, ["customer_id"]),
}


def run_stream(spark: SparkSession, name: str, source_path: str, target: str, checkpoint: str,
               max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start one of the streaming jobs; with ``available_now`` it stops once the input is drained."""
    job = STREAMS[name]
    table = job.table(spark, target)
    rows = job.transform(read_table_stream(spark, source_path, job.source, max_files_per_trigger))
    writer = (
        rows.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: job.write(table, batch, batch_id))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_results(spark: SparkSession, name: str, target: str) -> DataFrame:
    """The current result table of one of the streaming jobs."""
    return STREAMS[name].table(spark, target).read()


def run_to_completion(spark: SparkSession, name: str, source_path: str, root: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Drain the source into the result table under ``root`` and return the table."""
    target = os.path.join(root, "table")
    query = run_stream(spark, name, source_path, target, os.path.join(root, "checkpoint"), max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_results(spark, name, target)
