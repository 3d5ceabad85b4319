"""Payment streams: advancing paid orders and keeping each order's current payment state.

Both jobs keep exact per-order aggregates in Spark's streaming state (a
minimum or maximum over event keys and a count), so events may arrive late
and in any order: the state always equals the aggregate over every distinct
event seen so far.  Repeated deliveries are dropped by event id; no watermark applies,
because late events must count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.changes import IN_PRODUCTION, PAID
from shopfloor.sources.tables import Tables
from shopfloor.streaming.common import (
    BatchPublisher,
    batch_version,
    drop_redeliveries,
    run_until_caught_up,
    table_stream,
)
from shopfloor.streaming.upserts import UpsertedTable

PAYMENT_STATE = "order_id long, payment_status string, payment_method string, changed_at timestamp_ntz, events long"


def stream_payments(
    spark: SparkSession,
    root: str,
    out: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Move orders to 'In Production' once a payment update (not an order's first event) is 'Paid'.

    Per order the state holds its first event (by changed_at, then smaller
    event id) and its number of 'Paid' events; an order is paid when it has
    a 'Paid' event other than the first.  That flag never turns back, so each
    micro-batch only writes the orders that it moves.
    Returns (order_id, status_before, status_after).
    """
    db = Tables(spark, root)
    orders = db.distinct("sales_orders")
    tables = BatchPublisher(spark, f"{out}/tables")
    tables.initialise({"sales_orders": orders})
    snapshots = tables.snapshots
    kept = UpsertedTable(snapshots, "sales_orders", ["order_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if tables.done(batch_id):
            return
        version = batch_version(batch_id)
        paid_updates = F.col("paid_events") - F.when(F.col("first.paid"), F.lit(1)).otherwise(F.lit(0))
        waiting = kept.read().filter(~F.col("status").eqNullSafe(F.lit(IN_PRODUCTION)))
        moved = waiting.join(batch.filter(paid_updates > 0).select("order_id"), "order_id", "left_semi")
        names = kept.stage(moved.withColumn("status", F.lit(IN_PRODUCTION)), version)
        snapshots.commit(version, names, note=f"payments of batch {batch_id}")

    is_paid = F.coalesce(F.col("payment_status") == F.lit(PAID), F.lit(False))
    state = (
        drop_redeliveries(table_stream(spark, root, "payment_feed", source, max_files_per_trigger), "payment_event_id")
        .groupBy("order_id")
        .agg(
            F.min(F.struct("changed_at", "payment_event_id", is_paid.alias("paid"))).alias("first"),
            F.count(F.when(is_paid, F.lit(1))).alias("paid_events"),
        )
    )
    run_until_caught_up(state, apply, f"{out}/checkpoint", output_mode="update")
    after = kept.read().select("order_id", F.col("status").alias("status_after"))
    return orders.join(after, "order_id").select("order_id", F.col("status").alias("status_before"), "status_after")


def stream_payment_state(
    spark: SparkSession,
    root: str,
    out: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert each order's current payment event (latest changed_at, ties by larger id) per micro-batch.

    Returns the payments table after the whole feed: (order_id,
    payment_status, payment_method, changed_at, events).
    """
    tables = BatchPublisher(spark, f"{out}/tables")
    tables.initialise({"payments": spark.createDataFrame([], PAYMENT_STATE)})
    kept = UpsertedTable(tables.snapshots, "payments", ["order_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if tables.done(batch_id):
            return
        version = batch_version(batch_id)
        tables.snapshots.commit(version, kept.stage(batch, version), note=f"payments of batch {batch_id}")

    latest = F.max(F.struct("changed_at", "payment_event_id", "payment_status", "payment_method")).alias("cur")
    state = (
        drop_redeliveries(table_stream(spark, root, "payment_feed", source, max_files_per_trigger), "payment_event_id")
        .groupBy("order_id")
        .agg(latest, F.count(F.lit(1)).alias("events"))
        .select(
            "order_id",
            F.col("cur.payment_status").alias("payment_status"),
            F.col("cur.payment_method").alias("payment_method"),
            F.col("cur.changed_at").alias("changed_at"),
            "events",
        )
    )
    run_until_caught_up(state, apply, f"{out}/checkpoint", output_mode="update")
    return kept.read()
