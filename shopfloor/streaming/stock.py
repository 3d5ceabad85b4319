"""Stock kept current from streams of order lines and batch status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.changes import price_new_lines
from shopfloor.plans.production import apply_day_sets, publish_day_result
from shopfloor.sources.tables import Tables
from shopfloor.streaming.common import (
    BatchPublisher,
    batch_version,
    drop_redeliveries,
    drop_repeated_rows,
    run_until_caught_up,
    table_stream,
)
from shopfloor.streaming.upserts import UpsertedTable


def stream_order_lines(
    spark: SparkSession,
    root: str,
    out: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Lower product stock as order lines arrive; returns (product_id, units_before, units_after).

    Repeated lines are dropped by the stream's own de-duplication state, so a
    line seen in an earlier micro-batch is not applied again.  Each batch
    appends its (priced) lines and publishes the products whose stock it
    lowered in the same snapshot version.
    """
    db = Tables(spark, root)
    tables = BatchPublisher(spark, f"{out}/tables")
    tables.initialise({"products": db.distinct("products")})
    snapshots = tables.snapshots
    kept = UpsertedTable(snapshots, "products", ["product_id"])

    def apply(batch: DataFrame, batch_id: int) -> None:
        if tables.done(batch_id):
            return
        version = batch_version(batch_id)
        current = kept.read()
        lines = snapshots.stage("order_details", price_new_lines(db.with_tables(products=current), batch), version)
        ordered = lines.groupBy("product_id").agg(F.sum("quantity").alias("_ordered"))
        lowered = current.join(ordered.filter("_ordered is not null"), "product_id").withColumn(
            "units_in_stock", (F.col("units_in_stock") - F.col("_ordered")).cast("int")
        )
        names = kept.stage(lowered.select(current.columns), version)
        snapshots.commit(version, ["order_details", *names], note=f"order lines of batch {batch_id}")

    stream = drop_repeated_rows(table_stream(spark, root, "order_details", source, max_files_per_trigger))
    run_until_caught_up(stream, apply, f"{out}/checkpoint")
    before = db.distinct("products", "product_id", "units_in_stock")
    after = kept.read().select("product_id", F.col("units_in_stock").alias("units_after"))
    return before.join(after, "product_id").select(
        "product_id", F.col("units_in_stock").alias("units_before"), "units_after"
    )


def stream_plan_changes(
    spark: SparkSession,
    root: str,
    out: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply the batch change stream; within each micro-batch, one change set per date of arrival.

    A change id is applied once (the stream de-duplicates on it).  Every
    micro-batch publishes components, products, the decided sets and the
    rejected sets together.  Returns every decided set.
    """
    db = Tables(spark, root)
    tables = BatchPublisher(spark, f"{out}/tables")
    tables.initialise({"components": db.distinct("components"), "products": db.distinct("products")})
    snapshots = tables.snapshots
    bom = db.distinct("product_composition")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if tables.done(batch_id):
            return
        result = apply_day_sets(batch, bom, snapshots.read("components"), snapshots.read("products"))
        publish_day_result(snapshots, result, batch_version(batch_id), f"plan changes of batch {batch_id}")

    stream = drop_redeliveries(table_stream(spark, root, "plan_changes", source, max_files_per_trigger), "change_id")
    run_until_caught_up(stream, apply, f"{out}/checkpoint")
    sets = snapshots.read_all("change_sets", "set_date date, starts long, completions long, accepted boolean, blocked boolean")
    return sets.select("set_date", "starts", "completions", "accepted")
