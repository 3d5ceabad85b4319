"""Batch status feeds applied in order: by day of arrival, or one start at a time.

Both jobs decide acceptance with :func:`shopfloor.plans.sequence.decide_in_order`
and then publish the resulting component and product stock together.  The
day-by-day logic takes the current tables as arguments, so the streaming job
applies each micro-batch with exactly the same code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.operators.changes import is_completion, is_start
from shopfloor.plans.sequence import decide_in_order, stock_after
from shopfloor.session import shared_dir
from shopfloor.sources.snapshot import Snapshots, new_version
from shopfloor.sources.tables import Tables


def bom_demand(starts: DataFrame, bom: DataFrame, components: DataFrame, set_key: str) -> DataFrame:
    """(set_key, component_id, demand, units_in_stock) for starts with a batch size."""
    return (
        starts.filter(F.col("batch_size").isNotNull())
        .select(set_key, "product_id", "batch_size")
        .join(bom.select("product_id", "component_id", "parts_counter"), "product_id")
        .join(components.select("component_id", "units_in_stock"), "component_id")
        .groupBy(F.col(set_key).alias("set_key"), "component_id")
        .agg(
            F.sum(F.col("parts_counter") * F.col("batch_size")).alias("demand"),
            F.first("units_in_stock").alias("units_in_stock"),
        )
    )


@dataclass
class DayResult:
    sets: DataFrame
    components: DataFrame
    products: DataFrame
    usage: DataFrame


def apply_day_sets(changes: DataFrame, bom: DataFrame, components: DataFrame, products: DataFrame) -> DayResult:
    """Apply distinct plan changes grouped into one set per date of arrival, in date order.

    A set is rejected whole when a start or completion in it lacks a batch
    size, or when some component's stock, as left by earlier accepted sets,
    cannot cover the set's summed start demand.  Accepted sets consume parts
    and add completed batches to product stock.
    """
    shared_dir(changes.sparkSession)
    flagged = (
        changes.withColumn("set_date", F.to_date("received_at"))
        .withColumn("_start", is_start())
        .withColumn("_complete", is_completion())
        .filter(F.col("_start") | F.col("_complete"))
    )
    sets = flagged.groupBy("set_date").agg(
        F.count(F.when(F.col("_start"), F.lit(1))).alias("starts"),
        F.count(F.when(F.col("_complete"), F.lit(1))).alias("completions"),
        F.max(F.col("batch_size").isNull()).alias("blocked"),
    )
    demand = bom_demand(flagged.filter(F.col("_start")), bom, components, "set_date").checkpoint()
    keyed = sets.select(F.col("set_date").alias("set_key"), F.col("set_date").alias("set_day"), "blocked")
    week = F.floor(F.datediff("set_day", F.lit("1970-01-01").cast("date")) / 7).cast("long")
    decisions = decide_in_order(keyed, demand, ["set_day"], week)
    decided = (
        sets.join(decisions.withColumnRenamed("set_key", "set_date"), "set_date")
        .select("set_date", "starts", "completions", "accepted", "blocked")
        .checkpoint()
    )
    accepted = decided.filter("accepted").select(F.col("set_date").alias("set_key"), F.lit(True).alias("accepted"))
    stock = stock_after(components.select("component_id", "units_in_stock"), demand, accepted)
    new_components = (
        components.join(stock.select("component_id", "units_after"), "component_id")
        .withColumn("units_in_stock", F.col("units_after"))
        .drop("units_after")
    )
    added = (
        flagged.filter(F.col("_complete"))
        .join(accepted.select(F.col("set_key").alias("set_date")), "set_date", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("batch_size").alias("_added"))
    )
    new_products = (
        products.join(added, "product_id", "left")
        .withColumn("units_in_stock", (F.col("units_in_stock") + F.coalesce(F.col("_added"), F.lit(0))).cast("int"))
        .drop("_added")
    )
    usage = demand.join(accepted, "set_key").select(
        F.col("set_key").alias("set_date"), "component_id", F.ceil("demand").cast("long").alias("units_used")
    )
    return DayResult(decided, new_components, new_products, usage)


def rejected_sets(decided: DataFrame) -> DataFrame:
    reason = F.when(F.col("blocked"), F.lit("null_batch_size")).otherwise(F.lit("component_shortage"))
    return decided.filter(~F.col("accepted")).select("set_date", "starts", "completions", reason.alias("reason"))


def publish_day_result(snapshots: Snapshots, result: DayResult, version: str, note: str) -> DataFrame:
    """Stage every table of a day-set application under one version and publish it; returns the sets."""
    decided = snapshots.stage("change_sets", result.sets, version)
    snapshots.stage("component_usage_by_day", result.usage, version)
    snapshots.stage("components", result.components, version)
    snapshots.stage("products", result.products, version)
    snapshots.stage("rejected_sets", rejected_sets(decided), version)
    snapshots.commit(
        version, ["change_sets", "component_usage_by_day", "components", "products", "rejected_sets"], note=note
    )
    return decided


def apply_plan_changes(db: Tables, out: str) -> DataFrame:
    """Apply the batch change feed day by day of arrival; each day is accepted or rejected whole.

    Publishes the parts used by every accepted day, the final components and
    products, and the rejected days with their reasons, as one snapshot
    version under ``out``.
    """
    result = apply_day_sets(
        db.distinct("plan_changes"),
        db.distinct("product_composition"),
        db.distinct("components"),
        db.distinct("products"),
    )
    decided = publish_day_result(Snapshots(db.spark, out), result, new_version(), "plan changes applied by day")
    return decided.select("set_date", "starts", "completions", "accepted")


def start_plans_in_sequence(db: Tables, out: str) -> DataFrame:
    """Start batches one at a time in order of change time, accepting each whose parts are still in stock."""
    shared_dir(db.spark)
    starts = db.distinct("plan_changes").filter(is_start())
    keyed = starts.select(
        F.col("change_id").alias("set_key"),
        F.col("changed_at").alias("_at"),
        F.col("change_id").alias("_id"),
        F.col("batch_size").isNull().alias("blocked"),
    )
    components = db.distinct("components")
    demand = bom_demand(starts, db.distinct("product_composition"), components, "change_id").checkpoint()
    bucket = F.datediff(F.to_date("_at"), F.lit("1970-01-01").cast("date")).cast("long")
    decisions = decide_in_order(keyed, demand, ["_at", "_id"], F.coalesce(bucket, F.lit(-(2**62)).cast("long")))
    snapshots = Snapshots(db.spark, out)
    version = new_version()
    result = snapshots.stage(
        "start_decisions",
        starts.join(decisions.withColumnRenamed("set_key", "change_id"), "change_id").select(
            "change_id", "plan_id", "accepted"
        ),
        version,
    )
    accepted = result.filter("accepted").select(F.col("change_id").alias("set_key"), F.lit(True).alias("accepted"))
    stock = stock_after(components.select("component_id", "units_in_stock"), demand, accepted)
    new_components = (
        components.join(stock.select("component_id", "units_after"), "component_id")
        .withColumn("units_in_stock", F.col("units_after"))
        .drop("units_after")
    )
    snapshots.stage("components", new_components, version)
    snapshots.commit(version, ["start_decisions", "components"], note="starts applied in sequence")
    return result
