"""Change application: status transitions, part consumption, stock updates, payments.

Each operator takes the current tables and a change set and computes the
tables after the change.  One change set stands for one statement: demand is
summed per key before it is applied, so several changes to one component or
product add up.  All-or-nothing rules are decided by one aggregation whose
single boolean is the only value the Spark driver looks at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.sources.tables import Tables

IN_PRODUCTION = "In Production"
COMPLETED = "Completed"
PAID = "Paid"


def is_start() -> Column:
    """A change that puts a batch into production (a null old status does not count)."""
    old, new = F.col("old_status"), F.col("new_status")
    return (new == F.lit(IN_PRODUCTION)) & old.isNotNull() & (old != F.lit(IN_PRODUCTION))


def is_completion() -> Column:
    """A change that completes a batch (a null old status counts)."""
    old, new = F.col("old_status"), F.col("new_status")
    return (new == F.lit(COMPLETED)) & (old.isNull() | (old != F.lit(COMPLETED)))


def status_transitions(changes: DataFrame) -> DataFrame:
    """Changes that start or complete a batch, with ``transition`` 'start' or 'complete'."""
    transition = F.when(is_start(), F.lit("start")).when(is_completion(), F.lit("complete"))
    return (
        changes.withColumn("transition", transition)
        .filter(F.col("transition").isNotNull())
        .select("change_id", "plan_id", "product_id", "batch_size", "old_status", "new_status", "transition")
    )


def plan_changes(db: Tables) -> DataFrame:
    return db.distinct("plan_changes")


def start_demand_lines(starts: DataFrame, db: Tables) -> DataFrame:
    """One row per (start, BOM line with a known component): required = parts_counter * batch_size."""
    bom = db.distinct("product_composition", "composition_id", "product_id", "component_id", "parts_counter")
    components = db.distinct("components", "component_id", "units_in_stock")
    return (
        starts.select("change_id", "plan_id", "product_id", "batch_size")
        .join(bom, "product_id")
        .join(components, "component_id")
        .withColumn("required", (F.col("parts_counter") * F.col("batch_size")).cast("decimal(21,2)"))
    )


def component_shortages(db: Tables, starts: DataFrame | None = None) -> DataFrame:
    """BOM lines of each starting batch whose component stock cannot cover that batch alone."""
    if starts is None:
        starts = plan_changes(db).filter(is_start())
    return (
        start_demand_lines(starts, db)
        .withColumn("shortfall", (F.col("units_in_stock") - F.col("required")).cast("decimal(22,2)"))
        .filter(F.col("shortfall") < 0)
        .select("change_id", "plan_id", "composition_id", "component_id", "required", "units_in_stock", "shortfall")
    )


def component_demand(starts: DataFrame, db: Tables) -> DataFrame:
    """(component_id, demand, units_in_stock): summed parts of all starts with a batch size."""
    return (
        start_demand_lines(starts.filter(F.col("batch_size").isNotNull()), db)
        .groupBy("component_id")
        .agg(F.sum("required").cast("decimal(38,2)").alias("demand"), F.first("units_in_stock").alias("units_in_stock"))
    )


def component_shortages_cumulative(db: Tables, starts: DataFrame | None = None) -> DataFrame:
    """Components whose stock cannot cover the summed demand of all starting batches."""
    if starts is None:
        starts = plan_changes(db).filter(is_start())
    return (
        component_demand(starts, db)
        .withColumn("shortfall", (F.col("units_in_stock") - F.col("demand")).cast("decimal(38,2)"))
        .filter(F.col("shortfall") < 0)
        .select("component_id", F.col("demand").alias("required"), "units_in_stock", "shortfall")
    )


def start_blockers(starts: DataFrame, db: Tables) -> DataFrame:
    """Reasons that reject a start set: (reason, key) rows; empty when the set is accepted."""
    null_batch = starts.filter(F.col("batch_size").isNull()).select(
        F.lit("null_batch_size").alias("reason"), F.col("change_id").cast("string").alias("key")
    )
    short = component_shortages_cumulative(db, starts).select(
        F.lit("component_shortage").alias("reason"), F.col("component_id").cast("string").alias("key")
    )
    return null_batch.unionByName(short)


def consume_components(db: Tables, starts: DataFrame, accepted: bool) -> DataFrame:
    """(component_id, units_before, units_after, accepted) after consuming the starts' parts.

    When accepted every component with demand falls by it, truncated toward
    zero once; otherwise nothing changes.
    """
    components = db.distinct("components", "component_id", "units_in_stock")
    demand = component_demand(starts, db).select("component_id", "demand")
    after = F.col("units_in_stock")
    if accepted:
        after = F.when(
            F.col("demand").isNull(), F.col("units_in_stock")
        ).otherwise((F.col("units_in_stock") - F.col("demand")).cast("int"))
    return components.join(demand, "component_id", "left").select(
        "component_id",
        F.col("units_in_stock").alias("units_before"),
        after.cast("int").alias("units_after"),
        F.lit(accepted).alias("accepted"),
    )


def complete_blockers(completions: DataFrame) -> DataFrame:
    return completions.filter(F.col("batch_size").isNull()).select(
        F.lit("null_batch_size").alias("reason"), F.col("change_id").cast("string").alias("key")
    )


def add_completed_output(db: Tables, completions: DataFrame, accepted: bool) -> DataFrame:
    """(product_id, units_before, units_after, accepted) after adding completed batches to stock."""
    products = db.distinct("products", "product_id", "units_in_stock")
    added = completions.groupBy("product_id").agg(F.sum("batch_size").alias("added"))
    after = F.col("units_in_stock")
    if accepted:
        after = F.col("units_in_stock") + F.coalesce(F.col("added"), F.lit(0))
    return products.join(added, "product_id", "left").select(
        "product_id",
        F.col("units_in_stock").alias("units_before"),
        after.cast("int").alias("units_after"),
        F.lit(accepted).alias("accepted"),
    )


def price_new_lines(db: Tables, lines: DataFrame) -> DataFrame:
    """New order lines with a null unit_price priced at the product's current list price."""
    prices = db.distinct("products", "product_id", "unit_price").select("product_id", F.col("unit_price").alias("_list"))
    return lines.join(prices, "product_id", "left").select(
        "order_id", "product_id", "quantity", F.coalesce("unit_price", "_list").alias("unit_price"), "discount"
    )


def reduce_product_stock(db: Tables, lines: DataFrame) -> DataFrame:
    """(product_id, units_before, units_after): stock falls by ordered quantities, with no floor."""
    products = db.distinct("products", "product_id", "units_in_stock")
    ordered = lines.groupBy("product_id").agg(F.sum("quantity").alias("ordered"))
    return products.join(ordered, "product_id", "left").select(
        "product_id",
        F.col("units_in_stock").alias("units_before"),
        (F.col("units_in_stock") - F.coalesce(F.col("ordered"), F.lit(0))).cast("int").alias("units_after"),
    )


def paid_orders(events: DataFrame) -> DataFrame:
    """(order_id) of orders with a payment update (any event after the first) marked exactly 'Paid'.

    The first event of an order, by changed_at then smaller event id, is its
    insert.  One aggregation per order finds it and counts 'Paid' events, so
    an order is paid when it has a 'Paid' event other than its first.
    """
    is_paid = F.col("payment_status") == F.lit(PAID)
    per_order = events.groupBy("order_id").agg(
        F.min(F.struct("changed_at", "payment_event_id", F.coalesce(is_paid, F.lit(False)).alias("paid"))).alias("first"),
        F.count(F.when(is_paid, F.lit(1))).alias("paid_events"),
    )
    updates_paid = F.col("paid_events") - F.when(F.col("first.paid"), F.lit(1)).otherwise(F.lit(0))
    return per_order.filter(updates_paid > 0).select("order_id")


def advance_paid_orders(db: Tables, events: DataFrame | None = None, only_pending: bool = False) -> DataFrame:
    """(order_id, status_before, status_after): paid orders move to 'In Production'.

    With ``only_pending`` only orders still exactly 'Pending' move.
    """
    if events is None:
        events = db.distinct("payment_feed", "order_id", "payment_status", "changed_at")
    paid = paid_orders(events).withColumn("_paid", F.lit(True))
    orders = db.distinct("sales_orders", "order_id", "status")
    move = F.col("_paid").isNotNull()
    if only_pending:
        move = move & (F.col("status") == F.lit("Pending"))
    return orders.join(paid, "order_id", "left").select(
        "order_id",
        F.col("status").alias("status_before"),
        F.when(move, F.lit(IN_PRODUCTION)).otherwise(F.col("status")).alias("status_after"),
    )


def current_payment_state(events: DataFrame) -> DataFrame:
    """Per order the latest event by changed_at (ties: larger event id) and the number of distinct events.

    ``events`` must hold each payment_event_id once.  One aggregation with a
    max over a struct picks the current event, so arrival order does not
    matter and a late older event never wins.
    """
    latest = F.max(F.struct("changed_at", "payment_event_id", "payment_status", "payment_method")).alias("cur")
    return events.groupBy("order_id").agg(latest, F.count(F.lit(1)).alias("events")).select(
        "order_id",
        F.col("cur.payment_status").alias("payment_status"),
        F.col("cur.payment_method").alias("payment_method"),
        F.col("cur.changed_at").alias("changed_at"),
        F.col("cur.payment_event_id").alias("payment_event_id"),
        "events",
    )


def merge_payment_state(state: DataFrame, new_events: DataFrame) -> DataFrame:
    """Merge events not seen before into a payments state table keyed by order_id.

    ``state`` has (order_id, payment_status, payment_method, changed_at,
    payment_event_id, events); ``new_events`` holds only events that were never
    merged.  A newer event replaces the current one; counts add up.
    """
    incoming = current_payment_state(new_events)
    cols = ["payment_status", "payment_method", "changed_at", "payment_event_id"]
    both = state.alias("s").join(incoming.alias("n"), "order_id", "full_outer")
    s_key = F.struct(F.col("s.changed_at"), F.col("s.payment_event_id"))
    n_key = F.struct(F.col("n.changed_at"), F.col("n.payment_event_id"))
    take_new = F.col("s.payment_event_id").isNull() | (F.col("n.payment_event_id").isNotNull() & (n_key > s_key))
    return both.select(
        "order_id",
        *[F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in cols],
        (F.coalesce(F.col("s.events"), F.lit(0)) + F.coalesce(F.col("n.events"), F.lit(0))).cast("long").alias("events"),
    )
