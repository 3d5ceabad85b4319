"""Purchasing: lead times of suppliers and the purchases that pending orders call for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.operators.planning import allocate_orders, material_requirements
from shopfloor.sources.tables import Tables

PLANNING_DATE = dt.date(2026, 1, 1)


def supplier_lead_times(db: Tables) -> DataFrame:
    """Days from ordering a component to having all of it, per supplier and component."""
    purchases = db.distinct("purchase_orders").filter(
        F.col("supplier_id").isNotNull()
        & F.col("component_id").isNotNull()
        & (F.col("status").isNull() | (F.col("status") != F.lit("Cancelled")))
    )
    so_far = Window.partitionBy("purchase_order_id").orderBy("delivered_at")
    filled = (
        db.distinct("component_deliveries")
        .filter("quantity > 0 and delivered_at is not null")
        .select("purchase_order_id", "delivered_at", F.col("quantity").alias("delivered"))
        .join(purchases.filter("quantity > 0 and ordered_at is not null").select("purchase_order_id", "quantity"), "purchase_order_id")
        .withColumn("delivered", F.sum("delivered").over(so_far))
        .filter("delivered >= quantity")
        .groupBy("purchase_order_id")
        .agg(F.to_date(F.min("delivered_at")).alias("filled_on"))
    )
    lead = F.datediff("filled_on", F.to_date("ordered_at"))
    return (
        purchases.join(filled, "purchase_order_id", "left")
        .withColumn("lead", lead)
        .groupBy("supplier_id", "component_id")
        .agg(
            F.count(F.lit(1)).alias("purchases"),
            F.count("filled_on").alias("filled"),
            F.count(F.when(F.col("filled_on") > F.col("promised_date"), 1)).alias("late"),
            F.avg("lead").alias("avg_lead_days"),
            F.expr("percentile_disc(0.9) within group (order by lead)").cast("int").alias("lead_days_p90"),
        )
    )


def plan_component_purchases(db: Tables, as_of: dt.date = PLANNING_DATE) -> DataFrame:
    """What to buy of each missing component beyond what is on order, from its quickest supplier."""
    delivered = (
        db.distinct("component_deliveries", "purchase_order_id", "quantity")
        .filter("quantity > 0")
        .groupBy("purchase_order_id")
        .agg(F.sum("quantity").alias("delivered"))
    )
    on_order = (
        db.distinct("purchase_orders", "component_id", "quantity", "status")
        .filter((F.col("status") == F.lit("Open")) & (F.col("quantity") > 0))
        .join(delivered, "purchase_order_id", "left")
        .groupBy("component_id")
        .agg(F.sum(F.greatest(F.lit(0), F.col("quantity") - F.coalesce("delivered", F.lit(0)))).alias("on_order"))
    )
    quickest = (
        supplier_lead_times(db)
        .filter("lead_days_p90 is not null")
        .groupBy("component_id")
        .agg(F.min(F.struct("lead_days_p90", "supplier_id")).alias("best"))
    )
    waiting = (
        allocate_orders(db)
        .filter("to_produce > 0")
        .select("order_id", "product_id")
        .distinct()
        .join(db["product_composition"].select("product_id", "component_id").distinct(), "product_id")
        .select("component_id", "order_id")
        .distinct()
        .groupBy("component_id")
        .agg(F.count(F.lit(1)).alias("waiting_orders"))
    )
    missing = material_requirements(db).filter("net_requirement > 0").select("component_id", "net_requirement")
    ordered = F.coalesce(F.col("on_order"), F.lit(0)).cast("long")
    return (
        missing.join(on_order, "component_id", "left")
        .join(quickest, "component_id", "left")
        .join(waiting, "component_id", "left")
        .select(
            "component_id",
            "net_requirement",
            ordered.alias("on_order"),
            F.greatest(F.lit(0).cast("long"), F.ceil("net_requirement").cast("long") - ordered).alias("to_buy"),
            F.col("best.supplier_id").alias("supplier_id"),
            F.col("best.lead_days_p90").alias("lead_days"),
            F.date_add(F.lit(as_of), F.col("best.lead_days_p90")).alias("arrival_date"),
            F.coalesce("waiting_orders", F.lit(0).cast("long")).alias("waiting_orders"),
        )
    )
