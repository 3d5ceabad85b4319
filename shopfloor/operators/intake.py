"""Order intake: pending orders served from stock, from open batches, and from new batches for the rest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.money import cents, line_value_nodiscount_null
from shopfloor.functions.scan import hour_bucket, running_sum
from shopfloor.operators.planning import allocate_orders, open_supply, plan_production_batches, reserve_production, serving_order
from shopfloor.sources.tables import Tables

INTAKE_DATE = dt.date(2026, 1, 1)


def take_orders(db: Tables) -> DataFrame:
    """Pending lines of known products with their price and where their units come from.

    Open batches serve what stock cannot, in the order of serving: on the product's running
    total of units to produce, a line gets its overlap with the total free output.  Each
    product's remaining units share one new batch, whose id follows those in use.
    """
    prices = db["products"].select("product_id", F.col("unit_price").alias("_list"))
    free = open_supply(db).groupBy("product_id").agg(F.sum("free").alias("_free"))
    used = db["production_plan"].agg(F.max("plan_id")).first()[0] or 0
    lowest = db["products"].agg(F.min("product_id")).first()[0] or 0
    lines = allocate_orders(db).join(prices, "product_id").withColumn("_bucket", hour_bucket(F.col("order_date"), F.col("order_id")))
    lines = running_sum(lines, ["product_id"], serving_order(), "to_produce", "_bucket", "_earlier", inclusive=False)
    left = F.greatest(F.lit(0), F.coalesce("_free", F.lit(0)) - F.col("_earlier"))
    return (
        lines.join(free, "product_id", "left")
        .withColumn("unit_price", F.coalesce("unit_price", "_list"))
        .withColumn("from_batches", F.least(F.col("to_produce"), left).cast("int"))
        .withColumn("to_plan", F.col("to_produce") - F.col("from_batches"))
        .select(
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            cents(line_value_nodiscount_null()).alias("net_value"),
            "from_stock",
            "from_batches",
            "to_plan",
            F.when(F.col("to_plan") > 0, F.col("product_id") - lowest + used + 1).alias("new_plan_id"),
        )
    )


def new_batches(db: Tables, lines: DataFrame, start: dt.date = INTAKE_DATE) -> DataFrame:
    """The batches that lines of ``take_orders`` ask for, as rows of production_plan."""
    requests = (
        lines.filter("to_plan > 0")
        .groupBy(F.col("new_plan_id").alias("plan_id"), "product_id")
        .agg(F.sum("to_plan").cast("int").alias("batch_size"))
        .withColumn("start_date", F.lit(start))
    )
    planned = plan_production_batches(db, requests).withColumn("actual_production_cost", F.lit(None).cast("decimal(10,2)"))
    return planned.select(db["production_plan"].columns)


def new_reservations(db: Tables, lines: DataFrame, start: dt.date = INTAKE_DATE) -> DataFrame:
    """Reservations for lines of ``take_orders``, in open batches and in the new ones."""
    own = lines.filter("to_plan > 0").select(
        "order_id",
        "product_id",
        F.col("new_plan_id").alias("plan_id"),
        F.col("to_plan").alias("reserved_quantity"),
        F.lit(start).cast("timestamp_ntz").alias("reservation_date"),
    )
    return reserve_production(db).unionByName(own)


def priced_lines(db: Tables) -> DataFrame:
    """All order lines, with the list price stored on unpriced lines of pending orders."""
    pending = db["sales_orders"].filter(F.col("status") == F.lit("Pending")).select("order_id", F.lit(True).alias("_pending")).distinct()
    prices = db["products"].select("product_id", F.col("unit_price").alias("_list"))
    price = F.coalesce("unit_price", F.when(F.col("_pending") & (F.col("quantity") > 0), F.col("_list")))
    details = db["order_details"]
    return details.join(pending, "order_id", "left").join(prices, "product_id", "left").withColumn("unit_price", price).select(details.columns)


def unknown_product_lines(db: Tables) -> DataFrame:
    """Distinct lines of pending orders that name no known product."""
    pending = db["sales_orders"].filter(F.col("status") == F.lit("Pending")).select("order_id")
    return db["order_details"].distinct().join(pending, "order_id", "left_semi").join(db["products"], "product_id", "left_anti")


def promise_order_dates(db: Tables, lines: DataFrame, batches: DataFrame, reservations: DataFrame, today: dt.date = INTAKE_DATE) -> DataFrame:
    """When all of each order can be ready; null if a batch it waits for has no planned finish."""
    finish = db["production_plan"].select("plan_id", "out_date").unionByName(batches.select("plan_id", "out_date"))
    waits = (
        reservations.join(finish, "plan_id")
        .groupBy("order_id")
        .agg(F.max("out_date").alias("last"), F.max(F.col("out_date").isNull()).alias("undated"))
    )
    ready = F.when(~F.coalesce("undated", F.lit(False)), F.greatest(F.col("last"), F.lit(today)))
    return (
        lines.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines"))
        .join(db.distinct("sales_orders", "order_id", "customer_id", "required_date"), "order_id")
        .join(waits, "order_id", "left")
        .withColumn("ready_date", ready)
        .withColumn("_late", F.datediff("ready_date", F.to_date("required_date")))
        .select(
            "order_id",
            "customer_id",
            "lines",
            "required_date",
            "ready_date",
            F.when(F.col("_late").isNotNull(), F.greatest(F.lit(0), F.col("_late"))).alias("days_late"),
        )
    )
