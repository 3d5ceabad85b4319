"""Sales figures kept current from order and order-line streams.

Distinct counts cannot be kept by one streaming aggregation, so both jobs
aggregate one level below the figure (per order, or per hour and customer)
in Spark's streaming state, upsert those rows per micro-batch, and recompute
only the months or hours a micro-batch touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.money import cents, line_value
from shopfloor.operators.reports import not_cancelled
from shopfloor.sources.tables import Tables
from shopfloor.streaming.common import BatchPublisher, batch_version, drop_repeated_rows, run_until_caught_up, table_stream
from shopfloor.streaming.upserts import UpsertedTable

ORDER_TOTALS = (
    "order_id long, sales_year int, sales_month int, month_name string, units long, "
    "revenue decimal(38,4), valued long"
)
MONTHLY = (
    "sales_year int, sales_month int, month_name string, total_orders long, total_products_sold long, "
    "total_revenue decimal(18,2)"
)
HOUR_CUSTOMERS = "window_start timestamp_ntz, window_end timestamp_ntz, customer_id long, orders long"
HOURLY = "window_start timestamp_ntz, window_end timestamp_ntz, orders long, customers long"


def stream_monthly_sales(
    spark: SparkSession,
    root: str,
    out: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Monthly orders, units and revenue of non-cancelled orders, kept up to date as lines stream in.

    Lines are de-duplicated by the stream and matched to the distinct
    orders.  Streaming state keeps per-order sums; each micro-batch upserts
    the orders it changed and the months they fall in.
    """
    db = Tables(spark, root)
    orders = db.distinct("sales_orders", "order_id", "order_date", "status").filter(not_cancelled())
    tables = BatchPublisher(spark, f"{out}/tables")
    tables.initialise(
        {
            "order_totals": spark.createDataFrame([], ORDER_TOTALS),
            "monthly_sales": spark.createDataFrame([], MONTHLY),
        }
    )
    snapshots = tables.snapshots
    month_keys = ["sales_year", "sales_month", "month_name"]
    order_totals = UpsertedTable(snapshots, "order_totals", ["order_id"])
    monthly_sales = UpsertedTable(snapshots, "monthly_sales", month_keys)

    def apply(batch: DataFrame, batch_id: int) -> None:
        if tables.done(batch_id):
            return
        version = batch_version(batch_id)
        names = order_totals.stage(batch, version)
        totals = order_totals.read(staged=version)
        touched = snapshots.read_staged(order_totals.changes, version).select(*month_keys).distinct()
        months = (
            totals.join(touched, [totals[k].eqNullSafe(touched[k]) for k in month_keys], "left_semi")
            .groupBy(*month_keys)
            .agg(
                F.count(F.lit(1)).alias("total_orders"),
                F.sum("units").cast("long").alias("total_products_sold"),
                F.when(F.sum("valued") > 0, cents(F.sum("revenue"))).alias("total_revenue"),
            )
        )
        snapshots.commit(version, names + monthly_sales.stage(months, version), note=f"lines of batch {batch_id}")

    value = line_value()
    per_order = (
        drop_repeated_rows(table_stream(spark, root, "order_details", source, max_files_per_trigger))
        .join(orders, "order_id")
        .groupBy(
            "order_id",
            F.year("order_date").alias("sales_year"),
            F.month("order_date").alias("sales_month"),
            F.date_format("order_date", "MMMM").alias("month_name"),
        )
        .agg(
            F.sum("quantity").cast("long").alias("units"),
            F.sum(value).cast("decimal(38,4)").alias("revenue"),
            F.count(value).alias("valued"),
        )
    )
    run_until_caught_up(per_order, apply, f"{out}/checkpoint", output_mode="update")
    return monthly_sales.read()


def stream_order_intake(
    spark: SparkSession,
    root: str,
    out: str,
    source: str | None = None,
    max_files_per_trigger: int | None = None,
    lateness: str = "31 days",
) -> DataFrame:
    """Hourly new orders and distinct ordering customers, however late an order is entered.

    Hours that ended ``lateness`` before the latest one are taken as finished and are also
    added to the ``finished_hours`` table; a later order still corrects them.
    """
    tables = BatchPublisher(spark, f"{out}/tables")
    tables.initialise(
        {
            "hour_customers": spark.createDataFrame([], HOUR_CUSTOMERS),
            "hourly_orders": spark.createDataFrame([], HOURLY),
            "finished_hours": spark.createDataFrame([], HOURLY),
        }
    )
    snapshots = tables.snapshots
    hour_keys = ["window_start", "window_end"]
    hour_customers = UpsertedTable(snapshots, "hour_customers", [*hour_keys, "customer_id"])
    hourly_orders = UpsertedTable(snapshots, "hourly_orders", hour_keys)
    finished_hours = UpsertedTable(snapshots, "finished_hours", hour_keys)
    lateness_expr = F.expr(f"INTERVAL {lateness}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if tables.done(batch_id):
            return
        version = batch_version(batch_id)
        names = hour_customers.stage(batch, version)
        touched = snapshots.read_staged(hour_customers.changes, version).select(*hour_keys).distinct()
        hours = (
            hour_customers.read(staged=version)
            .join(touched, hour_keys, "left_semi")
            .groupBy(*hour_keys)
            .agg(F.sum("orders").cast("long").alias("orders"), F.count("customer_id").alias("customers"))
        )
        names += hourly_orders.stage(hours, version)
        hourly, finished = hourly_orders.read(staged=version), finished_hours.read()
        ended = F.col("window_end") <= F.lit(hourly.agg(F.max("window_end")).first()[0]) - lateness_expr
        names += finished_hours.stage(hourly.filter(ended).exceptAll(finished), version)
        snapshots.commit(version, names, note=f"orders of batch {batch_id}")

    # Windows over the plant-local time itself, so hours are whole in any session zone; no
    # watermark, so that orders older than the lateness still count.
    per_hour = (
        table_stream(spark, root, "sales_orders", source, max_files_per_trigger)
        .filter(F.col("order_date").isNotNull())
        .dropDuplicates(["order_id", "order_date"])
        .groupBy(F.window("order_date", "1 hour").alias("w"), "customer_id")
        .agg(F.count(F.lit(1)).alias("orders"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "customer_id", "orders")
    )
    run_until_caught_up(per_hour, apply, f"{out}/checkpoint", output_mode="update")
    return hourly_orders.read()
