"""Business functions answered for every key at once.

Each function takes the whole set of keys (products, plans, customers, order
lines) and answers all of them in one job: per-key lookups become joins and
per-key sums become grouped aggregations followed by a left join, so a key
with no match still gets its default.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.arith import div_round_half_up, seconds_between
from shopfloor.functions.money import TOTAL, cents, cents_or_zero, gross_value, line_value_nodiscount_null
from shopfloor.functions.workdays import add_work_days
from shopfloor.operators.changes import is_completion
from shopfloor.operators.reports import completed_order_values, distinct_lines, material_cost_per_product
from shopfloor.sources.tables import Tables

REPORT_DATE = dt.datetime(2026, 1, 1)

# Customer-facing messages per order status (exact match); anything else reads 'Status nieznany'.
# 'In Progres' is the spelling the messages were written for; 'In Production' is not listed.
STATUS_MESSAGES = (
    ("Pending", "Oczekiwanie na potwierdzenie"),
    ("In Progres", "W trakcie produkcji"),
    ("Completed", "Zrealizowane - wysłano"),
    ("Cancelled", "zamówienie anulowane"),
)
UNKNOWN_STATUS_MESSAGE = "Status nieznany"


def production_cost(db: Tables) -> DataFrame:
    """(product_id, production_cost): unit material cost rounded once to cents; 0.00 without a usable BOM."""
    products = db.distinct("products", "product_id")
    return products.join(material_cost_per_product(db), "product_id", "left").select(
        "product_id", cents_or_zero(F.col("material_cost"), "decimal(10,2)").alias("production_cost")
    )


def estimate_production_time(db: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Batch size over the product's capacity, rounded half up to one place.

    ``requests`` has (plan_id, product_id, batch_size); by default every
    production plan.  Unknown products and zero capacity give 0.0; a null
    batch size otherwise gives null.
    """
    if requests is None:
        requests = db.distinct("production_plan", "plan_id", "product_id", "batch_size")
    products = db.distinct("products", "product_id", "production_capacity")
    capacity = F.col("production_capacity")
    estimate = (
        F.when(capacity.isNull() | (capacity == 0), F.lit(0).cast("decimal(10,1)"))
        .when(F.col("batch_size").isNull(), F.lit(None).cast("decimal(10,1)"))
        .otherwise(div_round_half_up(F.col("batch_size"), capacity, 1, "decimal(10,1)"))
    )
    return requests.join(products, "product_id", "left").select(
        "plan_id", "product_id", "batch_size", estimate.alias("estimated_time")
    )


def customer_value(db: Tables) -> DataFrame:
    """(customer_id, customer_value): net revenue of the customer's 'Completed' orders, 0.00 when none."""
    per_customer = completed_order_values(db).groupBy("customer_id").agg(F.sum("value").alias("value"))
    customers = db.distinct("customer_feed", "customer_id")
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id", cents_or_zero(F.col("value")).alias("customer_value")
    )


def top_customers_by_value(db: Tables, top: int = 20) -> DataFrame:
    """The ``top`` customers by completed-order revenue, ties by smaller id.

    ``orderBy().limit()`` plans a distributed top-k: each partition keeps its
    best ``top`` rows and only those are merged.
    """
    best = customer_value(db).orderBy(F.col("customer_value").desc(), F.col("customer_id").asc()).limit(top)
    order = Window.orderBy(F.col("customer_value").desc(), F.col("customer_id").asc())
    return best.select(F.row_number().over(order).cast("int").alias("rank"), "customer_id", "customer_value")


def status_message(messages: tuple[tuple[str, str], ...] = STATUS_MESSAGES) -> F.Column:
    expr = None
    for status, text in messages:
        cond = F.col("status") == F.lit(status)
        expr = F.when(cond, F.lit(text)) if expr is None else expr.when(cond, F.lit(text))
    return expr.otherwise(F.lit(UNKNOWN_STATUS_MESSAGE))


def order_progress(
    db: Tables,
    as_of: dt.datetime | None = REPORT_DATE,
    customers: DataFrame | None = None,
    messages: tuple[tuple[str, str], ...] = STATUS_MESSAGES,
) -> DataFrame:
    """Progress of every order line: due date, calendar days left and a message.

    ``customers`` (a DataFrame with customer_id) restricts the answer to those
    customers; by default every known customer.  Days left ignore the time of
    day and are null for completed and cancelled orders.  Without ``as_of`` they count from
    the day on which the result is computed, each time anew.
    """
    known = db.distinct("customer_feed", "customer_id")
    if customers is not None:
        known = known.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    orders = db.distinct("sales_orders")
    products = db.distinct("products", "product_id", "product_name")
    closed = F.col("status").isin("Cancelled", "Completed")
    today = F.lit(as_of.date()) if as_of else F.current_date()
    days = F.when(~closed | F.col("status").isNull(), F.datediff(F.to_date("required_date"), today))
    return (
        distinct_lines(db)
        .select("order_id", "product_id")
        .join(orders, "order_id")
        .join(known, "customer_id", "left_semi")
        .join(products, "product_id")
        .select(
            "customer_id",
            "order_id",
            "product_name",
            "order_date",
            "required_date",
            days.cast("int").alias("days_remaining"),
            "status",
            status_message(messages).alias("message"),
        )
    )


def completion_date(db: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Finish date of each request counted in work days after its start.

    ``requests`` has (plan_id, start_date, days_required); by default every
    production plan with days_required = out_date - start_date.
    """
    if requests is None:
        requests = db.distinct("production_plan", "plan_id", "start_date", "out_date").select(
            "plan_id", "start_date", F.datediff("out_date", "start_date").cast("int").alias("days_required")
        )
    calendar = db.distinct("production_calendar")
    return add_work_days(requests, calendar, "start_date", "days_required", "completion_date").select(
        "plan_id", "start_date", "days_required", "completion_date"
    )


def overdue_orders(db: Tables, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Pending or in-production orders whose due date has passed, with whole days overdue."""
    return (
        db.distinct("sales_orders", "order_id", "customer_id", "status", "required_date")
        .filter(
            F.col("status").isin("Pending", "In Production")
            & F.col("required_date").isNotNull()
            & (F.col("required_date") < F.lit(as_of))
        )
        .select(
            "order_id",
            "customer_id",
            "status",
            "required_date",
            F.datediff(F.lit(as_of.date()), F.to_date("required_date")).cast("int").alias("days_overdue"),
        )
    )


def order_totals(db: Tables) -> DataFrame:
    """Net total and discount amount of every order; 0.00 and 0.00 without usable lines."""
    usable = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    per_order = (
        distinct_lines(db)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum(F.when(usable, line_value_nodiscount_null())).alias("net"),
            F.sum(F.when(usable, gross_value())).alias("gross"),
        )
    )
    orders = db.distinct("sales_orders", "order_id")
    return orders.join(per_order, "order_id", "left").select(
        "order_id",
        F.coalesce(F.col("line_count"), F.lit(0).cast("long")).alias("line_count"),
        cents_or_zero(F.col("net")).alias("total_amount"),
        cents_or_zero(F.col("gross") - F.col("net")).alias("discount_amount"),
    )


def batch_cost(db: Tables) -> DataFrame:
    """Material cost of each 'Completed' batch: batch size times the unit production cost; else null."""
    plans = db.distinct("production_plan", "plan_id", "product_id", "status", "batch_size")
    unit = production_cost(db)
    cost = F.when(F.col("status") == F.lit("Completed"), F.col("batch_size") * F.coalesce(F.col("production_cost"), F.lit(0)))
    return plans.join(unit, "product_id", "left").select(
        "plan_id", "product_id", "status", cents(cost, TOTAL).alias("actual_production_cost")
    )


def record_batch_costs(db: Tables) -> DataFrame:
    """Actual cost of every complete batch: the stored cost, else batch size times unit material cost.

    Batches that the change feed completes count as well as those already marked.
    """
    completed = db.distinct("plan_changes", "plan_id", "old_status", "new_status").filter(is_completion())
    plans = db["production_plan"].select("plan_id", "product_id", "batch_size", "status", "actual_production_cost")
    complete = (F.col("status") == F.lit("Completed")) | F.col("_completed").isNotNull()
    stored = F.col("actual_production_cost").cast(TOTAL)
    computed = cents(F.col("batch_size") * F.coalesce(F.col("production_cost"), F.lit(0)), TOTAL)
    return (
        plans.join(completed.select("plan_id", F.lit(True).alias("_completed")).distinct(), "plan_id", "left")
        .filter(complete)
        .join(production_cost(db), "product_id", "left")
        .select(
            "plan_id",
            "product_id",
            F.coalesce(stored, computed).alias("actual_production_cost"),
            (stored.isNull() & computed.isNotNull()).alias("newly_recorded"),
        )
    )


def schedule_adherence(db: Tables) -> DataFrame:
    """Batches due, finished and on time per product and month, with mean delay and lead time."""
    runs = (
        db.distinct("batch_runs", "plan_id", "started_at", "finished_at")
        .filter("plan_id is not null")
        .groupBy("plan_id")
        .agg(
            F.min("started_at").alias("start"),
            F.max("finished_at").alias("finish"),
            F.max(F.col("finished_at").isNull()).alias("running"),
        )
        .filter(~F.col("running"))
    )
    plans = db["production_plan"].select("plan_id", "product_id", "out_date").filter("product_id is not null and out_date is not null")
    delay = F.datediff(F.to_date("finish"), "out_date")
    return (
        plans.join(runs, "plan_id", "left")
        .groupBy("product_id", F.year("out_date").alias("due_year"), F.month("out_date").alias("due_month"))
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.count("finish").alias("finished"),
            F.count(F.when(delay <= 0, 1)).alias("on_time"),
            F.avg(delay).alias("avg_delay_days"),
            F.avg(F.when(F.col("start") <= F.col("finish"), seconds_between("start", "finish") / 3600)).alias("avg_lead_hours"),
        )
    )
