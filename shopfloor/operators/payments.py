"""Payment tracking: current payment state of orders, contradictions and payment delays."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arith import seconds_between
from shopfloor.functions.money import TOTAL, cents_or_zero, line_value_nodiscount_null
from shopfloor.operators.changes import current_payment_state
from shopfloor.operators.metrics import order_totals
from shopfloor.operators.reports import distinct_lines
from shopfloor.sources.tables import Tables

DEFAULT_PAYMENT_STATUS = "Unpaid"
FIRST_MONTH, LAST_MONTH = dt.date(2023, 1, 1), dt.date(2025, 12, 1)


def order_payment_state(db: Tables) -> DataFrame:
    """(order_id, customer_id, status, payment_status, payment_method) per distinct order; no event reads 'Unpaid'."""
    events = db.distinct("payment_feed", "order_id", "payment_status", "payment_method", "changed_at")
    state = current_payment_state(events).select(
        "order_id", "payment_status", "payment_method", F.lit(True).alias("_has_event")
    )
    orders = db.distinct("sales_orders", "order_id", "customer_id", "status")
    return orders.join(state, "order_id", "left").select(
        "order_id",
        "customer_id",
        "status",
        F.when(F.col("_has_event").isNull(), F.lit(DEFAULT_PAYMENT_STATUS))
        .otherwise(F.col("payment_status"))
        .alias("payment_status"),
        "payment_method",
    )


def order_payment_status(db: Tables) -> DataFrame:
    """Every order with its status, current payment status and method, and net total."""
    usable = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    totals = distinct_lines(db).groupBy("order_id").agg(F.sum(F.when(usable, line_value_nodiscount_null())).alias("net"))
    return order_payment_state(db).join(totals, "order_id", "left").select(
        "order_id",
        "customer_id",
        "status",
        "payment_status",
        "payment_method",
        cents_or_zero(F.col("net")).alias("total_amount"),
    )


def payment_reconciliation(db: Tables) -> DataFrame:
    """Orders whose status and current payment status contradict each other."""
    status = F.col("status")
    paid = F.coalesce(F.col("payment_status") == F.lit("Paid"), F.lit(False))
    issue = (
        F.when((status == F.lit("Completed")) & ~paid, F.lit("completed_unpaid"))
        .when((status == F.lit("Pending")) & paid, F.lit("paid_not_started"))
        .when((status == F.lit("Cancelled")) & paid, F.lit("paid_cancelled"))
    )
    return (
        order_payment_state(db)
        .select("order_id", "status", "payment_status", issue.alias("issue"))
        .filter(F.col("issue").isNotNull())
    )


def payment_delay_stats(db: Tables) -> DataFrame:
    """Paid orders, mean and longest delay in hours from ordering to the first 'Paid' event, per order month."""
    first_paid = (
        db.distinct("payment_feed", "payment_event_id", "order_id", "payment_status", "changed_at")
        .filter(F.col("payment_status") == F.lit("Paid"))
        .groupBy("order_id")
        .agg(F.min("changed_at").alias("paid_at"))
    )
    orders = db.distinct("sales_orders", "order_id", "order_date").filter(F.col("order_date").isNotNull())
    hours = seconds_between("order_date", "paid_at") / 3600
    return (
        orders.join(first_paid, "order_id")
        .withColumn("delay", hours)
        .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(
            F.count(F.lit(1)).alias("paid_orders"),
            F.avg("delay").alias("avg_delay_hours"),
            F.max("delay").alias("max_delay_hours"),
        )
    )


def settle_orders(db: Tables) -> DataFrame:
    """Money received for every order against what it costs; a cancelled order costs nothing."""
    received = (
        db.distinct("payment_receipts", "order_id", "amount").groupBy("order_id").agg(F.sum("amount").alias("received"))
    )
    due = F.when(F.col("status") == F.lit("Cancelled"), F.lit(0).cast(TOTAL)).otherwise(F.col("total_amount"))
    settlement = (
        F.when(F.col("balance") == 0, F.lit("settled"))
        .when(F.col("balance") < 0, F.lit("overpaid"))
        .when(F.col("received_amount") > 0, F.lit("partly paid"))
        .otherwise(F.lit("unpaid"))
    )
    return (
        order_payment_status(db)
        .join(received, "order_id", "left")
        .withColumn("received_amount", cents_or_zero(F.col("received")))
        .withColumn("balance", (due - F.col("received_amount")).cast(TOTAL))
        .select("order_id", "payment_status", "total_amount", "received_amount", "balance", settlement.alias("settlement"))
    )


def unmatched_receipts(db: Tables) -> DataFrame:
    """Receipts that name no known order."""
    return db.distinct("payment_receipts").join(db["sales_orders"].select("order_id"), "order_id", "left_anti")


def receivables_ageing(db: Tables, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Open debts at each month end, by age of the order.

    Receipts are summed per order and month first, so an order carries at most one sum for
    each month, and its debts at all month ends come from that one row.
    """
    booked = F.greatest(F.last_day("booked_on"), F.last_day(F.lit(first)))
    received = (
        db.distinct("payment_receipts", "order_id", "amount", "booked_on")
        .filter("order_id is not null and amount is not null and booked_on is not null")
        .groupBy("order_id", booked.alias("month_end"))
        .agg(F.sum("amount").cast(TOTAL).alias("amount"))
        .groupBy("order_id")
        .agg(F.collect_list(F.struct("month_end", "amount")).alias("received"))
    )
    orders = db.distinct("sales_orders", "order_id", "order_date", "status").filter(
        (F.col("status").isNull() | (F.col("status") != F.lit("Cancelled"))) & (F.to_date("order_date") <= F.last_day(F.lit(last)))
    )
    start = F.greatest(F.trunc("order_date", "month"), F.lit(first))
    month_ends = F.transform(F.sequence(start, F.lit(last), F.expr("interval 1 month")), F.last_day)
    paid = F.aggregate(
        F.filter("received", lambda r: r["month_end"] <= F.col("month_end")),
        F.lit(0).cast(TOTAL),
        lambda total, r: (total + r["amount"]).cast(TOTAL),
    )
    age = F.datediff("month_end", F.to_date("order_date"))
    band = F.when(age <= 30, "0-30").when(age <= 60, "31-60").when(age <= 90, "61-90").otherwise("over 90")
    return (
        orders.join(order_totals(db).filter("total_amount is not null").select("order_id", "total_amount"), "order_id")
        .join(received, "order_id", "left")
        .select("order_date", "total_amount", "received", F.explode(month_ends).alias("month_end"))
        .withColumn("debt", F.col("total_amount") - F.coalesce(paid, F.lit(0).cast(TOTAL)))
        .filter("debt > 0")
        .groupBy("month_end", band.alias("age_band"))
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("debt").cast(TOTAL).alias("outstanding"))
    )
