"""Sales analytics: approximate monthly figures and a straight-line demand forecast.

The approximate figures use Spark's mergeable sketches (HyperLogLog++ for
distinct customers, a quantile summary for order values), which combine per
partition before the shuffle, so their cost does not depend on how many
rows a month holds.  Heavy products are found with an exact per
(month, product) aggregation: it is no larger than the catalogue times the
months, so there is nothing to gain from a sketch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from shopfloor.functions.money import line_value_nodiscount_null
from shopfloor.operators.reports import distinct_lines, not_cancelled
from shopfloor.sources.tables import Tables

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000

FORECAST_FIRST_MONTH = dt.date(2023, 1, 1)
FORECAST_HISTORY_MONTHS = 36
FORECAST_HORIZON = 3

#: Products of a basket that are paired within one task.
BASKET_RUN = 64


def approx_distinct_customers_monthly(db: Tables, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact orders and approximately counted distinct customers per month of ordering."""
    orders = db.distinct("sales_orders", "order_id", "customer_id", "order_date").filter(
        F.col("order_date").isNotNull() & F.col("customer_id").isNotNull()
    )
    return orders.groupBy(F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"),
    )


def order_values(db: Tables) -> DataFrame:
    """(order_id, order_date, status, value): net value of every distinct order, 0 without usable lines."""
    usable = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    totals = distinct_lines(db).groupBy("order_id").agg(F.sum(F.when(usable, line_value_nodiscount_null())).alias("net"))
    orders = db.distinct("sales_orders", "order_id", "order_date", "status")
    return orders.join(totals, "order_id", "left").withColumn(
        "value", F.coalesce(F.round(F.col("net"), 2), F.lit(0)).cast("decimal(18,2)")
    )


def approx_order_value_quantiles(db: Tables, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of order value per month, from a quantile summary."""
    values = order_values(db).filter(F.col("order_date").isNotNull() & not_cancelled())
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (
        values.groupBy(F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
        .select(
            "sales_year",
            "sales_month",
            "orders",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def monthly_product_units(db: Tables) -> DataFrame:
    """(sales_year, sales_month, product_id, units) over non-cancelled orders with a date."""
    orders = db.distinct("sales_orders", "order_id", "order_date", "status").filter(
        F.col("order_date").isNotNull() & not_cancelled()
    )
    return (
        distinct_lines(db)
        .filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
        .join(orders.select("order_id", "order_date"), "order_id")
        .groupBy(F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month"), "product_id")
        .agg(F.sum("quantity").alias("units"))
    )


def approx_top_products(db: Tables, share: float = 0.01) -> DataFrame:
    """Products holding more than ``share`` of a month's units, with their unit counts."""
    per_product = monthly_product_units(db)
    totals = per_product.groupBy("sales_year", "sales_month").agg(F.sum("units").alias("_month_units"))
    return (
        per_product.join(totals, ["sales_year", "sales_month"])
        .filter(F.col("units") > F.col("_month_units") * F.lit(share))
        .select("sales_year", "sales_month", "product_id", F.col("units").cast("double").alias("approx_units"))
    )


def customer_cohorts(db: Tables) -> DataFrame:
    """Repeat buying by cohort: customers grouped by the month of their first non-cancelled order.

    One row per (cohort month, months since it) with ordering customers,
    orders and net revenue (null discount as 0, lines lacking quantity or
    price skipped).  Orders without a known customer or date are left out.
    The cohort of a customer is a per-customer minimum, joined back to the
    per-order totals, so no customer's orders are gathered in one place.
    """
    customers = db.distinct("customer_feed", "customer_id")
    orders = (
        db.distinct("sales_orders", "order_id", "customer_id", "order_date", "status")
        .filter(not_cancelled() & F.col("order_date").isNotNull())
        .join(customers, "customer_id", "left_semi")
        .withColumn("month", F.trunc("order_date", "month"))
    )
    usable = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    values = distinct_lines(db).groupBy("order_id").agg(F.sum(F.when(usable, line_value_nodiscount_null())).alias("net"))
    first = orders.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    per_customer = (
        orders.join(values, "order_id", "left")
        .join(first, "customer_id")
        .withColumn("months_since", F.months_between("month", "cohort_month").cast("int"))
        .groupBy("customer_id", "cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("net").alias("net"))
    )
    return per_customer.groupBy("cohort_month", "months_since").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").alias("orders"),
        F.coalesce(F.round(F.sum("net"), 2), F.lit(0)).cast("decimal(18,2)").alias("revenue"),
    )


def demand_forecast(db: Tables) -> DataFrame:
    """Units per product for the three months after the history, from a least-squares line over 36 months.

    Months without sales count as 0, so the fit only needs each product's
    sum of units and sum of month index times units; the index moments of
    0..35 are constants.
    """
    first = FORECAST_FIRST_MONTH
    n = FORECAST_HISTORY_MONTHS
    t_mean = (n - 1) / 2
    t_var_sum = sum((t - t_mean) ** 2 for t in range(n))
    last = dt.date(first.year + (first.month - 1 + n) // 12, (first.month - 1 + n) % 12 + 1, 1)
    orders = db.distinct("sales_orders", "order_id", "order_date", "status").filter(
        (F.col("order_date") >= F.lit(dt.datetime.combine(first, dt.time())))
        & (F.col("order_date") < F.lit(dt.datetime.combine(last, dt.time())))
        & not_cancelled()
    )
    month_index = (F.year("order_date") - first.year) * 12 + F.month("order_date") - first.month
    sums = (
        distinct_lines(db)
        .filter((F.col("quantity") > 0) & F.col("product_id").isNotNull())
        .join(orders.select("order_id", "order_date"), "order_id")
        .groupBy("product_id")
        .agg(
            F.sum(F.col("quantity").cast("double")).alias("sy"),
            F.sum(F.col("quantity").cast("double") * month_index).alias("sty"),
        )
    )
    slope = (F.col("sty") - F.lit(t_mean) * F.col("sy")) / F.lit(t_var_sum)
    intercept = F.col("sy") / F.lit(n) - slope * F.lit(t_mean)
    horizon = F.array(*[F.lit(i) for i in range(FORECAST_HORIZON)])
    return (
        sums.select("product_id", intercept.alias("a"), slope.alias("b"), F.explode(horizon).alias("k"))
        .select(
            "product_id",
            F.add_months(F.lit(last), F.col("k")).alias("forecast_month"),
            F.greatest(F.lit(0.0), F.col("a") + F.col("b") * (F.lit(n) + F.col("k"))).alias("forecast_units"),
        )
    )


def _product_pairs(baskets: DataFrame) -> DataFrame:
    """(product_id, companion_id, orders) for every two products of each basket, the smaller id first.

    A large basket is cut into runs of products, and its pairs of runs are dealt out before they are unfolded,
    so that no task lists all pairs of one basket.
    """

    def unfold(rows: DataFrame, left: str, right: str) -> DataFrame:
        return (
            rows.select("orders", right, F.explode(left).alias("product_id"))
            .select("product_id", "orders", F.explode(right).alias("companion_id"))
            .filter("product_id < companion_id")
        )

    size = F.size("products")
    starts = F.sequence(F.lit(1), size, F.lit(BASKET_RUN))
    runs = baskets.filter(size > BASKET_RUN).select("orders", F.transform(starts, lambda i: F.slice("products", i, BASKET_RUN)).alias("runs"))
    dealt = (
        runs.select("orders", "runs", F.posexplode("runs").alias("place", "left"))
        .select("orders", "left", F.explode(F.expr("slice(runs, place + 1, size(runs))")).alias("right"))
        .repartition("left", "right")
    )
    small = baskets.filter(size.between(2, BASKET_RUN))
    return unfold(small.withColumn("again", F.col("products")), "products", "again").unionByName(unfold(dealt, "left", "right"))


def bought_together(db: Tables, companions: int = 5) -> DataFrame:
    """For each product, the products whose orders overlap most with its own (Jaccard similarity).

    Orders with the same products count as one basket with a weight, so frequent baskets
    are only unfolded into pairs once.
    """
    baskets = (
        db.clustered("order_details", db["order_details"].select("order_id", "product_id"), "order_id")
        .filter("product_id is not null")
        .groupBy("order_id")
        .agg(F.sort_array(F.collect_set("product_id")).alias("products"))
        .groupBy("products")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    sold = baskets.select(F.explode("products").alias("product_id"), "orders").groupBy("product_id").agg(F.sum("orders").alias("sold"))
    pairs = (
        _product_pairs(baskets)
        .groupBy("product_id", "companion_id")
        .agg(F.sum("orders").alias("orders_together"))
        .join(sold, "product_id")
        .join(sold.select(F.col("product_id").alias("companion_id"), F.col("sold").alias("companion_sold")), "companion_id")
        .withColumn("either", F.col("sold") + F.col("companion_sold") - F.col("orders_together"))
    )
    way = F.struct(F.col("product_id").alias("a"), F.col("companion_id").alias("b"))
    back = F.struct(F.col("companion_id").alias("a"), F.col("product_id").alias("b"))
    both = pairs.select(F.explode(F.array(way, back)).alias("pair"), "orders_together", "either")
    # 19 decimal places keep different fractions apart up to three billion orders
    share = F.col("orders_together").cast("decimal(19,0)") / F.col("either").cast("decimal(18,0)")
    best = Window.partitionBy("product_id").orderBy(F.desc("share"), F.desc("orders_together"), "companion_id")
    return (
        both.select(F.col("pair.a").alias("product_id"), F.col("pair.b").alias("companion_id"), "orders_together", "either", share.alias("share"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= companions)
        .select("product_id", "rank", "companion_id", "orders_together", (F.col("orders_together") / F.col("either")).alias("similarity"))
    )
