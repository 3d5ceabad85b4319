"""Standard sales and inventory reports.

Every report reads the distinct rows of its inputs (feeds may deliver a row
twice).  Joins between lines and orders run on ``order_id``; lines are first
aggregated per order where the report allows it, so the big aggregations
combine on the map side and the month or customer level sees one row per
order instead of one per line.  Small catalogue tables are joined without
hints: adaptive execution broadcasts them when their measured size is under
the broadcast threshold and falls back to a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.functions.arith import div_round_half_up
from shopfloor.functions.money import cents, cents_or_zero, gross_value, line_value, line_value_nodiscount_null
from shopfloor.sources.tables import Tables


def not_cancelled() -> F.Column:
    """Status present and not exactly 'Cancelled' (other spellings count as not cancelled)."""
    return F.col("status").isNotNull() & (F.col("status") != F.lit("Cancelled"))


def distinct_lines(db: Tables) -> DataFrame:
    """Distinct order lines, clustered on order_id for the join with orders."""
    return db.distinct_on("order_details", "order_id")


def open_sales_orders(db: Tables, need_date: bool = True) -> DataFrame:
    """Distinct orders that are not cancelled (null status excluded, other spellings kept)."""
    orders = db.distinct("sales_orders", "order_id", "order_date", "status").filter(not_cancelled())
    if need_date:
        orders = orders.filter(F.col("order_date").isNotNull())
    return orders


def full_sales_report(db: Tables) -> DataFrame:
    """One row per order line of any status, with category, product, customer type and exact net value."""
    lines = distinct_lines(db)
    orders = db.distinct("sales_orders", "order_id", "order_date", "customer_id")
    products = db.distinct("products", "product_id", "product_name", "category_id")
    categories = db.distinct("categories", "category_id", "category_name")
    customers = db.distinct("customer_feed", "customer_id", "customer_type")
    return (
        lines.join(orders, "order_id")
        .join(products, "product_id")
        .join(categories, "category_id")
        .join(customers, "customer_id")
        .select(
            F.col("order_id"),
            F.col("order_date"),
            F.col("category_name"),
            F.col("product_name"),
            F.col("quantity"),
            F.col("unit_price"),
            line_value().cast("decimal(26,4)").alias("total_row_value"),
            F.col("customer_type"),
        )
    )


def _stock_status() -> F.Column:
    stock = F.col("units_in_stock")
    return (
        F.when(stock == 0, F.lit("Out of Stock"))
        .when(stock < 10, F.lit("Low Stock - Reorder"))
        .otherwise(F.lit("Available"))
    )


def inventory_status(db: Tables, batch_size: int = 50, fractional: bool = False) -> DataFrame:
    """Stock status of each categorised product and the days needed to make one batch.

    By default days are whole-number division (50 over 8 gives 6.0); with
    ``fractional`` they are the exact quotient rounded half up to one place.
    """
    capacity = F.col("production_capacity")
    if fractional:
        days = div_round_half_up(F.lit(batch_size), capacity, 1, "decimal(5,1)")
    else:
        days = F.expr(f"{int(batch_size)} div nullif(production_capacity, 0)").cast("decimal(5,1)")
    products = db.distinct("products")
    categories = db.distinct("categories", "category_id", "category_name")
    return products.join(categories, "category_id").select(
        "product_id",
        "product_name",
        "category_name",
        "units_in_stock",
        "production_capacity",
        _stock_status().alias("stock_status"),
        days.alias("days_to_produce_batch"),
    )


def material_cost_per_product(db: Tables) -> DataFrame:
    """(product_id, material_cost): exact sum of component price times parts over BOM lines with a known component."""
    bom = db.distinct("product_composition", "product_id", "component_id", "parts_counter")
    components = db.distinct("components", "component_id", "component_price")
    return (
        bom.join(components, "component_id")
        .groupBy("product_id")
        .agg(F.sum(F.col("component_price") * F.col("parts_counter")).alias("material_cost"))
    )


def product_production_costs(db: Tables) -> DataFrame:
    """Unit material cost, list price and margin of each categorised product that has a BOM."""
    costs = material_cost_per_product(db)
    products = db.distinct("products", "product_id", "product_name", "category_id", "unit_price")
    categories = db.distinct("categories", "category_id", "category_name")
    return (
        costs.join(products, "product_id")
        .join(categories, "category_id")
        .select(
            "product_id",
            "product_name",
            "category_name",
            F.col("material_cost").cast("decimal(38,4)").alias("total_material_cost"),
            F.col("unit_price").alias("selling_price"),
            (F.col("unit_price") - F.col("material_cost")).cast("decimal(38,4)").alias("estimated_margin"),
        )
    )


def _customer_name() -> F.Column:
    return F.when(F.col("customer_type") == F.lit("Company"), F.col("company_name")).otherwise(
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    )


def customer_order_summary(db: Tables, distinct_orders: bool = False) -> DataFrame:
    """Per customer: name, order count, first and last order, total spent and mean discount percent.

    The default order count counts joined order-line rows (one per line, plus
    one per order without lines); ``distinct_orders`` counts orders instead.
    Lines are summarised per order first, so a customer with many orders adds
    one row per order, not per line, to the customer-level aggregation.
    """
    per_order_lines = (
        distinct_lines(db)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum(line_value()).alias("spent"),
            F.sum(F.col("discount")).alias("discount_sum"),
            F.count("discount").alias("discount_n"),
        )
    )
    orders = db.distinct("sales_orders", "order_id", "customer_id", "order_date").filter(F.col("customer_id").isNotNull())
    order_rows = F.lit(1) if distinct_orders else F.greatest(F.coalesce(F.col("n_lines"), F.lit(0)), F.lit(1))
    per_customer = (
        orders.join(per_order_lines, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum(order_rows).cast("long").alias("order_count"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.sum("spent").alias("spent"),
            F.sum("discount_sum").alias("discount_sum"),
            F.sum("discount_n").alias("discount_n"),
        )
    )
    customers = db.distinct("customer_feed", "customer_id", "customer_type", "company_name", "first_name", "last_name")
    avg_pct = F.col("discount_sum") * F.lit(100) / F.nullif(F.col("discount_n"), F.lit(0)).cast("decimal(20,0)")
    return customers.join(per_customer, "customer_id", "left").select(
        "customer_id",
        _customer_name().alias("customer_name"),
        F.coalesce(F.col("order_count"), F.lit(0).cast("long")).alias("order_count"),
        "first_order_date",
        "last_order_date",
        cents_or_zero(F.col("spent")).alias("total_spent"),
        F.round(avg_pct, 2).cast("decimal(5,2)").alias("avg_discount_pct"),
    )


def monthly_sales_stats(db: Tables) -> DataFrame:
    """Orders, units and net revenue per calendar month of non-cancelled orders with lines.

    Lines are summed per order where the data is already clustered by the
    join on order_id; the month level then counts one row per order, which
    replaces an expensive distinct count.
    """
    orders = open_sales_orders(db, need_date=False).select("order_id", "order_date")
    per_order = (
        distinct_lines(db)
        .groupBy("order_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_value()).alias("revenue"))
    )
    return (
        orders.join(per_order, "order_id")
        .groupBy(
            F.year("order_date").alias("sales_year"),
            F.month("order_date").alias("sales_month"),
            F.date_format("order_date", "MMMM").alias("month_name"),
        )
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum("units").cast("long").alias("total_products_sold"),
            cents(F.sum("revenue")).alias("total_revenue"),
        )
    )


def category_monthly_revenue(db: Tables) -> DataFrame:
    """Net revenue and units per product category and month, for orders that are not cancelled."""
    orders = open_sales_orders(db).select("order_id", "order_date")
    products = db.distinct("products", "product_id", "category_id")
    categories = db.distinct("categories", "category_id", "category_name")
    return (
        distinct_lines(db)
        .join(orders, "order_id")
        .join(products, "product_id")
        .join(categories, "category_id")
        .groupBy(
            "category_id",
            "category_name",
            F.year("order_date").alias("sales_year"),
            F.month("order_date").alias("sales_month"),
        )
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").cast("long").alias("units"),
            cents_or_zero(F.sum(line_value_nodiscount_null())).alias("revenue"),
        )
    )


def discount_impact(db: Tables) -> DataFrame:
    """Gross value, net value and discount given per month of non-cancelled orders."""
    orders = open_sales_orders(db).select("order_id", "order_date")
    lines = distinct_lines(db).filter(F.col("quantity").isNotNull() & F.col("unit_price").isNotNull())
    disc = F.coalesce(F.col("discount"), F.lit(0).cast("decimal(3,2)"))
    return (
        lines.join(orders, "order_id")
        .groupBy(F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(disc != 0, F.lit(1))).alias("discounted_lines"),
            F.sum(gross_value()).alias("gross"),
            F.sum(line_value_nodiscount_null()).alias("net"),
        )
        .select(
            "sales_year",
            "sales_month",
            "lines",
            "discounted_lines",
            cents_or_zero(F.col("gross")).alias("gross_amount"),
            cents_or_zero(F.col("net")).alias("net_amount"),
            cents_or_zero(F.col("gross") - F.col("net")).alias("discount_amount"),
        )
    )


def completed_order_values(db: Tables) -> DataFrame:
    """(order_id, customer_id, value): exact net value of each distinct 'Completed' order, null discount as 0."""
    orders = (
        db.distinct("sales_orders", "order_id", "customer_id", "status")
        .filter(F.col("status") == F.lit("Completed"))
        .select("order_id", "customer_id")
    )
    per_order = distinct_lines(db).groupBy("order_id").agg(F.sum(line_value_nodiscount_null()).alias("value"))
    return orders.join(per_order, "order_id", "left")


def city_sales(db: Tables) -> DataFrame:
    """Customers, completed orders and completed revenue per city and customer type."""
    customers = db.distinct("customer_feed", "customer_id", "city", "customer_type")
    per_customer = (
        completed_order_values(db)
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value"))
    )
    return (
        per_customer.join(customers, "customer_id")
        .groupBy("city", "customer_type")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("orders").cast("long").alias("orders"),
            cents_or_zero(F.sum("value")).alias("revenue"),
        )
    )


def top_products_by_revenue(db: Tables, top: int = 5) -> DataFrame:
    """The ``top`` products by net revenue in each month (ties by smaller product id)."""
    orders = open_sales_orders(db).select("order_id", "order_date")
    monthly = (
        distinct_lines(db)
        .filter(F.col("product_id").isNotNull())
        .join(orders, "order_id")
        .groupBy(F.year("order_date").alias("sales_year"), F.month("order_date").alias("sales_month"), "product_id")
        .agg(cents(F.sum(line_value_nodiscount_null())).alias("revenue"))
    )
    rank = F.row_number().over(
        Window.partitionBy("sales_year", "sales_month").orderBy(F.col("revenue").desc_nulls_last(), "product_id")
    )
    return (
        monthly.withColumn("rank", rank)
        .filter(F.col("rank") <= top)
        .select("sales_year", "sales_month", "rank", "product_id", "revenue")
    )
