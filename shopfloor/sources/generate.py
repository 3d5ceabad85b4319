"""Demo orders over the real catalogue, generated as one distributed job.

Order ``i`` (0-based) gets customer and order id ``i + 1``.  Every third
customer is a company, every fifth order is completed and paid (the others
pending), and every tenth order also gets a three-day planned batch and a
reservation of its output.  Each order has one line of a product drawn from
the priced products, with quantity 1 to 10 at the list price and no
discount.  Draws are hashes of (seed, i), so the same seed gives the same
rows on any cluster and after any task retry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions.indexing import dense_index

DEMO_ORDER_DATE = dt.datetime(2026, 1, 1)
DEMO_CITIES = ("Warszawa", "Kraków")
DEMO_PAYMENT_METHOD = "BLIK"


def _draw(seed: int, i: Column, salt: str, modulus: Column | int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), i, F.lit(salt)), modulus if isinstance(modulus, Column) else F.lit(modulus))


def generate_demo_orders(
    spark: SparkSession, products: DataFrame, n: int = 100_000, seed: int = 0, as_of: dt.datetime = DEMO_ORDER_DATE
) -> dict[str, DataFrame]:
    """Customers, subtypes, orders, lines, payments, batches and reservations for ``n`` demo orders."""
    priced = dense_index(
        products.filter(F.col("unit_price").isNotNull()).select("product_id", "unit_price").distinct(), "product_id", "_pick"
    ).checkpoint()
    count = priced.count()
    if count == 0:
        raise ValueError("no priced product to draw from")
    i = F.col("id")
    base = spark.range(n).select(
        i.alias("i"),
        (i + 1).alias("order_id"),
        (i + 1).alias("customer_id"),
        F.when(i % 3 == 0, F.lit("Company")).otherwise(F.lit("Private")).alias("customer_type"),
        F.when(i % 5 == 0, F.lit("Completed")).otherwise(F.lit("Pending")).alias("status"),
        F.when(i % 5 == 0, F.lit("Paid")).otherwise(F.lit("Pending")).alias("payment_status"),
        F.lit(DEMO_PAYMENT_METHOD).alias("payment_method"),
        F.lit(as_of).cast("timestamp_ntz").alias("order_date"),
        F.lit(as_of + dt.timedelta(days=7)).cast("timestamp_ntz").alias("required_date"),
        _draw(seed, i, "product", count).alias("_pick"),
        (_draw(seed, i, "quantity", 10) + 1).cast("int").alias("quantity"),
        (i % 10 == 0).alias("has_batch"),
    )
    orders = base.join(F.broadcast(priced) if count <= 1_000_000 else priced, "_pick").select(
        "i",
        "order_id",
        "customer_id",
        "customer_type",
        "status",
        "payment_status",
        "payment_method",
        "order_date",
        "required_date",
        "product_id",
        "quantity",
        "unit_price",
        F.lit("0.00").cast("decimal(3,2)").alias("discount"),
        "has_batch",
    )
    city = F.when(F.col("i") % 2 == 0, F.lit(DEMO_CITIES[0])).otherwise(F.lit(DEMO_CITIES[1]))
    text_i = F.col("i").cast("string")
    customers = orders.select(
        "customer_id",
        "customer_type",
        F.concat(F.lit("ul. Demo "), text_i).alias("address"),
        city.alias("city"),
        F.lpad(F.pmod(F.col("i"), F.lit(100000)).cast("string"), 5, "0").alias("post_code"),
        F.concat(F.lit("customer"), text_i, F.lit("@example.com")).alias("email"),
        F.concat(F.lit("+48 600 "), F.lpad(text_i, 6, "0")).alias("phone"),
    )
    companies = orders.filter(F.col("customer_type") == "Company").select(
        "customer_id", F.concat(F.lit("Firma "), text_i).alias("company_name"), F.lit(None).cast("string").alias("nip")
    )
    private = orders.filter(F.col("customer_type") == "Private").select(
        "customer_id", F.concat(F.lit("Imie"), text_i).alias("first_name"), F.concat(F.lit("Nazwisko"), text_i).alias("last_name")
    )
    sales_orders = orders.select("order_id", "customer_id", "order_date", "required_date", "status")
    lines = orders.select("order_id", "product_id", "quantity", "unit_price", "discount")
    payments = orders.select(
        "order_id", "payment_status", "payment_method", F.col("order_date").alias("changed_at"), F.lit(1).cast("long").alias("events")
    )
    batched = orders.filter("has_batch").withColumn("plan_id", (F.floor(F.col("i") / 10) + 1).cast("long"))
    plans = batched.select(
        "plan_id",
        "product_id",
        F.to_date("order_date").alias("start_date"),
        F.date_add(F.to_date("order_date"), 3).alias("out_date"),
        F.col("quantity").alias("batch_size"),
        F.lit("Planned").alias("status"),
        F.lit(None).cast("decimal(10,2)").alias("actual_production_cost"),
    )
    reservations = batched.select(
        "order_id", "product_id", "plan_id", F.col("quantity").alias("reserved_quantity"), F.col("order_date").alias("reservation_date")
    )
    return {
        "demo_orders": orders.drop("i"),
        "customers": customers,
        "companies": companies,
        "private_customers": private,
        "sales_orders": sales_orders,
        "order_details": lines,
        "payments": payments,
        "production_plan": plans,
        "production_orders": reservations,
    }
