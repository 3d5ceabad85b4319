"""The tables, reports and business functions exposed to SQL users.

``register_tables`` names the distinct rows of every table and the business
figures per product, customer and order, ``register_reports`` the five standard
reports, and ``register_functions`` creates SQL functions that look figures up in
those views.  Spark decorrelates such
subqueries into joins, so calling a function on every row of a table runs as
one join, not one lookup per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.functions.workdays import work_days_up_to
from shopfloor.operators import metrics, reports
from shopfloor.sources.schema import RAW_TABLES
from shopfloor.sources.tables import Tables

STANDARD_REPORTS = (
    "full_sales_report",
    "inventory_status",
    "product_production_costs",
    "customer_order_summary",
    "monthly_sales_stats",
)

# Bodies of the SQL functions; each reads the registered table views.
FUNCTION_DEFINITIONS = (
    """
    CREATE OR REPLACE TEMPORARY FUNCTION production_cost(pid BIGINT) RETURNS DECIMAL(10,2)
    COMMENT 'Material cost of one unit, rounded to cents; 0.00 without a usable bill of materials'
    RETURN coalesce((SELECT max(f.production_cost) FROM production_costs f WHERE f.product_id = pid), 0)
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION production_time(pid BIGINT, quantity INT) RETURNS DECIMAL(10,1)
    COMMENT 'Quantity over production capacity to one place; 0.0 for unknown products or zero capacity'
    RETURN CASE
      WHEN coalesce((SELECT max(p.production_capacity) FROM products p WHERE p.product_id = pid), 0) = 0
        THEN CAST(0 AS DECIMAL(10,1))
      WHEN quantity IS NULL THEN CAST(NULL AS DECIMAL(10,1))
      ELSE CAST(round(CAST(quantity AS DECIMAL(20,0))
                      / CAST((SELECT max(p.production_capacity) FROM products p WHERE p.product_id = pid) AS DECIMAL(20,0)),
                      1) AS DECIMAL(10,1))
    END
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION customer_value(cid BIGINT) RETURNS DECIMAL(18,2)
    COMMENT 'Net revenue of the customer''s completed orders; 0.00 when none'
    RETURN coalesce((SELECT max(f.customer_value) FROM customer_values f WHERE f.customer_id = cid), 0)
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION work_days_up_to(on_day DATE) RETURNS BIGINT
    COMMENT 'Number of calendar work days on or before on_day'
    RETURN coalesce(
      (SELECT max(c.k) FROM calendar_positions c WHERE c.day = on_day),
      CASE WHEN on_day < (SELECT min(c.day) FROM calendar_positions c) THEN 0
           ELSE (SELECT max(c.k) FROM calendar_positions c) END)
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION nth_work_day(n BIGINT) RETURNS DATE
    COMMENT 'The n-th work day of the calendar, null beyond its end'
    RETURN (SELECT max(w.work_date) FROM work_day_rank w WHERE w.work_rank = n)
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION completion_date(start DATE, days INT) RETURNS DATE
    COMMENT 'The days-th work day after start; start plus days calendar days when the calendar has none'
    RETURN coalesce(
      CASE WHEN days >= 1 THEN nth_work_day(work_days_up_to(start) + days) END,
      date_add(start, days))
    """,
    """
    CREATE OR REPLACE TEMPORARY FUNCTION order_progress(cid BIGINT)
    RETURNS TABLE (order_id BIGINT, product_name STRING, order_date TIMESTAMP_NTZ, required_date TIMESTAMP_NTZ,
                   days_remaining INT, status STRING, message STRING)
    COMMENT 'Progress of every order line of one customer, as of today'
    RETURN
      SELECT f.order_id, f.product_name, f.order_date, f.required_date, f.days_remaining, f.status, f.message
      FROM order_progress_lines f WHERE f.customer_id = cid
    """,
)


def register_tables(db: Tables) -> None:
    """Temp views of the distinct rows of every table, the business figures, and two calendar lookups.

    ``work_day_rank`` numbers the work days in order and ``calendar_positions``
    holds, for every date of the calendar's span, the number of work days up
    to it.  Both are windows over the calendar alone (one row per date, so
    bounded by its span), and both are read through equality lookups.
    """
    for name in RAW_TABLES:
        db.distinct(name).createOrReplaceTempView(name)
    metrics.production_cost(db).createOrReplaceTempView("production_costs")
    metrics.customer_value(db).createOrReplaceTempView("customer_values")
    metrics.order_progress(db, as_of=None).createOrReplaceTempView("order_progress_lines")
    work_days_up_to(db.distinct("production_calendar")).createOrReplaceTempView("calendar_positions")
    db.spark.sql(
        "CREATE OR REPLACE TEMPORARY VIEW work_day_rank AS "
        "SELECT calendar_date AS work_date, row_number() OVER (ORDER BY calendar_date) AS work_rank "
        "FROM (SELECT DISTINCT calendar_date FROM production_calendar WHERE is_work_day)"
    )


def report_frames(db: Tables) -> dict[str, DataFrame]:
    return {name: getattr(reports, name)(db) for name in STANDARD_REPORTS}


def register_reports(frames: dict[str, DataFrame]) -> None:
    for name, df in frames.items():
        df.createOrReplaceTempView(name)


def register_functions(spark: SparkSession) -> None:
    for statement in FUNCTION_DEFINITIONS:
        spark.sql(statement)


PLAN_FUNCTIONS_QUERY = """
SELECT pl.plan_id, pl.product_id, pl.batch_size,
       production_cost(pl.product_id) AS unit_cost,
       production_time(pl.product_id, pl.batch_size) AS production_time,
       pl.start_date,
       completion_date(pl.start_date, datediff(pl.out_date, pl.start_date)) AS completion_date
FROM production_plan pl
"""
