"""Runnable jobs over a folder of tables.

Every job takes ``(spark, root)`` where ``root`` holds one Parquet file per
table, and returns its result as a DataFrame.  Jobs whose purpose is to
change or publish tables also write them, under a fresh folder below the
cluster's shared checkpoint folder (see :mod:`shopfloor.session`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.functions import catalog
from shopfloor.operators import analytics, changes, customers, intake, metrics, models, payments, planning, purchasing, quality, reports
from shopfloor.plans import production
from shopfloor.session import run_dir
from shopfloor.sources import calendar, generate, ingest
from shopfloor.sources.schema import RAW_TABLES
from shopfloor.sources.snapshot import Snapshots, new_version
from shopfloor.sources.tables import Tables


def _db(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Reports


def full_sales_report(spark: SparkSession, root: str) -> DataFrame:
    return reports.full_sales_report(_db(spark, root))


def inventory_status(spark: SparkSession, root: str) -> DataFrame:
    return reports.inventory_status(_db(spark, root))


def inventory_status_fractional(spark: SparkSession, root: str) -> DataFrame:
    return reports.inventory_status(_db(spark, root), fractional=True)


def product_production_costs(spark: SparkSession, root: str) -> DataFrame:
    return reports.product_production_costs(_db(spark, root))


def customer_order_summary(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_order_summary(_db(spark, root))


def customer_order_summary_distinct(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_order_summary(_db(spark, root), distinct_orders=True)


def monthly_sales_stats(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_sales_stats(_db(spark, root))


def category_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.category_monthly_revenue(_db(spark, root))


def discount_impact(spark: SparkSession, root: str) -> DataFrame:
    return reports.discount_impact(_db(spark, root))


def city_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.city_sales(_db(spark, root))


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_products_by_revenue(_db(spark, root))


# Business functions


def production_cost(spark: SparkSession, root: str) -> DataFrame:
    return metrics.production_cost(_db(spark, root))


def estimate_production_time(spark: SparkSession, root: str) -> DataFrame:
    return metrics.estimate_production_time(_db(spark, root))


def customer_value(spark: SparkSession, root: str) -> DataFrame:
    return metrics.customer_value(_db(spark, root))


def top_customers_by_value(spark: SparkSession, root: str) -> DataFrame:
    return metrics.top_customers_by_value(_db(spark, root))


def order_progress(spark: SparkSession, root: str) -> DataFrame:
    return metrics.order_progress(_db(spark, root))


def completion_date(spark: SparkSession, root: str) -> DataFrame:
    return metrics.completion_date(_db(spark, root))


def overdue_orders(spark: SparkSession, root: str) -> DataFrame:
    return metrics.overdue_orders(_db(spark, root))


def order_totals(spark: SparkSession, root: str) -> DataFrame:
    return metrics.order_totals(_db(spark, root))


def batch_cost(spark: SparkSession, root: str) -> DataFrame:
    return metrics.batch_cost(_db(spark, root))


# Change application


def _out(spark: SparkSession, job: str) -> str:
    return run_dir(spark, job)


def apply_plan_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return production.apply_plan_changes(_db(spark, root), out or _out(spark, "apply_plan_changes"))


def start_plans_in_sequence(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return production.start_plans_in_sequence(_db(spark, root), out or _out(spark, "start_plans_in_sequence"))


def plan_status_transitions(spark: SparkSession, root: str) -> DataFrame:
    return changes.status_transitions(changes.plan_changes(_db(spark, root)))


def component_shortages(spark: SparkSession, root: str) -> DataFrame:
    return changes.component_shortages(_db(spark, root))


def component_shortages_cumulative(spark: SparkSession, root: str) -> DataFrame:
    return changes.component_shortages_cumulative(_db(spark, root))


def start_production(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply all batch starts as one change set; publish new components only when accepted.

    A rejected set is written with its blocking reasons and shortages.
    """
    db = _db(spark, root)
    out = out or _out(spark, "start_production")
    starts = changes.plan_changes(db).filter(changes.is_start())
    blockers = changes.start_blockers(starts, db)
    accepted = blockers.isEmpty()
    result = changes.consume_components(db, starts, accepted)
    snapshots = Snapshots(spark, out)
    if accepted:
        full = db.distinct("components").join(result.select("component_id", "units_after"), "component_id")
        new_components = full.withColumn("units_in_stock", F.col("units_after")).drop("units_after")
        version = snapshots.publish({"components": new_components, "start_result": result}, note="starts accepted")
    else:
        version = snapshots.publish(
            {
                "start_result": result,
                "rejected_changes": starts.join(blockers.filter(F.col("reason") == "null_batch_size").select(
                    F.col("key").cast("long").alias("change_id"), F.lit(True).alias("null_batch_size")
                ), "change_id", "left"),
                "rejected_shortages": changes.component_shortages_cumulative(db, starts),
            },
            note="starts rejected",
        )
    return snapshots.read("start_result", version)


def complete_production(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply all batch completions as one change set; publish new products only when accepted."""
    db = _db(spark, root)
    out = out or _out(spark, "complete_production")
    completions = changes.plan_changes(db).filter(changes.is_completion())
    accepted = changes.complete_blockers(completions).isEmpty()
    result = changes.add_completed_output(db, completions, accepted)
    snapshots = Snapshots(spark, out)
    tables = {"complete_result": result}
    if accepted:
        full = db.distinct("products").join(result.select("product_id", "units_after"), "product_id")
        tables["products"] = full.withColumn("units_in_stock", F.col("units_after")).drop("units_after")
    else:
        tables["rejected_changes"] = completions.filter(F.col("batch_size").isNull())
    version = snapshots.publish(tables, note="completions " + ("accepted" if accepted else "rejected"))
    return snapshots.read("complete_result", version)


def apply_order_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Insert the order lines as one change set, priced where unpriced, and lower product stock.

    The new lines and the new products table are published together.
    """
    db = _db(spark, root)
    out = out or _out(spark, "apply_order_lines")
    lines = changes.price_new_lines(db, db.distinct("order_details"))
    result = changes.reduce_product_stock(db, lines)
    products = db.distinct("products").join(result.select("product_id", "units_after"), "product_id")
    new_products = products.withColumn("units_in_stock", F.col("units_after")).drop("units_after")
    snapshots = Snapshots(spark, out)
    version = snapshots.publish({"order_details": lines, "products": new_products, "stock_change": result})
    return snapshots.read("stock_change", version)


def _advance(spark: SparkSession, root: str, only_pending: bool, job: str, out: str | None) -> DataFrame:
    db = _db(spark, root)
    out = out or _out(spark, job)
    result = changes.advance_paid_orders(db, only_pending=only_pending)
    snapshots = Snapshots(spark, out)
    version = new_version()
    written = snapshots.stage("status_change", result, version)
    new_orders = db.distinct("sales_orders").join(written.select("order_id", "status_after"), "order_id")
    snapshots.stage("sales_orders", new_orders.withColumn("status", F.col("status_after")).drop("status_after"), version)
    snapshots.commit(version, ["status_change", "sales_orders"], note="paid orders advanced")
    return written


def advance_paid_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _advance(spark, root, False, "advance_paid_orders", out)


def advance_paid_orders_pending_only(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _advance(spark, root, True, "advance_paid_orders_pending_only", out)


def upsert_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the payment feed into the payments table at ``out`` (created when absent).

    Events already merged are skipped by event id, so replaying the same feed
    changes nothing; a newer event replaces an order's current state.
    """
    db = _db(spark, root)
    out = out or _out(spark, "upsert_payments")
    return payment_ledger_merge(spark, out, db.distinct("payment_feed"))


def payment_ledger_merge(spark: SparkSession, out: str, events: DataFrame) -> DataFrame:
    snapshots = Snapshots(spark, out)
    latest = snapshots.latest_version()
    if latest is None:
        state = spark.createDataFrame([], PAYMENT_STATE_SCHEMA)
        seen = spark.createDataFrame([], "payment_event_id long")
    else:
        state = snapshots.read("payment_state", latest)
        seen = snapshots.read("merged_events", latest)
    new_events = events.join(seen, "payment_event_id", "left_anti")
    merged = changes.merge_payment_state(state, new_events)
    version = snapshots.publish(
        {
            "payment_state": merged,
            "merged_events": seen.unionByName(new_events.select("payment_event_id")),
        },
        note="payments",
    )
    return snapshots.read("payment_state", version).drop("payment_event_id")


PAYMENT_STATE_SCHEMA = (
    "order_id long, payment_status string, payment_method string, changed_at timestamp_ntz, "
    "payment_event_id long, events long"
)


def order_payment_status(spark: SparkSession, root: str) -> DataFrame:
    return payments.order_payment_status(_db(spark, root))


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_reconciliation(_db(spark, root))


def payment_delay_stats(spark: SparkSession, root: str) -> DataFrame:
    return payments.payment_delay_stats(_db(spark, root))


def settle_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Settle every order, and write the receipts that name no known order to a table of their own."""
    db = _db(spark, root)
    Snapshots(spark, out or _out(spark, "settle_orders")).publish({"unmatched_receipts": payments.unmatched_receipts(db)})
    return payments.settle_orders(db)


def receivables_ageing(spark: SparkSession, root: str) -> DataFrame:
    return payments.receivables_ageing(_db(spark, root))


# Integrity rules


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_db(spark, root))


def check_positive(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_positive(_db(spark, root))


def check_domains(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_domains(_db(spark, root))


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_primary_keys(_db(spark, root))


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_foreign_keys(_db(spark, root))


def check_reservation_lines(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_reservation_lines(_db(spark, root))


def check_type_bounds(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_type_bounds(_db(spark, root))


def check_customer_subtypes(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_customer_subtypes(_db(spark, root))


def validate_all(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every violation, and publish the distinct tables only when no hard rule is broken.

    Returns violation counts per (table_name, rule); the gate decision is
    written as the ``gate`` table.
    """
    db = _db(spark, root)
    out = (out or _out(spark, "validate_all")).rstrip("/")
    violations_path = f"{out}/violations"
    quality.all_violations(db).write.mode("overwrite").parquet(violations_path)
    violations = spark.read.parquet(violations_path)
    counts = quality.violation_counts(violations)
    blocked = not counts.filter(F.col("hard")).isEmpty()
    if not blocked:
        Snapshots(spark, f"{out}/snapshot").publish({name: db.distinct(name) for name in RAW_TABLES}, note="validated")
    spark.createDataFrame([(not blocked,)], "published boolean").write.mode("overwrite").parquet(f"{out}/gate")
    return counts


def clean_order_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean order lines as a table and the rest to a quarantine with their reasons."""
    db = _db(spark, root)
    out = (out or _out(spark, "clean_order_lines")).rstrip("/")
    problems_path = f"{out}/line_checks"
    quality.line_problems(db).write.mode("overwrite").parquet(problems_path)
    checked = spark.read.parquet(problems_path)
    checked.filter(F.size("reasons") > 0).write.mode("overwrite").parquet(f"{out}/quarantine")
    checked.filter(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


# Ingestion


def ingest_raw_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return ingest.ingest_raw_tables(spark, root, out or _out(spark, "ingest_raw_tables"))


def register_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return ingest.register_customers(spark, root, out or _out(spark, "register_customers"))


# Planning


def allocate_orders(spark: SparkSession, root: str) -> DataFrame:
    return planning.allocation(_db(spark, root))


def buildable_quantity(spark: SparkSession, root: str) -> DataFrame:
    return planning.buildable_quantity(_db(spark, root))


def plan_production_batches(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Re-plan every 'Planned' batch and write the planned batches to the production_plan table."""
    db = _db(spark, root)
    planned = planning.plan_production_batches(db)
    snapshots = Snapshots(spark, out or _out(spark, "plan_production_batches"))
    version = new_version()
    written = snapshots.stage("planned_batches", planned, version)
    others = db.distinct("production_plan").join(written.select("plan_id"), "plan_id", "left_anti")
    replanned = db.distinct("production_plan").join(written.select("plan_id", "out_date"), "plan_id").drop(
        "out_date"
    )
    new_plan = others.unionByName(
        replanned.join(written.select("plan_id", "out_date"), "plan_id").select(*others.columns)
    )
    snapshots.stage("production_plan", new_plan, version)
    snapshots.commit(version, ["planned_batches", "production_plan"], note="batches re-planned")
    return written


def reserve_production(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Reserve batch output for pending lines and append the reservations to production_orders."""
    db = _db(spark, root)
    snapshots = Snapshots(spark, out or _out(spark, "reserve_production"))
    version = new_version()
    written = snapshots.stage("new_reservations", planning.reserve_production(db), version)
    snapshots.stage("production_orders", db["production_orders"].unionByName(written), version)
    snapshots.commit(version, ["new_reservations", "production_orders"], note="reservations appended")
    return written


def apply_bulk_discount(spark: SparkSession, root: str) -> DataFrame:
    return planning.apply_bulk_discount(_db(spark, root))


def material_requirements(spark: SparkSession, root: str) -> DataFrame:
    return planning.material_requirements(_db(spark, root))


def late_reservations(spark: SparkSession, root: str) -> DataFrame:
    return planning.late_reservations(_db(spark, root))


def available_to_promise(spark: SparkSession, root: str) -> DataFrame:
    return planning.available_to_promise(_db(spark, root))


def schedule_plans_by_capacity(spark: SparkSession, root: str) -> DataFrame:
    return planning.schedule_plans_by_capacity(_db(spark, root))


def inventory_valuation(spark: SparkSession, root: str) -> DataFrame:
    return planning.inventory_valuation(_db(spark, root))


def daily_production_load(spark: SparkSession, root: str) -> DataFrame:
    return planning.daily_production_load(_db(spark, root))


def realised_margin(spark: SparkSession, root: str) -> DataFrame:
    return planning.realised_margin(_db(spark, root))


def schedule_adherence(spark: SparkSession, root: str) -> DataFrame:
    return metrics.schedule_adherence(_db(spark, root))


def record_batch_costs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Cost every complete batch and write production_plan with these costs and the batches marked 'Completed'.

    A cost that the table's column can't hold is null there; batch_costs, published beside it, has it in full.
    """
    db = _db(spark, root)
    snapshots = Snapshots(spark, out or _out(spark, "record_batch_costs"))
    version = new_version()
    written = snapshots.stage("batch_costs", metrics.record_batch_costs(db), version)
    plans = db["production_plan"]
    costs = written.select("plan_id", F.col("actual_production_cost").alias("_cost"), F.lit("Completed").alias("_status"))
    updated = (
        plans.join(costs, "plan_id", "left")
        .withColumn("actual_production_cost", F.coalesce("_cost", "actual_production_cost").try_cast(plans.schema["actual_production_cost"].dataType))
        .withColumn("status", F.coalesce("_status", "status"))
    )
    snapshots.stage("production_plan", updated.select(plans.columns), version)
    snapshots.commit(version, ["batch_costs", "production_plan"], note="batch costs recorded")
    return written


def take_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Take in the pending orders and publish every table that this changes together."""
    db = _db(spark, root)
    snapshots = Snapshots(spark, out or _out(spark, "take_orders"))
    version = new_version()
    lines = snapshots.stage("order_intake", intake.take_orders(db), version)
    stock = changes.reduce_product_stock(db, lines).select("product_id", "units_after")
    tables = {
        "order_details": intake.priced_lines(db),
        "products": db["products"].join(stock, "product_id").withColumn("units_in_stock", F.col("units_after")).drop("units_after"),
        "production_plan": db["production_plan"].unionByName(intake.new_batches(db, lines)),
        "production_orders": db["production_orders"].unionByName(intake.new_reservations(db, lines)),
        "unknown_product_lines": intake.unknown_product_lines(db),
    }
    snapshots.stage_all(tables, version)
    snapshots.commit(version, ["order_intake", *tables], note="orders taken")
    return lines


def promise_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Ready date of every pending order, from the same lines, reservations and new batches as ``take_orders``."""
    db = _db(spark, root)
    path = _out(spark, "promise_order_dates")
    intake.take_orders(db).write.parquet(path)
    lines = spark.read.parquet(path)
    return intake.promise_order_dates(db, lines, intake.new_batches(db, lines), intake.new_reservations(db, lines))


def supplier_lead_times(spark: SparkSession, root: str) -> DataFrame:
    return purchasing.supplier_lead_times(_db(spark, root))


def plan_component_purchases(spark: SparkSession, root: str) -> DataFrame:
    return purchasing.plan_component_purchases(_db(spark, root))


# Analytics and models


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    return analytics.bought_together(_db(spark, root))


def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_customers_monthly(_db(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_order_value_quantiles(_db(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_top_products(_db(spark, root))


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.customer_cohorts(_db(spark, root))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return analytics.demand_forecast(_db(spark, root))


def cancellation_risk(spark: SparkSession, root: str) -> DataFrame:
    return models.cancellation_risk(_db(spark, root))


def payment_delay_model(spark: SparkSession, root: str) -> DataFrame:
    return models.payment_delay_model(_db(spark, root))


def merge_duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.merge_duplicate_customers(_db(spark, root))


# Table builders and the SQL surface

CALENDAR_START = dt.date(2022, 12, 1)
CALENDAR_END = dt.date(2026, 12, 31)


def build_calendar(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the plant calendar with the holidays of the current one and write the production_calendar table."""
    db = _db(spark, root)
    frame = calendar.build_calendar(
        spark, CALENDAR_START, CALENDAR_END, calendar.holidays_from(db.distinct("production_calendar"))
    )
    snapshots = Snapshots(spark, out or _out(spark, "build_calendar"))
    version = snapshots.publish({"production_calendar": frame}, note="calendar built")
    return snapshots.read("production_calendar", version)


def generate_demo_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Generate 100,000 demo orders over the catalogue and write every table they touch."""
    tables = generate.generate_demo_orders(spark, _db(spark, root).distinct("products"))
    snapshots = Snapshots(spark, out or _out(spark, "generate_demo_orders"))
    version = snapshots.publish(tables, note="demo orders")
    return snapshots.read("demo_orders", version)


def publish_sales_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the five standard reports as tables, register them and the tables as SQL views.

    Returns one row per report with its name and row count.
    """
    db = _db(spark, root)
    snapshots = Snapshots(spark, out or _out(spark, "publish_sales_reports"))
    version = snapshots.publish(catalog.report_frames(db), note="standard reports")
    catalog.register_tables(db)
    written = {name: snapshots.read(name, version) for name in catalog.STANDARD_REPORTS}
    catalog.register_reports(written)
    rows = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(rows, "report_name string, row_count long")


def sql_functions(spark: SparkSession, root: str) -> DataFrame:
    """Register the SQL functions and apply the scalar ones to every production plan."""
    catalog.register_tables(_db(spark, root))
    catalog.register_functions(spark)
    return spark.sql(catalog.PLAN_FUNCTIONS_QUERY)
