"""Physical plans of the read-only queries: no Cartesian products, nested-loop joins or Python evaluation."""

import contextlib
import io

import pytest

from shopfloor.plans import jobs

READ_ONLY = [
    "full_sales_report",
    "inventory_status",
    "inventory_status_fractional",
    "product_production_costs",
    "customer_order_summary",
    "customer_order_summary_distinct",
    "monthly_sales_stats",
    "category_monthly_revenue",
    "discount_impact",
    "city_sales",
    "top_products_by_revenue",
    "production_cost",
    "estimate_production_time",
    "customer_value",
    "top_customers_by_value",
    "order_progress",
    "completion_date",
    "overdue_orders",
    "order_totals",
    "batch_cost",
    "plan_status_transitions",
    "component_shortages",
    "component_shortages_cumulative",
    "order_payment_status",
    "payment_reconciliation",
    "payment_delay_stats",
    "check_not_null",
    "check_positive",
    "check_domains",
    "check_primary_keys",
    "check_foreign_keys",
    "check_reservation_lines",
    "check_type_bounds",
    "check_customer_subtypes",
    "allocate_orders",
    "buildable_quantity",
    "apply_bulk_discount",
    "material_requirements",
    "late_reservations",
    "available_to_promise",
    "schedule_plans_by_capacity",
    "inventory_valuation",
    "daily_production_load",
    "realised_margin",
    "approx_distinct_customers_monthly",
    "approx_order_value_quantiles",
    "approx_top_products",
    "demand_forecast",
    "customer_cohorts",
    "sql_functions",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def physical_plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="formatted")
    return buffer.getvalue()


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_has_no_pairwise_or_python_operator(spark, data_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, str(data_dir / "sf0.001")))
    for operator in FORBIDDEN:
        assert operator not in plan, operator


def test_scans_read_only_needed_columns(spark, data_dir):
    plan = physical_plan(jobs.overdue_orders(spark, str(data_dir / "sf0.001")))
    assert "PushedFilters: [IsNotNull(required_date)" in plan or "IsNotNull(required_date)" in plan
    plan = physical_plan(jobs.estimate_production_time(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<product_id:bigint,production_capacity:int>" in plan
    plan = physical_plan(jobs.customer_order_summary(spark, str(data_dir / "sf0.001")))
    customer_scan = [line for line in plan.splitlines() if "ReadSchema: struct<customer_id:bigint,customer_type" in line]
    assert customer_scan and all("email" not in line and "registered_at" not in line for line in customer_scan)
    plan = physical_plan(jobs.monthly_sales_stats(spark, str(data_dir / "sf0.001")))
    assert "ReadSchema: struct<order_id:bigint,order_date:timestamp_ntz,status:string>" in plan


def test_lines_are_summed_per_order_without_another_shuffle(spark, data_dir):
    plan = physical_plan(jobs.order_totals(spark, str(data_dir / "sf0.001")))
    shuffles = [line for line in plan.splitlines() if line.strip().startswith("Arguments: hashpartitioning")]
    # One shuffle per table, made by the de-duplication; the per-order sum and the join reuse them.
    assert len(shuffles) == 2
    assert all("hashpartitioning(order_id" in line and "REPARTITION_BY_COL" in line for line in shuffles)
