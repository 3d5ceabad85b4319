"""Hand-derived cases on a small catalogue and a few orders built by the test.

The rows are made up for the test, each for a case of its own: stock at and below the
reorder level, none and never counted; capacity 0 and beyond a batch; a component on two
lines of one bill of materials; half parts that end in half a cent; ties between limiting
components; a need below zero; a product without category and one without materials.
"""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest

from shopfloor.operators import changes, metrics, planning, quality, reports
from shopfloor.plans import jobs
from shopfloor.sources.schema import SCHEMAS
from shopfloor.sources.tables import Tables

T = dt.datetime
DAY = dt.date

CATALOGUE = {
    "categories": [(1, "Seating", None), (2, "Storage", None)],
    "components": [
        (11, "Slat", 0, D("3.15"), 65),
        (12, "Hinge", 0, D("0.45"), None),
        (13, "Felt pad", 0, D("1.01"), 20),
        (14, "Rope", 0, D("2.30"), 20),
    ],
    "products": [
        (1, "Folding stool", 1, D("79.90"), 10, 7, False),
        (2, "Coat rack", 2, D("64.00"), 9, 0, False),
        (3, "Crate", 2, D("15.50"), 0, 100, False),
        (4, "Step ladder", 1, D("120.00"), None, 40, False),
        (5, "Bird house", None, D("22.00"), 3, 6, True),
    ],
    "product_composition": [
        (21, 1, 11, D("6.00")),
        (22, 1, 13, D("0.50")),
        (23, 1, 13, D("1.50")),
        (24, 2, 12, D("3.00")),
        (25, 2, 11, D("1.50")),
        (26, 3, 13, D("2.00")),
        (27, 3, 14, D("2.00")),
        (28, 5, 14, D("-1.00")),
    ],
}

OFF_DAYS = {1, 6, 7, 13, 14}

ORDERS = {
    "customer_feed": [
        (1, "Company", None, "Gdańsk", None, "a@firma.pl", None, None, None, "Firma A", "PL123", T(2023, 1, 1)),
        (2, "Private", None, "Kraków", None, None, None, "Jan", "Nowak", None, None, T(2023, 1, 1)),
        (3, "Private", None, "Kraków", None, None, None, None, None, None, None, T(2023, 1, 1)),
    ],
    "sales_orders": [
        (1, 1, T(2024, 1, 10), T(2024, 1, 17), "Completed"),
        (2, 1, T(2024, 1, 20), T(2024, 1, 27), "Cancelled"),
        (3, 2, T(2024, 2, 1), T(2024, 2, 8, 0, 1), "In Production"),
        (4, 2, T(2024, 2, 5), T(2024, 2, 12), "Pending"),
    ],
    "order_details": [
        (1, 1, 4, D("79.90"), D("0.25")),
        (1, 3, 2, D("15.50"), None),
        (2, 4, 1, D("120.00"), D("0.00")),
        (3, 1, 3, D("79.90"), D("0.10")),
    ],
}


def write_tables(spark, tables: dict) -> str:
    root = tempfile.mkdtemp(prefix="run-cases-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{root}/{name}.parquet")
    return root


def calendar_rows():
    return [
        (DAY(2024, 1, d), DAY(2024, 1, d).strftime("%A"), d not in OFF_DAYS, None) for d in range(1, 15)
    ]


@pytest.fixture(scope="module")
def shop(spark):
    tables = dict(CATALOGUE)
    tables.update(ORDERS)
    tables["production_calendar"] = calendar_rows()
    return Tables(spark, write_tables(spark, tables))


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_inventory_status_whole_and_fractional_days(shop):
    whole = by_key(reports.inventory_status(shop), "product_id")
    fractional = by_key(reports.inventory_status(shop, fractional=True), "product_id")
    assert {p: (r.stock_status, r.days_to_produce_batch) for p, r in whole.items()} == {
        1: ("Available", D("7.0")),
        2: ("Low Stock - Reorder", None),
        3: ("Out of Stock", D("0.0")),
        4: ("Available", D("1.0")),
    }
    assert {p: r.days_to_produce_batch for p, r in fractional.items()} == {1: D("7.1"), 2: None, 3: D("0.5"), 4: D("1.3")}


def test_costs_and_buildable_quantity(shop):
    costs = by_key(reports.product_production_costs(shop), "product_id")
    assert {p: (r.total_material_cost, r.estimated_margin) for p, r in costs.items()} == {
        1: (D("20.92"), D("58.98")),
        2: (D("6.075"), D("57.925")),
        3: (D("6.62"), D("8.88")),
    }
    unit = by_key(metrics.production_cost(shop), "product_id")
    assert [unit[p].production_cost for p in range(1, 6)] == [D("20.92"), D("6.08"), D("6.62"), D("0.00"), D("-2.30")]
    build = by_key(planning.buildable_quantity(shop), "product_id")
    assert [(build[p].max_buildable, build[p].limiting_component_id) for p in range(1, 6)] == [
        (10, 11),
        (0, 12),
        (10, 13),
        (None, None),
        (None, None),
    ]


def test_production_time_for_nine_units(spark, shop):
    requests = spark.createDataFrame(
        [(p, p, 9) for p in range(1, 6)] + [(6, 99, 9), (7, 1, None)], "plan_id long, product_id long, batch_size int"
    )
    got = {r.plan_id: r.estimated_time for r in metrics.estimate_production_time(shop, requests).collect()}
    assert got == {1: D("1.3"), 2: D("0.0"), 3: D("0.1"), 4: D("0.2"), 5: D("1.5"), 6: D("0.0"), 7: None}


def test_sales_report_values(shop):
    values = sorted((r.total_row_value for r in reports.full_sales_report(shop).collect()), key=lambda v: (v is None, v))
    assert values == [D("120.0000"), D("215.7300"), D("239.7000"), None]


def test_customer_summary_counts_lines_or_orders(shop):
    lines = by_key(reports.customer_order_summary(shop), "customer_id")
    orders = by_key(reports.customer_order_summary(shop, distinct_orders=True), "customer_id")
    assert (lines[1].order_count, lines[1].total_spent, lines[1].avg_discount_pct) == (3, D("359.70"), D("12.50"))
    assert orders[1].order_count == 2
    assert (lines[2].order_count, lines[2].total_spent, lines[2].avg_discount_pct) == (2, D("215.73"), D("10.00"))
    assert (lines[3].order_count, lines[3].total_spent, lines[3].avg_discount_pct) == (0, D("0.00"), None)
    assert lines[3].customer_name is None
    assert lines[1].customer_name == "Firma A" and lines[2].customer_name == "Jan Nowak"


def test_monthly_sales_and_customer_value(shop):
    months = {(r.sales_year, r.sales_month): r for r in reports.monthly_sales_stats(shop).collect()}
    assert (months[(2024, 1)].total_orders, months[(2024, 1)].total_products_sold, months[(2024, 1)].total_revenue) == (
        1,
        6,
        D("239.70"),
    )
    assert (months[(2024, 2)].total_orders, months[(2024, 2)].total_revenue) == (1, D("215.73"))
    assert months[(2024, 1)].month_name == "January"
    value = by_key(metrics.customer_value(shop), "customer_id")
    assert [value[c].customer_value for c in (1, 2, 3)] == [D("270.70"), D("0.00"), D("0.00")]


def test_order_progress_for_one_customer(spark, shop):
    rows = metrics.order_progress(
        shop, as_of=T(2024, 2, 7, 23, 59), customers=spark.createDataFrame([(2,)], "customer_id long")
    ).collect()
    assert [(r.order_id, r.days_remaining, r.message) for r in rows] == [(3, 1, "Status nieznany")]


def test_completion_dates_and_fallbacks(spark, shop):
    requests = spark.createDataFrame(
        [
            (1, DAY(2024, 1, 5), 1),
            (2, DAY(2024, 1, 6), 1),
            (3, DAY(2024, 1, 1), 5),
            (4, DAY(2023, 12, 1), 1),
            (5, DAY(2024, 1, 11), 3),
            (6, DAY(2024, 1, 5), 0),
            (7, DAY(2024, 1, 5), -2),
            (8, None, 3),
        ],
        "plan_id long, start_date date, days_required int",
    )
    got = {r.plan_id: r.completion_date for r in metrics.completion_date(shop, requests).collect()}
    assert got == {
        1: DAY(2024, 1, 8),
        2: DAY(2024, 1, 8),
        3: DAY(2024, 1, 8),
        4: DAY(2024, 1, 2),
        5: DAY(2024, 1, 14),
        6: DAY(2024, 1, 5),
        7: DAY(2024, 1, 3),
        8: None,
    }


def _changes(spark, rows):
    return spark.createDataFrame(
        [(i + 1, i + 1, p, b, old, new, T(2024, 1, 2), T(2024, 1, 2)) for i, (p, b, old, new) in enumerate(rows)],
        SCHEMAS["plan_changes"],
    )


def test_shortages_per_batch_and_cumulative(spark, shop):
    starts = _changes(spark, [(1, 6, "Planned", "In Production"), (1, 6, "Planned", "In Production")])
    assert changes.component_shortages(shop, starts).isEmpty()
    cumulative = {r.component_id: r.shortfall for r in changes.component_shortages_cumulative(shop, starts).collect()}
    assert cumulative == {11: D("-7.00"), 13: D("-4.00")}


@pytest.mark.parametrize(
    "batch,after",
    [(5, {11: 35, 13: 10}), (10, {11: 5, 13: 0}), (11, None)],
)
def test_start_production_consumes_or_rejects(spark, shop, batch, after):
    starts = _changes(spark, [(1, batch, "Planned", "In Production")])
    accepted = changes.start_blockers(starts, shop).isEmpty()
    result = by_key(changes.consume_components(shop, starts, accepted), "component_id")
    if after is None:
        assert not accepted
        assert all(r.units_after == r.units_before for r in result.values())
    else:
        assert accepted
        assert {c: result[c].units_after for c in after} == after
        assert result[14].units_after == 20


def test_null_old_status_completes_but_does_not_start(spark, shop):
    feed = _changes(spark, [(2, 10, None, "Completed"), (1, 10, None, "In Production")])
    got = {r.transition for r in changes.status_transitions(feed).collect()}
    assert got == {"complete"}
    after = by_key(changes.add_completed_output(shop, feed.filter(changes.is_completion()), True), "product_id")
    assert after[2].units_after == 19


def test_order_lines_lower_stock_without_floor(shop):
    after = by_key(changes.reduce_product_stock(shop, shop.distinct("order_details")), "product_id")
    assert {p: after[p].units_after for p in (1, 3, 4)} == {1: 3, 3: -2, 4: None}


def test_paid_updates_advance_orders(spark, shop):
    # Made-up payment events: each order is first inserted as unpaid, then updated to paid.
    events = spark.createDataFrame(
        [
            (1, 2, "Unpaid", "Card", T(2024, 1, 20), T(2024, 1, 20)),
            (2, 2, "Paid", "Card", T(2024, 1, 21), T(2024, 1, 21)),
            (3, 4, "Unpaid", "Card", T(2024, 2, 5), T(2024, 2, 5)),
            (4, 4, "Paid", "Card", T(2024, 2, 6), T(2024, 2, 6)),
            (5, 3, "Paid", "Card", T(2024, 2, 1), T(2024, 2, 1)),
        ],
        SCHEMAS["payment_feed"],
    )
    anyway = by_key(changes.advance_paid_orders(shop, events), "order_id")
    pending = by_key(changes.advance_paid_orders(shop, events, only_pending=True), "order_id")
    assert {o: anyway[o].status_after for o in (1, 2, 3, 4)} == {
        1: "Completed",
        2: "In Production",
        3: "In Production",
        4: "In Production",
    }
    assert {o: pending[o].status_after for o in (2, 4)} == {2: "Cancelled", 4: "In Production"}


def test_customer_without_subtype_is_reported(shop):
    rows = {(r.customer_id, r.rule) for r in quality.check_customer_subtypes(shop).collect()}
    assert rows == {(3, "missing_subtype")}


def test_validate_all_counts_every_check(spark, shop):
    counts = by_key(jobs.validate_all(spark, shop.root).withColumn("key", jobs.F.concat_ws("/", "table_name", "rule")), "key")
    assert counts["customer_feed/missing_subtype"].hard is False
    assert all(r.hard is False for r in counts.values())
