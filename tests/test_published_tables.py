"""What the writing jobs publish: declared columns, rows that follow from the returned result, and closed gates."""

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shopfloor.functions import catalog, scan
from shopfloor.operators import metrics, planning
from shopfloor.plans import jobs
from shopfloor.sources.schema import SCHEMAS
from shopfloor.sources.snapshot import Snapshots
from shopfloor.sources.tables import Tables
from shopfloor.streaming import upserts
from tests.test_cases import CATALOGUE, ORDERS, write_tables

PUBLISHED = [
    ("complete_production", "products", "product_id", "units_in_stock", "units_after"),
    ("apply_order_lines", "products", "product_id", "units_in_stock", "units_after"),
    ("start_production", "components", "component_id", "units_in_stock", "units_after"),
    ("advance_paid_orders", "sales_orders", "order_id", "status", "status_after"),
    ("advance_paid_orders_pending_only", "sales_orders", "order_id", "status", "status_after"),
    ("record_batch_costs", "production_plan", "plan_id", "actual_production_cost", "actual_production_cost"),
]


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="run-published-")


@pytest.mark.parametrize("job,table,key,column,result_column", PUBLISHED)
def test_published_tables_have_the_declared_columns_and_the_new_values(spark, data_dir, job, table, key, column, result_column):
    root, out = str(data_dir / "sf0.001"), new_folder()
    result = {r[key]: r[result_column] for r in getattr(jobs, job)(spark, root, out).collect()}
    snapshots = Snapshots(spark, out)
    if table not in {r.table_name for r in snapshots.manifests().collect()}:
        assert job == "start_production" and snapshots.read("rejected_changes").count() > 0
        return
    path = snapshots.table_path(table, snapshots.latest_version())
    declared = spark.read.schema(SCHEMAS[table]).parquet(path)
    assert {f.name: f.dataType for f in spark.read.parquet(path)[SCHEMAS[table].fieldNames()].schema} == {f.name: f.dataType for f in SCHEMAS[table]}
    before = Tables(spark, root).distinct(table)
    after = {r[key]: r[column] for r in declared.collect()}
    assert declared.count() == before.count()
    assert after == {r[key]: result.get(r[key], r[column]) for r in before.collect()}
    rest = [c for c in before.columns if c not in (column, "status")]
    assert before.select(rest).exceptAll(declared.select(rest)).isEmpty()


def test_costs_too_large_for_the_table_are_published_beside_it(spark):
    batches = [(1, 1, dt.date(2024, 1, 2), dt.date(2024, 1, 9), 2_000_000_000, "Completed", None)]
    root, out = write_tables(spark, CATALOGUE | {"production_plan": batches}), new_folder()
    (row,) = jobs.record_batch_costs(spark, root, out).collect()
    assert row.actual_production_cost == 2_000_000_000 * D("20.92")
    assert Snapshots(spark, out).read("production_plan").first().actual_production_cost is None


def test_broken_hard_rules_close_the_gate(spark):
    broken = {"products": [*CATALOGUE["products"], (5, "Nesting box", 9, D("-2.00"), 3, 6, True)]}
    root, out = write_tables(spark, CATALOGUE | ORDERS | broken), new_folder()
    counts = {(r.table_name, r.rule): (r.violations, r.hard) for r in jobs.validate_all(spark, root, out).collect()}
    assert counts[("products", "duplicate_key")] == (1, True)
    assert counts[("products", "foreign_key:category_id")] == (1, True)
    written = spark.read.parquet(f"{out}/violations")
    assert written.filter("table_name = 'products' and rule = 'duplicate_key'").first().row_key == "5"
    assert spark.read.parquet(f"{out}/gate").first().published is False
    assert Snapshots(spark, f"{out}/snapshot").latest_version() is None


def test_days_left_follow_the_clock(spark, data_dir):
    db = Tables(spark, str(data_dir / "sf0.001"))
    catalog.register_tables(db)
    catalog.register_functions(spark)
    lines = spark.sql("SELECT f.*, current_date() AS today FROM order_progress(1) f").collect()
    for r in lines:
        closed = r.status in ("Cancelled", "Completed") or r.required_date is None
        assert r.days_remaining == (None if closed else (r.required_date.date() - r.today).days)
    assert any(r.days_remaining is not None for r in lines)
    plan = metrics.order_progress(db, as_of=None)._jdf.queryExecution().analyzed().toString()
    assert "current_date(" in plan


def test_undated_lines_of_a_product_fill_many_buckets_and_keep_their_order(spark):
    n = 5 * scan.IDS_IN_BUCKET
    orders = spark.range(n).select(
        F.col("id").alias("order_id"),
        F.lit(1).cast("long").alias("customer_id"),
        F.when(F.col("id") % 1000 == 0, F.lit(dt.datetime(2024, 1, 1))).cast("timestamp_ntz").alias("order_date"),
        F.lit(None).cast("timestamp_ntz").alias("required_date"),
        F.lit("Pending").alias("status"),
    )
    assert orders.select(scan.hour_bucket(F.col("order_date"), F.col("order_id"))).distinct().count() == 6
    lines = orders.select("order_id", F.lit(1).cast("long").alias("product_id"), F.lit(1).alias("quantity"), F.lit(None).cast("decimal(10,2)").alias("unit_price"), F.lit(None).cast("decimal(3,2)").alias("discount"))
    root = write_tables(spark, CATALOGUE)
    db = Tables(spark, root, {"sales_orders": orders, "order_details": lines})
    served = {r.order_id for r in planning.allocate_orders(db).filter("from_stock > 0").collect()}
    assert served == {i * 1000 for i in range(10)}  # ten in stock, dated orders first


def test_keyed_tables_write_changed_rows_and_now_and_then_all(spark, monkeypatch):
    monkeypatch.setattr(upserts, "FULL_COPY_AFTER", 3)
    snapshots = Snapshots(spark, new_folder())
    state = {i: 0 for i in range(50)} | {None: 0}
    snapshots.publish({"stock": spark.createDataFrame([*state.items()], "id long, units int")}, version="0")
    table = upserts.UpsertedTable(snapshots, "stock", ["id"])
    full = []
    for version in range(1, 8):
        changed = {version: version, version + 1: version, None: version, 100 + version: version}
        names = table.stage(spark.createDataFrame([*changed.items()], "id long, units int"), str(version))
        assert snapshots.read_staged("stock_changes", str(version)).count() == len(changed)
        assert dict(map(tuple, table.read().collect())) == state  # nothing shows before it is committed
        snapshots.commit(str(version), names)
        state |= changed
        assert dict(map(tuple, table.read().collect())) == state
        full += [version] if "stock" in names else []
    assert full == [3, 6]
