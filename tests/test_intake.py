"""Order intake agrees with allocation and reservation, and publishes tables that add up."""

import pytest
from pyspark.sql import functions as F

from shopfloor.operators import metrics, planning
from shopfloor.plans import jobs
from shopfloor.sources.snapshot import Snapshots
from shopfloor.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_dir):
    return str(data_dir / request.param)


def test_orders_taken(spark, root, tmp_path):
    db = Tables(spark, root)
    lines = jobs.take_orders(spark, root, out=str(tmp_path)).cache()
    assert lines.filter("quantity != from_stock + from_batches + to_plan or least(from_stock, from_batches, to_plan) < 0").isEmpty()
    assert lines.filter("(to_plan > 0) != (new_plan_id is not null)").isEmpty()
    known = planning.allocate_orders(db).join(db["products"].select("product_id"), "product_id", "left_semi")
    assert lines.count() == known.count()

    def per_line(df, column):
        rows = df.groupBy("order_id", "product_id").agg(F.sum(column).alias("n")).filter("n > 0").collect()
        return {(r[0], r[1]): r[2] for r in rows}

    reserved = planning.reserve_production(db)
    assert per_line(lines, "from_batches") == per_line(reserved, "reserved_quantity")

    written = Snapshots(spark, str(tmp_path))
    plans, before = written.read("production_plan"), db["production_plan"]
    assert plans.count() == plans.select("plan_id").distinct().count()
    added = plans.join(before, "plan_id", "left_anti")
    assert {(r.plan_id, r.product_id): r.batch_size for r in added.collect()} == {
        (r[0], r[1]): r[2] for r in lines.filter("to_plan > 0").groupBy("new_plan_id", "product_id").agg(F.sum("to_plan")).collect()
    }
    new = written.read("production_orders").count() - db["production_orders"].count()
    assert new == reserved.count() + lines.filter("to_plan > 0").count()
    assert written.read("order_details").count() == db["order_details"].count()


def test_promised_dates(spark, root):
    lines = jobs.take_orders(spark, root)
    from_stock = {r[0] for r in lines.groupBy("order_id").agg(F.sum(F.col("quantity") - F.col("from_stock")).alias("n")).filter("n = 0").collect()}
    dates = jobs.promise_order_dates(spark, root).collect()
    assert {r.order_id for r in dates} == {r[0] for r in lines.select("order_id").distinct().collect()}
    assert len(dates) == len({r.order_id for r in dates})
    for r in dates:
        assert r.ready_date is None or str(r.ready_date) >= "2026-01-01"
        assert r.order_id not in from_stock or str(r.ready_date) == "2026-01-01"


def test_recorded_costs_stay(spark, root, tmp_path):
    first = jobs.record_batch_costs(spark, root, out=str(tmp_path))
    plans = Snapshots(spark, str(tmp_path)).read("production_plan")
    again = metrics.record_batch_costs(Tables(spark, root, {"production_plan": plans}))
    assert again.filter("newly_recorded").isEmpty()
    assert again.drop("newly_recorded").exceptAll(first.drop("newly_recorded")).isEmpty()


def test_purchases_cover_what_is_missing(spark, root):
    rows = jobs.plan_component_purchases(spark, root).collect()
    needed = {r.component_id: r.net_requirement for r in jobs.material_requirements(spark, root).filter("net_requirement > 0").collect()}
    assert {r.component_id: r.net_requirement for r in rows} == needed
    for r in rows:
        assert r.to_buy >= 0 and r.on_order >= 0 and r.waiting_orders > 0
        assert r.to_buy == 0 or 0 <= r.to_buy + r.on_order - r.net_requirement < 1
