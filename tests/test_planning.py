"""Planning queries without a SQL statement, against brute-force versions in plain Python."""

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from shopfloor.plans import jobs


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def brute_force_schedule(root):
    calendar = {r["calendar_date"]: r["is_work_day"] for r in _rows(root, "production_calendar")}
    last = max(calendar)

    def is_work(day):
        if day > last:
            return day.weekday() < 5
        return calendar.get(day) is True

    capacity = {r["product_id"]: r["production_capacity"] for r in _rows(root, "products")}
    plans = {}
    for r in _rows(root, "production_plan"):
        plans[r["plan_id"]] = r
    by_product = defaultdict(list)
    for r in plans.values():
        cap = capacity.get(r["product_id"])
        if r["status"] == "Planned" and r["start_date"] is not None and (r["batch_size"] or 0) > 0 and cap and cap > 0:
            by_product[r["product_id"]].append(r)
    out = {}
    for product, batches in by_product.items():
        cap = capacity[product]
        free_from = None
        for b in sorted(batches, key=lambda r: (r["start_date"], r["plan_id"])):
            days = -(-b["batch_size"] // cap)
            day = b["start_date"] if free_from is None else max(b["start_date"], free_from)
            while not is_work(day):
                day += dt.timedelta(days=1)
            begin = day
            left = days - 1
            while left > 0:
                day += dt.timedelta(days=1)
                if is_work(day):
                    left -= 1
            out[b["plan_id"]] = (product, begin, day)
            free_from = day + dt.timedelta(days=1)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_schedule_matches_brute_force(spark, data_dir, scale):
    root = str(data_dir / scale)
    got = {
        r["plan_id"]: (r["product_id"], r["scheduled_start"], r["scheduled_finish"])
        for r in jobs.schedule_plans_by_capacity(spark, root).collect()
    }
    assert got == brute_force_schedule(root)
