"""Change sets applied in order, against a step-by-step simulation in plain Python."""

import math
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from shopfloor.plans import jobs


def _rows(root, name):
    return pq.read_table(f"{root}/{name}.parquet").to_pylist()


def _distinct(rows):
    seen, out = set(), []
    for r in rows:
        key = tuple(sorted(r.items()))
        if key not in seen:
            seen.add(key)
            out.append(r)
    return out


def _is_start(c):
    return c["new_status"] == "In Production" and c["old_status"] is not None and c["old_status"] != "In Production"


def _is_completion(c):
    return c["new_status"] == "Completed" and (c["old_status"] is None or c["old_status"] != "Completed")


def _setup(root):
    changes = _distinct(_rows(root, "plan_changes"))
    stock = {r["component_id"]: r["units_in_stock"] for r in _rows(root, "components")}
    bom = defaultdict(list)
    for r in _distinct(_rows(root, "product_composition")):
        if r["component_id"] in stock:
            bom[r["product_id"]].append((r["component_id"], r["parts_counter"]))
    return changes, stock, bom


def _demand(starts, bom):
    need = defaultdict(Decimal)
    for s in starts:
        for comp, parts in bom.get(s["product_id"], []):
            need[comp] += Decimal(parts) * s["batch_size"]
    return need


def _try_apply(stock, need):
    if any(stock[c] is not None and stock[c] - v < 0 for c, v in need.items()):
        return False
    for c, v in need.items():
        if stock[c] is not None:
            stock[c] = int(math.trunc(Decimal(stock[c]) - v))
    return True


def brute_force_by_day(root):
    changes, stock, bom = _setup(root)
    by_day = defaultdict(list)
    for c in changes:
        if _is_start(c) or _is_completion(c):
            by_day[c["received_at"].date()].append(c)
    out = {}
    for day in sorted(by_day):
        group = by_day[day]
        starts = [c for c in group if _is_start(c)]
        completions = [c for c in group if _is_completion(c)]
        ok = all(c["batch_size"] is not None for c in group) and _try_apply(stock, _demand(starts, bom))
        out[day] = (len(starts), len(completions), ok)
    return out


def brute_force_in_sequence(root):
    changes, stock, bom = _setup(root)
    starts = sorted((c for c in changes if _is_start(c)), key=lambda c: (c["changed_at"], c["change_id"]))
    out = {}
    for s in starts:
        ok = s["batch_size"] is not None and _try_apply(stock, _demand([s], bom))
        out[s["change_id"]] = (s["plan_id"], ok)
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_apply_plan_changes_matches_simulation(spark, data_dir, scale):
    root = str(data_dir / scale)
    got = {
        r["set_date"]: (r["starts"], r["completions"], r["accepted"])
        for r in jobs.apply_plan_changes(spark, root).collect()
    }
    assert got == brute_force_by_day(root)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_start_plans_in_sequence_matches_simulation(spark, data_dir, scale):
    root = str(data_dir / scale)
    got = {r["change_id"]: (r["plan_id"], r["accepted"]) for r in jobs.start_plans_in_sequence(spark, root).collect()}
    assert got == brute_force_in_sequence(root)
