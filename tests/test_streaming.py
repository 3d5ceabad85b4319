"""Streaming jobs equal their batch versions however the rows are split, and survive a restart."""

import os
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shopfloor.plans import jobs
from shopfloor.streaming import payments, sales, stock


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _land(table: pa.Table, folder: str, chunks: list[pa.Table], first: int = 0) -> None:
    """Write chunks as files whose modification times follow their order, as files arriving one after another."""
    base = time.time() - 10_000
    for i, chunk in enumerate(chunks, start=first):
        path = f"{folder}/part-{i:05d}.parquet"
        pq.write_table(chunk, path)
        os.utime(path, (base + 10 * i, base + 10 * i))


def _split(table: pa.Table, parts: int) -> list[pa.Table]:
    size = max(1, -(-table.num_rows // parts))
    return [table.slice(i, size) for i in range(0, table.num_rows, size)]


def _with_repeats(table: pa.Table) -> pa.Table:
    """The table with its first rows delivered once more at the end, as a feed may repeat rows."""
    return pa.concat_tables([table, table.slice(0, min(50, table.num_rows))])


CASES = [
    ("order_details", stock.stream_order_lines, "apply_order_lines"),
    ("payment_feed", payments.stream_payments, "advance_paid_orders"),
    ("payment_feed", payments.stream_payment_state, "upsert_payments"),
    ("order_details", sales.stream_monthly_sales, "monthly_sales_stats"),
]


@pytest.mark.parametrize("table,stream_job,batch_job", CASES)
def test_stream_in_pieces_equals_batch(spark, data_dir, table, stream_job, batch_job):
    root = str(data_dir / "sf0.001")
    landing = tempfile.mkdtemp(prefix="run-landing-")
    out = tempfile.mkdtemp(prefix="run-out-")
    _land(None, landing, _split(_with_repeats(pq.read_table(f"{root}/{table}.parquet")), 4))
    got = stream_job(spark, root, out, source=landing, max_files_per_trigger=1)
    assert _rows(got) == _rows(getattr(jobs, batch_job)(spark, root))


def test_stream_resumes_after_stop(spark, data_dir):
    root = str(data_dir / "sf0.001")
    landing = tempfile.mkdtemp(prefix="run-landing-")
    out = tempfile.mkdtemp(prefix="run-out-")
    pieces = _split(_with_repeats(pq.read_table(f"{root}/order_details.parquet")), 4)
    _land(None, landing, pieces[:2])
    stock.stream_order_lines(spark, root, out, source=landing, max_files_per_trigger=1)
    _land(None, landing, pieces[2:], first=2)
    got = stock.stream_order_lines(spark, root, out, source=landing, max_files_per_trigger=1)
    assert _rows(got) == _rows(jobs.apply_order_lines(spark, root))
    again = stock.stream_order_lines(spark, root, out, source=landing, max_files_per_trigger=1)
    assert _rows(again) == _rows(got)


def test_plan_change_stream_by_day_equals_batch(spark, data_dir):
    root = str(data_dir / "sf0.01")
    feed = pq.read_table(f"{root}/plan_changes.parquet")
    half = pc.add(pc.multiply(pc.year(feed["received_at"]), 2), pc.divide(pc.subtract(pc.month(feed["received_at"]), 1), 6))
    landing = tempfile.mkdtemp(prefix="run-landing-")
    out = tempfile.mkdtemp(prefix="run-out-")
    chunks = [feed.filter(pc.equal(half, h)) for h in sorted(set(half.to_pylist()))]
    _land(None, landing, chunks)
    got = stock.stream_plan_changes(spark, root, out, source=landing, max_files_per_trigger=1)
    assert _rows(got) == _rows(jobs.apply_plan_changes(spark, root))


def test_order_intake_counts_back_dated_orders(spark, data_dir):
    root = str(data_dir / "sf0.01")
    landing = tempfile.mkdtemp(prefix="run-landing-")
    out = tempfile.mkdtemp(prefix="run-out-")
    orders = pq.read_table(f"{root}/sales_orders.parquet")
    _land(None, landing, _split(orders, 3))
    got = sales.stream_order_intake(spark, root, out, source=landing, max_files_per_trigger=1)
    whole = sales.stream_order_intake(spark, root, tempfile.mkdtemp(prefix="run-out-"))
    assert _rows(got) == _rows(whole)
