"""Writing jobs: ingestion, cleaning, generation, calendar and the SQL surface."""

import datetime as dt
import shutil
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopfloor.functions import catalog
from shopfloor.operators import metrics
from shopfloor.plans import jobs
from shopfloor.sources.ingest import SchemaMismatch
from shopfloor.sources.schema import RAW_TABLES
from shopfloor.sources.snapshot import Snapshots
from shopfloor.sources.tables import Tables


def test_ingest_counts_and_is_repeatable(spark, data_dir):
    root = str(data_dir / "sf0.001")
    first = {r.table_name: tuple(r) for r in jobs.ingest_raw_tables(spark, root).collect()}
    again = {r.table_name: tuple(r) for r in jobs.ingest_raw_tables(spark, root).collect()}
    assert first == again
    assert set(first) == set(RAW_TABLES)
    for name in RAW_TABLES:
        df = Tables(spark, root)[name]
        assert first[name][1:] == (df.count(), df.distinct().count(), True)


def test_ingest_rejects_a_file_with_another_schema(spark, data_dir):
    root = tempfile.mkdtemp(prefix="run-bad-")
    for name in RAW_TABLES:
        shutil.copyfile(data_dir / "sf0.001" / f"{name}.parquet", f"{root}/{name}.parquet")
    products = pq.read_table(f"{root}/products.parquet")
    pq.write_table(products.set_column(0, "product_id", products["product_id"].cast(pa.string())), f"{root}/products.parquet")
    out = tempfile.mkdtemp(prefix="run-out-")
    with pytest.raises(SchemaMismatch):
        jobs.ingest_raw_tables(spark, root, out=out)
    assert Snapshots(spark, out).latest_version() is None


def test_clean_and_quarantined_lines_add_up(spark, data_dir):
    root = str(data_dir / "odd")
    out = tempfile.mkdtemp(prefix="run-out-")
    clean = jobs.clean_order_lines(spark, root, out=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert clean.count() + quarantine.count() == Tables(spark, root)["order_details"].distinct().count()
    assert quarantine.filter(F.size("reasons") == 0).isEmpty()


def test_demo_orders_follow_the_rules_and_the_seed(spark, data_dir):
    root = str(data_dir / "sf0.001")
    first = jobs.generate_demo_orders(spark, root)
    assert first.count() == 100_000
    stats = first.agg(
        F.min("order_id"),
        F.max("order_id"),
        F.sum((F.col("customer_type") == "Company").cast("int")),
        F.sum((F.col("status") == "Completed").cast("int")),
        F.sum(F.col("has_batch").cast("int")),
        F.min("quantity"),
        F.max("quantity"),
    ).first()
    assert tuple(stats) == (1, 100_000, 33_334, 20_000, 10_000, 1, 10)
    prices = Tables(spark, root)["products"].select("product_id", F.col("unit_price").alias("list_price"))
    assert first.join(prices, "product_id").filter(F.col("unit_price") != F.col("list_price")).isEmpty()
    second = jobs.generate_demo_orders(spark, root)
    assert _digest(first) == _digest(second)


def _digest(df):
    return df.select(F.sum(F.pmod(F.xxhash64(*df.columns), F.lit(1_000_003)))).first()[0]


def test_calendar_has_every_date_once(spark, data_dir):
    cal = jobs.build_calendar(spark, str(data_dir / "sf0.01"))
    assert cal.count() == (dt.date(2026, 12, 31) - dt.date(2022, 12, 1)).days + 1
    assert cal.select("calendar_date").distinct().count() == cal.count()
    christmas = cal.filter(F.col("calendar_date") == dt.date(2026, 12, 25)).first()
    assert (christmas.is_work_day, christmas.description, christmas.day_of_week_name) == (False, "Public holiday", "Friday")
    saturday = cal.filter(F.col("calendar_date") == dt.date(2026, 3, 7)).first()
    assert saturday.is_work_day is False and saturday.description is None


def test_sql_functions_agree_with_the_dataframe_jobs(spark, data_dir):
    root = str(data_dir / "sf0.01")
    db = Tables(spark, root)
    got = {r.plan_id: r for r in jobs.sql_functions(spark, root).collect()}
    cost = {r.product_id: r.production_cost for r in metrics.production_cost(db).collect()}
    time_ = {r.plan_id: r.estimated_time for r in metrics.estimate_production_time(db).collect()}
    done = {r.plan_id: r.completion_date for r in metrics.completion_date(db).collect()}
    for plan_id, r in got.items():
        assert r.unit_cost == cost.get(r.product_id, Decimal("0.00"))
        assert r.production_time == time_[plan_id]
        assert r.completion_date == done[plan_id]
    value = {r.customer_id: r.customer_value for r in metrics.customer_value(db).collect()}
    sql_value = {
        r.customer_id: r.v for r in spark.sql("SELECT customer_id, customer_value(customer_id) AS v FROM customer_feed").collect()
    }
    assert sql_value == value
    one = spark.sql("SELECT * FROM order_progress(1)").select("order_id", "product_name", "status", "message")
    frame = metrics.order_progress(db, customers=spark.createDataFrame([(1,)], "customer_id long")).select(
        "order_id", "product_name", "status", "message"
    )
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, frame.collect()))


def test_published_reports_are_registered(spark, data_dir):
    root = str(data_dir / "sf0.001")
    counts = {r.report_name: r.row_count for r in jobs.publish_sales_reports(spark, root).collect()}
    assert set(counts) == set(catalog.STANDARD_REPORTS)
    for name, n in counts.items():
        assert spark.table(name).count() == n
