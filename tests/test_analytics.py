"""Sketch-based figures within their stated error, customer grouping against union-find, models on held-out data."""

from collections import defaultdict

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shopfloor.functions.components import smallest_in_component
from shopfloor.operators import analytics, models
from shopfloor.plans import jobs
from shopfloor.sources.tables import Tables

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_customers_within_five_percent(spark, data_dir, scale):
    root = str(data_dir / scale)
    exact = dict(
        ((y, m), (o, c))
        for y, m, o, c in duckdb.sql(
            f"""SELECT year(order_date), month(order_date), count(DISTINCT order_id), count(DISTINCT customer_id)
                FROM '{root}/sales_orders.parquet'
                WHERE order_date IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1, 2"""
        ).fetchall()
    )
    got = {(r.sales_year, r.sales_month): (r.orders, r.approx_customers) for r in jobs.approx_distinct_customers_monthly(spark, root).collect()}
    assert set(got) == set(exact)
    for key, (orders, approx) in got.items():
        assert orders == exact[key][0]
        assert abs(approx - exact[key][1]) <= 0.05 * exact[key][1]


@pytest.mark.parametrize("scale", SCALES)
def test_order_value_quantiles_within_one_percent_of_rank(spark, data_dir, scale):
    root = str(data_dir / scale)
    values = defaultdict(list)
    for r in jobs.order_totals(spark, root).join(
        Tables(spark, root).distinct("sales_orders", "order_id", "order_date", "status"), "order_id"
    ).filter("order_date IS NOT NULL AND status IS NOT NULL AND status <> 'Cancelled'").select(
        F.year("order_date").alias("y"), F.month("order_date").alias("m"), "total_amount"
    ).collect():
        values[(r.y, r.m)].append(float(r.total_amount))
    rows = jobs.approx_order_value_quantiles(spark, root).collect()
    assert {(r.sales_year, r.sales_month) for r in rows} == set(values)
    for r in rows:
        month = sorted(values[(r.sales_year, r.sales_month)])
        n = len(month)
        assert r.orders == n
        slack = max(1, int(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(month) if v == got]
            assert ranks, (q, got)
            assert min(abs(rank - q * n) for rank in ranks) <= slack + 1


def _union_find_groups(root):
    rows = {}
    for r in pq.read_table(f"{root}/customer_feed.parquet").to_pylist():
        rows[r["customer_id"]] = r
    parent = {c: c for c in rows}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owners = {}
    for cid, r in rows.items():
        keys = []
        if r["email"] is not None:
            keys.append(("e", r["email"].strip(" ").lower()))
        if r["nip"] is not None:
            digits = "".join(ch for ch in r["nip"] if ch.isdigit() and ch.isascii())
            if digits:
                keys.append(("n", digits))
        if r["phone"] is not None:
            keys.append(("p", r["phone"]))
        for k in keys:
            if k in owners:
                a, b = find(owners[k]), find(cid)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                owners[k] = cid
    groups = defaultdict(list)
    for c in rows:
        groups[find(c)].append(c)
    out = {}
    for members in groups.values():
        for c in members:
            out[c] = (min(members), len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_customer_groups_match_union_find(spark, data_dir, scale):
    root = str(data_dir / scale)
    got = {r.customer_id: (r.group_id, r.group_size) for r in jobs.merge_duplicate_customers(spark, root).collect()}
    assert got == _union_find_groups(root)


def test_cancellation_risk_is_near_the_real_rate(spark, data_dir):
    """Open orders look like closed ones at the time of ordering, so their mean risk is that of closed ones."""
    root = str(data_dir / "sf0.01")
    closed = models.cancellation_training_set(Tables(spark, root)).agg(F.avg("label")).first()[0]
    risk = jobs.cancellation_risk(spark, root)
    assert {r.status for r in risk.select("status").distinct().collect()} <= {"Pending", "In Production"}
    assert risk.filter("cancel_probability < 0 OR cancel_probability > 1").isEmpty()
    assert abs(risk.agg(F.avg("cancel_probability")).first()[0] - closed) < 0.02


def test_cancellation_model_ranks_held_out_orders(spark):
    """Made-up orders: most orders of some customers are cancelled, and hardly any of the others."""
    rows = [(i, i % 40, float((i * 7919 % 10) < (7 if i % 40 < 8 else 1))) for i in range(1200)]
    orders = spark.createDataFrame(rows, "order_id long, customer_id long, outcome double")
    known = orders.withColumn("label", F.when(F.xxhash64("order_id") % 4 != 0, F.col("outcome")))
    data = models.with_customer_mean(known, "label", "customer_cancel_rate")
    for name in models.CANCEL_FEATURES:
        if name != "customer_cancel_rate":
            data = data.withColumn(name, F.lit(0.0))
    scored = models.cancellation_pipeline().fit(data.filter("label is not null")).transform(data.filter("label is null"))
    assert BinaryClassificationEvaluator(labelCol="outcome").evaluate(scored) > 0.7


@pytest.mark.parametrize("run", [1, 2, 3])
def test_large_baskets_give_the_same_companions(spark, data_dir, monkeypatch, run):
    db = Tables(spark, str(data_dir / "odd"))
    crowded = spark.range(150).select(F.lit(-1).cast("long").alias("order_id"), F.col("id").alias("product_id"))
    db = db.with_tables(order_details=db["order_details"].select("order_id", "product_id").unionByName(crowded))
    monkeypatch.setattr(analytics, "BASKET_RUN", 1000)
    whole = sorted(map(tuple, analytics.bought_together(db).collect()))
    monkeypatch.setattr(analytics, "BASKET_RUN", run)
    assert sorted(map(tuple, analytics.bought_together(db).collect())) == whole


def test_predicted_payment_is_never_in_the_past(spark, data_dir):
    delays = jobs.payment_delay_model(spark, str(data_dir / "sf0.01"))
    assert not delays.isEmpty()
    assert delays.filter("predicted_days is null or isnan(predicted_days) or predicted_days < age_days").isEmpty()


def test_payment_delay_model_tells_slow_payers(spark):
    """Made-up orders: companies pay after about 40 days, others after about 4; a seventh is still unpaid."""
    rows = []
    for i in range(600):
        company, days = float(i % 2), (40.0 if i % 2 else 4.0) * (0.6 + (i * 7 % 11) / 12)
        rows.append((i, company, days / 2 if i % 7 < 1 else days, 0.0 if i % 7 < 1 else 1.0))
    data = spark.createDataFrame(rows, "order_id long, is_company double, days double, paid double")
    for name in models.DELAY_FEATURES:
        if name != "is_company":
            data = data.withColumn(name, F.lit(0.0))
    train, test = data.filter("order_id % 5 > 0"), data.filter("order_id % 5 = 0 and paid = 1")
    scored = models.payment_delay_pipeline().fit(train).transform(test)
    mean = train.agg(F.avg("days")).first()[0]
    error = scored.agg(F.avg(F.abs(F.col("prediction") - F.col("days"))), F.avg(F.abs(F.col("days") - mean))).first()
    assert error[0] < error[1] / 2


def test_a_long_chain_is_one_group(spark):
    """2-3-...-500-1: the smallest id stands at the far end."""
    nodes = [*range(2, 501), 1]
    edges = spark.createDataFrame(list(zip(nodes, nodes[1:])), "src long, dst long")
    found = smallest_in_component(edges).collect()
    assert len(found) == 500 and {r.low for r in found} == {1}
