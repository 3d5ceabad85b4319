"""How typed tables are dealt out to tasks."""

from shopfloor.operators.analytics import bought_together
from shopfloor.operators.quality import check_foreign_keys
from shopfloor.operators.reports import distinct_lines
from shopfloor.sources import tables
from shopfloor.sources.tables import Tables
from tests.helpers import normalised


def test_large_tables_are_dealt_to_more_tasks(spark, sf0001, monkeypatch):
    plain = distinct_lines(Tables(spark, sf0001)).collect()
    monkeypatch.setattr(tables, "ROWS_IN_TASK", 100)
    db = Tables(spark, sf0001)
    spread = distinct_lines(db)
    assert spread.rdd.getNumPartitions() == -(-db["order_details"].count() // 100)
    assert normalised(spread.collect()) == normalised(plain)


def test_tables_handed_over_are_not_counted(spark, sf0001, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_IN_TASK", 1)
    orders = spark.createDataFrame([(1,), (1,), (2,)], "order_id long")
    db = Tables(spark, sf0001).with_tables(sales_orders=orders)
    assert db.distinct("sales_orders").count() == 2
    assert "sales_orders" not in db._rows


def test_missing_parents_are_found_in_large_tables(spark, sf0001, monkeypatch, capsys):
    monkeypatch.setattr(tables, "ROWS_IN_TASK", 100)
    bad = spark.createDataFrame([(1, 7), (2, 7), (2, 7), (3, None), (4, 8)], "product_id long, category_id long")
    known = spark.createDataFrame([(8,), (8,)], "category_id long")
    rows = check_foreign_keys(Tables(spark, sf0001).with_tables(products=bad, categories=known)).filter("table_name = 'products'")
    assert sorted(r.row_key for r in rows.collect()) == ["1", "2"]
    check_foreign_keys(Tables(spark, sf0001)).explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out


def test_baskets_of_large_tables_are_dealt_to_more_tasks(spark, sf0001, monkeypatch, capsys):
    plain = bought_together(Tables(spark, sf0001)).collect()
    monkeypatch.setattr(tables, "ROWS_IN_TASK", 100)
    spread = bought_together(Tables(spark, sf0001))
    spread.explain()
    assert "REPARTITION_BY_NUM" in capsys.readouterr().out
    assert normalised(spread.collect()) == normalised(plain)
