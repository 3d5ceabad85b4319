"""Streaming jobs over a folder of tables, run until every available row is processed.

Each job streams one table's file (or a landing folder given as ``source``),
keeps its checkpoint and published tables under ``out`` (a fresh folder
under the shared checkpoint folder by default) and returns the final state.
Running a job again with the same ``out`` resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.session import run_dir
from shopfloor.streaming import payments, sales, stock


def stream_order_lines(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return stock.stream_order_lines(spark, root, out or run_dir(spark, "stream_order_lines"))


def stream_plan_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return stock.stream_plan_changes(spark, root, out or run_dir(spark, "stream_plan_changes"))


def stream_payments(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return payments.stream_payments(spark, root, out or run_dir(spark, "stream_payments"))


def stream_payment_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return payments.stream_payment_state(spark, root, out or run_dir(spark, "stream_payment_state"))


def stream_monthly_sales(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return sales.stream_monthly_sales(spark, root, out or run_dir(spark, "stream_monthly_sales"))


def stream_order_intake(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return sales.stream_order_intake(spark, root, out or run_dir(spark, "stream_order_intake"))
