"""Learned scores for open orders: cancellation risk and expected payment delay.

Features are built with DataFrame aggregations (per order, per customer) and
the models are Spark ML estimators, whose training aggregates gradients
across partitions.  Customer features use leave-one-out figures (the
customer's other orders only), and payments received later than the order
tell its outcome, so neither leaks into its features.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import AFTSurvivalRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arith import seconds_between
from shopfloor.functions.money import line_value_nodiscount_null
from shopfloor.operators.metrics import REPORT_DATE
from shopfloor.operators.reports import distinct_lines
from shopfloor.session import shared_dir
from shopfloor.sources.tables import Tables

OPEN_ORDER_STATUSES = ("Pending", "In Production")


def order_features(db: Tables) -> DataFrame:
    """Per distinct order: value, lines, units, mean discount, lead time, month, customer type and time of first payment."""
    usable = F.col("quantity").isNotNull() & F.col("unit_price").isNotNull()
    lines = distinct_lines(db).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.col("quantity"), F.lit(0))).cast("double").alias("units"),
        F.sum(F.when(usable, line_value_nodiscount_null())).cast("double").alias("value"),
        F.avg(F.coalesce(F.col("discount"), F.lit(0))).cast("double").alias("mean_discount"),
    )
    events = (
        db["payment_feed"].filter(F.col("payment_status") == "Paid").groupBy("order_id").agg(F.min("changed_at").alias("paid_at"))
    )
    customers = db.distinct("customer_feed", "customer_id", "customer_type")
    orders = db.distinct("sales_orders")
    lead = F.datediff(F.to_date("required_date"), F.to_date("order_date"))
    return (
        orders.join(lines, "order_id", "left")
        .join(events, "order_id", "left")
        .join(customers, "customer_id", "left")
        .select(
            "order_id",
            "customer_id",
            "status",
            "order_date",
            "paid_at",
            F.coalesce("lines", F.lit(0)).cast("double").alias("lines"),
            F.coalesce("units", F.lit(0.0)).alias("units"),
            F.log1p(F.greatest(F.coalesce("value", F.lit(0.0)), F.lit(0.0))).alias("log_value"),
            F.coalesce("mean_discount", F.lit(0.0)).alias("mean_discount"),
            F.coalesce(lead, F.lit(0)).cast("double").alias("lead_days"),
            F.coalesce(F.month("order_date"), F.lit(0)).cast("double").alias("month"),
            (F.col("customer_type") == "Company").cast("double").alias("is_company"),
        )
        .fillna(0.0, ["is_company"])
    )


def with_customer_mean(features: DataFrame, target: str, out: str) -> DataFrame:
    """Add ``out``: mean of ``target`` over the customer's other orders that have it (global mean otherwise)."""
    per_customer = (
        features.filter(F.col(target).isNotNull())
        .groupBy("customer_id")
        .agg(F.sum(target).alias("_s"), F.count(target).alias("_n"))
    )
    overall = features.agg(F.avg(target)).first()[0] or 0.0
    own = F.coalesce(F.col(target), F.lit(0.0))
    own_n = F.col(target).isNotNull().cast("double")
    others = (F.coalesce(F.col("_s"), F.lit(0.0)) - own) / (F.coalesce(F.col("_n"), F.lit(0)) - own_n)
    return (
        features.join(per_customer, "customer_id", "left")
        .withColumn(out, F.when(F.coalesce(F.col("_n"), F.lit(0)) - own_n > 0, others).otherwise(F.lit(overall)))
        .drop("_s", "_n")
    )


CANCEL_FEATURES = [
    "lines",
    "units",
    "log_value",
    "mean_discount",
    "lead_days",
    "month",
    "is_company",
    "customer_cancel_rate",
]


def cancellation_training_set(db: Tables) -> DataFrame:
    """Order features with ``customer_cancel_rate`` and ``label`` (1 cancelled, 0 completed, null open)."""
    features = order_features(db).withColumn(
        "label",
        F.when(F.col("status") == "Cancelled", F.lit(1.0)).when(F.col("status") == "Completed", F.lit(0.0)),
    )
    return with_customer_mean(features, "label", "customer_cancel_rate")


def cancellation_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=CANCEL_FEATURES, outputCol="raw", handleInvalid="keep"),
            StandardScaler(inputCol="raw", outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
        ]
    )


def cancellation_risk(db: Tables) -> DataFrame:
    """Probability of cancellation for every open order, learned from completed and cancelled orders."""
    shared_dir(db.spark)
    data = cancellation_training_set(db).checkpoint()
    model = cancellation_pipeline().fit(data.filter(F.col("label").isNotNull()))
    scored = model.transform(data.filter(F.col("status").isin(*OPEN_ORDER_STATUSES)))
    return scored.select(
        "order_id",
        "customer_id",
        "status",
        vector_to_array("probability")[1].alias("cancel_probability"),
    )


#: Days; payments booked before or with the order count as this long.
SHORTEST_DELAY = 1 / 24
DELAY_FEATURES = [
    "lines",
    "units",
    "log_value",
    "mean_discount",
    "lead_days",
    "month",
    "is_company",
    "customer_mean_delay",
]


def payment_delay_training_set(db: Tables, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Order features with ``days`` and ``paid`` of every dated order that is paid or still to be paid.

    ``days`` runs from the order to its first 'Paid' event; for an unpaid order it is the age
    reached so far, so that late payers count as late and not as missing.
    """
    features = order_features(db).filter(
        F.col("order_date").isNotNull()
        & (F.col("paid_at").isNotNull() | F.col("status").isNull() | (F.col("status") != "Cancelled"))
    )
    features = (
        features.withColumn("_until", F.coalesce("paid_at", F.lit(as_of).cast("timestamp_ntz")))
        .withColumn("days", F.greatest(seconds_between("order_date", "_until") / 86_400, F.lit(SHORTEST_DELAY)))
        .withColumn("paid", F.col("paid_at").isNotNull().cast("double"))
        .withColumn("_delay", F.when(F.col("paid_at").isNotNull(), F.col("days")))
    )
    return with_customer_mean(features, "_delay", "customer_mean_delay").drop("_until", "_delay")


def payment_delay_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=DELAY_FEATURES, outputCol="features", handleInvalid="keep"),
            AFTSurvivalRegression(featuresCol="features", labelCol="days", censorCol="paid", maxIter=60),
        ]
    )


def payment_delay_model(db: Tables, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Predicted days from order to payment for every unpaid, not cancelled order.

    The figure is the median of the fitted Weibull distribution among orders that were still
    unpaid at this order's age, so it is never below that age.
    """
    shared_dir(db.spark)
    data = payment_delay_training_set(db, as_of).checkpoint()
    model = payment_delay_pipeline().fit(data)
    shape = 1 / model.stages[-1].scale
    waited = F.pow(F.col("days") / F.col("prediction"), F.lit(shape))
    total = F.col("prediction") * F.pow(waited + math.log(2), F.lit(1 / shape))
    return model.transform(data.filter("paid = 0")).select(
        "order_id", "customer_id", "status", F.col("days").alias("age_days"), F.greatest("days", total).alias("predicted_days")
    )
