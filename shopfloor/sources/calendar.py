"""The plant calendar: every date with its weekday name and a work-day flag.

Holidays recur on the same month and day every year.  They are taken from
an existing calendar's rows marked as public holidays, so the set of
holidays is bounded by the days of a year and is broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HOLIDAY = "Public holiday"


def holidays_from(calendar: DataFrame, marker: str = HOLIDAY) -> DataFrame:
    """Distinct (month, day) pairs of calendar rows whose description is exactly ``marker``."""
    return (
        calendar.filter(F.col("description") == F.lit(marker))
        .select(F.month("calendar_date").alias("_m"), F.dayofmonth("calendar_date").alias("_d"))
        .distinct()
    )


def build_calendar(spark: SparkSession, start: dt.date, end: dt.date, holidays: DataFrame) -> DataFrame:
    """One row per date from ``start`` to ``end``: English weekday name, work-day flag, holiday description.

    A work day is Monday to Friday and not a holiday; ``holidays`` has
    (_m, _d) month-and-day pairs.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("calendar_date"))
    marked = days.join(
        F.broadcast(holidays.withColumn("_holiday", F.lit(True))),
        (F.month("calendar_date") == F.col("_m")) & (F.dayofmonth("calendar_date") == F.col("_d")),
        "left",
    )
    weekday = F.dayofweek("calendar_date")
    is_holiday = F.coalesce(F.col("_holiday"), F.lit(False))
    return marked.select(
        "calendar_date",
        F.date_format("calendar_date", "EEEE").alias("day_of_week_name"),
        (weekday.between(2, 6) & ~is_holiday).alias("is_work_day"),
        F.when(is_holiday, F.lit(HOLIDAY)).alias("description"),
    )
