"""Work-day arithmetic over the plant calendar.

The n-th work day strictly after a date is answered for a whole DataFrame of
requests with two equi-joins instead of ranking the calendar once per
request.  The calendar is numbered once: ``rank`` is the position of a work
day, and ``k`` on any calendar date is the number of work days up to and
including it.  The answer for a start date is then the work day whose rank is
``k + n``.

Both lookup tables hold one row per calendar date, so their size is bounded by
the calendar's span (a century is under 40,000 rows), not by the data; they
are broadcast and the requests are never shuffled.  Numbering them uses a
window over the whole calendar, which is fine for the same reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def work_day_ranks(calendar: DataFrame) -> DataFrame:
    """(work_rank, work_date): calendar dates flagged as work days, numbered from 1 in date order."""
    work = calendar.filter(F.col("is_work_day") == F.lit(True)).select(F.col("calendar_date").alias("work_date")).distinct()
    return work.withColumn("work_rank", F.row_number().over(Window.orderBy("work_date")).cast("long"))


def work_days_up_to(calendar: DataFrame) -> DataFrame:
    """(day, k): for every date from the first to the last calendar date, the number of work days up to it.

    Dates missing from the calendar are included and are not work days.
    """
    bounds = calendar.agg(F.min("calendar_date").alias("lo"), F.max("calendar_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    work = calendar.filter(F.col("is_work_day") == F.lit(True)).select(
        F.col("calendar_date").alias("day"), F.lit(1).alias("is_work")
    ).distinct()
    return days.join(work, "day", "left").select(
        "day",
        F.sum(F.coalesce(F.col("is_work"), F.lit(0))).over(Window.orderBy("day")).cast("long").alias("k"),
    )


def add_work_days(requests: DataFrame, calendar: DataFrame, start: str, n: str, out: str) -> DataFrame:
    """Add ``out``: the ``n``-th work day strictly after ``start``.

    When ``n`` < 1 or the calendar has too few work days after the start, the
    result is ``start + n`` calendar days.  A null start or ``n`` gives null.
    Before the calendar's first date no day is a work day, so the count starts
    at 0; after its last date there are none, so the fallback applies.
    """
    ranks = F.broadcast(work_day_ranks(calendar))
    upto = F.broadcast(work_days_up_to(calendar).withColumnRenamed("day", "_wd_day").withColumnRenamed("k", "_wd_k"))
    with_k = requests.join(upto, F.col(start) == F.col("_wd_day"), "left")
    target = F.when(F.col(n) >= 1, F.coalesce(F.col("_wd_k"), F.lit(0).cast("long")) + F.col(n).cast("long"))
    with_target = with_k.withColumn("_wd_target", target)
    joined = with_target.join(ranks, F.col("_wd_target") == F.col("work_rank"), "left")
    found = F.when(F.col("work_date") > F.col(start), F.col("work_date"))
    fallback = F.date_add(F.col(start), F.col(n).cast("int"))
    return joined.withColumn(out, F.coalesce(found, fallback)).drop(
        "_wd_day", "_wd_k", "_wd_target", "work_rank", "work_date"
    )


def weekdays_since_epoch_monday(day: Column) -> Column:
    """Number of Monday-to-Friday dates from 1970-01-05 (a Monday) up to and including ``day``."""
    t = F.datediff(day, F.lit("1970-01-05").cast("date")).cast("long")
    weeks = F.floor(t / 7).cast("long")
    rest = t - weeks * 7
    return weeks * 5 + F.least(rest + 1, F.lit(5).cast("long"))


def weekday_number_to_date(m: Column) -> Column:
    """Inverse of ``weekdays_since_epoch_monday``: the ``m``-th Monday-to-Friday date (m >= 1)."""
    m0 = m.cast("long") - 1
    weeks = F.floor(m0 / 5).cast("long")
    rest = m0 - weeks * 5
    return F.date_add(F.lit("1970-01-05").cast("date"), (weeks * 7 + rest).cast("int"))
