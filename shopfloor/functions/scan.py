"""Running sums and maxima per key that stay parallel when one key is huge.

A window partitioned by a key puts all of that key's rows into one task, so a
product holding a third of all order lines would serialise the job.  These
helpers split each key's rows into buckets that follow the sort order (for
example the hour of the order date): running aggregates are computed inside
each (key, bucket) in parallel, bucket totals are scanned per key (one row
per bucket, a small table), and each row adds the total of the buckets before
its own.  The result equals a single ordered window over the key.

``bucket`` must be a non-null whole number that never decreases along the
sort order within a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: list[str] | tuple[str, ...]) -> list[Column]:
    return [F.col(n) for n in names]


def running_sums(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    values: dict[str, str],
    bucket: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add one running sum per ``values`` entry (output name -> value column, nulls as 0) in one pass.

    Each sum covers rows of the same key up to this row in ``order``; with
    ``inclusive=False`` the row itself is left out.
    """
    local_w = Window.partitionBy(*_cols(keys), F.col(bucket)).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before_w = Window.partitionBy(*_cols(keys)).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    vals = {out: F.coalesce(F.col(value), F.lit(0)) for out, value in values.items()}
    local = df.select("*", *[F.sum(v).over(local_w).alias(f"_scan_local_{out}") for out, v in vals.items()])
    totals = df.groupBy(*keys, bucket).agg(*[F.sum(v).alias(f"_scan_total_{out}") for out, v in vals.items()])
    offsets = totals.select(
        *keys,
        bucket,
        *[
            F.coalesce(F.sum(f"_scan_total_{out}").over(before_w), F.lit(0)).alias(f"_scan_offset_{out}")
            for out in vals
        ],
    )
    result = local.join(offsets, [*keys, bucket])
    for out, v in vals.items():
        total = F.col(f"_scan_offset_{out}") + F.col(f"_scan_local_{out}")
        if not inclusive:
            total = total - v
        result = result.withColumn(out, total).drop(f"_scan_local_{out}", f"_scan_offset_{out}")
    return result


def running_sum(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    value: str,
    bucket: str,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` (nulls as 0) over rows of the same key up to this row in ``order``.

    With ``inclusive=False`` the row itself is left out.
    """
    return running_sums(df, keys, order, {out: value}, bucket, inclusive)


def running_maxes(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    values: dict[str, str],
    bucket: str,
) -> DataFrame:
    """Add one running maximum per ``values`` entry (output name -> value column) in one pass.

    Each covers the non-null values of rows of the same key up to and
    including this row in ``order``.
    """
    local_w = Window.partitionBy(*_cols(keys), F.col(bucket)).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    before_w = Window.partitionBy(*_cols(keys)).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    local = df.select("*", *[F.max(v).over(local_w).alias(f"_scan_local_{out}") for out, v in values.items()])
    totals = df.groupBy(*keys, bucket).agg(*[F.max(v).alias(f"_scan_total_{out}") for out, v in values.items()])
    offsets = totals.select(
        *keys, bucket, *[F.max(f"_scan_total_{out}").over(before_w).alias(f"_scan_offset_{out}") for out in values]
    )
    result = local.join(offsets, [*keys, bucket])
    for out in values:
        result = result.withColumn(out, F.greatest(f"_scan_offset_{out}", f"_scan_local_{out}")).drop(
            f"_scan_local_{out}", f"_scan_offset_{out}"
        )
    return result


def running_max(
    df: DataFrame,
    keys: list[str],
    order: list[Column],
    value: str,
    bucket: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the largest non-null ``value`` over rows of the same key up to and including this row."""
    return running_maxes(df, keys, order, {out: value}, bucket)


#: Neighbouring ids of rows without a date that share a bucket.
IDS_IN_BUCKET = 1 << 12


def _undated(row_id: Column) -> Column:
    """Buckets after every date's, by ranges of ``row_id``, which is never null."""
    return F.lit(1 << 62) + F.floor(row_id / F.lit(IDS_IN_BUCKET)).cast("long")


def hour_bucket(ts: Column, row_id: Column) -> Column:
    """Buckets for rows ordered by ``ts`` (nulls last), then ``row_id``: hours since the epoch, then ranges of ids."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return F.coalesce(days * 24 + F.hour(ts).cast("long"), _undated(row_id))


def day_bucket(day: Column, row_id: Column) -> Column:
    """Buckets for rows ordered by ``day`` (nulls last), then ``row_id``: days since the epoch, then ranges of ids."""
    return F.coalesce(F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long"), _undated(row_id))
