"""Exact integer arithmetic helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(num: Column, den: Column) -> Column:
    """``floor(num / den)`` for whole numbers and a positive divisor, exact.

    ``num - pmod(num, den)`` is a multiple of ``den``, so the division is exact
    for magnitudes below 2**53.
    """
    n = num.cast("long")
    d = den.cast("long")
    return ((n - F.pmod(n, d)) / d).cast("long")


def ceil_div(num: Column, den: Column) -> Column:
    """``ceil(num / den)`` for whole numbers and a positive divisor."""
    return -floor_div(-num.cast("long"), den)


def div_round_half_up(num: Column, den: Column, scale: int, dtype: str) -> Column:
    """``num / den`` for whole numbers, rounded half away from zero to ``scale`` places.

    Computed in whole numbers, so no intermediate rounding can move a result
    across a half.  Null when either side is null or the divisor is 0.
    """
    n = num.cast("long")
    d = F.nullif(den.cast("long"), F.lit(0).cast("long"))
    factor = F.lit(10**scale).cast("long")
    an, ad = F.abs(n), F.abs(d)
    q = floor_div(an * factor * 2 + ad, ad * 2)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed.cast("decimal(38,0)") / F.lit(10**scale).cast("decimal(38,0)")).cast(dtype)


def seconds_between(start: str, end: str) -> Column:
    """Seconds from one plant-local time column to another, the same in any session time zone."""
    return F.expr(f"CAST(CAST({end} - {start} AS INTERVAL SECOND) AS DECIMAL(18, 6))").cast("double")
