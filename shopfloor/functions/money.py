"""Exact decimal money expressions.

A line's net value is ``quantity * unit_price * (1 - discount)``.  With an int
quantity, a decimal(10,2) price and a decimal(3,2) discount Spark types the
product as decimal(26,4) and its sums as decimal(36,4), so nothing is lost
before the one final rounding.  ``round`` on decimals rounds half up.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL = "decimal(18,2)"


def line_value(quantity: str = "quantity", price: str = "unit_price", discount: str = "discount") -> Column:
    """Exact net value; null when any factor is null."""
    return F.col(quantity) * F.col(price) * (F.lit(1) - F.col(discount))


def line_value_nodiscount_null(
    quantity: str = "quantity", price: str = "unit_price", discount: str = "discount"
) -> Column:
    """Exact net value reading a null discount as 0; null when quantity or price is null."""
    return F.col(quantity) * F.col(price) * (F.lit(1) - F.coalesce(F.col(discount), F.lit(0).cast("decimal(3,2)")))


def gross_value(quantity: str = "quantity", price: str = "unit_price") -> Column:
    return F.col(quantity) * F.col(price)


def cents(amount: Column, dtype: str = TOTAL) -> Column:
    """Round half up to cents and cast to a total type."""
    return F.round(amount, 2).cast(dtype)


def cents_or_zero(amount: Column, dtype: str = TOTAL) -> Column:
    return F.coalesce(cents(amount, dtype), F.lit(0).cast(dtype))
