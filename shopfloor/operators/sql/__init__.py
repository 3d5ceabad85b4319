"""Plain SQL statements of what some queries return, for checking the DataFrame versions.

Each ``NAME.sql`` states the result of the query of the same name as one
SELECT over the raw tables, registered as views under their table names.
The statements are written for DuckDB; tests run them there and compare.
"""

from __future__ import annotations

from importlib import resources


# Streaming jobs whose final state is, by design, the result of a batch query.
SAME_RESULT_AS = {
    "stream_order_lines": "apply_order_lines",
    "stream_payments": "advance_paid_orders",
    "stream_payment_state": "upsert_payments",
    "stream_monthly_sales": "monthly_sales_stats",
}


def names() -> list[str]:
    files = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(files + list(SAME_RESULT_AS))


def statement(name: str) -> str:
    name = SAME_RESULT_AS.get(name, name)
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
