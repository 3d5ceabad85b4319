"""Row keys rendered as text for data-quality reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType


def key_text(*cols: str, types: dict[str, object] | None = None) -> Column:
    """Key values as text joined by '|', a null written as empty text; dates as yyyy-MM-dd."""
    parts = []
    for c in cols:
        dtype = (types or {}).get(c)
        value = F.date_format(F.col(c), "yyyy-MM-dd") if isinstance(dtype, DateType) else F.col(c).cast("string")
        parts.append(F.coalesce(value, F.lit("")))
    return parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)
