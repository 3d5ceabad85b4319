"""A lazily loaded bundle of the company's tables.

``Tables(spark, root)`` reads ``{root}/{name}.parquet`` with the declared schema
of each table.  Scans are lazy and only build plans, so column pruning and
filter pushdown reach the Parquet reader for every query that uses them.

Most inputs may carry repeated deliveries.  ``distinct(name)`` returns the
distinct rows of a table.  Where the data promises that rows repeating a key
are copies, the table is hash-partitioned on that key before the distinct:
the result stays clustered on the key, so a following join or aggregation on
it needs no second shuffle.  Tables with many rows are dealt out to more tasks
than Spark's default, so that what a task holds in memory does not grow with
the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopfloor.sources.schema import COPY_KEYS, DERIVED_SCHEMAS, FEED_SCHEMAS, SCHEMAS

#: Rows of a table that one task compares to find repeated ones, on average at most.
ROWS_IN_TASK = 1 << 19


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Tables:
    """Typed, lazily read tables under one folder.

    ``overrides`` replaces a table by a DataFrame (for example a change set
    already in memory, or a table published by an earlier job).
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._overridden = set(self._frames)
        self._rows: dict[str, int] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = SCHEMAS.get(name) or FEED_SCHEMAS.get(name) or DERIVED_SCHEMAS.get(name)
            if schema is None:
                raise KeyError(f"unknown table {name!r}")
            self._frames[name] = self.spark.read.schema(schema).parquet(table_path(self.root, name))
        return self._frames[name]

    def with_tables(self, **frames: DataFrame) -> "Tables":
        tables = Tables(self.spark, self.root, {**self._frames, **frames})
        tables._overridden = self._overridden | set(frames)
        tables._rows = {name: rows for name, rows in self._rows.items() if name not in frames}
        return tables

    def _stored_rows(self, name: str) -> int:
        """Rows of a table read from files, by their footers; 0 for one that was handed over."""
        if name in self._overridden:
            return 0
        if name not in self._rows:
            self._rows[name] = self[name].count()
        return self._rows[name]

    def clustered(self, name: str, df: DataFrame, *keys: str) -> DataFrame:
        """``df``, which has the rows of table ``name``, hash-partitioned on ``keys`` for tasks of bounded size."""
        parts = -(-self._stored_rows(name) // ROWS_IN_TASK)
        if parts > int(self.spark.conf.get("spark.sql.shuffle.partitions")):
            return df.repartition(parts, *keys)
        return df.repartition(*keys)

    def distinct(self, name: str, *cols: str) -> DataFrame:
        """Distinct rows of a table, clustered on its copy key where it has one.

        With ``cols`` on a table with a copy key, only those columns (and the
        key) are read: rows sharing a key are copies, so dropping columns first
        leaves one row per key all the same, and the scan reads fewer columns.
        """
        key = COPY_KEYS.get(name)
        df = self[name]
        if key is None:
            df = self.clustered(name, df, *df.columns).distinct()
            return df.select(*cols) if cols else df
        if cols:
            df = df.select(*([key] + [c for c in cols if c != key]))
        return self.clustered(name, df, key).distinct()

    def distinct_on(self, name: str, *cluster: str) -> DataFrame:
        """Distinct rows, hash-clustered on ``cluster`` so a join on it reuses the shuffle."""
        return self.clustered(name, self[name], *cluster).distinct()
