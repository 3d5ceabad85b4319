"""Tables kept by key from a stream: a full copy now and then, in between only the rows that changed.

A micro-batch writes its changed rows as ``{name}_changes`` in its own snapshot version, so what it writes grows
with the batch, not with the table.  Readers put the changes since the last full copy on
top of it.  After ``FULL_COPY_AFTER`` versions with changes a micro-batch writes a full copy
again, so that reading stays cheap however long the stream runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.sources.snapshot import Snapshots

FULL_COPY_AFTER = 32


class UpsertedTable:
    """A published table whose rows are replaced by key; null keys are equal to each other."""

    def __init__(self, snapshots: Snapshots, name: str, keys: list[str]):
        self.snapshots, self.name, self.changes, self.keys = snapshots, name, f"{name}_changes", keys

    def _layers(self) -> tuple[str, list[str]]:
        """Versions of the last full copy and of the changes after it, oldest first."""
        published = self.snapshots.manifests()
        full = published.filter(F.col("table_name") == self.name).agg(F.max("version")).first()[0]
        later = published.filter((F.col("table_name") == self.changes) & (F.col("version") > full))
        return full, sorted(r.version for r in later.select("version").collect())

    def read(self, staged: str | None = None) -> DataFrame:
        """The table as published; with ``staged`` also the changes staged under that version."""
        full, later = self._layers()
        later += [staged] if staged else []
        table = self.snapshots.read_staged(self.name, full)
        if not later:
            return table
        layers = [self.snapshots.read_staged(self.changes, v).withColumn("_version", F.lit(v)) for v in later]
        newest = F.rank().over(Window.partitionBy(*self.keys).orderBy(F.col("_version").desc()))
        changed = reduce(DataFrame.unionByName, layers).withColumn("_rank", newest).filter("_rank = 1").select(table.columns)
        return self.others(table, changed).unionByName(changed)

    def others(self, table: DataFrame, changed: DataFrame) -> DataFrame:
        """Rows of ``table`` whose keys are not in ``changed``."""
        gone = changed.select(*(F.col(k).alias(f"_{k}") for k in self.keys)).distinct()
        return table.join(gone, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in self.keys], "left_anti")

    def stage(self, changed: DataFrame, version: str) -> list[str]:
        """Write the changed rows under ``version``, and a full copy when it is time; returns the tables to commit."""
        self.snapshots.stage(self.changes, changed, version)
        if len(self._layers()[1]) + 1 < FULL_COPY_AFTER:
            return [self.changes]
        self.snapshots.stage(self.name, self.read(staged=version), version)
        return [self.changes, self.name]
