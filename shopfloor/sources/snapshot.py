"""Versioned table snapshots with all-or-nothing publication.

A snapshot folder holds one sub-folder per table and version,
``{root}/{table}/v={version}``, and a manifest per version,
``{root}/_manifest/v={version}``.  Publishing writes every table first and the
manifest last; readers only follow manifests, so a failed publication leaves
no visible trace and a published version is never changed.  Versions sort by
time of publication.  This assumes one writer per snapshot folder.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARALLEL_WRITES = 8


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def only_missing(error: AnalysisException) -> None:
    """Raise ``error`` again unless it says that a path does not exist."""
    if error.getCondition() != "PATH_NOT_FOUND":
        raise error


class Snapshots:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def stage(self, name: str, df: DataFrame, version: str) -> DataFrame:
        """Write one table of a version that is not yet published; returns it as read back."""
        df.write.mode("overwrite").parquet(self.table_path(name, version))
        return self.read_staged(name, version)

    def read_staged(self, name: str, version: str) -> DataFrame:
        return self.spark.read.parquet(self.table_path(name, version))

    def commit(self, version: str, names: list[str], note: str = "") -> str:
        """Publish staged tables by writing the manifest that names them."""
        rows = [(version, name, self.table_path(name, version), note) for name in names]
        manifest = self.spark.createDataFrame(rows, "version string, table_name string, path string, note string")
        manifest.coalesce(1).write.mode("overwrite").json(f"{self.root}/_manifest/v={version}")
        return version

    def stage_all(self, tables: dict[str, DataFrame], version: str) -> None:
        """Write several tables of one version as concurrent Spark jobs (the scheduler shares the cluster)."""
        if len(tables) <= 1:
            for name, df in tables.items():
                self.stage(name, df, version)
            return
        with ThreadPoolExecutor(max_workers=min(len(tables), PARALLEL_WRITES)) as pool:
            for future in [pool.submit(self.stage, name, df, version) for name, df in tables.items()]:
                future.result()

    def publish(self, tables: dict[str, DataFrame], note: str = "", version: str | None = None) -> str:
        """Write all tables, then the manifest naming them; returns the version."""
        version = version or new_version()
        self.stage_all(tables, version)
        return self.commit(version, list(tables), note)

    def manifests(self) -> DataFrame:
        return self.spark.read.schema(
            "version string, table_name string, path string, note string, v string"
        ).json(f"{self.root}/_manifest")

    def latest_version(self) -> str | None:
        try:
            row = self.manifests().agg(F.max("version").alias("v")).first()
        except AnalysisException as error:
            only_missing(error)
            return None
        return row["v"] if row else None

    def has_version(self, version: str) -> bool:
        """Whether ``version`` was published (its manifest exists)."""
        try:
            return self.spark.read.json(f"{self.root}/_manifest/v={version}").limit(1).count() > 0
        except AnalysisException as error:
            only_missing(error)
            return False

    def read_all(self, name: str, schema: str | None = None) -> DataFrame | None:
        """Union of a table over every published version (for tables that versions append to)."""
        try:
            paths = [r["path"] for r in self.manifests().filter(F.col("table_name") == name).select("path").collect()]
        except AnalysisException as error:
            only_missing(error)
            paths = []
        if not paths:
            return self.spark.createDataFrame([], schema) if schema else None
        return self.spark.read.parquet(*paths)

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.latest_version()
        if version is None:
            raise FileNotFoundError(f"nothing published under {self.root}")
        return self.spark.read.parquet(self.table_path(name, version))
