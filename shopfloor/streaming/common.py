"""Shared pieces of the streaming jobs: typed file streams, batch-keyed publication, running to completion.

Every job uses ``foreachBatch`` and publishes what a micro-batch changes as a
snapshot version named after the batch id.  Spark re-runs a micro-batch
that failed before its offsets were committed with the same id and the same
rows; the job then finds the version already published and skips it, or
rewrites the same staged files, so no change is applied twice.  Progress and
state live in the query's checkpoint folder, so a stopped job resumes where
it left off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.sources.schema import SCHEMAS
from shopfloor.sources.snapshot import Snapshots

INITIAL_VERSION = "0" * 20


def batch_version(batch_id: int) -> str:
    """Version name of a micro-batch; sorts after the initial version and in batch order."""
    return f"{batch_id + 1:020d}"


def table_stream(
    spark: SparkSession, root: str, name: str, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of a table's rows with its declared schema.

    ``source`` is a landing folder that new files of the table arrive in;
    without it the table's file under ``root`` is streamed (through a glob
    that matches exactly that file, since a file source lists folders).
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = source or f"{root.rstrip('/')}/{name}.parque[t]"
    return reader.parquet(path)


def drop_redeliveries(stream: DataFrame, key: str) -> DataFrame:
    """Drop repeated deliveries of the same ``key``, however late they come.

    State holds the keys seen so far and nothing else.  There is no watermark, because it
    would also drop rows that arrive late for the first time.
    """
    return stream.dropDuplicates([key])


def drop_repeated_rows(stream: DataFrame) -> DataFrame:
    """Drop rows equal to an earlier one; state holds 16 bytes for each distinct row, not the row."""
    filled = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in stream.columns]
    marked = stream.withColumn("_digest", F.unhex(F.md5(F.concat_ws("|", *filled).cast("binary"))))
    return marked.dropDuplicates(["_digest"]).drop("_digest")


def run_until_caught_up(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> None:
    """Process everything available now through ``handle``, then stop; resumes from ``checkpoint``."""
    writer = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


class BatchPublisher:
    """Publishes one snapshot version per micro-batch and skips batches already published."""

    def __init__(self, spark: SparkSession, root: str):
        self.snapshots = Snapshots(spark, root)

    def initialise(self, tables: dict[str, DataFrame]) -> None:
        if self.snapshots.latest_version() is None:
            self.snapshots.publish(tables, note="initial state", version=INITIAL_VERSION)

    def done(self, batch_id: int) -> bool:
        return self.snapshots.has_version(batch_version(batch_id))
