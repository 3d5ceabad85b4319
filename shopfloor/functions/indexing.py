"""Dense 0-based positions of rows in a sort order, without a single-partition window.

Rows are range-partitioned on the ordering key and checkpointed, so the
partition boundaries stay fixed across the jobs that read them; each
partition numbers its own rows, and per-partition counts (one row per
partition) give each partition's offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfloor.session import shared_dir


def dense_index(df: DataFrame, key: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ascending order of the unique column ``key``."""
    spark = df.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, F.col(key)).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    return (
        local.join(F.broadcast(offsets), "_part")
        .withColumn(out, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_offset")
    )
