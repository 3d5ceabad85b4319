"""Rows dealt into ranges of doc_id so that each row stands next to its successor."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows without a doc_id come first.
NO_ID = -(1 << 63)


def id_ranges(docs: DataFrame) -> list[int]:
    """The smallest doc_id of each of as many ranges as there are shuffle partitions, ascending."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(NO_ID)).alias("key")
    dealt = docs.select(key).repartitionByRange(parts, "key")
    return sorted(r.low for r in dealt.groupBy(F.spark_partition_id()).agg(F.min("key").alias("low")).collect())


def range_of(key: Column, heads: list[int]) -> Column:
    """The 1-based place of the last head that is not above ``key``, by binary search."""
    table, n = F.array(*[F.lit(h).cast("long") for h in heads]), len(heads)
    steps = [1 << b for b in reversed(range(n.bit_length()))]

    def step(found: Column, width: Column) -> Column:
        reach = found + width
        return F.when((reach <= n) & (F.get(table, reach - 1) <= key), reach).otherwise(found)

    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), step)


def beside_successors(docs: DataFrame) -> DataFrame:
    """(part, extra, doc_id, text) sorted by part, extra and doc_id within partitions.

    After the rows of each part comes one marked ``extra``: a copy of the row that follows
    them, which is the first row of the next part (after the last part: of the first).
    Whole texts are shuffled once.  Null texts become empty; rows that share a doc_id
    follow each other in the order of a hash of their text.
    """
    heads = id_ranges(docs)
    if not heads:
        return docs.select(F.lit(0).alias("part"), F.lit(False).alias("extra"), "doc_id", "text")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("doc_id", F.lit(NO_ID)).alias("_key"))
    rows = rows.withColumn("_at", range_of(F.col("_key"), heads))
    is_head = F.get(F.array(*[F.lit(h).cast("long") for h in heads]), F.col("_at") - 1) == F.col("_key")
    own = F.struct(F.col("_at").alias("part"), F.lit(False).alias("extra"))
    before = F.struct(F.when(F.col("_at") > 1, F.col("_at") - 1).otherwise(len(heads)).alias("part"), F.lit(True).alias("extra"))
    return (
        rows.select("doc_id", "text", "_key", F.explode(F.when(is_head, F.array(own, before)).otherwise(F.array(own))).alias("_to"))
        .select("_to.part", "_to.extra", "doc_id", "text", "_key")
        .repartition("part")
        .sortWithinPartitions("part", "extra", "_key", F.xxhash64("text"))
        .drop("_key")
    )
