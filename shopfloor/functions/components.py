"""Connected components of an undirected graph given as a table of edges.

Alternates two star steps until the edges no longer change.  The large-star step
links every larger neighbour of a node to the smallest node it can see; the
small-star step does the same for the smaller neighbours.  Each step keeps the
components and shortens paths, so even a long chain settles in a number of rounds
that grows with the logarithm of its length, and in the end every node points
straight at the smallest node of its component.  A node never gets more edges than
it has neighbours, so hubs cost one row per neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("low", "src"))
    return (
        both.filter(F.col("dst") > F.col("src"))
        .join(smallest, "src")
        .select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(smallest, "src").filter(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.unionByName(smallest.withColumnRenamed("low", "dst")).distinct()


def _state(edges: DataFrame) -> tuple:
    """Row count and an order-free digest: equal for equal sets of edges."""
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")), F.sum(F.hash("dst", "src").cast("long"))
    ).first()
    return tuple(row)


def smallest_in_component(edges: DataFrame) -> DataFrame:
    """(node, low) for every node of ``edges`` (src, dst): the smallest node connected to it.

    Loops and rows with a null end count for nothing; a node that only has those is left out.
    """
    shared_dir(edges.sparkSession)
    edges = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    before = _state(edges)
    while before[0]:
        edges = _small_star(_large_star(edges)).checkpoint()
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("low")).unionByName(
        edges.select(F.col("dst").alias("node"), F.col("dst").alias("low")).distinct()
    )
