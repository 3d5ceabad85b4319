"""Mixing sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the corpus over its
present share.  Every document then draws its own number of copies from the Poisson
distribution with that mean by inverting it at a hash of the document's id, so any task
finds the same number without seeing another row, and a second run gives the same
mixture.  Copies are dealt out and ordered by a further hash, which shuffles the
mixture over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest mean that one inversion handles; larger means are drawn as sums of several.
MAX_MEAN = 8.0
#: Poisson counts beyond this have a probability under 2^-53 for means up to MAX_MEAN.
MAX_COUNT = 48
#: Sources up to this many travel to every task; more are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def tempered_rates(docs: DataFrame, temperature: float = 0.5, epochs: float = 1.0) -> DataFrame:
    """(source, rate) that bring each source's share of the text to share ** temperature.

    Shares count characters.  ``epochs`` scales the size of the whole mixture.  A null
    source is a source of its own.  Sources without any text keep a rate of ``epochs``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length("text")).cast("double").alias("size"))
    total = sizes.agg(F.sum("size").alias("all"), F.sum(F.pow("size", F.lit(temperature))).alias("tempered"))
    target = F.pow("size", F.lit(temperature)) / F.col("tempered") * F.col("all")
    return sizes.crossJoin(F.broadcast(total)).select(
        "source", F.coalesce(F.when(F.col("size") > 0, target / F.col("size")), F.lit(1.0)).alias("rate")
    ).withColumn("rate", F.col("rate") * F.lit(epochs))


def _cumulative(mean: Column) -> Column:
    """Poisson probabilities of at most 0, 1, ... MAX_COUNT events."""
    start = F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("sums"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        return F.struct(p.alias("p"), F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + p)).alias("sums"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(MAX_COUNT)), start, step, lambda acc: acc["sums"])


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Every document as often as it drew, in random order; ``copy_no`` counts a document's copies from 1.

    ``rates`` has one (source, rate) row per source; documents of other sources, and of
    sources with a null or non-positive rate, are left out.  Rows that share a doc_id
    draw the same number.  All columns of ``docs`` are kept (a ``copy_no`` is replaced).
    """
    draws = F.greatest(F.ceil(F.col("rate") / MAX_MEAN), F.lit(1)).cast("int")
    table = rates.filter(F.col("rate") > 0).select(
        F.col("source").alias("_source"), draws.alias("_draws"), _cumulative(F.col("rate") / draws).alias("_sums")
    )
    few = table.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    docs = docs.drop("copy_no")

    def drawn(i: Column) -> Column:
        u = F.shiftrightunsigned(F.xxhash64(F.lit(seed), i, "doc_id"), 11) / F.lit(float(1 << 53))
        return F.size(F.filter("_sums", lambda s: s <= u))

    copies = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda n, i: n + drawn(i))
    place = F.xxhash64(F.lit(seed), F.lit("order"), "doc_id", "copy_no")
    return (
        docs.join(F.broadcast(table) if few else table, docs["source"].eqNullSafe(table["_source"]))
        .select(*[docs[c] for c in docs.columns], F.posexplode(F.array_repeat(F.lit(1), copies)).alias("_at", "_one"))
        .withColumn("copy_no", F.col("_at") + 1)
        .drop("_at", "_one")
        .withColumn("_place", place)
        .repartition("_place")
        .sortWithinPartitions("_place")
        .drop("_place")
    )
