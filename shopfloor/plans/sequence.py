"""Change sets applied in order, each accepted only if the stock left by earlier accepted sets covers it.

A set's acceptance depends on which earlier sets were accepted, so the
answer is a sequential scan in principle.  It is computed exactly with a few
parallel rounds instead of one step per set.  Every set is accepted ('A'),
rejected ('R') or undecided ('U').  In each round, for every (set, component)
the stock the set would see is bounded using running sums over earlier sets
in order:

* the lowest stock subtracts the demand of accepted sets and of undecided
  sets whose demand is positive;
* the highest stock subtracts the demand of accepted sets and of undecided
  sets whose demand is negative (a negative parts counter adds stock).

A set whose demand fits under the lowest stock on every component is
accepted; a set whose demand exceeds the highest stock on some component is
rejected.  The earliest undecided set has no undecided set before it, so its
bounds are exact and every round decides at least it; in practice a round
decides most sets.  The running sums are bucketed scans, so a component used
by every set is still spread over many tasks, and the small set-status table
is checkpointed each round to keep the plan short.

An accepted set lowers a component's stock by ``ceil(demand)``, which equals
truncating ``stock - demand`` toward zero because the result is never
negative.  A null stock never blocks and stays null.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.scan import running_sums
from shopfloor.session import shared_dir

log = logging.getLogger(__name__)


def decide_in_order(
    sets: DataFrame,
    demand: DataFrame,
    order: list[str],
    bucket: Column,
) -> DataFrame:
    """(set_key, accepted) for sets applied in ``order``.

    ``sets`` has set_key, the ``order`` columns and ``blocked`` (rejected
    whatever the stock).  ``demand`` has (set_key, component_id, demand,
    units_in_stock) with decimal demand and the component's starting stock.
    """
    spark = sets.sparkSession
    shared_dir(spark)
    keyed = sets.select("set_key", *order, F.col("blocked")).withColumn("_bucket", bucket)
    demand = (
        demand.join(keyed.select("set_key", *order, "_bucket"), "set_key")
        .withColumn("_step", F.ceil(F.col("demand")).cast("long"))
        .checkpoint()
    )
    status = keyed.select(
        "set_key", F.when(F.col("blocked"), F.lit("R")).otherwise(F.lit("U")).alias("state")
    ).checkpoint()
    order_cols = [F.col(c).asc() for c in order]
    rounds, before = 0, None
    while left := status.filter(F.col("state") == "U").count():
        if left == before:
            raise RuntimeError(f"no set was decided in round {rounds}; {left} are left")
        rounds, before = rounds + 1, left
        rows = demand.join(status, "set_key")
        accepted_step = F.when(F.col("state") == "A", F.col("_step")).otherwise(F.lit(0))
        undecided = F.col("state") == "U"
        low = accepted_step + F.when(undecided & (F.col("_step") > 0), F.col("_step")).otherwise(F.lit(0))
        high = accepted_step + F.when(undecided & (F.col("_step") < 0), F.col("_step")).otherwise(F.lit(0))
        rows = rows.withColumn("_low_step", low).withColumn("_high_step", high)
        rows = running_sums(
            rows,
            ["component_id"],
            order_cols,
            {"_low_used": "_low_step", "_high_used": "_high_step"},
            "_bucket",
            inclusive=False,
        )
        stock = F.col("units_in_stock")
        fits_low = stock.isNull() | (stock - F.col("_low_used") - F.col("demand") >= 0)
        short_high = stock.isNotNull() & (stock - F.col("_high_used") - F.col("demand") < 0)
        decision = (
            rows.filter(undecided)
            .groupBy("set_key")
            .agg(
                F.min(fits_low.cast("int")).alias("_all_fit"),
                F.max(short_high.cast("int")).alias("_any_short"),
            )
        )
        new_state = (
            F.when(F.col("state") != "U", F.col("state"))
            .when(F.col("_all_fit").isNull(), F.lit("A"))
            .when(F.col("_all_fit") == 1, F.lit("A"))
            .when(F.col("_any_short") == 1, F.lit("R"))
            .otherwise(F.lit("U"))
        )
        status = status.join(decision, "set_key", "left").select("set_key", new_state.alias("state")).checkpoint()
        # The next round needs neither rejected sets nor components that no undecided set asks for.
        needed = demand.join(status.filter("state = 'U'"), "set_key", "left_semi").select("component_id").distinct()
        standing = demand.join(status.filter("state != 'R'"), "set_key", "left_semi")
        demand = standing.join(needed, "component_id", "left_semi").checkpoint()
    log.info("set order decided in %d rounds", rounds)
    return status.select("set_key", (F.col("state") == "A").alias("accepted"))


def stock_after(
    components: DataFrame, demand: DataFrame, decisions: DataFrame
) -> DataFrame:
    """(component_id, units_before, units_after): starting stock less the ceiling demand of accepted sets."""
    used = (
        demand.join(decisions.filter("accepted"), "set_key")
        .groupBy("component_id")
        .agg(F.sum(F.ceil(F.col("demand"))).alias("_used"))
    )
    after = F.when(F.col("_used").isNull(), F.col("units_in_stock")).otherwise(F.col("units_in_stock") - F.col("_used"))
    return components.join(used, "component_id", "left").select(
        "component_id", F.col("units_in_stock").alias("units_before"), after.cast("int").alias("units_after")
    )
