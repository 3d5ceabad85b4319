"""Grouping customer registrations that belong to one party.

Two registrations are linked when they share a normalised e-mail, the digits
of a tax id, or a phone number; groups are the connected components of
those links.  Each shared value links its holders to the smallest customer
id holding it (a star, not every pair), so a value shared by a third of all
customers still yields one edge per customer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.components import smallest_in_component
from shopfloor.sources.tables import Tables


def link_keys(customers: DataFrame) -> DataFrame:
    """(customer_id, key) for every linking value a registration holds."""
    email = F.lower(F.trim(F.col("email")))
    nip = F.regexp_replace(F.coalesce(F.col("nip"), F.lit("")), "[^0-9]", "")
    keys = [
        customers.select("customer_id", F.concat(F.lit("e:"), email).alias("key")).filter(email.isNotNull()),
        customers.select("customer_id", F.concat(F.lit("n:"), nip).alias("key")).filter(nip != ""),
        customers.select("customer_id", F.concat(F.lit("p:"), F.col("phone")).alias("key")).filter(
            F.col("phone").isNotNull()
        ),
    ]
    return reduce(lambda a, b: a.unionByName(b), keys).distinct()


def merge_duplicate_customers(db: Tables) -> DataFrame:
    """(customer_id, group_id, group_size): group_id is the smallest customer id of the linked group."""
    customers = db.distinct("customer_feed", "customer_id", "email", "nip", "phone")
    keys = link_keys(customers)
    anchors = keys.groupBy("key").agg(F.min("customer_id").alias("anchor"))
    edges = keys.join(anchors, "key").select(F.col("customer_id").alias("src"), F.col("anchor").alias("dst"))
    linked = smallest_in_component(edges)
    labels = (
        customers.select(F.col("customer_id").alias("node"))
        .distinct()
        .join(linked, "node", "left")
        .select("node", F.coalesce("low", "node").alias("label"))
    )
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("customer_id"), F.col("label").alias("group_id"), "group_size"
    )
