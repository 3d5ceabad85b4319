"""Integrity rules as data-quality jobs.

Parquet tables cannot enforce keys, NOT NULL or CHECK clauses, so each rule is
a query that returns its violations as ``(table_name, rule, row_key)``.  Row
rules are evaluated in one scan per table: every rule yields an optional rule
name, the names are collected into an array and exploded, so a table is read
once however many rules it has.  Key and reference rules are aggregations and
anti-joins.  A CHECK or a reference passes on null, as in SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.keys import key_text
from shopfloor.sources.schema import (
    CUSTOMER_TYPES,
    DOMAINS,
    KEYS,
    LENGTH_ROW_KEYS,
    LENGTHS,
    NOT_NULL_TABLES,
    POSITIVE,
    REFERENCES,
    REQUIRED,
    SCHEMAS,
)
from shopfloor.sources.tables import Tables

VIOLATION_COLUMNS = ("table_name", "rule", "row_key")


def _union(frames: list[DataFrame]) -> DataFrame:
    """Union of violation frames; callers take one distinct over the (small) union, not one per table."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def _types(table: str) -> dict[str, object]:
    return {f.name: f.dataType for f in SCHEMAS[table].fields}


def row_rules(df: DataFrame, table: str, rules: list[tuple[str, Column]], key_cols: tuple[str, ...]) -> DataFrame:
    """Violations of per-row rules; each rule is (name, condition true when broken)."""
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return (
        df.select(key_text(*key_cols, types=_types(table)).alias("row_key"), F.filter(names, lambda x: x.isNotNull()).alias("broken"))
        .filter(F.size("broken") > 0)
        .select(F.lit(table).alias("table_name"), F.explode("broken").alias("rule"), "row_key")
    )


def check_not_null(db: Tables) -> DataFrame:
    """Nulls in required or key columns."""
    frames = []
    for table in NOT_NULL_TABLES:
        keys = KEYS[table]
        cols = list(dict.fromkeys(keys + REQUIRED.get(table, ())))
        rules = [(f"not_null:{c}", F.col(c).isNull()) for c in cols]
        frames.append(row_rules(db[table], table, rules, keys))
    return _union(frames).distinct()


def check_positive(db: Tables) -> DataFrame:
    """Component prices, line quantities and reserved quantities that are not above zero."""
    frames = []
    for table, cols in POSITIVE.items():
        rules = [(f"positive:{c}", F.col(c) <= 0) for c in cols]
        frames.append(row_rules(db[table], table, rules, KEYS[table]))
    return _union(frames).distinct()


def check_domains(db: Tables) -> DataFrame:
    """Type and status values outside their allowed lists, compared exactly."""
    frames = []
    for table, cols in DOMAINS.items():
        rules = [(f"domain:{c}", ~F.col(c).isin(*allowed)) for c, allowed in cols.items()]
        frames.append(row_rules(db[table], table, rules, KEYS[table]))
    return _union(frames).distinct()


def check_type_bounds(db: Tables) -> DataFrame:
    """Text values longer than their declared length, counted in characters."""
    frames = []
    for table, limits in LENGTHS.items():
        rules = [(f"length:{c}", F.length(F.col(c)) > n) for c, n in limits.items()]
        frames.append(row_rules(db[table], table, rules, (LENGTH_ROW_KEYS[table],)))
    return _union(frames).distinct()


def check_primary_keys(db: Tables) -> DataFrame:
    """Key values held by two or more distinct rows, and key values containing a null."""
    frames = []
    for table, keys in KEYS.items():
        # Counting needs the keys alone; only rows that share a key are then compared whole.
        per_key = db[table].groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
        frames.append(row_rules(per_key, table, [("null_key", any_null)], keys))
        shared = per_key.filter("n > 1").select(*(F.col(k).alias(f"_{k}") for k in keys))
        alike = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
        distinct_rows = db[table].join(shared, alike, "left_semi").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        frames.append(row_rules(distinct_rows, table, [("duplicate_key", F.col("n") > 1)], keys))
    return _union(frames)


def check_foreign_keys(db: Tables) -> DataFrame:
    """Child rows whose reference names no parent row; a null reference passes."""
    frames = []
    for child, col, parent, parent_key in REFERENCES:
        keys = KEYS[child]
        # Many parents are dealt to many tasks, and the join deals their children out alike.
        parents = db.clustered(parent, db[parent].select(F.col(parent_key).alias("_parent")), "_parent").distinct()
        orphans = (
            db[child]
            .select(*dict.fromkeys(keys + (col,)))
            .filter(F.col(col).isNotNull())
            .join(parents, F.col(col) == F.col("_parent"), "left_anti")
        )
        frames.append(
            orphans.select(
                F.lit(child).alias("table_name"),
                F.lit(f"foreign_key:{col}").alias("rule"),
                key_text(*keys, types=_types(child)).alias("row_key"),
            )
        )
    return _union(frames).distinct()


def check_reservation_lines(db: Tables) -> DataFrame:
    """Reservations whose (order_id, product_id) names no order line."""
    lines = db["order_details"].select("order_id", "product_id").distinct()
    return (
        db["production_orders"]
        .select("order_id", "plan_id", "product_id")
        .distinct()
        .join(lines, ["order_id", "product_id"], "left_anti")
        .select(
            F.lit("production_orders").alias("table_name"),
            F.lit("reservation_line").alias("rule"),
            "order_id",
            "plan_id",
            "product_id",
        )
    )


def check_customer_subtypes(db: Tables) -> DataFrame:
    """Customers whose company or person part is missing, doubled, or whose type is unknown."""
    ctype = F.col("customer_type")
    company = F.col("company_name").isNotNull()
    person = F.col("first_name").isNotNull() & F.col("last_name").isNotNull()
    rules = F.array(
        F.when(
            ((ctype == F.lit("Company")) & ~company) | ((ctype == F.lit("Private")) & ~person),
            F.lit("missing_subtype"),
        ),
        F.when(company & person, F.lit("both_subtypes")),
        F.when(ctype.isNull() | ~ctype.isin(*CUSTOMER_TYPES), F.lit("unknown_type")),
    )
    return (
        db.distinct("customer_feed")
        .select("customer_id", F.filter(rules, lambda x: x.isNotNull()).alias("rules"))
        .select("customer_id", F.explode("rules").alias("rule"))
        .distinct()
    )


def row_rule_violations(db: Tables) -> DataFrame:
    """Not-null, positive, domain and length violations with one scan per table.

    Gives the same rows as those four checks together: every table's row
    rules go into one array, so each table is read once.
    """
    frames = []
    for table in SCHEMAS:
        keys = KEYS[table]
        rules = []
        if table in NOT_NULL_TABLES:
            cols = list(dict.fromkeys(keys + REQUIRED.get(table, ())))
            rules += [(f"not_null:{c}", F.col(c).isNull()) for c in cols]
        rules += [(f"positive:{c}", F.col(c) <= 0) for c in POSITIVE.get(table, ())]
        rules += [(f"domain:{c}", ~F.col(c).isin(*allowed)) for c, allowed in DOMAINS.get(table, {}).items()]
        rules += [(f"length:{c}", F.length(F.col(c)) > n) for c, n in LENGTHS.get(table, {}).items()]
        if rules:
            row_key = (LENGTH_ROW_KEYS[table],) if table in LENGTH_ROW_KEYS else keys
            frames.append(row_rules(db[table], table, rules, row_key))
    return _union(frames).distinct()


def all_violations(db: Tables) -> DataFrame:
    """Every violation row as (table_name, rule, row_key, hard); subtype warnings are not hard."""
    hard = _union(
        [
            row_rule_violations(db),
            check_primary_keys(db),
            check_foreign_keys(db),
            check_reservation_lines(db).select(
                "table_name",
                "rule",
                key_text("order_id", "plan_id", "product_id").alias("row_key"),
            ),
        ]
    ).withColumn("hard", F.lit(True))
    soft = check_customer_subtypes(db).select(
        F.lit("customer_feed").alias("table_name"),
        "rule",
        F.col("customer_id").cast("string").alias("row_key"),
        F.lit(False).alias("hard"),
    )
    return hard.unionByName(soft)


def violation_counts(violations: DataFrame) -> DataFrame:
    """(table_name, rule, violations, hard) per rule with at least one violation."""
    return violations.groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).alias("violations"), F.max("hard").alias("hard")
    )


def line_problems(db: Tables) -> DataFrame:
    """Distinct order lines with the list of reasons each fails (empty for clean lines).

    Lines are clustered on order_id by the distinct; the repeated-key count
    is a window over (order_id, product_id), which that clustering already
    satisfies, so it adds no shuffle.
    """
    from pyspark.sql import Window

    lines = db.distinct_on("order_details", "order_id")
    orders = db.distinct("sales_orders", "order_id").select("order_id", F.lit(True).alias("_order_known"))
    products = db.distinct("products", "product_id").select("product_id", F.lit(True).alias("_product_known"))
    same_key = F.count(F.lit(1)).over(Window.partitionBy("order_id", "product_id"))
    reasons = F.array(
        F.when(F.col("_order_known").isNull(), F.lit("unknown_order")),
        F.when(F.col("_product_known").isNull(), F.lit("unknown_product")),
        F.when(F.col("quantity").isNull(), F.lit("null_quantity")),
        F.when(F.col("unit_price").isNull(), F.lit("null_unit_price")),
        F.when(F.col("quantity") <= 0, F.lit("quantity_not_positive")),
        F.when((F.col("discount") < 0) | (F.col("discount") > 1), F.lit("discount_out_of_range")),
        F.when(F.col("_same_key") > 1, F.lit("repeated_key")),
    )
    return (
        lines.withColumn("_same_key", same_key)
        .join(orders, "order_id", "left")
        .join(products, "product_id", "left")
        .select(
            "order_id",
            "product_id",
            "quantity",
            "unit_price",
            "discount",
            F.filter(reasons, lambda x: x.isNotNull()).alias("reasons"),
        )
    )
