"""Production planning: serving orders from stock, buildable quantities, batches and reservations.

Serving order lines and reserving batch output are running totals per
product.  They use the bucketed scans of :mod:`shopfloor.functions.scan`, so
a best-selling product is spread over many tasks, and matching order lines
to batches is an interval sweep over running totals: every line and batch
becomes one interval on the product's cumulative quantity axis, each start
point finds the interval of the other side containing it by a running
maximum, and each start point yields exactly one (line, batch) share.  No
pairs are enumerated, so the work stays linear in lines plus batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopfloor.functions.arith import ceil_div, floor_div
from shopfloor.functions.money import cents, line_value_nodiscount_null
from shopfloor.functions.scan import day_bucket, hour_bucket, running_max, running_maxes, running_sum
from shopfloor.functions.workdays import (
    add_work_days,
    weekday_number_to_date,
    weekdays_since_epoch_monday,
    work_day_ranks,
    work_days_up_to,
)
from shopfloor.operators.metrics import REPORT_DATE, production_cost
from shopfloor.operators.reports import distinct_lines
from shopfloor.session import shared_dir
from shopfloor.sources.tables import Tables

OPEN_PLAN_STATUSES = ("Planned", "In Production")

# Wholesale quantity tiers (min_quantity, discount): a line gets the discount of the
# largest threshold not above its quantity, unless its own discount is larger.
BULK_DISCOUNT_TIERS = ((20, "0.05"), (50, "0.10"), (200, "0.15"))


def serving_order() -> list[Column]:
    return [
        F.col("order_date").asc_nulls_last(),
        F.col("order_id").asc(),
        F.col("quantity").asc_nulls_first(),
        F.col("unit_price").asc_nulls_first(),
        F.col("discount").asc_nulls_first(),
    ]


def pending_lines(db: Tables) -> DataFrame:
    """Distinct lines of 'Pending' orders with a product and a positive quantity, with their order date."""
    orders = db.distinct("sales_orders", "order_id", "order_date", "status").filter(F.col("status") == F.lit("Pending"))
    return (
        distinct_lines(db)
        .filter(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
        .join(orders.select("order_id", "order_date"), "order_id")
    )


def allocate_orders(db: Tables) -> DataFrame:
    """Split pending lines into the part served from product stock and the part to produce.

    Lines of a product are served in order of order date (nulls last), order
    id, then quantity, price and discount; stock (null, negative or unknown
    read as 0) goes to earlier lines first.
    """
    stock = db.distinct("products", "product_id", "units_in_stock").select(
        "product_id", F.greatest(F.coalesce(F.col("units_in_stock"), F.lit(0)), F.lit(0)).alias("_stock")
    )
    lines = pending_lines(db).withColumn("_bucket", hour_bucket(F.col("order_date"), F.col("order_id")))
    scanned = running_sum(lines, ["product_id"], serving_order(), "quantity", "_bucket", "_earlier", inclusive=False)
    with_stock = scanned.join(stock, "product_id", "left").withColumn("_stock", F.coalesce("_stock", F.lit(0)))
    from_stock = F.least(F.col("quantity"), F.greatest(F.lit(0), F.col("_stock") - F.col("_earlier")))
    return with_stock.select(
        "order_id",
        "product_id",
        "quantity",
        cents(line_value_nodiscount_null()).alias("net_value"),
        from_stock.cast("int").alias("from_stock"),
        (F.col("quantity") - from_stock).cast("int").alias("to_produce"),
        "order_date",
        "unit_price",
        "discount",
    )


def allocation(db: Tables) -> DataFrame:
    return allocate_orders(db).select("order_id", "product_id", "quantity", "net_value", "from_stock", "to_produce")


def buildable_quantity(db: Tables) -> DataFrame:
    """How many units of each product the components in stock allow, and the limiting component.

    Needs are summed per (product, component); needs of 0 or less are
    ignored; ties between components go to the lowest component id.
    """
    bom = db.distinct("product_composition", "composition_id", "product_id", "component_id", "parts_counter")
    components = db.distinct("components", "component_id", "units_in_stock")
    need = bom.join(components.select("component_id"), "component_id").groupBy("product_id", "component_id").agg(
        F.sum("parts_counter").alias("need")
    )
    stock = F.greatest(F.coalesce(F.col("units_in_stock"), F.lit(0)), F.lit(0)).cast("long")
    units = floor_div(stock * 100, (F.col("need") * 100).cast("long"))
    best = (
        need.filter(F.col("need") > 0)
        .join(components, "component_id")
        .groupBy("product_id")
        .agg(F.min(F.struct(units.alias("units"), F.col("component_id"))).alias("best"))
    )
    products = db.distinct("products", "product_id")
    return products.join(best, "product_id", "left").select(
        "product_id",
        F.col("best.units").cast("long").alias("max_buildable"),
        F.col("best.component_id").alias("limiting_component_id"),
    )


def plan_production_batches(db: Tables, requests: DataFrame | None = None) -> DataFrame:
    """Re-plan batches: finish date in work days from daily capacity, and feasibility from parts in stock.

    ``requests`` has (plan_id, product_id, start_date, batch_size); by
    default every 'Planned' batch.  Requests do not compete for parts.
    """
    if requests is None:
        requests = db.distinct("production_plan", "product_id", "start_date", "batch_size", "status").filter(
            F.col("status") == F.lit("Planned")
        )
    requests = requests.select("plan_id", "product_id", "start_date", "batch_size")
    capacity = db.distinct("products", "product_id", "production_capacity")
    days = F.when(
        (F.col("production_capacity") > 0) & F.col("batch_size").isNotNull(),
        ceil_div(F.col("batch_size"), F.col("production_capacity")),
    )
    with_days = requests.join(capacity, "product_id", "left").withColumn("_days", days.cast("int"))
    dated = add_work_days(with_days, db.distinct("production_calendar"), "start_date", "_days", "out_date")
    buildable = buildable_quantity(db).select("product_id", "max_buildable")
    feasible = F.when(F.col("batch_size").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("max_buildable").isNull() | (F.col("batch_size") <= F.col("max_buildable"))
    )
    return dated.join(buildable, "product_id", "left").select(
        "plan_id",
        "product_id",
        "start_date",
        "out_date",
        "batch_size",
        F.lit("Planned").alias("status"),
        feasible.alias("feasible"),
    )


def open_supply(db: Tables) -> DataFrame:
    """Unfinished batches of known products with their free (unreserved) output."""
    plans = db.distinct("production_plan", "product_id", "out_date", "batch_size", "status").filter(
        F.col("status").isin(*OPEN_PLAN_STATUSES) & (F.col("batch_size") > 0)
    )
    known = db.distinct("products", "product_id")
    reserved = (
        db["production_orders"]
        .distinct()
        .filter(F.col("reserved_quantity") > 0)
        .groupBy("plan_id")
        .agg(F.sum("reserved_quantity").alias("_reserved"))
    )
    free = F.greatest(F.col("batch_size") - F.coalesce(F.col("_reserved"), F.lit(0)), F.lit(0))
    return (
        plans.join(known, "product_id", "left_semi")
        .join(reserved, "plan_id", "left")
        .select("plan_id", "product_id", "out_date", free.cast("long").alias("free"))
    )


def reserve_production(db: Tables, as_of: dt.datetime = REPORT_DATE) -> DataFrame:
    """Reserve free output of unfinished batches for pending lines that stock cannot serve.

    Lines keep their serving order; batches are taken by finish date (nulls
    last) then plan id.  A line and a batch share the overlap of their
    intervals on the product's cumulative quantity axis.
    """
    demand = allocate_orders(db).filter(F.col("to_produce") > 0)
    demand = running_sum(
        demand.withColumn("_bucket", hour_bucket(F.col("order_date"), F.col("order_id"))),
        ["product_id"],
        serving_order(),
        "to_produce",
        "_bucket",
        "d_end",
    ).select("product_id", "order_id", (F.col("d_end") - F.col("to_produce")).alias("d_start"), "d_end")
    shared_dir(db.spark)
    demand = demand.checkpoint()

    supply = open_supply(db).filter(F.col("free") > 0).withColumn("_bucket", day_bucket(F.col("out_date"), F.col("plan_id")))
    supply = running_sum(
        supply,
        ["product_id"],
        [F.col("out_date").asc_nulls_last(), F.col("plan_id").asc()],
        "free",
        "_bucket",
        "s_end",
    ).select("product_id", "plan_id", (F.col("s_end") - F.col("free")).alias("s_start"), "s_end").checkpoint()

    totals_d = demand.groupBy("product_id").agg(F.max("d_end").alias("d_total"))
    totals_s = supply.groupBy("product_id").agg(F.max("s_end").alias("s_total"))
    points = (
        demand.select("product_id", F.col("d_start").alias("pos"), F.lit(True).alias("is_d"), F.lit(False).alias("is_s"))
        .unionByName(
            supply.select("product_id", F.col("s_start").alias("pos"), F.lit(False).alias("is_d"), F.lit(True).alias("is_s"))
        )
        .groupBy("product_id", "pos")
        .agg(F.max("is_d").alias("is_d"), F.max("is_s").alias("is_s"))
        .join(totals_d, "product_id")
        .join(totals_s, "product_id")
        .filter(F.col("pos") < F.least("d_total", "s_total"))
        .withColumn("_d_here", F.when(F.col("is_d"), F.col("pos")))
        .withColumn("_s_here", F.when(F.col("is_s"), F.col("pos")))
        .withColumn("_bucket", F.floor(F.col("pos") / F.lit(1 << 20)).cast("long"))
    )
    order = [F.col("pos").asc()]
    points = running_maxes(points, ["product_id"], order, {"d_start": "_d_here", "s_start": "_s_here"}, "_bucket")
    shares = (
        points.select("product_id", "pos", "d_start", "s_start")
        .join(demand, ["product_id", "d_start"])
        .join(supply, ["product_id", "s_start"])
        .withColumn("reserved_quantity", F.least("d_end", "s_end") - F.col("pos"))
        .filter(F.col("reserved_quantity") > 0)
    )
    return shares.select(
        "order_id",
        "product_id",
        "plan_id",
        F.col("reserved_quantity").cast("int").alias("reserved_quantity"),
        F.lit(as_of).cast("timestamp_ntz").alias("reservation_date"),
    )


def bulk_discount(quantity: Column, tiers: tuple[tuple[int, str], ...] = BULK_DISCOUNT_TIERS) -> Column:
    """Discount of the largest tier threshold not above ``quantity``; 0.00 below every tier."""
    expr = None
    for threshold, discount in sorted(tiers, key=lambda t: -t[0]):
        value = F.lit(discount).cast("decimal(3,2)")
        cond = quantity >= F.lit(threshold)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(F.lit("0.00").cast("decimal(3,2)"))


def apply_bulk_discount(db: Tables, tiers: tuple[tuple[int, str], ...] = BULK_DISCOUNT_TIERS) -> DataFrame:
    """Raise line discounts to their quantity tier's discount, keeping any larger discount."""
    lines = db.distinct("order_details").filter(F.col("quantity").isNotNull())
    old = F.coalesce(F.col("discount"), F.lit("0.00").cast("decimal(3,2)"))
    return lines.select(
        "order_id",
        "product_id",
        "quantity",
        F.col("discount").alias("old_discount"),
        F.greatest(old, bulk_discount(F.col("quantity"), tiers)).cast("decimal(3,2)").alias("new_discount"),
    )


def material_requirements(db: Tables) -> DataFrame:
    """Components to buy to produce what pending orders cannot get from stock."""
    to_make = allocate_orders(db).filter(F.col("to_produce") > 0).groupBy("product_id").agg(
        F.sum("to_produce").alias("to_produce")
    )
    bom = db.distinct("product_composition", "composition_id", "product_id", "component_id", "parts_counter")
    components = db.distinct("components", "component_id", "units_in_stock", "reserved_quantity")
    demand = (
        to_make.join(bom, "product_id")
        .join(components.select("component_id"), "component_id")
        .groupBy("component_id")
        .agg(F.sum(F.col("to_produce") * F.col("parts_counter")).alias("demand"))
        .filter(F.col("demand") > 0)
    )
    free = F.coalesce(F.col("units_in_stock"), F.lit(0)) - F.col("reserved_quantity")
    return demand.join(components, "component_id").select(
        "component_id",
        F.col("demand").cast("decimal(38,2)").alias("demand"),
        free.cast("int").alias("free"),
        F.greatest(F.lit(0), F.col("demand") - free).cast("decimal(38,2)").alias("net_requirement"),
    )


def late_reservations(db: Tables) -> DataFrame:
    """Reservations whose batch is planned to finish after the order is due."""
    plans = db.distinct("production_plan", "plan_id", "out_date")
    orders = db.distinct("sales_orders", "order_id", "required_date")
    days_late = F.datediff(F.col("out_date"), F.to_date("required_date"))
    return (
        db["production_orders"]
        .select("order_id", "plan_id", "product_id")
        .distinct()
        .join(plans, "plan_id")
        .join(orders, "order_id")
        .filter(F.col("out_date").isNotNull() & F.col("required_date").isNotNull() & (days_late > 0))
        .select("order_id", "product_id", "plan_id", "out_date", "required_date", days_late.cast("int").alias("days_late"))
    )


def available_to_promise(db: Tables) -> DataFrame:
    """Stock on hand plus open production minus open order demand, per product."""
    supply = (
        db.distinct("production_plan")
        .filter(F.col("status").isin(*OPEN_PLAN_STATUSES) & (F.col("batch_size") > 0))
        .groupBy("product_id")
        .agg(F.sum("batch_size").alias("open_supply"))
    )
    open_orders = db.distinct("sales_orders", "order_id", "status").filter(F.col("status").isin("Pending", "In Production"))
    demand = (
        distinct_lines(db)
        .filter(F.col("quantity") > 0)
        .join(open_orders.select("order_id"), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("open_demand"))
    )
    products = db.distinct("products", "product_id", "units_in_stock")
    on_hand = F.coalesce(F.col("units_in_stock"), F.lit(0)).cast("long")
    sup = F.coalesce(F.col("open_supply"), F.lit(0)).cast("long")
    dem = F.coalesce(F.col("open_demand"), F.lit(0)).cast("long")
    return (
        products.join(supply, "product_id", "left")
        .join(demand, "product_id", "left")
        .select(
            "product_id",
            on_hand.alias("on_hand"),
            sup.alias("open_supply"),
            dem.alias("open_demand"),
            (on_hand + sup - dem).alias("available"),
        )
    )


def inventory_valuation(db: Tables) -> DataFrame:
    """Stock value of components in total and of products per category (at unit material cost)."""
    components = (
        db.distinct("components", "component_id", "units_in_stock", "component_price")
        .filter(F.col("units_in_stock") > 0)
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(F.col("units_in_stock") * F.col("component_price")).alias("value"),
        )
        .select(
            F.lit("components").alias("kind"),
            F.lit(None).cast("long").alias("category_id"),
            "items",
            F.coalesce(F.col("value"), F.lit(0)).cast("decimal(38,2)").alias("stock_value"),
        )
    )
    products = (
        db.distinct("products", "product_id", "category_id", "units_in_stock")
        .filter(F.col("units_in_stock") > 0)
        .join(production_cost(db), "product_id", "left")
        .groupBy("category_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(F.col("units_in_stock") * F.coalesce(F.col("production_cost"), F.lit(0))).alias("value"),
        )
        .select(
            F.lit("products").alias("kind"),
            "category_id",
            "items",
            F.coalesce(F.col("value"), F.lit(0)).cast("decimal(38,2)").alias("stock_value"),
        )
    )
    return components.unionByName(products)


def daily_production_load(db: Tables) -> DataFrame:
    """Planned output per product and day from open batches, against the product's daily capacity.

    Each batch is spread evenly over the days from its start to its planned
    finish, inclusive.
    """
    products = db.distinct("products", "product_id", "production_capacity")
    batches = (
        db.distinct("production_plan")
        .filter(
            F.col("status").isin(*OPEN_PLAN_STATUSES)
            & F.col("start_date").isNotNull()
            & F.col("out_date").isNotNull()
            & (F.col("out_date") >= F.col("start_date"))
            & (F.col("batch_size") > 0)
        )
        .join(products.select("product_id"), "product_id", "left_semi")
    )
    span = (F.datediff("out_date", "start_date") + 1).cast("double")
    per_day = batches.select(
        "product_id",
        F.explode(F.sequence("start_date", "out_date")).alias("day"),
        (F.col("batch_size").cast("double") / span).alias("units"),
    )
    load = per_day.groupBy("product_id", "day").agg(
        F.count(F.lit(1)).alias("active_batches"), F.sum("units").alias("planned_units")
    )
    return load.join(products, "product_id").select(
        "product_id",
        "day",
        "active_batches",
        "planned_units",
        (F.col("planned_units") / F.nullif(F.col("production_capacity"), F.lit(0)).cast("double")).alias("utilisation"),
    )


def realised_margin(db: Tables) -> DataFrame:
    """Units, revenue, material cost and margin per product from completed orders."""
    completed = db.distinct("sales_orders", "order_id", "status").filter(F.col("status") == F.lit("Completed"))
    per_product = (
        distinct_lines(db)
        .filter((F.col("quantity") > 0) & F.col("unit_price").isNotNull())
        .join(completed.select("order_id"), "order_id", "left_semi")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.sum(line_value_nodiscount_null()).alias("revenue"))
    )
    revenue = F.round(F.col("revenue"), 2)
    material = F.col("units") * F.col("production_cost")
    return per_product.join(production_cost(db), "product_id").select(
        "product_id",
        F.col("units").cast("long").alias("units"),
        revenue.cast("decimal(38,2)").alias("revenue"),
        material.cast("decimal(38,2)").alias("material_cost"),
        (revenue - material).cast("decimal(38,2)").alias("margin"),
    )


def schedule_plans_by_capacity(db: Tables) -> DataFrame:
    """Schedule each product's planned batches back to back on work days at its daily capacity.

    Work days are numbered on one axis: calendar work days first, then every
    Monday to Friday after the calendar's last date.  A batch needing ``d``
    days begins at the first work day on or after both its start date and
    the day after the previous batch's finish.  Unrolled, the finish index
    of batch i is ``D_i + max_{j <= i}(first_j - 1 - D_{j-1})`` with ``D`` the
    running total of days, so the whole schedule is a running sum and a
    running maximum per product, both computed with bucketed scans.
    """
    calendar = db.distinct("production_calendar")
    stats = calendar.agg(
        F.min("calendar_date").alias("first_day"),
        F.max("calendar_date").alias("last_day"),
        F.count(F.when(F.col("is_work_day") == F.lit(True), F.lit(1))).alias("work_days"),
    ).first()
    first_day, last_day, work_days = stats["first_day"], stats["last_day"], int(stats["work_days"] or 0)

    products = db.distinct("products", "product_id", "production_capacity").filter(F.col("production_capacity") > 0)
    batches = (
        db.distinct("production_plan", "plan_id", "product_id", "start_date", "batch_size", "status")
        .filter((F.col("status") == F.lit("Planned")) & F.col("start_date").isNotNull() & (F.col("batch_size") > 0))
        .join(products, "product_id")
        .withColumn("_days", ceil_div(F.col("batch_size"), F.col("production_capacity")))
        .withColumn("_probe", F.date_sub("start_date", 1))
    )

    def index_upto(day: Column) -> Column:
        """Work days up to and including ``day`` on the extended axis (needs the k lookup joined)."""
        if last_day is None:
            return weekdays_since_epoch_monday(day) - weekdays_since_epoch_monday(F.lit(dt.date(1970, 1, 4)))
        after = F.lit(work_days).cast("long") + weekdays_since_epoch_monday(day) - weekdays_since_epoch_monday(
            F.lit(last_day)
        )
        return (
            F.when(day < F.lit(first_day), F.lit(0).cast("long"))
            .when(day > F.lit(last_day), after)
            .otherwise(F.coalesce(F.col("_k"), F.lit(0).cast("long")))
        )

    upto = F.broadcast(work_days_up_to(calendar).select(F.col("day").alias("_probe"), F.col("k").alias("_k")))
    indexed = batches.join(upto, "_probe", "left").withColumn("_first", index_upto(F.col("_probe")) + 1).drop("_k")
    order = [F.col("start_date").asc(), F.col("plan_id").asc()]
    indexed = indexed.withColumn("_bucket", day_bucket(F.col("start_date"), F.col("plan_id")))
    summed = running_sum(indexed, ["product_id"], order, "_days", "_bucket", "_cum_days")
    summed = summed.withColumn("_a", F.col("_first") - 1 - (F.col("_cum_days") - F.col("_days")))
    maxed = running_max(summed, ["product_id"], order, "_a", "_bucket", "_m")
    finish_idx = F.col("_cum_days") + F.col("_m")
    positioned = maxed.withColumn("_finish", finish_idx).withColumn("_begin", finish_idx - F.col("_days") + 1)

    ranks = F.broadcast(work_day_ranks(calendar))

    def to_date(idx: str, out: str, frame: DataFrame) -> DataFrame:
        joined = frame.join(
            ranks.select(F.col("work_rank").alias(f"_r_{out}"), F.col("work_date").alias(f"_w_{out}")),
            F.col(idx) == F.col(f"_r_{out}"),
            "left",
        )
        beyond = weekday_number_to_date(
            F.col(idx) - F.lit(work_days) + weekdays_since_epoch_monday(F.lit(last_day) if last_day else F.lit(dt.date(1970, 1, 4)))
        )
        value = F.when(F.col(idx) <= F.lit(work_days), F.col(f"_w_{out}")).otherwise(beyond)
        return joined.withColumn(out, value).drop(f"_r_{out}", f"_w_{out}")

    dated = to_date("_finish", "scheduled_finish", to_date("_begin", "scheduled_start", positioned))
    return dated.select("plan_id", "product_id", "scheduled_start", "scheduled_finish")
