"""Declared schemas of the company's tables and the integrity rules attached to them.

Ids are 64-bit integers, money is decimal(10,2), discounts are decimal(3,2)
fractions and timestamps are plant-local ``timestamp_ntz``.  Every scan uses
these schemas, so no type is ever inferred from a file.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
STR = StringType()
BOOL = BooleanType()
DATE = DateType()
TS = TimestampNTZType()
MONEY = DecimalType(10, 2)
FRACTION = DecimalType(3, 2)


def _struct(*cols: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


# The twelve raw tables, as delivered.
SCHEMAS: dict[str, StructType] = {
    "categories": _struct(("category_id", LONG), ("category_name", STR), ("description", STR)),
    "components": _struct(
        ("component_id", LONG),
        ("component_name", STR),
        ("reserved_quantity", INT),
        ("component_price", MONEY),
        ("units_in_stock", INT),
    ),
    "products": _struct(
        ("product_id", LONG),
        ("product_name", STR),
        ("category_id", LONG),
        ("unit_price", MONEY),
        ("units_in_stock", INT),
        ("production_capacity", INT),
        ("discontinued", BOOL),
    ),
    "product_composition": _struct(
        ("composition_id", LONG),
        ("product_id", LONG),
        ("component_id", LONG),
        ("parts_counter", MONEY),
    ),
    "production_calendar": _struct(
        ("calendar_date", DATE),
        ("day_of_week_name", STR),
        ("is_work_day", BOOL),
        ("description", STR),
    ),
    "customer_feed": _struct(
        ("customer_id", LONG),
        ("customer_type", STR),
        ("address", STR),
        ("city", STR),
        ("post_code", STR),
        ("email", STR),
        ("phone", STR),
        ("first_name", STR),
        ("last_name", STR),
        ("company_name", STR),
        ("nip", STR),
        ("registered_at", TS),
    ),
    "sales_orders": _struct(
        ("order_id", LONG),
        ("customer_id", LONG),
        ("order_date", TS),
        ("required_date", TS),
        ("status", STR),
    ),
    "order_details": _struct(
        ("order_id", LONG),
        ("product_id", LONG),
        ("quantity", INT),
        ("unit_price", MONEY),
        ("discount", FRACTION),
    ),
    "payment_feed": _struct(
        ("payment_event_id", LONG),
        ("order_id", LONG),
        ("payment_status", STR),
        ("payment_method", STR),
        ("changed_at", TS),
        ("received_at", TS),
    ),
    "production_plan": _struct(
        ("plan_id", LONG),
        ("product_id", LONG),
        ("start_date", DATE),
        ("out_date", DATE),
        ("batch_size", INT),
        ("status", STR),
        ("actual_production_cost", MONEY),
    ),
    "production_orders": _struct(
        ("order_id", LONG),
        ("product_id", LONG),
        ("plan_id", LONG),
        ("reserved_quantity", INT),
        ("reservation_date", TS),
    ),
    "plan_changes": _struct(
        ("change_id", LONG),
        ("plan_id", LONG),
        ("product_id", LONG),
        ("batch_size", INT),
        ("old_status", STR),
        ("new_status", STR),
        ("changed_at", TS),
        ("received_at", TS),
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Tables built from the raw ones (customer split and current payment state).
DERIVED_SCHEMAS: dict[str, StructType] = {
    "customers": _struct(
        ("customer_id", LONG),
        ("customer_type", STR),
        ("address", STR),
        ("city", STR),
        ("post_code", STR),
        ("email", STR),
        ("phone", STR),
    ),
    "companies": _struct(("customer_id", LONG), ("company_name", STR), ("nip", STR)),
    "private_customers": _struct(("customer_id", LONG), ("first_name", STR), ("last_name", STR)),
    "payments": _struct(
        ("order_id", LONG),
        ("payment_status", STR),
        ("payment_method", STR),
        ("changed_at", TS),
        ("events", LONG),
    ),
}

# Primary keys (simple and composite).
KEYS: dict[str, tuple[str, ...]] = {
    "categories": ("category_id",),
    "components": ("component_id",),
    "products": ("product_id",),
    "product_composition": ("composition_id",),
    "production_calendar": ("calendar_date",),
    "customer_feed": ("customer_id",),
    "sales_orders": ("order_id",),
    "order_details": ("order_id", "product_id"),
    "payment_feed": ("payment_event_id",),
    "production_plan": ("plan_id",),
    "production_orders": ("order_id", "plan_id", "product_id"),
    "plan_changes": ("change_id",),
}

# Tables of later systems (bank, shop floor, purchasing); the integrity rules don't cover them.
FEED_SCHEMAS: dict[str, StructType] = {
    "payment_receipts": _struct(("receipt_id", LONG), ("order_id", LONG), ("amount", DecimalType(12, 2)), ("booked_on", DATE)),
    "batch_runs": _struct(
        ("run_id", LONG),
        ("plan_id", LONG),
        ("started_at", TS),
        ("finished_at", TS),
        ("good_units", INT),
        ("scrapped_units", INT),
    ),
    "purchase_orders": _struct(
        ("purchase_order_id", LONG),
        ("supplier_id", LONG),
        ("component_id", LONG),
        ("quantity", INT),
        ("unit_price", MONEY),
        ("ordered_at", TS),
        ("promised_date", DATE),
        ("status", STR),
    ),
    "component_deliveries": _struct(("delivery_id", LONG), ("purchase_order_id", LONG), ("quantity", INT), ("delivered_at", TS)),
}

# A key column whose rows are promised to be exact copies when the key repeats.
# Such tables are deduplicated on that key, which also clusters them for joins.
COPY_KEYS: dict[str, str] = {
    "categories": "category_id",
    "components": "component_id",
    "products": "product_id",
    "product_composition": "composition_id",
    "production_calendar": "calendar_date",
    "customer_feed": "customer_id",
    "sales_orders": "order_id",
    "payment_feed": "payment_event_id",
    "production_plan": "plan_id",
    "plan_changes": "change_id",
    "payment_receipts": "receipt_id",
    "batch_runs": "run_id",
    "purchase_orders": "purchase_order_id",
    "component_deliveries": "delivery_id",
}

# Columns the schema declares NOT NULL, beyond the key columns.
REQUIRED: dict[str, tuple[str, ...]] = {
    "categories": ("category_name",),
    "components": ("component_name", "reserved_quantity", "component_price"),
    "products": ("product_name", "unit_price", "production_capacity", "discontinued"),
    "product_composition": ("parts_counter",),
    "customer_feed": ("customer_type",),
    "order_details": ("order_id", "product_id", "quantity", "unit_price"),
    "production_orders": ("order_id", "product_id", "plan_id", "reserved_quantity"),
}

# Tables covered by the not-null rule (the calendar has no required column of its own).
NOT_NULL_TABLES: tuple[str, ...] = (
    "categories",
    "components",
    "products",
    "product_composition",
    "customer_feed",
    "sales_orders",
    "order_details",
    "production_plan",
    "production_orders",
    "plan_changes",
    "payment_feed",
)

# Columns that must be above zero.
POSITIVE: dict[str, tuple[str, ...]] = {
    "components": ("component_price",),
    "order_details": ("quantity",),
    "production_orders": ("reserved_quantity",),
}

# Allowed values, compared exactly.
CUSTOMER_TYPES = ("Private", "Company")
ORDER_STATUSES = ("Pending", "In Production", "Completed", "Cancelled")
PAYMENT_STATUSES = ("Pending", "Paid", "Unpaid")
PLAN_STATUSES = ("Planned", "In Production", "Completed")

DOMAINS: dict[str, dict[str, tuple[str, ...]]] = {
    "customer_feed": {"customer_type": CUSTOMER_TYPES},
    "sales_orders": {"status": ORDER_STATUSES},
    "payment_feed": {"payment_status": PAYMENT_STATUSES},
    "production_plan": {"status": PLAN_STATUSES},
    "plan_changes": {"old_status": PLAN_STATUSES, "new_status": PLAN_STATUSES},
}

# Single-column references: (child table, column) -> (parent table, parent key).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("products", "category_id", "categories", "category_id"),
    ("product_composition", "product_id", "products", "product_id"),
    ("product_composition", "component_id", "components", "component_id"),
    ("sales_orders", "customer_id", "customer_feed", "customer_id"),
    ("order_details", "order_id", "sales_orders", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("payment_feed", "order_id", "sales_orders", "order_id"),
    ("production_plan", "product_id", "products", "product_id"),
    ("production_orders", "plan_id", "production_plan", "plan_id"),
    ("plan_changes", "plan_id", "production_plan", "plan_id"),
)

# Declared text lengths, in characters.
LENGTHS: dict[str, dict[str, int]] = {
    "categories": {"category_name": 50, "description": 500},
    "components": {"component_name": 100},
    "products": {"product_name": 100},
    "customer_feed": {
        "customer_type": 20,
        "address": 100,
        "city": 50,
        "post_code": 10,
        "email": 100,
        "phone": 20,
        "first_name": 50,
        "last_name": 50,
        "company_name": 100,
        "nip": 15,
    },
    "sales_orders": {"status": 20},
    "payment_feed": {"payment_status": 20, "payment_method": 50},
    "production_plan": {"status": 20},
    "production_calendar": {"day_of_week_name": 20, "description": 100},
}

# Key used to name a row in length reports (one column per table).
LENGTH_ROW_KEYS: dict[str, str] = {
    "categories": "category_id",
    "components": "component_id",
    "products": "product_id",
    "customer_feed": "customer_id",
    "sales_orders": "order_id",
    "payment_feed": "payment_event_id",
    "production_plan": "plan_id",
    "production_calendar": "calendar_date",
}
