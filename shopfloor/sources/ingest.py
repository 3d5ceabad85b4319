"""Ingestion of the raw files: schema check, removal of repeated deliveries, customer split.

Every file is read with its declared schema.  Before anything is read in
full, the schema stored in each file's footer is compared with the declared
one (names and types, nullability aside); any mismatch stops the job before
a single table is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfloor.operators.quality import all_violations, check_customer_subtypes
from shopfloor.sources.schema import RAW_TABLES, SCHEMAS
from shopfloor.sources.snapshot import Snapshots, new_version
from shopfloor.sources.tables import Tables, table_path


class SchemaMismatch(ValueError):
    pass


def schema_problems(spark: SparkSession, root: str, name: str) -> list[str]:
    """Differences between a file's stored schema and the declared one (empty when they match)."""
    declared = {f.name: f.dataType for f in SCHEMAS[name].fields}
    stored = {f.name: f.dataType for f in spark.read.parquet(table_path(root, name)).schema.fields}
    problems = [f"missing column {c}" for c in declared if c not in stored]
    problems += [f"unexpected column {c}" for c in stored if c not in declared]
    problems += [
        f"column {c} is {stored[c].simpleString()}, declared {t.simpleString()}"
        for c, t in declared.items()
        if c in stored and stored[c] != t
    ]
    return problems


def check_schemas(spark: SparkSession, root: str, names: tuple[str, ...] = RAW_TABLES) -> None:
    problems = {name: schema_problems(spark, root, name) for name in names}
    bad = {k: v for k, v in problems.items() if v}
    if bad:
        raise SchemaMismatch(f"files differ from their declared schemas: {bad}")


def ingest_raw_tables(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Check schemas, drop exact repeats, validate, and publish all tables as one snapshot version.

    Returns one row per table with rows read, distinct rows and schema_ok.
    Violations of the integrity rules are written next to the snapshot under
    ``{out}/violations/v={version}``; the snapshot itself holds the distinct
    rows of every table.
    """
    check_schemas(spark, root)
    db = Tables(spark, root)
    snapshots = Snapshots(spark, out)
    version = new_version()
    snapshots.stage_all({name: db.distinct(name) for name in RAW_TABLES}, version)
    published = Tables(spark, root, {name: snapshots.read_staged(name, version) for name in RAW_TABLES})
    all_violations(published).write.mode("overwrite").parquet(f"{out.rstrip('/')}/violations/v={version}")
    snapshots.commit(version, list(RAW_TABLES), note="raw tables, repeats removed")
    read = _counts({name: db[name] for name in RAW_TABLES}, "rows_read")
    kept = _counts({name: published[name] for name in RAW_TABLES}, "distinct_rows")
    return read.join(kept, "table_name").withColumn("schema_ok", F.lit(True))


def _counts(frames: dict[str, DataFrame], column: str) -> DataFrame:
    """(table_name, column): row counts of several tables in one job."""
    parts = [df.select(F.lit(name).alias("table_name")) for name, df in frames.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias(column))


def split_customers(db: Tables) -> dict[str, DataFrame]:
    """The flat customer feed split into customers, companies and private_customers.

    A row goes to companies when its type is exactly 'Company' and to
    private_customers when exactly 'Private'; any other type to neither.
    """
    feed = db.distinct("customer_feed")
    customers = feed.select("customer_id", "customer_type", "address", "city", "post_code", "email", "phone")
    companies = feed.filter(F.col("customer_type") == F.lit("Company")).select("customer_id", "company_name", "nip")
    private = feed.filter(F.col("customer_type") == F.lit("Private")).select("customer_id", "first_name", "last_name")
    return {"customers": customers, "companies": companies, "private_customers": private}


def register_customers(spark: SparkSession, root: str, out: str) -> DataFrame:
    """Write the three customer tables and their subtype warnings; return customers with both subtypes joined."""
    db = Tables(spark, root)
    snapshots = Snapshots(spark, out)
    version = snapshots.publish(split_customers(db), note="customers")
    check_customer_subtypes(db).write.mode("overwrite").parquet(f"{out.rstrip('/')}/customer_warnings/v={version}")
    customers = snapshots.read("customers", version)
    companies = snapshots.read("companies", version)
    private = snapshots.read("private_customers", version)
    return customers.join(companies, "customer_id", "left").join(private, "customer_id", "left")
