"""Sales, inventory and production analytics for a furniture maker, on Spark.

The package is a set of DataFrame-to-DataFrame functions over the company's
tables (catalogue, bill of materials, calendar, customers, orders, payments,
production batches and their change feeds):

* ``sources``   typed scans, ingestion, versioned snapshots, calendar and demo data
* ``functions`` reusable column expressions (money, keys, work-day arithmetic) and SQL registration
* ``operators`` reports, business metrics, integrity checks, change application, planning
* ``plans``     runnable jobs of ``(spark, root)`` that read a folder of tables and write their results
* ``streaming`` Structured Streaming versions of the change jobs
"""

from shopfloor.sources.tables import Tables

__all__ = ["Tables"]
