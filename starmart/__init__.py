"""starmart: dimensional ETL and sales analytics on Apache Spark.

The library snapshots the eight tables of an order-processing database,
stages them as compressed CSV, reloads them into typed staging tables,
builds a star schema of six dimensions and one order-line fact, validates
the result and answers revenue questions over it.  Everything is expressed
with DataFrame operations so that Catalyst plans the work and it scales
out with the cluster.

Layout:

* ``starmart.schemas``    declared source schemas and star-schema edges
* ``starmart.functions``  column expressions (revenue, calendar, CSV fields, typing)
* ``starmart.sources``    reading source tables, CSV stages and JDBC snapshots
* ``starmart.operators``  DataFrame -> DataFrame builders, checks and reports
* ``starmart.plans``      runnable jobs taking ``(spark, source_dir)``
* ``starmart.streaming``  Structured Streaming variants of the loads
"""

__version__ = "0.1.0"
