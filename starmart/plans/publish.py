"""Publishing a sales mart in which every key resolves.

Order lines that would break a report, because their order or one of their
dimension rows is missing, go to a quarantine with the key that failed.  The
mart is validated before it is published; readers then change to all of its
tables at once.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.revenue import revenue_sum
from starmart.operators import mart as M
from starmart.operators import quality as Q
from starmart.plans.refresh import foreign_key_checks, gate, total_checks
from starmart.schemas import TABLES
from starmart.session import run_concurrently, run_dir
from starmart.sources.releases import Releases
from starmart.sources.tables import read_source
from starmart.sources.warehouse import Warehouse

PUBLISHED = "published"


def trusted_dimensions(staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six dimensions with one row per key, so that a join to them never repeats a line.

    The calendar covers all order dates.
    """
    built = {
        "dim_customers": M.dim_customers(staging["customers"]),
        "dim_products": M.dim_products(staging["products"], staging["categories"]),
        "dim_employees": M.dim_employees(staging["employees"]),
        "dim_suppliers": M.dim_suppliers(staging["suppliers"]),
        "dim_shippers": M.dim_shippers(staging["shippers"]),
    }
    unique = {name: Q.deduplicate(df, [df.columns[0]], [df.columns[1]]) for name, df in built.items()}
    return unique | {"dim_date": M.dim_date_from_data(staging["orders"])}


def judged_lines(order_details: DataFrame, orders: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Every order line once, with the columns of the fact and its ``outcome``.

    The outcome is the first key that fails, or ``published``.  Keys of the
    order are looked up once per order and not once per line.  Of several
    rows with one order_id, the one with the earliest date counts.
    """
    heads = orders.where("order_id is not null").select(
        "order_id", "customer_id", "employee_id", F.col("ship_via").alias("shipper_id"), "order_date"
    )
    heads = Q.deduplicate(heads, ["order_id"], ["order_date"]).withColumnRenamed("order_id", "_order_id")

    def look_up(df: DataFrame, dimension: str, key: str) -> DataFrame:
        return df.join(dimensions[dimension].select(F.col(key).alias(f"_{key}")), F.col(key) == F.col(f"_{key}"), "left")

    for dimension, key in (("dim_customers", "customer_id"), ("dim_employees", "employee_id"), ("dim_shippers", "shipper_id")):
        heads = look_up(heads, dimension, key)
    lines = look_up(order_details.join(heads, F.col("order_id") == F.col("_order_id"), "left"), "dim_products", "product_id")
    failed = [F.when(F.col(f"_{key}").isNull(), key) for key in ("order_id", "customer_id", "employee_id", "shipper_id", "product_id")]
    no_date = F.when(F.col("order_date").isNull(), "order_date")
    return lines.select(*M.FACT_COLUMNS, F.coalesce(*failed, no_date, F.lit(PUBLISHED)).alias("outcome"))


def publish_into(releases: Releases, staging: dict[str, DataFrame], release: str) -> DataFrame:
    """Build and validate the mart and publish it as ``release``; return lines and revenue per outcome.

    Raises ``MartValidationError`` after writing the report if a check fails.
    Readers then stay with the release that they had, as they do if the run
    stops at any other point.
    """
    wh = releases.wh
    read = wh.spark.read.parquet
    dimensions = trusted_dimensions(staging)
    paths = dict(zip(dimensions, run_concurrently(
        [lambda n=n, df=df: wh.write_version(df, n) for n, df in dimensions.items()], 4)))
    star = {name: read(path) for name, path in paths.items()}
    judged = read(wh.write_version(judged_lines(staging["order_details"], staging["orders"], star), "judged_lines"))
    paths["fact_sales"] = wh.write_version(judged.where(F.col("outcome") == PUBLISHED).drop("outcome"), "fact_sales")
    paths["quarantined_lines"] = wh.write_version(judged.where(F.col("outcome") != PUBLISHED), "quarantined_lines")
    star["fact_sales"] = read(paths["fact_sales"])

    every_line = star["fact_sales"].unionByName(read(paths["quarantined_lines"]).drop("outcome"))
    checks = total_checks(staging["order_details"], every_line) + foreign_key_checks(star)
    report = reduce(DataFrame.unionByName, checks).withColumn("passed", F.col("failures") == 0)
    wh.replace_table(report, "validation_report")
    written = wh.table("validation_report")
    gate(written.collect(), written)
    releases.publish(release, paths)
    return judged.groupBy("outcome").agg(F.count(F.lit(1)).alias("lines"), revenue_sum().alias("revenue"))


def publish_trusted_mart(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                         database: str | None = None, release: str | None = None) -> DataFrame:
    """Publish the lines whose keys all resolve, quarantine the others, and count both by outcome.

    Without a name, the release gets one of its own.
    """
    work_dir = work_dir or run_dir(spark, "publish")
    wh = Warehouse(spark, f"{work_dir}/warehouse", database or f"starmart_{uuid.uuid4().hex[:10]}")
    return publish_into(Releases(wh), {t: read_source(spark, source_dir, t) for t in TABLES}, release or uuid.uuid4().hex)
