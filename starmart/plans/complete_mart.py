"""A mart that keeps every sale: keys without a row get a placeholder in their dimension.

So no line is lost when the fact is joined to its dimensions, every check of the
mart passes, and reports show such sales under "unknown".
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.revenue import line_revenue
from starmart.operators import mart as M
from starmart.operators import quality as Q
from starmart.operators.figures import FACT_KEYS
from starmart.plans.publish import trusted_dimensions
from starmart.plans.refresh import gate, whole_mart_report
from starmart.schemas import TABLES
from starmart.session import run_concurrently, run_dir
from starmart.sources.releases import Releases
from starmart.sources.tables import read_source
from starmart.sources.warehouse import Warehouse

UNKNOWN = "unknown"


def every_sale(order_details: DataFrame, orders: DataFrame) -> DataFrame:
    """The fact with one row per order line; lines of unknown orders have no customer, employee, shipper and date."""
    heads = Q.deduplicate(orders.select("order_id", "customer_id", "employee_id", F.col("ship_via").alias("shipper_id"), "order_date"),
                          ["order_id"], ["order_date"])
    return order_details.join(heads, "order_id", "left").select(*M.FACT_COLUMNS)


def key_for_null(column: str, kind: str) -> Column:
    """An aggregate over all known values of a key: one that none of them has."""
    if kind == "string":
        return F.concat(F.lit(UNKNOWN), F.repeat(F.lit("?"), F.greatest(F.max(F.length(column)) - len(UNKNOWN) + 1, F.lit(0))))
    if kind == "date":
        return F.date_add(F.coalesce(F.max(column), F.lit("9999-01-01").cast("date")), 1)
    return F.least(F.min(column), F.lit(0)) - 1


def with_placeholders(dimension: DataFrame, used: DataFrame) -> DataFrame:
    """The dimension with ``is_placeholder``, and a row for each used key that it lacks; its first text column says "unknown".

    ``used`` has one column, of different keys that are not null.
    """
    key, missing = dimension.columns[0], used.toDF("_key")
    missing = missing.join(dimension.select(key), F.col("_key") == F.col(key), "left_anti")
    label = next((c for c, kind in dimension.dtypes[1:] if kind == "string"), None)
    value = lambda c, kind: F.col("_key") if c == key else F.lit(UNKNOWN if c == label else None).cast(kind)
    rows = missing.select(*(value(c, kind).alias(c) for c, kind in dimension.dtypes), F.lit(True).alias("is_placeholder"))
    return dimension.withColumn("is_placeholder", F.lit(False)).unionByName(rows)


def publish_every_sale(releases: Releases, staging: dict[str, DataFrame], release: str) -> DataFrame:
    """Build and validate the mart from ``staging`` and publish it as a release; return placeholders, lines and revenue per dimension.

    Raises ``MartValidationError`` after writing the report if a check fails;
    readers then keep the release they had.
    """
    wh, read = releases.wh, releases.spark.read.parquet
    dimensions = trusted_dimensions(staging)
    raw = read(wh.write_version(every_sale(staging["order_details"], staging["orders"]), "every_sale"))
    # Keys of the fact, each value once; what follows works on them and not on the lines.
    values = {column: raw.select(column).distinct() for column, *_ in FACT_KEYS}

    def fill(column: str, name: str, key: str) -> tuple[object, str]:
        """The key that stands for null, and the folder of the dimension with its placeholders."""
        dimension = dimensions[name].select(key, *(c for c in dimensions[name].columns if c != key))
        kind = dict(raw.dtypes)[column]
        for_null = values[column].union(dimension.select(key)).agg(key_for_null(column, kind).alias("x")).first().x
        used = values[column].select(F.coalesce(column, F.lit(for_null).cast(kind)).alias(column))
        return for_null, wh.write_version(with_placeholders(dimension, used), f"{name}_with_placeholders")

    filled = run_concurrently([lambda k=k: fill(*k) for k in FACT_KEYS], 4)
    for_null = {column: value for (column, *_), (value, _) in zip(FACT_KEYS, filled)}
    fact = raw.select(*(F.coalesce(c, F.lit(for_null[c])).cast(kind).alias(c) if for_null.get(c) is not None else c for c, kind in raw.dtypes))
    marked = {name: read(path) for (_, name, _), (_, path) in zip(FACT_KEYS, filled)}
    tables = {name: df.drop("is_placeholder").select(dimensions[name].columns) for name, df in marked.items()}
    tables |= {"dim_suppliers": dimensions["dim_suppliers"], "fact_sales": fact}
    paths = dict(zip(tables, run_concurrently([lambda n=n: wh.write_version(tables[n], n) for n in tables], 4)))
    star = {name: read(path) for name, path in paths.items()}

    wh.replace_table(whole_mart_report(staging["order_details"], star), "validation_report")
    written = wh.table("validation_report")
    gate(written.collect(), written)
    releases.publish(release, paths)

    def placeholders(column: str, name: str, key: str) -> DataFrame:
        per_key = star["fact_sales"].groupBy(column).agg(F.count("*").alias("lines"), F.sum(line_revenue()).alias("revenue"))
        added = marked[name].where("is_placeholder").select(F.col(key).alias("_key"))
        return added.join(per_key, F.col("_key") == F.col(column)).agg(
            F.count("*").alias("placeholders"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")).select(F.lit(name).alias("dimension"), "*")

    return reduce(DataFrame.unionByName, [placeholders(*k) for k in FACT_KEYS])


def mart_keeping_all_sales(spark: SparkSession, source_dir: str, work_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Publish a mart without lost sales; how many placeholders each dimension needs, and for which lines and revenue."""
    work_dir = work_dir or run_dir(spark, "complete-mart")
    releases = Releases(Warehouse(spark, f"{work_dir}/warehouse", database or f"starmart_{uuid.uuid4().hex[:10]}"))
    return publish_every_sale(releases, {t: read_source(spark, source_dir, t) for t in TABLES}, "1")
