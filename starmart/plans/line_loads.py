"""Jobs on order lines that arrive as numbered loads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import line_loads as L
from starmart.operators import mart as M
from starmart.session import run_dir
from starmart.sources.releases import Releases
from starmart.sources.tables import read_source
from starmart.sources.warehouse import Warehouse

LINES, LOG = "current_lines", "applied_loads"
CURRENT = "order_id long, line_no long, product_id long, unit_price double, quantity long, discount double"


def read_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """The numbered loads of order lines."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/order_line_loads.parquet")


def apply_loads_into(releases: Releases, loads: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Apply the loads that were not applied yet; return what each load did when it was.

    The current lines, the fact made of them and the log of loads change
    together in a new release.  A load counts as applied also if it was
    refused, so giving it again changes nothing.  Loads must arrive in the
    order of their numbers: one that comes after a later one raises
    ``ValueError``.
    """
    spark, wh = releases.spark, releases.wh
    known = releases.current()
    if known is None:
        lines, log = spark.createDataFrame([], CURRENT), None
    else:
        before = releases.tables()
        lines, log = before[LINES], before[LOG]
        loads = loads.join(log.select("load_id"), "load_id", "left_anti")
        first, last = loads.agg({"load_id": "min"}).first()[0], log.agg({"load_id": "max"}).first()[0]
        if first is None:
            return log
        if last is not None and first < last:
            raise ValueError(f"load {first} comes after load {last}, which was applied")
    applied = L.apply_loads(lines, loads, orders, products)
    paths = {LINES: wh.write_version(applied.lines, LINES),
             LOG: wh.write_version(applied.report if log is None else log.unionByName(applied.report), LOG)}
    # A line is one row of the fact, so an order that was loaded twice counts once.
    heads = orders.dropDuplicates(["order_id"])
    paths["fact_sales"] = wh.write_version(M.fact_sales(spark.read.parquet(paths[LINES]), heads), "fact_sales")
    releases.publish(f"{int(known or 0) + 1}", paths)
    return spark.read.parquet(paths[LOG])


def apply_order_line_loads(spark: SparkSession, source_dir: str, work_dir: str | None = None, database: str | None = None) -> DataFrame:
    """Bring the current order lines and the sales fact up to date with all loads; one row per load."""
    work_dir = work_dir or run_dir(spark, "line-loads")
    releases = Releases(Warehouse(spark, f"{work_dir}/warehouse", database or f"starmart_{uuid.uuid4().hex[:10]}"))
    orders, products = (read_source(spark, source_dir, t) for t in ("orders", "products"))
    return apply_loads_into(releases, read_loads(spark, source_dir), orders, products)


def resent_or_genuine_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tell lines that were sent again or corrected from genuine further lines of the same product."""
    return L.resent_or_genuine(read_loads(spark, source_dir))
