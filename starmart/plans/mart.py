"""Mart jobs: each dimension and the fact, built from the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import mart as M
from starmart.sources.tables import read_source


def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension: analytic columns of each customer row."""
    return M.dim_customers(read_source(spark, source_dir, "customers"))


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with its category name and description flattened in."""
    return M.dim_products(read_source(spark, source_dir, "products"), read_source(spark, source_dir, "categories"))


def dim_employees(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension with the display name."""
    return M.dim_employees(read_source(spark, source_dir, "employees"))


def dim_suppliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Supplier dimension with its geography."""
    return M.dim_suppliers(read_source(spark, source_dir, "suppliers"))


def dim_shippers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipper dimension."""
    return M.dim_shippers(read_source(spark, source_dir, "shippers"))


def dim_date_from_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar covering the whole years of the order dates present."""
    return M.dim_date_from_data(read_source(spark, source_dir, "orders"), "order_date")


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales fact: every order line paired with every order row of its order."""
    return M.fact_sales(read_source(spark, source_dir, "order_details"), read_source(spark, source_dir, "orders"))


def order_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension with the number of different orders of each day, so that days without any show up."""
    orders = read_source(spark, source_dir, "orders").groupBy(F.col("order_date").alias("full_date")).agg(
        F.count_distinct("order_id").alias("orders"))
    days = M.dim_date(spark).join(orders, "full_date", "left").withColumn("orders", F.coalesce("orders", F.lit(0)))
    return days.withColumn("has_orders", F.col("orders") > 0).select(*M.CALENDAR_COLUMNS, "has_orders", "orders")
