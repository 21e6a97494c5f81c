"""Builders of the six dimensions and the sales fact.

None of the builders filters, deduplicates or sorts: a dimension has one row
per staged row and the fact one row per pair of an order line and an order
row with equal ``order_id``.  Duplicates are left visible on purpose so that
the checks can find them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import CALENDAR_COLUMNS, calendar_columns

FACT_COLUMNS = [
    "order_id", "customer_id", "employee_id", "shipper_id", "product_id", "order_date",
    "unit_price", "quantity", "discount",
]

# The fixed calendar of the mart: 1,096 days from 1996-01-01 (to 1998-12-31).
CALENDAR_START = "1996-01-01"
CALENDAR_DAYS = 1096


def dim_customers(customers: DataFrame) -> DataFrame:
    """Analytic columns of each customer, unchanged."""
    return customers.select("customer_id", "company_name", "city", "region", "country")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Products with their category name and description flattened in.

    A left join keeps products whose category is null or unknown, with null
    labels.  Categories are tiny and keyed; the planner broadcasts them once
    it has measured them.
    """
    labels = categories.select("category_id", "category_name", "description")
    return products.join(labels, "category_id", "left").select(
        "product_id", "product_name", "category_name", "description", "supplier_id"
    )


def dim_employees(employees: DataFrame) -> DataFrame:
    """Employees with ``first_name || ' ' || last_name`` (null if either part is null)."""
    return employees.select(
        "employee_id",
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("employee_name"),
        "title",
        "hire_date",
    )


def dim_suppliers(suppliers: DataFrame) -> DataFrame:
    """Analytic columns of each supplier, unchanged."""
    return suppliers.select("supplier_id", "company_name", "city", "region", "country")


def dim_shippers(shippers: DataFrame) -> DataFrame:
    """Shipper id and name, unchanged."""
    return shippers.select("shipper_id", "company_name")


def dim_date(spark: SparkSession, start: str = CALENDAR_START, days: int = CALENDAR_DAYS) -> DataFrame:
    """A gap-free calendar of ``days`` days from ``start``."""
    dt.date.fromisoformat(start)
    full_date = F.date_add(F.lit(start).cast("date"), F.col("id").cast("int"))
    return spark.range(0, days, 1, numPartitions=1).select(*calendar_columns(full_date))


def calendar_between(bounds: DataFrame) -> DataFrame:
    """Calendar from January 1 of ``lo``'s year to December 31 of ``hi``'s year.

    ``bounds`` holds one row with date columns ``lo`` and ``hi``; when they are
    null the calendar is empty.  The calendar's size depends on the span of
    years, not on the data volume.
    """
    days = bounds.where(F.col("lo").isNotNull() & F.col("hi").isNotNull()).select(
        F.explode(
            F.sequence(
                F.trunc("lo", "year").cast("date"),
                F.date_add(F.add_months(F.trunc("hi", "year"), 12), -1),
                F.expr("INTERVAL 1 DAY"),
            )
        ).alias("d")
    )
    return days.select(*calendar_columns(F.col("d"))).select(*CALENDAR_COLUMNS)


def dim_date_from_data(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    """Calendar covering the whole years spanned by ``date_col``; empty for no dates."""
    bounds = df.agg(F.min(date_col).alias("lo"), F.max(date_col).alias("hi"))
    return calendar_between(bounds)


def fact_sales(order_details: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines joined to their order rows (inner join on ``order_id``).

    A line whose order appears twice appears twice; lines of unknown orders
    drop out.  Both inputs grow with the data, so this is a shuffle join on
    ``order_id`` (adaptive execution splits a skewed order if one occurs).
    """
    heads = orders.select(
        "order_id", "customer_id", "employee_id", F.col("ship_via").alias("shipper_id"), "order_date"
    )
    return order_details.join(heads, "order_id", "inner").select(*FACT_COLUMNS)


def build_dimensions(spark: SparkSession, staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All six dimensions from the staging tables."""
    return {
        "dim_customers": dim_customers(staging["customers"]),
        "dim_products": dim_products(staging["products"], staging["categories"]),
        "dim_employees": dim_employees(staging["employees"]),
        "dim_suppliers": dim_suppliers(staging["suppliers"]),
        "dim_shippers": dim_shippers(staging["shippers"]),
        "dim_date": dim_date(spark),
    }


def build_mart(spark: SparkSession, staging: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All seven mart tables (six dimensions and the fact) from staging."""
    mart = build_dimensions(spark, staging)
    mart["fact_sales"] = fact_sales(staging["order_details"], staging["orders"])
    return mart
