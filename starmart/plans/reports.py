"""Report jobs: revenue questions answered over the sales mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import mart as M
from starmart.operators import reports as R
from starmart.operators.slice import revenue_by_any_attribute as slice_by_any_attribute
from starmart.schemas import TABLES
from starmart.sources.tables import read_source


def _t(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, source_dir, n) for n in names]


def revenue_by_year_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines by order year and product category (the flagship report)."""
    return R.revenue_by_year_category(*_t(spark, source_dir, "order_details", "orders", "products", "categories"))


def revenue_by_customer_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and buying customers by customer country."""
    return R.revenue_by_customer_country(*_t(spark, source_dir, "order_details", "orders", "customers"))


def revenue_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and orders per employee with the display name."""
    return R.revenue_by_employee(*_t(spark, source_dir, "order_details", "orders", "employees"))


def revenue_by_shipper_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines per shipper and order year."""
    return R.revenue_by_shipper_year(*_t(spark, source_dir, "order_details", "orders", "shippers"))


def revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and orders per calendar month."""
    return R.revenue_by_month(*_t(spark, source_dir, "order_details", "orders"))


def revenue_by_supplier_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, lines and suppliers by supplier country, via each sold product."""
    return R.revenue_by_supplier_country(*_t(spark, source_dir, "order_details", "orders", "products", "suppliers"))


def revenue_by_day_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines per weekday of the order date, weekend days marked."""
    return R.revenue_by_day_name(*_t(spark, source_dir, "order_details", "orders"))


def top_supplier_regions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten suppliers with the most revenue, with region and country."""
    return R.top_supplier_regions(*_t(spark, source_dir, "order_details", "orders", "products", "suppliers"))


def revenue_for_country_year_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue by category for German customers' orders of 1998."""
    return R.revenue_for_country_year_by_category(
        *_t(spark, source_dir, "order_details", "orders", "customers", "products", "categories"),
        country="Germany",
        year=1998,
    )


def discount_band_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross and net revenue per discount level."""
    return R.discount_band_revenue(*_t(spark, source_dir, "order_details", "orders"))


def revenue_rollup_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue subtotals at month, quarter, year and total level."""
    return R.revenue_rollup_calendar(*_t(spark, source_dir, "order_details", "orders"))


def revenue_cube_country_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue for every customer country and category combination, with all subtotals."""
    return R.revenue_cube_country_category(
        *_t(spark, source_dir, "order_details", "orders", "customers", "products", "categories")
    )


def top_products_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three products with the most revenue in each category."""
    return R.top_products_per_category(*_t(spark, source_dir, "order_details", "orders", "products", "categories"))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the most revenue, with name and order count."""
    return R.top_customers(*_t(spark, source_dir, "order_details", "orders", "customers"))


def cumulative_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with the running year-to-date total."""
    return R.cumulative_revenue_by_month(*_t(spark, source_dir, "order_details", "orders"))


def category_revenue_yoy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per category and year with the previous year's revenue and growth."""
    return R.category_revenue_yoy(*_t(spark, source_dir, "order_details", "orders", "products", "categories"))


def customer_order_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: first and last order date, distinct orders and lifetime revenue."""
    return R.customer_order_history(*_t(spark, source_dir, "orders", "order_details"))


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active customers per first-order cohort and months since the cohort month."""
    return R.customer_cohort_retention(*_t(spark, source_dir, "orders"))


def average_order_value_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, revenue and average order value by customer country."""
    return R.average_order_value_by_country(*_t(spark, source_dir, "order_details", "orders", "customers"))


def employee_sales_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every employee ranked by revenue within their title."""
    return R.employee_sales_rank(*_t(spark, source_dir, "employees", "order_details", "orders"))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order of the fact with lines, quantity and revenue."""
    return R.order_totals(*_t(spark, source_dir, "order_details", "orders"))


def calendar_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact lines per order year and whether the fixed calendar covers the year."""
    return R.calendar_coverage(*_t(spark, source_dir, "order_details", "orders"))


def employee_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each employee's reporting chain resolved to its top manager, with depth and status."""
    from starmart.operators.hierarchy import resolve_chains

    return resolve_chains(read_source(spark, source_dir, "employees"))


def revenue_by_manager_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Own revenue, and revenue and size of the whole team beneath each employee."""
    from pyspark.sql import functions as F

    from starmart.operators.hierarchy import team_rollup

    employees, lines, orders = _t(spark, source_dir, "employees", "order_details", "orders")
    own = (
        R.orders_with_lines(lines, orders.where(F.col("employee_id").isNotNull()), "employee_id")
        .groupBy("employee_id")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("own_revenue"))
    )
    return team_rollup(employees, own)


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct ordering customers per month (within 5%)."""
    from starmart.operators.estimates import approx_distinct_customers_by_month as run

    return run(read_source(spark, source_dir, "orders"))


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of order value."""
    from starmart.operators.estimates import approx_order_value_quantiles as run

    return run(*_t(spark, source_dir, "order_details", "orders"))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products on at least one percent of fact lines, with line counts."""
    from starmart.operators.estimates import approx_top_products as run

    return run(*_t(spark, source_dir, "order_details", "orders"))


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue forecast for the next three months per product category."""
    from starmart.operators.estimates import forecast_monthly_revenue, monthly_category_revenue

    history = monthly_category_revenue(*_t(spark, source_dir, "order_details", "orders", "products", "categories"))
    return forecast_monthly_revenue(history, horizon=3)


def order_fulfilment_delays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Late, unshipped and mis-dated orders and average days to ship, per shipper and month."""
    return R.order_fulfilment_delays(read_source(spark, source_dir, "orders"))


def freight_by_shipper_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Freight totals and averages per shipper and ship country."""
    return R.freight_by_shipper_country(*_t(spark, source_dir, "orders", "shippers"))


def discontinued_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue still booked on discontinued products, per category and order year."""
    return R.discontinued_product_sales(*_t(spark, source_dir, "order_details", "orders", "products", "categories"))


def revenue_by_any_attribute(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and lines by every attribute of every dimension; the calendar covers all order dates."""
    staging = {t: read_source(spark, source_dir, t) for t in TABLES}
    star = M.build_mart(spark, staging) | {"dim_date": M.dim_date_from_data(staging["orders"])}
    return slice_by_any_attribute(star)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each product, the five products most often in the same orders."""
    return R.products_bought_together(*_t(spark, source_dir, "order_details", "orders"))


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """What customers gained, lost, grown and shrunk add to each year's revenue."""
    return R.revenue_bridge(*_t(spark, source_dir, "order_details", "orders"))
