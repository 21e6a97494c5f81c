"""Check jobs: orphans, reconciliation, duplicates and profiles of staging and the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import mart as M
from starmart.operators import quality as Q
from starmart.schemas import SOURCE_KEY_COLUMNS, STAR_EDGES, TABLES
from starmart.sources.tables import read_source


def _t(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return [read_source(spark, source_dir, n) for n in names]


def orphan_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct product keys of the fact with no product-dimension row (a null key is one orphan)."""
    lines, orders, products, categories = _t(spark, source_dir, "order_details", "orders", "products", "categories")
    return Q.orphan_products(lines, orders, M.dim_products(products, categories))


def reconcile_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact revenue of the staged lines and of the fact, each rounded to cents, in one row."""
    return Q.reconcile_revenue(*_t(spark, source_dir, "order_details", "orders"))


def row_count_parity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged line count against fact row count, and whether they are equal."""
    return Q.row_count_parity(*_t(spark, source_dir, "order_details", "orders"))


def reconcile_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose line count or revenue differs between staging and the fact."""
    return Q.reconcile_by_order(*_t(spark, source_dir, "order_details", "orders"))


def foreign_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orphan rows and distinct orphan keys for every foreign key of the star schema."""
    staging = {t: read_source(spark, source_dir, t) for t in TABLES}
    return Q.foreign_key_audit(M.build_mart(spark, staging), STAR_EDGES)


def duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """order_id values that occur in more than one staged order row."""
    (orders,) = _t(spark, source_dir, "orders")
    return Q.duplicate_keys(orders.select("order_id"), ["order_id"])


def deduplicate_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged orders with exact copies collapsed to one row."""
    (orders,) = _t(spark, source_dir, "orders")
    return Q.deduplicate(orders)


def fact_grain_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """(order, product) pairs with more than one fact row."""
    return Q.fact_grain_duplicates(*_t(spark, source_dir, "order_details", "orders"))


def orders_without_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged orders that have no order line."""
    return Q.orders_without_lines(*_t(spark, source_dir, "orders", "order_details"))


def dimension_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, repeated keys and surplus rows of each sourced dimension."""
    customers, employees, shippers, suppliers, products, categories = _t(
        spark, source_dir, "customers", "employees", "shippers", "suppliers", "products", "categories"
    )
    return Q.dimension_key_duplicates({
        "dim_customers": (M.dim_customers(customers), "customer_id"),
        "dim_products": (M.dim_products(products, categories), "product_id"),
        "dim_employees": (M.dim_employees(employees), "employee_id"),
        "dim_suppliers": (M.dim_suppliers(suppliers), "supplier_id"),
        "dim_shippers": (M.dim_shippers(shippers), "shipper_id"),
    })


def null_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of every key and foreign-key column of the source tables."""
    tables = {f"src_{t}": read_source(spark, source_dir, t) for t in TABLES}
    return Q.null_counts(tables, SOURCE_KEY_COLUMNS)


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, nulls and exact distinct values of every source column."""
    tables = {f"src_{t}": read_source(spark, source_dir, t) for t in TABLES}
    return Q.column_profile(tables)


def fact_repair_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows whose multiplicity changes when repeated order rows collapse."""
    return Q.fact_repair_diff(*_t(spark, source_dir, "order_details", "orders"))


def customer_key_near_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order customer codes matching one customer only when case and outer blanks are ignored."""
    return Q.customer_key_near_matches(*_t(spark, source_dir, "orders", "customers"))
