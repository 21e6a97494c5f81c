"""Declared schemas of the eight source tables and the edges of the star schema.

The staging load is positional, so the column order below is the source
order.  ``INT`` is stored as 64-bit, ``FLOAT`` as double; ``VARCHAR(n)``
carries a length limit in characters that the load enforces itself.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Declared column lists of the source database, in source order:
# (column, declared type, maximum length for VARCHAR(n) or None).
DECLARED_COLUMNS: dict[str, list[tuple[str, str, int | None]]] = {
    "orders": [
        ("order_id", "INT", None), ("customer_id", "VARCHAR", 5), ("employee_id", "INT", None),
        ("order_date", "DATE", None), ("required_date", "DATE", None), ("shipped_date", "DATE", None),
        ("ship_via", "INT", None), ("freight", "FLOAT", None), ("ship_name", "VARCHAR", 40),
        ("ship_address", "VARCHAR", 60), ("ship_city", "VARCHAR", 15), ("ship_region", "VARCHAR", 15),
        ("ship_postal_code", "VARCHAR", 10), ("ship_country", "VARCHAR", 15),
    ],
    "order_details": [
        ("order_id", "INT", None), ("product_id", "INT", None), ("unit_price", "FLOAT", None),
        ("quantity", "INT", None), ("discount", "FLOAT", None),
    ],
    "customers": [
        ("customer_id", "VARCHAR", 5), ("company_name", "VARCHAR", 40), ("contact_name", "VARCHAR", 30),
        ("contact_title", "VARCHAR", 30), ("address", "VARCHAR", 60), ("city", "VARCHAR", 15),
        ("region", "VARCHAR", 15), ("postal_code", "VARCHAR", 10), ("country", "VARCHAR", 15),
        ("phone", "VARCHAR", 24), ("fax", "VARCHAR", 24),
    ],
    "employees": [
        ("employee_id", "INT", None), ("last_name", "VARCHAR", 20), ("first_name", "VARCHAR", 10),
        ("title", "VARCHAR", 30), ("title_of_courtesy", "VARCHAR", 25), ("birth_date", "DATE", None),
        ("hire_date", "DATE", None), ("address", "VARCHAR", 60), ("city", "VARCHAR", 15),
        ("region", "VARCHAR", 15), ("postal_code", "VARCHAR", 10), ("country", "VARCHAR", 15),
        ("home_phone", "VARCHAR", 24), ("extension", "VARCHAR", 4), ("photo", "BINARY", None),
        ("notes", "TEXT", None), ("reports_to", "INT", None), ("photo_path", "VARCHAR", 255),
    ],
    "shippers": [
        ("shipper_id", "INT", None), ("company_name", "VARCHAR", 40), ("phone", "VARCHAR", 24),
    ],
    "suppliers": [
        ("supplier_id", "INT", None), ("company_name", "VARCHAR", 40), ("contact_name", "VARCHAR", 30),
        ("contact_title", "VARCHAR", 30), ("address", "VARCHAR", 60), ("city", "VARCHAR", 15),
        ("region", "VARCHAR", 15), ("postal_code", "VARCHAR", 10), ("country", "VARCHAR", 15),
        ("phone", "VARCHAR", 24), ("fax", "VARCHAR", 24), ("homepage", "TEXT", None),
    ],
    "products": [
        ("product_id", "INT", None), ("product_name", "VARCHAR", 40), ("supplier_id", "INT", None),
        ("category_id", "INT", None), ("quantity_per_unit", "VARCHAR", 20), ("unit_price", "FLOAT", None),
        ("units_in_stock", "INT", None), ("units_on_order", "INT", None), ("reorder_level", "INT", None),
        ("discontinued", "BOOLEAN", None),
    ],
    "categories": [
        ("category_id", "INT", None), ("category_name", "VARCHAR", 15), ("description", "TEXT", None),
        ("picture", "BINARY", None),
    ],
}

# The order in which a refresh processes the tables.
TABLES: list[str] = [
    "orders", "order_details", "customers", "employees", "shippers", "suppliers", "products", "categories",
]

SPARK_TYPES = {
    "INT": T.LongType(),
    "FLOAT": T.DoubleType(),
    "VARCHAR": T.StringType(),
    "TEXT": T.StringType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
    "BINARY": T.BinaryType(),
}


def spark_schema(table: str) -> T.StructType:
    """The typed Spark schema of a source or staging table."""
    return T.StructType([
        T.StructField(name, SPARK_TYPES[kind], True) for name, kind, _ in DECLARED_COLUMNS[table]
    ])


def ddl(table: str) -> str:
    """Column list for ``CREATE TABLE``."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark_schema(table).fields)


def binary_columns(table: str) -> list[str]:
    """Columns of ``table`` declared BINARY."""
    return [name for name, kind, _ in DECLARED_COLUMNS[table] if kind == "BINARY"]


def varchar_limits(table: str) -> dict[str, int]:
    """Declared maximum lengths of the VARCHAR columns of ``table``."""
    return {name: n for name, kind, n in DECLARED_COLUMNS[table] if kind == "VARCHAR" and n is not None}


@dataclass(frozen=True)
class Edge:
    """A foreign key of the star schema: child column -> parent key."""

    child_table: str
    child_column: str
    parent_table: str
    parent_column: str


# Foreign keys of the star schema.
STAR_EDGES: list[Edge] = [
    Edge("fact_sales", "customer_id", "dim_customers", "customer_id"),
    Edge("fact_sales", "employee_id", "dim_employees", "employee_id"),
    Edge("fact_sales", "shipper_id", "dim_shippers", "shipper_id"),
    Edge("fact_sales", "product_id", "dim_products", "product_id"),
    Edge("fact_sales", "order_date", "dim_date", "full_date"),
    Edge("dim_products", "supplier_id", "dim_suppliers", "supplier_id"),
]

# Key and foreign-key columns of the source tables.
SOURCE_KEY_COLUMNS: list[tuple[str, str]] = [
    ("src_orders", "order_id"), ("src_orders", "customer_id"), ("src_orders", "employee_id"),
    ("src_orders", "ship_via"), ("src_order_details", "order_id"), ("src_order_details", "product_id"),
    ("src_customers", "customer_id"), ("src_employees", "employee_id"), ("src_employees", "reports_to"),
    ("src_shippers", "shipper_id"), ("src_suppliers", "supplier_id"), ("src_products", "product_id"),
    ("src_products", "supplier_id"), ("src_products", "category_id"), ("src_categories", "category_id"),
]
