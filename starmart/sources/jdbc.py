"""Snapshots of tables in a relational database over JDBC.

A plain JDBC read is a single task.  ``extract_tables`` first asks the
database for the bounds of each table's numeric key and then reads the table
in ``num_partitions`` key ranges in parallel.  Bounds only shape the ranges;
every row is read whatever its key, including nulls.  Tables keyed by text
are read through disjoint range predicates on the key (plus one for null
keys), which together cover every row exactly once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Text key used to split a table into range predicates.
DEFAULT_TEXT_PARTITION_COLUMNS = {"customers": "customer_id"}

# Numeric key used to split each source table into ranges.
DEFAULT_PARTITION_COLUMNS = {
    "orders": "order_id",
    "order_details": "order_id",
    "employees": "employee_id",
    "shippers": "shipper_id",
    "suppliers": "supplier_id",
    "products": "product_id",
    "categories": "category_id",
}


@dataclass
class JdbcSource:
    url: str
    properties: dict = field(default_factory=dict)
    partition_columns: dict = field(default_factory=lambda: dict(DEFAULT_PARTITION_COLUMNS))
    # At least so many ranges, and more where one would hold over ``rows_per_range`` rows.
    num_partitions: int = 8
    rows_per_range: int = 1_000_000
    table_names: dict = field(default_factory=dict)
    identifier_quote: str = '"'
    text_partition_columns: dict = field(default_factory=lambda: dict(DEFAULT_TEXT_PARTITION_COLUMNS))

    def table_name(self, table: str) -> str:
        return self.table_names.get(table, table)


def _bounds(spark: SparkSession, source: JdbcSource, table: str, column: str):
    q = source.identifier_quote
    query = f"(SELECT MIN({q}{column}{q}) AS lo, MAX({q}{column}{q}) AS hi, COUNT(*) AS n FROM {source.table_name(table)}) b"
    row = spark.read.jdbc(source.url, query, properties=source.properties).first()
    return (row[0], row[1], row[2]) if row is not None else (None, None, 0)


def text_range_predicates(column: str, parts: int, quote: str = '"') -> list[str]:
    """Disjoint predicates covering every value of a text column, nulls included.

    Boundaries split the upper-case alphabet evenly; values outside it fall
    into the first or last range, so no row is missed or read twice.
    """
    col = f"{quote}{column}{quote}"
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    bounds = sorted({letters[round(i * len(letters) / parts)] for i in range(1, parts)})
    preds = [f"{col} < '{bounds[0]}'"] if bounds else []
    preds += [f"{col} >= '{a}' AND {col} < '{b}'" for a, b in zip(bounds, bounds[1:])]
    preds += [f"{col} >= '{bounds[-1]}'"] if bounds else [f"{col} IS NOT NULL"]
    return preds + [f"{col} IS NULL"]


def extract_table(spark: SparkSession, source: JdbcSource, table: str) -> DataFrame:
    """Every row and column of one table; partitioned by key range when the table has a key to split on."""
    name = source.table_name(table)
    text_column = source.text_partition_columns.get(table)
    if text_column and source.num_partitions > 1:
        preds = text_range_predicates(text_column, source.num_partitions, source.identifier_quote)
        return spark.read.jdbc(source.url, name, predicates=preds, properties=source.properties)
    column = source.partition_columns.get(table)
    if column and source.num_partitions > 1:
        lo, hi, rows = _bounds(spark, source, table, column)
        if lo is not None and hi is not None and hi > lo:
            q = source.identifier_quote
            return spark.read.jdbc(
                source.url, name, column=f"{q}{column}{q}", lowerBound=int(lo), upperBound=int(hi) + 1,
                numPartitions=max(source.num_partitions, -(-int(rows) // source.rows_per_range)), properties=source.properties,
            )
    return spark.read.jdbc(source.url, name, properties=source.properties)


def extract_tables(spark: SparkSession, source: JdbcSource, tables: list[str]) -> dict[str, DataFrame]:
    """Snapshots of several tables, each read in parallel where it has a key to split on.

    Ranges are read over separate connections.  Rows whose key changes while
    they are read can be missed or read twice, so read from a database at
    rest, or from a replica that is.
    """
    return {t: extract_table(spark, source, t) for t in tables}
