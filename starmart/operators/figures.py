"""Figures that a mart is validated by, kept up to date by changed rows only.

They are sums: rows and exact revenue of the staged lines and of the fact, and
the fact's rows for each value of each foreign key.  Figures of removed rows
can be taken away and those of new rows added, so a small change needs no
second look at the whole fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.revenue import exact_line_revenue, exact_total

# Foreign keys of the fact: (column, dimension, key of the dimension).
FACT_KEYS = (
    ("customer_id", "dim_customers", "customer_id"), ("employee_id", "dim_employees", "employee_id"),
    ("shipper_id", "dim_shippers", "shipper_id"), ("product_id", "dim_products", "product_id"), ("order_date", "dim_date", "full_date"),
)
STAGED, FACT = "staged_lines", "fact_lines"
COLUMNS = ("figure", "key", "lines", "revenue")


def _totals(df: DataFrame, figure: str) -> DataFrame:
    revenue = F.coalesce(F.sum(exact_line_revenue()), F.lit(0)).cast("decimal(38,8)")
    return df.agg(F.count("*").alias("lines"), revenue.alias("revenue")).select(
        F.lit(figure).alias("figure"), F.lit(None).cast("string").alias("key"), "lines", "revenue")


def figures(order_details: DataFrame, fact: DataFrame) -> DataFrame:
    """(figure, key, lines, revenue) of staged lines and the fact rows made of them."""
    values = F.array(*(F.struct(F.lit(c).alias("figure"), F.col(c).cast("string").alias("key")) for c, *_ in FACT_KEYS))
    keys = (fact.select(F.explode(values).alias("x")).groupBy("x.figure", "x.key").agg(F.count("*").alias("lines"))
            .withColumn("revenue", F.lit(0).cast("decimal(38,8)")))
    return keys.unionByName(_totals(order_details, STAGED)).unionByName(_totals(fact, FACT))


def changed_figures(before: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """Figures after some rows were exchanged; ``removed`` and ``added`` are the figures of these rows."""
    less = removed.select("figure", "key", (-F.col("lines")).alias("lines"), (-F.col("revenue")).alias("revenue"))
    total = reduce(DataFrame.unionByName, [before, less, added]).groupBy("figure", "key").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").cast("decimal(38,8)").alias("revenue"))
    return total.where((F.col("lines") != 0) | F.col("figure").isin(STAGED, FACT)).select(*COLUMNS)


def failures(found: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """(check_name, failures): row count, distinct orphan keys of each foreign key, and revenue totals.

    A null key is an orphan.
    """
    known = reduce(DataFrame.unionByName, [
        dimensions[name].select(F.lit(column).alias("_figure"), F.col(key).cast("string").alias("_key")) for column, name, key in FACT_KEYS])
    orphans = (found.where(~F.col("figure").isin(STAGED, FACT))
               .join(known, (F.col("figure") == F.col("_figure")) & (F.col("key") == F.col("_key")), "left_anti")
               .agg(*(F.count_if(F.col("figure") == column).alias(column) for column, *_ in FACT_KEYS)))
    lines = lambda figure: F.coalesce(F.sum(F.when(F.col("figure") == figure, F.col("lines"))), F.lit(0))
    revenue = lambda figure: exact_total(F.when(F.col("figure") == figure, F.col("revenue")))
    totals = found.agg(F.abs(lines(STAGED) - lines(FACT)).alias("row_count"),
                       F.when(revenue(STAGED) == revenue(FACT), 0).otherwise(1).cast("long").alias("revenue_totals"))
    checks = ("row_count", *(column for column, *_ in FACT_KEYS), "revenue_totals")
    rows = F.array(*(F.struct(F.lit(c).alias("check_name"), F.col(c).alias("failures")) for c in checks))
    return totals.crossJoin(orphans).select(F.explode(rows).alias("x")).select("x.*")
