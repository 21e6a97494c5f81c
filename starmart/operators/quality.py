"""Data-quality checks on staging and the mart.

Checks return small DataFrames (one row per finding or per check).  Only the
validation gate brings a summary to the driver; lists such as orphan keys
stay distributed because they can be as large as the fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.revenue import exact_line_revenue, exact_total, line_revenue
from starmart.schemas import Edge


def orphan_keys(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Distinct child keys with no parent row; a null key counts as an orphan.

    The anti join treats ``null = null`` as no match, which is exactly the
    ``NOT EXISTS`` meaning.  The child is deduplicated first, so the join
    sees each key once.
    """
    parent_key = parent_key or key
    keys = child.select(F.col(key)).distinct()
    parents = parent.select(F.col(parent_key).alias("__parent_key"))
    return keys.join(parents, F.col(key) == F.col("__parent_key"), "left_anti")


def fact_product_ids(order_details: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct product_id values of the fact, without building the fact.

    A line belongs to the fact exactly when its order exists, so a semi join
    (which never multiplies rows) replaces the full join.
    """
    return order_details.join(orders.select("order_id"), "order_id", "left_semi").select("product_id").distinct()


def orphan_products(order_details: DataFrame, orders: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Product keys of the fact with no row in the product dimension."""
    return orphan_keys(fact_product_ids(order_details, orders), dim_products, "product_id")


def reconcile_revenue(order_details: DataFrame, orders: DataFrame) -> DataFrame:
    """Exact revenue of the staged lines and of the fact, rounded to cents.

    Lines are summed exactly per order and joined to each order's row count;
    the staging total adds the per-order sums, the fact total adds them once
    per order row, which is the sum over fact rows without materialising the
    fact.  Both totals come from one aggregation, so the lines are read and
    shuffled once.  Per-order sums are held as decimal(27,8) and row counts
    as decimal(10,0), so their product stays exact at scale 8.
    """
    per_order = order_details.groupBy("order_id").agg(F.sum(exact_line_revenue()).alias("s"))
    joined = per_order.join(_order_copies(orders), "order_id", "left")
    fact_part = F.col("s").cast("decimal(27,8)") * F.col("copies").cast("decimal(10,0)")
    return joined.agg(
        exact_total(F.col("s")).alias("staging_sales_total"),
        exact_total(fact_part).alias("fact_sales_total"),
    )


def reconcile_revenue_from_fact(order_details: DataFrame, fact: DataFrame) -> DataFrame:
    """The same totals when the fact already exists as a table."""
    staging = order_details.agg(exact_total(exact_line_revenue()).alias("staging_sales_total"))
    fact_total = fact.agg(exact_total(exact_line_revenue()).alias("fact_sales_total"))
    return staging.crossJoin(fact_total)


def _order_copies(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_id").agg(F.count(F.lit(1)).alias("copies"))


def row_count_parity(order_details: DataFrame, orders: DataFrame) -> DataFrame:
    """Staged line count against fact row count (one row).

    Lines are counted per order once; the staging count adds those counts and
    the fact count weighs each by its order's row count, so the lines are
    read once and the fact is never built.
    """
    per_order = order_details.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    joined = per_order.join(_order_copies(orders), "order_id", "left")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("staging_lines"),
        F.coalesce(F.sum(F.col("n") * F.coalesce(F.col("copies"), F.lit(0))), F.lit(0)).cast("bigint").alias("fact_lines"),
    ).withColumn("equal", F.col("staging_lines") == F.col("fact_lines"))


def reconcile_by_order(order_details: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose line count differs between staging and the fact.

    Each line appears in the fact once per row of its order, so an order's
    fact figures are its staged figures times its number of order rows.
    """
    staged = order_details.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("staging_lines"),
        F.coalesce(F.sum(line_revenue()), F.lit(0.0)).alias("staging_revenue"),
    )
    joined = staged.join(_order_copies(orders), "order_id", "left").withColumn(
        "copies", F.coalesce(F.col("copies"), F.lit(0))
    )
    return joined.where(F.col("copies") != 1).select(
        "order_id",
        "staging_lines",
        (F.col("staging_lines") * F.col("copies")).cast("bigint").alias("fact_lines"),
        "staging_revenue",
        (F.col("staging_revenue") * F.col("copies")).alias("fact_revenue"),
    )


def _key_counts(child: DataFrame, columns: list[str]) -> dict[str, DataFrame]:
    """Rows per value of each column, from one aggregation over the child.

    With several columns the child is grouped once by grouping sets (one set
    per column) and each column's counts are read from that shared result, so
    a child built by a join (the fact) is joined once, not once per column.
    """
    if len(columns) == 1:
        c = columns[0]
        return {c: child.groupBy(F.col(c).alias("k")).agg(F.count(F.lit(1)).alias("n"))}
    from starmart.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(child.sparkSession)
    # The optimizer would otherwise push each column's filter into its own copy
    # of the aggregation; the checkpoint (one row per key value) is shared.
    grouped = child.groupingSets([[c] for c in columns], *columns).agg(
        F.count(F.lit(1)).alias("n"), *[F.grouping(c).alias(f"__g_{i}") for i, c in enumerate(columns)]
    ).checkpoint()
    return {
        c: grouped.where(F.col(f"__g_{i}") == 0).select(F.col(c).alias("k"), "n") for i, c in enumerate(columns)
    }


def foreign_key_audit(tables: dict[str, DataFrame], edges: list[Edge]) -> DataFrame:
    """Orphan rows and distinct orphan keys per foreign key.

    Each child column is first counted per key value (one pass per child
    table, partial aggregation map-side), then anti-joined to the parent's
    keys, so the join sees one row per value.
    """
    by_child: dict[str, list[str]] = {}
    for e in edges:
        by_child.setdefault(e.child_table, []).append(e.child_column)
    counts = {}
    for child, cols in by_child.items():
        for c, df in _key_counts(tables[child], list(dict.fromkeys(cols))).items():
            counts[(child, c)] = df
    results = []
    for e in edges:
        parents = tables[e.parent_table].select(F.col(e.parent_column).alias("pk"))
        orphans = counts[(e.child_table, e.child_column)].join(parents, F.col("k") == F.col("pk"), "left_anti")
        results.append(
            orphans.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"),
                F.count(F.lit(1)).alias("orphan_keys"),
            ).select(
                F.lit(e.child_table).alias("child_table"),
                F.lit(e.child_column).alias("child_column"),
                F.lit(e.parent_table).alias("parent_table"),
                "orphan_rows",
                "orphan_keys",
            )
        )
    return reduce(DataFrame.unionByName, results)


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "occurrences") -> DataFrame:
    """Key values that occur in more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def deduplicate(df: DataFrame, keys: list[str] | None = None, order_by: list[str] | None = None) -> DataFrame:
    """Repair a table that was loaded twice.

    Without ``keys`` exact copies collapse to one row.  With ``keys`` one row
    per key survives: the one with the smallest ``order_by`` values (required,
    so the choice is deterministic; nulls sort first, and ties are broken by
    the remaining columns).
    Both forms are aggregations, so a key repeated millions of times is
    combined map-side instead of being sorted in one task.
    """
    if not keys:
        return df.distinct()
    if not order_by:
        raise ValueError("deduplicating by key needs an order_by to pick the survivor")
    rest = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order_by)], *[F.col(c) for c in rest])
    survivor = df.groupBy(*keys).agg(F.min(ranked).alias("__s"))
    return survivor.select(*keys, *[F.col(f"__s.{c}").alias(c) for c in rest]).select(*df.columns)


def fact_grain_duplicates(order_details: DataFrame, orders: DataFrame) -> DataFrame:
    """(order_id, product_id) pairs with more than one fact row.

    Lines are counted per pair and multiplied by the order's row count, which
    equals the pair's fact rows without building the fact.
    """
    pairs = order_details.groupBy("order_id", "product_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        pairs.join(_order_copies(orders), "order_id", "inner")
        .select("order_id", "product_id", (F.col("n") * F.col("copies")).cast("bigint").alias("lines"))
        .where(F.col("lines") > 1)
    )


def orders_without_lines(orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Orders with no order line (one row per order_id; an order's rows are copies)."""
    return (
        orders.select("order_id", "customer_id", "order_date")
        .join(order_details.select("order_id"), "order_id", "left_anti")
        .distinct()
    )


def dimension_key_duplicates(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Rows, repeated keys and surplus rows per dimension (null counts as one key)."""
    parts = []
    for name, (df, key) in dims.items():
        per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.when(F.col("n") > 1, 1)).alias("duplicate_keys"),
                F.count(F.lit(1)).alias("distinct_keys"),
            ).select(
                F.lit(name).alias("dimension"),
                "rows",
                "duplicate_keys",
                (F.col("rows") - F.col("distinct_keys")).alias("extra_rows"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def null_counts(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> DataFrame:
    """Row count and null count of each (table, column); one scan per table."""
    parts = []
    for table in dict.fromkeys(t for t, _ in columns):
        cols = [c for t, c in columns if t == table]
        agg = tables[table].agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{i}") for i, c in enumerate(cols)],
        )
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("null_rows")) for i, c in enumerate(cols)])
        )
        parts.append(
            agg.select(F.lit(table).alias("table_name"), "rows", stacked.alias("s")).select(
                "table_name", "s.column_name", "rows", "s.null_rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, nulls and exact distinct non-null values of every column.

    One aggregation per table; Spark evaluates the distinct counts together
    by expanding rows per column and pre-aggregating map-side.
    """
    parts = []
    for table, df in tables.items():
        cols = df.columns
        agg = df.agg(
            F.count(F.lit(1)).alias("rows"),
            *[F.count(F.col(c)).alias(f"nn_{i}") for i, c in enumerate(cols)],
            *[F.countDistinct(F.col(c)).alias(f"d_{i}") for i, c in enumerate(cols)],
        )
        stacked = F.explode(
            F.array(*[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.lit(i + 1).alias("position"),
                    F.col(f"nn_{i}").alias("non_null"),
                    F.col(f"d_{i}").alias("distinct_values"),
                )
                for i, c in enumerate(cols)
            ])
        )
        parts.append(
            agg.select(F.lit(table).alias("table_name"), "rows", stacked.alias("s")).select(
                "table_name",
                "s.column_name",
                "s.position",
                "rows",
                (F.col("rows") - F.col("s.non_null")).alias("nulls"),
                "s.distinct_values",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def fact_repair_diff(order_details: DataFrame, orders: DataFrame) -> DataFrame:
    """Fact rows whose multiplicity changes when exact order copies collapse.

    Orders are reduced to their distinct rows with a copy count; each line
    joined to a distinct order row stands for ``copies`` fact rows before the
    repair and one after, so one join and one aggregation give both counts.
    A fact row's group includes its order_id, so only orders with a repeated
    row can change; everything else is filtered out before the lines are
    joined and aggregated.
    """
    from starmart.operators.mart import FACT_COLUMNS

    counted = orders.groupBy(*orders.columns).agg(F.count(F.lit(1)).alias("__copies"))
    repeated = counted.where(F.col("__copies") > 1).select("order_id").distinct()
    heads = counted.join(repeated, "order_id", "left_semi").select(
        "order_id", "customer_id", "employee_id", F.col("ship_via").alias("shipper_id"), "order_date", "__copies"
    )
    rows = order_details.join(repeated, "order_id", "left_semi").join(heads, "order_id", "inner")
    return (
        rows.groupBy(*FACT_COLUMNS)
        .agg(F.sum("__copies").cast("bigint").alias("count_before"), F.count(F.lit(1)).alias("count_after"))
        .where(F.col("count_before") != F.col("count_after"))
    )


def customer_key_near_matches(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Order customer codes that only match a customer when case and outer blanks are ignored."""

    def norm(c: str):
        return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))

    codes = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").alias("order_code"))
        .agg(F.countDistinct("order_id").alias("orders"))
        .join(customers.select(F.col("customer_id").alias("order_code")), "order_code", "left_anti")
        .withColumn("norm", F.upper(F.regexp_replace(F.col("order_code"), r"^\s+|\s+$", "")))
    )
    candidates = (
        customers.select("customer_id", norm("customer_id").alias("norm"))
        .groupBy("norm")
        .agg(F.count(F.lit(1)).alias("n"), F.min("customer_id").alias("customer_id"))
        .where(F.col("n") == 1)
    )
    return codes.join(candidates, "norm", "inner").select("order_code", "customer_id", "orders")
