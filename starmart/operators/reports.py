"""Revenue reports over the sales mart.

All reports share one definition of a fact row: an order line paired with
every order row of equal ``order_id``.  Two plan shapes keep the shuffles
small at scale:

* Reports grouped by order attributes (customer, employee, shipper, date)
  first roll lines up per ``order_id`` (map-side partial aggregation), then
  join the per-order figures to the order rows.  The join's input shrinks
  from lines to orders and the rolled-up side already arrives partitioned by
  ``order_id``.
* Reports grouped by product attributes aggregate fact rows per
  ``product_id`` (and any order attribute) before joining the product
  dimension, so a hot product is combined map-side instead of flooding one
  join task, and the dimension join sees one row per product.

Revenue follows ``starmart.functions.revenue``: lines with a null price,
quantity or discount add nothing, and an empty sum is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import day_name, is_weekend
from starmart.functions.revenue import gross_revenue, line_revenue
from starmart.operators.mart import dim_employees, dim_products
from starmart.session import ensure_checkpoint_dir


def _zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def _comparable(revenue: str) -> Column:
    """Revenue for ranking: sums of the same amounts are equal in whatever order they were added."""
    return F.round(F.col(revenue), 6)


def order_line_stats(order_details: DataFrame) -> DataFrame:
    """Per ``order_id`` of the lines: line count, quantity and revenue (null if none)."""
    return order_details.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.sum(line_revenue()).alias("revenue"),
    )


def orders_with_lines(order_details: DataFrame, orders: DataFrame, *order_cols: str | Column) -> DataFrame:
    """Order rows that have lines, each carrying its order's line figures.

    Summing ``lines``/``quantity``/``revenue`` over these rows gives the same
    totals as summing over fact rows, since each order row pairs with every
    line of its order.  Orders without lines drop out, as in the fact.
    """
    heads = orders.select("order_id", *order_cols)
    return heads.join(order_line_stats(order_details), "order_id", "inner")


def fact_rows(order_details: DataFrame, orders: DataFrame, *order_cols: str | Column) -> DataFrame:
    """Line-level fact rows with only the order columns a report needs."""
    return order_details.join(orders.select("order_id", *order_cols), "order_id", "inner")


def _sum_figures(*extra: Column) -> list[Column]:
    return [
        _zero(F.sum("revenue")).alias("revenue"),
        F.sum("lines").cast("bigint").alias("lines"),
        *extra,
    ]


def revenue_by_year_category(order_details, orders, products, categories) -> DataFrame:
    """Revenue and line count per (order year, product category)."""
    per_product = _product_figures(order_details, orders, year=F.year("order_date"))
    dim = dim_products(products, categories).select("product_id", "category_name")
    return (
        per_product.join(dim, "product_id", "left")
        .groupBy("year", "category_name")
        .agg(*_sum_figures())
        .select("year", "category_name", "revenue", "lines")
    )


def _customer_figures(order_details, orders) -> DataFrame:
    """Per customer_id of the fact: revenue, lines and distinct orders."""
    return orders_with_lines(order_details, orders, "customer_id").groupBy("customer_id").agg(
        F.sum("revenue").alias("revenue"),
        F.sum("lines").alias("lines"),
        F.countDistinct("order_id").alias("orders"),
    )


def revenue_by_customer_country(order_details, orders, customers) -> DataFrame:
    """Revenue, lines and buying customers per customer country (exact key match)."""
    countries = customers.select("customer_id", "country")
    return (
        _customer_figures(order_details, orders)
        .join(countries, "customer_id", "left")
        .groupBy("country")
        .agg(*_sum_figures(F.count("customer_id").alias("customers")))
    )


def average_order_value_by_country(order_details, orders, customers) -> DataFrame:
    """Orders, revenue and revenue per order by customer country.

    Fact figures are first reduced to one row per (customer, order), which
    folds repeated order rows together map-side; distinct orders are then
    counted per country, so the count is exact even if one order id were
    booked for customers in different countries.
    """
    countries = customers.select("customer_id", "country")
    per_order = orders_with_lines(order_details, orders, "customer_id").groupBy("customer_id", "order_id").agg(
        F.sum("revenue").alias("revenue")
    )
    return (
        per_order.join(countries, "customer_id", "left")
        .groupBy("country")
        .agg(F.countDistinct("order_id").alias("orders"), _zero(F.sum("revenue")).alias("revenue"))
        .withColumn("avg_order_value", F.try_divide(F.col("revenue"), F.col("orders").cast("double")))
    )


def revenue_by_employee(order_details, orders, employees) -> DataFrame:
    """Revenue, lines and orders per employee with the display name."""
    figures = orders_with_lines(order_details, orders, "employee_id").groupBy("employee_id").agg(
        *_sum_figures(F.countDistinct("order_id").alias("orders"))
    )
    names = dim_employees(employees).select("employee_id", "employee_name")
    return figures.join(names, "employee_id", "left").select(
        "employee_id", "employee_name", "revenue", "lines", "orders"
    )


def revenue_by_shipper_year(order_details, orders, shippers) -> DataFrame:
    """Revenue and lines per (shipper, order year), with the shipper's name."""
    figures = orders_with_lines(
        order_details, orders, F.col("ship_via").alias("shipper_id"), F.year("order_date").alias("year")
    ).groupBy("shipper_id", "year").agg(*_sum_figures())
    names = shippers.select("shipper_id", "company_name")
    return figures.join(names, "shipper_id", "left").select("shipper_id", "company_name", "year", "revenue", "lines")


def revenue_by_month(order_details, orders) -> DataFrame:
    """Revenue, lines and orders per calendar month of the order date."""
    return orders_with_lines(
        order_details, orders, F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).groupBy("year", "month").agg(*_sum_figures(F.countDistinct("order_id").alias("orders")))


def revenue_by_day_name(order_details, orders) -> DataFrame:
    """Revenue and lines per weekday of the order date, weekend days marked."""
    return (
        orders_with_lines(order_details, orders, "order_date")
        .groupBy(day_name(F.col("order_date")).alias("day_name"), is_weekend(F.col("order_date")).alias("is_weekend"))
        .agg(*_sum_figures())
    )


def calendar_coverage(order_details, orders, first_year: int = 1996, last_year: int = 1998) -> DataFrame:
    """Fact lines per order year and whether the fixed calendar covers the year."""
    return (
        orders_with_lines(order_details, orders, F.year("order_date").alias("year"))
        .groupBy("year")
        .agg(F.sum("lines").cast("bigint").alias("lines"))
        .withColumn("in_calendar", F.coalesce(F.col("year").between(first_year, last_year), F.lit(False)))
    )


def _product_figures(order_details, orders, **order_attrs: Column) -> DataFrame:
    """Fact rows aggregated per product_id and the given named order attributes."""
    rows = fact_rows(order_details, orders, *[c.alias(n) for n, c in order_attrs.items()])
    return rows.groupBy("product_id", *order_attrs).agg(
        F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )


def revenue_by_supplier_country(order_details, orders, products, suppliers) -> DataFrame:
    """Revenue, lines and matched suppliers per supplier country, via each sold product."""
    per_product = _product_figures(order_details, orders)
    sup = suppliers.select(
        F.col("supplier_id").alias("matched_supplier_id"), "country"
    )
    prod = products.select("product_id", "supplier_id")
    joined = (
        per_product.join(prod, "product_id", "left")
        .join(sup, F.col("supplier_id") == F.col("matched_supplier_id"), "left")
    )
    return joined.groupBy("country").agg(
        *_sum_figures(F.countDistinct("matched_supplier_id").alias("suppliers"))
    )


def top_supplier_regions(order_details, orders, products, suppliers, k: int = 10) -> DataFrame:
    """The ``k`` suppliers with the most revenue; ties go to the lower supplier_id.

    The ranking is a distributed top-k (each partition keeps ``k`` rows), so
    no single task sorts every supplier.
    """
    per_product = _product_figures(order_details, orders)
    prod = products.select("product_id", "supplier_id")
    sup = suppliers.select("supplier_id", "company_name", "region", "country")
    per_supplier = (
        per_product.join(prod, "product_id", "inner")
        .groupBy("supplier_id")
        .agg(_zero(F.sum("revenue")).alias("revenue"))
        .join(sup, "supplier_id", "inner")
    )
    top = per_supplier.orderBy(_comparable("revenue").desc(), F.col("supplier_id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(_comparable("revenue").desc(), F.col("supplier_id").asc()))
    )
    return ranked.select("rank", "supplier_id", "company_name", "region", "country", "revenue")


def top_customers(order_details, orders, customers, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest revenue, with name and distinct orders."""
    figures = (
        orders_with_lines(order_details, orders.where(F.col("customer_id").isNotNull()), "customer_id")
        .groupBy("customer_id")
        .agg(_zero(F.sum("revenue")).alias("revenue"), F.countDistinct("order_id").alias("orders"))
    )
    top = figures.orderBy(_comparable("revenue").desc(), F.col("customer_id").asc()).limit(k)
    names = customers.select("customer_id", "company_name")
    ranked = top.join(names, "customer_id", "left").withColumn(
        "rank", F.row_number().over(Window.orderBy(_comparable("revenue").desc(), F.col("customer_id").asc()))
    )
    return ranked.select("rank", "customer_id", "company_name", "revenue", "orders")


def _category_figures(order_details, orders, products, categories, **order_attrs: Column) -> DataFrame:
    """Per-product figures joined to the product dimension for category_name."""
    per_product = _product_figures(order_details, orders, **order_attrs)
    dim = dim_products(products, categories).select("product_id", "category_name")
    return per_product.join(dim, "product_id", "left")


def revenue_for_country_year_by_category(
    order_details, orders, customers, products, categories, country: str = "Germany", year: int = 1998
) -> DataFrame:
    """Revenue and lines by category for customers of one country and orders of one year.

    The year filter is a date range, so it reaches the Parquet scan; the
    country's customers form a semi join, so a repeated customer row cannot
    multiply orders.
    """
    in_country = customers.where(F.col("country") == F.lit(country)).select("customer_id")
    kept = orders.where(
        (F.col("order_date") >= F.lit(f"{year:04d}-01-01").cast("date"))
        & (F.col("order_date") <= F.lit(f"{year:04d}-12-31").cast("date"))
    ).join(in_country, "customer_id", "left_semi")
    return (
        _category_figures(order_details, kept, products, categories)
        .groupBy("category_name")
        .agg(*_sum_figures())
    )


def discount_band_revenue(order_details, orders) -> DataFrame:
    """Lines, quantity, gross and net revenue per discount level."""
    rows = fact_rows(order_details, orders)
    return rows.groupBy("discount").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        _zero(F.sum(gross_revenue())).alias("gross"),
        _zero(F.sum(line_revenue())).alias("revenue"),
    )


def _with_empty_row(figures: DataFrame) -> DataFrame:
    """Add a row without lines, so that subtotals of an empty fact still have a grand total."""
    empty = figures.sparkSession.range(1).select(
        *[(F.lit(0) if f.name == "lines" else F.lit(None)).cast(f.dataType).alias(f.name) for f in figures.schema.fields])
    return figures.unionByName(empty)


def revenue_rollup_calendar(order_details, orders) -> DataFrame:
    """Subtotals at month, quarter, year and grand-total level.

    Figures are first reduced to one row per month, then rolled up, so the
    rollup's row expansion applies to a few hundred rows, not to the fact.
    """
    monthly = orders_with_lines(
        order_details,
        orders,
        F.year("order_date").alias("year"),
        F.quarter("order_date").alias("quarter"),
        F.month("order_date").alias("month"),
    ).groupBy("year", "quarter", "month").agg(F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines"))
    rolled = _with_empty_row(monthly).rollup("year", "quarter", "month").agg(
        _zero(F.sum("revenue")).alias("revenue"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.grouping_id("year", "quarter", "month").alias("gid"),
    ).where((F.col("lines") > 0) | (F.col("gid") == 7))
    level = (
        F.when(F.col("gid") == 0, "month").when(F.col("gid") == 1, "quarter").when(F.col("gid") == 3, "year")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "year", "quarter", "month", "revenue", "lines")


def revenue_cube_country_category(order_details, orders, customers, products, categories) -> DataFrame:
    """Revenue and lines for every (country, category) combination and all subtotals."""
    order_country = orders.select("order_id", "customer_id").join(
        customers.select("customer_id", "country"), "customer_id", "left"
    )
    per_product = fact_rows(order_details, order_country, "country").groupBy("country", "product_id").agg(
        F.sum(line_revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    dim = dim_products(products, categories).select("product_id", "category_name")
    cells = per_product.join(dim, "product_id", "left").groupBy("country", "category_name").agg(
        F.sum("revenue").alias("revenue"), F.sum("lines").alias("lines")
    )
    cubed = _with_empty_row(cells).cube("country", "category_name").agg(
        _zero(F.sum("revenue")).alias("revenue"),
        F.sum("lines").cast("bigint").alias("lines"),
        F.grouping("country").alias("g_country"),
        F.grouping("category_name").alias("g_category"),
    ).where((F.col("lines") > 0) | ((F.col("g_country") == 1) & (F.col("g_category") == 1)))
    return cubed.select(
        (F.col("g_country") == 1).alias("all_countries"),
        (F.col("g_category") == 1).alias("all_categories"),
        "country",
        "category_name",
        "revenue",
        "lines",
    )


def top_products_per_category(order_details, orders, products, categories, k: int = 3) -> DataFrame:
    """The ``k`` products with the most revenue within each category.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per category in each
    partition before the shuffle, so a large category is never sorted whole.
    """
    per_product = _product_figures(order_details, orders.select("order_id")).where(
        F.col("product_id").isNotNull()
    )
    dim = dim_products(products, categories).select("product_id", "category_name")
    per_cat = per_product.join(dim, "product_id", "left").groupBy("category_name", "product_id").agg(
        _zero(F.sum("revenue")).alias("revenue")
    )
    w = Window.partitionBy("category_name").orderBy(_comparable("revenue").desc(), F.col("product_id").asc())
    return (
        per_cat.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category_name", "rank", "product_id", "revenue")
    )


def cumulative_revenue_by_month(order_details, orders) -> DataFrame:
    """Monthly revenue with the running year-to-date total."""
    monthly = (
        orders_with_lines(
            order_details,
            orders.where(F.col("order_date").isNotNull()),
            F.year("order_date").alias("year"),
            F.month("order_date").alias("month"),
        )
        .groupBy("year", "month")
        .agg(_zero(F.sum("revenue")).alias("revenue"))
    )
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("ytd_revenue", F.sum("revenue").over(w))


def category_revenue_yoy(order_details, orders, products, categories) -> DataFrame:
    """Revenue per (category, year) with the previous year's revenue and growth."""
    yearly = (
        _category_figures(
            order_details, orders.where(F.col("order_date").isNotNull()), products, categories,
            year=F.year("order_date"),
        )
        .groupBy("category_name", "year")
        .agg(_zero(F.sum("revenue")).alias("revenue"))
    )
    prev = yearly.select(
        F.col("category_name").alias("p_category"),
        (F.col("year") + 1).alias("p_year"),
        F.col("revenue").alias("prev_revenue"),
    )
    joined = yearly.join(
        prev,
        F.col("category_name").eqNullSafe(F.col("p_category")) & (F.col("year") == F.col("p_year")),
        "left",
    )
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        F.col("revenue") / F.col("prev_revenue") - 1,
    )
    return joined.select("category_name", "year", "revenue", "prev_revenue", growth.alias("growth"))


def customer_order_history(orders, order_details) -> DataFrame:
    """Per customer: first and last order date, distinct orders and lifetime revenue."""
    stats = order_line_stats(order_details).select("order_id", "revenue")
    rows = orders.where(F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    return rows.join(stats, "order_id", "left").groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.countDistinct("order_id").alias("orders"),
        _zero(F.sum("revenue")).alias("revenue"),
    )


def customer_cohort_retention(orders) -> DataFrame:
    """Active customers per (cohort month, months since the cohort month).

    Each customer is reduced to its distinct active months first; the cohort
    is the earliest of them, found with a window partitioned by customer, so
    a prolific customer contributes one row per month, not per order.
    """
    active = (
        orders.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .select("customer_id", F.trunc("order_date", "month").cast("date").alias("month"))
        .distinct()
    )
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") * 12 + F.month("month")) - (F.year("cohort_month") * 12 + F.month("cohort_month"))
    counts = with_cohort.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    sizes = counts.where(F.col("months_since") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size")
    )
    return counts.join(sizes, "cohort_month", "inner").select(
        "cohort_month", "months_since", "active_customers", "cohort_size"
    )


def employee_sales_rank(employees, order_details, orders) -> DataFrame:
    """Every employee ranked by revenue within their title (ties share a rank).

    Employees are first counted per amount.  Amounts fall into bands of equal
    width, so a title is ranked band by band and never sorted whole.
    """
    per_employee = (
        orders_with_lines(order_details, orders.where(F.col("employee_id").isNotNull()), "employee_id")
        .groupBy("employee_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    rows = employees.select("employee_id", "title").join(per_employee, "employee_id", "left").withColumn(
        "revenue", _zero(F.col("revenue"))
    )
    rows = rows.withColumn("amount", _comparable("revenue")).withColumn("band", F.floor(F.col("amount") / RANK_BAND))
    amounts = rows.groupBy("title", "band", "amount").agg(F.count(F.lit(1)).alias("n"))
    higher = lambda *keys: Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    bands = amounts.groupBy("title", "band").agg(F.sum("n").alias("n")).select(
        F.col("title").alias("b_title"), F.col("band").alias("b_band"),
        _count(F.sum("n").over(higher("title").orderBy(F.col("band").desc()))).alias("above"))
    ranks = amounts.join(bands, F.col("title").eqNullSafe(F.col("b_title")) & (F.col("band") == F.col("b_band"))).select(
        "b_title", F.col("amount").alias("b_amount"),
        (F.col("above") + _count(F.sum("n").over(higher("title", "band").orderBy(F.col("amount").desc()))) + 1).cast("int").alias("title_rank"))
    return rows.join(ranks, F.col("title").eqNullSafe(F.col("b_title")) & (F.col("amount") == F.col("b_amount"))).select(
        "employee_id", "title", "revenue", "title_rank")


# Width of the revenue bands that a title is ranked in.
RANK_BAND = 1000.0


def _count(c: Column) -> Column:
    return F.coalesce(c, F.lit(0))


def order_totals(order_details, orders) -> DataFrame:
    """One row per order of the fact: lines, quantity and revenue over its fact rows.

    The join's output is already partitioned by ``order_id``, so the
    aggregation adds no shuffle.
    """
    return fact_rows(order_details, orders).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("quantity"),
        _zero(F.sum(line_revenue())).alias("revenue"),
    )


def order_fulfilment_delays(orders: DataFrame) -> DataFrame:
    """Per (shipper, order month): how orders were fulfilled against their dates.

    An order counts once however often its row repeats (rows of one order are
    copies).  ``late`` orders shipped after their required date, ``unshipped``
    have no ship date, ``shipped_before_order`` carry a ship date earlier than
    the order date (a data error); ``avg_days_to_ship`` averages shipped minus
    order date over orders that have both.
    """
    heads = orders.select(
        "order_id", F.col("ship_via").alias("shipper_id"), "order_date", "required_date", "shipped_date"
    ).distinct()
    days = F.datediff("shipped_date", "order_date")
    return heads.groupBy(
        "shipper_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("shipped_date") > F.col("required_date"), 1)).alias("late"),
        F.count(F.when(F.col("shipped_date").isNull(), 1)).alias("unshipped"),
        F.count(F.when(F.col("shipped_date") < F.col("order_date"), 1)).alias("shipped_before_order"),
        F.avg(days).alias("avg_days_to_ship"),
    )


def freight_by_shipper_country(orders: DataFrame, shippers: DataFrame) -> DataFrame:
    """Freight per (shipper, ship country) over distinct orders, orders without freight counted apart."""
    heads = orders.select("order_id", F.col("ship_via").alias("shipper_id"), "ship_country", "freight").distinct()
    figures = heads.groupBy("shipper_id", "ship_country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("freight").isNull(), 1)).alias("orders_without_freight"),
        F.coalesce(F.sum("freight"), F.lit(0.0)).alias("freight"),
        F.avg("freight").alias("avg_freight"),
    )
    names = shippers.select("shipper_id", "company_name")
    return figures.join(names, "shipper_id", "left").select(
        "shipper_id", "company_name", "ship_country", "orders", "orders_without_freight", "freight", "avg_freight"
    )


def discontinued_product_sales(order_details, orders, products, categories) -> DataFrame:
    """Revenue and lines still booked on discontinued products, per category and order year.

    Each product row flagged discontinued counts (a repeated product counts
    once per flagged row); products with an unknown flag are left out.
    """
    per_product = _product_figures(order_details, orders, year=F.year("order_date"))
    flagged = products.where(F.col("discontinued")).select("product_id", "category_id")
    labels = categories.select("category_id", "category_name")
    return (
        per_product.join(flagged, "product_id", "inner")
        .join(labels, "category_id", "left")
        .groupBy("category_name", "year")
        .agg(*_sum_figures(F.countDistinct("product_id").alias("products")))
    )


# Rows (order and product) that one task pairs with each other.
PAIRED_ROWS = 1_000_000


def products_bought_together(order_details: DataFrame, orders: DataFrame, most: int = 5) -> DataFrame:
    """For each product the ``most`` products that share the most orders with it; ties go to the lower id.

    An order names each of its products once, and each pair once, so no order
    gives more pairs than the catalogue has.  Pairs are counted before they
    are shuffled, and only the best of each product reach the ranking.
    """
    ensure_checkpoint_dir(order_details.sparkSession)
    # Saved, because both sides of the pairs and the totals would otherwise each read all lines.
    held = (order_details.where("product_id is not null").select("order_id", "product_id").distinct()
            .join(orders.select("order_id"), "order_id", "left_semi")).checkpoint()
    # A task pairs and counts so few rows that its counts fit in memory, however many orders there are.
    parts = max(order_details.sparkSession.sparkContext.defaultParallelism, held.count() // PAIRED_ROWS + 1)
    held = held.repartition(parts, "order_id")
    other = held.select("order_id", F.col("product_id").alias("companion_id"))
    pairs = (held.join(other, "order_id").where("product_id < companion_id")
             .groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("orders_together")))
    both = F.array(F.struct(F.col("product_id").alias("a"), F.col("companion_id").alias("b")),
                   F.struct(F.col("companion_id").alias("a"), F.col("product_id").alias("b")))
    each = pairs.select(F.explode(both).alias("x"), "orders_together").select(
        F.col("x.a").alias("product_id"), F.col("x.b").alias("companion_id"), "orders_together")
    order = Window.partitionBy("product_id").orderBy(F.col("orders_together").desc(), "companion_id")
    best = each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    totals = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    return best.join(totals, "product_id").select(
        "product_id", "rank", "companion_id", "orders_together", (F.col("orders_together") / F.col("orders")).alias("share"))


def revenue_bridge(order_details: DataFrame, orders: DataFrame) -> DataFrame:
    """Each year's revenue explained by customers gained, lost, grown and shrunk since the year before.

    Lines are added up per order and then per customer and year.  A customer's
    revenue is put both into its year and into the next one, where it is the
    revenue before, so one aggregation lines up both years.
    """
    per_order = order_details.groupBy("order_id").agg(F.coalesce(F.sum(line_revenue()), F.lit(0.0)).alias("revenue"))
    per_year = (per_order.join(orders.where("order_date is not null").select("order_id", "customer_id", F.year("order_date").alias("year")), "order_id")
                .groupBy("year", "customer_id").agg(F.sum("revenue").alias("revenue")))
    both = F.array(F.struct(F.col("year"), F.col("revenue").alias("now"), F.lit(None).cast("double").alias("before")),
                   F.struct((F.col("year") + 1).alias("year"), F.lit(None).cast("double").alias("now"), F.col("revenue").alias("before")))
    customers = (per_year.select("customer_id", F.explode(both).alias("x")).groupBy("x.year", "customer_id")
                 .agg(F.max("x.now").alias("now"), F.max("x.before").alias("before")))
    now, before = F.col("now"), F.col("before")
    total = lambda value, name: F.coalesce(F.sum(value), F.lit(0.0)).alias(name)
    changes = customers.groupBy("year").agg(
        total(before, "revenue_before"), total(F.when(before.isNull(), now), "gained"), total(F.when(now.isNull(), before), "lost"),
        total(F.when(now > before, now - before), "grown"), total(F.when(now < before, before - now), "shrunk"), total(now, "revenue"),
        F.count("now").alias("customers"))
    # The year after the last one only says that all customers are lost; a year without sales between others counts.
    bounds = changes.where("customers > 0").agg(F.min("year").alias("first"), F.max("year").alias("last"))
    years = bounds.where("first is not null").select(F.explode(F.sequence("first", "last")).alias("year"))
    return years.join(changes.drop("customers"), "year", "left").fillna(0.0)
