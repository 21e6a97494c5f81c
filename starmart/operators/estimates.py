"""Approximate answers and forecasts over the sales mart.

* Distinct customers per month use HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation, so a 5% bound holds with a wide
  margin while the per-month state stays a few kilobytes.
* Order-value quantiles use ``percentile_approx`` with accuracy 10,000
  (rank error 0.0001), over one value per order.
* Frequent products are counted exactly: partial aggregation already limits
  the shuffle to one row per product and task, which is cheaper than any
  sketch, and exact counts meet every error bound.
* The revenue forecast fits, per category, a linear trend over the monthly
  history (``regr_slope``/``regr_intercept``) scaled by a seasonal index per
  calendar month; history and model are a few rows per category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.revenue import line_revenue
from starmart.operators.mart import dim_products
from starmart.operators.reports import fact_rows, order_totals


def approx_distinct_customers_by_month(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct customers per order month, estimated with HyperLogLog++."""
    return (
        orders.where(F.col("order_date").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy(F.year("order_date").alias("year"), F.month("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    )


QUANTILES = [0.5, 0.9, 0.99]


def approx_order_value_quantiles(order_details: DataFrame, orders: DataFrame, quantiles=QUANTILES,
                                 accuracy: int = 10000) -> DataFrame:
    """Quantiles of order value (one value per order of the fact)."""
    values = order_totals(order_details, orders).select("revenue")
    est = values.agg(F.percentile_approx("revenue", list(quantiles), accuracy).alias("v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("v").alias("order_value")))
        .alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.order_value").alias("order_value"))


def approx_top_products(order_details: DataFrame, orders: DataFrame, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all fact lines (with a non-null product_id)."""
    rows = fact_rows(order_details.where(F.col("product_id").isNotNull()), orders.select("order_id"))
    counts = rows.groupBy("product_id").agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c").alias("n"))
    return counts.crossJoin(total).where(F.col("c") >= F.lit(share) * F.col("n")).select(
        "product_id", F.col("c").cast("double").alias("lines_estimate")
    )


def monthly_category_revenue(order_details, orders, products, categories) -> DataFrame:
    """Revenue per (category_name, month) of the fact; months as first days."""
    per_product = fact_rows(
        order_details, orders.where(F.col("order_date").isNotNull()),
        F.trunc("order_date", "month").cast("date").alias("month"),
    ).groupBy("product_id", "month").agg(F.sum(line_revenue()).alias("revenue"))
    dim = dim_products(products, categories).select("product_id", "category_name")
    return per_product.join(dim, "product_id", "left").groupBy("category_name", "month").agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")
    )


def _month_index(month) -> F.Column:
    return F.year(month) * 12 + F.month(month) - 1


def forecast_monthly_revenue(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast ``horizon`` months after the last month of ``history`` for each category.

    ``history`` has (category_name, month, revenue).  Each category gets a
    linear trend over its month index; the seasonal index of a calendar month
    is the average ratio of actual to trend in that month (1 when unknown).
    Months without sales after a category's first one count as 0.
    """
    last = history.agg(F.max("month").alias("last_month"))
    months = history.groupBy("category_name").agg(F.min("month").alias("first_month")).crossJoin(last).select(
        F.col("category_name").alias("m_category"),
        F.explode(F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))).alias("m_month"))
    history = months.join(history, F.col("m_category").eqNullSafe(F.col("category_name")) & (F.col("m_month") == F.col("month")), "left").select(
        F.col("m_category").alias("category_name"), F.col("m_month").alias("month"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    h = history.withColumn("t", _month_index(F.col("month")).cast("double"))
    fit = h.groupBy("category_name").agg(
        F.regr_slope("revenue", "t").alias("slope"),
        F.regr_intercept("revenue", "t").alias("intercept"),
        F.avg("revenue").alias("mean"),
        F.count(F.lit(1)).alias("history_months"),
    )
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean"))
    seasonal = (
        h.join(fit.withColumnRenamed("category_name", "f_category"), F.col("category_name").eqNullSafe(F.col("f_category")))
        .withColumn("fitted", trend)
        .where(F.col("fitted") > 0)
        .groupBy("category_name", F.month("month").alias("calendar_month"))
        .agg(F.avg(F.col("revenue") / F.col("fitted")).alias("season"))
        .withColumnRenamed("category_name", "s_category")
    )
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("months_ahead")
    future = fit.crossJoin(last).select("*", steps).withColumn(
        "forecast_month", F.add_months(F.col("last_month"), F.col("months_ahead"))
    ).withColumn("t", _month_index(F.col("forecast_month")).cast("double"))
    joined = future.join(
        seasonal,
        F.col("category_name").eqNullSafe(F.col("s_category"))
        & (F.month(F.col("forecast_month")) == F.col("calendar_month")),
        "left",
    ).drop("s_category", "calendar_month").withColumn("season", F.coalesce(F.col("season"), F.lit(1.0)))
    return joined.select(
        "category_name",
        "forecast_month",
        F.col("months_ahead").cast("int").alias("months_ahead"),
        F.greatest(F.lit(0.0), trend * F.col("season")).alias("forecast_revenue"),
        F.col("history_months").cast("bigint").alias("history_months"),
    )
