"""Approximate answers meet their error bounds; the forecast recovers a known series."""

import datetime as dt
from collections import Counter

import pytest

from starmart.operators import estimates as E
from starmart.operators import mart as M
from starmart.plans import reports
from starmart.sources.tables import read_source


def test_distinct_customers_within_five_percent(spark, sf001):
    exact = {}
    for r in read_source(spark, sf001, "orders").collect():
        if r.order_date and r.customer_id:
            exact.setdefault((r.order_date.year, r.order_date.month), set()).add(r.customer_id)
    got = {(r.year, r.month): r.customers_estimate for r in reports.approx_distinct_customers_by_month(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


def test_order_value_quantiles_within_rank_error(spark, sf001):
    values = sorted(r.revenue for r in reports.order_totals(spark, sf001).collect())
    n = len(values)
    for r in reports.approx_order_value_quantiles(spark, sf001).collect():
        at_or_below = sum(1 for v in values if v <= r.order_value) / n
        below = sum(1 for v in values if v < r.order_value) / n
        assert at_or_below >= r.quantile - 0.01 and below <= r.quantile + 0.01


def test_top_products_bounds(spark, sf001):
    fact = M.fact_sales(read_source(spark, sf001, "order_details"), read_source(spark, sf001, "orders"))
    counts = Counter(r.product_id for r in fact.select("product_id").collect() if r.product_id is not None)
    n = sum(counts.values())
    got = {r.product_id: r.lines_estimate for r in reports.approx_top_products(spark, sf001).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - counts[p]) <= 0.001 * n


def test_forecast_extends_a_linear_series(spark):
    # Invented history: category A grows by 10 a month, B is flat at 50.
    rows = []
    for i in range(24):
        month = dt.date(2000 + i // 12, i % 12 + 1, 1)
        rows.append(("A", month, 100.0 + 10 * i))
        rows.append(("B", month, 50.0))
    history = spark.createDataFrame(rows, "category_name string, month date, revenue double")
    got = {(r.category_name, r.months_ahead): (r.forecast_month, r.forecast_revenue)
           for r in E.forecast_monthly_revenue(history, horizon=3).collect()}
    assert got[("A", 1)][0] == dt.date(2002, 1, 1)
    for k in (1, 2, 3):
        assert got[("A", k)][1] == pytest.approx(100.0 + 10 * (23 + k), rel=1e-6)
        assert got[("B", k)][1] == pytest.approx(50.0, rel=1e-6)


def test_forecast_on_tables_covers_every_category(spark, sf001):
    out = reports.monthly_revenue_forecast(spark, sf001).collect()
    cats = {r.category_name for r in out}
    assert len(out) == 3 * len(cats) and all(r.forecast_revenue >= 0 for r in out)
