"""Hand-written edge cases for the builders and checks (all rows are made up for the test)."""

import datetime as dt
from decimal import Decimal

import pytest

from starmart.operators import mart as M
from starmart.operators import quality as Q
from starmart.operators import reports as R
from starmart.schemas import spark_schema

D = dt.date


def _table(spark, name, rows, cols):
    schema = spark_schema(name)
    full = []
    for r in rows:
        values = dict(zip(cols, r))
        full.append(tuple(values.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def t(spark):
    return {
        "categories": _table(spark, "categories", [
            (1, "Drinks", 'Tea, coffee, "cola"', bytes.fromhex("0aff")), (2, "Grains", "one\ntwo", None),
        ], ["category_id", "category_name", "description", "picture"]),
        "products": _table(spark, "products", [
            (10, "Tea", 1, 1, False), (11, "Rice", 2, 2, True), (12, "Mystery", 2, 99, False), (13, "Loose", 1, None, None),
        ], ["product_id", "product_name", "supplier_id", "category_id", "discontinued"]),
        "employees": _table(spark, "employees", [
            (1, "Reed", "Sam", "Manager", D(1992, 5, 1)), (2, "Vale", None, "Rep", D(1993, 10, 17)),
        ], ["employee_id", "last_name", "first_name", "title", "hire_date"]),
        "orders": _table(spark, "orders", [
            (100, "AAAAA", 1, D(1996, 2, 29), 1), (101, "BBBBB", 2, D(1997, 1, 4), 2),
            (102, "AAAAA", 2, D(1998, 12, 27), 1), (103, "BBBBB", 1, D(1998, 12, 31), 2),
        ], ["order_id", "customer_id", "employee_id", "order_date", "ship_via"]),
        "order_details": _table(spark, "order_details", [
            (100, 10, 10.00, 2, 0.00), (100, 11, 20.00, 1, 0.25), (101, 10, 9.80, 10, 0.05),
            (102, 12, 2.01, 1, 0.50), (102, 13, 5.00, 3, None),
        ], ["order_id", "product_id", "unit_price", "quantity", "discount"]),
    }


def _totals(lines, orders):
    r = Q.reconcile_revenue(lines, orders).first()
    return r.staging_sales_total, r.fact_sales_total


def _orphans(lines, orders, products, categories):
    return sorted((r.product_id for r in Q.orphan_products(lines, orders, M.dim_products(products, categories)).collect()),
                  key=lambda x: (x is None, x))


def test_clean_totals_round_the_tie_up(t):
    assert _totals(t["order_details"], t["orders"]) == (Decimal("129.11"), Decimal("129.11"))
    assert _orphans(t["order_details"], t["orders"], t["products"], t["categories"]) == []


def test_orders_loaded_twice_double_the_fact_only(t):
    twice = t["orders"].unionByName(t["orders"])
    assert _totals(t["order_details"], twice) == (Decimal("129.11"), Decimal("258.21"))
    assert Q.row_count_parity(t["order_details"], twice).first().fact_lines == 10


def test_lines_loaded_twice_pass_both_totals(t):
    twice = t["order_details"].unionByName(t["order_details"])
    assert _totals(twice, t["orders"]) == (Decimal("258.21"), Decimal("258.21"))
    dup = Q.fact_grain_duplicates(twice, t["orders"]).count()
    assert dup == 5


def test_removed_product_and_order(t):
    products = t["products"].where("product_id <> 11")
    assert _orphans(t["order_details"], t["orders"], products, t["categories"]) == [11]
    orders = t["orders"].where("order_id <> 101")
    assert _totals(t["order_details"], orders) == (Decimal("129.11"), Decimal("36.01"))


def test_line_without_product_is_an_orphan(spark, t):
    extra = _table(spark, "order_details", [(100, None, 1.0, 1, 0.0)],
                   ["order_id", "product_id", "unit_price", "quantity", "discount"])
    lines = t["order_details"].unionByName(extra)
    assert _totals(lines, t["orders"]) == (Decimal("130.11"), Decimal("130.11"))
    assert _orphans(lines, t["orders"], t["products"], t["categories"]) == [None]


def test_no_lines(t):
    empty = t["order_details"].limit(0)
    assert _totals(empty, t["orders"]) == (Decimal("0.00"), Decimal("0.00"))
    parity = Q.row_count_parity(empty, t["orders"]).first()
    assert (parity.staging_lines, parity.fact_lines, parity.equal) == (0, 0, True)


def test_builders(spark, t):
    names = {r.employee_id: r.employee_name for r in M.dim_employees(t["employees"]).collect()}
    assert names == {1: "Sam Reed", 2: None}
    prods = {r.product_id: (r.category_name, r.description) for r in M.dim_products(t["products"], t["categories"]).collect()}
    assert len(prods) == 4 and prods[12] == (None, None) and prods[13] == (None, None)
    assert prods[10] == ("Drinks", 'Tea, coffee, "cola"')
    fact = M.fact_sales(t["order_details"], t["orders"])
    assert 103 not in {r.order_id for r in fact.collect()}
    totals = {r.order_id: r.revenue for r in R.order_totals(t["order_details"], t["orders"]).collect()}
    # The line with a null discount adds nothing; 2.01 * 0.5 stays unrounded.
    assert totals == pytest.approx({100: 35.00, 101: 93.10, 102: 1.005})


def test_fixed_calendar(spark):
    cal = M.dim_date(spark).collect()
    assert len(cal) == 1096 and cal[0].full_date == D(1996, 1, 1) and cal[-1].full_date == D(1998, 12, 31)
    assert (cal[0].day_name, cal[0].month_name) == ("Mon", "January")
    assert sum(r.is_weekend for r in cal) == 312
    by_day = {r.full_date: r for r in cal}
    assert by_day[D(1997, 1, 4)].is_weekend and by_day[D(1997, 1, 4)].day_name == "Sat"
    assert by_day[D(1998, 12, 27)].is_weekend and by_day[D(1998, 12, 27)].day_name == "Sun"
    assert by_day[D(1996, 2, 29)].quarter == 1 and by_day[D(1998, 12, 31)].quarter == 4


def test_binary_as_lower_hex(spark, t):
    from starmart.sources.stage import encode_binary_columns

    got = {r.category_id: r.picture for r in encode_binary_columns(t["categories"], ["picture"]).collect()}
    assert got == {1: "0aff", 2: None}
