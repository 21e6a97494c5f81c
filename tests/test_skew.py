"""Results stay exact when one key carries a third of the rows."""

import os
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starmart.operators import reports as operators
from starmart.operators.reports import products_bought_together
from starmart.plans import checks

NAMES = [
    "revenue_by_year_category", "revenue_by_customer_country", "top_customers", "top_products_per_category",
    "customer_order_history", "fact_grain_duplicates", "foreign_key_audit",
    "revenue_cube_country_category", "average_order_value_by_country",
]


@pytest.fixture(scope="module")
def skewed(sf001, tmp_path_factory):
    """The sf0.01 tables with every third line moved to product 11 and every fourth order id to one customer.

    Orders move by order_id, so the copies of a repeated order stay copies.
    """
    out = tmp_path_factory.mktemp("skewed")
    for name in os.listdir(sf001):
        if name.startswith("src_") and name not in ("src_order_details.parquet", "src_orders.parquet"):
            pq.write_table(pq.read_table(os.path.join(sf001, name)), out / name)
    lines = pq.read_table(os.path.join(sf001, "src_order_details.parquet"))
    n = lines.num_rows
    hot = [i % 3 == 0 for i in range(n)]
    lines = lines.set_column(1, "product_id", pc.if_else(hot, 11, lines["product_id"]))
    pq.write_table(lines, out / "src_order_details.parquet")
    orders = pq.read_table(os.path.join(sf001, "src_orders.parquet"))
    hot_customer = orders["customer_id"][0]
    hot = pc.equal(pc.bit_wise_and(orders["order_id"], 3), 0)
    orders = orders.set_column(1, "customer_id", pc.if_else(hot, hot_customer, orders["customer_id"]))
    pq.write_table(orders, out / "src_orders.parquet")
    return str(out)


def test_revenue_is_reconciled_exactly_under_skew(spark, skewed):
    column = lambda table, name: pq.read_table(os.path.join(skewed, table), columns=[name])[name].to_pylist()
    copies = Counter(column("src_orders.parquet", "order_id"))
    lines = zip(*(column("src_order_details.parquet", c) for c in ("order_id", "unit_price", "quantity", "discount")))
    staged = fact = Decimal(0)
    for order_id, *values in lines:
        if None not in values:
            price, quantity, discount = (Decimal(str(v)) for v in values)
            staged += price * quantity * (1 - discount)
            fact += price * quantity * (1 - discount) * copies[order_id]
    cents = lambda total: total.quantize(Decimal("0.01"), ROUND_HALF_UP)
    assert tuple(checks.reconcile_revenue(spark, skewed).first()) == (cents(staged), cents(fact))


def test_tasks_that_pair_products_grow_in_number_and_not_in_size(spark, monkeypatch, capsys):
    lines = spark.createDataFrame([(o, p) for o in range(40) for p in range(o % 4)], "order_id long, product_id long")
    orders = spark.range(40).withColumnRenamed("id", "order_id")
    usual = sorted(products_bought_together(lines, orders).collect())
    monkeypatch.setattr(operators, "PAIRED_ROWS", 5)
    many = products_bought_together(lines, orders)
    many.explain()
    assert "hashpartitioning(order_id#" in (plan := capsys.readouterr().out) and ", 13), REPARTITION_BY_NUM" in plan
    assert sorted(many.collect()) == usual
