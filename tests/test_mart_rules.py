"""Rules of the mart and its stage on hand-worked rows (all made up for the tests)."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from starmart.operators import estimates as E
from starmart.operators import quality as Q
from starmart.operators import reports as R
from starmart.plans import mart, refresh, reports, stage
from starmart.schemas import TABLES, spark_schema
from starmart.sources.tables import read_source

DAY = dt.date(1997, 3, 1)


def table(spark, name, rows):
    """A source table from dictionaries; columns that are left out are null."""
    schema = spark_schema(name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def line(order_id, product_id=1, unit_price=10.0, quantity=1, discount=0.0):
    return dict(order_id=order_id, product_id=product_id, unit_price=unit_price, quantity=quantity, discount=discount)


def write_sources(spark, folder, **rows):
    for name in TABLES:
        table(spark, name, rows.get(name, [])).write.parquet(f"{folder}/src_{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    """Two orders, one of them loaded twice, with a null and an unknown product."""
    order = dict(order_id=1, customer_id="AAAAA", employee_id=1, ship_via=1, order_date=DAY)
    return write_sources(
        spark, str(tmp_path_factory.mktemp("sources")), orders=[order, order, order | {"order_id": 2, "customer_id": "aaaaa"}],
        order_details=[line(1), line(1, None), line(2, 99), line(2, 1, 0.5, 3, 0.1)],
        customers=[dict(customer_id="AAAAA", company_name="A", country="Chile")], products=[dict(product_id=1, product_name="P", supplier_id=5)],
        employees=[dict(employee_id=1, last_name="E", title="Rep")], shippers=[dict(shipper_id=1, company_name="S")],
        suppliers=[dict(supplier_id=5, company_name="U", country="Peru")])


def test_stage_records_are_read_in_two_scans(spark, sf0001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for job in (stage.staging_rejects, stage.varchar_length_violations):
            assert job(spark, sf0001)._jdf.queryExecution().executedPlan().toString().count("FileScan") <= 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_totals_are_exact_for_many_copies_and_large_quantities(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        copies = spark.range(100_000).select(F.lit(1).cast("long").alias("order_id"))
        row = Q.reconcile_revenue(table(spark, "order_details", [line(1, 1, 6.0), line(2, 1, 0.1, 10**10)]), copies).first()
        assert tuple(row) == (Decimal("1000000006.00"), Decimal("600000.00"))
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_equal_revenue_shares_a_rank_in_whatever_order_it_was_added(spark):
    amounts = {1: (0.1, 0.2, 0.3), 2: (0.3, 0.2, 0.1), 3: (5000.0,), 4: (), 5: ()}
    people = table(spark, "employees", [dict(employee_id=i, last_name="x", title=None) for i in amounts])
    orders = table(spark, "orders", [dict(order_id=10 * i + k, employee_id=i) for i, a in amounts.items() for k in range(len(a))])
    lines = table(spark, "order_details", [line(10 * i + k, 1, p) for i, a in amounts.items() for k, p in enumerate(a)])
    ranks = {r.employee_id: r.title_rank for r in R.employee_sales_rank(people, lines, orders).collect()}
    assert ranks == {3: 1, 1: 2, 2: 2, 4: 4, 5: 4}


def test_an_empty_fact_has_a_grand_total(spark, tmp_path):
    folder = write_sources(spark, str(tmp_path / "empty"))
    assert [tuple(r) for r in reports.revenue_rollup_calendar(spark, folder).collect()] == [("total", None, None, None, 0.0, 0)]
    assert [tuple(r) for r in reports.revenue_cube_country_category(spark, folder).collect()] == [(True, True, None, None, 0.0, 0)]


def test_products_without_a_category_keep_their_season_and_idle_months_count(spark):
    months = [(dt.date(1996 + i // 12, i % 12 + 1, 1), 300.0 if i % 12 == 0 else 100.0) for i in range(24) if i % 12 != 5]
    history = spark.createDataFrame([(c, *m) for c in ("Tea", None) for m in months], "category_name string, month date, revenue double")
    found = E.forecast_monthly_revenue(history).orderBy("months_ahead").collect()
    by = {c: [(r.forecast_revenue, r.history_months) for r in found if r.category_name == c] for c in ("Tea", None)}
    assert by["Tea"] == by[None] and by["Tea"][0][0] > 2 * by["Tea"][1][0] and by["Tea"][0][1] == 24


def test_checks_of_a_mart_with_orphans_and_a_double_load(spark, sources):
    checks = lambda df: {r.check_name: r.failures for r in df.collect()}
    assert checks(refresh.validate_mart_report(spark, sources)) == {"orphan_products": 2, "revenue_totals": 1}
    assert checks(refresh.full_refresh_report(spark, sources)) == {"orphan_products": 2, "revenue_totals": 1}
    assert checks(refresh.repair_double_load_report(spark, sources)) == {"orphan_products": 2, "revenue_totals": 0, "fact_lines": 0}
    assert checks(refresh.validate_whole_mart_report(spark, sources)) == {
        "row_count": 2, "customer_id": 1, "employee_id": 0, "shipper_id": 0, "product_id": 2, "order_date": 0, "revenue_totals": 1}
    with pytest.raises(ValueError):
        refresh.validate_whole_mart(spark, sources)


def test_every_attribute_of_a_dimension_has_the_same_total(spark, sources, odd):
    found = {(r.dimension, r.attribute, r.value): (round(r.revenue, 6), r.lines) for r in reports.revenue_by_any_attribute(spark, sources).collect()}
    assert found["dim_customers", "customer_id", "AAAAA"] == (40.0, 4) and found["dim_customers", "country", None] == (11.35, 2)
    assert found["dim_suppliers", "country", "Peru"] == (21.35, 3) and found["dim_date", "full_date", "1997-03-01"] == (51.35, 6)
    totals = reports.revenue_by_any_attribute(spark, odd).groupBy("dimension", "attribute").agg(F.sum("lines").alias("n"))
    assert totals.groupBy("dimension").agg(F.count_distinct("n").alias("n")).where("n > 1").count() == 0


def test_calendar_marks_days_with_orders(spark, sources):
    days = mart.order_calendar(spark, sources)
    assert days.count() == 1096 and [(r.full_date, r.orders) for r in days.where("has_orders").collect()] == [(DAY, 2)]


def test_every_row_survives_the_stage_on_odd_tables(spark, odd, work_dir):
    loaded = {r.table_name: r.rows_loaded for r in refresh.load_staging_from_stage(spark, odd, work_dir).collect()}
    assert loaded == {f"stg_{t}": read_source(spark, odd, t).count() for t in TABLES}
