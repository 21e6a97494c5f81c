"""Generic revenue slices agree with the dedicated reports."""

import pytest

from starmart.operators import mart as M
from starmart.operators.slice import revenue_by
from starmart.plans import reports
from starmart.schemas import TABLES
from starmart.sources.tables import read_source
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module")
def star(spark, sf001):
    staging = {t: read_source(spark, sf001, t) for t in TABLES}
    built = M.build_mart(spark, staging)
    built["dim_date"] = M.dim_date_from_data(staging["orders"])
    return built


def test_year_by_category(spark, sf001, star):
    got = revenue_by(star, ["dim_date.year", "dim_products.category_name"])
    assert_same_rows(got.collect(), reports.revenue_by_year_category(spark, sf001).collect())


def test_filtered_slice(spark, sf001, star):
    got = revenue_by(star, ["dim_products.category_name"], {"dim_customers.country": "Germany", "dim_date.year": 1998})
    assert_same_rows(got.collect(), reports.revenue_for_country_year_by_category(spark, sf001).collect())


def test_supplier_country_through_products(spark, sf001, star):
    got = revenue_by(star, ["dim_suppliers.country"]).collect()
    want = [(r.country, r.revenue, r.lines) for r in reports.revenue_by_supplier_country(spark, sf001).collect()]
    assert_same_rows(got, want)


def test_fact_column_and_shared_names(spark, sf001, star):
    got = revenue_by(star, ["discount", "dim_shippers.company_name", "dim_customers.company_name"])
    assert {"discount", "dim_shippers__company_name", "dim_customers__company_name"} <= set(got.columns)
    total = sum(r.lines for r in got.collect())
    assert total == star["fact_sales"].count()
