"""The refresh flow: CSV round trip, strict typed loads, reloads, replaces and the gate."""

import threading
import uuid

import pytest
from pyspark.sql import functions as F

from starmart.operators import mart as M
from starmart.operators.figures import FACT_KEYS
from starmart.plans import complete_mart, refresh
from starmart.schemas import TABLES, binary_columns
from starmart.sources.releases import Releases
from starmart.sources.stage import conform_to_schema, read_staged_csv, stage_tables
from starmart.sources.tables import read_source
from starmart.sources.warehouse import Warehouse


def _multiset(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def _blank_to_null(df):
    return df.select(*[
        F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes
    ])


def test_stage_round_trip_keeps_every_row(spark, sf0001, work_dir):
    sources = {t: read_source(spark, sf0001, t) for t in TABLES}
    manifest = {r.table_name: r.rows for r in stage_tables(spark, sources, f"{work_dir}/stage").collect()}
    for t in TABLES:
        assert manifest[t] == sources[t].count()
        back = conform_to_schema(read_staged_csv(spark, f"{work_dir}/stage/{t}", t), t)
        assert _multiset(back) == _multiset(_blank_to_null(sources[t])), t


def test_stage_files_are_gzip_csv_with_header(spark, sf0001, work_dir):
    import glob
    import gzip

    stage_tables(spark, {"categories": read_source(spark, sf0001, "categories")}, f"{work_dir}/stage")
    parts = sorted(glob.glob(f"{work_dir}/stage/categories/part-*.csv.gz"))
    assert parts
    text = gzip.open(parts[0], "rt", encoding="utf-8").read()
    assert text.splitlines()[0] == "category_id,category_name,description,picture"
    assert binary_columns("categories") == ["picture"]
    pictures = [r.picture.hex() for r in read_source(spark, sf0001, "categories").collect() if r.picture]
    assert pictures and all(f",{p}" in text for p in pictures)


@pytest.mark.parametrize("column,value", [
    ("order_id", "2.5"), ("unit_price", "NaN"), ("quantity", "x"), ("discount", "1e999"),
])
def test_conform_rejects_bad_values(spark, column, value):
    row = {"order_id": "1", "product_id": "2", "unit_price": "3.5", "quantity": "4", "discount": "0"}
    row[column] = value
    df = spark.createDataFrame([row]).select("order_id", "product_id", "unit_price", "quantity", "discount")
    with pytest.raises(Exception, match="cannot load"):
        conform_to_schema(df, "order_details").collect()


def test_conform_accepts_pandas_style_integers_and_booleans(spark):
    df = spark.createDataFrame([("1", "Tea", "2.0", "3", None, "1.5", "0", "1", "2", "1")],
                               "a string, b string, c string, d string, e string, f string, g string, h string, i string, j string")
    df = df.toDF("product_id", "product_name", "supplier_id", "category_id", "quantity_per_unit", "unit_price",
                 "units_in_stock", "units_on_order", "reorder_level", "discontinued")
    row = conform_to_schema(df, "products").first()
    assert row.supplier_id == 2 and row.discontinued is True


def test_over_long_code_fails_the_load(spark):
    df = spark.createDataFrame([("ABCDEF", "x")], "customer_id string, company_name string")
    for c in ["contact_name", "contact_title", "address", "city", "region", "postal_code", "country", "phone", "fax"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    with pytest.raises(Exception, match="longer than 5"):
        conform_to_schema(df, "customers").collect()


def test_reload_replaces_rows(spark, sf0001, work_dir):
    wh = Warehouse(spark, work_dir, "reload_db")
    wh.create_staging_tables(["shippers"])
    src = read_source(spark, sf0001, "shippers")
    wh.truncate_and_load(src, "shippers")
    wh.truncate_and_load(src, "shippers")
    assert wh.table("stg_shippers").count() == src.count()
    wh.create_staging_tables(["shippers"])
    assert wh.table("stg_shippers").count() == src.count()


def test_failed_replace_keeps_previous_version(spark, work_dir):
    wh = Warehouse(spark, work_dir, "replace_db")
    wh.replace_table(spark.range(3), "t")
    bad = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        wh.replace_table(bad, "t")
    assert wh.table("t").count() == 3


def test_gate_reports_then_fails_orphans_first(spark, sf0001, work_dir):
    with pytest.raises(refresh.MartValidationError, match="orphan_products") as failed:
        refresh.validate_mart(spark, sf0001, work_dir=work_dir)
    rows = {r.check_name: (r.failures, r.passed) for r in failed.value.report.collect()}
    assert set(rows) == {"orphan_products", "revenue_totals"}
    assert rows["orphan_products"][0] > 0 and rows["revenue_totals"] == (1, False)


def test_clean_mart_passes_the_gate(spark, sf0001, work_dir):
    """Lines restricted to known orders and products, with unique orders, pass both checks."""
    wh = Warehouse(spark, work_dir, "clean_db")
    orders = read_source(spark, sf0001, "orders").distinct()
    products = read_source(spark, sf0001, "products")
    lines = (read_source(spark, sf0001, "order_details")
             .join(orders.select("order_id"), "order_id", "left_semi")
             .join(products.select("product_id"), "product_id", "left_semi")
             .select("order_id", "product_id", "unit_price", "quantity", "discount"))
    wh.replace_table(M.fact_sales(lines, orders), "fact_sales")
    wh.replace_table(M.dim_products(products, read_source(spark, sf0001, "categories")), "dim_products")
    wh.replace_table(lines, "stg_order_details")
    report = refresh.validate_into(wh, fail=True)
    assert all(r.passed for r in report.collect())


def test_rerun_after_each_kind_of_stop_equals_clean_run(spark, sf0001):
    clean = {r.table_name: r.row_count for r in refresh.rerun_after_stop(spark, sf0001, stop_after="validate").collect()}
    src = {t: read_source(spark, sf0001, t).count() for t in TABLES}
    for t in TABLES:
        assert clean[f"stg_{t}"] == src[t]
    assert clean["dim_date"] == 1096
    for step in ["extract", "load:orders", "build:fact_sales"]:
        again = {r.table_name: r.row_count for r in refresh.rerun_after_stop(spark, sf0001, stop_after=step).collect()}
        assert again == clean, step


def test_tables_before_the_stop_load_side_by_side(spark, sf0001, work_dir, monkeypatch):
    both, loaded = threading.Barrier(2, timeout=60), []

    def load(spark, wh, stage_dir, table):
        both.wait()
        loaded.append(table)

    monkeypatch.setattr(refresh, "load_table_from_stage", load)
    with pytest.raises(refresh.RefreshStopped):
        refresh.full_refresh(spark, sf0001, work_dir, "side_by_side_db", stop_after=f"load:{TABLES[1]}")
    assert sorted(loaded) == sorted(TABLES[:2])


def test_full_refresh_twice_gives_same_tables(spark, sf0001, work_dir):
    refresh.full_refresh(spark, sf0001, work_dir, "twice_db", fail=False)
    wh = Warehouse(spark, f"{work_dir}/warehouse", "twice_db")
    first = {n: _multiset(wh.table(n)) for n in ["fact_sales", "dim_products", "stg_orders", "validation_report"]}
    refresh.full_refresh(spark, sf0001, work_dir, "twice_db", fail=False)
    for n, rows in first.items():
        assert _multiset(wh.table(n)) == rows, n


def test_deduplicate_by_key_keeps_the_first_by_order(spark):
    from starmart.operators.quality import deduplicate

    df = spark.createDataFrame(
        [(1, "b", 2.0), (1, "a", 5.0), (2, None, 1.0), (2, None, 1.0), (3, "z", None)],
        "k bigint, name string, price double",
    )
    got = sorted(tuple(r) for r in deduplicate(df, ["k"], ["price"]).collect())
    assert got == [(1, "b", 2.0), (2, None, 1.0), (3, "z", None)]
    assert deduplicate(df).count() == 4


def test_a_source_that_changes_is_staged_as_it_was(spark, sf0001, work_dir):
    releases = Releases(Warehouse(spark, work_dir, f"source_{uuid.uuid4().hex[:8]}"))
    tables = {t: read_source(spark, sf0001, t) for t in TABLES}
    releases.publish("1", tables)
    # After the first table, every table loses its rows.
    empty = lambda name: releases.current() == "1" and releases.publish("2", {t: df.limit(0) for t, df in tables.items()})
    manifest = {r.table_name: r.rows for r in refresh.extract_and_stage(spark, releases, f"{work_dir}/stage", 1, empty).collect()}
    assert releases.current() == "2" and releases.wh.table("orders").isEmpty()
    assert manifest == {t: df.count() for t, df in tables.items()}


def test_a_mart_that_keeps_all_sales_loses_none_in_joins(spark, odd, work_dir):
    releases = Releases(Warehouse(spark, work_dir, f"complete_{uuid.uuid4().hex[:8]}"))
    staging = {t: read_source(spark, odd, t) for t in TABLES}
    complete_mart.publish_every_sale(releases, staging, "1")
    star = releases.tables()
    joined = star["fact_sales"]
    for column, name, key in FACT_KEYS:
        joined = joined.join(star[name].select(F.col(key).alias("k")), F.col(column) == F.col("k")).drop("k")
    assert joined.count() == staging["order_details"].count()
    unknown = star["dim_customers"].where("company_name = 'unknown'")
    assert unknown.join(staging["customers"], "customer_id").isEmpty() and not unknown.isEmpty()


def test_the_fact_is_built_from_buckets_without_a_shuffle(spark, sf0001, work_dir):
    wh = Warehouse(spark, work_dir, f"buckets_{uuid.uuid4().hex[:8]}", buckets=4)
    refresh.load_sources_into(wh, sf0001, f"{work_dir}/stage")
    orders, lines = (read_source(spark, sf0001, t) for t in ("orders", "order_details"))
    expected, limit = _multiset(M.fact_sales(lines, orders)), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        fact = M.fact_sales(wh.table("stg_order_details"), wh.table("stg_orders"))
        plan = fact._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert _multiset(fact) == expected
        # A new version of a staging table is put into buckets as well.
        wh.point_staging_to("order_details", wh.write_version(lines.where("order_id % 2 = 0"), "even"))
        assert wh.table("stg_order_details").count() == lines.where("order_id % 2 = 0").count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
