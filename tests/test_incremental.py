"""Updating staging and mart by changes, refreshing from landed records, and comparing staging with its source."""

import uuid

import pytest
from pyspark.sql import functions as F

from starmart.operators import changes
from starmart.operators.changes import unequal_rows
from starmart.operators.figures import changed_figures, failures, figures
from starmart.plans import incremental, refresh
from starmart.schemas import TABLES
from starmart.sources.releases import Releases
from starmart.sources.tables import read_source
from starmart.sources.warehouse import Warehouse

ALL = [f"stg_{t}" for t in TABLES] + refresh.MART_TABLES


def _refreshed(spark, source, work_dir):
    database = f"changes_{uuid.uuid4().hex[:8]}"
    refresh.full_refresh(spark, source, work_dir, database, fail=False)
    return Warehouse(spark, f"{work_dir}/warehouse", database)


def _earlier(tables):
    """An earlier state, made up for the test: rows missing, changed, doubled and since deleted."""
    third = lambda c: F.pmod(F.xxhash64(c), F.lit(3)) == 0
    gone = tables["shippers"].limit(1).withColumn("shipper_id", F.lit(987654).cast(tables["shippers"].schema["shipper_id"].dataType))
    return tables | {
        "orders": tables["orders"].where(~third("order_id")).withColumn("freight", F.when(F.col("order_id") % 5 == 0, 1.5).otherwise(F.col("freight"))),
        "order_details": tables["order_details"].where(~third("product_id")),
        "categories": tables["categories"].withColumn("description", F.when(F.col("category_id") == 2, "old").otherwise(F.col("description"))),
        "customers": tables["customers"].unionByName(tables["customers"].limit(3)),
        "shippers": tables["shippers"].unionByName(gone),
    }


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_applied_changes_equal_a_full_refresh(spark, folder, work_dir, request):
    source = request.getfixturevalue(folder)
    tables = {t: read_source(spark, source, t) for t in TABLES}
    for name, df in _earlier(tables).items():
        df.write.parquet(f"{work_dir}/earlier/src_{name}.parquet")
    wh, whole = _refreshed(spark, f"{work_dir}/earlier", f"{work_dir}/a"), _refreshed(spark, source, f"{work_dir}/b")
    before = {n: wh.table(n).count() for n in ALL}
    report = {r.table_name: r for r in incremental.apply_changes(wh, tables).collect()}
    assert sorted(report) == sorted(ALL)
    for name, row in report.items():
        assert row.rows_before == before[name] and row.rows_after == row.rows_before - row.removed + row.added == wh.table(name).count(), name
        assert wh.table(name).exceptAll(whole.table(name)).isEmpty() and whole.table(name).exceptAll(wh.table(name)).isEmpty(), name
    assert report["stg_shippers"].removed == 1 and report["stg_customers"].removed == 3 and report["dim_products"].added > 0
    assert report["dim_date"].removed == report["dim_date"].added == 0

    files = {n: wh.table(n).inputFiles() for n in ALL}
    again = incremental.apply_changes(wh, tables).collect()
    assert all(r.removed == r.added == 0 for r in again)
    assert {n: wh.table(n).inputFiles() for n in ALL} == files


def _sound(tables):
    """The tables without anything that a check of the mart fails on."""
    known = lambda df, table, key, as_key=None: df.join(tables[table].select(F.col(key).alias(as_key or key)).distinct(), as_key or key, "left_semi")
    orders = tables["orders"].dropDuplicates(["order_id"]).where("year(order_date) between 1996 and 1998")
    orders = known(known(known(orders, "customers", "customer_id"), "employees", "employee_id"), "shippers", "shipper_id", "ship_via")
    lines = known(tables["order_details"], "products", "product_id").join(orders.select("order_id"), "order_id", "left_semi")
    return tables | {"orders": orders.select(tables["orders"].columns), "order_details": lines.select(tables["order_details"].columns)}


def test_only_a_valid_change_is_published(spark, sf0001, work_dir):
    database = f"valid_{uuid.uuid4().hex[:8]}"
    wh = Warehouse(spark, f"{work_dir}/warehouse", database)
    whole = _sound({t: read_source(spark, sf0001, t) for t in TABLES})
    earlier = whole | {t: whole[t].where(F.col("order_id") % 3 != 0) for t in ("orders", "order_details")}
    for name, df in earlier.items():
        df.write.parquet(f"{work_dir}/earlier/src_{name}.parquet")
    refresh.load_sources_into(wh, f"{work_dir}/earlier", f"{work_dir}/stage")
    releases = Releases(wh)
    incremental.publish_whole_mart(releases, "1")
    before = wh.table("fact_sales").count()

    # Lines of a product that does not exist, made up for the test.
    wrong = whole | {"order_details": whole["order_details"].withColumn(
        "product_id", F.when(F.col("order_id") % 3 == 0, 987654321).otherwise(F.col("product_id")))}
    with pytest.raises(refresh.MartValidationError, match="product_id") as failed:
        incremental.validated_refresh(releases, wrong, "2")
    report = {r.check_name: (r.failures_before, r.failures_after) for r in failed.value.report.collect()}
    assert report.pop("product_id") == (0, 1) and set(report.values()) == {(0, 0)}
    assert releases.current() == "1" and wh.table("fact_sales").count() == before

    assert all(r.passed for r in incremental.validated_refresh(releases, whole, "2").collect())
    assert releases.current() == "2" and wh.table("fact_sales").count() == whole["order_details"].count() > before
    fresh = figures(wh.table("stg_order_details"), wh.table("fact_sales"))
    assert fresh.exceptAll(wh.table("mart_figures")).isEmpty() and wh.table("mart_figures").exceptAll(fresh).isEmpty()
    incremental.validated_refresh(releases, whole, "3")
    assert releases.current() == "2"


def test_changed_figures_give_the_checks_of_the_whole_mart(spark, odd, work_dir):
    tables = {t: read_source(spark, odd, t) for t in TABLES}
    star = refresh.M.build_mart(spark, tables)
    part = {n: star["fact_sales"].where(F.coalesce(F.col("product_id") % 2, F.lit(0)) == n) for n in (0, 1)}
    lines = {n: tables["order_details"].where(F.coalesce(F.col("product_id") % 2, F.lit(0)) == n) for n in (0, 1)}
    found = changed_figures(figures(lines[0], part[0]), figures(lines[0], part[0]), figures(tables["order_details"], star["fact_sales"]))
    expected = {r.check_name: r.failures for r in refresh.whole_mart_report(tables["order_details"], star).collect()}
    assert {r.check_name: r.failures for r in failures(found, star).collect()} == expected


def test_landed_records_become_a_whole_mart(spark, sf0001, work_dir):
    database = f"landed_{uuid.uuid4().hex[:8]}"
    wh = Warehouse(spark, f"{work_dir}/warehouse", database)
    reports = [refresh.refresh_from_landed_stage(spark, sf0001, work_dir, database, fail=False).collect() for _ in range(2)]
    assert sorted(reports[0]) == sorted(reports[1])
    failures = {r.check_name: r.failures for r in reports[0]}
    lines, fact = wh.table("stg_order_details"), wh.table("fact_sales")
    assert failures["row_count"] == abs(lines.count() - fact.count())
    assert fact.exceptAll(refresh.M.fact_sales(lines, wh.table("stg_orders"))).isEmpty() and not fact.isEmpty()
    products = {r.product_id for r in wh.table("dim_products").collect()} - {None}
    assert failures["product_id"] == len({r.product_id for r in fact.select("product_id").distinct().collect()} - products)
    assert not wh.table("stage_quarantine").isEmpty()


def test_staging_differs_from_its_source_only_in_blank_text(spark, odd):
    rows = refresh.staging_vs_source_diff(spark, odd).collect()
    assert rows and {r.table_name for r in rows} <= set(TABLES)
    assert all('""' in r.record for r in rows if r.source_count > r.staging_count)
    for table in TABLES:
        mine = [r for r in rows if r.table_name == table]
        assert sum(r.source_count for r in mine) == sum(r.staging_count for r in mine)


def test_unequal_rows_counts_copies_and_tells_null_from_blank(spark):
    shape = "id long, a string, b string"
    before = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, None, "x"), (3, "", None), (None, None, None)], shape)
    after = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, None, None), (None, None, None)], shape)
    found = {(r.key, r.record): (r.before, r.after) for r in unequal_rows(before, after).collect()}
    assert found == {
        (1, '{"id":1,"a":"x","b":null}'): (2, 1),
        (2, '{"id":2,"a":null,"b":"x"}'): (1, 0), (2, '{"id":2,"a":"x","b":null}'): (0, 1),
        (3, '{"id":3,"a":"","b":null}'): (1, 0), (3, '{"id":3,"a":null,"b":null}'): (0, 1),
    }


@pytest.mark.parametrize("marks", [64, changes.MARKS])
def test_rows_are_told_apart_by_marks_before_the_exact_join(spark, monkeypatch, marks):
    monkeypatch.setattr(changes, "MARKS", marks)
    rows = spark.range(2000).unionByName(spark.range(0, 2000, 3)).unionByName(spark.createDataFrame([(None,)], "id long"))
    keys = spark.createDataFrame([(i,) for i in [*range(0, 2000, 10), 5000, None]], "key long")
    among = lambda r: r.id is None or r.id % 10 == 0
    ids = lambda found: sorted((r.id is None, r.id) for r in found)
    assert ids(changes.with_keys(rows, keys).collect()) == ids(r for r in rows.collect() if among(r))
    assert ids(changes.with_keys(rows, keys, "left_anti").collect()) == ids(r for r in rows.collect() if not among(r))
    if marks == changes.MARKS > 64:
        assert changes._marked(rows, "id", keys).where("_marked").count() < 300


def test_rows_that_share_a_mark_cancel_out(spark, monkeypatch):
    monkeypatch.setattr(changes, "MARKS", 64)
    before = spark.range(3000).select("id", F.lit("a").alias("a"))
    after = before.where("id != 7").unionByName(spark.createDataFrame([(7, "b"), (7, "c"), (5000, "a")], "id long, a string"))
    keys = spark.createDataFrame([(7,), (5000,)], "key long")
    near = [{tuple(r) for r in changes.near_keys(df, keys).collect()} for df in (before, after)]
    assert 50 < len(near[0]) < 1000
    assert near[0] - near[1] == {(7, "a")} and near[1] - near[0] == {(7, "b"), (7, "c"), (5000, "a")}
    assert tuple(changes.row_changes(before, after, keys).first()) == (3000, 1, 3, 3002)


def test_a_refresh_takes_tables_that_lie_in_no_folder(spark, sf0001, work_dir):
    lines = read_source(spark, sf0001, "order_details").where("quantity > 10")
    assert refresh.snapshot(spark, {"order_details": lines}, ["order_details"])["order_details"] is lines


def test_unequal_keys_see_copies_and_exchanged_values(spark):
    shape = "id long, a string, b string"
    before = spark.createDataFrame([(1, "x", None), (1, "x", None), (2, None, "x"), (3, "a", "b"), (3, "c", "d"), (None, None, None)], shape)
    after = spark.createDataFrame([(1, "x", None), (2, "x", None), (3, "c", "d"), (3, "a", "b"), (4, None, None), (None, None, None)], shape)
    assert sorted(r.key for r in changes.unequal_keys(before, after).collect()) == [1, 2, 4]
