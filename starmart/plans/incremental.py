"""Bringing staging and mart up to date with a newer extract by its changes.

Each source table is compared with its staging table.  Only rows of changed
keys are staged, converted and carried into the mart.  All new table versions
are written before readers see any; staging is switched last, so a run that
stops midway finds the same changes again when it is repeated.

``apply_changes`` updates a warehouse.  ``validated_refresh`` does so for a mart
that is published in releases, and only if it stays valid.
"""

from __future__ import annotations

import uuid
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import changes as C
from starmart.operators import mart as M
from starmart.operators.figures import changed_figures, failures, figures
from starmart.plans.refresh import MART_TABLES, gate
from starmart.schemas import TABLES
from starmart.session import run_concurrently
from starmart.sources.releases import Releases
from starmart.sources.stage import conform_to_schema, read_staged_csv, stage_tables
from starmart.sources.warehouse import Warehouse

FIGURES = "mart_figures"


def mart_keys(keys: dict[str, DataFrame], products: DataFrame) -> dict[str, DataFrame]:
    """For each mart table that can change, the keys whose rows the changed staging keys affect."""
    category = products.select("category_id", F.col("product_id").alias("key"))
    return {
        "dim_customers": keys["customers"],
        "dim_products": keys["products"].unionByName(C.with_keys(category, keys["categories"]).select("key")).distinct(),
        "dim_employees": keys["employees"],
        "dim_suppliers": keys["suppliers"],
        "dim_shippers": keys["shippers"],
        "fact_sales": keys["orders"].unionByName(keys["order_details"]).distinct(),
    }


class Changes(NamedTuple):
    """New versions of changed tables, which readers do not see yet."""

    staging: dict[str, str]  # source table: folder
    mart: dict[str, str]  # mart table: folder
    # The figures (see ``operators.figures``) of the rows that the change removes and adds; both may count a few rows that stay.
    removed: DataFrame
    added: DataFrame
    report: DataFrame


def prepare_changes(wh: Warehouse, source: dict[str, DataFrame]) -> Changes:
    """Write new versions of all staging and mart tables that differ from ``source``, a newer extract of all source tables."""
    spark, staging = wh.spark, wh.staging()
    star = {name: wh.table(name) for name in MART_TABLES}
    stage_dir = f"{wh.root}/changes/{uuid.uuid4().hex}"

    def written(df: DataFrame, name: str) -> tuple[str, DataFrame]:
        path = wh.write_version(df, name)
        return path, spark.read.schema(df.schema).parquet(path)

    def find(table: str) -> DataFrame:
        found = C.unequal_keys(staging[table], C.blank_to_null(source[table]))
        return written(found, f"changed_{table}")[1]

    keys = dict(zip(TABLES, run_concurrently([lambda t=t: find(t) for t in TABLES], 4)))
    changed = [t for t in TABLES if not keys[t].isEmpty()]
    stage_tables(spark, {t: C.with_keys(source[t], keys[t]) for t in changed}, stage_dir)

    def exchange(name: str, before: DataFrame, fresh: DataFrame, of: DataFrame) -> tuple[str, DataFrame]:
        return written(C.with_keys(before, of, "left_anti").unionByName(fresh), name)

    loads = [lambda t=t: exchange(f"stg_{t}", staging[t], conform_to_schema(read_staged_csv(spark, f"{stage_dir}/{t}", t), t), keys[t])
             for t in changed]
    new_staging = dict(zip(changed, run_concurrently(loads, 4)))
    current = staging | {t: df for t, (_, df) in new_staging.items()}

    # Written, because each is used several times.
    affected = {name: written(df, f"affected_{name}")[1] for name, df in mart_keys(keys, current["products"]).items()}
    part = {"customers": "dim_customers", "products": "dim_products", "employees": "dim_employees", "suppliers": "dim_suppliers",
            "shippers": "dim_shippers", "orders": "fact_sales", "order_details": "fact_sales"}
    # The fact takes only lines of the orders it is given, so the lines themselves need no exact join.
    narrowed = {t: (C.near_keys if t == "order_details" else C.with_keys)(current[t], affected[name]) for t, name in part.items()}
    fresh = M.build_mart(spark, current | narrowed)
    rebuilt = [name for name in affected if not affected[name].isEmpty()]
    builds = [lambda n=n: exchange(n, star[n], fresh[n], affected[n]) for n in rebuilt]
    new_star = dict(zip(rebuilt, run_concurrently(builds, 4)))

    changes = {f"stg_{t}": (staging[t], current[t], keys[t]) for t in changed}
    changes |= {name: (star[name], new_star[name][1], affected[name]) for name in rebuilt}
    same = {f"stg_{t}": staging[t] for t in TABLES} | star
    report = [(C.row_changes(*changes[name]) if name in changes else C.no_changes(df)).select(F.lit(name).alias("table_name"), "*")
              for name, df in same.items()]
    of_changes = lambda lines, fact: figures(C.near_keys(lines, keys["order_details"]), C.near_keys(fact, affected["fact_sales"]))
    return Changes(
        {t: path for t, (path, _) in new_staging.items()}, {name: path for name, (path, _) in new_star.items()},
        of_changes(staging["order_details"], star["fact_sales"]),
        of_changes(current["order_details"], new_star.get("fact_sales", (None, star["fact_sales"]))[1]),
        reduce(DataFrame.unionByName, report))


def apply_changes(wh: Warehouse, source: dict[str, DataFrame]) -> DataFrame:
    """Update staging and mart in ``wh`` to ``source``, a newer extract of all source tables.

    Returns a row for each staging and mart table: rows before and after, and
    how many were removed and added.  Unchanged tables are not written, so a
    repeated run changes nothing.
    """
    changes = prepare_changes(wh, source)
    result = wh.spark.read.parquet(wh.write_version(changes.report, "refresh_changes"))
    for name, path in changes.mart.items():
        wh.point_to(name, path)
    for table, path in changes.staging.items():
        wh.point_staging_to(table, path)
    return result


def publish_whole_mart(releases: Releases, release: str) -> None:
    """Build all mart tables from staging and publish them, with the figures to validate later changes by."""
    wh, read = releases.wh, releases.spark.read.parquet
    staging = wh.staging()
    built = M.build_mart(wh.spark, staging)
    paths = dict(zip(built, run_concurrently([lambda n=n: wh.write_version(built[n], n) for n in built], 4)))
    releases.publish(release, paths | {FIGURES: figures(staging["order_details"], read(paths["fact_sales"]))})


def validated_refresh(releases: Releases, source: dict[str, DataFrame], release: str, fail: bool = True) -> DataFrame:
    """Bring staging and the published mart up to date with ``source``; readers see the result only if all checks pass.

    Only changed rows are staged, converted and validated.  The report
    (check_name, failures_before, failures_after, passed) is written first.
    If a check fails, the run raises ``MartValidationError`` and leaves
    staging and the published tables as they were; with ``fail=False`` it
    only returns the report.  Without changes nothing is published.
    """
    wh = releases.wh
    before = releases.tables()
    changes = prepare_changes(wh, source)
    read = wh.spark.read.parquet
    figures_path = wh.write_version(changed_figures(before[FIGURES], changes.removed, changes.added), FIGURES)
    after = before | {name: read(path) for name, path in changes.mart.items()} | {FIGURES: read(figures_path)}
    count = lambda star, name: failures(star[FIGURES], star).withColumnRenamed("failures", name)
    report = count(before, "failures_before").join(count(after, "failures_after"), "check_name")
    wh.replace_table(report.withColumn("passed", F.col("failures_after") == 0), "validation_report")
    written = wh.table("validation_report")
    rows = written.collect()
    if fail:
        gate([{"check_name": r.check_name, "failures": r.failures_after, "passed": r.passed} for r in rows], written)
    if changes.staging and all(r.passed for r in rows):
        same = {e.table_name: e.path for e in releases.entries() if e.release == releases.current()}
        releases.publish(release, same | changes.mart | {FIGURES: figures_path})
        # Staging comes last: a run that stops before finds the same changes again.
        for table, path in changes.staging.items():
            wh.point_staging_to(table, path)
    return written
