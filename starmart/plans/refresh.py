"""The full-refresh flow and its parts.

A refresh snapshots the eight source tables, lands them as a gzip CSV stage,
reloads the typed staging tables, rebuilds the seven mart tables and
validates the mart.  Every step replaces what it writes, so running a step
again (or restarting the whole refresh after a stop) never doubles rows;
restarting simply runs the steps again.

Validation writes its report before it fails the run: the orphan check is
assessed first, then the revenue totals.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import mart as M
from starmart.operators import quality as Q
from starmart.operators import stage_records as SR
from starmart.operators.changes import unequal_rows
from starmart.operators.figures import FACT_KEYS
from starmart.schemas import TABLES
from starmart.session import ensure_checkpoint_dir, run_concurrently, run_dir
from starmart.sources.jdbc import JdbcSource, extract_tables
from starmart.sources.releases import Releases
from starmart.sources.stage import conform_to_schema, read_staged_csv, stage_tables
from starmart.sources.tables import read_source, read_staged_records
from starmart.sources.warehouse import Warehouse

MART_TABLES = [
    "dim_customers", "dim_products", "dim_employees", "dim_suppliers", "dim_shippers", "dim_date", "fact_sales",
]
REPORT_COLUMNS = "check_name string, failures bigint, passed boolean"


class MartValidationError(ValueError):
    """The mart failed validation; ``report`` holds the written report."""

    def __init__(self, message: str, report: DataFrame):
        super().__init__(message)
        self.report = report


class RefreshStopped(RuntimeError):
    """Raised when a refresh is asked to stop after a given step."""


def snapshot(spark: SparkSession, source, tables: list[str] = TABLES) -> dict[str, DataFrame]:
    """All rows and columns of each source table: from a database, published releases, a folder of Parquet tables or DataFrames by table.

    Only releases can change while they are read: all tables stay in the
    release that is current now.
    """
    if isinstance(source, JdbcSource):
        return extract_tables(spark, source, tables)
    if isinstance(source, Releases):
        found = source.tables()
        return {t: found[t] for t in tables}
    if isinstance(source, dict):
        return {t: source[t] for t in tables}
    return {t: read_source(spark, source, t) for t in tables}


# -- steps -------------------------------------------------------------------------------------


def extract_and_stage(spark: SparkSession, source, stage_dir: str, parallel: int = 4, staged=None) -> DataFrame:
    """Snapshot the sources and land them in ``stage_dir``; return the manifest.  ``staged`` is told each table that is done."""
    return stage_tables(spark, snapshot(spark, source), stage_dir, parallel, staged)


def load_table_from_stage(spark: SparkSession, wh: Warehouse, stage_dir: str, table: str) -> None:
    """Truncate ``stg_<table>`` and load it from the table's stage folder."""
    raw = read_staged_csv(spark, f"{stage_dir}/{table}", table)
    wh.truncate_and_load(conform_to_schema(raw, table), table)


def build_star_schema_into(spark: SparkSession, wh: Warehouse, staging: dict[str, DataFrame],
                           tables: list[str] = MART_TABLES) -> None:
    """Replace the named mart tables in the warehouse with tables built from ``staging``."""
    built = M.build_mart(spark, staging)
    run_concurrently([lambda n=n: wh.replace_table(built[n], n) for n in tables], 4)


def validation_report(fact: DataFrame, dim_products: DataFrame, order_details: DataFrame) -> DataFrame:
    """Two rows: orphan products and revenue totals (failures and passed)."""
    orphans = Q.orphan_keys(fact.select("product_id"), dim_products, "product_id").agg(
        F.count(F.lit(1)).alias("failures")
    ).select(F.lit("orphan_products").alias("check_name"), "failures")
    totals = Q.reconcile_revenue_from_fact(order_details, fact).select(
        F.lit("revenue_totals").alias("check_name"),
        F.when(F.col("staging_sales_total") == F.col("fact_sales_total"), F.lit(0)).otherwise(F.lit(1))
        .cast("bigint").alias("failures"),
    )
    return orphans.unionByName(totals).withColumn("passed", F.col("failures") == 0)


def gate(report_rows: list, report: DataFrame) -> None:
    """Fail on orphans first, then on any other failed check."""
    by_name = {r["check_name"]: r for r in report_rows}
    order = ["orphan_products"] + [n for n in by_name if n != "orphan_products"]
    for name in order:
        row = by_name.get(name)
        if row is not None and not row["passed"]:
            raise MartValidationError(f"validation failed: {name} ({row['failures']} failures)", report)


def validate_into(wh: Warehouse, fail: bool = True, order_details: DataFrame | None = None) -> DataFrame:
    """Validate the warehouse's mart against the staged lines, write the report, then gate.

    ``order_details`` defaults to the warehouse's ``stg_order_details``.
    """
    lines = wh.table("stg_order_details") if order_details is None else order_details
    report = validation_report(wh.table("fact_sales"), wh.table("dim_products"), lines)
    wh.replace_table(report, "validation_report")
    written = wh.table("validation_report")
    if fail:
        gate(written.collect(), written)
    return written


# -- whole flow --------------------------------------------------------------------------------


def refresh_steps() -> list[str]:
    """Names of the refresh steps, in order, as accepted by ``stop_after``."""
    return ["extract", "create"] + [f"load:{t}" for t in TABLES] + [f"build:{t}" for t in MART_TABLES] + ["validate"]


def full_refresh(spark: SparkSession, source, work_dir: str | None = None, database: str | None = None,
                 stop_after: str | None = None, fail: bool = True, parallel: int = 4) -> DataFrame:
    """Run the whole refresh and return the validation report.

    ``source`` is a ``JdbcSource``, a folder of ``src_<table>.parquet``
    tables or a DataFrame for each table.  ``stop_after`` names a step of ``refresh_steps()`` after which
    the run stops with ``RefreshStopped``; running again with the same
    ``work_dir`` and ``database`` completes it.  With ``fail`` the run raises
    ``MartValidationError`` after writing the report.  Within each phase
    (extract, load, build) up to ``parallel`` tables are processed at once.
    A run asked to stop has then done all steps up to the named one and none
    after it.
    """
    if stop_after is not None and stop_after not in refresh_steps():
        raise ValueError(f"unknown step {stop_after!r}")
    work_dir = work_dir or run_dir(spark, "refresh")
    database = database or f"starmart_{uuid.uuid4().hex[:10]}"
    wh = Warehouse(spark, f"{work_dir}/warehouse", database)
    stage_dir = f"{work_dir}/stage"

    def done(step: str) -> None:
        if step == stop_after:
            raise RefreshStopped(step)

    def run_phase(phase: str, tables: list[str], step) -> None:
        """Run ``step`` for each table, but for none after the one to stop at."""
        last = next((t for t in tables if f"{phase}:{t}" == stop_after), tables[-1])
        run_concurrently([lambda t=t: step(t) for t in tables[:tables.index(last) + 1]], parallel)
        done(f"{phase}:{last}")

    extract_and_stage(spark, source, stage_dir, parallel)
    done("extract")
    wh.create_staging_tables()
    done("create")
    run_phase("load", TABLES, lambda t: load_table_from_stage(spark, wh, stage_dir, t))
    built = M.build_mart(spark, wh.staging())
    run_phase("build", MART_TABLES, lambda name: wh.replace_table(built[name], name))
    report = validate_into(wh, fail=fail)
    done("validate")
    return report


# -- jobs over a folder of source tables -------------------------------------------------------


def _report_even_if_failed(run) -> DataFrame:
    try:
        return run()
    except MartValidationError as failed:
        return failed.report


def full_refresh_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full refresh of the tables in ``source_dir``; return its report, also when the gate fails."""
    return _report_even_if_failed(lambda: full_refresh(spark, source_dir))


def extract_to_stage(spark: SparkSession, source_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Land the eight source tables as a gzip CSV stage; return the manifest."""
    stage_dir = stage_dir or f"{run_dir(spark, 'stage')}/stage"
    return extract_and_stage(spark, source_dir, stage_dir)


def load_staging_from_stage(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stage the sources, then truncate and load each typed staging table from the stage."""
    work_dir = work_dir or run_dir(spark, "load")
    wh = Warehouse(spark, f"{work_dir}/warehouse", f"starmart_{uuid.uuid4().hex[:10]}")
    load_sources_into(wh, source_dir, f"{work_dir}/stage")
    return _row_counts(spark, wh, [f"stg_{t}" for t in TABLES], "rows_loaded")


def load_sources_into(wh: Warehouse, source, stage_dir: str) -> None:
    """Stage the sources in ``stage_dir`` and load all typed staging tables of ``wh`` from there."""
    extract_and_stage(wh.spark, source, stage_dir)
    wh.create_staging_tables()
    run_concurrently([lambda t=t: load_table_from_stage(wh.spark, wh, stage_dir, t) for t in TABLES], 4)


def _row_counts(spark: SparkSession, wh: Warehouse, names: list[str], count_name: str = "row_count") -> DataFrame:
    parts = [wh.table(n).agg(F.count(F.lit(1)).alias(count_name)).select(F.lit(n).alias("table_name"), count_name)
             for n in names]
    return reduce(DataFrame.unionByName, parts)


def build_star_schema(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Rebuild the seven mart tables from the source tables read as staging; report row counts."""
    work_dir = work_dir or run_dir(spark, "build")
    wh = Warehouse(spark, f"{work_dir}/warehouse", f"starmart_{uuid.uuid4().hex[:10]}")
    staging = {t: read_source(spark, source_dir, t) for t in TABLES}
    build_star_schema_into(spark, wh, staging)
    return _row_counts(spark, wh, MART_TABLES)


def validate_mart(spark: SparkSession, source_dir: str, work_dir: str | None = None, fail: bool = True) -> DataFrame:
    """Build fact and product dimension from the sources, validate, write the report and gate."""
    work_dir = work_dir or run_dir(spark, "validate")
    wh = Warehouse(spark, f"{work_dir}/warehouse", f"starmart_{uuid.uuid4().hex[:10]}")
    lines = read_source(spark, source_dir, "order_details")
    wh.replace_table(M.fact_sales(lines, read_source(spark, source_dir, "orders")), "fact_sales")
    wh.replace_table(
        M.dim_products(read_source(spark, source_dir, "products"), read_source(spark, source_dir, "categories")),
        "dim_products",
    )
    return validate_into(wh, fail=fail, order_details=lines)


def validate_mart_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written validation report, also when the checks fail the run."""
    return _report_even_if_failed(lambda: validate_mart(spark, source_dir))


def repair_double_load(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                       fail: bool = True) -> DataFrame:
    """Replace staged orders by their distinct rows, rebuild the fact and validate again.

    Adds a 'fact_lines' check: fact rows after the repair against the staged
    lines whose order exists, which differ only if an order is still repeated.
    """
    ensure_checkpoint_dir(spark)
    work_dir = work_dir or run_dir(spark, "repair")
    wh = Warehouse(spark, f"{work_dir}/warehouse", f"starmart_{uuid.uuid4().hex[:10]}")
    wh.create_staging_tables(["orders"])
    # The repaired rows become a new version, so a stop midway leaves the orders as they were.
    wh.point_staging_to("orders", wh.write_version(Q.deduplicate(read_source(spark, source_dir, "orders")), "stg_orders"))
    orders, lines = wh.table("stg_orders"), read_source(spark, source_dir, "order_details")
    wh.replace_table(M.fact_sales(lines, orders), "fact_sales")
    wh.replace_table(
        M.dim_products(read_source(spark, source_dir, "products"), read_source(spark, source_dir, "categories")),
        "dim_products",
    )
    fact = wh.table("fact_sales")
    expected = lines.join(orders.select("order_id").distinct(), "order_id", "left_semi").agg(
        F.count(F.lit(1)).alias("n")
    )
    fact_lines = fact.agg(F.count(F.lit(1)).alias("m")).crossJoin(expected).select(
        F.lit("fact_lines").alias("check_name"), (F.col("m") - F.col("n")).cast("bigint").alias("failures")
    ).withColumn("passed", F.col("failures") == 0)
    report = validation_report(fact, wh.table("dim_products"), lines).unionByName(fact_lines)
    wh.replace_table(report, "validation_report")
    written = wh.table("validation_report")
    if fail:
        gate(written.collect(), written)
    return written


def repair_double_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report of ``repair_double_load``, also when its checks fail the run."""
    return _report_even_if_failed(lambda: repair_double_load(spark, source_dir))


def rerun_after_stop(spark: SparkSession, source_dir: str, stop_after: str = "load:order_details",
                     work_dir: str | None = None) -> DataFrame:
    """Stop a refresh after ``stop_after``, run it again, and count the rows of every table."""
    work_dir = work_dir or run_dir(spark, "rerun")
    database = f"starmart_{uuid.uuid4().hex[:10]}"
    try:
        full_refresh(spark, source_dir, work_dir, database, stop_after=stop_after, fail=False)
    except RefreshStopped:
        pass
    full_refresh(spark, source_dir, work_dir, database, fail=False)
    wh = Warehouse(spark, f"{work_dir}/warehouse", database)
    return _row_counts(spark, wh, [f"stg_{t}" for t in TABLES] + MART_TABLES)


def load_staged_records(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                        database: str | None = None) -> DataFrame:
    """Load the landed stage text into typed staging tables, quarantining bad records.

    Each table's records are assessed once and written; the staging table, the
    quarantine and the counts are all read from that written outcome.
    """
    work_dir = work_dir or run_dir(spark, "stage-load")
    return load_records_into(Warehouse(spark, f"{work_dir}/warehouse", database or f"starmart_{uuid.uuid4().hex[:10]}"), source_dir, work_dir)


def load_records_into(wh: Warehouse, source_dir: str, work_dir: str) -> DataFrame:
    """``load_staged_records`` into the tables of ``wh``."""
    spark = wh.spark
    wh.create_staging_tables()
    records = read_staged_records(spark, source_dir)

    def load(t: str) -> str:
        path = f"{work_dir}/assessed/{t}"
        SR.assess_table(records, t).write.mode("overwrite").parquet(path)
        wh.truncate_and_load(SR.typed_rows(spark.read.parquet(path), t), t)
        return path

    paths = run_concurrently([lambda t=t: load(t) for t in TABLES], 4)
    quarantine = [
        SR.rejects(spark.read.parquet(p)).withColumn("table_name", F.lit(t)) for t, p in zip(TABLES, paths)
    ]
    wh.replace_table(reduce(DataFrame.unionByName, quarantine), "stage_quarantine")
    assessed_all = reduce(DataFrame.unionByName, [spark.read.parquet(p).select(*SR.ASSESSED_COLUMNS) for p in paths])
    return SR.load_counts(assessed_all)


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def total_checks(order_details: DataFrame, fact: DataFrame) -> list[DataFrame]:
    """Row count and exact revenue of the fact against the staged lines: one row each."""
    rows = _count(fact).crossJoin(_count(order_details).withColumnRenamed("n", "m"))
    totals = Q.reconcile_revenue_from_fact(order_details, fact)
    return [
        rows.select(F.lit("row_count").alias("check_name"), F.abs(F.col("n") - F.col("m")).alias("failures")),
        totals.select(F.lit("revenue_totals").alias("check_name"), F.when(
            F.col("staging_sales_total") == F.col("fact_sales_total"), 0).otherwise(1).cast("bigint").alias("failures")),
    ]


def foreign_key_checks(star: dict[str, DataFrame]) -> list[DataFrame]:
    """Distinct orphan keys of each foreign key of the fact: one row each."""
    return [_count(Q.orphan_keys(star["fact_sales"], star[dimension], key, parent_key))
            .select(F.lit(key).alias("check_name"), F.col("n").alias("failures")) for key, dimension, parent_key in FACT_KEYS]


def whole_mart_report(order_details: DataFrame, star: dict[str, DataFrame]) -> DataFrame:
    """Row counts, every foreign key of the fact and revenue totals: one row per check."""
    rows, totals = total_checks(order_details, star["fact_sales"])
    return reduce(DataFrame.unionByName, [rows, *foreign_key_checks(star), totals]).withColumn("passed", F.col("failures") == 0)


def validate_whole_mart(spark: SparkSession, source_dir: str, work_dir: str | None = None, fail: bool = True) -> DataFrame:
    """Build the mart from the sources and fail unless counts, all foreign keys and revenue agree.

    The report is written before the run fails.
    """
    work_dir = work_dir or run_dir(spark, "validate-whole")
    wh = Warehouse(spark, f"{work_dir}/warehouse", f"starmart_{uuid.uuid4().hex[:10]}")
    return build_and_validate(wh, {t: read_source(spark, source_dir, t) for t in TABLES}, fail)


def build_and_validate(wh: Warehouse, staging: dict[str, DataFrame], fail: bool = True) -> DataFrame:
    """Replace the mart with one built from ``staging``, write the report of all checks, then gate."""
    build_star_schema_into(wh.spark, wh, staging)
    wh.replace_table(whole_mart_report(staging["order_details"], {n: wh.table(n) for n in MART_TABLES}), "validation_report")
    written = wh.table("validation_report")
    if fail:
        gate(written.collect(), written)
    return written


def validate_whole_mart_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report of ``validate_whole_mart``, also when its checks fail the run."""
    return _report_even_if_failed(lambda: validate_whole_mart(spark, source_dir))


def refresh_from_landed_stage(spark: SparkSession, source_dir: str, work_dir: str | None = None,
                              database: str | None = None, fail: bool = True) -> DataFrame:
    """Build and validate a whole mart from the good records of a landed stage; bad ones go to the quarantine."""
    work_dir = work_dir or run_dir(spark, "landed-refresh")
    wh = Warehouse(spark, f"{work_dir}/warehouse", database or f"starmart_{uuid.uuid4().hex[:10]}")
    load_records_into(wh, source_dir, work_dir)
    return build_and_validate(wh, wh.staging(), fail)


def refresh_from_landed_stage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The report of ``refresh_from_landed_stage``, also when its checks fail the run."""
    return _report_even_if_failed(lambda: refresh_from_landed_stage(spark, source_dir))


def staging_vs_source_diff(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Load staging from the sources and list every row that both do not hold equally often."""
    work_dir = work_dir or run_dir(spark, "staging-diff")
    wh = Warehouse(spark, f"{work_dir}/warehouse", f"starmart_{uuid.uuid4().hex[:10]}")
    load_sources_into(wh, source_dir, f"{work_dir}/stage")

    def differences(t: str) -> DataFrame:
        return unequal_rows(read_source(spark, source_dir, t), wh.table(f"stg_{t}")).select(
            F.lit(t).alias("table_name"), F.col("key").cast("string").alias("key_value"), "record",
            F.col("before").alias("source_count"), F.col("after").alias("staging_count"))

    return reduce(DataFrame.unionByName, run_concurrently([lambda t=t: differences(t) for t in TABLES], 4))
