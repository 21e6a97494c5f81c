"""Physical plans: no Python evaluation, pruned scans, filters pushed to Parquet."""

import inspect

import pytest

from starmart.plans import checks, mart, reports, stage

JOBS = [
    (name, fn)
    for mod in (mart, reports, checks, stage)
    for name, fn in inspect.getmembers(mod, inspect.isfunction)
    if fn.__module__ == mod.__name__ and not name.startswith("_")
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    and name not in ("employee_hierarchy", "revenue_by_manager_rollup", "foreign_key_audit")
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_no_python_evaluation(spark, sf0001, name, job):
    plan = plan_of(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, f"{name} evaluates Python: {node}"


def test_flagship_scans_only_needed_columns(spark, sf0001):
    plan = plan_of(reports.revenue_by_year_category(spark, sf0001))
    assert "ReadSchema: struct<order_id:bigint,order_date:date>" in plan
    assert "ReadSchema: struct<order_id:bigint,product_id:bigint,unit_price:double,quantity:bigint,discount:double>" in plan
    assert "ship_name" not in plan and "freight" not in plan


def test_year_filter_reaches_the_scan(spark, sf0001):
    plan = plan_of(reports.revenue_for_country_year_by_category(spark, sf0001))
    assert "GreaterThanOrEqual(order_date,1998-01-01)" in plan
    assert "LessThanOrEqual(order_date,199" in plan
    assert "EqualTo(country,Germany)" in plan
