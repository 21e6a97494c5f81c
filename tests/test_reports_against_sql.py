"""Every job with expected-result SQL returns the same rows as DuckDB running that SQL."""

import pytest

from starmart.plans import checks, complete_mart, line_loads, mart, publish, refresh, reports, stage
from starmart.plans.sql import available, expected_sql
from tests.oracle import compare_with_sql


def _job(name):
    for mod in (mart, reports, checks, stage, refresh, publish, complete_mart, line_loads):
        fn = getattr(mod, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
def test_job_matches_expected_sql(spark, sf001, name):
    compare_with_sql(_job(name)(spark, sf001), sf001, expected_sql(name))


@pytest.mark.parametrize("name", available())
def test_job_matches_expected_sql_on_odd_rows(spark, odd, name):
    """The odd tables carry nulls, repeated rows and repeated keys."""
    compare_with_sql(_job(name)(spark, odd), odd, expected_sql(name))
