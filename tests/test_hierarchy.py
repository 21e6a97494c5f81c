"""Reporting chains and team roll-ups against a direct walk of the chains."""

import pytest

from starmart.operators.hierarchy import resolve_chains, team_rollup
from starmart.plans import reports
from starmart.sources.tables import read_source


def walk(rows):
    """Follow reports_to one step at a time."""
    mgr = {e: m for e, m in rows}
    out = {}
    for e in mgr:
        seen, cur, depth = {e}, e, 0
        while True:
            m = mgr[cur]
            if m is None:
                out[e] = (cur, depth, "ok")
                break
            if m not in mgr:
                out[e] = (cur, depth, "missing_manager")
                break
            if m in seen:
                out[e] = (None, None, "cycle")
                break
            seen.add(m)
            cur, depth = m, depth + 1
    return out


def chain(rows, e):
    mgr = {a: b for a, b in rows}
    seen, cur, members = {e}, e, []
    while mgr.get(cur) is not None and mgr[cur] in mgr and mgr[cur] not in seen:
        cur = mgr[cur]
        seen.add(cur)
        members.append(cur)
    return members


# Invented org chart: a deep chain, a missing manager, a self-report, a loop with a tail.
ROWS = [
    (1, None), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5), (7, 6), (8, 7), (9, 8), (10, 9),
    (11, 99), (12, 11), (13, 13), (14, 15), (15, 14), (16, 15), (17, 16), (18, None), (19, 18),
]


@pytest.fixture
def employees(spark):
    return spark.createDataFrame(ROWS, "employee_id bigint, reports_to bigint")


def test_chains_match_a_direct_walk(spark, employees):
    got = {r.employee_id: (r.top_id, r.depth, r.status) for r in resolve_chains(employees).collect()}
    assert got == walk(ROWS)


def test_team_rollup_matches_brute_force(spark, employees):
    own = spark.createDataFrame([(e, float(e)) for e, _ in ROWS], "employee_id bigint, own_revenue double")
    got = {r.employee_id: (r.own_revenue, r.team_revenue, r.team_size) for r in team_rollup(employees, own).collect()}
    for e, _ in ROWS:
        team = {e} | {x for x, _ in ROWS if e in chain(ROWS, x)}
        assert got[e] == (float(e), float(sum(team)), len(team)), e


def test_the_expected_size_does_not_grow_with_every_round(employees, capsys):
    resolve_chains(employees).explain(mode="cost")
    plan = capsys.readouterr().out
    assert "sizeInBytes" in plan and "EiB" not in plan and "E+" not in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hierarchy_on_tables(spark, folder):
    import os

    src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    emps = read_source(spark, src, "employees").select("employee_id", "reports_to").collect()
    rows = [(r.employee_id, r.reports_to) for r in emps]
    got = {r.employee_id: (r.top_id, r.depth, r.status) for r in reports.employee_hierarchy(spark, src).collect()}
    assert got == walk(rows)
    roll = {r.employee_id: r.team_size for r in reports.revenue_by_manager_rollup(spark, src).collect()}
    for e, _ in rows:
        assert roll[e] == 1 + sum(1 for x, _ in rows if e in chain(rows, x))
