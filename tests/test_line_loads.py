"""Numbered loads of order lines against a plain replay, one entry at a time."""

import random
import uuid

import pytest

from starmart.plans.line_loads import CURRENT, apply_loads_into
from starmart.sources.releases import Releases
from starmart.sources.warehouse import Warehouse

SHAPE = "load_id long, entry_no long, " + CURRENT + ", cancelled boolean"


def invented_loads(pick, count):
    """Loads of few lines, so that they are corrected, cancelled and sent again often; some name unknown orders."""
    rows = []
    for load in range(1, count + 1):
        for entry in range(1, pick.randrange(2, 25)):
            order = 9 if pick.random() < 0.01 else pick.randrange(4)
            rows.append((load, entry, order, pick.randrange(3), pick.randrange(2), pick.choice([1.0, None]), pick.choice([1, 2]), 0.0,
                         pick.choice([True, False, None])))
    return rows + pick.choices(rows, k=20)


def replay(rows, lines):
    """Apply the entries in turn; returns the report and changes ``lines``."""
    report = []
    for load in sorted({r[0] for r in rows}):
        entries = sorted({r for r in rows if r[0] == load}, key=lambda r: r[1])
        refused = any(r[2] == 9 for r in entries)
        before = dict(lines)
        for _, _, order, line, *values, cancelled in ([] if refused else entries):
            if cancelled:
                lines.pop((order, line), None)
            else:
                lines[order, line] = tuple(values)
        report.append((load, refused, len(entries), len(lines.keys() - before.keys()), len(before.keys() - lines.keys()),
                       sum(lines[k] != before[k] for k in lines.keys() & before.keys())))
    return report


def test_loads_equal_a_replay_in_one_run_or_several(spark, work_dir):
    rows = invented_loads(random.Random(5), 12)
    # An order that was loaded twice must not double its lines.
    orders = spark.createDataFrame([(i % 4, "ABCDE", 1, 2, None) for i in range(6)],
                                   "order_id long, customer_id string, employee_id long, ship_via long, order_date date")
    products = spark.createDataFrame([(0,), (1,)], "product_id long")
    lines = {}
    expected = replay(rows, lines)
    assert any(r[1] for r in expected) and any(r[5] for r in expected)
    releases = Releases(Warehouse(spark, work_dir, f"loads_{uuid.uuid4().hex[:8]}"))
    give = lambda least, most: apply_loads_into(
        releases, spark.createDataFrame([r for r in rows if least <= r[0] <= most], SHAPE), orders, products)
    give(1, 5)
    give(3, 8)
    assert sorted(map(tuple, give(1, 12).collect())) == expected
    assert {tuple(r)[:2]: tuple(r)[2:] for r in releases.wh.table("current_lines").collect()} == lines
    assert releases.wh.table("fact_sales").count() == len(lines)
    before = releases.current()
    assert sorted(map(tuple, give(2, 12).collect())) == expected and releases.current() == before


def test_a_load_that_comes_too_late_is_an_error(spark, work_dir):
    releases = Releases(Warehouse(spark, work_dir, f"late_{uuid.uuid4().hex[:8]}"))
    orders = spark.createDataFrame([(1, None, None, None, None)], "order_id long, customer_id string, employee_id long, ship_via long, order_date date")
    products = spark.createDataFrame([(1,)], "product_id long")
    load = lambda n: spark.createDataFrame([(n, 1, 1, 1, 1, 1.0, 1, 0.0, None)], SHAPE)
    apply_loads_into(releases, load(5), orders, products)
    with pytest.raises(ValueError, match="load 4 comes after load 5"):
        apply_loads_into(releases, load(4), orders, products)
