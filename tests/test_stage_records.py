"""Stage-record judging compared with a plain-Python reading of the same rules."""

import csv
import datetime as dt
import io
import math
import re

import pyarrow.parquet as pq
import pytest

from starmart.plans import stage
from starmart.schemas import DECLARED_COLUMNS

TRUE = {"true", "t", "yes", "y", "on", "1"}
FALSE = {"false", "f", "no", "n", "off", "0"}


def _ok(value, kind, limit):
    """Return None when accepted, else 'type' or 'length'."""
    if value is None:
        return None
    if kind == "INT":
        return None if re.fullmatch(r"[+-]?[0-9]+(\.0*)?", value) else "type"
    if kind == "FLOAT":
        if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", value):
            return "type"
        return None if math.isfinite(float(value)) else "type"
    if kind == "DATE":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return "type"
        try:
            dt.date.fromisoformat(value)
            return None
        except ValueError:
            return "type"
    if kind == "BOOLEAN":
        return None if value.lower() in TRUE | FALSE else "type"
    if kind == "BINARY":
        return None if re.fullmatch(r"([0-9a-fA-F]{2})*", value) else "type"
    if kind == "VARCHAR" and limit is not None and len(value) > limit:
        return "length"
    return None


def _fields(record):
    row = next(csv.reader(io.StringIO(record), strict=True), [])
    return row if record != "" else [""]


def brute_force_rejects(path):
    rows = pq.read_table(path).to_pylist()
    headers = {r["stage_file"]: _fields(r["record"]) for r in rows if r["record_no"] == 0}
    out = []
    for r in rows:
        if r["record_no"] == 0:
            continue
        table = r["stage_file"].split("/")[0]
        if table not in DECLARED_COLUMNS:
            continue
        header = headers.get(r["stage_file"])
        fields = _fields(r["record"])
        if header is None or len(fields) != len(header):
            out.append((r["stage_file"], r["record_no"], "field_count", None, r["record"]))
            continue
        kinds = {n: (k, lim) for n, k, lim in DECLARED_COLUMNS[table]}
        for name, value in zip(header, fields):
            if name not in kinds:
                continue
            why = _ok(value or None, *kinds[name])
            if why:
                out.append((r["stage_file"], r["record_no"], why, name, r["record"]))
                break
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rejects_match_brute_force(spark, folder):
    import os

    src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = sorted(tuple(r) for r in stage.staging_rejects(spark, src).collect())
    assert got == brute_force_rejects(os.path.join(src, "staged_records.parquet"))


def test_typed_rows_are_the_good_order_lines(spark, sf0001):
    import os

    rows = stage.typed_stage_rows(spark, sf0001).collect()
    bad = {(f, n) for f, n, *_ in brute_force_rejects(os.path.join(sf0001, "staged_records.parquet"))
           if f.startswith("order_details/")}
    table = pq.read_table(os.path.join(sf0001, "staged_records.parquet")).to_pylist()
    expected = sorted(
        (r["stage_file"], r["record_no"]) for r in table
        if r["stage_file"].startswith("order_details/") and r["record_no"] > 0
        and (r["stage_file"], r["record_no"]) not in bad
    )
    assert sorted((r.stage_file, r.record_no) for r in rows) == expected
    first = {(r.stage_file, r.record_no): r for r in rows}
    for r in table:
        key = (r["stage_file"], r["record_no"])
        if key in first:
            f = _fields(r["record"])
            got = first[key]
            assert got.order_id == (int(f[0].split(".")[0]) if f[0] else None)
            assert (got.unit_price is None) == (f[2] == "")
            if f[2]:
                assert got.unit_price == float(f[2])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_varchar_violations_match_brute_force(spark, folder):
    import os

    src = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = pq.read_table(os.path.join(src, "staged_records.parquet")).to_pylist()
    headers = {r["stage_file"]: _fields(r["record"]) for r in rows if r["record_no"] == 0}
    stats = {}
    for r in rows:
        table = r["stage_file"].split("/")[0]
        header = headers.get(r["stage_file"])
        if r["record_no"] == 0 or table not in DECLARED_COLUMNS or header is None:
            continue
        fields = _fields(r["record"])
        if len(fields) != len(header):
            continue
        limits = {n: lim for n, k, lim in DECLARED_COLUMNS[table] if k == "VARCHAR" and lim}
        for name, value in zip(header, fields):
            if name in limits and value:
                over, longest = stats.get((table, name), (0, 0))
                stats[(table, name)] = (over + (len(value) > limits[name]), max(longest, len(value)))
    want = sorted(
        (t, c, dict((n, lim) for n, _, lim in DECLARED_COLUMNS[t])[c], over, longest)
        for (t, c), (over, longest) in stats.items() if over > 0
    )
    got = sorted(tuple(r) for r in stage.varchar_length_violations(spark, src).collect())
    assert got == want


def test_load_staged_records_counts_and_tables(spark, sf0001, work_dir):
    import os
    from collections import Counter

    from starmart.plans import refresh
    from starmart.sources.warehouse import Warehouse

    path = os.path.join(sf0001, "staged_records.parquet")
    rows = pq.read_table(path).to_pylist()
    bad = Counter(f.split("/")[0] for f, *_ in brute_force_rejects(path))
    total = Counter(r["stage_file"].split("/")[0] for r in rows if r["record_no"] > 0)
    got = {r.table_name: (r.records, r.loaded, r.rejected)
           for r in refresh.load_staged_records(spark, sf0001, work_dir, "staged_db").collect()}
    assert got == {t: (n, n - bad[t], bad[t]) for t, n in total.items() if t in DECLARED_COLUMNS}
    wh = Warehouse(spark, f"{work_dir}/warehouse", "staged_db")
    assert {t: wh.table(f"stg_{t}").count() for t in total} == {t: n - bad[t] for t, n in total.items()}
    assert wh.table("stage_quarantine").count() == sum(bad.values())
