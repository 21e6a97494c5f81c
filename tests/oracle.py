"""Helpers comparing a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
from decimal import Decimal

import duckdb

SOURCE_TABLES = [
    "src_orders", "src_order_details", "src_customers", "src_employees", "src_shippers",
    "src_suppliers", "src_products", "src_categories", "staged_records",
]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path).removesuffix(".parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, Decimal):
        return v
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, float(f"{v:.9g}")))
        elif isinstance(v, bool):
            out.append((0, int(v)))
        else:
            out.append((0, v))
    return tuple(out)


def normalise(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_sort_key)


def same_value(a, b, rel=1e-9, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same_rows(actual, expected, columns=None):
    a, e = normalise(actual), normalise(expected)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert len(ra) == len(re_), f"width differs in row {i}: {ra} vs {re_}"
        for j, (x, y) in enumerate(zip(ra, re_)):
            col = columns[j] if columns else j
            assert same_value(x, y), f"row {i} column {col}: {x!r} != {y!r}\n{ra}\n{re_}"


def compare_with_sql(df, source_dir: str, sql: str):
    con = duck(source_dir)
    cur = con.execute(sql)
    expected = cur.fetchall()
    names = [d[0] for d in cur.description]
    assert df.columns == names, f"columns {df.columns} != {names}"
    assert_same_rows(df.collect(), expected, names)
