"""Comparing a Spark result with a DuckDB statement over the same tables."""

import math
import os
from datetime import datetime
from decimal import Decimal

import duckdb

TABLES = [
    "invoice_lines",
    "invoice_text",
    "order_messages",
    "segment_snapshots",
    "lookup_requests",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM '{path}'")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", v)
    if isinstance(v, (int, Decimal)) and not isinstance(v, bool):
        return ("num", float(v))
    if isinstance(v, datetime):
        return ("ts", v.replace(tzinfo=None))
    if v is None:
        return ("null",)
    return ("val", v)


def _key(row):
    return tuple(("~",) if x[0] == "null" else x for x in row)


def _close(a, b, rel):
    if a[0] == "num" and b[0] == "num":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel_tol: float = 1e-9, ordered: bool = False):
    """Multiset equality with numeric tolerance (row order ignored unless asked)."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"{len(left)} rows vs {len(right)} expected"
    if not ordered:
        left.sort(key=_key)
        right.sort(key=_key)
    for a, b in zip(left, right):
        assert len(a) == len(b)
        assert all(_close(x, y, rel_tol) for x, y in zip(a, b)), f"{a} != {b}"
