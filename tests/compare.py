"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

INPUT_TABLES = ("revenue_daily", "delivery_rollup", "widget_buckets", "age_ranges")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, (int, float)):
            out.append((1, round(float(v), 6)))
        elif isinstance(v, (dt.date, dt.datetime)):
            out.append((2, v.isoformat()))
        else:
            out.append((3, str(v)))
    return out


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9, abs_: float = 1e-9) -> str | None:
    """None when the two lists hold the same rows in any order, else a
    message naming the first difference."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    sa = sorted([tuple(_norm(v) for v in r) for r in a], key=_sort_key)
    sb = sorted([tuple(_norm(v) for v in r) for r in b], key=_sort_key)
    for i, (ra, rb) in enumerate(zip(sa, sb)):
        if len(ra) != len(rb):
            return f"row {i} widths differ"
        for x, y in zip(ra, rb):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    return f"row {i} differs: {ra} vs {rb}"
            elif isinstance(x, (int, float)) and isinstance(y, (int, float)):
                if not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_):
                    return f"row {i} differs: {ra} vs {rb}"
            elif x != y:
                return f"row {i} differs: {ra} vs {rb}"
    return None
