"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

def data_root() -> Path:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders."""
    return Path(os.environ["TEST_DATA_DIR"])


RAW_TABLES = ["marina_bookings", "vendor_work_orders", "subscription_events", "service_category_map", "slip_stays", "service_targets"]


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), places) + 0.0
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records, columns=None) -> Counter:
    return Counter(tuple(norm(v) for v in (r if columns is None else [r[c] for c in columns])) for r in records)


def spark_rows(df) -> Counter:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, rows_of(rel.fetchall())


def diff(left: Counter, right: Counter, limit: int = 5) -> str:
    only_l = list((left - right).elements())[:limit]
    only_r = list((right - left).elements())[:limit]
    return f"only in spark ({sum((left - right).values())}): {only_l}\nonly in duckdb ({sum((right - left).values())}): {only_r}"


def unmatched(left, right) -> tuple[list[tuple], list[tuple]]:
    """Rows of either side without an equal on the other; doubles may differ by 1e-9 of their size."""
    def exact(rows):
        return Counter(tuple(float(f"{v:.15g}") if isinstance(v, float) and math.isfinite(v) else norm(v) for v in r) for r in rows)

    def close(a, b):
        return all(x == y or (isinstance(x, float) and isinstance(y, float) and math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12)) for x, y in zip(a, b))

    left, right = exact(left), exact(right)
    only_left, candidates = [], {}
    for row in (right - left).elements():
        candidates.setdefault(tuple(v for v in row if not isinstance(v, float)), []).append(row)
    for row in (left - right).elements():
        near = candidates.get(tuple(v for v in row if not isinstance(v, float)), [])
        match = next((r for r in near if close(row, r)), None)
        if match is None:
            only_left.append(row)
        else:
            near.remove(match)
    return only_left, [r for rows in candidates.values() for r in rows]
