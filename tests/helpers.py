"""Comparison helpers: DuckDB over the raw tables, and row-set equality."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["submissions", "comments", "landed_threads", "posts", "post_lines",
          "tagged_lines", "stop_list", "vector_lines"]


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(v):
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _close(x, y, tol):
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        if math.isnan(x) or math.isnan(y):
            return math.isnan(x) and math.isnan(y)
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, (list, tuple)) and isinstance(y, (list, tuple)):
        return len(x) == len(y) and all(_close(a, b, tol) for a, b in zip(x, y))
    return _plain(x) == _plain(y)


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.4f}"))
        else:
            out.append((1, repr(_plain(v))))
    return tuple(out)


def assert_same_rows(spark_rows, duck_rows, tol=1e-6):
    s = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    d = sorted((tuple(r) for r in duck_rows), key=_sort_key)
    assert len(s) == len(d), f"{len(s)} rows != {len(d)} rows"
    bad = [(x, y) for x, y in zip(s, d) if not all(_close(a, b, tol) for a, b in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
