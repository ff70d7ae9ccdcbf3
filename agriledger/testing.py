"""Helpers to compare a Spark result with expected rows (multiset equality with float tolerance)."""

from __future__ import annotations

import datetime as _dt
import math
from collections import Counter

from pyspark.sql import DataFrame


def _norm(value: object, digits: int) -> object:
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    return value


def normalized(rows: list[tuple], digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def duckdb_rows(sql: str, tables_dir: str, tables: list[str] | None = None) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with each ``<tables_dir>/<name>.parquet`` registered as a view."""
    import duckdb
    from pathlib import Path

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        if tables is None or path.stem in tables:
            con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _split(row: tuple) -> tuple[tuple, tuple]:
    exact, floats = [], []
    for v in row:
        v = _norm(v, 12)
        if isinstance(v, float):
            exact.append("<float>")
            floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), tuple(floats)


def _close(a: tuple, b: tuple, rel: float, abs_tol: float) -> bool:
    return all((x is None and y is None) or (x is not None and y is not None and (
        x == y or math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol))) for x, y in zip(a, b))


def mismatch(df: DataFrame, expected_columns: list[str], expected_rows: list[tuple],
             rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when ``df`` holds the expected columns and rows as a multiset (floats compared
    with a relative and absolute tolerance); else a short description."""
    if df.columns != expected_columns:
        return f"columns differ: {df.columns} != {expected_columns}"
    got_rows = [tuple(r) for r in df.collect()]
    if len(got_rows) != len(expected_rows):
        return f"row counts differ: {len(got_rows)} vs {len(expected_rows)}"
    groups: dict[tuple, list[list[tuple]]] = {}
    for side, rows in enumerate((got_rows, expected_rows)):
        for row in rows:
            key, floats = _split(row)
            groups.setdefault(key, [[], []])[side].append(floats)
    for key, (got, want) in groups.items():
        if len(got) != len(want):
            return f"rows differ at {key}: {len(got)} vs {len(want)}"
        order = lambda t: tuple((v is None, v if v is not None else 0.0) for v in t)
        for g, w in zip(sorted(got, key=order), sorted(want, key=order)):
            if not _close(g, w, rel, abs_tol):
                return f"values differ at {key}: {g} vs {w}"
    return None
