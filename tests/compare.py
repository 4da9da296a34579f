"""Row-set comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("lab_results", "sewershed_map", "hosp_reports", "portal_catalog", "model_runs", "model_draws")


def duck(table_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def _sort_key(n):
    if n[0] == "f":
        x = n[1]
        return ("f", float(f"{x:.6g}") if math.isfinite(x) else x)
    if n[0] == "l":
        return ("l", tuple(_sort_key(x) for x in n[1]))
    return n


def _close(a, b, rel: float) -> bool:
    if a[0] == "f" and b[0] == "f":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def diff_rows(got: list, want: list, rel: float = 1e-9) -> list[str]:
    """Differences between two row lists, compared as multisets."""
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=lambda r: tuple(_sort_key(x) for x in r))
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=lambda r: tuple(_sort_key(x) for x in r))
    problems = []
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    for a, b in zip(g, w):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            problems.append(f"got {a}\n want {b}")
            if len(problems) > 5:
                break
    return problems
