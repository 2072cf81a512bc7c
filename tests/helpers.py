"""Comparison of Spark results with DuckDB results, as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["feed_rows", "history_runs", "topic_messages", "station_regions"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("f", v)
    if isinstance(v, Decimal):
        return ("f", float(v))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    return ("v", v)


def _sort_key(row):
    def k(x):
        if x is None:
            return ("~",)
        if x[0] == "f":
            return ("f", round(x[1], 6))
        if x[0] == "list":
            return ("list", tuple(k(y) for y in x[1]))
        return (x[0], str(x[1]))

    return tuple(k(x) for x in row)


def _close(a, b, rel: float, abs_: float) -> bool:
    if a is None or b is None:
        return a is b
    if a[0] == "f" and b[0] in ("f", "i"):
        return math.isclose(a[1], float(b[1]), rel_tol=rel, abs_tol=abs_)
    if b[0] == "f" and a[0] == "i":
        return math.isclose(float(a[1]), b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] == "list" and b[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel, abs_) for x, y in zip(a[1], b[1]))
    return a == b


def normalise(rows) -> list[tuple]:
    out = [tuple(None if v is None else _norm(v) for v in r) for r in rows]
    return sorted(out, key=_sort_key)


def compare(spark_rows, duck_rows, rel: float = 1e-9, abs_: float = 1e-12) -> str | None:
    """None if the two row multisets match (floats within tolerance), else a message."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel, abs_) for p, q in zip(x, y)):
            return f"first difference:\n spark  {x}\n duckdb {y}"
    return None
