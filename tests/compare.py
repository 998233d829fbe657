"""Order-insensitive comparison of a Spark result with DuckDB's answer to reference SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb


def duck(sql: str, base_dir: str, tables: list[str] | None = None) -> list[tuple]:
    con = duckdb.connect()
    names = tables or [f[:-len(".parquet")] for f in os.listdir(base_dir) if f.endswith(".parquet")]
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    if v is None:
        return ("null",)
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return ("f", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    return ("s", str(v))


def _key(row):
    return tuple(repr(x) if x[0] != "f" else ("f", round(x[1], 6)) for x in row)


def _close(a, b, rel=1e-9) -> bool:
    if a[0] == "f" and b[0] == "f":
        return a[1] == b[1] or abs(a[1] - b[1]) <= rel * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "l" and b[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> str | None:
    """None when both hold the same multiset of rows (floats within ``rel``), else a message."""
    if len(actual) != len(expected):
        return f"row count {len(actual)} != {len(expected)}"
    a = sorted((tuple(_norm(v) for v in r) for r in actual), key=lambda r: repr(_key(r)))
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=lambda r: repr(_key(r)))
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return f"first difference: {x} != {y}"
    return None
