"""Helpers to compare a Spark result with a DuckDB reference query as multisets."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

VIEWS = ["organizations", "invoices", "map_invoice_dates", "invoice_export_lines", "run_results"]


def duckdb_connection(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, Decimal)):
        return ("n", Decimal(v).normalize() if isinstance(v, Decimal) else Decimal(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v)
    if isinstance(v, dt.date):
        return ("d", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    return ("s", str(v))


def normalized_rows(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def _close(x, y) -> bool:
    if x[0] == "f" and y[0] == "f":
        return math.isclose(x[1], y[1], rel_tol=1e-5, abs_tol=1e-9)
    if x[0] == "l" and y[0] == "l":
        return len(x[1]) == len(y[1]) and all(_close(p, q) for p, q in zip(x[1], y[1]))
    return x == y


def _raw(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda t: repr(tuple(("f",) if p[0] == "f" else p for p in t)))


def diff(spark_rows, duck_rows, limit: int = 5) -> str | None:
    """None when equal as multisets (floats to a relative 1e-5), else a description."""
    a, b = normalized_rows(spark_rows), normalized_rows(duck_rows)
    if a == b:
        return None
    ra, rb = _raw(spark_rows), _raw(duck_rows)
    if len(ra) == len(rb) and all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y))
                                  for x, y in zip(ra, rb)):
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
