"""Compare a Spark result with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = [
    "personal_information", "cards", "sku_groups", "skus", "store_prices", "transactions", "checks",
    "analysis_date", "segments", "incoming_transactions", "offer_redemptions",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), x if x is not None else 0) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, decimal.Decimal)) or isinstance(b, (float, decimal.Decimal)):
        fa, fb = float(a), float(b)
        return math.isclose(fa, fb, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def mismatches(spark_rows: list, duck_rows: list, limit: int = 5) -> list[str]:
    """Differences between two multisets of rows, comparing floats with a relative tolerance."""
    left = sorted((tuple(r) for r in spark_rows), key=lambda r: _key(tuple(_norm(x) for x in r)))
    right = sorted((tuple(r) for r in duck_rows), key=lambda r: _key(tuple(_norm(x) for x in r)))
    problems = []
    if len(left) != len(right):
        problems.append(f"row count spark={len(left)} duckdb={len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark={a} duckdb={b}")
            if len(problems) >= limit:
                break
    return problems
