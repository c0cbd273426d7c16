"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_py"):
        return v.as_py()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def normalise(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def close(a, b, tol=1e-6):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=tol, abs_tol=tol):
                return False
        elif isinstance(x, (int, float)) and isinstance(y, (int, float)) and not isinstance(x, bool):
            if not math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol):
                return False
        elif x != y:
            return False
    return True


def diff_rows(spark_rows, duck_rows, limit: int = 5):
    """Return (ok, message) comparing two row multisets with float tolerance."""
    a, b = normalise(spark_rows), normalise(duck_rows)
    if len(a) != len(b):
        return False, f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not close(x, y)]
    if bad:
        return False, f"{len(bad)} rows differ, first: {bad[:limit]}"
    return True, "ok"


def compare(df, sql: str, base_dir: str):
    con = duck_connection(base_dir)
    duck_rows = con.execute(sql).fetchall()
    return diff_rows([tuple(r) for r in df.collect()], duck_rows)
