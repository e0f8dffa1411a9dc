"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd


def norm(v, digits: int = 6):
    """A canonical, hashable form of one cell."""
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return None
        r = round(float(v), digits)
        return 0.0 if r == 0 else r
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (pd.Timestamp, dt.datetime, np.datetime64)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canonical(records, digits: int = 6) -> list[tuple]:
    out = [tuple(norm(x, digits) for x in rec) for rec in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, digits: int = 6) -> list[tuple]:
    return canonical([tuple(r) for r in sdf.collect()], digits)


def duck_rows(con, sql: str, digits: int = 6) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, canonical(cur.fetchall(), digits)


def _close(x, y, rel: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return abs(x - y) <= rel * max(1.0, abs(x), abs(y))
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b, rel) for a, b in zip(x, y))
    return x == y


def assert_same(sdf, con, sql: str, digits: int = 9, rel: float = 1e-7) -> None:
    """Same columns, same row count, and rows equal up to a relative
    tolerance on doubles.  Rows are paired after sorting on a coarse
    rounding, so engine-specific last digits do not change the pairing."""
    cols, b = duck_rows(con, sql, digits)
    assert list(sdf.columns) == cols, (sdf.columns, cols)
    a = spark_rows(sdf, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} duckdb {len(b)}"

    def coarse(r):
        return tuple((x is None, str(round(x, 3) if isinstance(x, float) else x)) for x in r)

    a, b = sorted(a, key=coarse), sorted(b, key=coarse)
    diffs = [(x, y) for x, y in zip(a, b) if not all(_close(p, q, rel) for p, q in zip(x, y))]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
