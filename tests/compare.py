"""Order-insensitive comparison of Spark results with expected rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import Row

REL_TOL = 1e-9
ABS_TOL = 1e-9


def norm(v, digits: int | None = None):
    """Plain comparable values: tuples for rows, lists, maps and structs; ISO text for times."""
    if v is None:
        return None
    if isinstance(v, Row):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        if math.isinf(f):
            return "inf" if f > 0 else "-inf"
        return (round(f, digits) if digits is not None else f) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _coarse(v):
    if isinstance(v, float):
        return round(v, 3) + 0.0
    if isinstance(v, tuple):
        return tuple(_coarse(x) for x in v)
    return v


def _key(t):
    return tuple((0, "") if x is None else (1, repr(_coarse(x))) for x in t)


def rows_of(df, digits: int | None = None) -> list[tuple]:
    return sorted((norm(r, digits) for r in df.collect()), key=_key)


def duck_rows(con, sql: str, digits: int | None = None) -> list[tuple]:
    return sorted((norm(tuple(r), digits) for r in con.execute(sql).fetchall()), key=_key)


def register_views(con, folder: str, tables) -> None:
    for t in tables:
        con.execute(f"CREATE OR REPLACE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")


def close(a, b, rel: float = REL_TOL, abs_: float = ABS_TOL) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same(actual: list[tuple], expected: list[tuple], label: str = "", rel: float = REL_TOL,
                abs_: float = ABS_TOL) -> None:
    assert len(actual) == len(expected), f"{label}: {len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert close(a, e, rel, abs_), f"{label}: first difference\n  got      {a}\n  expected {e}"
