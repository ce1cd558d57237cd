"""Turn Spark and DuckDB results into comparable, order-free Python values."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import Row
from pyspark.sql import types as T


def canon(v):
    if isinstance(v, Row):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canon_map(v):
    if v is None:
        return None
    return tuple(sorted((canon(k), canon(x)) for k, x in v.items()))


def sort_key(row):
    """Ordering key that ignores float noise below four significant digits."""
    def coarse(x):
        if isinstance(x, float):
            return f"{x:.3e}"
        if isinstance(x, tuple):
            return tuple(coarse(y) for y in x)
        return x
    return repr(coarse(row))


def rows_of_spark(df) -> list:
    maps = [isinstance(f.dataType, T.MapType) for f in df.schema.fields]
    rows = [tuple(canon_map(v) if m else canon(v) for v, m in zip(r, maps)) for r in df.collect()]
    return sorted(rows, key=sort_key)


def rows_of_duckdb(con, sql: str) -> list:
    rel = con.sql(sql)
    maps = [str(t).upper().startswith("MAP") for t in rel.types]
    rows = [tuple(canon_map(v) if m else canon(v) for v, m in zip(r, maps)) for r in rel.fetchall()]
    return sorted(rows, key=sort_key)


def same(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(same(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(got: list, want: list) -> None:
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert same(g, w), f"\n got  {g!r}\n want {w!r}"
