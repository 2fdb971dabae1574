"""Helpers comparing a Spark report with its DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from fleetlens.sources.schemas import TABLES


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{root}/{table}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    return v


def _key(row):
    number = lambda x: isinstance(x, (int, float, decimal.Decimal)) and not isinstance(x, bool)
    return tuple((x is None, f"{float(x):.2f}" if number(x) else str(x)) for x in row)


def _places(x: float) -> int | None:
    for places in (0, 1, 2, 3, 4):
        scaled = x * 10**places
        if abs(scaled - round(scaled)) < 1e-6 * max(1.0, abs(scaled)):
            return places
    return None


def _close(a, b, summed: bool) -> bool:
    """Equality; only where a side is a binary floating-point number may the last digits differ.

    Sums of doubles depend on the order of addition, which differs between engines; one that lands on a
    half-way point can then round either way, so rounded fractions may differ by one unit in their last
    place, and whole ones if their column is known to hold summed doubles.  Whole numbers, decimals, texts
    and times must be equal.
    """
    if a is None or b is None or not (isinstance(a, float) or isinstance(b, float)):
        return a == b
    a, b = float(a), float(b)
    if math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6):
        return True
    pa, pb = _places(a), _places(b)
    return bool(pa is not None and pb is not None and (max(pa, pb) or summed) and abs(a - b) <= 10.0 ** -max(pa, pb) * (1 + 1e-9))


def spark_rows(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(actual, expected, columns, summed=()):
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        for c, x, y in zip(columns, ra, re_):
            assert _close(x, y, c in summed), f"column {c}: {x!r} != {y!r}\n spark={ra}\n duck={re_}"
