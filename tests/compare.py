"""Helpers that compare a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as _dt
import math

import duckdb
import pandas as pd

VIEWS = ("flights", "weather", "airports", "stations", "station_responses", "flight_archives")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in VIEWS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple(repr(x) for x in row)


def rows_of_spark(df) -> list:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def close(a, b) -> bool:
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        try:
            return abs(float(a) - float(b)) <= 1e-6 * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows: list, duck_rows: list, ordered: bool = False) -> None:
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"
    if not ordered:
        spark_rows = sorted(spark_rows, key=_key)
        duck_rows = sorted(duck_rows, key=_key)
    for i, (a, b) in enumerate(zip(spark_rows, duck_rows)):
        assert len(a) == len(b), f"row {i}: width {len(a)} != {len(b)}"
        assert all(close(x, y) for x, y in zip(a, b)), f"row {i}: {a} != {b}"


def assert_matches_sql(df, root: str, sql: str, ordered: bool = False) -> None:
    con = duck(root)
    assert_same_rows(rows_of_spark(df), rows_of_duck(con, sql), ordered)
