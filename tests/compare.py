"""Helpers to compare Spark results with reference results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tally", "plans", "sql")


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(values) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in values), key=repr)


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for p in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(p)[: -len(".parquet")]
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{p}')")
    return con.sql(sql).fetchall()


def sql_text(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql")) as f:
        return f.read()


def assert_same(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = rows_of(actual), rows_of(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    bad = [(x, y) for x, y in zip(a, e) if x != y]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
