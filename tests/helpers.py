"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import math

import duckdb


def duck_rows(sql: str, folder: str, tables: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def as_bag(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_bag(spark_rows, duck_rows_) -> None:
    a = as_bag(spark_rows)
    b = as_bag(duck_rows_)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first difference:\n spark  {x}\n duckdb {y}"
