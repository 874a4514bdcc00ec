"""Helpers to compare Spark results with DuckDB results or with hand-built expectations."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

INPUT_TABLES = ("customer_drops", "order_drops", "dim_customer_prior")


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 4)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(canon(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(canon(x) for x in r) for r in df.collect()), key=repr)


def rows_of_duckdb(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(canon(x) for x in r) for r in cur.fetchall()), key=repr)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    diff = [(a, e) for a, e in zip(actual, expected) if a != e]
    assert not diff, f"{len(diff)} differing rows, first: {diff[:3]}"
