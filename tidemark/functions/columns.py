"""Column stamping and shaping used when rows move between layers."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def conform(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select and order columns to fit a target table; a missing column fails at analysis."""
    return df.select(*columns)


def date_literal(value: dt.date | str) -> Column:
    """A DATE constant from a date or ``yyyy-MM-dd`` text (folded at planning time)."""
    text = value.isoformat() if isinstance(value, dt.date) else value
    return F.to_date(F.lit(text), "yyyy-MM-dd")


def typed_null(type_name: str) -> Column:
    return F.lit(None).cast(type_name)


def with_load_date(df: DataFrame, load_date: dt.date | str | None = None, column: str = "load_date") -> DataFrame:
    """Stamp the batch date, or the run's date (``current_date()``) when none is given."""
    return df.withColumn(column, date_literal(load_date) if load_date is not None else F.current_date())


def with_created_at(df: DataFrame, now: dt.datetime | None = None, column: str = "created_at") -> DataFrame:
    """Stamp an audit time: a pinned value, or the query's ``current_timestamp()``."""
    return df.withColumn(column, F.lit(now).cast("timestamp") if now is not None else F.current_timestamp())


def union_versions(*parts: DataFrame) -> DataFrame:
    """Combine dimension parts by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), parts)
