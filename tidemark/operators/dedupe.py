"""Pick one row per key.

Every picker keeps the row that no other of its key comes before, ordered by the ordering
columns and then the payload, each descending with NULL lowest (strings compare in code
point order).  That is the tie-break rule throughout: greatest ordering values win, then the
greatest payload.  Rows are dealt out by key before they are sorted: a task that reads a large
part of a file then holds none of it in memory, and what a task sorts is a share of the table.
All rows of one key are sorted in one task, on disk where they do not fit its memory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.casts import type_orders
from tidemark.schemas import CUSTOMER_DIM, ORDER_COLUMNS, ORDER_PAYLOAD, DimensionSpec


def _date(value: dt.date | str):
    return F.lit(value.isoformat() if isinstance(value, dt.date) else value).cast("date")


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], payload: Sequence[str]) -> DataFrame:
    """One row per non-null key: greatest ``order_by`` values, then greatest ``payload``.

    Returns the keys, the ``order_by`` columns and the ``payload`` columns.
    """
    fields = list(order_by) + [c for c in payload if c not in order_by and c not in keys]
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & F.col(k).isNotNull()
    rank = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in fields])
    # For row_number() = 1, Spark would also sort each task's rows before they are dealt out.
    best = df.where(not_null).select(*keys, *fields).withColumn("_beaten", F.lag(F.lit(True)).over(rank))
    return best.where(F.col("_beaten").isNull()).drop("_beaten")


def only_date(df: DataFrame, load_date: dt.date | str) -> DataFrame:
    """Rows of one batch date; the filter reaches the Parquet scan."""
    return df.where(F.col("load_date") == _date(load_date))


def customer_batch(drops: DataFrame, load_date: dt.date | str | None = None, spec: DimensionSpec = CUSTOMER_DIM) -> DataFrame:
    """One row per exact, non-null key of a customer drop.

    Identical lines count once; among differing lines the one from the latest-modified file
    wins, then the greatest tracked values.  Returns the key and tracked columns.
    """
    rows = drops if load_date is None else only_date(drops, load_date)
    best = latest_per_key(rows, spec.keys, ["file_modified_at"], spec.tracked)
    return best.select(*spec.attributes)


def latest_staged(staged: DataFrame, spec: DimensionSpec = CUSTOMER_DIM, up_to: dt.date | str | None = None) -> DataFrame:
    """Newest staged row per exact, non-null key across batches (latest load_date, then file time, then values).

    Returns the key, tracked columns and the chosen row's ``load_date``.
    """
    rows = staged if up_to is None else staged.where(F.col("load_date") <= _date(up_to))
    order = ["load_date", "file_modified_at"] if "file_modified_at" in staged.columns else ["load_date"]
    best = latest_per_key(rows, spec.keys, order, spec.tracked)
    return best.select(*spec.attributes, "load_date")


def order_state(drops: DataFrame) -> DataFrame:
    """Current order state as text: per exact non-null order_id, the latest delivery.

    Latest load_date wins, then the latest file time, then the greatest remaining text.
    Returns the six text columns and the winning row's ``load_date``.
    """
    best = latest_per_key(drops, ["order_id"], ["load_date", "file_modified_at"], ORDER_PAYLOAD)
    return best.select(*ORDER_COLUMNS, "load_date")


def typed_order_state(drops: DataFrame) -> DataFrame:
    """:func:`order_state` with order_date, quantity and total_amount strictly cast."""
    return type_orders(order_state(drops), keep=("load_date",))
