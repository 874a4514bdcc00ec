"""The lakehouse flow: raw drops to silver Parquet, silver to the gold dimension and fact.

``run_lakehouse`` is the whole run over raw batch DataFrames (read from a CSV raw zone with
``sources.bronze.read_batch(..., with_file_info=True)`` or from a table of raw lines).  It
checks that both batches arrived before replacing any table, reads the clock once for all
outputs, writes silver, applies the customer batch to the gold dimension as a new snapshot
(or replaces it with an all-current snapshot when ``history=False``), and rebuilds the gold
order fact from silver.  The ``(spark, tables)`` jobs below run it over the input tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tidemark.functions.casts import type_orders
from tidemark.operators import scd2
from tidemark.operators.dedupe import only_date
from tidemark.plans.common import CUSTOMER_LOAD_DATE, ORDER_LOAD_DATE, prepare, run_clock
from tidemark.plans.gold import apply_drop
from tidemark.schemas import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA, DIM_COLUMNS, DIM_SCHEMA, ORDER_COLUMNS, ORDER_TEXT_SCHEMA
from tidemark.session import run_folder
from tidemark.sources import bronze, inputs, layers
from tidemark.sources.bronze import MissingBatchError

FACT_COLUMNS = ORDER_COLUMNS + ("created_at",)


@dataclass(frozen=True)
class LakePaths:
    """Table locations of one lake."""

    root: str

    @property
    def silver_customers(self) -> str:
        return f"{self.root}/silver/customers"

    @property
    def silver_orders(self) -> str:
        return f"{self.root}/silver/orders"

    @property
    def gold_dim(self) -> str:
        return f"{self.root}/gold/dim_customer"

    @property
    def gold_fact(self) -> str:
        return f"{self.root}/gold/fact_orders"


def require_rows(df: DataFrame, what: str) -> None:
    """Fail when a batch has no rows: a missing drop must not replace a table with nothing."""
    if df.limit(1).count() == 0:
        raise MissingBatchError(f"no rows for {what}")


def silver_customer_rows(raw: DataFrame, run_date: dt.date) -> DataFrame:
    """Customer lines copied unchanged, stamped with the run date as ``load_date``."""
    return raw.select(*CUSTOMER_COLUMNS, scd2.date_lit(run_date).alias("load_date"))


def silver_order_rows(raw: DataFrame, now: dt.datetime) -> DataFrame:
    """Order lines strictly typed, ids unchanged, stamped with the audit time."""
    return type_orders(raw).withColumn("created_at", scd2.clock(now))


def fact_rows(silver_orders: DataFrame) -> DataFrame:
    """The gold fact keeps silver's grain and its ``created_at``: no dedup, filter or lookup."""
    return silver_orders.select(*FACT_COLUMNS)


def run_lakehouse(
    spark: SparkSession,
    customer_raw: DataFrame,
    order_raw: DataFrame,
    lake: LakePaths,
    customers_date: dt.date,
    seed_dimension: DataFrame | None = None,
    history: bool = True,
    run_date: dt.date | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Run bronze to silver to gold for one customer batch and one order batch.

    ``customer_raw`` needs the six customer columns and ``file_modified_at``; ``order_raw``
    the six order text columns.  With ``history=True`` the customer batch is applied to
    the newest gold snapshot (``seed_dimension`` when gold is still empty) and the result is
    written as a new snapshot; a rerun with the same batches changes nothing, also after later
    drops, and a late drop enters as if it had come in order.  With
    ``history=False`` gold becomes an all-current snapshot of silver customers starting on
    the run date.  Returns the gold dimension as written.
    """
    require_rows(customer_raw, "the customer batch")
    require_rows(order_raw, "the order batch")
    now = now or run_clock()
    run_date = run_date or now.date()

    layers.write_layer(silver_customer_rows(customer_raw, run_date), lake.silver_customers)
    layers.write_layer(silver_order_rows(order_raw, now), lake.silver_orders)

    if history:
        seed = seed_dimension if seed_dimension is not None else spark.createDataFrame([], DIM_SCHEMA)
        apply_drop(customer_raw, customers_date, lake.gold_dim, seed, now)
    else:
        layers.write_versioned(scd2.snapshot(layers.read_layer(spark, lake.silver_customers), run_date, now), lake.gold_dim)
    layers.write_layer(fact_rows(layers.read_layer(spark, lake.silver_orders)), lake.gold_fact)
    return layers.read_versioned(spark, lake.gold_dim)


def _customer_raw(spark: SparkSession, tables: str, load_date: dt.date) -> DataFrame:
    return only_date(inputs.customer_drops(spark, tables), load_date)


def _order_raw(spark: SparkSession, tables: str, load_date: dt.date) -> DataFrame:
    return only_date(inputs.order_drops(spark, tables), load_date)


def silver_customers(
    spark: SparkSession, tables: str, load_date: dt.date = CUSTOMER_LOAD_DATE, run_date: dt.date | None = None
) -> DataFrame:
    """Bronze to silver for one customer drop: lines unchanged, stamped with the run date.

    A date without a drop raises before silver is touched.
    """
    prepare(spark)
    raw = _customer_raw(spark, tables, load_date)
    require_rows(raw, f"customer drop {load_date}")
    lake = LakePaths(run_folder(spark, "lake"))
    layers.write_layer(silver_customer_rows(raw, run_date or run_clock().date()), lake.silver_customers)
    return spark.read.parquet(lake.silver_customers)


def silver_orders(spark: SparkSession, tables: str, load_date: dt.date = ORDER_LOAD_DATE, now: dt.datetime | None = None) -> DataFrame:
    """Bronze to silver for one order drop: strictly typed, stamped with one audit time."""
    prepare(spark)
    raw = _order_raw(spark, tables, load_date)
    require_rows(raw, f"order drop {load_date}")
    lake = LakePaths(run_folder(spark, "lake"))
    layers.write_layer(silver_order_rows(raw, now or run_clock()), lake.silver_orders)
    return spark.read.parquet(lake.silver_orders)


def fact_orders(spark: SparkSession, tables: str, load_date: dt.date = ORDER_LOAD_DATE, now: dt.datetime | None = None) -> DataFrame:
    """Silver orders to the gold order fact, one row per silver row, silver's audit time kept."""
    prepare(spark)
    raw = _order_raw(spark, tables, load_date)
    require_rows(raw, f"order drop {load_date}")
    lake = LakePaths(run_folder(spark, "lake"))
    layers.write_layer(silver_order_rows(raw, now or run_clock()), lake.silver_orders)
    layers.write_layer(fact_rows(layers.read_layer(spark, lake.silver_orders)), lake.gold_fact)
    return spark.read.parquet(lake.gold_fact)


def load_silver_customers(spark: SparkSession, raw_zone: str, silver: str, load_date: dt.date, run_date: dt.date | None = None) -> DataFrame:
    """Load one customer drop of a CSV raw zone into the silver table and return the table.

    The drop is read under the declared text columns.  A missing drop, or a file whose header
    differs from them, fails and leaves the table as it was, since each load is a new snapshot.
    """
    raw = bronze.read_batch(spark, raw_zone, "customers", CUSTOMER_SCHEMA, load_date)
    layers.write_versioned(silver_customer_rows(raw, run_date or run_clock().date()), silver)
    return layers.read_versioned(spark, silver)


def load_silver_orders(spark: SparkSession, raw_zone: str, silver: str, load_date: dt.date, now: dt.datetime | None = None) -> DataFrame:
    """Load one order drop of a CSV raw zone into the silver table, as ``load_silver_customers`` does."""
    raw = bronze.read_batch(spark, raw_zone, "orders", ORDER_TEXT_SCHEMA, load_date)
    layers.write_versioned(silver_order_rows(raw, now or run_clock()), silver)
    return layers.read_versioned(spark, silver)


def lakehouse_run(
    spark: SparkSession,
    tables: str,
    customers_date: dt.date = CUSTOMER_LOAD_DATE,
    orders_date: dt.date = ORDER_LOAD_DATE,
    now: dt.datetime | None = None,
) -> DataFrame:
    """The full run with history: gold starts as the prior dimension without surrogate keys."""
    prepare(spark)
    seed = inputs.prior_dimension(spark, tables).select(*DIM_COLUMNS)
    return run_lakehouse(
        spark,
        _customer_raw(spark, tables, customers_date),
        _order_raw(spark, tables, orders_date),
        LakePaths(run_folder(spark, "lake")),
        customers_date,
        seed_dimension=seed,
        now=now,
    )


def lakehouse_snapshot_run(
    spark: SparkSession,
    tables: str,
    customers_date: dt.date = CUSTOMER_LOAD_DATE,
    orders_date: dt.date = ORDER_LOAD_DATE,
    run_date: dt.date | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """The run without history: gold becomes an all-current snapshot starting on the run date."""
    prepare(spark)
    return run_lakehouse(
        spark,
        _customer_raw(spark, tables, customers_date),
        _order_raw(spark, tables, orders_date),
        LakePaths(run_folder(spark, "lake")),
        customers_date,
        history=False,
        run_date=run_date,
        now=now,
    )


def bronze_land_orders(spark: SparkSession, tables: str, load_date: dt.date = ORDER_LOAD_DATE, raw_root: str | None = None) -> DataFrame:
    """Land one order batch as an immutable headed CSV partition, then read it back as text.

    Landing refuses an existing partition.  The read recovers ``load_date`` from the folder.
    """
    prepare(spark)
    root = raw_root or run_folder(spark, "raw")
    rows = _order_raw(spark, tables, load_date).select(*ORDER_COLUMNS)
    bronze.land_batch(rows, root, "orders", load_date)
    return bronze.read_batch(spark, root, "orders", ORDER_TEXT_SCHEMA, load_date)


__all__ = ["LakePaths", "MissingBatchError", "run_lakehouse"]
