"""Corrections to an order fact that carries each order's customer version, after a late customer drop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.compare import differs
from tidemark.operators import history
from tidemark.operators.asof import attach_version
from tidemark.operators.dedupe import only_date, typed_order_state
from tidemark.plans.common import LATE_LOAD_DATE, prepare
from tidemark.schemas import DIM_COLUMNS, TRACKED_COLUMNS
from tidemark.session import run_folder
from tidemark.sources import inputs, layers, paths, staging

VERSION_COLUMNS = ("effective_start_date", *TRACKED_COLUMNS)
FACT_SCHEMA = "order_id string, customer_id string, effective_start_date date, " + ", ".join(f"{c} string" for c in TRACKED_COLUMNS) + ", order_date date"


def ranked_versions(dim: DataFrame, drops: DataFrame) -> DataFrame:
    """The history after ``drops``, with ``precedence`` among a customer's versions of the same start.

    One that a drop opened comes before those of ``dim``, and of these the one written last.
    """
    carried = {"prior_created_at": F.col("created_at"), "in_prior": F.lit(True)}
    versions = history.replay(dim.select(*DIM_COLUMNS).withColumns(carried), drops, carry=list(carried))
    return versions.withColumn("precedence", F.struct(F.col("in_prior").isNull().alias("opened"), "prior_created_at"))


def with_versions(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """``orders`` with the customer version valid on their date, nulls where there is none."""
    return attach_version(orders, versions, "order_id", "customer_id", "order_date", VERSION_COLUMNS, created="precedence")


def correct_fact(fact: str, late: DataFrame, dim: DataFrame, drops: DataFrame) -> DataFrame:
    """Bring the orders of the customers in a late drop up to date in the fact table at ``fact``; return what changed.

    ``drops`` holds every drop, the late one included.  Only histories and orders of its customers
    are looked at, and only days with a changed order are written again.  Correcting again finds
    nothing to change.
    """
    spark = late.sparkSession
    touched = layers.work_table(late.where("customer_id IS NOT NULL").select("customer_id").distinct(), "touched")
    versions = ranked_versions(dim.join(touched, "customer_id", "left_semi"), drops.join(touched, "customer_id", "left_semi"))
    table = spark.read.schema(FACT_SCHEMA).parquet(fact)
    old = table.join(touched, "customer_id", "left_semi").withColumnsRenamed({c: f"old_{c}" for c in VERSION_COLUMNS})
    moved = differs([F.col(f"old_{c}") for c in VERSION_COLUMNS], [F.col(c) for c in VERSION_COLUMNS])
    changed = layers.work_table(with_versions(old, versions).where(moved), "changed_orders")
    others = table.join(changed.select("order_date").distinct(), "order_date", "left_semi").join(changed.select("order_id"), "order_id", "left_anti")
    days = layers.work_table(others.select(*table.columns).unionByName(changed.select(*table.columns)), "corrected_days")
    staging.replace_batch_at_path(days, fact, "order_date")
    return changed


def fact_restate_late_drop(spark: SparkSession, tables: str, late: dt.date = LATE_LOAD_DATE, fact: str | None = None) -> DataFrame:
    """Orders whose customer version the late drop changes, corrected in the order fact at ``fact``.

    Where there is no fact yet, it is first written as it stood without the late drop.
    """
    prepare(spark)
    dim, drops = inputs.prior_dimension(spark, tables), inputs.customer_drops(spark, tables)
    fact = fact or run_folder(spark, "fact_orders")
    if not paths.exists(spark, f"{fact}/_SUCCESS"):
        orders = typed_order_state(inputs.order_drops(spark, tables)).where("order_date IS NOT NULL").select("order_id", "customer_id", "order_date")
        before = ranked_versions(dim, drops.where(F.col("load_date") != F.lit(late)))
        with_versions(orders, before).write.partitionBy("order_date").parquet(fact)
    changed = correct_fact(fact, only_date(drops, late), dim, drops)
    return changed.select(
        "order_id",
        "customer_id",
        "order_date",
        F.col("old_effective_start_date").alias("old_version_start"),
        "old_city",
        "old_state",
        F.col("effective_start_date").alias("new_version_start"),
        F.col("city").alias("new_city"),
        F.col("state").alias("new_state"),
    )
