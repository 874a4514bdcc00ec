"""The input tables a job reads, stored as Parquet files in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def customer_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Raw customer lines: six text columns plus load_date, source_file, file_modified_at."""
    return read_input(spark, folder, "customer_drops")


def order_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order lines: six text columns plus load_date, source_file, file_modified_at."""
    return read_input(spark, folder, "order_drops")


def prior_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The warehouse customer dimension as it stood before the drops."""
    return read_input(spark, folder, "dim_customer_prior")
