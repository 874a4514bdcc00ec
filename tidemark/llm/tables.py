"""Intermediate tables, sampled splitters and order statistics shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the cluster's shared work folder and read back.

    Later steps then read the table instead of repeating the work, and a lost executor costs
    no more than the tasks it was running.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def use_short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Send at most ``rows`` rows at once to Python workers, for tables of long texts.

    Spark's default of 10,000 documents takes tens of megabytes on both sides of each task.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= rows:
        spark.conf.set(name, str(rows))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def sampled(df: DataFrame, rows: int, seed: int = 7) -> DataFrame:
    """About ``rows`` random rows of ``df``; all of them where it has fewer."""
    total = df.count()
    return df if total <= rows else df.sample(rows / total, seed)


def splitters(sample: list, partitions: int) -> list:
    """At most ``partitions - 1`` values that cut the sampled keys into equal shares."""
    ordered = sorted(sample)
    return [ordered[len(ordered) * i // partitions] for i in range(1, partitions)] if ordered else []


def kth_largest(df: DataFrame, value: Column, k: int) -> float | None:
    """The exact ``k``-th largest non-null ``value`` (from 1), found without sorting the rows.

    Each pass counts the values in a thousand equal bins and goes on in the bin that holds the
    answer, so only bin counts reach the driver.  None where there are fewer values.
    """
    values = df.select(value.cast("double").alias("v")).where("v is not null")
    total, low, high = values.agg(F.count("v"), F.min("v"), F.max("v")).first()
    if not 1 <= k <= total:
        return None
    while low < high:
        step = (high - low) / 1000
        bin_of = F.least(F.floor((F.col("v") - low) / step), F.lit(999))
        bins = values.where(F.col("v").between(low, high)).groupBy(bin_of.alias("b"))
        for row in sorted(bins.agg(F.count("v").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).collect(), key=lambda r: -r["b"]):
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]
    return low


class Tally:
    """Counts by 64-bit key, kept as sorted arrays; memory stays near ``limit`` keys."""

    def __init__(self, limit: int = 1 << 20) -> None:
        self.limit, self.parts, self.waiting = limit, [], 0

    def add(self, keys: np.ndarray, *counts: np.ndarray) -> None:
        """Add rows of ``counts`` to ``keys``; without any, each key counts once."""
        self.parts.append((keys, *(counts or (np.ones(len(keys), np.int64),))))
        self.waiting += len(keys)

    def full(self) -> bool:
        """Whether more than ``limit`` different keys are held."""
        if self.waiting > 2 * self.limit:
            self._merge()
        return self.waiting > self.limit

    def _merge(self) -> None:
        keys, *counts = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
        self.parts = [(keys[first], *(np.add.reduceat(c[order], first) if len(first) else c for c in counts))]
        self.waiting = len(first)

    def drain(self) -> Iterator[tuple[np.ndarray, ...]]:
        """The totals so far, if any; the tally is empty afterwards."""
        if self.parts:
            self._merge()
            yield self.parts[0]
        self.parts, self.waiting = [], 0
