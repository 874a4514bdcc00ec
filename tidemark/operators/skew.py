"""Hot-key handling for joins whose key distribution is skewed.

A single business key may carry a large share of all rows (one customer with a tenth or a
third of all orders).  Hot keys are found exactly with one aggregation that Spark combines
map-side; a key is hot when it alone would fill an average partition, so there are at most as
many as partitions.  Rows of a hot key are spread over sub-keys on the large side,
as many as its share of the rows calls for, and the matching rows of the small side are
copied once per sub-key, so every task of the join gets a bounded slice of the hot key.  Rows
without a key match nothing and are spread over all partitions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

SALT = "_salt"
_SALTS = "_salts"


def hot_keys(df: DataFrame, key: str, share: float | None = None, partitions: int | None = None) -> dict:
    """Keys holding at least ``share`` of ``df``'s rows, each with its number of sub-keys.

    By default that is the share of one partition.  At most ``1/share`` keys qualify.  A key gets about as many sub-keys as the partitions
    its rows would fill at the average partition size, so a key with a third of all rows is
    cut into a third of ``partitions`` slices.
    """
    total = df.count()
    if total == 0:
        return {}
    parts = partitions or default_salts(df)
    threshold = max(2, math.ceil(total * (share or 1 / parts)))
    rows = df.where(F.col(key).isNotNull()).groupBy(key).count().where(F.col("count") >= threshold).collect()
    return {r[0]: max(2, math.ceil(r["count"] * parts / total)) for r in rows}


def _with_salts(df: DataFrame, key: str, hot: dict) -> DataFrame:
    """``df`` with the number of sub-keys of each row's key, null for keys that are not hot."""
    fields = StructType([StructField("_hot_key", df.schema[key].dataType), StructField(_SALTS, IntegerType())])
    table = df.sparkSession.createDataFrame(list(hot.items()), fields)  # one partition's share each: few rows
    return df.join(F.broadcast(table), F.col(key) == F.col("_hot_key"), "left").drop("_hot_key")


def salt_large(df: DataFrame, key: str, hot: dict, spread: Sequence[str]) -> DataFrame:
    """Tag rows with a sub-key: hashed from ``spread`` columns over the key's sub-keys."""
    salts = F.when(F.col(key).isNull(), F.lit(default_salts(df))).otherwise(F.coalesce(F.col(_SALTS), F.lit(1)))
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), salts).cast("int")
    return _with_salts(df, key, hot).withColumn(SALT, bucket).drop(_SALTS)


def salt_small(df: DataFrame, key: str, hot: dict) -> DataFrame:
    """Copy each row once per sub-key of its key (once for keys that are not hot)."""
    copies = F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_SALTS), F.lit(1)) - 1))
    return _with_salts(df, key, hot).withColumn(SALT, copies).drop(_SALTS)


def default_salts(df: DataFrame) -> int:
    """Sub-keys per hot key: the number of partitions that the session's shuffles start with."""
    conf = df.sparkSession.conf
    partitions = conf.get("spark.sql.shuffle.partitions")
    return max(1, int(partitions), int(conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum", partitions)))
