"""Gap-free sequence keys without gathering rows on one task.

``row_number()`` over an unpartitioned window moves every row to a single partition.
Instead the rows are range-partitioned on the ordering columns and sorted inside each
partition; ``monotonically_increasing_id`` then encodes (partition, position).  The result
is checkpointed once so that the sampled range boundaries cannot change between passes.
Per-partition counts (one number per partition) become offsets, and each key is
``start + offset(partition) + position``.  The order must be total (unique ordering values),
which makes the keys independent of how the input was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import work_root

_POSITION_BITS = 33


def assign_sequence(df: DataFrame, order_by: Sequence[str], start: int = 1, column: str = "customer_sk", partitions: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ..`` in ascending ``order_by`` order, with no gaps."""
    spark = df.sparkSession
    work_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order_by])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in order_by])
        .withColumn("_rowid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_rowid"), _POSITION_BITS)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = [], 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets.append((int(row["_part"]), running))
        running += int(row["_n"])
    if not offsets:
        return ranged.drop("_rowid").withColumn(column, F.lit(None).cast("bigint"))
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    table = spark.createDataFrame(offsets, "_part long, _offset long")
    position = F.col("_rowid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    keyed = ranged.join(F.broadcast(table), part == F.col("_part"))
    return keyed.withColumn(column, (F.lit(start) + F.col("_offset") + position).cast("bigint")).drop(
        "_rowid", "_part", "_offset"
    )
