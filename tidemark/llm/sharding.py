"""Shuffles rows into shards by a permutation that can be computed, not drawn.

Rows get global numbers in the order of their key.  A Feistel network over pairs (a, b) with
``a * b`` at least the number of rows permutes the numbers, and a number that leaves the range
walks on along its cycle until it is back inside.  The permuted number says the shard and the
slot, so anyone who knows a row's number, the row count and the seed can compute where it lies,
and the same rows always shuffle alike, whatever files or partitions they came in.

Everything is a column expression: no Python runs in tasks.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import shuffle_partitions, stored, unused_name

ROUNDS = 6
_POSITION_BITS = 33  # of monotonically_increasing_id; the partition stands above them


def _permuted(number: Column, left_size: int, right_size: int, seed: int) -> Column:
    """A permutation of the numbers below ``left_size * right_size``, by additive Feistel rounds."""
    left, right = F.call_function("div", number, F.lit(right_size)), F.pmod(number, F.lit(right_size))
    for i in range(ROUNDS):
        key = F.lit(seed * ROUNDS + i).cast("long")
        if i % 2:
            right = F.pmod(right + F.pmod(F.xxhash64(left, key), F.lit(right_size)), F.lit(right_size))
        else:
            left = F.pmod(left + F.pmod(F.xxhash64(right, key), F.lit(left_size)), F.lit(left_size))
    return left * right_size + right


def shuffle_numbers(rows: DataFrame, number: str, total: int, column: str, seed: int = 1) -> DataFrame:
    """``rows`` with ``column``: where row ``number`` (0 to ``total - 1``) comes in the shuffled order, from 0."""
    left_size = isqrt(max(1, total))
    right_size = -(-max(1, total) // left_size)
    outside = left_size * right_size - total
    first = rows.withColumn(column, _permuted(F.col(number), left_size, right_size, seed))
    if not outside:
        return first
    # Fewer than ``left_size`` numbers lie outside, so hardly a row walks, and no walk is longer than that.
    walk = F.aggregate(
        F.sequence(F.lit(1), F.lit(outside)),
        F.col(column),
        lambda at, _: F.when(at < total, at).otherwise(_permuted(at, left_size, right_size, seed)),
    )
    return first.withColumn(column, F.when(F.col(column) < total, F.col(column)).otherwise(walk))


def number_rows(rows: DataFrame, order_by: list[str], column: str) -> DataFrame:
    """``rows`` with their global number from 0, in the order of ``order_by`` (nulls first).

    Rows are sorted in ranges; a partition's row count moves the numbers of those after it.
    """
    id_name = unused_name(rows, "row_place")
    order = [F.col(c).asc_nulls_first() for c in order_by]
    ranged = rows.repartitionByRange(shuffle_partitions(rows.sparkSession), *order).sortWithinPartitions(*order)
    placed = stored(ranged.withColumn(id_name, F.monotonically_increasing_id()), "numbered_rows")
    part = unused_name(placed, "row_part")
    before = unused_name(placed, "rows_before")
    placed = placed.withColumn(part, F.shiftright(id_name, _POSITION_BITS))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so the window and the broadcast are small at any size of the table.
    counts = placed.groupBy(part).agg(F.count(F.lit(1)).alias(before))
    offsets = counts.select(part, F.coalesce(F.sum(before).over(earlier), F.lit(0)).alias(before))
    position = F.col(id_name).bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return placed.join(F.broadcast(offsets), part).select(*rows.columns, (F.col(before) + position).alias(column))


def shard_rows(rows: DataFrame, shards: int, order_by: list[str], seed: int = 1) -> tuple[DataFrame, str, str]:
    """``rows`` with their shard and their slot in it, and the names of these two columns.

    Shards hold equally many rows, at most one apart, and their slots have no gaps.  ``order_by``
    should identify a row: rows equal in all of it may swap places between runs.  Null keys are
    numbered first; other columns are carried along, and added names get underscores where they
    clash.  Reading a shard by slot gives its rows in random order.  An empty table gives an empty
    result.
    """
    number = unused_name(rows, "row_number")
    numbered = number_rows(rows, order_by, number)
    total = numbered.count()
    place = unused_name(rows, "shuffled_number")
    shard, slot = unused_name(rows, "shard"), unused_name(rows, "slot")
    placed = shuffle_numbers(numbered, number, total, place, seed)
    return placed.select(
        *rows.columns,
        F.pmod(F.col(place), F.lit(shards)).cast("int").alias(shard),
        F.call_function("div", F.col(place), F.lit(shards)).alias(slot),
    ), shard, slot


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Shard (0 to 7) and slot of every document, in shards of equally many rows."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    sized = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed, shard, slot = shard_rows(sized, shards=8, order_by=["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), shard, slot, F.lit(None).cast("int").alias("grown_shard"))
