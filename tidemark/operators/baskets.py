"""Items that share buyers, counted over baskets of any size.

A basket of n items has n * (n - 1) / 2 pairs.  Items are numbered, and a basket larger than
``BASKET_PIECE`` items is cut by number into pieces, so a basket that holds almost every item is worked on by many
tasks.  Rows of the same two pieces go to the same task, whatever basket they come from, and there
Spark sums their pairs before it shuffles them: however many such baskets there are, they send
each pair once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.layers import work_table

BASKET_PIECE = 256


def _pieces(baskets: DataFrame, items: int, piece: int) -> DataFrame:
    """Baskets (buyer, item) as arrays of up to ``piece`` items; ``part`` is null for baskets of one array."""
    sizes = baskets.groupBy("buyer").agg(F.count(F.lit(1)).alias("size"))
    part = F.when(F.col("size") > piece, F.pmod("item", F.lit(-(-items // piece))))
    return baskets.join(sizes, "buyer").groupBy("buyer", part.alias("part")).agg(F.collect_list("item").alias("items"))


def shared_buyers(baskets: DataFrame, items: int, piece: int = BASKET_PIECE) -> DataFrame:
    """Columns left, right and buyers: how many buyers have both items, for pairs with any.

    ``baskets`` has distinct rows (buyer, item) without nulls; items are numbers from 0 to
    ``items - 1``, and ``left`` is the smaller of a pair.
    """
    pieces = work_table(_pieces(baskets, items, piece), "baskets")
    small = pieces.where("part IS NULL").select(F.col("items").alias("some"), F.col("items").alias("others"))
    first = pieces.where("part IS NOT NULL").select("buyer", F.col("part").alias("first"), F.col("items").alias("some"))
    second = first.toDF("buyer", "second", "others")
    large = first.join(second, "buyer").where("first <= second").repartition("first", "second").select("some", "others", "first", "second")

    def pairs(sets: DataFrame) -> DataFrame:
        return sets.withColumn("one", F.explode("some")).withColumn("other", F.explode("others"))

    within = F.col("one") < F.col("other")
    counted = pairs(small).where(within).select("one", "other").unionByName(
        pairs(large).where((F.col("first") < F.col("second")) | within).select(F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other"))
    )
    return counted.groupBy(F.col("one").alias("left"), F.col("other").alias("right")).agg(F.count(F.lit(1)).alias("buyers"))


def top_partners(pairs: DataFrame, k: int) -> DataFrame:
    """Columns item, rank, other and buyers: each item's ``k`` partners with the most shared buyers, ties to the smaller."""
    directions = F.array(F.struct(F.col("left").alias("item"), F.col("right").alias("other")), F.struct(F.col("right").alias("item"), F.col("left").alias("other")))
    both = pairs.select("buyers", F.inline(directions))
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("buyers"), "other"))
    return both.withColumn("rank", rank).where(F.col("rank") <= k).select("item", "rank", "other", "buyers")
