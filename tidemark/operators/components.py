"""Groups of nodes joined by links, however long the chains between them.

Each round pulls every node's neighbours towards the least node around it: first the larger ones
(large star), then the smaller ones (small star).  Links keep connecting the same nodes and end up
as one star around each group's least node, after about log(n) rounds.  Minimums are combined
before the shuffle, so a node with very many links sends one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.layers import work_table


def _large_star(links: DataFrame) -> DataFrame:
    """Every larger neighbour of a node now hangs on the least node around it."""
    both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low"))).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.col("least").alias("low"))


def _small_star(links: DataFrame) -> DataFrame:
    """A node and its smaller neighbours now hang on the least of these."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(least.toDF("high", "low"))


def connected_groups(links: DataFrame) -> DataFrame:
    """Columns node and least for every node of ``links`` but each group's least one itself.

    ``links`` has columns high and low, without nulls, where high > low.
    """
    links, before = work_table(links.select("high", "low").distinct(), "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38, 0)"))).first()
        if state == before:
            return links.toDF("node", "least")
        before = state
        links = work_table(_small_star(_large_star(links).distinct()).distinct(), "links")
