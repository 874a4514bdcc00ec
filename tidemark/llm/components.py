"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component for every node of ``links`` (a, b: long, no nulls).

    ``component`` is one of the component's nodes.  In each round every node moves to the
    neighbour, or itself, that comes first in a random order, and links between nodes that moved
    to the same place vanish.  At least a constant share of the nodes goes in each round on
    average, so the number of rounds grows with the logarithm of the longest chain.  Minimums are
    taken before the shuffle, and the joins have no other work per key, so that Spark can split
    a node with very many links.
    """
    moves: list[DataFrame] = []
    links = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    while not links.isEmpty():
        place = F.struct(F.xxhash64("b", F.lit(len(moves))).alias("h"), F.col("b"))
        own = F.struct(F.xxhash64("a", F.lit(len(moves))).alias("h"), F.col("a").alias("b"))
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = both.groupBy("a").agg(F.min(place).alias("best"))
        move = stored(best.select(F.col("a").alias("node"), F.least("best", own)["b"].alias("component")), "moves")
        moves.append(move)
        left, right = move.toDF("a", "to_a"), move.toDF("b", "to_b")
        moved = links.join(left, "a").join(right, "b").where("to_a <> to_b")
        links = stored(moved.select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = moves.pop()
    while moves:
        later = found.toDF("component", "final")
        found = moves.pop().join(later, "component", "left").select("node", F.coalesce("final", "component").alias("component"))
    return found
