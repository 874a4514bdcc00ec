"""The trie of conversations that begin alike.

A node is a sequence of turns with which some conversation starts.  The trie is found from its
deepest nodes up: conversations that end at a depth join the nodes that were left there, then
all lose their last turn and are grouped again.  Each node's sums are complete when it is
grouped, so finding nodes and summing over their subtrees is one pass.

Few conversations are very long, and none needs a step per turn: from the depth where it is the
only one left, up to copies of itself, its nodes follow from its own turns.  Those are written
down at once, and the steps begin below them.

A turn is known by a digest of its role and text, and a node by its turns' digests in a row.  So
no text is shuffled, equal conversations merge before the shuffle, and stripping the last turn
cuts off the last digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

DIGEST = 16  # bytes kept of a turn's SHA-256
FIRST_CUT = 8
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """For each conversation: conv_id, path (its turns' digests in a row), sizes (bytes of each text), depth."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The role's length keeps role and text apart.
    digest = F.sha2(F.concat_ws(" ", F.length(role).cast("string"), role, text), 256)
    turn = F.struct("turn", F.substring(digest, 1, 2 * DIGEST).alias("digest"), F.octet_length(text).alias("size"))
    said = turns.select("conv_id", turn.alias("said"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = said.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    path = F.unhex(F.array_join(F.col("said")["digest"], ""))
    return ordered.select("conv_id", path.alias("path"), F.col("said")["size"].alias("sizes"), F.size("said").alias("depth"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Different ``paths`` with their smallest conv_id, n_convs, and ``cut``: a depth from which no other path goes along.

    ``cut`` is the first such depth among 8, 16, 32 and so on, or the path's own depth.
    """
    distinct = stored(paths.groupBy("path", "sizes", "depth").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")), "distinct_paths")
    deepest = distinct.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    cuts = [FIRST_CUT << i for i in range(32) if FIRST_CUT << i < deepest]
    if not cuts:
        return distinct.withColumn("cut", F.col("depth"))
    tried = distinct.withColumn("cut", F.explode(F.lit(cuts))).where("cut <= depth")
    beginning = F.md5(F.expr(f"substring(path, 1, cut * {DIGEST})"))
    alone = tried.groupBy("cut", beginning).agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("conv_id")).where("n = 1")
    first = alone.groupBy("conv_id").agg(F.min("cut").alias("cut"))
    return stored(distinct.join(first, "conv_id", "left").withColumn("cut", F.least("depth", "cut")), "cut_paths")


def tail_nodes(distinct: DataFrame) -> DataFrame:
    """The nodes deeper than their path's ``cut``; ``path`` is null but where conversations end."""
    turns = distinct.where("cut < depth").select("conv_id", "n_convs", "cut", "depth", "path", F.posexplode("sizes").alias("place", "size")).where("place >= cut")
    below = F.sum("size").over(Window.partitionBy("conv_id").orderBy(F.desc("place")))
    last = F.col("place") + 1 == F.col("depth")
    return turns.select(
        F.when(last, F.col("path")).alias("path"),
        (F.col("place") + 1).alias("depth"),
        "conv_id",
        F.col("conv_id").alias("parent_conv_id"),
        "n_convs",
        F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
        F.lit(1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * below).alias("saved_tokens"),
    )


def peeled_nodes(distinct: DataFrame) -> DataFrame:
    """The nodes up to their paths' ``cut``: one grouping for each depth, the deepest first."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    tail = F.aggregate(F.expr("slice(sizes, cut + 1, depth - cut)"), none, lambda n, size: n + size)
    goes_on = F.when(F.col("cut") < F.col("depth"), one).otherwise(none)
    ended = distinct.select(
        F.expr(f"substring(path, 1, cut * {DIGEST})").alias("path"),
        F.expr("slice(sizes, 1, cut)").alias("sizes"),
        F.col("cut").alias("depth"),
        "conv_id",
        "n_convs",
        goes_on.alias("n_children"),
        goes_on.alias("n_leaves"),
        ((F.col("n_convs") - 1) * tail).alias("saved_tokens"),
    )
    deepest = distinct.agg(F.coalesce(F.max("cut"), F.lit(0))).first()[0]
    levels: list[DataFrame] = []
    for depth in range(deepest, -1, -1):
        members = ended.where(F.col("depth") == depth)
        if levels:
            stripped = {"path": F.substring("path", 1, depth * DIGEST), "sizes": F.slice("sizes", 1, depth), "n_children": one}
            members = members.unionByName(levels[-1].withColumns(stripped))
        node = members.groupBy("path", "sizes").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in SUMS))
        saved = (F.col("n_convs") - 1) * (F.col("sizes")[depth - 1] if depth else none)
        node = node.withColumns({"n_leaves": F.greatest("n_leaves", one), "saved_tokens": F.col("saved_tokens") + saved, "depth": F.lit(depth)})
        levels.append(stored(node, "trie_level"))
    nodes = reduce(DataFrame.unionByName, levels).select("path", "depth", "conv_id", *SUMS)
    parent = nodes.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("parent_conv_id"))
    above = F.when(F.col("depth") > 0, F.expr(f"substring(path, 1, (depth - 1) * {DIGEST})"))
    return nodes.withColumn("parent_path", above).join(parent, "parent_path", "left").drop("parent_path")


def joined_id_digests(ends: DataFrame) -> DataFrame:
    """For each path: SHA-256 of its conversations' ids in decimal, ascending and comma-joined.

    Ids are first joined in pieces of up to 4096.  One task then digests a path's pieces one after
    another, so that a path with a large share of all conversations is never held in memory.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = ends.groupBy("path", F.shiftright("conv_id", 12).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, state = None, None
        for batch in batches:
            done = []
            for next_path, ids in zip(batch.column("path").to_pylist(), batch.column("ids").to_pylist()):
                if next_path == path:
                    state.update(b",")
                else:
                    done.append((path, state))
                    path, state = next_path, hashlib.sha256()
                state.update(ids.encode())
            yield _digests(done)
        yield _digests([(path, state)])

    return pieces.repartition("path").sortWithinPartitions("path", "piece").mapInArrow(digest, "path binary, ends_sha256 string")


def _digests(done: list) -> pa.RecordBatch:
    done = [(path, state.hexdigest()) for path, state in done if state]
    return pa.RecordBatch.from_arrays([pa.array([p for p, _ in done], pa.binary()), pa.array([s for _, s in done], pa.string())], ["path", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of conversations, the empty one included.

    ``turns`` needs conv_id, turn, role and text; a null role or text counts as empty, turns come
    in ascending order with a null turn first, and rows with the same turn in the order of a
    digest of role and text.  Repeated rows are turns of their own.  ``conversations`` may name
    more conversations (conv_id), such as those without a turn.  Rows without a conv_id belong to
    no conversation and other columns are ignored.  Without conversations the result is empty.

    A node is named by conv_id, its smallest member, and depth; parent_conv_id and depth - 1 name
    its parent.  n_convs counts its members, n_children its children, n_leaves the childless nodes
    below it or itself, and saved_tokens the bytes of text that its subtree's members share, so
    that one copy is enough.  ends_sha256 digests the ids of members that end here.

    The work has about as many steps as the longest beginning that different conversations share
    has turns, at most twice as many.
    """
    paths = stored(conversation_paths(turns, conversations), "paths")
    distinct = distinct_paths(paths)
    tails = tail_nodes(distinct)
    digests = joined_id_digests(paths.select("path", "conv_id"))
    nodes = peeled_nodes(distinct).unionByName(tails.where("path IS NOT NULL")).join(digests, "path", "left")
    return nodes.unionByName(tails.where("path IS NULL"), allowMissingColumns=True).select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        *SUMS,
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
