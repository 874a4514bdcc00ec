"""Approximate nearest neighbours by inner product, with a robust-pruned directed graph.

Different vectors are dealt into shards by hash, and each shard gets a graph.  Vectors join it in
batches: a greedy beam search proposes neighbours, and pruning keeps a neighbour only if none
kept before it is nearer to it by the factor ``RELAX``, which leaves edges in all directions.
Every query then runs a beam search in every shard, and the best of all shards are its result.

Inner products become distances by an added component that gives all vectors the same length.
Copies of a vector are one node that knows its smallest ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

DEGREE = 32
BEAM = 96
RELAX = 1.2
BATCH = 1_000
SHARD_VECTORS = 25_000
QUERY_BLOCK = 10_000


def beam_search(vectors: np.ndarray, edges: np.ndarray, starts: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Nodes with the largest inner products found for each query, best first, and the products.

    All queries advance together, each by its best node that was not yet expanded.  Places that
    stay empty hold node -1.
    """
    many, width, kept = len(queries), beam, min(beam, len(starts))
    nodes = np.full((many, width), -1)
    scores = np.full((many, width), -np.inf, np.float32)
    products = queries @ vectors[starts].T
    nearest = np.argpartition(-products, kept - 1, axis=1)[:, :kept]
    nodes[:, :kept] = starts[nearest]
    scores[:, :kept] = np.take_along_axis(products, nearest, 1)
    done = nodes < 0
    met = np.zeros((many, len(vectors) + 1), bool)  # the last column takes the missing edges
    met[:, starts] = True
    met[:, -1] = True
    active = np.arange(many)
    while len(active):
        open_scores = np.where(done[active], -np.inf, scores[active])
        best = open_scores.argmax(axis=1)
        going = open_scores[np.arange(len(active)), best] > -np.inf
        active, best = active[going], best[going]
        if not len(active):
            break
        done[active, best] = True
        near = edges[nodes[active, best]]
        new = ~met[active[:, None], near]
        met[active[:, None], near] = True
        products = np.matmul(vectors[near], queries[active][:, :, None])[:, :, 0]
        all_scores = np.hstack([scores[active], np.where(new, products, -np.inf)])
        order = np.argpartition(-all_scores, width - 1, axis=1)[:, :width]
        scores[active] = np.take_along_axis(all_scores, order, 1)
        nodes[active] = np.take_along_axis(np.hstack([nodes[active], near]), order, 1)
        done[active] = np.take_along_axis(np.hstack([done[active], ~new]), order, 1)
    order = np.argsort(-scores, axis=1, kind="stable")[:, :beam]
    scores = np.take_along_axis(scores, order, 1)
    return np.where(scores > -np.inf, np.take_along_axis(nodes, order, 1), -1), scores


def robust_prune(vectors: np.ndarray, points: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse neighbours for each point from its row of candidates (-1: none)."""
    out = np.full((len(points), DEGREE), -1)
    for at in range(0, len(points), 256):  # bounds the table of distances between candidates
        own, found = points[at : at + 256], candidates[at : at + 256]
        there = vectors[found]
        away = np.sqrt(np.maximum(0, ((there - vectors[own][:, None]) ** 2).sum(axis=2)))
        away[(found < 0) | (found == own[:, None])] = np.inf
        order = np.argsort(away, axis=1, kind="stable")
        found, away = np.take_along_axis(found, order, 1), np.take_along_axis(away, order, 1)
        there = np.take_along_axis(there, order[:, :, None], 1)
        length = (there**2).sum(axis=2)
        between = np.sqrt(np.maximum(0, length[:, :, None] + length[:, None] - 2 * there @ there.transpose(0, 2, 1)))
        alive, kept, rows = away < np.inf, np.zeros(len(own), int), np.arange(len(own))
        for i in range(found.shape[1]):
            take = rows[alive[:, i] & (kept < DEGREE)]
            out[at + take, kept[take]] = found[take, i]
            kept[take] += 1
            alive[take] &= RELAX * between[take, i] > away[take]
    return out


def _add_back_edges(vectors: np.ndarray, edges: np.ndarray, points: np.ndarray) -> None:
    """Gives the neighbours of ``points`` edges back to them, pruning nodes that get too many."""
    to, back = edges[points].ravel(), np.repeat(points, DEGREE)
    to, back = to[to >= 0], back[to >= 0]
    order = np.argsort(to, kind="stable")
    to, back = to[order], back[order]
    while len(to):  # up to DEGREE new edges of each node at a time
        place = np.arange(len(to)) - np.searchsorted(to, to)
        now = place < DEGREE
        nodes, row = np.unique(to[now], return_inverse=True)
        new = np.full((len(nodes), DEGREE), -1)
        new[row, place[now]] = back[now]
        new[(new[:, :, None] == edges[nodes][:, None]).any(axis=2)] = -1
        both = np.sort(np.hstack([edges[nodes], new]), axis=1)[:, ::-1]
        full = (both >= 0).sum(axis=1) > DEGREE
        edges[nodes[~full]] = both[~full, :DEGREE]
        edges[nodes[full]] = robust_prune(vectors, nodes[full], both[full])
        to, back = to[~now], back[~now]


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Each node's neighbours (-1: none) in a graph over ``vectors``, which have equal lengths."""
    n = len(vectors)
    edges = np.full((n, DEGREE), -1)
    order = np.random.default_rng(n).permutation(n)
    first = order[:BATCH]
    nearest = np.argsort(-(vectors[first] @ vectors[first].T), axis=1, kind="stable")[:, : BEAM + 1]
    edges[first] = robust_prune(vectors, first, first[nearest])
    _add_back_edges(vectors, edges, first)
    for at in range(BATCH, n, BATCH):
        points = order[at : at + BATCH]
        found, _ = beam_search(vectors, edges, start_nodes(n)[:at], vectors[points], BEAM)
        edges[points] = robust_prune(vectors, points, found)
        _add_back_edges(vectors, edges, points)
    return edges


def start_nodes(n: int) -> np.ndarray:
    """Where searches begin: at those nearest to the query among the vectors that joined the graph first.

    Tight clusters hardly have edges to each other, so each needs some of these vectors.
    """
    return np.random.default_rng(n).permutation(n)[: max(BATCH, n // 16)]


def _matrix(column: pa.ChunkedArray | pa.Array, kind: type) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _graph_of(longest: float):
    def graph(table: pa.Table) -> pa.Table:
        vectors = _matrix(table["vector"], np.float64)
        added = np.sqrt(np.maximum(0, longest - (vectors**2).sum(axis=1)))
        edges = build_graph(np.hstack([vectors, added[:, None]]).astype(np.float32))
        node = pa.array(np.arange(len(vectors), dtype=np.int32))
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1, dtype=np.int32) * DEGREE), pa.array(edges.ravel().astype(np.int32)))
        ids, kept = table["ids"].cast(pa.list_(pa.int64())), table["vector"].cast(pa.list_(pa.float64()))
        return pa.table({"shard": table["shard"], "node": node, "ids": ids, "vector": kept, "edges": lists})

    return graph


def _search_of(k: int):
    def search(shard: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(shard) and len(queries):
            shard = shard.sort_by("node")
            exact, ids = _matrix(shard["vector"], np.float64), shard["ids"].to_pylist()
            vectors, edges = exact.astype(np.float32), _matrix(shard["edges"], np.int64)
            wanted = _matrix(queries["vector"], np.float64)
            for at in range(0, len(wanted), BATCH):
                nodes, _ = beam_search(vectors, edges, start_nodes(len(vectors)), wanted[at : at + BATCH].astype(np.float32), max(BEAM, 2 * k))
                for query, vector, near in zip(queries["query_id"][at : at + BATCH].to_pylist(), wanted[at : at + BATCH], nodes):
                    near = near[near >= 0]
                    scores = (exact[near] * vector).sum(axis=1)
                    best = sorted((-s, i) for s, n in zip(scores.tolist(), near.tolist()) for i in ids[n] if i != query)[:k]
                    found += [(query, i, -s) for s, i in best]
        kinds = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.table({n: pa.array([f[i] for f in found], kind) for i, (n, kind) in enumerate(kinds.items())})

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """For each query its ``k`` nearest vectors found: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding.  Nearest is the largest inner product, computed exactly
    in double precision for what the search finds; ties go to the smaller vec_id.  A query's own
    id is no candidate.  Where there are fewer candidates than ``k``, all are returned.

    Rows take no part if the id or vector is null, or the vector is zero, holds null or non-finite
    components, or has another length than most.  A repeated row counts once.  Other columns are
    ignored, and an empty table gives an empty result.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0))
        finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        df = df.select("vec_id", vector.alias("vector")).where("vec_id is not null and vector is not null").where(finite)
        return df.where(F.exists("vector", lambda x: x != 0)).distinct()

    every = usable(vectors)
    sizes = every.groupBy(F.size("vector").alias("d")).agg(F.count(F.lit(1)).alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("longest"))
    most = sizes.orderBy(F.desc("n"), "d").first()
    dimension, total, longest = most or (0, 0, 0.0)
    shards = max(1, -(-total // shard_vectors))

    # The smallest k + 1 ids of equal vectors are all that a result can need.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    different = every.where(F.size("vector") == dimension).withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
    different = different.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    shard = F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")
    graphs = different.select(shard.alias("shard"), "ids", "vector").groupBy("shard")
    graphs = stored(graphs.applyInArrow(_graph_of(longest), "shard int, node int, ids array<long>, vector array<double>, edges array<int>"), "graphs")

    wanted = usable(queries).where(F.size("vector") == dimension).withColumnRenamed("vec_id", "query_id")
    blocks = max(1, -(-wanted.count() // QUERY_BLOCK))
    block = F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")
    asked = wanted.select("query_id", "vector", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    held = graphs.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    found = held.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(_search_of(k), "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))
