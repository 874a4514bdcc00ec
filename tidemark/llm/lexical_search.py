"""Ranked lexical search of many queries over all documents.

Documents are first reduced to the counts of the terms that some query asks for.  Tasks then
take the documents in blocks.  For each query they group a block's documents by presence mask,
the set of the query's terms that a document holds, and bound what any document of a mask can
score.  Masks are evaluated from the highest bound down, until no document left can come into
the query's best.  So most documents are never scored, and none that matters is missed.

Queries are handled in blocks of bounded size, which is all that is ever broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import floor, log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored
from tidemark.llm.words import LETTERLIKE, find_words, hash_words, text_slices

QUERY_BLOCK_CHARS = 4_000_000
CELLS = 1 << 20  # of a block's table of documents by query terms
SPACE = np.uint8(32)


class Query(NamedTuple):
    """Places of a query's different terms in the vocabulary, and how often it repeats each."""

    terms: np.ndarray
    repeats: np.ndarray


class Ranking(NamedTuple):
    """What scores depend on besides the document: term weights, and the corpus's size in documents and terms."""

    weights: np.ndarray
    documents: int
    length: int


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of texts, and the number of each text's first term.

    A term is a longest run of ASCII letters, digits and characters of other scripts, A-Z lower-cased.
    """
    found = find_words(np.where(LETTERLIKE[data] == 1, data, SPACE), offsets)
    return hash_words(found), found.first


def _vocabulary(texts: list[str]) -> tuple[np.ndarray, list[Query]]:
    """Sorted hashes of the queries' terms, and each query by its places among them."""
    hashes, first = [], [0]
    for _, _, data, offsets in text_slices(pa.array(texts, pa.string())):
        found, starts = _terms(data, offsets)
        hashes.append(found)
        first += (starts[1:] + first[-1]).tolist()
    vocabulary, places = np.unique(np.concatenate(hashes or [np.zeros(0, np.uint64)]), return_inverse=True)
    return vocabulary, [Query(*np.unique(places[a:b], return_counts=True)) for a, b in zip(first[:-1], first[1:])]


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms and its counts of the terms in ``vocabulary`` (sorted hashes)."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column("text")):
                hashes, first = _terms(data, offsets)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                asked = np.flatnonzero(vocabulary[place] == hashes)
                doc = np.searchsorted(first, asked, side="right") - 1
                pairs, counts = np.unique(doc * len(vocabulary) + place[asked], return_counts=True)
                starts = pa.array(np.searchsorted(pairs, np.arange(len(first)) * len(vocabulary)), pa.int32())
                lists = [pa.ListArray.from_arrays(starts, pa.array(x, pa.int32())) for x in (pairs % len(vocabulary), counts)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[row:end], pa.array(np.diff(first), pa.int64()), *lists], ["doc_id", "length", "terms", "counts"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, length long, terms array<int>, counts array<int>")


def _parts(count: np.ndarray, damping: np.ndarray) -> np.ndarray:
    """How far a term's weight counts: rises with the count and falls with the document's length."""
    return (1_000_000_000 * count) // np.maximum(1, 1000 * count + 12 * damping)


def _best_of_block(query: Query, table: np.ndarray, damping: np.ndarray, ids: list, weights: np.ndarray, best: list, k: int) -> list:
    """``best`` (sorted ``(-score, no id, id)``) with a block's documents; ``table`` counts the query's terms in them."""
    masks = np.packbits(table > 0, axis=1)
    masks = np.ascontiguousarray(masks).view(f"V{masks.shape[1]}")[:, 0]
    order = np.argsort(masks, kind="stable")
    starts = np.flatnonzero(np.r_[True, masks[order][1:] != masks[order][:-1]])
    # No document of a mask has more of a term than the block's highest count, or is shorter than the mask's shortest.
    shortest = np.minimum.reduceat(damping[order], starts)
    highest = table.max(axis=0)
    bounds = ((table[order[starts]] > 0) * _parts(highest[None, :], shortest[:, None])) @ weights
    ends = np.r_[starts[1:], len(order)]
    by_bound = np.argsort(-bounds, kind="stable")
    at, size = 0, k
    while at < len(by_bound):
        least = -best[-1][0] if len(best) == k else 1
        if bounds[by_bound[at]] < least:
            break
        upto = at + 1
        taken = ends[by_bound[at]] - starts[by_bound[at]]
        while upto < len(by_bound) and taken < size and bounds[by_bound[upto]] >= least:
            taken += ends[by_bound[upto]] - starts[by_bound[upto]]
            upto += 1
        docs = np.concatenate([order[starts[m] : ends[m]] for m in by_bound[at:upto]])
        scores = _parts(table[docs], damping[docs, None]) @ weights
        near = np.flatnonzero(scores >= least)
        best = sorted(best + [(-s, ids[d] is None, ids[d] or 0) for s, d in zip(scores[near].tolist(), docs[near].tolist())])[:k]
        at, size = upto, 2 * size
    return best


def _best_documents(counted: DataFrame, queries: list[Query], ranking: Ranking, k: int) -> DataFrame:
    """For each task's documents and each query (by its place in the block), the best ``k`` and their scores."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, ranking))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, (weights, documents, length) = shared.value
        best: list[list] = [[] for _ in queries]
        widest = max((len(q.terms) for q in queries), default=1)
        for whole in batches:
            for start in range(0, whole.num_rows, rows := max(1, CELLS // max(1, widest))):
                batch = whole.slice(start, rows)
                lengths = batch.column("length").to_numpy()
                damping = 75 + (25 * lengths * documents) // max(1, length)
                ids = batch.column("doc_id").to_pylist()
                lists, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy()
                doc = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                term = lists.flatten().to_numpy()
                order = np.argsort(term, kind="stable")
                doc, term, counts = doc[order], term[order], counts[order]
                for i, query in enumerate(queries):
                    starts, ends = np.searchsorted(term, query.terms), np.searchsorted(term, query.terms, side="right")
                    table = np.zeros((len(lists), len(query.terms)), np.int64)
                    for j, (a, b) in enumerate(zip(starts.tolist(), ends.tolist())):
                        table[doc[a:b], j] = counts[a:b]
                    some = np.flatnonzero(table.any(axis=1))
                    if len(some):
                        best[i] = _best_of_block(query, table[some], damping[some], [ids[d] for d in some.tolist()], weights[query.terms] * query.repeats, best[i], k)
        found = [(i, None if no_id else doc_id, -score) for i, rows in enumerate(best) for score, no_id, doc_id in rows]
        columns = zip(*found) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64()))], ["query", "doc_id", "score"])

    return counted.mapInArrow(search, "query int, doc_id long, score long")


def _search_block(docs: DataFrame, items: list[Row], k: int) -> DataFrame:
    """The best ``k`` documents of a bounded number of items."""
    spark = docs.sparkSession
    vocabulary, queries = _vocabulary([r["text"] or "" for r in items])
    if not len(vocabulary):
        return spark.createDataFrame([], RESULT)
    counted = stored(term_counts(docs, vocabulary), "term_counts")
    documents, length = counted.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = [floor(1000 * log((2 * documents + 2) / (2 * holding.get(t, 0) + 1))) for t in range(len(vocabulary))]
    found = _best_documents(counted, queries, Ranking(np.array(weights, np.int64), documents, length), k)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    ids = F.broadcast(spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(items)], "query int, item_id long"))
    return ranked.join(ids, "query").select("item_id", "rank", "doc_id", "score")


RESULT = "item_id long, rank int, doc_id long, score long"


def _blocks(items: DataFrame) -> Iterator[list[Row]]:
    """Items in blocks of about ``QUERY_BLOCK_CHARS``; one partition at a time reaches the driver."""
    block, chars = [], 0
    for row in items.toLocalIterator():
        block.append(row)
        chars += len(row["text"] or "")
        if chars >= QUERY_BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    ``docs`` needs doc_id and text, ``items`` item_id and text.  A term's weight falls with the
    number of documents that hold it; within a document its further occurrences count less and
    less, and less in long documents.  A term that the item repeats counts each time.  Only scores
    above 0 rank, and equal scores rank by ascending doc_id, null last.

    Null and empty texts hold no terms: as a document they never rank, as an item they have no
    rows.  Repeated documents rank each for itself; items equal in id and text count once.  Other
    columns are ignored, and with no documents or no items the result is empty.
    """
    parts = [stored(_search_block(docs, block, k), "ranked") for block in _blocks(items.select("item_id", "text").distinct())]
    return reduce(DataFrame.unionByName, parts) if parts else docs.sparkSession.createDataFrame([], RESULT)


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """For each benchmark item, the 20 documents most like it in terms."""
    return search(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
