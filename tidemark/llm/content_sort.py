"""Exact deduplication by sorting content.

Texts are equal when they are identical after A-Z is lower-cased.  Each row gets a sort key: the
first bytes of its normalised text, then a digest of all of it.  Splitters sampled from these
keys deal the rows into ranges, Spark sorts each range (spilling to disk as needed), and equal
texts end up next to each other, where whole texts are compared.

The splitters also look at the id, so that a text with very many copies spreads over several
ranges.  A run of equal texts that goes on in the next range is joined up afterwards, from one
line of facts about the ends of each range, by comparing SHA-256 digests.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, IntegerType, LongType, StructField, StructType

from tidemark.llm.tables import sampled, shuffle_partitions, splitters, stored, unused_name
from tidemark.llm.words import text_slices

PREFIX_BYTES = 24
SAMPLES_PER_PARTITION = 60


def _normalised(texts: pa.Array) -> Iterator[bytes]:
    for _, _, data, offsets in text_slices(texts):
        lower = data.tobytes().lower()  # bytes.lower() changes A-Z only
        yield from (lower[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()))


def _sort_key(text: bytes) -> bytes:
    return text[:PREFIX_BYTES].ljust(PREFIX_BYTES, b"\0") + xxhash.xxh3_128_digest(text)


def _split_key(key: bytes, row_id: int | None, largest_first: bool) -> bytes:
    """``key`` followed by bytes that order ids as the sort does, null last."""
    if row_id is None:
        return key + b"\1"
    return key + b"\0" + ((~row_id if largest_first else row_id) + (1 << 63)).to_bytes(8, "big")


def _keyed(cuts: list[bytes], id_at: int, text_at: int, largest_first: bool):
    """Adds each row's sort key and the number of its range."""

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_sort_key(t) for t in _normalised(batch.column(text_at))]
            ranges = [bisect_right(cuts, _split_key(k, i, largest_first)) for k, i in zip(keys, batch.column(id_at).to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys, pa.binary()), pa.array(ranges, pa.int32())], [str(i) for i in range(batch.num_columns + 2)])

    return add_keys


def _marked(text_at: int, key_at: int, keep_texts: bool):
    """Compares neighbours in a sorted range and adds range, run and digest to each row."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        here, run, last, digest = TaskContext.get().partitionId(), -1, None, b""
        for batch in batches:
            runs, starts, digests = [], [], []
            for text in _normalised(batch.column(text_at)):
                starts.append(text != last)
                if text != last:
                    run, last, digest = run + 1, text, hashlib.sha256(text).digest()
                runs.append(run)
                digests.append(digest)
            kept = [c for i, c in enumerate(batch.columns) if i != key_at and (keep_texts or i != text_at)]
            marks = [pa.array([here] * len(runs), pa.int32()), pa.array(runs, pa.int64()), pa.array(starts, pa.bool_()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays([*kept, *marks], [str(i) for i in range(len(kept) + 4)])

    return mark


class _Runs(NamedTuple):
    rows: DataFrame
    part: str
    run: str
    starts: str
    digest: str
    #: Facts of the runs that span ranges: (range, run) to (kept id, size, whether it begins here).
    spanning: dict[tuple[int, int], tuple[int | None, int, bool]]


def _runs(docs: DataFrame, keep: str, keep_texts: bool) -> _Runs:
    """Rows with their range, their run of equal texts in it, whether they begin it, and a digest.

    The row that stays comes first in a run.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep is 'largest' or 'smallest'")
    spark, largest = docs.sparkSession, keep == "largest"
    partitions = shuffle_partitions(spark)
    sample = sampled(docs.select("doc_id", "text"), SAMPLES_PER_PARTITION * partitions)
    fields, id_at, text_at = docs.schema, docs.columns.index("doc_id"), docs.columns.index("text")

    def split_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_split_key(_sort_key(t), i, largest) for t, i in zip(_normalised(batch.column(1)), batch.column(0).to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary())], ["key"])

    cuts = splitters([bytes(r["key"]) for r in sample.mapInArrow(split_keys, "key binary").collect()], partitions)
    key, place = unused_name(docs, "sort_key"), unused_name(docs, "range_number")
    with_keys = StructType([*fields, StructField(key, BinaryType()), StructField(place, IntegerType())])
    order = F.desc_nulls_last("doc_id") if largest else F.asc_nulls_last("doc_id")
    ranged = docs.mapInArrow(_keyed(cuts, id_at, text_at, largest), with_keys).repartitionById(partitions, F.col(place)).drop(place).sortWithinPartitions(key, order)
    names = [unused_name(docs, x) for x in ("range_number", "run", "starts_run", "text_digest")]
    marks = [StructField(n, kind) for n, kind in zip(names, (IntegerType(), LongType(), BooleanType(), BinaryType()))]
    out = StructType([*(f for f in fields if keep_texts or f.name != "text"), *marks])
    rows = stored(ranged.mapInArrow(_marked(text_at, len(fields), keep_texts), out), "content-runs")
    part, run, _, digest = names
    facts = F.struct(F.col(run).alias("run"), "digest", "keep_id", "group_size")
    ends = _sizes(rows, part, run, largest, F.any_value(digest).alias("digest")).groupBy(part).agg(F.min_by(facts, run).alias("first"), F.max_by(facts, run).alias("last"))
    chains: list[list[tuple]] = []
    digest_before = None
    for here, first, last in sorted(ends.collect(), key=lambda r: r[0]):  # one row per range
        if first["digest"] != digest_before:
            chains.append([])
        chains[-1].append((here, first))
        if last["run"] != first["run"]:
            chains.append([(here, last)])
        digest_before = last["digest"]
    spanning = {}
    for chain in chains:
        for i, (here, facts_here) in enumerate(chain if len(chain) > 1 else []):
            spanning[here, facts_here["run"]] = chain[0][1]["keep_id"], sum(x["group_size"] for _, x in chain), i == 0
    return _Runs(rows, *names, spanning)


def _sizes(rows: DataFrame, part: str, run: str, largest: bool, *more: Column) -> DataFrame:
    best = F.max("doc_id") if largest else F.min("doc_id")
    return rows.groupBy(part, run).agg(best.alias("keep_id"), F.count(F.lit(1)).alias("group_size"), *more)


def group_equal_texts(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept and text_sha256.

    ``keep`` names the doc_id that stays among equal texts, ``largest`` or ``smallest``; null ids
    come last.  A null text equals an empty one.  Where a row is repeated with its id, one of the
    repeats is kept.  Other columns are ignored, and an empty table gives an empty result.
    """
    found = _runs(docs.select("doc_id", "text"), keep, keep_texts=False)
    at = [found.part, found.run]
    spanning = docs.sparkSession.createDataFrame(
        [(*k, *v) for k, v in found.spanning.items()], f"{at[0]} int, {at[1]} long, all_keep_id long, all_size long, begins boolean"
    )
    sizes = _sizes(found.rows, *at, keep == "largest")
    # Two runs per range span ranges at most, so this side is small.
    joined = found.rows.join(sizes, at).join(F.broadcast(spanning), at, "left")
    return joined.select(
        "doc_id",
        F.when(F.col("all_size").isNull(), F.col("keep_id")).otherwise(F.col("all_keep_id")).alias("keep_id"),
        F.coalesce("all_size", "group_size").alias("group_size"),
        (F.col(found.starts) & F.coalesce("begins", F.lit(True))).alias("kept"),
        F.lower(F.hex(found.digest)).alias("text_sha256"),
    )


def drop_equal_texts(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, as ``group_equal_texts`` keeps it."""
    found = _runs(docs, keep, keep_texts=True)
    goes_on = [part for (part, run), (_, _, begins) in found.spanning.items() if run == 0 and not begins]
    continued = (F.col(found.run) == 0) & F.col(found.part).isin(goes_on)
    return found.rows.where(F.col(found.starts) & ~continued).select(*docs.columns)


def exact_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """The group of equal texts of every document, and which of them stays."""
    return group_equal_texts(spark.read.parquet(f"{tables}/documents.parquet"))
