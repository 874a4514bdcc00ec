"""Near-duplicate detection with SimHash fingerprints and ball hashing.

A fingerprint has a bit for each bit of the shingles' 64-bit hashes, set where more than half of
the text's shingles set it.  Two fingerprints within ``distance`` bits have one in common that is
within half of it from both, so every different fingerprint sends out all its variants within
half the distance, and fingerprints that meet on a variant are linked.

At most 65 fingerprints meet on a variant at distance 2, however many documents there are, as
copies share one fingerprint.  On each variant one fingerprint stands in the middle and the
others link to it, which connects the same documents as all pairs would.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.components import connected_components
from tidemark.llm.tables import stored
from tidemark.llm.words import text_slices

SEED = 42
#: For a byte, its eight bits in one byte each: sums of up to 255 such numbers don't carry over.
_SPREAD = sum(((np.arange(256, dtype=np.uint64) >> np.uint64(i)) & np.uint64(1)) << np.uint64(8 * i) for i in range(8))


def _shingle_hashes(text: bytes, words: int) -> np.ndarray:
    found = text.lower().split()  # of bytes: changes A-Z only and splits at ASCII white space
    if len(found) > words:
        shingles = map(b" ".join, zip(*(found[i:] for i in range(words))))
    else:
        shingles = iter([b" ".join(found)] if found else [])
    return np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)


def _majority(hashes: np.ndarray) -> int:
    """The number whose bits are those set in over half of ``hashes``; 0 for none."""
    if not len(hashes):
        return 0
    spread = _SPREAD[hashes.view(np.uint8).reshape(-1, 8)]
    sums = np.add.reduceat(spread, np.arange(0, len(hashes), 255), axis=0).view(np.uint8)
    return int(np.packbits(2 * sums.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(words: int):
    """A column function: text to its fingerprint over shingles of ``words`` words."""

    @F.arrow_udf("long")
    def fingerprints(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for _, _, data, offsets in text_slices(column):
                data = data.tobytes()
                out += [_majority(_shingle_hashes(data[a:b], words)) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            yield pa.array(out, pa.int64())

    return fingerprints


def _masks(bits: int) -> list[int]:
    """All 64-bit numbers with exactly ``bits`` bits set, as signed ones."""
    return [x - (1 << 64) if x >> 63 else x for x in (sum(1 << i for i in c) for c in combinations(range(64), bits))]


def fingerprint_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all of ``fingerprints`` (fingerprint, distinct) within ``distance`` bits."""
    far, near = (distance + 1) // 2, distance // 2
    masks = [m for bits in range(far + 1) for m in _masks(bits)]
    sent = fingerprints.select("fingerprint", F.explode(F.lit(masks)).alias("mask"))
    sent = sent.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    # With an odd distance, only a fingerprint in the inner half is near enough to all others.
    inner = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("variant"))) <= near
    middle = F.min(F.when(inner, F.col("fingerprint"))).over(Window.partitionBy("variant"))
    met = sent.select(F.col("fingerprint").alias("a"), middle.alias("b")).where("a <> b").distinct()
    return met.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)


def simhash_components(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """For every row: doc_id, fingerprint (long) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over fingerprints that differ in
    ``distance`` bits or fewer.  A text with fewer words than a shingle counts as one shingle; a
    null text or one without a word has fingerprint 0 and links like any other.  Repeated rows
    get a row each, other columns are ignored, and an empty table gives an empty result.
    """
    found = stored(docs.select("doc_id", fingerprint(words)("text").alias("fingerprint")), "fingerprints")
    distinct = found.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    component = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    placed = distinct.join(component, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component"))
    smallest = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    by_fingerprint = stored(placed.join(smallest, "component").select("fingerprint", "component_id"), "components")
    return found.join(by_fingerprint, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = 3, distance: int = 2) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its component, all columns unchanged.

    Rows that share a doc_id count as one document and stay or go together; null ids stay.
    """
    found = simhash_components(docs, words, distance)
    dropped = found.groupBy("doc_id").agg(F.min("component_id").alias("least")).where("least < doc_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def simhash_dedup(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate component of every document."""
    found = simhash_components(spark.read.parquet(f"{tables}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
