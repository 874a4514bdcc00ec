"""Mixing sources to target weights.

The documents of a source are laid out in a fixed random order, end to end, as a line of words.
The mix takes the line from its start up to the source's target, and begins again where the
target is longer than the source.  So every source meets its target to the word, no document
comes twice before the others came once, and only the last document is cut.

What a source gives is divided into blocks.  A splitting tree deals the blocks out to the output
shards: each node divides its blocks of every source between its two halves by a multivariate
hypergeometric draw, so that quotas stay whole and exact.  Within a source, permuted blocks fill
the quotas, and each shard is shuffled by itself.
"""

from __future__ import annotations

from math import ceil, gcd
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import unused_name
from tidemark.llm.words import find_words, text_slices

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 40_000  # numpy divides at most 10**9 blocks at once, here 40 trillion words
SHARD_WORDS = 40_000_000  # about 250 MB of text, what one task shuffles and writes
ROWS_PER_BUCKET = 2_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], total: float, most_repeats: float) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code point order, null last, get ``weights`` in turn and share ``total`` times all
    words by them.  A target stops at ``most_repeats`` times its source's size, and what is over
    goes to the other sources by weight until none is above.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = total * sum(sizes.values()), names
    while open_names:
        share = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if share * weight[s] >= most_repeats * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_names}
        for s in full:
            targets[s] = most_repeats * sizes[s]
            left -= targets[s]
        open_names = [s for s in open_names if s not in targets]
        left = max(0.0, left)
    return targets


def split_quotas(blocks: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (rows) for each shard (columns), by a tree of hypergeometric draws."""
    if shards == 1:
        return blocks[:, None]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(blocks, int(blocks.sum()) * left // shards, method="marginals")
    return np.hstack([split_quotas(drawn, left, rng), split_quotas(blocks - drawn, shards - left, rng)])


class _Deal(NamedTuple):
    """For each source: the ends of its shards' quotas, and the permutation of its blocks."""

    ends: np.ndarray
    factor: list[int]
    shift: list[int]


def _deal(targets: list[int], shards: int, seed: int) -> _Deal:
    rng = np.random.default_rng(seed)
    blocks = np.array([ceil(t / BLOCK_WORDS) for t in targets], np.int64)
    factor, shift = [], []
    for n in map(int, blocks):
        step = int(rng.integers(1, max(2, n)))
        while gcd(step, max(1, n)) > 1:
            step += 1
        factor.append(step)
        shift.append(int(rng.integers(0, max(1, n))))
    return _Deal(np.cumsum(split_quotas(blocks, shards, rng), axis=1), factor, shift)


def _shard_finder(deal: _Deal):
    @F.arrow_udf("int")
    def shard_of(sources: pa.Array, blocks: pa.Array) -> pa.Array:
        source, block = sources.to_numpy(zero_copy_only=False), blocks.to_numpy(zero_copy_only=False)
        out = np.zeros(len(source), np.int32)
        for s in np.unique(source):
            of, ends = source == s, deal.ends[s]
            place = (block[of] * deal.factor[s] + deal.shift[s]) % max(1, ends[-1])
            out[of] = np.minimum(np.searchsorted(ends, place, side="right"), len(ends) - 1)
        return pa.array(out)

    return shard_of


def first_words(text: Column, count: Column) -> Column:
    """The start of each text up to the end of its given number of words."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, counts: pa.Array) -> pa.Array:
        counts, out = counts.to_pylist(), []
        for row, _, data, offsets in text_slices(texts):
            words = find_words(data, offsets)
            for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                n = min(counts[row + i] or 0, b - a)
                out.append(data[offsets[i] : words.ends[a + n - 1]].tobytes().decode() if n else "")
        return pa.array(out, pa.string())

    return cut(text, count)


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...],
    total: float = 1.5,
    most_repeats: float = 2.0,
    shards: int = 64,
    seed: int = 1,
) -> tuple[DataFrame, list[str], int]:
    """``docs`` with what the mix takes of each row, the names of the added columns, and the number of shards.

    ``docs`` needs doc_id, text and source.  Added are the row's size in words, its source's size
    and target, the words taken (repeats counted), and the draws: an array of (shard, place,
    words), where place orders a shard and words counts from the start of the text.  The same
    input and seed give the same mix.  There are at least ``shards`` shards, and more where they
    would pass ``SHARD_WORDS`` words.

    A null text has no words and nothing is drawn from it; a null source is a source of its own.
    Rows with the same doc_id are taken as different documents.  Existing columns stay, and added
    names get underscores where they clash.  One line per source passes through the driver.
    """
    names = [unused_name(docs, n) for n in ("size", "source_size", "target", "taken", "draws")]
    size, source_size, target, taken, draws = names
    bucket, start, base, known, number = (unused_name(docs, n) for n in ("mix_bucket", "mix_start", "mix_base", "mix_source", "mix_number"))
    buckets = max(1, docs.count() // ROWS_PER_BUCKET)
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    sized = docs.withColumn(size, word_count(F.col("text"))).withColumn(bucket, F.pmod(F.xxhash64(F.col("doc_id"), F.lit(~seed)), F.lit(buckets)))
    sums = sized.groupBy(F.col("source").alias(known), bucket).agg(F.sum(size).alias("words"))
    sizes = {r[0]: r[1] for r in sums.groupBy(known).agg(F.sum("words")).collect()}
    targets = source_targets(sizes, weights, total, most_repeats)
    sources = sorted(sizes, key=lambda s: (s is None, s or ""))
    facts = [(s, i, sizes[s], float(targets[s])) for i, s in enumerate(sources)]
    table = F.broadcast(docs.sparkSession.createDataFrame(facts, f"{known} string, {number} int, {source_size} long, {target} double"))
    shards = max(shards, ceil(sum(targets.values()) / SHARD_WORDS))
    shard_of = _shard_finder(_deal([round(targets[s]) for s in sources], shards, seed))

    # Running sums of words within a bucket, and of whole buckets before it: no source is one group.
    before = Window.partitionBy(number).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    bases = sums.withColumnRenamed(known, "source").join(table, F.col("source").eqNullSafe(F.col(known)))
    bases = bases.select(number, bucket, F.coalesce(F.sum("words").over(before), F.lit(0)).alias(base))
    running = Window.partitionBy(number, bucket).orderBy(order, "doc_id", size).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = sized.join(table, F.col("source").eqNullSafe(F.col(known))).withColumn(start, F.sum(size).over(running) - F.col(size))
    placed = placed.join(bases, [number, bucket])

    copies = []
    for i in range(max(1, ceil(most_repeats))):
        at = F.col(base) + F.col(start) + F.col(source_size) * i
        words = F.greatest(F.lit(0), F.least(F.col(size), F.round(target).cast("long") - at))
        shard = shard_of(F.col(number), F.floor(at / BLOCK_WORDS).cast("long"))
        copies.append(F.struct(shard.alias("shard"), F.xxhash64(order, F.lit(i)).alias("place"), words.alias("words")))
    placed = placed.withColumn(draws, F.filter(F.array(*copies), lambda d: d["words"] > 0))
    placed = placed.withColumn(taken, F.aggregate(draws, F.lit(0).cast("long"), lambda n, d: n + d["words"]))
    return placed.select(*docs.columns, *names), names, shards


def mixed_texts(docs: DataFrame, weights: tuple[float, ...], total: float = 1.5, most_repeats: float = 2.0, shards: int = 64, seed: int = 1) -> DataFrame:
    """The mix itself: the columns of ``docs`` once per draw, shard by shard in shuffled order.

    The one document of a source that the target cuts keeps its first words.
    """
    mixed, (size, _, _, _, draws), shards = mix_sources(docs, weights, total, most_repeats, shards, seed)
    shard, place, words = (unused_name(docs, n) for n in ("draw_shard", "draw_place", "draw_words"))
    drawn = mixed.select(*docs.columns, size, F.inline(draws).alias(shard, place, words))
    drawn = drawn.repartition(shards, shard).sortWithinPartitions(shard, place)
    # After the shuffle, so that no task runs Python workers for this and for the shards at once.
    cut = first_words(F.when(F.col(words) < F.col(size), F.col("text")), words)
    return drawn.withColumn("text", F.when(F.col(words) < F.col(size), cut).otherwise(F.col("text"))).select(*docs.columns)


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """What a mix of 150% of the corpus, weighing sources 5, 2, 1 in turn, takes of each document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", "source")
    mixed, (size, source_size, target, taken, draws), _ = mix_sources(docs, weights=(5, 2, 1))
    return mixed.select("doc_id", size, source_size, target, taken, F.transform(draws, lambda d: d["shard"]).alias("shards"))
