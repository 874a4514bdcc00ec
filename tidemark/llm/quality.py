"""Quality selection by importance resampling.

Two generative models over hashed word n-grams describe the good texts and the raw corpus.
The logarithm of their ratio weighs each document, and adding Gumbel noise to it and taking
the largest sums draws documents without replacement in proportion to their weights.

A text counts as words and pairs of neighbouring words, with letters and punctuation apart and
A-Z lower-cased.  A word that repeats the one before it counts as one common repeat mark.

Few words make a text toxic, which hardly changes its weight.  So words that come almost only in
texts labelled toxic, and too often for chance, are learnt apart, and texts with one are drawn last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import Tally, kth_largest, stored
from tidemark.llm.words import Words, find_words, hash_words, mix, text_slices

BUCKETS = 1 << 16
#: Texts weigh as if they had this many words, so that none is drawn or left for its length.
WEIGHED_WORDS = 50
#: Added to the log weight of toxic texts.
TOXIC_LOG_WEIGHT = -1000.0
#: One toxic word decides about a text, so nearly all labelled texts with it must be toxic.
TOXIC_SHARE = 0.95
#: Least likelihood ratio statistic of a toxic word; chance reaches it once in 20 million words.
LEAST_EVIDENCE = 30.0
_REPEAT = np.uint64(0xA5A5A5A5)


def ngram_buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each word and of each word with the one before it."""
    hashes = hash_words(words)
    before = np.empty_like(hashes)
    before[1:] = hashes[:-1]
    before[words.first[:-1][words.per_text > 0]] = 0
    repeat = hashes == before
    hashes = np.where(repeat, _REPEAT, hashes)
    single = mix(hashes) % np.uint64(BUCKETS)
    pair = mix(hashes * np.uint64(3) + before * np.uint64(5)) % np.uint64(BUCKETS)
    return single.astype(np.int64), np.where(repeat, single, pair).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        good = np.asarray(batch.column(1).fill_null(False).to_numpy(zero_copy_only=False), bool)
        for row, end, data, offsets in text_slices(batch.column(0)):
            words = find_words(data, offsets, punctuation_apart=True)
            both = np.stack(ngram_buckets(words))
            counts[0] += np.bincount(both.ravel(), minlength=BUCKETS)
            counts[1] += np.bincount(both[:, np.repeat(good[row:end], words.per_text)].ravel(), minlength=BUCKETS)
    used = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])], ["bucket", "raw", "good"])


def log_ratios(counted: DataFrame, smoothing: float) -> np.ndarray:
    """Log of good over raw probability per bucket, from ``counted`` (text, good).

    ``smoothing`` observations are added to the good count of each bucket and to what the raw
    corpus lets expect there, so a bucket with little evidence gets a ratio near one.
    """
    raw, good = np.zeros((2, BUCKETS))
    totals = counted.mapInArrow(_count, "bucket long, raw long, good long").groupBy("bucket").agg(F.sum("raw"), F.sum("good"))
    for bucket, n, n_good in totals.collect():  # one row per bucket, BUCKETS at most
        raw[bucket], good[bucket] = n, n_good
    expected = raw * good.sum() / max(1.0, raw.sum())
    return np.log((good + smoothing) / (expected + smoothing))


def _count_texts_with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally = Tally()

    def rows() -> Iterator[pa.RecordBatch]:
        for columns in tally.drain():
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "toxic", "texts"])

    for batch in batches:
        toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for row, end, data, offsets in text_slices(batch.column(0)):
            words = find_words(data, offsets, punctuation_apart=True)
            hashes, text = hash_words(words).view(np.int64), np.repeat(np.arange(row, end), words.per_text)
            order = np.lexsort((text, hashes))
            hashes, text = hashes[order], text[order]
            new = np.ones(len(hashes), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
            tally.add(hashes[new], toxic[text[new]], np.ones(new.sum(), np.int64))
            if tally.full():
                yield from rows()
    yield from rows()


def _places_in(known: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where ``hashes`` has a value of the sorted array ``known``."""
    return np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)


def toxic_words(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the words that tell toxic texts, from ``labelled`` (text, toxic).

    Copies of a toxic text would make all its rare words look toxic.  So words found by the texts
    they come in must also stand out by the different words before their first place in each
    text, which copies share.
    """
    toxic, texts = labelled.agg(F.count_if("toxic"), F.count(F.lit(1))).first()
    if not 0 < toxic < texts:
        return np.zeros(0, np.int64)

    def standing_out(counts: DataFrame) -> np.ndarray:
        share, clean = F.col("toxic") / F.col("n"), F.col("n") - F.col("toxic")
        evidence = F.col("toxic") * F.log(share * (texts / toxic)) + F.when(clean > 0, clean * F.log((1 - share) * (texts / (texts - toxic)))).otherwise(0.0)
        found = counts.where((share >= TOXIC_SHARE) & (2 * evidence >= LEAST_EVIDENCE)).select("word").collect()
        return np.sort(np.array([row["word"] for row in found], np.int64))

    counts = labelled.mapInArrow(_count_texts_with_words, "word long, toxic long, texts long")
    likely = standing_out(counts.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("n")))
    if not len(likely):
        return likely

    def words_before(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for row, end, data, offsets in text_slices(batch.column(0)):
                words = find_words(data, offsets, punctuation_apart=True)
                hashes = hash_words(words).view(np.int64)
                at = _places_in(likely, hashes) if len(hashes) else np.zeros(0, np.int64)
                text = np.repeat(np.arange(row, end), words.per_text)[at]
                first = np.unique(np.stack([text, hashes[at]]), axis=1, return_index=True)[1]
                at, text = at[first], text[first]
                columns = hashes[at], np.r_[0, hashes][at], toxic[text]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "before", "toxic"])

    pairs = labelled.mapInArrow(words_before, "word long, before long, toxic boolean").distinct()
    return standing_out(pairs.groupBy("word").agg(F.count_if("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")))


def _weigher(ratios: np.ndarray, toxic: np.ndarray):
    @F.arrow_udf("double")
    def log_weight(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in texts:
            out = np.zeros(len(column))
            for row, end, data, offsets in text_slices(column):
                words = find_words(data, offsets, punctuation_apart=True)
                single, pair = ngram_buckets(words)
                # Each text is summed by itself, so that its weight is the same to the last digit in any batch.
                some = np.flatnonzero(words.per_text)
                sums = np.zeros(end - row)
                if len(some):
                    sums[some] = np.add.reduceat(ratios[single] + ratios[pair], words.first[some])
                out[row:end] = sums * WEIGHED_WORDS / np.maximum(1, words.per_text)
                if len(toxic) and len(words.starts):
                    found = _places_in(toxic, hash_words(words).view(np.int64))
                    out[row + np.unique(np.searchsorted(words.first, found, side="right") - 1)] += TOXIC_LOG_WEIGHT
            yield pa.array(out)

    return log_weight


def _labelled(docs: DataFrame, labels: DataFrame, id_column: str, bound: int) -> tuple[DataFrame, DataFrame]:
    """All texts with ``good``, whether a label calls them good and not toxic; labelled ones with ``toxic``.

    About ``bound`` labels are used at most, chosen by hash, which also bounds the broadcast.
    """
    share = min(1.0, bound / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(id_column), F.lit(1_000_000)) < int(share * 1_000_000))
    clean = F.max(F.coalesce("toxic", F.lit(0))) == 0
    chosen = chosen.groupBy(F.col(id_column).alias("id")).agg((F.min("quality") == 1).alias("liked"), clean.alias("clean"))
    texts = docs.select(F.col(id_column).alias("id"), "text")
    good = chosen.where("liked and clean").select("id", F.lit(True).alias("good"))
    all_texts = texts.join(F.broadcast(good), "id", "left").select("text", F.coalesce("good", F.lit(False)).alias("good"))
    return all_texts, texts.join(F.broadcast(chosen), "id").select("text", (~F.col("clean")).alias("toxic"))


def resample(
    docs: DataFrame,
    labels: DataFrame,
    size: int | None = None,
    least_log_weight: float = -20.0,
    label_rows: int = 100_000,
    smoothing: float = 10.0,
    seed: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Draw good documents by importance; returns the drawn rows of ``docs`` and all scores.

    ``docs`` needs doc_id and text, ``labels`` doc_id, quality and toxic (0 or 1); other columns
    are carried along or ignored.  The good model learns from about ``label_rows`` labels at most.
    ``size`` documents are drawn; by default as many as have a log weight of at least
    ``least_log_weight``.  The scores hold doc_id, log_weight, draw_key and selected.

    Texts with a word that tells toxic texts are drawn after all others, so by default not at all.

    A null or empty text weighs 1 (log weight 0).  Rows with the same doc_id get the same noise;
    rows that tie at the last place are all drawn.  Without usable labels the ratio is one
    everywhere and the draw is uniform.  An empty table gives empty results.
    """
    all_texts, labelled = _labelled(docs, labels, "doc_id", label_rows)
    weight = _weigher(log_ratios(all_texts, smoothing), toxic_words(labelled))(F.col("text"))
    uniform = (F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noise = -F.log(-F.log(uniform))
    scores = stored(docs.select("doc_id", weight.alias("log_weight"), noise.alias("noise")), "importance")
    key = F.col("log_weight") + F.col("noise")
    if size is None:
        size = scores.where(F.col("log_weight") >= least_log_weight).count()
    last = kth_largest(scores, key, size)
    if last is None:
        last = float("inf") if size < 1 else float("-inf")
    drawn = docs.where(weight + noise >= last)
    return drawn, scores.select("doc_id", "log_weight", key.alias("draw_key"), (key >= last).alias("selected"))


def importance_resampling(spark: SparkSession, tables: str) -> DataFrame:
    """Weight, noisy key and selection of every document of the corpus."""
    return resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))[1]
