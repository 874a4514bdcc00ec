"""Prepares a corpus of documents for training: selects, deduplicates, mixes and packs it.

Each stage works on all rows that the one before kept.  Stages but the last return the columns
of the documents table; the last returns the packed sequences' pieces with their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import content_sort, mixing, packing, quality, simhash
from tidemark.llm.tables import stored, use_short_batches


def select_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents drawn by importance; those unlike the texts labelled good go."""
    use_short_batches(spark)
    return quality.resample(docs, spark.read.parquet(f"{tables}/labels.parquet"))[0]


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of equal texts."""
    use_short_batches(spark)
    return content_sort.drop_equal_texts(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose fingerprints are at most two bits apart in steps."""
    use_short_batches(spark)
    return simhash.drop_near_duplicates(docs, words=3, distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """A mix of one and a half times the words that are left, weighing sources 5, 2, 1 in turn."""
    use_short_batches(spark)
    return mixing.mixed_texts(docs, weights=(5, 2, 1))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of the mix in sequences of 2048."""
    use_short_batches(spark)
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", select_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name)
    return docs
