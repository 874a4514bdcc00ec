"""Language identification with rank-order profiles.

A language's profile lists its most frequent n-grams of one to three letters in order.  A text
gets the language whose profile has the text's own most frequent n-grams at the nearest ranks:
the distance adds up how far each n-gram is out of place, and a missing one counts as the whole
profile length.  Letters are compared in lower case; everything else counts as a word break.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import Tally
from tidemark.llm.words import text_slices

UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """N-grams of each text as numbers (21 bits a letter), and where each text's begin."""
    padded = [f" {t.lower()} " for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text = np.repeat(np.arange(len(texts)), [len(t) for t in padded])
    letter = _letters()[codes]
    keep = letter.copy()  # of several breaks in a row, the first stays
    keep[1:] |= letter[:-1]
    keep[np.searchsorted(text, np.arange(len(texts)))] = True
    codes = np.where(letter, codes, 32)[keep].astype(np.int64)
    codes, text, letter = np.r_[codes, 0, 0], np.r_[text[keep], -1, -1], letter[keep]
    pair, triple = text[1:-1] == text[:-2], text[2:] == text[:-2]
    a, b, c = codes[:-2], codes[1:-1], codes[2:]
    grams = np.concatenate([a[letter], (a << 21 | b)[pair], (a << 42 | b << 21 | c)[triple]])
    owner = np.concatenate([text[:-2][letter], text[:-2][pair], text[:-2][triple]])
    order = np.argsort(owner, kind="stable")
    return grams[order], np.searchsorted(owner[order], np.arange(len(texts) + 1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tallies: dict[str, Tally] = defaultdict(lambda: Tally(1 << 18))

    def rows(language: str) -> Iterator[pa.RecordBatch]:
        for grams, counts in tallies[language].drain():
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], ["lang", "gram", "n"])

    for batch in batches:
        languages = np.array(batch.column(1).to_pylist(), object)
        for row, end, _, _ in text_slices(batch.column(0)):
            texts = batch.column(0).slice(row, end - row).to_pylist()
            for language in set(languages[row:end]):
                grams, _ = _ngrams([t for t, x in zip(texts, languages[row:end]) if x == language])
                tallies[language].add(grams)
                if tallies[language].full():
                    yield from rows(language)
    for language in list(tallies):
        yield from rows(language)


def learn_profiles(labelled: DataFrame, length: int = 400, max_languages: int = 2000) -> dict[str, list[int]]:
    """Each language's ``length`` most frequent n-grams, from ``labelled`` (text, lang).

    Every labelled text counts.  N-grams that are equally frequent keep a fixed order.  More than
    ``max_languages`` different labels raise an error: the column then holds something else, and
    the profiles would no longer be small.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    counts = known.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= length)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "rank").limit(length * max_languages + 1).toLocalIterator():
        profiles.setdefault(row["lang"], []).append(row["gram"])
        if len(profiles) > max_languages:
            raise ValueError(f"lang holds more than {max_languages} different values")
    return profiles


def identifier(profiles: dict[str, list[int]], length: int = 400):
    """A column function: text to (lang_pred, score)."""
    languages = sorted(profiles)
    grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
    ranks = np.full((len(grams) + 1, len(languages)), length, np.int32)  # the last row: in no profile
    for i, language in enumerate(languages):
        ranks[np.searchsorted(grams, profiles[language]), i] = np.arange(len(profiles[language]))

    def identify(text_grams: np.ndarray) -> tuple[str, float]:
        if not len(text_grams) or not languages:
            return UNKNOWN, 0.0
        found, counts = np.unique(text_grams, return_counts=True)
        top = found[np.argsort(-counts, kind="stable")[:length]]
        at = np.minimum(np.searchsorted(grams, top), len(grams) - 1)
        at[grams[at] != top] = len(grams)
        missing = ranks[at] == length
        distance = np.where(missing, length, np.abs(ranks[at] - np.arange(len(top))[:, None])).sum(axis=0)
        best = int(np.argmin(distance))
        return languages[best], 1.0 - float(distance[best]) / (length * len(top))

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify_texts(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = []
            for row, end, _, _ in text_slices(column):
                texts = [t or "" for t in column.slice(row, end - row).to_pylist()]
                text_grams, first = _ngrams(texts)
                found += [identify(text_grams[first[i] : first[i + 1]]) for i in range(len(texts))]
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang_pred", "score"])

    return identify_texts


def identify_languages(docs: DataFrame, labelled: DataFrame, length: int = 400) -> DataFrame:
    """Columns doc_id, lang_pred and score (0 to 1, higher is nearer) for every row of ``docs``.

    Profiles are learnt from ``labelled`` (text, lang); rows without text or lang are passed over.
    A null text, one without a letter, or an empty ``labelled`` gives the language ``und`` with
    score 0.  Of equally near languages the first by name is taken.  Repeated rows get a row each,
    and other columns are ignored.
    """
    identify = identifier(learn_profiles(labelled, length), length)
    return docs.select("doc_id", identify("text").alias("found")).select("doc_id", "found.lang_pred", "found.score")


def language_id(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify_languages(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
