"""Scoring texts with a hashed maximum-entropy language model.

The probability of a word is that of its class after the two words before it, times that of the
word within its class.  The most frequent words are classes of their own, and the others are
classed by their last two bytes.  The class comes from a softmax over the summed weights of
hashed features: the previous class, the pair of previous classes, and the class before the
previous one alone, skipping a word.  Within a class a word counts by its smoothed frequency.
Every word of the training texts is also a feature by itself, with a weight for each class that
was seen after it, so what is learnt about word order grows with the corpus.

Equal contexts are counted together before training, so each gradient step covers every token of
the training texts while the steps read a table whose size is fixed.  The weights of a single
word depend on no other word's, so they need no steps: they are set where their gradient, with
``PRIOR`` tokens that follow the word's class, is zero.  Word frequencies are exact:
those of words that make up a large enough share of the corpus, of which there can't be more than
``HEAD_WORDS``, are sent to every task with their weights, and the others are looked up by a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import Tally, stored
from tidemark.llm.words import Words, find_words, hash_words, text_slices

HEAD_WORDS = 1 << 20
CLASSES = 64  # the end of a text, frequent words, and ENDINGS classes by the last bytes
ENDINGS = 32
FEATURES = 1 << 12
PRIOR = 20.0
END = np.int64(0)


def word_keys(words: Words) -> np.ndarray:
    """A number for each word: a hash whose lowest five bits tell the class by its last bytes."""
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[words.ends - 2], 0).astype(np.int64)
    ending = ((last | 32) * 7 + (before | 32) * 13) % ENDINGS
    return (hash_words(words).view(np.int64) & ~np.int64(ENDINGS - 1)) | ending


def _keys_with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the tokens of each text, its end included, and where each text's begin."""
    first = words.first + np.arange(len(words.first))
    keys = np.full(first[-1], END)
    keys[np.arange(len(words.starts)) + np.repeat(np.arange(len(words.first) - 1), words.per_text)] = word_keys(words)
    return keys, first


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tally = Tally()

    def rows() -> Iterator[pa.RecordBatch]:
        for columns in tally.drain():
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "n", "known"])

    for batch in batches:
        learn = batch.column(1).to_numpy(zero_copy_only=False).astype(np.int64)
        for row, end, data, offsets in text_slices(batch.column(0)):
            keys, first = _keys_with_ends(find_words(data, offsets))
            tally.add(keys, np.ones(len(keys), np.int64), np.repeat(learn[row:end], np.diff(first)))
            if tally.full():
                yield from rows()
    yield from rows()


class Vocabulary(NamedTuple):
    """Frequent words with their counts in the training texts, and the totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    singles: np.ndarray  # words that are classes of their own, sorted
    tokens: int
    distinct: int

    def classes(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.singles, keys), len(self.singles) - 1)
        own = self.singles[at] == keys
        return np.where(keys == END, 0, np.where(own, at + 1, CLASSES - ENDINGS + (keys & (ENDINGS - 1))))


def _vocabulary(counts: DataFrame) -> tuple[Vocabulary, int]:
    """The vocabulary, and how often a word must come in the corpus to be in it."""
    total, tokens, distinct = counts.agg(F.sum("n"), F.sum("known"), F.count_if(F.col("known") > 0)).first()
    least = (total or 0) // HEAD_WORDS + 1
    head = counts.where(F.col("n") >= least).select("word", "known").toPandas().sort_values("word")
    known = head[head["word"] != END].sort_values(["known", "word"], ascending=False)
    singles = np.sort(known["word"].to_numpy()[: CLASSES - ENDINGS - 1])
    singles = singles if len(singles) else np.array([1])  # stands for no word, so that searches work
    return Vocabulary(head["word"].to_numpy(), head["known"].to_numpy(), singles, tokens or 0, distinct or 0), least


def _contexts(classes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The classes of the two tokens before each one, as one number; 0 stands before a text."""
    one, two = np.r_[0, classes[:-1]], np.r_[0, 0, classes[:-2]][: len(classes)]
    starts = first[:-1]
    one[starts] = two[starts] = 0
    second = starts + 1
    two[second[second < first[1:]]] = 0
    return two * CLASSES + one


def _feature_rows() -> np.ndarray:
    """The hashed features of every context."""
    context = np.arange(CLASSES * CLASSES)
    one, two = context % CLASSES, context // CLASSES
    return np.stack([(kind * 2654435761 + value * 40503) % 4294967291 % FEATURES for kind, value in enumerate((one, two, context), 1)], axis=1)


def _probabilities(weights: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Class probabilities in each context; the last row of the weights is for all contexts."""
    scores = weights[_feature_rows()[contexts]].sum(axis=1) + weights[-1]
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def train_classes(cells: DataFrame, rounds: int = 8, tasks: int = 4) -> np.ndarray:
    """Feature weights from ``cells`` (context, class, n), by gradient steps summed over tasks.

    A step divides each weight's gradient by its expected count, and by three as three features
    share a context.
    """
    cells = cells.repartition(tasks, "context")
    weights = np.zeros((FEATURES + 1, CLASSES))
    sums = dict(cells.groupBy("class").agg(F.sum("n")).collect())
    total = sum(sums.values())
    if not total:
        return weights
    weights[-1] = np.log([(sums.get(c, 0) + 0.5) / (total + 0.5 * CLASSES) for c in range(CLASSES)])
    for _ in range(rounds):

        def gradient(batches: Iterator[pa.RecordBatch], weights: np.ndarray = weights.astype(np.float32)) -> Iterator[pa.RecordBatch]:
            seen = np.zeros((CLASSES * CLASSES, CLASSES))
            for batch in batches:
                context, klass, n = (c.to_numpy() for c in batch.columns)
                np.add.at(seen, (context, klass), n)
            used = np.flatnonzero(seen.any(axis=1))
            expected = seen[used].sum(axis=1, keepdims=True) * _probabilities(weights, used)
            sums = np.zeros((2, *weights.shape))
            for feature in _feature_rows()[used].T:
                np.add.at(sums[0], feature, seen[used] - expected)
                np.add.at(sums[1], feature, expected)
            yield pa.RecordBatch.from_arrays([pa.array([sums.astype(np.float32).tobytes()], pa.binary())], ["sums"])

        parts = cells.mapInArrow(gradient, "sums binary").toLocalIterator()  # one row per task
        missed, expected = sum(np.frombuffer(p[0], np.float32).astype(float) for p in parts).reshape(2, *weights.shape)
        weights = weights + np.clip(missed / (expected + 5), -1, 3) / 3
    return weights


def _count_followers(vocabulary: Broadcast[Vocabulary]):
    """How often each class comes after each word; a cell is a word's stem plus the class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                keys, _ = _keys_with_ends(find_words(data, offsets))
                word = keys[:-1] != END  # what comes after an end is another text
                tally.add((keys[:-1] & ~np.int64(CLASSES - 1) | vocabulary.value.classes(keys[1:]))[word])
            if tally.full():
                yield from (pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "n"]) for columns in tally.drain())
        yield from (pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["cell", "n"]) for columns in tally.drain())

    return count


def _usual_followers(cells: DataFrame) -> np.ndarray:
    """The share of each class (columns) among the tokens that come after a class (rows)."""
    seen = np.zeros((CLASSES, CLASSES))
    for one, klass, n in cells.groupBy(F.col("context") % CLASSES, "class").agg(F.sum("n")).collect():
        seen[one, klass] = n
    overall = (seen.sum(axis=0) + 0.5) / (seen.sum() + 0.5 * CLASSES)
    return (seen + overall) / (seen.sum(axis=1, keepdims=True) + 1)


def _gain(probabilities: np.ndarray, contexts: np.ndarray, classes: np.ndarray, lifts: np.ndarray) -> np.ndarray:
    """What the word before adds to the log10 probability of each token's class.

    ``lifts`` holds, for each token and class, the factor less one by which that word raises it.
    """
    all_classes = np.einsum("ij,ij->i", probabilities[contexts], lifts)
    return np.log10(1 + lifts[np.arange(len(classes)), classes]) - np.log10(1 + all_classes)


def score_texts(docs: DataFrame, learn: str) -> DataFrame:
    """Log10 probabilities of whole texts under the model and under plain word frequencies.

    ``docs`` needs doc_id, text and the boolean column ``learn``, which tells the texts to learn
    from.  Words are runs of characters other than ASCII white space, with A-Z lower-cased; each
    text ends with an end token.  Returned per row: doc_id, the ``learn`` column, n_tokens, n_known
    (tokens seen in training), train_tokens, base_score and score.

    A null text is empty and has the end token only.  Repeated rows get a row each and other
    columns are ignored.  With nothing to learn from, all words are unknown and equally likely.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias(learn))
    counts = docs.select("text", learn).mapInArrow(_count_words, "word long, n long, known long")
    counts = stored(counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("known").alias("known")), "word-counts")
    vocabulary, least = _vocabulary(counts)
    shared = spark.sparkContext.broadcast(vocabulary)

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(CLASSES**3, np.int64)
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                keys, first = _keys_with_ends(find_words(data, offsets))
                classes = shared.value.classes(keys)
                cells += np.bincount(_contexts(classes, first) * CLASSES + classes, minlength=len(cells))
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used // CLASSES), pa.array(used % CLASSES), pa.array(cells[used])], ["context", "class", "n"])

    texts = docs.where(learn).select("text")
    cells = texts.mapInArrow(count_contexts, "context long, class long, n long").groupBy("context", "class")
    cells = stored(cells.agg(F.sum("n").alias("n")), "class-contexts")
    weights = train_classes(cells)
    probabilities = _probabilities(weights, np.arange(CLASSES * CLASSES))
    usual = PRIOR * _usual_followers(cells)

    # A stem is a word's key without the bits that tell its class: they make room for a follower's.
    stem = F.col("word").bitwiseAND(F.lit(-CLASSES))
    followers = texts.mapInArrow(_count_followers(shared), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    followers = stored(followers.select(F.col("cell").bitwiseAND(F.lit(-CLASSES)).alias("stem"), F.col("cell").bitwiseAND(CLASSES - 1).cast("int").alias("class"), "n"), "followers")
    frequent = F.broadcast(counts.where(F.col("n") >= least).select(stem.alias("stem")))  # at most HEAD_WORDS
    stems, classes, n = (c.to_numpy() for c in followers.join(frequent, "stem", "left_semi").toArrow().columns)
    lifts = np.zeros((len(vocabulary.words) + 1, CLASSES), np.float32)  # the last row is for words looked up later
    at = np.searchsorted(vocabulary.words & -CLASSES, stems)
    lifts[at, classes] = n / usual[vocabulary.classes(vocabulary.words)[at], classes]
    del stems, classes, n, at

    # Each class keeps room for one unknown word, as the plain frequencies do for all words.
    single = F.array_position(F.array(*[F.lit(int(w)) for w in vocabulary.singles]), F.col("word"))
    klass = F.when(F.col("word") == int(END), 0).when(single > 0, single).otherwise(CLASSES - ENDINGS + F.col("word").bitwiseAND(ENDINGS - 1))
    room = np.full(CLASSES, 0.5)
    for number, n, distinct in counts.groupBy(klass).agg(F.sum("known"), F.count_if(F.col("known") > 0)).collect():
        room[number] = n + 0.5 * (distinct + 1)
    table = np.log10(probabilities) - np.log10(room)
    model = spark.sparkContext.broadcast((table.ravel(), probabilities.astype(np.float32), lifts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, known = shared.value.words, shared.value.counts
        table, probabilities, lifts = model.value
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                keys, first = _keys_with_ends(find_words(data, offsets))
                classes = shared.value.classes(keys)
                at = np.minimum(np.searchsorted(words, keys), len(words) - 1)
                head = words[at] == keys
                count = np.where(head, known[at], 0)
                contexts = _contexts(classes, first)
                before = np.r_[-1, np.where(head, at, -1)[:-1]]
                before[first[:-1]] = -1
                order = table[contexts * CLASSES + classes] + _gain(probabilities, contexts, classes, lifts[before])
                per_token = np.stack([order, np.where(head, np.log10(count + 0.5), 0), count > 0])
                sums = np.add.reduceat(per_token, first[:-1], axis=1)
                rare = np.r_[0, np.cumsum(~head)][first].astype(np.int32)
                columns = [batch.column(0).slice(row, end - row), batch.column(2).slice(row, end - row), pa.array(np.diff(first)), *map(pa.array, sums)]
                follower = np.r_[contexts[1:] * CLASSES + classes[1:], 0].astype(np.int32)
                looked_up = pa.StructArray.from_arrays([pa.array(keys[~head]), pa.array(follower[~head])], ["word", "follower"])
                columns.append(pa.ListArray.from_arrays(pa.array(rare), looked_up))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "learn", "n_tokens", "model", "counts", "known", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.mapInArrow(score, f"doc_id {kind}, learn boolean, n_tokens long, model double, counts double, known double, rare array<struct<word:long,follower:int>>")
    scored = stored(scored.withColumn("row", F.monotonically_increasing_id()), "scored-texts")

    def rare_gain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            follower, after = batch.column(2).to_numpy(), batch.column(3)
            contexts, classes = np.divmod(follower, CLASSES)
            token = np.repeat(np.arange(len(after)), pc.fill_null(pc.list_value_length(after), 0))
            klass, n = (c.to_numpy(zero_copy_only=False) for c in after.flatten().flatten())
            lifts = np.zeros((len(after), CLASSES), np.float32)
            lifts[token, klass] = n / usual[contexts[token] % CLASSES, klass]
            gain = _gain(model.value[1], contexts, classes, lifts).astype(float)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(gain)], ["row", "known", "gain"])

    after = followers.join(frequent, "stem", "left_anti").groupBy("stem").agg(F.collect_list(F.struct("class", "n")).alias("after"))
    looked_up = counts.where(F.col("n") < least).select(stem.alias("stem"), F.col("word").alias("counted"), "known").join(after, "stem", "left")
    rare = scored.select("row", F.inline("rare")).withColumn("stem", stem).join(looked_up, "stem").where("word = counted")
    rare = rare.select("row", "known", "follower", "after").mapInArrow(rare_gain, "row long, known long, gain double")
    rare = rare.groupBy("row").agg(
        F.sum(F.log10(F.col("known") + 0.5)).alias("rare_counts"), F.count_if(F.col("known") > 0).alias("rare_known"), F.sum("gain").alias("rare_gain")
    )
    all_scored = scored.drop("rare").join(rare, "row", "left")
    logs = F.col("counts") + F.coalesce("rare_counts", F.lit(0.0))
    return all_scored.select(
        "doc_id",
        F.col("learn").alias(learn),
        "n_tokens",
        (F.col("known").cast("long") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))).alias("base_score"),
        (logs + F.col("model") + F.coalesce("rare_gain", F.lit(0.0))).alias("score"),
    )


def language_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of every document; a fifth of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text", (~held_out).alias("learn"))
    scores = score_texts(docs, "learn")
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), *scores.columns[2:])
