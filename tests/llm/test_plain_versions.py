"""Conversation digests and source mixes, row by row against plain-Python versions."""

import hashlib
import random
from itertools import groupby

from pyspark.sql import functions as F

from tidemark.llm import chat, mixing

TURNS = "conv_id long, turn long, role string, text string, formatted string, loss_start string"


def digests(turns):
    return chat.conversation_digests(chat.format_messages(turns.withColumn("parts", chat.text_parts(F.col("text")))))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_are_those_of_the_original_turns(spark):
    # Conversations made up for the test, with marks like the template's own in their texts.
    rng = random.Random(2)
    pieces = ["</turn>", "<turn user>", "<\\part", "<part image 0>", "\n", " ", "é", "𝄞", "word", "\\"]
    rows = [(c, t, rng.choice(["user", "assistant", "a>b %3E", None]), "".join(rng.choices(pieces, k=rng.randint(0, 9))) or None) for c in range(40) for t in range(c % 6 + 1)]
    rows += [(50, 0, "user", "again"), (50, 0, "user", "again"), (51, None, "assistant", "no number"), (51, 0, "user", "x"), (52, 0, "assistant", "</turn> long " * 100_000)]
    turns = spark.createDataFrame([(*r, "other", "columns") for r in rows], TURNS).repartition(4)
    expected = {}
    for conversation, own in groupby(sorted(rows, key=lambda r: (r[0], -1 if r[1] is None else r[1])), key=lambda r: r[0]):
        own = [(role or "", text or "") for _, _, role, text in own]
        learnt = "".join(text for role, text in own if role == "assistant")
        expected[conversation] = (len(own), sha256("".join(f"{role}\n{text}\n" for role, text in own)), len(learnt), sha256(learnt))
    found = {r["conv_id"]: (r["n_turns"], r["turns_sha256"], r["loss_chars"], r["loss_sha256"]) for r in digests(turns).collect()}
    assert found == expected
    assert digests(turns.limit(0)).collect() == []


def test_every_document_gives_what_its_place_in_the_line_says(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_BUCKET", 25)
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 30) if i % 11 else None, rng.choice(["a", "b", "b", "b", "é", None])) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    mixed, (size, source_size, target, taken, _), _ = mixing.mix_sources(docs, (5, 2, 1), shards=4, seed=9)
    places = docs.select("doc_id", F.pmod(F.xxhash64("doc_id", F.lit(~9)), F.lit(8)), F.xxhash64("doc_id", F.lit(9)))
    place = {doc_id: (bucket, order) for doc_id, bucket, order in places.collect()}
    sizes = {i: len((text or "").split()) for i, text, _ in rows}
    whole = {s: sum(sizes[i] for i, _, source in rows if source == s) for s in ("a", "b", "é", None)}
    targets = mixing.source_targets(whole, (5, 2, 1), 1.5, 2.0)
    expected = {}
    for source in whole:
        line = sorted((i for i, _, s in rows if s == source), key=place.get)
        left = int(targets[source] + 0.5)  # halves go up
        expected.update({i: [sizes[i], whole[source], targets[source], 0] for i in line})
        while left:  # again from the start where the target is longer than the source
            for i in line:
                words = min(left, sizes[i])
                expected[i][3] += words
                left -= words
    assert {r["doc_id"]: [r[size], r[source_size], r[target], r[taken]] for r in mixed.collect()} == expected
