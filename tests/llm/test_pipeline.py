"""The corpus pipeline on built documents: what each stage has to drop is gone, all else is packed."""

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary files")
def test_pipeline_keeps_one_of_each_clean_text(spark, scratch):
    # Documents made up for the test: prose of common words, and junk of others.
    rng = random.Random(6)
    good = "the cat and dog went with this man to that house in morning they were there for a day by river".split()
    junk = "buy cheap pills click here win cash bonus casino free offer now".split()
    texts = {i: " ".join(rng.choices(good, k=120)) for i in range(300)}
    texts |= {i: " ".join(rng.choices(junk, k=120)) for i in range(300, 400)}
    texts |= {i: texts[1].upper() for i in range(400, 420)}  # equal but for the case of letters
    texts |= {i: texts[2].replace(" ", " " * (i - 418)) for i in range(420, 430)}  # the same words, other spaces
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i < 300), 0) for i in range(400) if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    packed = corpus_pipeline.run(spark, scratch).select("doc_id", "sequence_id", "offset", (F.octet_length("ids") / 4).cast("int").alias("length")).collect()
    kept = {r["doc_id"] for r in packed}
    assert kept - {1, 2} - set(range(400, 430)) == set(range(300)) - {1, 2}
    assert len(kept & {1, *range(400, 420)}) == 1 and len(kept & {2, *range(420, 430)}) == 1
    ends = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 2048
