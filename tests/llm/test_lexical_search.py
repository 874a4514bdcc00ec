"""Ranked search against a plain-Python version that scores every document."""

import math
import random
import re
from collections import Counter

import pytest

from tidemark.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = [f"w{i}" for i in range(40)] + ["Über", "x9", "naïve", "日本"]


def terms(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def expected(docs, items, k):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    documents, length = sum(1 for _, c in counted if c), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item_id, text in set(items):
        scored = []
        for doc_id, count in counted:
            m = 75 + (25 * sum(count.values()) * documents) // length if length else 0
            score = 0
            for t in terms(text):
                w = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1)))
                score += w * (1_000_000_000 * count[t] // (1000 * count[t] + 12 * m)) if count[t] else 0
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, rank, None if no_id else doc_id, -score) for rank, (score, no_id, doc_id) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("cells, block", [(1 << 20, 4_000_000), (500, 100)])
def test_search_equals_scoring_every_document(spark, monkeypatch, cells, block):
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    monkeypatch.setattr(lexical_search, "QUERY_BLOCK_CHARS", block)
    rng = random.Random(5)
    weights = [1 / (i + 1) for i in range(len(WORDS))]
    docs = [(i, rng.choice(" .,-_").join(rng.choices(WORDS, weights, k=rng.randint(1, 80)))) for i in range(400)]
    docs += [(1000 + i, "w3 w5 w39 copy") for i in range(50)] + [(2000, None), (2001, ""), (2002, "?! ..."), (None, "w39 w38"), docs[7], docs[7]]
    docs += [(3000, " ".join(rng.choices(WORDS, k=50_000)))]
    items = [(i, " ".join(rng.choices(WORDS, k=rng.randint(1, 30)))) for i in range(20)]
    items += [(100, "w3 W5, w39 w39!"), (101, None), (102, "-"), (103, "unknown"), (None, "w38"), items[0], (1, "w39 copy")]
    table = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, rank int, item_id string").repartition(6)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, score int")
    found = lexical_search.search(table, asked, k=20)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(docs, items, 20)


def test_nothing_to_search(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some")], "item_id long, text string")
    assert lexical_search.search(docs.limit(0), items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0
    assert [tuple(r) for r in lexical_search.search(docs, items).collect()][0][:3] == (1, 1, 1)
