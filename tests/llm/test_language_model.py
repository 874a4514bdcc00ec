"""The language model's scores against a plain-Python reading of its formula."""

import random
from collections import Counter
from math import exp, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language_model as model
from tidemark.llm.words import find_words, text_slices


def text_keys(text):
    """Keys of a text's words and its end."""
    ((_, _, data, offsets),) = text_slices(pa.array([text or ""]))
    return [*model.word_keys(find_words(data, offsets)).tolist(), 0]


def plain_scores(texts, learnt, weights, head_words):
    """Log10 probability of each text, token by token, given the trained weights of the classes."""
    keys = [text_keys(t) for t in texts]
    count = Counter(k for t, learn in zip(keys, learnt) if learn for k in t)
    everywhere = Counter(k for t in keys for k in t)
    least = sum(everywhere.values()) // head_words + 1
    own = sorted(sorted((k for k in count if k and everywhere[k] >= least), key=lambda k: (-count[k], -k))[: model.CLASSES - model.ENDINGS - 1])

    def class_of(key):
        return 0 if key == 0 else own.index(key) + 1 if key in own else model.CLASSES - model.ENDINGS + key % model.ENDINGS

    def tokens(text):
        for i, key in enumerate(text):
            one, two = (text[i - back] if i >= back else 0 for back in (1, 2))
            yield one, class_of(one), class_of(two), key, class_of(key)

    classes = range(model.CLASSES)
    after_word, after_class = Counter(), Counter()
    for text, learn in zip(keys, learnt):
        for word, one, _, _, klass in tokens(text) if learn else ():
            after_word[word, klass] += 1
            after_class[one, klass] += 1
    total = sum(after_class.values())
    overall = [(sum(after_class[one, c] for one in classes) + 0.5) / (total + 0.5 * model.CLASSES) for c in classes]
    seen = [sum(after_class[one, c] for c in classes) for one in classes]
    room = [0.5 + sum(n + 0.5 for k, n in count.items() if class_of(k) == c) for c in classes]
    features, out = model._feature_rows(), []
    for text in keys:
        score = 0.0
        for word, one, two, key, klass in tokens(text):
            odds = [exp(x) for x in weights[features[two * model.CLASSES + one]].sum(axis=0) + weights[-1]]
            if word:  # each class by how often it came after this very word
                usual = [model.PRIOR * (after_class[one, c] + overall[c]) / (seen[one] + 1) for c in classes]
                odds = [o * (1 + after_word[word, c] / usual[c]) for c, o in enumerate(odds)]
            score += log10(odds[klass] / sum(odds)) + log10((count[key] + 0.5) / room[klass])
        out.append(score)
    return out


@pytest.mark.parametrize("head_words", [1 << 20, 20])
def test_scores_equal_the_formula(spark, monkeypatch, head_words):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(90)]
    texts = [" ".join(rng.choices(words, weights=[1 / (i + 1) for i in range(90)], k=rng.randint(0, 40))) for _ in range(60)] + [None, "unseen", "w1"]
    learnt = [i % 4 != 0 for i in range(len(texts))]
    trained, train = [], model.train_classes
    monkeypatch.setattr(model, "HEAD_WORDS", head_words)
    monkeypatch.setattr(model, "train_classes", lambda cells: trained.append(train(cells)) or trained[0])
    docs = spark.createDataFrame(list(zip(range(len(texts)), texts, learnt)), "doc_id long, text string, learn boolean").repartition(3)
    found = [r["score"] for r in model.score_texts(docs, "learn").orderBy("doc_id").collect()]
    assert found == pytest.approx(plain_scores(texts, learnt, trained[0], head_words), abs=1e-3)


def test_the_word_before_counts(spark):
    """Made-up pairs: words of one class differ in what follows them, which classes can't tell."""
    pairs = [f"{'abcdefgh'[i % 8]}{i}xx {'yes' if i % 2 else 'no'}" for i in range(60)]
    rng = random.Random(1)
    texts = [" ".join(rng.choices(pairs, k=50)) for _ in range(200)] + [pairs[1], pairs[1].replace("yes", "no")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("learn", F.col("doc_id") < 200)
    right, wrong = [r["score"] for r in model.score_texts(docs, "learn").where("doc_id >= 200").orderBy("doc_id").collect()]
    assert np.isfinite([right, wrong]).all() and right > wrong + 0.5
