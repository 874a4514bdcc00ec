"""Broken pages, tight clusters, capitals that change length, and columns named like the operators' own."""

import os
import time

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import ann, html_text, packing, quality

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
# Text made up for the test.
TEXT = "The river rose in spring, and the town moved its boats before the water came over the wall. " * 2


def main_text(page):
    tree, blocks = html_text.learnt_tree(), html_text.page_blocks(page)
    return [b.text for b, f in zip(blocks, html_text.block_features(blocks)) if html_text.is_main(tree, f)]


@pytest.mark.parametrize(
    "part, kept",
    [
        ('<p class="advertisement">Buy shoes now, at half the price.</p>', []),
        ('<ul><li class="share">Share this page</ul>', []),
        ("<p hidden>Nobody reads this.</p>", []),
        ("<p title=don't>It isn't lost.</p><p>It's here too.</p>", ["It isn't lost.", "It's here too."]),
        ("<p>The sum <math><mi>a</mi><mo>+</mo><mi>b</mi></math> is small.</p>", ["The sum a+b is small."]),
        ("<p>One<script>x('</p>')</script> block</p>", ["One block"]),
        ("<ul><li>First<li class=ad>Second<li>Third</ul>", ["First", "Third"]),
    ],
)
def test_parts_of_an_article(part, kept):
    assert main_text(f"<article><h1>On rivers</h1><p>{TEXT}</p>{part}<p>{TEXT}</p></article>") == ["On rivers", TEXT.strip(), *kept, TEXT.strip()]


@pytest.mark.parametrize("piece", ['<p a="', "<p '\" x ", "<div>", "<li><h1>", "<a b=c", "<!--", "<table><tr><td>", "</", "<svg>"])
def test_broken_pages_take_time_in_proportion(piece):
    began = time.time()
    main_text(piece * (400_000 // len(piece)) + "</ul><li>" * 1000)
    assert time.time() - began < 20  # a second or so; with time in the square of the length it takes many minutes


@pytest.mark.parametrize("seed", range(3))
def test_search_reaches_tight_clusters(seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(9, 16))
    vectors = (centres / np.linalg.norm(centres, axis=1)[:, None])[rng.integers(0, 9, 4000)] + 0.01 * rng.normal(size=(4000, 16))
    added = np.sqrt(np.maximum(0, (vectors**2).sum(axis=1).max() - (vectors**2).sum(axis=1)))
    edges = ann.build_graph(np.hstack([vectors, added[:, None]]).astype(np.float32))
    vectors = vectors.astype(np.float32)
    queries = vectors[::20]
    found, _ = ann.beam_search(vectors, edges, ann.start_nodes(4000), queries, ann.BEAM)
    best = np.argsort(-(queries @ vectors.T), axis=1)[:, :20]
    assert np.mean([len(set(f) & set(b)) / 20 for f, b in zip(found.tolist(), best.tolist())]) >= 0.95


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary files")
def test_words_get_the_ids_of_the_whole_text():
    text = "xİ. İ! Ǆ, ßẞ? Straße. ÀÉ; don't İİ.. ŉ. x̂. i̇."
    tokenizer = packing.WordTokenizer(TOKENIZER)
    assert tokenizer.encode(text.encode()).tolist() == tokenizer.tokenizer.encode(text, add_special_tokens=False).ids


def test_importance_draw_with_clashing_columns(spark):
    rows = [(i, "a fine and clean text" if i % 2 else "zz qq zz kk", i, "x", 1, True) for i in range(60)] + [(1, "a fine and clean text", 1, "x", 1, True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, b long, _id string, _good_id long, good boolean")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int")
    drawn, scores = quality.resample(docs, labels, size=10)
    kept = {r["doc_id"] for r in scores.where("selected").collect()}
    assert drawn.columns == docs.columns and {r["doc_id"] for r in drawn.collect()} == kept and len(kept) in (9, 10)


def test_weights_do_not_depend_on_the_texts_before():
    rng = np.random.default_rng(0)
    ratios = rng.normal(size=quality.BUCKETS)
    weigh = quality._weigher(ratios, np.zeros(0, np.int64)).func
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 500, n)) for n in (5, 0, 300, 40, 1)]
    (together,) = weigh(iter([pa.array(texts)]))
    assert together.to_pylist() == [next(weigh(iter([pa.array([t])])))[0].as_py() for t in texts]
