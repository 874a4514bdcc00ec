"""Corpus operators on small built rows, each against a plain-Python reading of its rule."""

import hashlib
import os
import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import content_sort, html_text, language, language_model, mixing, packing, quality, simhash, words

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
needs_tokenizer = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no vocabulary files")
COLUMNS = "doc_id long, text string, lang string, source string, run long, sort_key string"
ENGLISH = "the cat and the dog went with this man to that house in the morning and they were there for the day".split()
GERMAN = "der hund und die katze gingen mit dem mann zu dem haus das nicht weit von der stadt ist und waren dort".split()


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, case changes, nulls, empty and very long texts, repeated rows,
    and columns named like those the operators add."""
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices(ENGLISH if i % 2 else GERMAN, k=rng.randint(5, 60))), "en" if i % 2 else "de") for i in range(60)]
    rows += [(100 + i, "A copy that comes Often.", "en") for i in range(80)] + [(300, "a COPY that comes often.", None)]
    rows += [(301, None, "en"), (302, "", None), (303, " \t\n", "de"), (304, "É é É, ÄÖ ß don't 12 İx <|endoftext|>", "de"), (304, "12 !!", None)]
    rows += [(400, " ".join(rng.choices(ENGLISH, k=30_000)), "en"), (None, "no id here", None), (5, rows[5][1], "en"), (401, "one", "en"), (402, "one two", "en")]
    return spark.createDataFrame([(i, t, lang, f"s{(i or 0) % 3}" if (i or 0) % 7 else None, 1, "x") for i, t, lang in rows], COLUMNS).repartition(5).cache()


def texts_of(docs):
    return [(r["doc_id"], (r["text"] or "").encode().lower()) for r in docs.collect()]


def test_words_are_cut_at_ascii_white_space():
    import pyarrow as pa

    texts = ["Ab  ab\tc", None, "", "x y\nz"]
    ((_, _, data, offsets),) = words.text_slices(pa.array(texts))
    found = words.find_words(data, offsets)
    assert [data[a:b].tobytes().decode() for a, b in zip(found.starts, found.ends)] == ["Ab", "ab", "c", "x y", "z"]
    assert found.per_text.tolist() == [3, 0, 0, 2]
    hashes = words.hash_words(found)
    assert hashes[0] == hashes[1] and len(set(hashes.tolist())) == 4


def test_equal_texts_are_grouped_whole(docs):
    groups = {}
    for doc_id, text in texts_of(docs):
        groups.setdefault(text, []).append(doc_id)
    expected = sorted(
        (str(i), max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids
    )
    found = content_sort.group_equal_texts(docs).collect()
    assert sorted((str(r["doc_id"]), r["keep_id"], r["group_size"], r["text_sha256"]) for r in found) == expected
    assert sum(r["kept"] for r in found) == len(groups)
    assert all(r["doc_id"] == r["keep_id"] for r in found if r["kept"])
    kept = content_sort.drop_equal_texts(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert 300 in {r["doc_id"] for r in kept.collect()}


def test_smallest_id_can_stay(docs):
    found = content_sort.group_equal_texts(docs.where("doc_id >= 100 and doc_id <= 300"), keep="smallest").collect()
    assert {r["keep_id"] for r in found} == {100} and [r["doc_id"] for r in found if r["kept"]] == [100]


def plain_fingerprint(text: bytes, size: int) -> int:
    found = text.split()
    shingles = [b" ".join(found[i : i + size]) for i in range(max(1, len(found) - size + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(docs):
    expected = sorted((str(i), plain_fingerprint(text, 3)) for i, text in texts_of(docs))
    found = simhash.simhash_components(docs).collect()
    assert sorted((str(r["doc_id"]), r["fingerprint"] % (1 << 64)) for r in found) == expected
    assert {r["component_id"] for r in found if r["fingerprint"] == 0} == {301}
    kept = simhash.drop_near_duplicates(docs.where("doc_id is not null"))
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["component_id"] for r in found if r["doc_id"] is not None}


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_ball_hashing_loses_no_link(spark, distance):
    rng = random.Random(distance)
    near = [rng.getrandbits(64) for _ in range(12)]
    for _ in range(60):  # chains of fingerprints a few bits apart
        near.append(near[rng.randrange(len(near))] ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    near = sorted({x - (1 << 64) if x >> 63 else x for x in near})
    group = {x: {x} for x in near}
    for a in near:
        for b in near:
            if bin((a ^ b) % (1 << 64)).count("1") <= distance and group[a] is not group[b]:
                group[a] |= group[b]
                for x in group[b]:
                    group[x] = group[a]
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in near], "fingerprint long"), distance)
    component = {r["node"]: r["component"] for r in simhash.connected_components(links).collect()}
    found = {}
    for x in near:
        found.setdefault(component.get(x, x), set()).add(x)
    assert sorted(map(sorted, found.values())) == sorted(map(sorted, {id(g): g for g in group.values()}.values()))


def test_languages_are_told_apart(spark, docs):
    found = {r["doc_id"]: r for r in language.identify_languages(docs, docs.where("doc_id < 40")).collect()}
    assert all(found[i]["lang_pred"] == ("en" if i % 2 else "de") for i in range(40, 60))
    assert [(found[i]["lang_pred"], found[i]["score"]) for i in (301, 302, 303)] == [("und", 0.0)] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values()) and len(found) == docs.select("doc_id").distinct().count()
    nothing = language.identify_languages(docs, docs.where("false"))
    assert {r["lang_pred"] for r in nothing.collect()} == {"und"}


def test_importance_draw_prefers_good_texts(spark):
    rng = random.Random(1)
    # Made-up junk: shouting and tables beside plain sentences.
    rows = [(i, " ".join(rng.choices(ENGLISH, k=40)) if i % 4 else " | ".join(rng.choices(GERMAN, k=40)) + "!!") for i in range(400)]
    table = spark.createDataFrame([*rows, (401, None), (402, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 400, 3)] + [(3, 1, None)], "doc_id long, quality int, toxic int")
    drawn, scores = quality.resample(table, labels)
    ids = {r["doc_id"] for r in drawn.collect()}
    assert {i for i in range(400) if i % 4} <= ids and not ids & {i for i in range(0, 400, 4)}
    assert ids == {r["doc_id"] for r in scores.where("selected").collect()} and scores.count() == 402
    assert quality.resample(table, labels, size=10)[0].count() == 10
    assert quality.resample(table.where("false"), labels)[0].count() == 0


def test_toxic_texts_are_not_drawn(spark):
    rng = random.Random(2)
    # Made-up insults, one in every fifth of otherwise good texts.
    rows = [(i, " ".join([*rng.choices(ENGLISH, k=80), "" if i % 5 else rng.choice(["Moron!", "idiot"]), *rng.choices(ENGLISH, k=80)])) for i in range(400)]
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400) if i % 7], "doc_id long, quality int, toxic int")
    drawn, _ = quality.resample(spark.createDataFrame(rows, "doc_id long, text string"), labels)
    assert {r["doc_id"] for r in drawn.collect()} == {i for i in range(400) if i % 5}


def test_language_model_scores(spark, docs):
    from collections import Counter
    from math import log10

    learn = F.col("doc_id") % 3 != 0
    found = language_model.score_texts(docs.withColumn("learn", learn), "learn").collect()
    tokens = [(i, [*text.split(), None]) for i, text in texts_of(docs)]
    count = Counter(t for i, text in tokens if i is not None and i % 3 for t in text)
    total = sum(count.values())
    room = log10(total + 0.5 * (len(count) + 1))
    expected = sorted((str(i), len(t), sum(count[x] > 0 for x in t), round(sum(log10(count[x] + 0.5) - room for x in t), 4)) for i, t in tokens)
    assert sorted((str(r["doc_id"]), r["n_tokens"], r["n_known"], round(r["base_score"], 4)) for r in found) == expected
    assert {r["train_tokens"] for r in found} == {total}
    held = [r for r in found if r["doc_id"] is not None and r["doc_id"] < 60 and not r["learn"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_rare_words_are_looked_up(spark, docs, monkeypatch):
    whole = language_model.score_texts(docs.withColumn("learn", F.lit(True)), "learn")
    expected = sorted((str(r["doc_id"]), r["n_known"], round(r["base_score"], 4)) for r in whole.collect())
    monkeypatch.setattr(language_model, "HEAD_WORDS", 20)
    joined = language_model.score_texts(docs.withColumn("learn", F.lit(True)), "learn")
    assert sorted((str(r["doc_id"]), r["n_known"], round(r["base_score"], 4)) for r in joined.collect()) == expected


def test_targets_share_out_what_is_over():
    targets = mixing.source_targets({"a": 100, "b": 1000, None: 900}, (5, 2, 1), 1.5, 2.0)
    assert targets["a"] == 200 and sum(targets.values()) == pytest.approx(3000)
    assert targets["b"] == pytest.approx(2 * targets[None]) or targets["b"] == 2000
    assert mixing.source_targets({"a": 0}, (1,), 1.5, 2.0) == {"a": 0}


def test_splitting_tree_keeps_quotas():
    blocks = np.array([7, 0, 120, 33])
    quotas = mixing.split_quotas(blocks, 9, np.random.default_rng(1))
    assert quotas.shape == (4, 9) and (quotas.sum(axis=1) == blocks).all() and np.ptp(quotas.sum(axis=0)) <= 3


def test_mix_meets_its_targets(docs):
    mixed, (size, source_size, target, taken, draws), shards = mixing.mix_sources(docs, (5, 2, 1), shards=4)
    assert shards == 4
    rows = mixed.collect()
    assert len(rows) == docs.count() and rows == mixed.collect()
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r[taken] for r in own) == round(own[0][target])
        assert sum(r[size] for r in own) == own[0][source_size]
    assert all(r[taken] <= 2 * r[size] and r[taken] == sum(d["words"] for d in r[draws]) for r in rows)
    drawn = mixing.mixed_texts(docs, (5, 2, 1), shards=4)
    assert drawn.columns == docs.columns
    assert sum(len((r["text"] or "").encode().split()) for r in drawn.collect()) == sum(r[taken] for r in rows)


@needs_tokenizer
def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    expected = sorted((str(r["doc_id"]), (*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1)) for r in docs.collect())
    pieces = packing.pack_documents(docs, TOKENIZER, length=256).collect()
    sequences, by_doc = {}, {}
    for p in pieces:
        ids = np.frombuffer(p["ids"], "<u4")
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], len(ids)))
        by_doc.setdefault((str(p["doc_id"]), p["doc_tokens"]), []).append((p["start"], tuple(ids.tolist())))
    for laid in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(laid)]).tolist()]
        assert [at for at, _ in sorted(laid)] == ends[:-1]
        assert ends[-1] <= 256 and ends[-1].bit_count() == 1  # full or a power of two: no padding
    assert sum(len(ids) for own in by_doc.values() for _, ids in own) == sum(len(ids) for _, ids in expected)
    once = {k: ids for k, ids in expected if k not in ("5", "304")}
    for (doc_id, total), own in by_doc.items():
        if doc_id in once:
            assert sum((ids for _, ids in sorted(own)), ()) == once[doc_id] and total == len(once[doc_id])


def test_hilbert_curve_is_continuous():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = points[np.argsort(packing.hilbert_index(points, 3))]
    assert sorted(packing.hilbert_index(points, 3).tolist()) == list(range(512))
    assert (np.abs(np.diff(order, axis=0)).sum(axis=1) == 1).all()


# A page made up for the test.
PAGE = """<html><head><title>No</title><script>var a = "</p><article>";</script></head><body><header><a href=/>Home</a></header>
<div class="cookie-notice">We use cookies on this long and winding site, as everyone does, to count our visitors.</div>
<article><header><h1>The &amp; title</h1></header><p>First   <b>bold</b>
 line<!-- no --> &eacute;.</p><aside>Read also this</aside><div class="ad">Buy &lt;now&gt;</div><p>Last.<form><p>Your name</p></form>
<section id="comments"><p>Nice article, I liked all of it very much indeed.</p></section></article><footer><p>&copy; us</p></footer>"""


def test_main_text_of_pages(spark):
    plain = "<body><ul><li><a href=a>One</a><li><a href=b>Two</a></ul><h1>On dogs</h1><p>" + "Dogs bark at night. " * 12 + "<p>" + "Cats do not. " * 15
    rows = [(1, PAGE), (2, None), (3, ""), (4, plain), (5, PAGE[: PAGE.index("line")]), (1, PAGE)]
    found = html_text.extract_pages(spark.createDataFrame([(i, "u", h) for i, h in rows], "page_id long, url string, html string")).collect()
    texts = [r["text"] for r in sorted(found, key=lambda r: r["page_id"])]
    article = "The & title\n\nFirst bold line é.\n\nLast."
    assert texts[:4] == [article, article, "", ""]
    assert texts[4] == "\n\n".join(["On dogs", ("Dogs bark at night. " * 12).strip(), ("Cats do not. " * 15).strip()])
    assert texts[5] == "The & title\n\nFirst bold"


def plain_main_text(page: str) -> list[str]:
    tree, blocks = html_text.learnt_tree(), html_text.page_blocks(page)
    return [b.text for b, f in zip(blocks, html_text.block_features(blocks)) if html_text.is_main(tree, f)]


@pytest.mark.parametrize("kind", ["article", "div"])
def test_short_text_beside_links_is_kept(kind):
    links = "<ul>" + "".join(f"<li><a href=/{i}>Story {i}</a>" for i in range(5)) + "</ul>"
    long = "Dogs bark at night. " * 12
    page = f"{links}<{kind}><h1>Why do dogs bark at night?</h1><p><a href=/ann>Ann Lee</a><p>{long}<p>They sleep by day.</{kind}>{links}"
    found = plain_main_text(page)
    assert [t for t in found if t != "Ann Lee"] == ["Why do dogs bark at night?", long.strip(), "They sleep by day."]


@pytest.mark.parametrize(
    "page",
    [
        "<div class='page with-sidebar'>{article}<div class=sidebar><p>{other}</div></div>",
        "<form id=aspnetForm action=/>{article}<div class=sidebar><p>{other}</div></form>",
        "<main><div id=searchPage>{article}</div><section id=comments><article><p>{other} {other} {other}</article></section></main>",
        "<form><div><h1>On dogs</h1><p>{text}<p>Dogs bark.</div><div class=sidebar><p>{other}</div></form>",
    ],
)
def test_containers_around_the_article_are_layout(page):
    text, other = "Dogs bark at night, and cats do not. " * 4, "Read what we wrote about the many birds of this town. " * 2
    article = f"<article><h1>On dogs</h1><p>{text}<section id=discussion title='Hidden class=ad'><p>Dogs bark.</section><form><p>Your name</form></article>"
    assert plain_main_text(page.format(article=article, text=text, other=other)) == ["On dogs", text.strip(), "Dogs bark."]


@pytest.mark.parametrize("operator", ["groups", "fingerprints", "languages", "scores", "mix", "pieces"])
def test_empty_tables(spark, operator):
    empty = spark.createDataFrame([], COLUMNS)
    result = {
        "groups": lambda: content_sort.group_equal_texts(empty),
        "fingerprints": lambda: simhash.simhash_components(empty),
        "languages": lambda: language.identify_languages(empty, empty),
        "scores": lambda: language_model.score_texts(empty.withColumn("learn", F.lit(True)), "learn"),
        "mix": lambda: mixing.mixed_texts(empty, (5, 2, 1)),
        "pieces": lambda: packing.pack_documents(empty, TOKENIZER),
    }
    if operator == "pieces" and not os.path.exists(TOKENIZER):
        pytest.skip("TOKENIZER_DIR names no vocabulary files")
    assert result[operator]().count() == 0


def test_slices_of_text_stay_small():
    import pyarrow as pa

    # A task's arrays take many times the memory of a slice.
    slices = list(words.text_slices(pa.array(["ab " * 1000] * 500)))
    assert max(len(data) for _, _, data, _ in slices) < 1 << 18
    assert [s[0] for s in slices[1:]] == [s[1] for s in slices[:-1]] and slices[-1][1] == 500
