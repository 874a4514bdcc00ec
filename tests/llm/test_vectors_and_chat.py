"""Nearest neighbours against brute force, and chat formatting as an exact round trip."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm import ann, chat


@pytest.mark.parametrize("shard_vectors", [10_000, 900])
def test_neighbours_against_brute_force(spark, shard_vectors):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16))
    vectors = (centres[rng.integers(0, 20, 2500)] + rng.normal(size=(2500, 16))).astype(np.float32) * rng.uniform(0.5, 2, (2500, 1)).astype(np.float32)
    vectors[100:160] = vectors[100]  # copies, more than a result holds
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9020, [0.0] * 16), (9040, [float("nan")] * 16), (9060, [1.0, None] * 8), (9080, [1.0]), (None, vectors[0].tolist()), rows[40]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {}
    for r in ann.nearest_neighbours(table, table.where("vec_id % 20 = 0"), k=20, shard_vectors=shard_vectors).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 2500, 20))
    exact = vectors.astype(float)
    hits = 0
    for query, near in found.items():
        scores = exact @ exact[query]
        best = [i for i in np.lexsort((np.arange(2500), -scores)).tolist() if i != query][:20]
        hits += len(set(best) & {i for i, _ in near})
        assert len(near) == 20 and near == sorted(near, key=lambda x: (-x[1], x[0]))
        assert all(s == pytest.approx(scores[i], rel=1e-12) for i, s in near)
    assert hits / (20 * len(found)) >= 0.95


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 1.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<double>")
    found = ann.nearest_neighbours(table, table.where("vec_id = 0"))
    assert [(r["rank"], r["vec_id"], r["score"]) for r in found.orderBy("rank").collect()] == [(1, 2, 1.0), (2, 1, 0.5)]
    assert ann.nearest_neighbours(table.where("false"), table.where("false")).count() == 0


@given(st.lists(st.sampled_from(["<", "\\", "/", "turn", "part", " image 0>", ">", "</turn>\n", "<turn user>", "x", "\n"])).map("".join))
def test_escaping_is_reversible(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert "</turn" not in escaped and "<turn" not in escaped and "<part" not in escaped


def test_typed_parts(spark):
    # A conversation made up for the test.
    parts = [
        {"kind": "text", "text": "See </turn> ", "reference": None, "units": None},
        {"kind": "image", "text": None, "reference": "a.png", "units": 4.0},
        {"kind": "text", "text": " and <part", "reference": None, "units": None},
        {"kind": "text", "text": " image 1>", "reference": None, "units": None},
        {"kind": "audio", "text": None, "reference": "b.wav", "units": 2.5},
        {"kind": "document", "text": None, "reference": "c.pdf", "units": None},
    ]
    rows = [(1, 0, "user", parts), (1, 1, "assistant", parts[:1]), (2, 0, None, None)]
    messages = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts array<{chat.PART}>")
    user, assistant, nobody = chat.format_messages(messages).orderBy("conv_id", "turn").collect()
    assert user["formatted"] == "<turn user>See <\\/turn> <part image 0> and <\\part image 1><part audio 1><part document 2></turn>\n"
    assert [(a["kind"], a["reference"], a["tokens"]) for a in user["attachments"]] == [("image", "a.png", 1024), ("audio", "b.wav", 63), ("document", "c.pdf", 800)]
    assert chat.read_text(user["formatted"][len("<turn user>") : -len("</turn>\n")]) == "See </turn>  and <part image 1>"
    assert (user["loss_start"], user["loss_end"]) == (0, 0)
    assert assistant["formatted"][assistant["loss_start"] : assistant["loss_end"]] == "See <\\/turn> "
    assert nobody["formatted"] == "<turn ></turn>\n"
    digests = {r["conv_id"]: r for r in chat.conversation_digests(chat.format_messages(messages)).collect()}
    assert digests[1]["n_turns"] == 2 and digests[1]["loss_chars"] == len("See </turn> ") and digests[2]["loss_chars"] == 0
