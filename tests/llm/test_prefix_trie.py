"""The trie against a plain-Python version that lists every prefix of every conversation."""

import hashlib
import random
from collections import defaultdict

from tidemark.llm import prefix_trie

COLUMNS = "conv_id long, turn long, role string, text string, depth int, path string"


def expected(conversations):
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[turns].append(conv_id)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].add(conv_id)
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        children = [x for x in below if len(x) == len(node) + 1]
        leaves = [x for x in below if not any(len(y) > len(x) and y[: len(x)] == x for y in below)]
        saved = sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below if x)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children), len(leaves), saved, digest))
    return sorted(out, key=repr)


def test_trie_equals_listing_all_prefixes(spark):
    # Made-up conversations: chains of few different turns, so that many begin alike.
    rng = random.Random(2)
    rows, conversations = [], {}
    for conv_id in [*range(-20, 60), *range(9000, 20_000, 100)]:
        turns = [(rng.choice(["user", "assistant", None]), rng.choice(["a", "é b", "", None])) for _ in range(rng.randint(1, 6))]
        if conv_id >= 9000:
            turns = [("user", "hello"), ("assistant", "hello " * 50)]
        numbers = sorted(rng.sample(range(50), len(turns)))
        if conv_id % 3 == 0:
            numbers[0] = None
        rows += [(conv_id, n, role, text, 1, "x") for n, (role, text) in zip(numbers, turns)]
        conversations[conv_id] = tuple((role or "", text or "") for role, text in turns)
    rows.append((None, 1, "user", "nobody's turn", 1, "x"))
    # Long ones: alone, in copies, beside one that ends where they go on, and apart only late.
    long = [("user", f"turn {i}") for i in range(40)]
    other = [("assistant", "hm")] * 9
    for conv_id, turns in {80: other + long, 81: other + long, 82: other, 83: other[:8], 84: long[:20] + [("user", "no")], 85: long, 86: long[1:], 87: long[1:17]}.items():
        rows += [(conv_id, n, role, text, 1, "x") for n, (role, text) in enumerate(turns)]
        conversations[conv_id] = tuple(turns)
    conversations |= {70: (), 71: ()}
    table = spark.createDataFrame(rows, COLUMNS).repartition(5)
    turnless = spark.createDataFrame([(70,), (71,), (5,)], "conv_id long")
    found = prefix_trie.prefix_trie(table, turnless)
    assert sorted(map(tuple, found.collect()), key=repr) == expected(conversations)


def test_repeated_rows_are_turns_and_no_rows_no_nodes(spark):
    table = spark.createDataFrame([(1, 1, "user", "hi", 0, "")] * 3 + [(2, None, None, None, 0, "")], COLUMNS)
    found = prefix_trie.prefix_trie(table)
    assert sorted(map(tuple, found.collect()), key=repr) == expected({1: (("user", "hi"),) * 3, 2: (("", ""),)})
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
