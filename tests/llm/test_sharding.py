"""The shuffle is a permutation that plain Python computes alike, and shards have no gaps."""

import struct
from collections import Counter
from math import isqrt

import pytest
import xxhash

from tidemark.llm import sharding


def spark_hash(*numbers):
    seed = 42
    for n in numbers:
        seed = xxhash.xxh64_intdigest(struct.pack("<q", n), seed)
    return seed - (1 << 64) if seed >> 63 else seed


def permuted(number, left_size, right_size, seed):
    left, right = divmod(number, right_size)
    for i in range(sharding.ROUNDS):
        key = seed * sharding.ROUNDS + i
        if i % 2:
            right = (right + spark_hash(left, key) % right_size) % right_size
        else:
            left = (left + spark_hash(right, key) % left_size) % left_size
    return left * right_size + right


@pytest.mark.parametrize("total", [1, 2, 3, 8, 11, 50, 997])
def test_numbers_are_permuted(spark, total):
    left_size = isqrt(total)
    right_size = -(-total // left_size)
    expected = {}
    for number in range(total):
        at = permuted(number, left_size, right_size, 3)
        while at >= total:
            at = permuted(at, left_size, right_size, 3)
        expected[number] = at
    assert sorted(expected.values()) == list(range(total))
    assert {r["id"]: r["place"] for r in sharding.shuffle_numbers(spark.range(total), "id", total, "place", seed=3).collect()} == expected


def test_shards_are_even_and_do_not_depend_on_partitions(spark):
    rows = [(i, i % 7, "x") for i in range(500)] + [(None, 1, "y"), (None, 2, "y"), (3, 3, "x"), (3, 3, "x")]
    table = spark.createDataFrame(rows, "doc_id long, Shard int, row_number string")
    first, shard, slot = sharding.shard_rows(table.repartition(7), 8, ["doc_id", "Shard"])
    again, _, _ = sharding.shard_rows(table.coalesce(1), 8, ["doc_id", "Shard"])
    found = sorted(map(tuple, first.collect()), key=repr)
    assert first.columns == ["doc_id", "Shard", "row_number", shard, slot] and len(set(first.columns)) == 5
    assert found == sorted(map(tuple, again.collect()), key=repr)
    assert Counter(r[:3] for r in found) == Counter(rows)
    slots = {s: sorted(r[4] for r in found if r[3] == s) for s in range(8)}
    assert all(x == list(range(len(x))) for x in slots.values())
    assert {len(x) for x in slots.values()} == {63}
    assert sharding.shard_rows(table.limit(0), 8, ["doc_id"])[0].count() == 0
