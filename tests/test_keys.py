"""Sequence keys, hot-key salting and the point-in-time join."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidemark.operators.asof import attach_version
from tidemark.operators.sequence import assign_sequence


def test_sequence_equals_row_number_at_any_partitioning(spark):
    base = spark.range(0, 2000).select(F.concat(F.lit("C"), F.col("id").cast("string")).alias("customer_id"))
    expected = {
        r[0]: r[1] for r in base.select("customer_id", F.row_number().over(Window.orderBy("customer_id")).alias("k")).collect()
    }
    for parts in (1, 2, 17):
        got = assign_sequence(base.repartition(parts), ["customer_id"], start=1, partitions=parts)
        assert {r[0]: r[1] for r in got.select("customer_id", "customer_sk").collect()} == expected


def test_sequence_continues_after_offset(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "customer_id string")
    got = sorted(tuple(r) for r in assign_sequence(df, ["customer_id"], start=101).collect())
    assert got == [("a", 101), ("b", 102), ("c", 103)]


def test_sequence_plan_has_no_single_partition_exchange(spark):
    df = spark.range(100).select(F.col("id").cast("string").alias("customer_id"))
    plan = assign_sequence(df, ["customer_id"])._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan


def test_point_in_time_join_with_hot_key(spark):
    d = dt.date
    versions = spark.createDataFrame(
        [
            ("C1", "Pune", d(2026, 1, 1), d(2026, 2, 1), dt.datetime(2026, 1, 1)),
            ("C1", "Goa", d(2026, 2, 1), None, dt.datetime(2026, 2, 1)),
            ("C2", "Agra", d(2026, 1, 15), None, dt.datetime(2026, 1, 15)),
            ("C2", "Kota", d(2026, 1, 15), None, dt.datetime(2026, 1, 20)),  # overlapping; later created wins
        ],
        "customer_id string, city string, effective_start_date date, effective_end_date date, created_at timestamp",
    )
    orders = [(f"O{i}", "C1", d(2026, 1, 10) if i % 2 else d(2026, 2, 10)) for i in range(400)]
    orders += [("X1", "C2", d(2026, 1, 20)), ("X2", "C2", d(2026, 1, 1)), ("X3", None, d(2026, 1, 20)), ("X4", "C9", d(2026, 1, 20))]
    facts = spark.createDataFrame(orders, "order_id string, customer_id string, order_date date")
    got = {r[0]: r[3] for r in attach_version(facts, versions, "order_id", "customer_id", "order_date", ["city"]).collect()}
    assert len(got) == 404
    assert got["O1"] == "Pune" and got["O2"] == "Goa"
    assert got["X1"] == "Kota" and got["X2"] is None and got["X3"] is None and got["X4"] is None


def test_keys_of_one_partition_and_rows_without_key_are_spread(spark):
    from tidemark.operators.skew import SALT, hot_keys, salt_large, salt_small

    facts = spark.range(20_000).select(
        F.col("id").cast("string").alias("fact"),
        F.when(F.col("id") < 100, "hot").when(F.col("id") > 2000, F.col("id").cast("string")).alias("key"),
    )
    hot = hot_keys(facts, "key", partitions=400)  # "hot" has 0.5% of the rows, twice a partition's share
    assert hot == {"hot": 2}
    salted = salt_large(facts, "key", hot, ["fact"])
    assert salted.where("key = 'hot'").select(SALT).distinct().count() == 2
    assert salted.where("key is null").select(SALT).distinct().count() > 2
    assert salted.count() == 20_000
    assert salt_small(spark.createDataFrame([("hot",), ("x",)], "key string"), "key", hot).count() == 3
