"""Drops that come again or late, the dimension in parts, and history as it was known."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.builders import D1, D2, D3, dim, lines, open_row
from tidemark.operators import history
from tidemark.plans import dimension, lakehouse, partitioned
from tidemark.session import run_folder
from tidemark.sources import inputs, paths

NOW = dt.datetime(2026, 3, 2)


def rows_of(df):
    return sorted((tuple(r) for r in df.drop("created_at").collect()), key=repr)


def test_drops_applied_again_and_late_give_the_history_in_order(spark, sf0001):
    gold = run_folder(spark, "gold-late")
    days = [dt.date(2026, 2, d) for d in (1, 2, 4)]
    for day in days:
        after = dimension.scd2_apply(spark, sf0001, day, NOW, gold)
    expected = rows_of(after)
    for day in days:
        assert rows_of(dimension.scd2_apply(spark, sf0001, day, NOW, gold)) == expected
    late = dimension.scd2_apply(spark, sf0001, dt.date(2026, 2, 3), NOW, gold)
    seed = inputs.prior_dimension(spark, sf0001).drop("customer_sk")
    known = inputs.customer_drops(spark, sf0001).where("load_date <= date'2026-02-04'")
    assert rows_of(late) == rows_of(history.replay(seed, known, NOW))
    assert rows_of(dimension.scd2_apply(spark, sf0001, dt.date(2026, 2, 15), NOW, gold)) == rows_of(late)


def test_lakehouse_takes_an_older_drop_and_more_lines_of_a_known_one(spark):
    old = [open_row("A", "Ann", "Ax", None, "Oslo", "OS", dt.date(2026, 1, 1)), open_row("B", "Ben", "Bx", None, "Rome", "RO", dt.date(2026, 1, 1))]
    first = lines(spark, [("A", "Ann", "Ax", None, "Bergen", "BE", D1)])
    more = lines(spark, [("A", "Ann", "Ax", None, "Bergen", "BE", D1), ("B", "Ben", "Bx", None, "Turin", "TU", D1)])
    last = lines(spark, [("A", "Ann", "Ax", None, "Paris", "PA", D3), ("B", "Ben", "Bx", None, "Milan", "MI", D3)])
    orders = spark.createDataFrame([("O1", "A", "P1", "2026-02-20", "1", "2.0")], "order_id string, customer_id string, product_id string, order_date string, quantity string, total_amount string")
    lake = lakehouse.LakePaths(run_folder(spark, "lake-late"))
    for batch, day in ((first, D1), (last, D3), (first, D1)):
        found = lakehouse.run_lakehouse(spark, batch, orders, lake, day, dim(spark, old), now=NOW)
    assert rows_of(found) == rows_of(history.replay(dim(spark, old), first.unionByName(last), NOW))
    found = lakehouse.run_lakehouse(spark, more, orders, lake, D1, now=NOW)
    assert rows_of(found) == rows_of(history.replay(dim(spark, old), more.unionByName(last), NOW))


def test_partitioned_dimension_holds_the_replayed_history(spark, sf0001):
    root = run_folder(spark, "parts-case")
    seed, drops = inputs.prior_dimension(spark, sf0001), inputs.customer_drops(spark, sf0001)
    table = partitioned.PartitionedDimension(spark, root)
    log = partitioned.dim_partitioned_scd2(spark, sf0001, root, NOW)
    assert rows_of(table.read()) == rows_of(history.replay(seed.drop("customer_sk"), drops, NOW))
    by_date = {r["load_date"]: r for r in history.change_counts(seed.drop("customer_sk"), drops).collect()}
    opened = log.groupBy("load_date").agg(F.sum("opened_versions").alias("n")).collect()
    assert {r["load_date"]: r["n"] for r in opened} == {d: r["new_keys"] + r["changed_keys"] for d, r in by_date.items() if r["new_keys"] + r["changed_keys"]}
    current = {r["bucket"]: r["n"] for r in table.current().groupBy(partitioned.bucket_of(F.col("customer_id")).alias("bucket")).agg(F.count("*").alias("n")).collect()}
    last = {}
    for r in sorted(log.collect(), key=lambda r: r["load_date"]):
        last[r["bucket"]] = r["current_versions"]
    assert last == {b: n for b, n in current.items() if b in last}


def test_partitioned_dimension_rewrites_only_what_a_drop_changes(spark):
    root = run_folder(spark, "parts-small")
    table = partitioned.PartitionedDimension(spark, root)
    ids = [f"C{i}" for i in range(40)]
    table.seed(dim(spark, [open_row(i, "Ann", "Ax", None, "Oslo", "OS", dt.date(2026, 1, 1)) for i in [*ids, None]]))
    before = table.state()
    drop = lines(spark, [("C1", "Ann", "Ax", None, "Rome", "RO", D2), ("C2", "Ann", "Ax", None, "Oslo", "OS", D2), (None, "x", "x", None, None, None, D2)])
    table.apply_drop(drop, D2, NOW)
    (change,) = table.log().collect()
    after = table.state()
    assert [b for b in after["buckets"] if after["buckets"][b] != before["buckets"].get(b)] == [change["bucket"]]
    assert (change["load_date"], change["opened_versions"], change["closed_versions"]) == (D2, 1, 1)
    expected = rows_of(table.read())
    assert len(expected) == 42
    table.apply_drop(drop, D2, NOW)
    # A write that failed before its commit leaves files that no reader sees, and the next step passes over.
    table.read().write.parquet(f"{root}/step=000003/part=00")
    paths.write_text(spark, f"{root}/commits/step=000003/state", "{}")
    assert rows_of(table.read()) == expected
    with pytest.raises(ValueError, match="2026-02-20"):
        table.apply_drop(drop, D1, NOW)
    table.apply_drop(lines(spark, [("C1", "Ann", "Ax", None, "Oslo", "OS", D3)]), D3, NOW)
    assert len(rows_of(table.read())) == 43 and table.log().count() == 2


def test_history_as_known_equals_replays_of_what_had_landed(spark, sf0001):
    seed = inputs.prior_dimension(spark, sf0001).drop("customer_sk")
    drops = inputs.customer_drops(spark, sf0001)
    found = dimension.customer_history_as_known(spark, sf0001).cache()
    days = [r[0] for r in drops.select(F.to_date("file_modified_at")).distinct().collect()]
    for day in (min(days), dt.date(2026, 2, 21), dt.date(2026, 2, 23), max(days)):
        at = F.lit(day)
        held = found.where((F.col("known_from").isNull() | (F.col("known_from") <= at)) & (F.col("known_to").isNull() | (F.col("known_to") > at)))
        landed = drops.where(F.to_date("file_modified_at") <= at)
        assert rows_of(held.drop("known_from", "known_to")) == rows_of(history.replay(seed, landed, NOW).drop("created_at").distinct())
    assert rows_of(found.where("known_from IS NULL").select(*seed.columns[:-1])) == rows_of(seed.drop("created_at").distinct())


def test_a_version_that_leaves_the_known_history_and_returns(spark):
    old = [open_row("A", "Ann", "Ax", None, "Oslo", "OS", dt.date(2026, 1, 1))]
    at = [dt.datetime(2026, 3, d, 23) for d in (1, 2, 3)]
    rows = [("Rome", at[0]), ("Oslo", at[1]), ("Rome", at[2])]
    drops = lines(spark, [("A", "Ann", "Ax", None, city, "OS", D1, f"f{when.day}", when) for city, when in rows])
    found = {(r["city"], r["effective_end_date"], r["known_from"], r["known_to"]) for r in history.as_known(dim(spark, old), drops).collect()}
    first, second, third = (when.date() for when in at)
    assert found == {("Oslo", None, None, first), ("Oslo", D1, first, second), ("Rome", None, first, second), ("Oslo", None, second, third), ("Oslo", D1, third, None), ("Rome", None, third, None)}
