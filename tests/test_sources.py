"""Raw CSV zone, versioned snapshots and staging tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.schemas import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA, ORDER_COLUMNS, ORDER_TEXT_SCHEMA, ORDER_TYPED_SCHEMA
from tidemark.sources import bronze, layers

D = dt.date(2026, 2, 10)

# Made-up order lines with awkward text: padding, commas, quotes, newlines, non-ASCII, empty and NULL fields.
ODD_LINES = [
    ("O1", " C1 ", "P1", "2026-02-01", " 3 ", "1,299.00"),
    ("O2", 'say "hi"', "P,2", "bad", "", None),
    ("O3", "multi\nline", "Ünïcode ✓", None, "2.5", "1e3"),
    (None, None, None, None, None, None),
    ("O1", " C1 ", "P1", "2026-02-01", " 3 ", "1,299.00"),
    ("O4", "x" * 5000, "\\back\\slash", "  ", "-1", "n/a"),
]


def test_land_and_read_back_round_trip(spark, scratch):
    df = spark.createDataFrame(ODD_LINES, ORDER_TEXT_SCHEMA)
    bronze.land_batch(df, scratch, "orders", D)
    back = bronze.read_batch(spark, scratch, "orders", ORDER_TEXT_SCHEMA, D)
    assert back.columns == list(ORDER_COLUMNS) + ["load_date"]
    got = sorted((tuple(r) for r in back.collect()), key=repr)
    assert got == sorted((r + (D,) for r in ODD_LINES), key=repr)


def test_landing_refuses_existing_partition(spark, scratch):
    df = spark.createDataFrame(ODD_LINES[:1], ORDER_TEXT_SCHEMA)
    bronze.land_batch(df, scratch, "orders", D)
    with pytest.raises(FileExistsError):
        bronze.land_batch(df, scratch, "orders", D)
    assert bronze.read_batch(spark, scratch, "orders", ORDER_TEXT_SCHEMA, D).count() == 1


def test_missing_batch_is_error_or_empty(spark, scratch):
    with pytest.raises(bronze.MissingBatchError):
        bronze.read_batch(spark, scratch, "customers", CUSTOMER_SCHEMA, "2026-02-15")
    empty = bronze.read_batch(spark, scratch, "customers", CUSTOMER_SCHEMA, "2026-02-15", missing="empty")
    assert empty.count() == 0 and empty.columns == list(CUSTOMER_COLUMNS) + ["load_date"]


def test_scan_reads_only_its_folder_and_all_files(spark, scratch):
    folder = os.path.join(scratch, "customers", "load_date=2026-02-16")
    os.makedirs(folder)
    header = ",".join(CUSTOMER_COLUMNS)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write(header + "\nC1,Ana,Li,,Pune,MH\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write(header + "\nC2,Bo,Ng,b@example.com,Goa,GA\n")
    other = os.path.join(scratch, "customers", "load_date=2026-02-17")
    os.makedirs(other)
    with open(os.path.join(other, "c.csv"), "w") as f:
        f.write(header + "\nC3,Cy,Oh,,Agra,UP\n")
    got = bronze.read_batch(spark, scratch, "customers", CUSTOMER_SCHEMA, "2026-02-16", with_file_info=True)
    ids = sorted(r[0] for r in got.select("customer_id").collect())
    assert ids == ["C1", "C2"]
    assert got.where(F.col("load_date") == F.lit("2026-02-16").cast("date")).count() == 2
    assert got.where(F.col("file_modified_at").isNull()).count() == 0


def test_orders_read_under_their_declared_types(spark, scratch):
    # Made-up lines; the second has a bad field of each typed column.
    lines = [",".join(ORDER_COLUMNS), "O1,C1,P1,2026-02-20,3,12.5", "O2,C2,P2,20/02/2026,n/a,dear", "O3,,P3,,,"]
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/orders.csv")
    found = bronze.read_csv(spark, f"{scratch}/orders.csv", ORDER_TYPED_SCHEMA)
    assert found.schema == ORDER_TYPED_SCHEMA
    assert sorted(map(tuple, found.collect())) == [
        ("O1", "C1", "P1", dt.date(2026, 2, 20), 3, 12.5),
        ("O2", "C2", "P2", None, None, None),
        ("O3", None, "P3", None, None, None),
    ]


def test_swapped_header_is_rejected(spark, scratch):
    folder = os.path.join(scratch, "customers", "load_date=2026-02-16")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("first_name,customer_id,last_name,email,city,state\nAna,C1,Li,,Pune,MH\n")
    with pytest.raises(Exception, match="(?i)header|CSV"):
        bronze.read_batch(spark, scratch, "customers", CUSTOMER_SCHEMA, "2026-02-16").collect()


def test_versioned_table_keeps_old_snapshot_on_failed_write(spark, scratch):
    root = os.path.join(scratch, "dim")
    layers.write_versioned(spark.range(3), root)
    current = layers.read_versioned(spark, root)
    bad = current.select((F.col("id") / F.when(F.col("id") > 100, 1)).cast("long").alias("id")).select(
        F.assert_true(F.col("id").isNotNull()).alias("x")
    )
    with pytest.raises(Exception):
        layers.write_versioned(bad, root)
    assert layers.read_versioned(spark, root).count() == 3
    # A job may read the current snapshot and write the next one from it.
    layers.write_versioned(layers.read_versioned(spark, root).union(spark.range(3, 5)), root)
    assert layers.read_versioned(spark, root).count() == 5


def test_column_helpers(spark):
    from tidemark.functions import conform, union_versions, with_created_at, with_load_date

    df = spark.createDataFrame([("a", 1)], "k string, v int")
    stamped = with_created_at(with_load_date(df, "2026-02-01"), dt.datetime(2026, 2, 1, 5))
    row = conform(stamped, ["load_date", "k", "created_at"]).first()
    assert tuple(row) == (dt.date(2026, 2, 1), "a", dt.datetime(2026, 2, 1, 5))
    assert with_load_date(df).select("load_date").first()[0] is not None
    assert union_versions(df, df, df).count() == 3


def test_each_date_of_a_table_is_read_alone(spark):
    rows = spark.sql("SELECT id, date_add(date'2026-02-01', int(id % 3)) AS load_date, 'x' AS city FROM range(9)")
    table = layers.by_date(rows, "by-date-case")
    assert table.columns == rows.columns and sorted(table.collect()) == sorted(rows.collect())
    day = table.where("load_date = date'2026-02-02'")
    assert "PartitionFilters: [isnotnull(load_date" in day._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["id"] for r in day.collect()) == [1, 4, 7]
