"""Streaming jobs on a small landing folder built by the test; results equal the batch rules."""

import datetime as dt
import os
import time

from tidemark.operators import history
from tidemark.schemas import DIM_COLUMNS
from tidemark.streaming import customers as customer_streams
from tidemark.streaming.lines import CUSTOMER_LINE_SCHEMA, ORDER_LINE_SCHEMA, line_stream

D = dt.date


def ts(day, hour):
    return dt.datetime(2026, 2, day, hour)


# Made-up order lines in three delivered files; f3 is a late, corrected redelivery.
FILES = [
    ("f1", ts(2, 3), [
        ("O1", "C1", "P1", "2026-02-01", "2", "10.00", D(2026, 2, 1)),
        ("O2", "C2", "P2", "bad", "n/a", "5", D(2026, 2, 1)),
        ("O2", "C2", "P2", "bad", "n/a", "5", D(2026, 2, 1)),
        (None, "C3", "P3", "2026-02-01", "1", "1", D(2026, 2, 1)),
    ]),
    ("f2", ts(3, 3), [
        ("O3", "C1", "P1", "2026-02-02", " 3 ", "1e3", D(2026, 2, 2)),
        ("O1", "C1", "P1", "2026-02-01", "4", "20.00", D(2026, 2, 2)),
    ]),
    ("f3", ts(4, 3), [
        ("O3", "C1", "P9", "2026-02-02", "1", "7", D(2026, 2, 1)),
        ("O4", "C4", "P4", "2026-02-03", None, "-2.5", D(2026, 2, 1)),
    ]),
]


def land(spark, root, files=FILES):
    """One Parquet file per delivered file, modification times in delivery order."""
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    base = time.time() - 3600
    for i, (name, modified, lines) in enumerate(files):
        rows = [r[:6] + (r[6], f"orders/{name}.csv", modified) for r in lines]
        part = os.path.join(root, f"part-{i}")
        spark.createDataFrame(rows, ORDER_LINE_SCHEMA).coalesce(1).write.parquet(part)
        src = [p for p in os.listdir(part) if p.endswith(".parquet")][0]
        target = os.path.join(landing, f"{i:03d}.parquet")
        os.link(os.path.join(part, src), target)
        os.utime(target, (base + i, base + i))
    return landing


def all_lines(spark):
    rows = [r[:6] + (r[6], f"orders/{n}.csv", m) for n, m, lines in FILES for r in lines]
    return spark.createDataFrame(rows, ORDER_LINE_SCHEMA)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_customer_stream_handles_late_drop(spark, scratch):
    def line(cid, city, day, modified):
        return (cid, "Ana", "Li", None, city, "MH", D(2026, 2, day), f"customers/d{day}.csv", modified)

    # The drop of day 20 lands after the drops of days 21 and 22.
    files = [
        [line("C1", "Pune", 21, ts(22, 1)), line("C2", "Goa", 21, ts(22, 1))],
        [line("C1", "Agra", 22, ts(23, 1))],
        [line("C1", "Kota", 20, ts(24, 1)), line("C3", "Wai", 20, ts(24, 1))],
    ]
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    base = time.time() - 3600
    for i, rows in enumerate(files):
        part = os.path.join(scratch, f"part-{i}")
        spark.createDataFrame(rows, CUSTOMER_LINE_SCHEMA).coalesce(1).write.parquet(part)
        src = [p for p in os.listdir(part) if p.endswith(".parquet")][0]
        os.link(os.path.join(part, src), os.path.join(landing, f"{i:03d}.parquet"))
        os.utime(os.path.join(landing, f"{i:03d}.parquet"), (base + i, base + i))
    seed = spark.createDataFrame(
        [("C1", "Ana", "Li", None, "Pune", "MH", D(2026, 1, 1), None, True, ts(1, 1))], ", ".join(
            ["customer_id string", "first_name string", "last_name string", "email string", "city string", "state string",
             "effective_start_date date", "effective_end_date date", "is_current boolean", "created_at timestamp"])
    )
    # Stop after the first two files; the late drop lands while the stream is down.
    late = os.path.join(landing, "002.parquet")
    held = os.path.join(scratch, "held.parquet")
    os.link(late, held)
    os.unlink(late)
    customer_streams.scd2_stream(line_stream(spark, landing, CUSTOMER_LINE_SCHEMA, 1), seed, f"{scratch}/state", f"{scratch}/cp").awaitTermination()
    os.link(held, late)
    os.utime(late, (time.time(), time.time()))
    customer_streams.scd2_stream(line_stream(spark, landing, CUSTOMER_LINE_SCHEMA, 1), seed, f"{scratch}/state", f"{scratch}/cp").awaitTermination()
    got = customer_streams.read_dimension(spark, f"{scratch}/state")
    everything = spark.createDataFrame([r for f in files for r in f], CUSTOMER_LINE_SCHEMA)
    want = history.replay(seed, everything)
    cols = [c for c in DIM_COLUMNS if c != "created_at"]
    assert sorted_rows(got.select(*cols)) == sorted_rows(want.select(*cols))
    c1 = [(r["city"], r["effective_start_date"]) for r in got.where("customer_id = 'C1'").orderBy("effective_start_date").collect()]
    assert c1 == [("Pune", D(2026, 1, 1)), ("Kota", D(2026, 2, 20)), ("Pune", D(2026, 2, 21)), ("Agra", D(2026, 2, 22))]


def land_small_files(spark, root, many):
    """One made-up order line in each of ``many`` files."""
    line = ["concat('O', id)", "'C1'", "'P1'", "'2026-02-01'", "'2'", "'1.5'", "date'2026-02-01'", "'f1'", "timestamp'2026-02-02 03:00:00'"]
    rows = spark.range(0, many, 1, many).selectExpr(*[f"{v} AS {f.name}" for v, f in zip(line, ORDER_LINE_SCHEMA.fields)])
    rows.write.parquet(f"{root}/small")
    return f"{root}/small"
