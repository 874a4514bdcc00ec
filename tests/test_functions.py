"""Strict casts and hash keys."""

import datetime as dt
import hashlib

from tidemark.functions.casts import order_failures, parse_date, parse_decimal, parse_integer


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_integer_cast(spark):
    values = [" 3 ", "2.5", "n/a", "-1", "0", None, "+7", "99999999999", "\t4\n", ""]
    got = [r[0] for r in one_column(spark, values).select(parse_integer("s")).collect()]
    assert got == [3, None, None, -1, 0, None, 7, None, 4, None]


def test_decimal_cast(spark):
    values = ["1e3", "1,299.00", "n/a", "-12.50", "1040", ".5", "5.", "NaN", "Infinity", " 2.25 ", None]
    got = [r[0] for r in one_column(spark, values).select(parse_decimal("s")).collect()]
    assert got == [1000.0, None, None, -12.5, 1040.0, 0.5, 5.0, None, None, 2.25, None]


def test_date_cast(spark):
    values = ["2026-02-05", "2026-2-5", "2026-02-30", "21/02/2026", " 2026-02-07", "bad", None, "2024-02-29"]
    got = [r[0] for r in one_column(spark, values).select(parse_date("s")).collect()]
    assert got == [dt.date(2026, 2, 5), None, None, None, dt.date(2026, 2, 7), None, None, dt.date(2024, 2, 29)]


def test_failure_reasons_in_fixed_order(spark):
    df = spark.createDataFrame(
        [(None, "bad", "n/a", "1e3"), ("O1", "2026-02-01", "2", "1,299.00"), ("O2", None, None, None)],
        "order_id string, order_date string, quantity string, total_amount string",
    )
    got = [r[0] for r in df.select(order_failures(df)).collect()]
    assert got == [["missing_order_id", "bad_order_date", "bad_quantity"], ["bad_total_amount"], []]
