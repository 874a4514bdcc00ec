"""Small hand-built inputs.  All names, emails and cities are made up for the tests."""

from __future__ import annotations

import datetime as dt

from tidemark.schemas import DIM_SCHEMA, KEYED_DIM_SCHEMA

D1 = dt.date(2026, 2, 20)
D2 = dt.date(2026, 2, 21)
D3 = dt.date(2026, 2, 22)
T0 = dt.datetime(2026, 2, 21, 0, 0, 0)
T1 = dt.datetime(2026, 3, 1, 12, 0, 0)

CUSTOMER_LINE_DDL = (
    "customer_id string, first_name string, last_name string, email string, city string, state string, "
    "load_date date, source_file string, file_modified_at timestamp"
)


def dim(spark, rows, keyed=False):
    return spark.createDataFrame(rows, KEYED_DIM_SCHEMA if keyed else DIM_SCHEMA)


def lines(spark, rows):
    """Customer lines; a row may omit the last three fields, which then default per date."""
    full = []
    for r in rows:
        if len(r) == 7:
            d = r[6]
            full.append(r + (f"customers/load_date={d}/part-0.csv", dt.datetime.combine(d, dt.time(3, 0))))
        else:
            full.append(r)
    return spark.createDataFrame(full, CUSTOMER_LINE_DDL)


def open_row(cid, first, last, email, city, state, start, created=T0):
    return (cid, first, last, email, city, state, start, None, True, created)
