"""Strict casts agree with a plain-Python reading of the same rules on generated text."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.functions.casts import parse_date, parse_decimal, parse_integer

SPACE = st.sampled_from(["", " ", "  ", "\t"])
DIGITS = st.text("0123456789", min_size=0, max_size=12)
INTEGERS = st.builds(lambda a, s, d, b: a + s + d + b, SPACE, st.sampled_from(["", "+", "-"]), DIGITS, SPACE)
DECIMALS = st.builds(
    lambda a, s, i, f, e, b: a + s + i + f + e + b,
    SPACE,
    st.sampled_from(["", "-", "+"]),
    DIGITS,
    st.sampled_from(["", ".", ".5", ".25", ",00"]),
    st.sampled_from(["", "e3", "E-2", "e", "e+1"]),
    SPACE,
)
DATES = st.builds(
    lambda a, y, m, d, b: f"{a}{y}-{m}-{d}{b}",
    SPACE,
    st.sampled_from(["2026", "2024", "1999", "26"]),
    st.sampled_from(["01", "02", "2", "12", "13", "00"]),
    st.sampled_from(["01", "28", "29", "30", "31", "5", "00"]),
    SPACE,
)
ODD = st.sampled_from(["n/a", "", "bad", "1,299.00", "NaN", "Infinity", "2.5", "21/02/2026"])


def py_integer(s):
    t = s.strip(" \t\n\r\f\x0b")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def py_decimal(s):
    t = s.strip(" \t\n\r\f\x0b")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def py_date(s):
    t = s.strip(" \t\n\r\f\x0b")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
        return None
    try:
        return dt.date(int(t[:4]), int(t[5:7]), int(t[8:]))
    except ValueError:
        return None


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    ints=st.lists(st.one_of(INTEGERS, ODD), min_size=1, max_size=60),
    decs=st.lists(st.one_of(DECIMALS, ODD), min_size=1, max_size=60),
    dates=st.lists(st.one_of(DATES, ODD), min_size=1, max_size=60),
)
def test_casts_match_python_reading(spark, ints, decs, dates):
    rows = [(i, None, None) for i in ints] + [(None, d, None) for d in decs] + [(None, None, x) for x in dates]
    df = spark.createDataFrame(rows, "i string, d string, x string")
    got = df.select("i", "d", "x", parse_integer("i").alias("pi"), parse_decimal("d").alias("pd"), parse_date("x").alias("px")).collect()
    for r in got:
        if r["i"] is not None:
            assert r["pi"] == py_integer(r["i"]), r["i"]
        if r["d"] is not None:
            assert r["pd"] == py_decimal(r["d"]), r["d"]
        if r["x"] is not None:
            assert r["px"] == py_date(r["x"]), r["x"]
