"""Strict casts from raw CSV text to declared types.

A raw field is trimmed of white space and then must match its declared shape exactly:

* integer: optional sign and digits (``' 3 '`` is 3, ``'2.5'`` and ``'n/a'`` fail);
* decimal: optional sign, digits with an optional fraction, optional exponent
  (``'1e3'`` is 1000.0; ``'1,299.00'`` fails);
* date: ``yyyy-MM-dd`` with two-digit month and day naming a real calendar date
  (``'2026-2-5'``, ``'2026-02-30'`` and ``'21/02/2026'`` fail).

A failed cast yields NULL and the row is kept, so a bad field never drops or fails a load.
The shape checks are regular expressions and the conversions are ``try_`` casts, so the
same text gives the same value with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import ORDER_COLUMNS

# Characters stripped from both ends of a raw field before casting: space, tab, LF, CR, FF, VT.
WHITESPACE = " \t\n\r\f\x0b"
INTEGER_TEXT = r"[+-]?[0-9]+"
DECIMAL_TEXT = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
DATE_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c: Column | str) -> Column:
    return F.trim(_col(c), F.lit(WHITESPACE))


def _parse(c: Column | str, shape: str, kind: str) -> Column:
    """``c`` cast to ``kind`` where it is of ``shape`` between white space, which the cast itself ignores."""
    space = r"[ \t\n\r\f\x0B]*"
    return F.when(_col(c).rlike(f"^{space}{shape}{space}$"), _col(c).try_cast(kind))


def parse_integer(c: Column | str) -> Column:
    return _parse(c, INTEGER_TEXT, "int")


def parse_decimal(c: Column | str) -> Column:
    return _parse(c, DECIMAL_TEXT, "double")


def parse_date(c: Column | str) -> Column:
    return _parse(c, DATE_TEXT, "date")


def cast_failed(text: Column | str, typed: Column) -> Column:
    """True when a field had text but its strict cast gave NULL."""
    return _col(text).isNotNull() & typed.isNull()


def type_orders(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast the three typed order fields in place; ids are copied unchanged.

    ``keep`` lists further columns to carry after the six order columns.
    """
    return df.select(
        "order_id",
        "customer_id",
        "product_id",
        parse_date("order_date").alias("order_date"),
        parse_integer("quantity").alias("quantity"),
        parse_decimal("total_amount").alias("total_amount"),
        *keep,
    )


def order_failures(df: DataFrame) -> Column:
    """Array of reasons an order line cannot be typed, in a fixed order; empty when clean."""
    reasons = [
        F.when(F.col("order_id").isNull(), F.lit("missing_order_id")),
        F.when(cast_failed("order_date", parse_date("order_date")), F.lit("bad_order_date")),
        F.when(cast_failed("quantity", parse_integer("quantity")), F.lit("bad_quantity")),
        F.when(cast_failed("total_amount", parse_decimal("total_amount")), F.lit("bad_total_amount")),
    ]
    return F.filter(F.array(*reasons), lambda r: r.isNotNull())


__all__ = [
    "ORDER_COLUMNS",
    "cast_failed",
    "order_failures",
    "parse_date",
    "parse_decimal",
    "parse_integer",
    "trim_space",
    "type_orders",
]
