"""Column expressions used across the library; all are built-in Spark functions, so they stay in codegen."""

from tidemark.functions.casts import (
    cast_failed,
    parse_date,
    parse_decimal,
    parse_integer,
    trim_space,
    type_orders,
)
from tidemark.functions.columns import (
    conform,
    date_literal,
    typed_null,
    union_versions,
    with_created_at,
    with_load_date,
)
from tidemark.functions.compare import differs, same

__all__ = [
    "conform",
    "date_literal",
    "typed_null",
    "union_versions",
    "with_created_at",
    "with_load_date",
    "cast_failed",
    "differs",
    "parse_date",
    "parse_decimal",
    "parse_integer",
    "same",
    "trim_space",
    "type_orders",
]
