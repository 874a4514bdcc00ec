"""Change predicates between two versions of the same row."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def same(left: Sequence[Column], right: Sequence[Column]) -> Column:
    """True when every pair is equal, NULL counting as equal to NULL and unequal to a value."""
    return reduce(lambda a, b: a & b, [lc.eqNullSafe(rc) for lc, rc in zip(left, right, strict=True)], F.lit(True))


def differs(left: Sequence[Column], right: Sequence[Column], null_safe: bool = True) -> Column:
    """True when any pair differs.

    ``null_safe=False`` reproduces plain SQL ``<>``: a comparison with NULL is NULL, so a
    change to or from NULL alone is not seen; the result is coalesced to False.
    """
    if null_safe:
        return ~same(left, right)
    plain = reduce(lambda a, b: a | b, [lc != rc for lc, rc in zip(left, right, strict=True)])
    return F.coalesce(plain, F.lit(False))
