"""Defaults and small helpers shared by the jobs."""

from __future__ import annotations

import datetime as dt

from tidemark.session import apply_defaults

# Default batch dates of the jobs: the first customer drop, a mid-month order drop that was
# delivered twice, a customer drop that follows a missing day, one that came after later ones,
# and a date in the prior history.
CUSTOMER_LOAD_DATE = dt.date(2026, 2, 1)
ORDER_LOAD_DATE = dt.date(2026, 2, 10)
SCAN_LOAD_DATE = dt.date(2026, 2, 16)
LATE_LOAD_DATE = dt.date(2026, 2, 20)
AS_OF_DATE = dt.date(2025, 12, 1)


def run_clock() -> dt.datetime:
    """One reading of the clock, shared by every table a run writes."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


def prepare(spark) -> None:
    apply_defaults(spark)
