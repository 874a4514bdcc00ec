"""Properties of the type-2 history over random drop sequences (made-up keys and cities)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import T0, T1, dim, lines, open_row
from tidemark.operators import history, scd2
from tidemark.operators.dedupe import customer_batch

KEYS = ["C1", "C2", "C3", "C4"]
CITIES = ["Pune", "Goa", None]
DATES = [dt.date(2026, 2, d) for d in (1, 2, 3, 5)]

drop_sequences = st.lists(
    st.tuples(st.sampled_from(DATES), st.sampled_from(KEYS), st.sampled_from(CITIES), st.sampled_from([None, "x@example.com"])),
    min_size=1,
    max_size=12,
)
starts = st.lists(st.tuples(st.sampled_from(KEYS), st.sampled_from(CITIES)), max_size=4)


def versions(df):
    return sorted(
        (tuple(r) for r in df.select("customer_id", "email", "city", "effective_start_date", "effective_end_date", "is_current").collect()),
        key=repr,
    )


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(drops=drop_sequences, start=starts)
def test_replay_properties(spark, drops, start):
    seed = dim(spark, [open_row(k, "Ana", "Li", None, c, "MH", dt.date(2026, 1, 1), T0) for k, c in start] or [])
    if not start:
        seed = seed.limit(0)
    raw = lines(spark, [(k, "Ana", "Li", e, c, "MH", d) for d, k, c, e in drops])

    brute = seed
    for d in sorted({d for d, *_ in drops}):
        brute = scd2.apply_batch(brute, customer_batch(raw, d), d, T1).checkpoint(eager=True)
    fast = history.replay(seed, raw, T1)
    assert versions(fast) == versions(brute)

    rows = versions(fast)
    # The current flag holds exactly when the end date is open.
    assert all(r[5] == (r[4] is None) for r in rows)
    # Every key seen in a drop ends with exactly one current row, unless it started with duplicates.
    start_counts = {k: sum(1 for s, _ in start if s == k) for k in KEYS}
    for k in {k for _, k, _, _ in drops}:
        if start_counts[k] <= 1:
            assert sum(1 for r in rows if r[0] == k and r[5]) == 1
    # Versions opened by the drops tile time: each ends where the key's next one starts.
    for k in KEYS:
        opened = sorted((r for r in rows if r[0] == k and r[3] >= DATES[0]), key=lambda r: r[3])
        for a, b in zip(opened, opened[1:]):
            assert a[4] == b[3]
    # Replaying the last drop changes nothing.
    last = max(d for d, *_ in drops)
    again = scd2.apply_batch(fast, customer_batch(raw, last), last, T1)
    assert versions(again) == rows
    assert again.where(F.col("created_at").isNull()).count() == 0
