"""Type-2 dimension steps on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from tests.builders import D1, D2, D3, T0, T1, dim, lines, open_row
from tidemark.operators import history, scd2
from tidemark.operators.dedupe import customer_batch


def rows(df, cols=None):
    cols = cols or [c for c in df.columns if c != "created_at"]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def base(spark):
    return dim(
        spark,
        [
            open_row("C001", "Asha", "Rao", "asha@example.com", "Mumbai", "MH", D1),
            open_row("C002", "Ben", "Ng", None, "Delhi", "DL", D1),
            open_row("C003", "Cai", "Lu", "cai@example.com", "Pune", "MH", D1),
            open_row("C004", "Dev", "Iyer", "dev@example.com", "Goa", "GA", D1),
        ],
    )


def day2(spark):
    return customer_batch(
        lines(
            spark,
            [
                ("C001", "Asha", "Rao", "asha@example.com", "Pune", "MH", D2),  # city changes
                ("C002", "Ben", "Ng", "ben@example.com", "Delhi", "DL", D2),  # email from NULL
                ("C003", "Cai", "Lu", "cai@example.com", "Pune", "MH", D2),  # unchanged
                ("C005", "Eli", "Oz", None, "Agra", "UP", D2),  # new
                ("C005", "Eli", "Oz", None, "Agra", "UP", D2),  # exact duplicate line
                (None, "No", "Key", None, None, None, D2),  # null key, ignored
            ],
        )
    )


def test_apply_closes_changed_and_opens_successors(spark):
    out = scd2.apply_batch(base(spark), day2(spark), D2, T1)
    got = rows(out)
    assert len(got) == 7
    assert ("C001", "Asha", "Rao", "asha@example.com", "Mumbai", "MH", D1, D2, False) in got
    assert ("C001", "Asha", "Rao", "asha@example.com", "Pune", "MH", D2, None, True) in got
    assert ("C002", "Ben", "Ng", None, "Delhi", "DL", D1, D2, False) in got
    assert ("C003", "Cai", "Lu", "cai@example.com", "Pune", "MH", D1, None, True) in got
    assert ("C004", "Dev", "Iyer", "dev@example.com", "Goa", "GA", D1, None, True) in got
    assert ("C005", "Eli", "Oz", None, "Agra", "UP", D2, None, True) in got
    stamps = {r["customer_id"]: r["created_at"] for r in out.where(F.col("effective_start_date") == D2).collect()}
    assert set(stamps.values()) == {T1}
    kept = out.where((F.col("customer_id") == "C003")).first()
    assert kept["created_at"] == T0


def test_apply_twice_changes_nothing(spark):
    once = scd2.apply_batch(base(spark), day2(spark), D2, T1)
    twice = scd2.apply_batch(once, day2(spark), D2, T1)
    assert rows(once, None) == rows(twice, None)


def test_empty_batch_and_empty_dimension(spark):
    empty_batch = day2(spark).limit(0)
    assert rows(scd2.apply_batch(base(spark), empty_batch, D2, T1)) == rows(base(spark))
    empty_dim = base(spark).limit(0)
    out = scd2.apply_batch(empty_dim, day2(spark), D2, T1)
    assert sorted(r[0] for r in out.select("customer_id").collect()) == ["C001", "C002", "C003", "C005"]


def test_dirty_key_with_two_current_rows(spark):
    d = dim(
        spark,
        [
            open_row("C001", "Asha", "Rao", "a@example.com", "Mumbai", "MH", D1),
            open_row("C001", "Asha", "Rao", "a@example.com", "Pune", "MH", D1),
        ],
    )
    batch = customer_batch(lines(spark, [("C001", "Asha", "Rao", "a@example.com", "Pune", "MH", D2)]))
    got = rows(scd2.apply_batch(d, batch, D2, T1))
    assert got == sorted(
        [
            ("C001", "Asha", "Rao", "a@example.com", "Mumbai", "MH", D1, D2, False),
            ("C001", "Asha", "Rao", "a@example.com", "Pune", "MH", D1, None, True),
        ],
        key=repr,
    )


def test_key_with_only_closed_rows_is_new(spark):
    d = dim(spark, [("C009", "Ola", "Kim", None, "Kochi", "KL", D1, D2, False, T0)])
    batch = customer_batch(lines(spark, [("C009", "Ola", "Kim", None, "Kochi", "KL", D3)]))
    status = scd2.classify(scd2.current_rows(d), batch).collect()
    assert [(r[0], r[1]) for r in status] == [("C009", "new")]
    out = rows(scd2.apply_batch(d, batch, D3, T1))
    assert len(out) == 2 and ("C009", "Ola", "Kim", None, "Kochi", "KL", D3, None, True) in out


def test_classify_and_null_safe_change(spark):
    status = dict(
        (r[0], r[1]) for r in scd2.classify(scd2.current_rows(base(spark)), day2(spark)).collect()
    )
    assert status == {"C001": "changed", "C002": "changed", "C003": "unchanged", "C004": "absent", "C005": "new"}
    plain = scd2.expire(base(spark), day2(spark), D2, null_safe=False)
    closed = sorted(r[0] for r in plain.where(~F.col("is_current")).collect())
    assert closed == ["C001"]  # plain <> misses the change from NULL


def test_batch_picks_latest_file_then_greatest_values(spark):
    late = dt.datetime(2026, 2, 21, 9, 0)
    early = dt.datetime(2026, 2, 21, 8, 0)
    b = customer_batch(
        lines(
            spark,
            [
                ("C001", "A", "R", None, "Zeta", "MH", D2, "f1.csv", early),
                ("C001", "A", "R", None, "Alpha", "MH", D2, "f2.csv", late),
                ("C002", "B", "N", None, None, "DL", D2, "f2.csv", late),
                ("C002", "B", "N", None, "Agra", "DL", D2, "f2.csv", late),
            ],
        )
    )
    assert sorted((tuple(r) for r in b.collect()), key=repr) == [
        ("C001", "A", "R", None, "Alpha", "MH"),
        ("C002", "B", "N", None, "Agra", "DL"),
    ]


def brute_force_replay(spark, start, all_lines, now):
    """Apply each date's batch in order with the one-batch operator."""
    current = start
    for (d,) in sorted(all_lines.select("load_date").distinct().collect()):
        current = scd2.apply_batch(current, customer_batch(all_lines, d), d, now)
        current = current.checkpoint(eager=True)
    return current


def test_set_based_replay_equals_batch_by_batch(spark):
    start = dim(
        spark,
        [
            open_row("C001", "Asha", "Rao", "a@example.com", "Mumbai", "MH", D1),
            open_row("C002", "Ben", "Ng", None, "Delhi", "DL", D1),
            open_row("C002", "Ben", "Ng", None, "Noida", "UP", D1),  # two current rows
            ("C003", "Cai", "Lu", None, "Pune", "MH", dt.date(2026, 1, 1), D1, False, T0),  # closed only
            open_row("C004", "Dev", "Iyer", None, "Goa", "GA", D1),
            open_row(None, "Nul", "Key", None, "X", "Y", D1),
        ],
    )
    drops = lines(
        spark,
        [
            ("C001", "Asha", "Rao", "a@example.com", "Pune", "MH", D2),
            ("C001", "Asha", "Rao", "a@example.com", "Mumbai", "MH", D3),  # moves back
            ("C002", "Ben", "Ng", None, "Noida", "UP", D2),  # equals one current row
            ("C002", "Ben", "Ng", None, "Noida", "UP", D3),
            ("C003", "Cai", "Lu", None, "Pune", "MH", D3),
            ("C004", "Dev", "Iyer", None, "Goa", "GA", D3),
            ("C006", "Fay", "Ho", None, "Kota", "RJ", D2),
            ("C006", "Fay", "Ho", "fay@example.com", "Kota", "RJ", D3),
            ("C006", "Fay", "Ho", "fay@example.com", "Kota ", "RJ", D3),  # conflicting line, same file
        ],
    )
    expected = rows(brute_force_replay(spark, start, drops, T1))
    got = rows(history.replay(start, drops, T1))
    assert got == expected


def test_set_based_replay_on_sample_tables(spark, sf0001):
    prior = spark.read.parquet(f"{sf0001}/dim_customer_prior.parquet").drop("customer_sk")
    drops = spark.read.parquet(f"{sf0001}/customer_drops.parquet")
    dates = sorted(r[0] for r in drops.select("load_date").distinct().collect())[:6]
    some = drops.where(F.col("load_date").isin(dates))
    expected = rows(brute_force_replay(spark, prior, some, T1))
    assert rows(history.replay(prior, some, T1)) == expected


def test_a_batch_is_merged_with_one_shuffle_and_no_join(spark):
    current = dim(spark, [open_row("A", "Ann", "Ax", None, "Oslo", "OS", D1), open_row(None, "Ann", "Ax", None, "Oslo", "OS", D1)])
    batch = lines(spark, [("A", "Ann", "Ax", None, "Rome", "RO", D2)]).select("customer_id", "first_name", "last_name", "email", "city", "state")
    merged = scd2.merge_current(current, batch, D2, T1)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    found = {(r["customer_id"], r["city"], r["is_current"], r["_opened"]) for r in merged.collect()}
    assert found == {("A", "Oslo", False, False), ("A", "Rome", True, True), (None, "Oslo", True, False)}
