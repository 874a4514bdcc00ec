"""Jobs over the sample tables: laws that hold without a reference statement."""

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.builders import T1
from tidemark.operators import history
from tidemark.operators.dedupe import typed_order_state
from tidemark.plans import dimension, lakehouse, orders, replay
from tidemark.session import run_folder
from tidemark.sources import inputs, layers

NOW = dt.datetime(2026, 3, 2, 0, 0, 0)


def no_stamp(df):
    cols = [c for c in df.columns if c != "created_at"]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_durable_replay_resumes_with_same_rows(spark, sf0001):
    seed = inputs.prior_dimension(spark, sf0001).drop("customer_sk")
    drops = inputs.customer_drops(spark, sf0001)
    state = run_folder(spark, "replay-case")
    partial = replay.replay_drops(spark, seed, drops, state, NOW, stop_after=5)
    assert len(replay.applied_dates(spark, state)) == 5
    assert partial.count() > 0
    resumed = replay.replay_drops(spark, seed, drops, state, NOW)
    n_dates = drops.select("load_date").distinct().count()
    assert len(replay.applied_dates(spark, state)) == n_dates
    assert no_stamp(resumed) == no_stamp(history.replay(seed, drops, T1))


def test_scd2_apply_rerun_changes_nothing(spark, sf0001):
    gold = run_folder(spark, "gold-case")
    first = dimension.scd2_apply(spark, sf0001, now=NOW, gold=gold)
    rows_first = no_stamp(first)
    prior = inputs.prior_dimension(spark, sf0001)
    assert first.count() >= prior.count()
    from tidemark.operators import scd2
    from tidemark.operators.dedupe import customer_batch

    again = scd2.apply_batch(first, customer_batch(inputs.customer_drops(spark, sf0001), dimension.CUSTOMER_LOAD_DATE), dimension.CUSTOMER_LOAD_DATE, NOW)
    assert no_stamp(again) == rows_first


def test_lakehouse_run_rerun_and_missing_drop(spark, sf0001):
    lake = lakehouse.LakePaths(run_folder(spark, "lake-case"))
    seed = inputs.prior_dimension(spark, sf0001).drop("customer_sk")
    cust = inputs.customer_drops(spark, sf0001).where(F.col("load_date") == F.lit("2026-02-01").cast("date"))
    ords = inputs.order_drops(spark, sf0001).where(F.col("load_date") == F.lit("2026-02-10").cast("date"))
    first = lakehouse.run_lakehouse(spark, cust, ords, lake, dt.date(2026, 2, 1), seed_dimension=seed, now=NOW)
    second = lakehouse.run_lakehouse(spark, cust, ords, lake, dt.date(2026, 2, 1), seed_dimension=seed, now=NOW)
    assert no_stamp(first) == no_stamp(second)
    fact = spark.read.parquet(lake.gold_fact)
    assert fact.count() == ords.count()
    assert fact.select("created_at").distinct().count() == 1
    missing = inputs.customer_drops(spark, sf0001).where(F.col("load_date") == F.lit("2026-02-15").cast("date"))
    try:
        lakehouse.run_lakehouse(spark, missing, ords, lake, dt.date(2026, 2, 15), seed_dimension=seed, now=NOW)
        raise AssertionError("a missing drop must fail")
    except lakehouse.MissingBatchError:
        pass
    assert no_stamp(spark.read.parquet(lake.gold_dim + "/version=000002")) == no_stamp(second)


def test_sequence_key_assign_continues_after_largest_sequence_key(spark, sf0001):
    out = dimension.sequence_key_assign(spark, sf0001, now=NOW)
    prior = inputs.prior_dimension(spark, sf0001)
    top = prior.where((F.col("customer_sk") >= 1) & (F.col("customer_sk") <= 10**12)).agg(F.max("customer_sk")).first()[0]
    fresh = out.where(F.col("effective_start_date") == F.lit("2026-02-01").cast("date")).orderBy("customer_id").collect()
    assert [r["customer_sk"] for r in fresh] == list(range(top + 1, top + 1 + len(fresh)))


def test_dim_initial_load_numbers_keys_in_id_order(spark, sf0001):
    out = dimension.dim_initial_load(spark, sf0001, now=NOW).orderBy("customer_sk").collect()
    ids = [r["customer_id"] for r in out]
    assert ids == sorted(ids, key=lambda s: s.encode("utf-8"))
    assert [r["customer_sk"] for r in out] == list(range(1, len(out) + 1))
    assert len({r["created_at"] for r in out}) == 1


def test_approximate_reports_within_tolerance(spark, sf001):
    con = duckdb.connect()
    od = f"read_parquet('{sf001}/order_drops.parquet')"
    exact = dict(con.execute(f"SELECT load_date, count(DISTINCT customer_id) FROM {od} GROUP BY 1").fetchall())
    for r in orders.approx_distinct_customers_daily(spark, sf001).collect():
        assert abs(r["customers"] - exact[r["load_date"]]) <= 0.05 * exact[r["load_date"]]
    amounts = sorted(r[0] for r in orders.orders_latest(spark, sf001).where("total_amount IS NOT NULL").select("total_amount").collect())
    n = len(amounts)
    for r in orders.order_amount_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, v in enumerate(amounts) if v == r["amount"]]
        assert any(abs(k - r["quantile"] * n) <= 0.01 * n for k in ranks)


def test_bronze_scan_of_missing_date_is_empty(spark, sf0001, scratch):
    from tidemark.schemas import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA
    from tidemark.sources import bronze

    bronze.land_batches(inputs.customer_drops(spark, sf0001), scratch, "customers", CUSTOMER_COLUMNS)
    assert bronze.read_batch(spark, scratch, "customers", CUSTOMER_SCHEMA, "2026-02-15", missing="empty").count() == 0
    got = bronze.read_batch(spark, scratch, "customers", CUSTOMER_SCHEMA, "2026-02-16")
    want = inputs.customer_drops(spark, sf0001).where(F.col("load_date") == F.lit("2026-02-16").cast("date"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.select(*CUSTOMER_COLUMNS, "load_date").collect()), key=repr)


def test_point_in_time_jobs_equal_brute_force(spark, sf0001):
    """Each order's version found by scanning all versions of its customer in plain Python."""
    got = {r["order_id"]: (r["city"], r["state"]) for r in orders.orders_with_customer_version(spark, sf0001).collect()}
    history_rows = dimension.replayed_history(spark, sf0001, now=NOW).collect()
    by_customer = {}
    for v in history_rows:
        by_customer.setdefault(v["customer_id"], []).append(v)
    state = orders.orders_latest(spark, sf0001).where("order_date IS NOT NULL").collect()
    assert len(got) == len(state)
    sales = {}
    for o in state:
        valid = [
            v
            for v in by_customer.get(o["customer_id"], [])
            if o["customer_id"] is not None
            and v["effective_start_date"] <= o["order_date"]
            and (v["effective_end_date"] is None or o["order_date"] < v["effective_end_date"])
        ]
        best = max(valid, key=lambda v: (v["effective_start_date"], v["created_at"], v["city"] or "", v["state"] or ""), default=None)
        want = (best["city"], best["state"]) if best else (None, None)
        assert got[o["order_id"]] == want, o["order_id"]
        key = (o["order_date"].replace(day=1), want[1])
        n, rev = sales.get(key, (0, None))
        amount = o["total_amount"]
        sales[key] = (n + 1, rev if amount is None else (amount if rev is None else rev + amount))
    report = {(r["month"], r["state"]): (r["orders"], r["revenue"]) for r in orders.sales_by_state(spark, sf0001).collect()}
    assert set(report) == set(sales)
    for k, (n, rev) in sales.items():
        assert report[k][0] == n
        assert (report[k][1] is None and rev is None) or abs(report[k][1] - rev) < 1e-6 * max(1.0, abs(rev))


def test_durable_replay_in_chunks_equals_one_drop_per_step(spark, sf0001):
    seed = inputs.prior_dimension(spark, sf0001).drop("customer_sk")
    drops = inputs.customer_drops(spark, sf0001)
    one = replay.replay_drops(spark, seed, drops, run_folder(spark, "replay-one"), NOW)
    state = run_folder(spark, "replay-chunks")
    replay.replay_drops(spark, seed, drops, state, NOW, drops_per_step=10, stop_after=1)
    assert len(replay.applied_dates(spark, state)) == 10
    chunked = replay.replay_drops(spark, seed, drops, state, NOW, drops_per_step=10)
    assert no_stamp(chunked) == no_stamp(one)


def test_lakehouse_run_from_csv_raw_zone(spark, sf0001, scratch):
    from tidemark.schemas import CUSTOMER_COLUMNS, CUSTOMER_SCHEMA, ORDER_COLUMNS, ORDER_TEXT_SCHEMA
    from tidemark.sources import bronze

    raw = f"{scratch}/raw"
    bronze.land_batches(inputs.customer_drops(spark, sf0001), raw, "customers", CUSTOMER_COLUMNS)
    bronze.land_batches(inputs.order_drops(spark, sf0001), raw, "orders", ORDER_COLUMNS)
    cust = bronze.read_batch(spark, raw, "customers", CUSTOMER_SCHEMA, "2026-02-01", with_file_info=True)
    ords = bronze.read_batch(spark, raw, "orders", ORDER_TEXT_SCHEMA, "2026-02-10", with_file_info=True)
    lake = lakehouse.LakePaths(f"{scratch}/lake")
    seed = inputs.prior_dimension(spark, sf0001).drop("customer_sk")
    gold = lakehouse.run_lakehouse(spark, cust, ords, lake, dt.date(2026, 2, 1), seed_dimension=seed, now=NOW)
    drop = inputs.customer_drops(spark, sf0001).where(F.col("load_date") == F.lit("2026-02-01").cast("date"))
    assert spark.read.parquet(lake.silver_customers).count() == drop.count()
    assert spark.read.parquet(lake.gold_fact).count() == ords.count()
    keys = [r[0] for r in drop.where("customer_id IS NOT NULL").select("customer_id").distinct().collect()]
    current = gold.where("is_current AND customer_id IS NOT NULL").groupBy("customer_id").count()
    counts = {r[0]: r[1] for r in current.collect()}
    assert all(counts.get(k, 0) >= 1 for k in keys)
    # Outside the keys with several current rows in the prior dimension, every batch key has exactly one.
    dirty = {r[0] for r in seed.where("is_current").groupBy("customer_id").count().where("count > 1").collect()}
    assert all(counts[k] == 1 for k in keys if k not in dirty)


def test_drops_applied_one_by_one_to_a_gold_table_keep_their_history(spark, sf0001):
    gold = run_folder(spark, "gold-case")
    first, second = dt.date(2026, 2, 1), dt.date(2026, 2, 3)
    dimension.scd2_apply(spark, sf0001, first, NOW, gold)
    both = dimension.scd2_apply(spark, sf0001, second, NOW, gold)
    seed = inputs.prior_dimension(spark, sf0001).drop("customer_sk")
    drops = inputs.customer_drops(spark, sf0001).where(F.col("load_date").isin(first, second))
    assert no_stamp(both) == no_stamp(history.replay(seed, drops, T1))
    again = dimension.scd2_apply(spark, sf0001, second, NOW + dt.timedelta(hours=1), gold)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, both.collect()))


def test_replay_takes_late_drops_and_stops_inside_a_step(spark, sf0001, monkeypatch):
    seed = inputs.prior_dimension(spark, sf0001).drop("customer_sk")
    dates = [dt.date(2026, 2, d) for d in (1, 2, 3, 4, 5, 6)]
    drops = inputs.customer_drops(spark, sf0001).where(F.col("load_date").isin(dates))
    state = run_folder(spark, "replay-late")
    replay.replay_drops(spark, seed, drops.where(F.col("load_date").isin(dates[0], dates[3])), state, NOW)
    write = replay.layers.write_version

    def stop_before_snapshot(*args):
        raise InterruptedError

    def stop_after_snapshot(*args):
        write(*args)
        raise InterruptedError

    for stop in (stop_before_snapshot, stop_after_snapshot):
        monkeypatch.setattr(replay.layers, "write_version", stop)
        try:
            replay.replay_drops(spark, seed, drops, state, NOW, drops_per_step=2)
            raise AssertionError("the step must stop")
        except InterruptedError:
            pass
    assert len(replay.applied_dates(spark, state)) == 4
    monkeypatch.setattr(replay.layers, "write_version", write)
    resumed = replay.replay_drops(spark, seed, drops, state, NOW, drops_per_step=2)
    assert no_stamp(resumed) == no_stamp(history.replay(seed, drops, T1))


def test_orders_merged_drop_by_drop_equal_all_at_once(spark, sf0001):
    table = run_folder(spark, "orders-case")
    dates = [r[0] for r in inputs.order_drops(spark, sf0001).select("load_date").distinct().collect()]
    for date in sorted(dates)[:4]:
        merged = orders.orders_latest(spark, sf0001, table, date)
    rows = no_stamp(merged)
    assert rows == no_stamp(typed_order_state(inputs.order_drops(spark, sf0001).where(F.col("load_date").isin(sorted(dates)[:4]))))
    assert no_stamp(orders.orders_latest(spark, sf0001, table, sorted(dates)[1])) == rows


def test_silver_loads_from_csv_and_keeps_the_table_on_a_wrong_header(spark, sf0001, scratch):
    from tidemark.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS
    from tidemark.sources import bronze

    first, second = dt.date(2026, 2, 1), dt.date(2026, 2, 2)
    drops = inputs.customer_drops(spark, sf0001).where(F.col("load_date") == F.lit("2026-02-01").cast("date"))
    bronze.land_batch(drops.select(*CUSTOMER_COLUMNS), scratch, "customers", first)
    swapped = [CUSTOMER_COLUMNS[1], CUSTOMER_COLUMNS[0], *CUSTOMER_COLUMNS[2:]]
    bronze.land_batch(drops.select(*swapped), scratch, "customers", second)
    silver = lakehouse.load_silver_customers(spark, scratch, f"{scratch}/silver", first, first)
    rows = sorted(map(repr, silver.collect()))
    assert rows == sorted(map(repr, drops.select(*CUSTOMER_COLUMNS, "load_date").collect()))
    for date in (second, dt.date(2026, 2, 15)):  # a wrong header, and no drop
        with pytest.raises(Exception):
            lakehouse.load_silver_customers(spark, scratch, f"{scratch}/silver", date, first)
    assert sorted(map(repr, lakehouse.layers.read_versioned(spark, f"{scratch}/silver").collect())) == rows

    lines = inputs.order_drops(spark, sf0001).where(F.col("load_date") == F.lit("2026-02-10").cast("date"))
    bronze.land_batch(lines.select(*ORDER_COLUMNS), scratch, "orders", dt.date(2026, 2, 10))
    typed = lakehouse.load_silver_orders(spark, scratch, f"{scratch}/silver-orders", dt.date(2026, 2, 10), NOW)
    assert no_stamp(typed) == no_stamp(lakehouse.silver_order_rows(lines, NOW))


def test_snapshot_run_replaces_gold_with_the_drop(spark, sf0001):
    gold = lakehouse.lakehouse_snapshot_run(spark, sf0001, run_date=dt.date(2026, 3, 1), now=NOW)
    drop = inputs.customer_drops(spark, sf0001).where(F.col("load_date") == F.lit("2026-02-01").cast("date"))
    want = [tuple(r) + (dt.date(2026, 3, 1), None, True) for r in drop.select("customer_id", "first_name", "last_name", "email", "city", "state").collect()]
    assert no_stamp(gold) == sorted(want, key=repr)
