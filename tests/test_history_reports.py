"""Reports over the replayed history, against plain-Python versions of the same rules."""

import datetime as dt
from collections import Counter, defaultdict

from tests.test_jobs import NOW, no_stamp
from tidemark.operators import history
from tidemark.plans import dimension, orders, replay
from tidemark.session import run_folder
from tidemark.sources import inputs

TRACKED = ("first_name", "last_name", "email", "city", "state")


def low(values):
    """An ordering of values in which null comes first."""
    return tuple((v is not None, v) if v is not None else (False,) for v in values)


def test_attribute_changes_equal_drops_applied_one_by_one(spark, sf0001):
    current = defaultdict(list)
    for r in inputs.prior_dimension(spark, sf0001).where("is_current and customer_id is not null").collect():
        current[r.customer_id].append((low((r.effective_start_date, r.created_at)), tuple(r[c] for c in TRACKED)))
    batches = defaultdict(dict)
    for r in inputs.customer_drops(spark, sf0001).collect():
        rows = batches[r.load_date]
        row = (low((r.file_modified_at,)), tuple(r[c] for c in TRACKED))
        if r.customer_id is not None:
            rows[r.customer_id] = max(rows.get(r.customer_id, row), row, key=lambda x: (x[0], low(x[1])))
    want = {}
    for day in sorted(batches):
        counts = Counter({c: 0 for c in TRACKED})
        for key, (_, new) in batches[day].items():
            if current[key] and all(old != new for _, old in current[key]):
                latest = max(current[key], key=lambda x: (x[0], low(x[1])))[1]
                counts.update(c for c, a, b in zip(TRACKED, latest, new) if a != b)
            current[key] = [(low((day, NOW)), new)]
        want |= {(day, c): n for c, n in counts.items()}
    got = dimension.customer_attribute_changes(spark, sf0001).collect()
    assert {(r.load_date, r.column_name): r.changed_keys for r in got} == want
    assert len(got) == len(want) and sum(want.values()) > 0


def test_customers_per_state_equal_a_count_of_every_day(spark, sf0001):
    versions = dimension.replayed_history(spark, sf0001, NOW).where("customer_id is not null").collect()
    days = {v.effective_start_date for v in versions} | {v.effective_end_date for v in versions if v.effective_end_date}
    want, last = {}, Counter()
    for day in sorted(days):
        valid = {(v.customer_id, v.state) for v in versions if v.effective_start_date <= day and (v.effective_end_date is None or day < v.effective_end_date)}
        now = Counter(state for _, state in valid)
        want |= {(s, day): now[s] for s in set(now) | set(last) if now[s] != last[s]}
        last = now
    got = dimension.customers_per_state_over_time(spark, sf0001).collect()
    assert {(r.state, r.from_date): r.customers for r in got} == want
    assert len(got) == len(want)


def test_repaired_dimension_is_a_chain_and_stays_as_it_is(spark, sf0001):
    gold = run_folder(spark, "repair-case")
    first = dimension.dim_history_repair(spark, sf0001, gold)
    chains = defaultdict(list)
    for r in first.orderBy("effective_start_date").collect():
        chains[r.customer_id].append(r)
    known = {r[0] for r in inputs.prior_dimension(spark, sf0001).select("customer_id").distinct().collect()} - {None}
    assert set(chains) == known
    for chain in chains.values():
        assert [r.effective_end_date for r in chain] == [r.effective_start_date for r in chain[1:]] + [None]
        assert [r.is_current for r in chain] == [False] * (len(chain) - 1) + [True]
    assert no_stamp(dimension.dim_history_repair(spark, sf0001, gold)) == no_stamp(first)


def test_every_order_of_a_customer_finds_a_version_after_inferred_ones(spark, sf0001):
    done = dimension.dim_inferred_members(spark, sf0001, NOW).collect()
    known = dimension.replayed_history(spark, sf0001, NOW)
    assert sorted((repr(r[:-1]) for r in done if not r.is_inferred)) == sorted(repr(tuple(r)) for r in known.collect())
    starts = {}
    for r in done:
        starts[r.customer_id] = min(starts.get(r.customer_id, r.effective_start_date), r.effective_start_date)
    first_orders = {}
    for o in orders.orders_latest(spark, sf0001).where("customer_id is not null and order_date is not null").collect():
        first_orders[o.customer_id] = min(first_orders.get(o.customer_id, o.order_date), o.order_date)
    assert all(starts[c] <= day for c, day in first_orders.items())
    inferred = [r for r in done if r.is_inferred]
    assert inferred and len({r.customer_id for r in inferred}) == len(inferred)
    for r in inferred:
        assert r.effective_start_date == first_orders[r.customer_id]
        assert r.is_current == (r.effective_end_date is None)
        assert all(r[c] is None for c in TRACKED) and r.created_at is not None


def test_orders_get_the_key_of_the_version_valid_on_their_date(spark, sf0001):
    prior = inputs.prior_dimension(spark, sf0001).collect()
    top = max((r.customer_sk for r in prior if r.customer_sk is not None and 1 <= r.customer_sk <= 10**12), default=0)
    versions = dimension.keyed_history(spark, sf0001, NOW).collect()
    opened = sorted((r for r in versions if r.precedence.opened_by_drop), key=lambda r: (r.effective_start_date, r.customer_id))
    assert [r.customer_sk for r in opened] == list(range(top + 1, top + 1 + len(opened)))
    of = defaultdict(list)
    for v in versions:
        of[v.customer_id].append(v)
    got = {r.order_id: r for r in orders.orders_with_customer_version_sk(spark, sf0001).collect()}
    state = orders.orders_latest(spark, sf0001).where("order_date is not null").collect()
    assert len(got) == len(state)
    for o in state:
        valid = [
            v for v in of[o.customer_id]
            if o.customer_id is not None and v.effective_start_date <= o.order_date and (v.effective_end_date is None or o.order_date < v.effective_end_date)
        ]
        best = max(valid, key=lambda v: low((v.effective_start_date, *v.precedence)), default=None)
        want = (best.customer_sk, best.effective_start_date) if best else (None, None)
        assert (got[o.order_id].customer_sk, got[o.order_id].version_start) == want


def test_late_drop_starts_from_the_snapshot_before_it(spark, sf0001):
    state = run_folder(spark, "snapshots-case")
    seed, drops = inputs.prior_dimension(spark, sf0001).drop("customer_sk"), inputs.customer_drops(spark, sf0001)
    want = no_stamp(history.replay(seed, drops, NOW))
    built = replay.dim_replay_from_checkpoint(spark, sf0001, dt.date(2026, 2, 20), state, NOW)
    assert no_stamp(built) == want
    # With the drops before the late one, and a seed that would give other rows: only the snapshot explains the result.
    again = replay.roll_forward(spark, seed.limit(0), drops.where("load_date <= '2026-02-21'"), state, NOW)
    assert no_stamp(again) == no_stamp(history.replay(seed, drops.where("load_date <= '2026-02-21'"), NOW))
    assert no_stamp(replay.roll_forward(spark, seed.limit(0), drops, state, NOW)) == want
