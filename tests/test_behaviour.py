"""Buying reports and identity groups against plain-Python versions on built rows."""

import datetime as dt
import random
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import pytest

from tests.builders import lines
from tidemark.operators.baskets import shared_buyers, top_partners
from tidemark.operators.components import connected_groups
from tidemark.plans import behaviour
from tidemark.session import run_folder


@pytest.mark.parametrize("piece", [4, 256])
def test_shared_buyers_with_a_customer_who_bought_almost_everything(spark, piece):
    rng = random.Random(4)
    baskets = {b: set(rng.sample(range(60), rng.randint(1, 6))) for b in range(80)} | {900: set(range(60)) - {7}, 901: set(range(30)), 902: {59}}
    counts = Counter(pair for items in baskets.values() for pair in combinations(sorted(items), 2))
    rows = [(b, i) for b, items in baskets.items() for i in items]
    found = shared_buyers(spark.createDataFrame(rows, "buyer long, item long").repartition(4), 60, piece)
    assert {(r["left"], r["right"]): r["buyers"] for r in found.collect()} == counts
    partners = defaultdict(list)
    for (a, b), n in counts.items():
        partners[a].append((-n, b))
        partners[b].append((-n, a))
    expected = [(item, rank, other, -n) for item, near in partners.items() for rank, (n, other) in enumerate(sorted(near)[:10], 1)]
    assert sorted(map(tuple, top_partners(found, 10).collect())) == sorted(expected)


def test_groups_along_long_chains(spark):
    rng = random.Random(1)
    order = rng.sample(range(300), 300)
    chain = [tuple(sorted(p, reverse=True)) for p in zip(order, order[1:])]
    star = [(1000 + i, 500) for i in range(1, 60)] + [(1000, 500)]
    links = spark.createDataFrame(chain + star + chain[:5], "high long, low long")
    found = {r["node"]: r["least"] for r in connected_groups(links).collect()}
    assert found == {n: 0 for n in range(1, 300)} | {1000 + i: 500 for i in range(60)}
    assert connected_groups(links.limit(0)).count() == 0


def normal(text):
    return unicodedata.normalize("NFC", text or "").strip(" \t\n\r\f\x0b").lower() or None


def people(rows):
    """Union-find over ids that share a spelling, or email and first name."""
    parent = {r[0]: r[0] for r in rows if r[0] is not None}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    seen = {}
    for customer_id, email, first_name in rows:
        if customer_id is None:
            continue
        for mark in [("id", normal(customer_id)), ("mail", normal(email), normal(first_name))]:
            if None not in mark:
                a, b = root(seen.setdefault(mark, customer_id)), root(customer_id)
                parent[max(a, b)] = min(a, b)
    sizes = Counter(root(x) for x in parent)
    return sorted((x, root(x), sizes[root(x)]) for x in parent)


def test_identity_groups_on_built_rows(spark, scratch):
    # Made-up customers: spellings of one id, a shared mailbox, a chain over several ids, composed and decomposed accents.
    day = dt.date(2026, 2, 1)
    rows = [("C1", "José", "x", "a@example.com"), (" c1", "Ann", "x", None), ("C2", "José ", "y", "A@example.com"), ("C3", "Ben", "y", "a@example.com")]
    rows += [("C2", "Di", "y", "d@example.com"), ("C9", "DI", None, " d@example.com"), ("C9", "Di", None, "e@example.com"), ("C8", "di", None, "e@example.com")]
    rows += [("C4", None, None, "d@example.com"), ("C5", "", None, "d@example.com"), (" ", "Di", None, ""), ("", "Di", None, ""), (None, "Di", "y", "d@example.com"), ("C3", "Ben", "y", "a@example.com")]
    lines(spark, [(i, f, n, m, "Oslo", "OS", day) for i, f, n, m in rows]).write.parquet(f"{scratch}/customer_drops.parquet")
    found = behaviour.customer_identity_groups(spark, scratch)
    assert sorted(map(tuple, found.collect())) == people([(i, m, f) for i, f, _, m in rows])


def test_identity_groups_on_the_tables(spark, sf001):
    rows = duckdb.sql(f"select distinct customer_id, email, first_name from '{sf001}/customer_drops.parquet'").fetchall()
    assert sorted(map(tuple, behaviour.customer_identity_groups(spark, sf001).collect())) == people(rows)


@pytest.mark.parametrize("size", [16_384, 1500])
def test_active_customers_from_daily_sketches(spark, sf001, monkeypatch, size):
    monkeypatch.setattr(behaviour, "SKETCH_SIZE", size)
    table = run_folder(spark, "buyers-case")
    behaviour.active_customers_by_period(spark, sf001, table, dt.date(2026, 2, 12))
    found = sorted(map(tuple, behaviour.active_customers_by_period(spark, sf001, table).collect()))
    again = behaviour.active_customers_by_period(spark, sf001, table, dt.date(2026, 2, 10))
    assert sorted(map(tuple, again.collect())) == found
    exact = duckdb.sql(
        f"""with days as (select customer_id, try_cast(d as date) d from (select customer_id, trim(order_date, ' ' || chr(9) || chr(10)) d from '{sf001}/order_drops.parquet')
            where customer_id is not null and regexp_full_match(d, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') and try_cast(d as date) is not null)
            select p, date_trunc(p, d)::date, count(distinct customer_id) from days, (values ('week'), ('month')) v(p) group by all order by all"""
    ).fetchall()
    assert [r[:2] for r in found] == sorted(r[:2] for r in exact)
    assert all(abs(a[2] - b[2]) <= 0.05 * b[2] for a, b in zip(found, sorted(exact)))
