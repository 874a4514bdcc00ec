"""Orders whose customer version a late drop changes, against a scan of both histories in plain Python."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators.dedupe import typed_order_state
from tidemark.plans import restate
from tidemark.session import run_folder
from tidemark.sources import inputs

LATE = dt.date(2026, 2, 20)


def versions_by_customer(dim, drops):
    found = {}
    for v in restate.ranked_versions(dim, drops).collect():
        found.setdefault(v["customer_id"], []).append(v)
    return found


def version_at(versions, day):
    def order(v):
        texts = [(v[c] is not None, v[c] or "") for c in restate.TRACKED_COLUMNS]
        return v["effective_start_date"], v["precedence"]["opened"], v["precedence"]["prior_created_at"] or dt.datetime.min, texts

    valid = [v for v in versions if v["effective_start_date"] <= day and (v["effective_end_date"] is None or day < v["effective_end_date"])]
    best = max(valid, key=order, default=None)
    return tuple(best[c] for c in restate.VERSION_COLUMNS) if best else (None,) * 6


def test_late_drop_corrects_only_the_orders_it_changes(spark, sf001):
    dim, drops = inputs.prior_dimension(spark, sf001), inputs.customer_drops(spark, sf001)
    old, new = versions_by_customer(dim, drops.where(F.col("load_date") != F.lit(LATE))), versions_by_customer(dim, drops)
    orders = typed_order_state(inputs.order_drops(spark, sf001)).where("order_date IS NOT NULL").collect()
    at = {o["order_id"]: (o["customer_id"], o["order_date"]) for o in orders}
    before = {i: version_at(old.get(c, []) if c is not None else [], d) for i, (c, d) in at.items()}
    after = {i: version_at(new.get(c, []) if c is not None else [], d) for i, (c, d) in at.items()}
    expected = {(i, *at[i], before[i][0], *before[i][4:], after[i][0], *after[i][4:]) for i in at if before[i] != after[i]}

    fact = run_folder(spark, "fact-case")
    found = [tuple(r) for r in restate.fact_restate_late_drop(spark, sf001, LATE, fact).collect()]
    assert len(found) == len(expected) > 0 and set(found) == expected
    for _ in range(2):
        table = spark.read.schema(restate.FACT_SCHEMA).parquet(fact).collect()
        assert len(table) == len(at) and {r["order_id"]: tuple(r[c] for c in restate.VERSION_COLUMNS) for r in table} == after
        assert restate.fact_restate_late_drop(spark, sf001, LATE, fact).count() == 0
    assert restate.fact_restate_late_drop(spark, sf001, dt.date(2026, 2, 15)).count() == 0
