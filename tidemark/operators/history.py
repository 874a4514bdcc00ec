"""Apply many dated batches to a type-2 dimension in one set-based pass.

Applying batches one after another has a closed form.  Take, per key, its batch rows
``v1 .. vn`` in date order ``d1 < .. < dn`` and its current rows ``C`` before the first batch:

* after a batch that holds the key, the key's current values are exactly that batch row,
  so from the second batch on a version opens at ``di`` exactly when ``vi`` differs from
  ``v(i-1)``;
* at ``d1`` a version opens when no row of ``C`` equals ``v1``;
* a row ``r`` of ``C`` closes at ``d1`` when it differs from ``v1``, otherwise at the key's
  first later change (or stays open);
* each opened version ends where the key's next opened version starts.

So the whole replay is one window over the batch rows per key plus two joins with the
per-key summary, with no loop over dates: the cost grows with the data, not with the
number of batches.  The same pieces give the per-batch classification counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.compare import same
from tidemark.operators.dedupe import latest_per_key
from tidemark.operators.scd2 import clock, closed_rows, current_rows
from tidemark.schemas import CUSTOMER_DIM, DimensionSpec


def dated_batches(drops: DataFrame, spec: DimensionSpec = CUSTOMER_DIM, up_to: dt.date | str | None = None) -> DataFrame:
    """One row per (key, load_date): the batch row of that key in that drop.

    Afterwards a key has at most one row per drop date, which keeps the per-key window below
    bounded however many lines a key had.
    """
    rows = drops if up_to is None else drops.where(F.col("load_date") <= F.lit(str(up_to)).cast("date"))
    best = latest_per_key(rows, list(spec.keys) + ["load_date"], ["file_modified_at"], spec.tracked)
    return best.select(*spec.keys, "load_date", *spec.tracked)


def _steps(batches: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Batch rows with their position per key, the previous one's values, and whether they differ."""
    w = Window.partitionBy(*spec.keys).orderBy("load_date")
    prev = F.lag(F.struct(*[F.col(t) for t in spec.tracked])).over(w)
    return batches.withColumns(
        {
            "_pos": F.row_number().over(w),
            "_before": prev,
            "_moved": ~same([F.col(t) for t in spec.tracked], [prev.getField(t) for t in spec.tracked]),
        }
    )


def _summary(steps: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Per key: first batch date and values, and the first later date whose row changed."""
    return steps.groupBy(*spec.keys).agg(
        F.min(F.struct("load_date", *[F.col(t) for t in spec.tracked])).alias("_first"),
        F.min(F.when((F.col("_pos") > 1) & F.col("_moved"), F.col("load_date"))).alias("_first_change"),
    )


def _prior_vs_first(dim: DataFrame, summary: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Current rows joined to their key's summary, flagged when equal to the first batch row."""
    cur = current_rows(dim, spec)
    j = cur.join(summary, on=list(spec.keys), how="left")
    eq = F.col("_first").isNotNull() & same(
        [F.col(t) for t in spec.tracked], [F.col(f"_first.{t}") for t in spec.tracked]
    )
    return j.withColumn("_eq_first", eq)


def replay(
    dim: DataFrame,
    drops: DataFrame,
    now: dt.datetime | None = None,
    spec: DimensionSpec = CUSTOMER_DIM,
    up_to: dt.date | str | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The dimension after applying every drop in ascending ``load_date`` order.

    Equal, row for row, to applying :func:`tidemark.operators.scd2.apply_batch` once per
    drop date (apart from ``created_at``, which is ``now`` on every row this call writes or
    closes).  ``dim`` has the unkeyed dimension columns.  Its further columns named in ``carry``
    are kept on its rows and null on the versions that drops open.
    """
    cols = list(spec.columns)
    stamp = clock(now)
    steps = _steps(dated_batches(drops, spec, up_to), spec)
    summary = _summary(steps, spec)
    prior = _prior_vs_first(dim, summary, spec)

    close_at = F.when(F.col("_first").isNull(), F.lit(None).cast("date")).when(
        ~F.col("_eq_first"), F.col("_first.load_date")
    ).otherwise(F.col("_first_change"))
    prior_out = prior.withColumn("_close_at", close_at).select(
        *[c for c in cols if c not in (spec.end, spec.flag, spec.created)],
        F.coalesce(F.col("_close_at"), F.col(spec.end)).alias(spec.end),
        F.when(F.col("_close_at").isNotNull(), F.lit(False)).otherwise(F.col(spec.flag)).alias(spec.flag),
        F.when(F.col("_close_at").isNotNull(), stamp).otherwise(F.col(spec.created)).alias(spec.created),
        *carry,
    )

    kept_first = prior.groupBy(*spec.keys).agg(F.max("_eq_first").alias("_kept"))
    opened = (
        steps.join(kept_first, on=list(spec.keys), how="left")
        .where(((F.col("_pos") > 1) & F.col("_moved")) | ((F.col("_pos") == 1) & ~F.coalesce(F.col("_kept"), F.lit(False))))
    )
    nxt = F.lead("load_date").over(Window.partitionBy(*spec.keys).orderBy("load_date"))
    opened_out = opened.select(
        *spec.attributes,
        F.col("load_date").alias(spec.start),
        nxt.alias(spec.end),
        nxt.isNull().alias(spec.flag),
        stamp.alias(spec.created),
        *[F.lit(None).cast(dim.schema[c].dataType).alias(c) for c in carry],
    )
    cols += carry
    return closed_rows(dim, spec).select(*cols).unionByName(prior_out.select(*cols)).unionByName(opened_out.select(*cols))


def rebuild_keys(
    previous: DataFrame,
    seed: DataFrame,
    touched: DataFrame,
    drops: DataFrame,
    now: dt.datetime | None = None,
    spec: DimensionSpec = CUSTOMER_DIM,
) -> DataFrame:
    """``previous`` with the histories of the ``touched`` keys replayed anew from ``seed``.

    This is how a drop enters that comes after later ones were applied: ``drops`` holds it and all
    drops applied before, and the keys' histories come out as if all had come in date order.
    ``touched`` may repeat keys; null keys are passed over.
    """
    keys, columns = list(spec.keys), list(spec.columns)
    touched = touched.select(*keys).dropna().distinct()
    rebuilt = replay(seed.select(*columns).join(touched, keys, "left_semi"), drops.join(touched, keys, "left_semi"), now, spec)
    return previous.join(touched, keys, "left_anti").select(*columns).unionByName(rebuilt.select(*columns))


def change_counts(dim: DataFrame, drops: DataFrame, spec: DimensionSpec = CUSTOMER_DIM) -> DataFrame:
    """Per drop date, in replay order: keys new, changed, unchanged and absent at that step.

    ``absent`` counts keys that had a current row before the drop but are not in it; rows
    without a key are ignored on both sides.
    """
    steps = _steps(dated_batches(drops, spec), spec)
    summary = _summary(steps, spec)
    prior = _prior_vs_first(dim, summary, spec)
    per_key = prior.groupBy(*spec.keys).agg(F.max("_eq_first").alias("_kept"))
    s = steps.join(per_key.withColumn("_had", F.lit(True)), on=list(spec.keys), how="left")
    status = (
        F.when(F.col("_pos") > 1, F.when(F.col("_moved"), F.lit("changed")).otherwise(F.lit("unchanged")))
        .when(~F.coalesce(F.col("_had"), F.lit(False)), F.lit("new"))
        .when(F.col("_kept"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    counts = (
        s.withColumn("status", status)
        .groupBy("load_date")
        .agg(
            F.count(F.when(F.col("status") == "new", 1)).alias("new_keys"),
            F.count(F.when(F.col("status") == "changed", 1)).alias("changed_keys"),
            F.count(F.when(F.col("status") == "unchanged", 1)).alias("unchanged_keys"),
        )
    )
    known_before = current_rows(dim, spec).select(*spec.keys).dropna().distinct().count()
    dates = drops.select("load_date").distinct()
    # One row per drop date: a tiny table, so the running total below is cheap.
    daily = dates.join(counts, "load_date", "left").na.fill(0, ["new_keys", "changed_keys", "unchanged_keys"])
    running = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, -1)
    before = F.lit(known_before) + F.coalesce(F.sum("new_keys").over(running), F.lit(0))
    return daily.select(
        "load_date",
        F.col("new_keys").cast("bigint"),
        F.col("changed_keys").cast("bigint"),
        F.col("unchanged_keys").cast("bigint"),
        (before - F.col("changed_keys") - F.col("unchanged_keys")).cast("bigint").alias("absent_keys"),
    )


def attribute_changes(dim: DataFrame, drops: DataFrame, spec: DimensionSpec = CUSTOMER_DIM) -> DataFrame:
    """Per drop date and tracked column: keys whose value a drop changed, in replay order.

    Only keys with current rows of which none equals the batch row count.  The batch row is
    compared with the key's current row; where the dimension starts with several, with the one of
    the latest start, then the latest ``created_at``, then the greatest values.
    """
    steps = _steps(dated_batches(drops, spec), spec)
    prior = _prior_vs_first(dim, _summary(steps, spec), spec)
    per_key = prior.groupBy(*spec.keys).agg(
        F.max("_eq_first").alias("_kept"), F.max(F.struct(spec.start, spec.created, *spec.tracked)).alias("_latest")
    )
    later = F.col("_pos") > 1
    changed = F.when(later, F.col("_moved")).otherwise(~F.col("_kept"))

    def moved(column: str):
        before = F.when(later, F.col(f"_before.{column}")).otherwise(F.col(f"_latest.{column}"))
        return F.count(F.when(changed & ~F.col(column).eqNullSafe(before), 1)).alias(column)

    counts = steps.join(per_key, list(spec.keys), "left").groupBy("load_date").agg(*[moved(c) for c in spec.tracked])
    daily = drops.select("load_date").distinct().join(counts, "load_date", "left").na.fill(0, list(spec.tracked))
    return daily.unpivot("load_date", list(spec.tracked), "column_name", "changed_keys")


def as_known(dim: DataFrame, drops: DataFrame, spec: DimensionSpec = CUSTOMER_DIM) -> DataFrame:
    """Each version with the dates between which it was part of the known history.

    A line is known from the day its file landed.  A key's history changes only on days when lines
    of it landed, so each key is replayed once for each such day, over the lines known by then,
    all in one pass.  Work per key grows with its landing days squared, not with its lines.
    ``known_from`` is null for what ``dim`` held at first, ``known_to`` for what still holds.
    """
    keys, columns = list(spec.keys), [*spec.attributes, spec.start, spec.end, spec.flag]
    landed = drops.withColumn("known", F.to_date("file_modified_at"))
    rows = latest_per_key(landed, [*keys, "load_date", "known"], ["file_modified_at"], spec.tracked)
    days = rows.groupBy(*keys).agg(F.sort_array(F.collect_set("known")).alias("_days"))
    by_day = rows.join(days, keys).withColumn("known_at", F.explode(F.filter("_days", lambda d: d >= F.col("known"))))
    prior = dim.join(days, keys)
    replayed = replay(prior.withColumn("known_at", F.explode("_days")), by_day, spec=replace(spec, keys=(*spec.keys, "known_at")))
    later = replayed.select(*columns, "known_at").join(days, keys).withColumn("_state", F.array_position("_days", F.col("known_at")))
    first = prior.select(*columns, F.lit(None).cast("date").alias("known_at"), "_days", F.lit(0).cast("long").alias("_state"))
    # A version may leave the history and come back: each unbroken run of states is a row.
    states = first.unionByName(later).withColumn("_until", F.get("_days", F.col("_state").cast("int"))).drop("_days").distinct()
    run = F.col("_state") - F.row_number().over(Window.partitionBy(*columns).orderBy("_state"))
    runs = states.withColumn("_run", run).groupBy(*columns, "_run").agg(
        F.min(F.struct("_state", "known_at"))["known_at"].alias("known_from"), F.max(F.struct("_state", "_until"))["_until"].alias("known_to")
    )
    never = F.lit(None).cast("date")
    unchanged = dim.join(days, keys, "left_anti").select(*columns).distinct().select(*columns, never.alias("known_from"), never.alias("known_to"))
    return runs.drop("_run").unionByName(unchanged)


def repair(dim: DataFrame, spec: DimensionSpec = CUSTOMER_DIM) -> DataFrame:
    """``dim`` with one unbroken chain of versions per key, ending in a single current one.

    Of versions with the same start the one with the latest end stays (an open one first), then
    the latest ``created_at``, the greatest surrogate key and the greatest values.  A version equal
    to the one before it is dropped.  Each then ends where the next one starts.  Rows without a
    key are left out, and repairing again changes nothing.
    """
    order = ["_open", spec.end, spec.created, spec.surrogate]
    single = latest_per_key(dim.withColumn("_open", F.col(spec.end).isNull()), [*spec.keys, spec.start], order, spec.tracked)
    by_start = Window.partitionBy(*spec.keys).orderBy(spec.start)
    before = F.lag(F.struct(*spec.tracked)).over(by_start)
    repeats = before.isNotNull() & same([F.col(t) for t in spec.tracked], [before.getField(t) for t in spec.tracked])
    chain = single.withColumn("_repeats", repeats).where(~F.col("_repeats"))
    chain = chain.withColumn(spec.end, F.lead(spec.start).over(by_start))
    return chain.withColumn(spec.flag, F.col(spec.end).isNull()).select(*spec.keyed_columns)
