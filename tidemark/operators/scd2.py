"""Type-2 slowly changing dimension steps.

A dimension row is a version of one business key, valid over the half-open interval
``[effective_start_date, effective_end_date)``; a NULL end and ``is_current`` mark the open
version.  A batch holds at most one row per key (see ``dedupe.customer_batch``).

Every step compares a batch with the *current* rows only.  Closed rows bypass the join,
because they never change.  Current rows meet the batch in a left outer join on the
business key; everything after it (change flags, the per-key decision to open a version,
the output rows) runs inside that join's key partitioning, so it adds no shuffle.  Keys
that have no current row at all come from a left anti join of the batch, which reuses the
batch's shuffle.  The batch arrives already partitioned by key from its deduplication.

``merge_current`` gives the same versions for a dimension kept in parts: it compares current and
batch rows in one table, so that one shuffle by part serves the merge and the files.

Keys with several current rows (a dirty dimension) are handled row by row: a current row
that differs from the batch row is closed, and a new version opens only when no current
row equals the batch row.  Keys missing from the batch are left as they are (no deletes).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.compare import differs, same
from tidemark.schemas import CUSTOMER_DIM, DimensionSpec

BATCH_PREFIX = "_b_"
KeyRule = Callable[[Column], Column]


def date_lit(value: dt.date | str) -> Column:
    return F.lit(value.isoformat() if isinstance(value, dt.date) else value).cast("date")


def clock(now: dt.datetime | None) -> Column:
    """The audit time: a pinned value when given, else the query's current timestamp."""
    return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()


def current_rows(dim: DataFrame, spec: DimensionSpec = CUSTOMER_DIM) -> DataFrame:
    """The open versions: rows whose ``is_current`` is true, duplicates kept.

    Written as plain comparisons so that the filter reaches the Parquet scan.
    """
    return dim.where(F.col(spec.flag) == F.lit(True))


def closed_rows(dim: DataFrame, spec: DimensionSpec = CUSTOMER_DIM) -> DataFrame:
    """Every row that is not open (``is_current`` false or NULL)."""
    return dim.where((F.col(spec.flag) == F.lit(False)) | F.col(spec.flag).isNull())


def open_version(df: DataFrame, start: Column | dt.date | str, now: dt.datetime | None = None, spec: DimensionSpec = CUSTOMER_DIM) -> DataFrame:
    """Turn attribute rows into open versions starting at ``start`` (a date or a column)."""
    start_col = start if isinstance(start, Column) else date_lit(start)
    return df.select(
        *spec.attributes,
        start_col.cast("date").alias(spec.start),
        F.lit(None).cast("date").alias(spec.end),
        F.lit(True).alias(spec.flag),
        clock(now).alias(spec.created),
    )


def snapshot(batch: DataFrame, start: dt.date | str, now: dt.datetime | None = None, spec: DimensionSpec = CUSTOMER_DIM) -> DataFrame:
    """Rebuild a dimension from one batch alone: every row current from ``start``, no history."""
    return open_version(batch, start, now, spec)


def confront(current: DataFrame, batch: DataFrame, spec: DimensionSpec = CUSTOMER_DIM, how: str = "left") -> DataFrame:
    """Join current rows with batch rows on the business key (left outer by default).

    Adds ``_in_dim``, ``_in_batch`` and ``_equal`` (both present and every tracked column
    equal, NULL equal to NULL); batch values are carried as ``_b_<column>``.
    """
    b = batch.select(
        *spec.keys,
        *[F.col(t).alias(BATCH_PREFIX + t) for t in spec.tracked],
        F.lit(True).alias("_in_batch"),
    )
    c = current.withColumn("_in_dim", F.lit(True))
    j = c.join(b, on=list(spec.keys), how=how)
    in_dim = F.coalesce(F.col("_in_dim"), F.lit(False))
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    equal = in_dim & in_batch & same([F.col(t) for t in spec.tracked], [F.col(BATCH_PREFIX + t) for t in spec.tracked])
    return j.withColumns({"_in_dim": in_dim, "_in_batch": in_batch, "_equal": equal})


def keys_without_current(current: DataFrame, batch: DataFrame, spec: DimensionSpec = CUSTOMER_DIM) -> DataFrame:
    """Batch rows whose key has no current row (keys with only closed rows included)."""
    return batch.join(current.select(*spec.keys), on=list(spec.keys), how="left_anti")


def key_status(current: DataFrame, batch: DataFrame, spec: DimensionSpec = CUSTOMER_DIM) -> DataFrame:
    """One row per key with a current row or a batch row.

    ``status`` is ``new`` (in the batch, no current row), ``unchanged`` (some current row
    equals the batch row), ``changed`` (current rows exist, none equal) or ``absent`` (not
    in the batch).  Current rows without a key are not keys and get no row.  The batch
    values ride along as ``_b_<column>``.  The aggregation runs inside the join's key
    partitioning, so it adds no shuffle.
    """
    keyed = current
    for k in spec.keys:
        keyed = keyed.where(F.col(k).isNotNull())
    j = confront(keyed, batch, spec)
    per_key = j.groupBy(*spec.keys).agg(
        F.max("_in_batch").alias("_has_batch"),
        F.max("_equal").alias("_any_equal"),
        F.max(F.struct(*[F.col(BATCH_PREFIX + t) for t in spec.tracked])).alias("_bv"),
    )
    status = (
        F.when(~F.col("_has_batch"), F.lit("absent"))
        .when(F.col("_any_equal"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    known = per_key.select(
        *spec.keys,
        status.alias("status"),
        *[F.col(f"_bv.{BATCH_PREFIX}{t}").alias(BATCH_PREFIX + t) for t in spec.tracked],
    )
    fresh = keys_without_current(keyed, batch, spec).select(
        *spec.keys, F.lit("new").alias("status"), *[F.col(t).alias(BATCH_PREFIX + t) for t in spec.tracked]
    )
    return known.unionByName(fresh)


def classify(current: DataFrame, batch: DataFrame, spec: DimensionSpec = CUSTOMER_DIM) -> DataFrame:
    """Label every key as new, changed, unchanged or absent."""
    return key_status(current, batch, spec).select(*spec.keys, "status")


def _batch_values(status_df: DataFrame, spec: DimensionSpec) -> DataFrame:
    return status_df.select(*spec.keys, *[F.col(BATCH_PREFIX + t).alias(t) for t in spec.tracked])


def changed_rows(current: DataFrame, batch: DataFrame, spec: DimensionSpec = CUSTOMER_DIM) -> DataFrame:
    """Batch rows whose key has current rows, none of them equal to the batch row."""
    s = key_status(current, batch, spec)
    return _batch_values(s.where(F.col("status") == "changed"), spec)


def new_rows(current: DataFrame, batch: DataFrame, spec: DimensionSpec = CUSTOMER_DIM) -> DataFrame:
    """Batch rows whose key has no current row (keys with only closed versions included)."""
    s = key_status(current, batch, spec)
    return _batch_values(s.where(F.col("status") == "new"), spec)


def _close(as_of: Column, condition: Column, spec: DimensionSpec, stamp: Column | None) -> dict[str, Column]:
    cols = {
        spec.end: F.when(condition, as_of).otherwise(F.col(spec.end)),
        spec.flag: F.when(condition, F.lit(False)).otherwise(F.col(spec.flag)),
    }
    if stamp is not None:
        cols[spec.created] = F.when(condition, stamp).otherwise(F.col(spec.created))
    return cols


def expire(dim: DataFrame, batch: DataFrame, as_of: dt.date | str, spec: DimensionSpec = CUSTOMER_DIM, null_safe: bool = True) -> DataFrame:
    """Close current rows whose key is in the batch and whose values differ; nothing opens.

    Every row of ``dim`` appears once with its other columns (``created_at`` included) kept.
    """
    cols = dim.columns
    j = confront(current_rows(dim, spec), batch, spec, how="left")
    change = F.col("_in_batch") & differs(
        [F.col(t) for t in spec.tracked], [F.col(BATCH_PREFIX + t) for t in spec.tracked], null_safe
    )
    touched = j.withColumns(_close(date_lit(as_of), change, spec, None)).select(*cols)
    return closed_rows(dim, spec).select(*cols).unionByName(touched)


def opened_versions(
    dim: DataFrame,
    batch: DataFrame,
    as_of: dt.date | str,
    now: dt.datetime | None = None,
    spec: DimensionSpec = CUSTOMER_DIM,
) -> DataFrame:
    """The open versions a batch adds: one per batch key with no equal current row."""
    s = key_status(current_rows(dim, spec), batch, spec)
    return open_version(_batch_values(s.where(F.col("status").isin("new", "changed")), spec), as_of, now, spec)


def merge_current(
    current: DataFrame,
    batch: DataFrame,
    as_of: dt.date | str,
    now: dt.datetime | None = None,
    spec: DimensionSpec = CUSTOMER_DIM,
    new_key: KeyRule | None = None,
    part: Column | None = None,
) -> DataFrame:
    """What a batch makes of the current rows: those it leaves, those it closes, and the versions it opens.

    Adds ``_opened``, true for the new versions.  ``part`` is a value that follows from the key; with
    it, rows are dealt out by that value, which the result has as ``_part``, so that a later step
    over whole parts needs no further shuffle.
    """
    keyed = spec.surrogate in current.columns
    out_cols = list(spec.keyed_columns if keyed else spec.columns)
    lines = batch.select(*spec.keys, F.struct(*spec.tracked).alias("_batch"), F.lit(True).alias("_opened"))
    rows = current.select(*out_cols, F.lit(False).alias("_opened")).unionByName(lines, allowMissingColumns=True)
    if part is not None:
        rows = rows.withColumn("_part", part).repartition("_part")
    whole_key = Window.partitionBy(*(["_part"] if part is not None else []), *spec.keys)
    # The batch's row reaches all rows of its key.  Rows without a key are no key's, and stay.
    has_key = F.lit(True)
    for k in spec.keys:
        has_key = has_key & F.col(k).isNotNull()
    rows = rows.withColumn("_batch", F.when(has_key | F.col("_opened"), F.max("_batch").over(whole_key)))
    values = [F.col(f"_batch.{t}") for t in spec.tracked]
    equal = ~F.col("_opened") & F.col("_batch").isNotNull() & same([F.col(t) for t in spec.tracked], values)
    rows = rows.withColumn("_equal", equal).withColumn("_any_equal", F.max("_equal").over(whole_key))

    opened, stamp, start = F.col("_opened"), clock(now), date_lit(as_of)
    columns = {k: F.col(k) for k in spec.keys}
    columns.update({t: F.when(opened, v).otherwise(F.col(t)) for t, v in zip(spec.tracked, values)})
    columns.update(_close(start, ~opened & F.col("_batch").isNotNull() & ~F.col("_equal"), spec, stamp))
    columns[spec.start] = F.when(opened, start).otherwise(F.col(spec.start).cast("date"))
    columns[spec.end] = columns[spec.end].cast("date")
    columns[spec.flag] = opened | columns[spec.flag]
    columns[spec.created] = F.when(opened, stamp).otherwise(columns[spec.created].cast("timestamp"))
    if keyed:
        fresh = new_key(F.col(spec.keys[0])) if new_key else F.lit(None)
        columns[spec.surrogate] = F.when(opened, fresh.cast("bigint")).otherwise(F.col(spec.surrogate).cast("bigint"))
    kept = rows.where(~opened | ~F.col("_any_equal"))
    return kept.select(*[columns[c].alias(c) for c in out_cols], "_opened", *(["_part"] if part is not None else []))


def apply_batch(
    dim: DataFrame,
    batch: DataFrame,
    as_of: dt.date | str,
    now: dt.datetime | None = None,
    spec: DimensionSpec = CUSTOMER_DIM,
    new_key: KeyRule | None = None,
    mark_opened: bool = False,
) -> DataFrame:
    """Apply one batch: close changed current rows and open their successors in one pass.

    * A current row whose key is in the batch and differs from the batch row gets
      ``end = as_of``, ``is_current = false`` and ``created_at = now``.
    * A batch key with no current row equal to its batch row gains one open version from
      ``as_of`` with ``created_at = now``.
    * Closed rows, unchanged rows and keys absent from the batch are kept as they are.

    When ``dim`` has a surrogate-key column, existing rows keep it and new versions get
    ``new_key(key column)``, or NULL without a rule.  ``mark_opened`` adds a boolean
    ``_opened`` column so that a later step can number the new versions.
    """
    keyed = spec.surrogate in dim.columns
    out_cols = list(spec.keyed_columns if keyed else spec.columns)
    stamp = clock(now)
    start = date_lit(as_of)

    j = confront(current_rows(dim, spec), batch, spec)
    whole_key = Window.partitionBy(*spec.keys).orderBy(*spec.keys)
    j = j.withColumns(
        {
            "_any_equal": F.max("_equal").over(whole_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)),
            "_lead": F.row_number().over(whole_key) == 1,
        }
    )
    close = F.col("_in_batch") & ~F.col("_equal")
    opens = F.col("_in_batch") & ~F.col("_any_equal") & F.col("_lead")

    def version(values: dict[str, Column], opened: bool) -> Column:
        fields = [values[c].alias(c) for c in out_cols]
        if mark_opened:
            fields.append(F.lit(opened).alias("_opened"))
        return F.struct(*fields)

    existing = {c: F.col(c) for c in out_cols}
    existing.update(_close(start, close, spec, stamp))
    if keyed:
        existing[spec.surrogate] = F.col(spec.surrogate).cast("bigint")
    fresh = {k: F.col(k) for k in spec.keys}
    fresh.update({t: F.col(BATCH_PREFIX + t) for t in spec.tracked})
    fresh.update(
        {
            spec.start: start,
            spec.end: F.lit(None).cast("date"),
            spec.flag: F.lit(True),
            spec.created: stamp,
        }
    )
    if keyed:
        fresh[spec.surrogate] = (new_key(F.col(spec.keys[0])) if new_key else F.lit(None)).cast("bigint")
    existing[spec.start] = F.col(spec.start).cast("date")
    existing[spec.end] = existing[spec.end].cast("date")
    existing[spec.created] = existing[spec.created].cast("timestamp")

    rows = F.filter(F.array(version(existing, False), F.when(opens, version(fresh, True))), lambda v: v.isNotNull())
    touched = j.select(F.inline(rows))

    first = {k: F.col(k) for k in spec.keys}
    first.update({t: F.col(t) for t in spec.tracked})
    first.update({c: fresh[c] for c in (spec.start, spec.end, spec.flag, spec.created)})
    if keyed:
        first[spec.surrogate] = fresh[spec.surrogate]
    new_keys = keys_without_current(current_rows(dim, spec), batch, spec).select(
        *[first[c].alias(c) for c in out_cols], *([F.lit(True).alias("_opened")] if mark_opened else [])
    )
    untouched = closed_rows(dim, spec).select(*out_cols)
    if mark_opened:
        untouched = untouched.withColumn("_opened", F.lit(False))
    return untouched.unionByName(touched).unionByName(new_keys)


def merge_deferred(
    dim: DataFrame,
    source: DataFrame,
    as_of: dt.date | str,
    now: dt.datetime | None = None,
    spec: DimensionSpec = CUSTOMER_DIM,
    new_key: KeyRule | None = None,
) -> DataFrame:
    """A warehouse MERGE with plain-equality matching and no successor rows.

    Current rows whose key is in ``source`` close when a tracked column compares unequal
    with SQL ``<>`` (so a change to or from NULL alone goes unseen).  Source keys without
    any current row are inserted as open versions; changed keys get their successor only
    on a later run, when they no longer have a current row.
    """
    out_cols = list(spec.keyed_columns)
    stamp = clock(now)
    start = date_lit(as_of)
    j = confront(current_rows(dim, spec), source, spec)
    change = F.col("_in_batch") & differs(
        [F.col(t) for t in spec.tracked], [F.col(BATCH_PREFIX + t) for t in spec.tracked], null_safe=False
    )
    existing = {c: F.col(c) for c in out_cols}
    existing.update(_close(start, change, spec, None))
    fresh = {k: F.col(k) for k in spec.keys}
    fresh.update({t: F.col(BATCH_PREFIX + t) for t in spec.tracked})
    fresh.update(
        {
            spec.surrogate: (new_key(F.col(spec.keys[0])) if new_key else F.lit(None)).cast("bigint"),
            spec.start: start,
            spec.end: F.lit(None).cast("date"),
            spec.flag: F.lit(True),
            spec.created: stamp,
        }
    )
    existing[spec.surrogate] = F.col(spec.surrogate).cast("bigint")
    existing[spec.end] = existing[spec.end].cast("date")
    kept = j.select(*[existing[c].alias(c) for c in out_cols])
    fresh.update({t: F.col(t) for t in spec.tracked})
    inserted = keys_without_current(current_rows(dim, spec), source, spec).select(*[fresh[c].alias(c) for c in out_cols])
    return closed_rows(dim, spec).select(*out_cols).unionByName(kept).unionByName(inserted)
