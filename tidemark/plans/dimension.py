"""Jobs over the customer dimension and the customer drops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.keys import hash_key
from tidemark.operators import history, scd2
from tidemark.operators.dedupe import customer_batch, latest_staged, only_date, typed_order_state
from tidemark.operators.sequence import assign_sequence
from tidemark.plans.common import AS_OF_DATE, CUSTOMER_LOAD_DATE, prepare, run_clock
from tidemark.plans.gold import apply_drop
from tidemark.schemas import CUSTOMER_COLUMNS, DIM_COLUMNS, KEYED_DIM_COLUMNS
from tidemark.session import run_folder
from tidemark.sources import inputs, layers

SEQUENCE_KEY_CEILING = 10**12


def _unkeyed(dim: DataFrame) -> DataFrame:
    return dim.select(*DIM_COLUMNS)


def current_dim(spark: SparkSession, tables: str) -> DataFrame:
    """The open version of each customer: every row flagged current, duplicates kept."""
    prepare(spark)
    return scd2.current_rows(inputs.prior_dimension(spark, tables)).select(*KEYED_DIM_COLUMNS)


def dim_as_of(spark: SparkSession, tables: str, on: dt.date = AS_OF_DATE) -> DataFrame:
    """Versions valid on ``on`` under half-open validity; the current flag is not consulted."""
    prepare(spark)
    d = scd2.date_lit(on)
    dim = inputs.prior_dimension(spark, tables)
    valid = (F.col("effective_start_date") <= d) & (F.col("effective_end_date").isNull() | (d < F.col("effective_end_date")))
    return dim.where(valid).select(*KEYED_DIM_COLUMNS)


def customer_history(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer id: version count, first and last start, current rows, changes."""
    prepare(spark)
    dim = inputs.prior_dimension(spark, tables)
    return dim.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("effective_start_date").alias("first_start"),
        F.max("effective_start_date").alias("last_start"),
        F.count(F.when(F.col("is_current"), 1)).alias("current_rows"),
        (F.count(F.lit(1)) - 1).alias("changes"),
    )


def dim_integrity_check(spark: SparkSession, tables: str) -> DataFrame:
    """Customers whose history breaks the type-2 rules, one row per (customer, issue).

    Overlaps are found without pairing rows: in start order, a non-empty interval that
    starts before the latest end seen so far overlaps an earlier one.
    """
    prepare(spark)
    dim = inputs.prior_dimension(spark, tables)
    keyed = dim.where(F.col("customer_id").isNotNull())
    far = F.lit("9999-12-31").cast("date")
    start, end = F.col("effective_start_date"), F.col("effective_end_date")
    nonempty = end.isNull() | (start < end)
    ordered = Window.partitionBy("customer_id").orderBy(
        "effective_start_date", F.col("effective_end_date").asc_nulls_last(), "created_at", "customer_sk"
    )
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    latest_end = F.max(F.when(nonempty, F.coalesce(end, far))).over(before)
    rows = keyed.select(
        "customer_id",
        F.col("is_current"),
        (F.col("is_current") != end.isNull()).alias("flag_mismatch"),
        (nonempty & (start < latest_end)).alias("overlap"),
        (end.isNotNull() & (end < F.lead(start).over(ordered))).alias("gap"),
        (end.isNotNull() & (end <= start)).alias("empty_interval"),
    )
    per_key = rows.groupBy("customer_id").agg(
        F.count(F.when(F.col("is_current"), 1)).alias("_current"),
        F.max(F.coalesce("flag_mismatch", F.lit(False))).alias("flag_mismatch"),
        F.max(F.coalesce("overlap", F.lit(False))).alias("overlap"),
        F.max(F.coalesce("gap", F.lit(False))).alias("gap"),
        F.max(F.coalesce("empty_interval", F.lit(False))).alias("empty_interval"),
    )
    issues = F.filter(
        F.array(
            F.when(F.col("_current") == 0, F.lit("no_current")),
            F.when(F.col("_current") > 1, F.lit("many_current")),
            F.when(F.col("flag_mismatch"), F.lit("flag_mismatch")),
            F.when(F.col("overlap"), F.lit("overlap")),
            F.when(F.col("gap"), F.lit("gap")),
            F.when(F.col("empty_interval"), F.lit("empty_interval")),
        ),
        lambda x: x.isNotNull(),
    )
    found = per_key.select("customer_id", F.explode(issues).alias("issue"))
    null_key = dim.where(F.col("customer_id").isNull()).select("customer_id", F.lit("null_key").alias("issue")).distinct()
    return found.unionByName(null_key)


def city_moves(spark: SparkSession, tables: str) -> DataFrame:
    """Moves between cities: consecutive versions of a customer whose city differs."""
    prepare(spark)
    dim = inputs.prior_dimension(spark, tables)
    w = Window.partitionBy("customer_id").orderBy("effective_start_date", "created_at", "customer_sk")
    prev = dim.select("city", F.lag("city").over(w).alias("from_city"), F.row_number().over(w).alias("_pos"))
    moves = prev.where((F.col("_pos") > 1) & ~F.col("from_city").eqNullSafe(F.col("city")))
    return moves.groupBy("from_city", F.col("city").alias("to_city")).agg(F.count(F.lit(1)).alias("moves"))


def conflicting_customer_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Keys that one drop lists with different values, with row and variant counts."""
    prepare(spark)
    drops = inputs.customer_drops(spark, tables).where(F.col("customer_id").isNotNull())
    variants = drops.groupBy("load_date", *CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = variants.groupBy("load_date", "customer_id").agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("variants")
    )
    return per_key.where(F.col("variants") >= 2).select(
        "load_date", "customer_id", F.col("rows").cast("bigint"), F.col("variants").cast("bigint")
    )


def customer_batch_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer drop: rows, files, null keys, distinct keys, duplicate lines, conflicting keys."""
    prepare(spark)
    drops = inputs.customer_drops(spark, tables)
    # Distinct lines first: repeated lines collapse map-side before the shuffle.
    lines = drops.groupBy("load_date", *CUSTOMER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    keys = lines.groupBy("load_date", "customer_id").agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_variants"))
    per_date = keys.groupBy("load_date").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_key"),
        F.count("customer_id").alias("distinct_keys"),
        (F.sum("_rows") - F.sum("_variants")).cast("bigint").alias("duplicate_lines"),
        F.count(F.when(F.col("customer_id").isNotNull() & (F.col("_variants") >= 2), 1)).alias("conflicting_keys"),
    )
    files = drops.groupBy("load_date", "source_file").count().groupBy("load_date").agg(F.count(F.lit(1)).alias("files"))
    return per_date.join(files, "load_date").select(
        "load_date", "rows", "files", "null_key", "distinct_keys", "duplicate_lines", "conflicting_keys"
    )


def new_customers_per_day(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer drop: keys seen for the first time that day and unknown to the dimension."""
    prepare(spark)
    drops = inputs.customer_drops(spark, tables)
    dim_ids = inputs.prior_dimension(spark, tables).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    first = drops.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.min("load_date").alias("load_date"))
    fresh = first.join(dim_ids, "customer_id", "left_anti").groupBy("load_date").agg(F.count(F.lit(1)).alias("new_customers"))
    dates = drops.select("load_date").distinct()
    return dates.join(fresh, "load_date", "left").select(
        "load_date", F.coalesce("new_customers", F.lit(0)).cast("bigint").alias("new_customers")
    )


def hash_key_assign(spark: SparkSession, tables: str) -> DataFrame:
    """A stable 64-bit key for every distinct customer id in the drops."""
    prepare(spark)
    ids = inputs.customer_drops(spark, tables).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return ids.select("customer_id", hash_key("customer_id").alias("customer_sk"))


def latest_staged_customers(spark: SparkSession, tables: str) -> DataFrame:
    """Newest staged row per customer across every staged customer batch."""
    prepare(spark)
    return latest_staged(inputs.customer_drops(spark, tables))


def _batch(spark: SparkSession, tables: str, load_date: dt.date) -> DataFrame:
    return customer_batch(inputs.customer_drops(spark, tables), load_date)


def classify_changes(spark: SparkSession, tables: str, load_date: dt.date = CUSTOMER_LOAD_DATE) -> DataFrame:
    """Each key labelled new, changed, unchanged or absent when a drop meets the current dimension."""
    prepare(spark)
    current = scd2.current_rows(inputs.prior_dimension(spark, tables))
    return scd2.classify(current, _batch(spark, tables, load_date))


def changed_rows(spark: SparkSession, tables: str, load_date: dt.date = CUSTOMER_LOAD_DATE) -> DataFrame:
    """Batch rows whose key has current rows, none equal to the batch row."""
    prepare(spark)
    current = scd2.current_rows(inputs.prior_dimension(spark, tables))
    return scd2.changed_rows(current, _batch(spark, tables, load_date))


def new_rows(spark: SparkSession, tables: str, load_date: dt.date = CUSTOMER_LOAD_DATE) -> DataFrame:
    """Batch rows whose key has no current row."""
    prepare(spark)
    current = scd2.current_rows(inputs.prior_dimension(spark, tables))
    return scd2.new_rows(current, _batch(spark, tables, load_date))


def scd2_expire(spark: SparkSession, tables: str, load_date: dt.date = CUSTOMER_LOAD_DATE) -> DataFrame:
    """The dimension with changed current rows closed on the drop date and no successors."""
    prepare(spark)
    dim = inputs.prior_dimension(spark, tables).select(*KEYED_DIM_COLUMNS)
    return scd2.expire(dim, _batch(spark, tables, load_date), load_date)


def scd2_insert(spark: SparkSession, tables: str, load_date: dt.date = CUSTOMER_LOAD_DATE, now: dt.datetime | None = None) -> DataFrame:
    """The open versions a drop adds: successors of changed keys and first versions of new keys."""
    prepare(spark)
    dim = inputs.prior_dimension(spark, tables)
    return scd2.opened_versions(dim, _batch(spark, tables, load_date), load_date, now or run_clock())


def scd2_apply(
    spark: SparkSession,
    tables: str,
    load_date: dt.date = CUSTOMER_LOAD_DATE,
    now: dt.datetime | None = None,
    gold: str | None = None,
) -> DataFrame:
    """Apply one customer drop to the type-2 dimension and rewrite it as a new snapshot.

    The existing dimension is the newest snapshot under ``gold``, or where there is none (as in
    the fresh folder used by default) the prior warehouse dimension without its surrogate key.
    The result is written as a new snapshot, so the previous one stays readable if the write
    fails.  A drop with no rows changes nothing, applying any drop again changes nothing, and a
    drop that comes after later ones enters as if all had come in order.
    """
    prepare(spark)
    lines = only_date(inputs.customer_drops(spark, tables), load_date)
    seed = inputs.prior_dimension(spark, tables)
    return apply_drop(lines, load_date, gold or run_folder(spark, "gold-dim_customer"), seed, now or run_clock())


def sequence_key_assign(spark: SparkSession, tables: str, load_date: dt.date = CUSTOMER_LOAD_DATE, now: dt.datetime | None = None) -> DataFrame:
    """Apply a drop and give new versions sequence keys after the largest sequence key in use.

    Sequence keys are the surrogate keys between 1 and 10^12; fingerprint keys lie outside.
    New versions are numbered in ascending customer_id order with no gaps, independent of
    partitioning.
    """
    prepare(spark)
    dim = inputs.prior_dimension(spark, tables).select(*KEYED_DIM_COLUMNS)
    top = (
        dim.where((F.col("customer_sk") >= 1) & (F.col("customer_sk") <= SEQUENCE_KEY_CEILING))
        .agg(F.max("customer_sk"))
        .first()[0]
    ) or 0
    applied = scd2.apply_batch(dim, _batch(spark, tables, load_date), load_date, now or run_clock(), mark_opened=True)
    fresh = assign_sequence(applied.where(F.col("_opened")).drop("customer_sk"), ["customer_id"], start=int(top) + 1)
    kept = applied.where(~F.col("_opened"))
    return kept.select(*KEYED_DIM_COLUMNS).unionByName(fresh.select(*KEYED_DIM_COLUMNS))


def scd2_merge_deferred(
    spark: SparkSession,
    tables: str,
    load_date: dt.date = CUSTOMER_LOAD_DATE,
    run_date: dt.date | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """The warehouse MERGE as written, over the newest staged row per key up to the drop date.

    Changed current rows close on the run date (plain equality, so NULL changes alone are
    missed); keys with no current row are inserted with a hashed surrogate key; changed
    keys get no successor until a later run.  The merged table is written as a new snapshot.
    """
    prepare(spark)
    run_date = run_date or load_date
    dim = inputs.prior_dimension(spark, tables).select(*KEYED_DIM_COLUMNS)
    source = latest_staged(inputs.customer_drops(spark, tables), up_to=load_date)
    merged = scd2.merge_deferred(dim, source, run_date, now or run_clock(), new_key=hash_key)
    target = run_folder(spark, "warehouse-dim_customer")
    version = layers.write_versioned(merged, target)
    return spark.read.parquet(layers.version_path(target, version))


def dim_snapshot(
    spark: SparkSession,
    tables: str,
    load_date: dt.date = CUSTOMER_LOAD_DATE,
    start: dt.date | None = None,
    now: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild the dimension from one drop alone (all rows current, no history) and replace gold."""
    prepare(spark)
    rows = only_date(inputs.customer_drops(spark, tables), load_date).select(*CUSTOMER_COLUMNS)
    snap = scd2.snapshot(rows, start or load_date, now or run_clock())
    gold = run_folder(spark, "gold-dim_customer")
    layers.write_layer(snap, gold)
    return spark.read.parquet(gold)


def dim_initial_load(spark: SparkSession, tables: str, load_date: dt.date = CUSTOMER_LOAD_DATE, now: dt.datetime | None = None) -> DataFrame:
    """First load of the warehouse dimension: newest staged row per key, sequence keys 1..N.

    Staging is every drop up to ``load_date``.  Keys follow ascending customer_id and are
    assigned without gathering rows on one task.  The rows are appended to the warehouse
    dimension table and returned as appended.
    """
    prepare(spark)
    staged = latest_staged(inputs.customer_drops(spark, tables), up_to=load_date)
    versions = scd2.open_version(staged, F.col("load_date"), now or run_clock())
    keyed = assign_sequence(versions, ["customer_id"], start=1)
    target = run_folder(spark, "warehouse-dim_customer")
    keyed.select(*KEYED_DIM_COLUMNS).write.mode("append").parquet(target)
    return spark.read.parquet(target)


def batch_change_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer drop, replayed in date order: keys new, changed, unchanged, absent."""
    prepare(spark)
    dim = _unkeyed(inputs.prior_dimension(spark, tables))
    return history.change_counts(dim, inputs.customer_drops(spark, tables))


def replayed_history(spark: SparkSession, tables: str, now: dt.datetime | None = None) -> DataFrame:
    """The full type-2 history after every drop, computed in one set-based pass."""
    dim = _unkeyed(inputs.prior_dimension(spark, tables))
    return history.replay(dim, inputs.customer_drops(spark, tables), now or run_clock())


def customer_attribute_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer drop and tracked column: customers whose value changed against the dimension as it then stood."""
    prepare(spark)
    return history.attribute_changes(_unkeyed(inputs.prior_dimension(spark, tables)), inputs.customer_drops(spark, tables))


def customer_history_as_known(spark: SparkSession, tables: str) -> DataFrame:
    """Customer history on two time axes: when a version held, and when the warehouse knew it.

    A past report comes back from the versions known on its day.
    """
    prepare(spark)
    return history.as_known(_unkeyed(inputs.prior_dimension(spark, tables)), inputs.customer_drops(spark, tables))


def dim_history_repair(spark: SparkSession, tables: str, gold: str | None = None) -> DataFrame:
    """Rewrite the dimension so that each customer has one chain of versions ending in a current one.

    Repairs the newest snapshot under ``gold``, or where there is none the prior warehouse
    dimension.  The result is a new snapshot, so a failed write leaves the old one readable.
    """
    prepare(spark)
    gold = gold or run_folder(spark, "repaired-dim_customer")
    stored = layers.current_version(spark, gold) is not None
    dim = layers.read_versioned(spark, gold) if stored else inputs.prior_dimension(spark, tables)
    version = layers.write_versioned(history.repair(dim), gold)
    return spark.read.parquet(layers.version_path(gold, version))


def customers_per_state_over_time(spark: SparkSession, tables: str) -> DataFrame:
    """The number of customers in each state, one row per day on which it changed.

    Of a customer's overlapping versions in one state, each counts only from where the earlier
    ones end, so the customer counts once.  Arrivals and departures are summed per state and day
    before they are accumulated, so a state's running total covers as many rows as there are days.
    """
    prepare(spark)
    far = F.lit("9999-12-31").cast("date")
    versions = replayed_history(spark, tables).where(F.col("customer_id").isNotNull()).select(
        "customer_id", "state", F.col("effective_start_date").alias("start"), F.coalesce("effective_end_date", far).alias("end")
    )
    earlier = Window.partitionBy("customer_id", "state").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    stays = versions.withColumn("start", F.greatest("start", F.max("end").over(earlier))).where(F.col("start") < F.col("end"))
    arrives = F.struct(F.col("start").alias("from_date"), F.lit(1).alias("change"))
    leaves = F.struct(F.col("end").alias("from_date"), F.lit(-1).alias("change"))
    moves = stays.select("state", F.inline(F.array(arrives, leaves))).where(F.col("from_date") < far)
    daily = moves.groupBy("state", "from_date").agg(F.sum("change").alias("change")).where(F.col("change") != 0)
    total = F.sum("change").over(Window.partitionBy("state").orderBy("from_date"))
    return daily.select("state", "from_date", total.alias("customers"))


def dim_inferred_members(spark: SparkSession, tables: str, now: dt.datetime | None = None) -> DataFrame:
    """The full history plus placeholder versions for customers who ordered before their first one.

    A placeholder runs from the customer's first order to its first version, or stays open where
    the dimension does not know the customer, so that every dated order finds a version.
    """
    prepare(spark)
    now = now or run_clock()
    kept = run_folder(spark, "history")
    layers.write_layer(replayed_history(spark, tables, now), kept)
    known = layers.read_layer(spark, kept)
    orders = typed_order_state(inputs.order_drops(spark, tables)).where("customer_id is not null and order_date is not null")
    first_orders = orders.groupBy("customer_id").agg(F.min("order_date").alias("effective_start_date"))
    first_versions = known.groupBy("customer_id").agg(F.min("effective_start_date").alias("effective_end_date"))
    early = first_orders.join(first_versions, "customer_id", "left").where(
        F.col("effective_end_date").isNull() | (F.col("effective_start_date") < F.col("effective_end_date"))
    )
    unknown = {c: F.lit(None).cast("string") for c in CUSTOMER_COLUMNS if c != "customer_id"}
    placeholders = early.withColumns(unknown | {"is_current": F.col("effective_end_date").isNull(), "created_at": scd2.clock(now)})
    both = known.withColumn("is_inferred", F.lit(False)).unionByName(placeholders.withColumn("is_inferred", F.lit(True)))
    return both.select(*DIM_COLUMNS, "is_inferred")


def keyed_history(spark: SparkSession, tables: str, now: dt.datetime | None = None) -> DataFrame:
    """The full history with surrogate keys, and ``precedence`` among versions of the same start.

    Versions of the prior dimension keep their key.  Those that drops open are numbered after the
    largest sequence key in use, by start and then customer id, whatever the partitioning.
    """
    dim = inputs.prior_dimension(spark, tables)
    top = dim.where(F.col("customer_sk").between(1, SEQUENCE_KEY_CEILING)).agg(F.max("customer_sk")).first()[0] or 0
    carry = {"prior_created_at": F.col("created_at"), "opened_by_drop": F.lit(False)}
    versions = history.replay(
        dim.withColumns(carry), inputs.customer_drops(spark, tables), now or run_clock(), carry=["customer_sk", *carry]
    ).withColumn("opened_by_drop", F.col("opened_by_drop").isNull())
    opened = assign_sequence(versions.where("opened_by_drop").drop("customer_sk"), ["effective_start_date", "customer_id"], start=top + 1)
    every = versions.where("not opened_by_drop").unionByName(opened)
    precedence = F.struct("opened_by_drop", "prior_created_at", "customer_sk")
    return every.select(*KEYED_DIM_COLUMNS, precedence.alias("precedence"))
