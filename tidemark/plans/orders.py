"""Jobs over the order drops: current order state, sales reports, batch quality, lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.casts import order_failures, parse_date, parse_decimal, parse_integer, type_orders
from tidemark.functions.keys import hash_key
from tidemark.operators import scd2
from tidemark.operators.asof import attach_version
from tidemark.operators.dedupe import latest_per_key, only_date, typed_order_state
from tidemark.operators.skew import hot_keys
from tidemark.plans.common import prepare
from tidemark.plans.dimension import keyed_history, replayed_history
from tidemark.schemas import ORDER_COLUMNS, ORDER_PAYLOAD
from tidemark.session import run_folder
from tidemark.sources import inputs, layers


def merge_orders(drops: DataFrame, table: str) -> DataFrame:
    """Merge deliveries into the order table by order id and return the table, typed.

    Latest load_date wins, then the latest file time, then the greatest text.  The rule is a
    maximum, so merging drops one by one or all at once, or merging one again, gives the same rows.
    Each merge writes a new snapshot of the table; a failed one leaves the last readable.
    """
    spark, fields = drops.sparkSession, ["order_id", "load_date", "file_modified_at", *ORDER_PAYLOAD]
    rows = drops.select(*fields)
    if layers.current_version(spark, table) is not None:
        rows = layers.read_versioned(spark, table).select(*fields).unionByName(rows)
    layers.write_versioned(latest_per_key(rows, ["order_id"], ["load_date", "file_modified_at"], ORDER_PAYLOAD), table)
    return type_orders(layers.read_versioned(spark, table), keep=("load_date",))


def orders_latest(spark: SparkSession, tables: str, table: str | None = None, load_date: dt.date | None = None) -> DataFrame:
    """Every order drop, or the one of ``load_date``, merged into the order table at ``table``."""
    prepare(spark)
    drops = inputs.order_drops(spark, tables)
    return merge_orders(drops if load_date is None else only_date(drops, load_date), table or run_folder(spark, "orders"))


def daily_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Orders, units and revenue per order date over the current order state."""
    prepare(spark)
    state = typed_order_state(inputs.order_drops(spark, tables))
    return (
        state.where(F.col("order_date").isNotNull())
        .groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("total_amount").alias("revenue"),
        )
    )


def daily_sales_restatements(spark: SparkSession, tables: str) -> DataFrame:
    """How each order drop changed the sales of the days it touched, and where they stood after it.

    An order's deliveries are compared one drop with the next.  What changed is summed per drop and
    day, and a day's changes add up to its state, so no drop's whole state is ever built.  Amounts
    are summed as decimals, which lose nothing when an old amount is taken off again.
    """
    prepare(spark)
    # Dealt out once by order, for picking its deliveries and for comparing them.
    drops = inputs.order_drops(spark, tables).repartition("order_id")
    drops = latest_per_key(drops, ["order_id", "load_date"], ["file_modified_at"], ORDER_PAYLOAD)
    deliveries = type_orders(drops, keep=("load_date",)).select("order_id", "load_date", F.col("order_date").alias("day"), F.col("total_amount").alias("amount"))
    last = Window.partitionBy("order_id").orderBy("load_date")
    steps = deliveries.withColumns({"old_day": F.lag("day").over(last), "old_amount": F.lag("amount").over(last)})

    def money(amount: str):
        return F.coalesce(F.col(amount).try_cast("decimal(28, 6)"), F.lit(0).cast("decimal(28, 6)"))

    def change(day: str, orders: int, revenue):
        return F.struct(F.col(day).alias("order_date"), F.lit(orders).alias("orders"), revenue.cast("decimal(29, 6)").alias("revenue"))

    stays = F.col("day").eqNullSafe(F.col("old_day"))
    changes = F.array(
        F.when(stays & ~F.col("amount").eqNullSafe(F.col("old_amount")), change("day", 0, money("amount") - money("old_amount"))),
        F.when(~stays, change("old_day", -1, -money("old_amount"))),
        F.when(~stays, change("day", 1, money("amount"))),
    )
    touched = steps.select("load_date", F.explode(changes).alias("change")).select("load_date", "change.*").where("order_date IS NOT NULL")
    daily = touched.groupBy("load_date", "order_date").agg(F.count(F.lit(1)).alias("changed_orders"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    # One row per drop and day from here on.
    so_far = Window.partitionBy("order_date").orderBy("load_date")
    revenue = F.round(F.sum("revenue").over(so_far), 2).cast("double")
    return daily.select("load_date", "order_date", "changed_orders", F.sum("orders").over(so_far).alias("orders"), revenue.alias("revenue"))


def customer_order_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Per customer: orders, units, revenue, first and last order date (current order state)."""
    prepare(spark)
    state = typed_order_state(inputs.order_drops(spark, tables))
    return (
        state.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("total_amount").alias("revenue"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
        )
    )


def _top(totals: DataFrame, key: str, measure: str, k: int = 10) -> DataFrame:
    """The ``k`` largest totals, ties broken by key; ranks 1..k.

    ``orderBy().limit()`` plans a per-partition top-k followed by a merge of k rows per
    partition, so no task ever sorts all totals.
    """
    top = totals.orderBy(F.col(measure).desc(), F.col(key).asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col(measure).desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, measure)


def top_customers(spark: SparkSession, tables: str) -> DataFrame:
    """The ten customers with the highest revenue over the current order state."""
    prepare(spark)
    state = typed_order_state(inputs.order_drops(spark, tables))
    totals = (
        state.where(F.col("customer_id").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("customer_id")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    return _top(totals, "customer_id", "revenue")


def top_products(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best-selling products by units over the current order state."""
    prepare(spark)
    state = typed_order_state(inputs.order_drops(spark, tables))
    totals = (
        state.where(F.col("product_id").isNotNull() & F.col("quantity").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("bigint").alias("units"))
    )
    return _top(totals, "product_id", "units")


def order_batch_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Per order drop: rows, files, null order ids, untypable fields, duplicate lines.

    Lines are first collapsed to distinct lines per drop with their multiplicity, so each
    distinct text is parsed once.  They are dealt out before that, as a task that reads a large
    part of a file would otherwise hold all its distinct lines in memory.
    """
    prepare(spark)
    drops = inputs.order_drops(spark, tables)
    dealt = drops.select("load_date", *ORDER_COLUMNS).repartition("load_date", *ORDER_COLUMNS)
    lines = dealt.groupBy("load_date", *ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))

    def weighted(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_n"))), F.lit(0)).cast("bigint")

    per_date = lines.groupBy("load_date").agg(
        F.sum("_n").cast("bigint").alias("rows"),
        weighted(F.col("order_id").isNull()).alias("null_order_id"),
        weighted(F.col("order_date").isNotNull() & parse_date("order_date").isNull()).alias("bad_order_date"),
        weighted(F.col("quantity").isNotNull() & parse_integer("quantity").isNull()).alias("bad_quantity"),
        weighted(F.col("total_amount").isNotNull() & parse_decimal("total_amount").isNull()).alias("bad_total_amount"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("duplicate_lines"),
    )
    files = drops.groupBy("load_date", "source_file").count().groupBy("load_date").agg(F.count(F.lit(1)).alias("files"))
    return per_date.join(files, "load_date").select(
        "load_date", "rows", "files", "null_order_id", "bad_order_date", "bad_quantity", "bad_total_amount", "duplicate_lines"
    )


def order_lateness(spark: SparkSession, tables: str) -> DataFrame:
    """Per order drop: how late lines arrive, from order date to load date, in days."""
    prepare(spark)
    drops = inputs.order_drops(spark, tables)
    lag = F.datediff(F.col("load_date"), parse_date("order_date"))
    return (
        drops.select("load_date", lag.alias("_lag"))
        .groupBy("load_date")
        .agg(
            F.count("_lag").alias("dated_rows"),
            F.count(F.when(F.col("_lag").isin(0, 1), 1)).alias("on_time"),
            F.count(F.when(F.col("_lag") > 7, 1)).alias("late"),
            F.count(F.when(F.col("_lag") < 0, 1)).alias("future"),
            F.max("_lag").cast("int").alias("max_lag"),
        )
    )


def order_redeliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Orders delivered more than once, with delivery and distinct-version counts."""
    prepare(spark)
    drops = inputs.order_drops(spark, tables).where(F.col("order_id").isNotNull())
    versions = drops.groupBy(*ORDER_COLUMNS).agg(
        F.count(F.lit(1)).alias("_n"), F.min("load_date").alias("_first"), F.max("load_date").alias("_last")
    )
    per_order = versions.groupBy("order_id").agg(
        F.sum("_n").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_load_date"),
        F.max("_last").alias("last_load_date"),
    )
    return per_order.where(F.col("deliveries") >= 2)


def _known_customer_ids(spark: SparkSession, tables: str) -> DataFrame:
    drops = inputs.customer_drops(spark, tables).select("customer_id")
    dim = inputs.prior_dimension(spark, tables).select("customer_id")
    return drops.unionByName(dim).where(F.col("customer_id").isNotNull()).distinct()


def orphan_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines whose customer id is known to neither the drops nor the dimension.

    The test runs on distinct order customer ids first, so the hot customer's lines are
    never shuffled for it; the lines are then matched against the (usually few) orphan ids.
    """
    prepare(spark)
    orders = inputs.order_drops(spark, tables).where(F.col("customer_id").isNotNull())
    ids = orders.select("customer_id").distinct()
    orphan_ids = ids.join(_known_customer_ids(spark, tables), "customer_id", "left_anti")
    lines = orders.join(orphan_ids, "customer_id", "left_semi")
    return lines.select("order_id", "customer_id", "load_date", "source_file")


def customers_without_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Known customer ids that appear on no order line."""
    prepare(spark)
    ordered = inputs.order_drops(spark, tables).where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
    return _known_customer_ids(spark, tables).join(ordered, "customer_id", "left_anti")


def missing_batches(spark: SparkSession, tables: str) -> DataFrame:
    """Dates between the first and last load date seen for which an entity has no drop."""
    prepare(spark)
    cust = inputs.customer_drops(spark, tables).select(F.lit("customers").alias("entity"), "load_date").distinct()
    orde = inputs.order_drops(spark, tables).select(F.lit("orders").alias("entity"), "load_date").distinct()
    seen = cust.unionByName(orde)
    span = seen.agg(F.min("load_date").alias("lo"), F.max("load_date").alias("hi")).where(F.col("lo").isNotNull())
    grid = span.select(
        F.explode(F.array(F.lit("customers"), F.lit("orders"))).alias("entity"),
        F.explode(F.sequence("lo", "hi")).alias("load_date"),
    )
    return grid.join(seen, ["entity", "load_date"], "left_anti")


def fact_key_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Order lines whose hashed customer key matches no current dimension row.

    The hash and the lookup run once per distinct customer id; only then are the order
    lines matched against the mismatching ids.
    """
    prepare(spark)
    orders = inputs.order_drops(spark, tables).where(F.col("customer_id").isNotNull())
    current_keys = scd2.current_rows(inputs.prior_dimension(spark, tables)).select("customer_sk").distinct()
    ids = orders.select("customer_id").distinct().withColumn("customer_sk", hash_key("customer_id"))
    missing = ids.join(current_keys, "customer_sk", "left_anti")
    lines = orders.join(missing, "customer_id")
    return lines.select("order_id", "customer_id", "customer_sk", "load_date")


def split_quarantine(drops: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw order lines into clean lines and quarantined lines with their reasons."""
    tagged = drops.withColumn("reasons", order_failures(drops))
    bad = tagged.where(F.size("reasons") > 0)
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    return clean, bad


QUARANTINE_COLUMNS = ORDER_COLUMNS + ("load_date", "source_file", "reasons")


def orders_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Set aside untypable order lines with reasons; only clean lines load downstream.

    Quarantined lines go to a side table; clean lines are typed into the silver table.
    Returns the quarantine table.
    """
    prepare(spark)
    clean, bad = split_quarantine(inputs.order_drops(spark, tables))
    root = run_folder(spark, "orders-quarantine")
    layers.write_layer(bad.select(*QUARANTINE_COLUMNS), f"{root}/quarantine")
    typed = clean.select(
        "order_id",
        "customer_id",
        "product_id",
        parse_date("order_date").alias("order_date"),
        parse_integer("quantity").alias("quantity"),
        parse_decimal("total_amount").alias("total_amount"),
        "load_date",
        "source_file",
    )
    layers.write_layer(typed, f"{root}/silver")
    return spark.read.parquet(f"{root}/quarantine")


def orders_with_customer_version(spark: SparkSession, tables: str) -> DataFrame:
    """Each dated order with the city and state of the customer version valid on its date.

    Versions come from the full replayed history; the point-in-time join salts the hot
    customer so its orders spread over many tasks.
    """
    prepare(spark)
    drops = inputs.order_drops(spark, tables)
    state = typed_order_state(drops).where(F.col("order_date").isNotNull())
    facts = state.select("order_id", "customer_id", "order_date", "total_amount")
    versions = replayed_history(spark, tables)
    # Hot customers are counted on the raw lines: one column, combined map-side, and no
    # second pass over the order-state shuffle.
    hot = hot_keys(drops.select("customer_id"), "customer_id")
    return attach_version(facts, versions, "order_id", "customer_id", "order_date", ["city", "state"], hot=hot)


def orders_with_customer_version_sk(spark: SparkSession, tables: str) -> DataFrame:
    """Each dated order with the surrogate key and start of the customer version valid on its date.

    Among valid versions the latest start wins, then one that a drop opened, then the latest
    written and the greatest key.  Orders without a valid version stay, with nulls.
    """
    prepare(spark)
    drops = inputs.order_drops(spark, tables)
    state = typed_order_state(drops).where(F.col("order_date").isNotNull()).drop("load_date")
    hot = hot_keys(drops.select("customer_id"), "customer_id")
    found = attach_version(
        state, keyed_history(spark, tables), "order_id", "customer_id", "order_date", ["customer_sk", "effective_start_date"], created="precedence", hot=hot
    )
    return found.select(*ORDER_COLUMNS, "customer_sk", F.col("effective_start_date").alias("version_start"))


def customer_cohort_retention(spark: SparkSession, tables: str) -> DataFrame:
    """Of the customers who first ordered in a week, how many ordered again in each later week.

    Orders are first reduced to one row per customer and week, map-side, so a customer with very
    many orders weighs no more than the weeks it ordered in.
    """
    prepare(spark)
    state = typed_order_state(inputs.order_drops(spark, tables)).where("customer_id is not null and order_date is not null")
    weeks = state.select("customer_id", F.trunc("order_date", "week").alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("customer_id"))
    active = weeks.withColumn("cohort_week", cohort).groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("customers"))).over(Window.partitionBy("cohort_week"))
    return active.withColumn("cohort_size", size).select(
        "cohort_week",
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_after"),
        "cohort_size",
        "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"),
    )


def sales_by_state(spark: SparkSession, tables: str) -> DataFrame:
    """Monthly orders and revenue per customer state, using the state valid on the order date."""
    joined = orders_with_customer_version(spark, tables)
    return joined.groupBy(F.trunc("order_date", "month").alias("month"), "state").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").alias("revenue")
    )


def approx_distinct_customers_daily(spark: SparkSession, tables: str, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per load date (HyperLogLog++, about 1% error)."""
    prepare(spark)
    drops = inputs.order_drops(spark, tables)
    return drops.groupBy("load_date").agg(
        F.approx_count_distinct("customer_id", rsd=relative_error).cast("double").alias("customers")
    )


def order_amount_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amounts in the current order state.

    ``percentile_approx`` keeps a mergeable quantile summary per partition; its rank error
    is at most ``n / accuracy``.
    """
    prepare(spark)
    state = typed_order_state(inputs.order_drops(spark, tables)).where(F.col("total_amount").isNotNull())
    probs = [0.5, 0.9, 0.99]
    summary = state.agg(F.percentile_approx("total_amount", probs, accuracy).alias("_q"))
    return summary.select(
        F.inline(
            F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("quantile"), F.col("_q").alias("amount"))
        )
    )


def approx_top_products(spark: SparkSession, tables: str, share: float = 0.01) -> DataFrame:
    """Products on at least ``share`` of all order lines with non-null product, with line counts.

    Counting per product is an aggregation that Spark combines map-side, so the counts are
    exact at the cost of one shuffle of per-partition partial counts; the threshold is
    applied to exact totals, which meets any tolerance an estimate would need.
    """
    prepare(spark)
    lines = inputs.order_drops(spark, tables).where(F.col("product_id").isNotNull())
    total = lines.count()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    return counts.where(F.col("est_lines") >= F.lit(share * total))


def order_corrections(spark: SparkSession, tables: str) -> DataFrame:
    """Orders whose quantity or amount was corrected by a later delivery.

    Per order id, the first delivery (earliest load date, then earliest file, then least
    text) is compared with the current one (the order-state rule).  An order appears when
    its typed quantity or amount differs between the two, NULL counting as a value.  One
    aggregation computes both ends, so each order's deliveries are shuffled once.
    """
    prepare(spark)
    drops = inputs.order_drops(spark, tables).where(F.col("order_id").isNotNull())
    fields = ["load_date", "file_modified_at", *ORDER_COLUMNS[1:]]
    ends = drops.groupBy("order_id").agg(
        F.min(F.struct(*fields)).alias("_first"), F.max(F.struct(*fields)).alias("_last")
    )
    typed = ends.select(
        "order_id",
        F.col("_first.load_date").alias("first_load_date"),
        F.col("_last.load_date").alias("load_date"),
        parse_integer("_first.quantity").alias("first_quantity"),
        parse_integer("_last.quantity").alias("quantity"),
        parse_decimal("_first.total_amount").alias("first_total_amount"),
        parse_decimal("_last.total_amount").alias("total_amount"),
    )
    changed = ~F.col("first_quantity").eqNullSafe(F.col("quantity")) | ~F.col("first_total_amount").eqNullSafe(
        F.col("total_amount")
    )
    return typed.where(changed).withColumn("amount_change", F.col("total_amount") - F.col("first_total_amount"))
