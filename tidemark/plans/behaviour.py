"""Reports on how customers buy: together, again, how regularly, and who they are."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tidemark.functions.casts import parse_date, trim_space
from tidemark.operators.baskets import shared_buyers, top_partners
from tidemark.operators.components import connected_groups
from tidemark.operators.dedupe import only_date, order_state, typed_order_state
from tidemark.operators.sequence import assign_sequence
from tidemark.plans.common import prepare
from tidemark.session import run_folder
from tidemark.sources import inputs, layers

SKETCH_SIZE = 16_384  # about 0.8% standard error, and 128 KB a day


def also_bought_products(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """For every product, the ``k`` other products with the most customers who bought both.

    A customer counts once per product over the current order state.  Products are numbered in id
    order, so that pairs are of numbers, however long the ids.
    """
    prepare(spark)
    orders = order_state(inputs.order_drops(spark, tables)).where("customer_id IS NOT NULL AND product_id IS NOT NULL")
    bought = orders.select(F.col("customer_id").alias("buyer"), "product_id").distinct()
    bought = layers.work_table(bought, "bought")
    products = assign_sequence(bought.select("product_id").distinct(), ["product_id"], start=0, column="item")
    pairs = shared_buyers(bought.join(products, "product_id").select("buyer", "item"), items=products.count())
    names = products.select(F.col("product_id").alias("other_product_id"), F.col("item").alias("other"))
    return top_partners(pairs, k).join(products, "item").join(names, "other").select("product_id", "rank", "other_product_id", "buyers")


def _order_days(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct (customer_id, order_date) of the current order state: a hot customer keeps one row per day."""
    orders = typed_order_state(inputs.order_drops(spark, tables))
    return orders.where("customer_id IS NOT NULL AND order_date IS NOT NULL").select("customer_id", "order_date").distinct()


def reorder_survival(spark: SparkSession, tables: str) -> DataFrame:
    """Share of customers who order again within N days of their first order (Kaplan-Meier).

    Customers who have not reordered count as at risk up to the last load date, so the latest
    customers do not pull the share down.
    """
    prepare(spark)
    last_day = inputs.order_drops(spark, tables).agg(F.max("load_date")).first()[0]
    by_date = Window.partitionBy("customer_id").orderBy("order_date")
    days = _order_days(spark, tables).where(F.col("order_date") <= F.lit(last_day))
    first = days.select("order_date", F.lead("order_date").over(by_date).alias("again"), F.row_number().over(by_date).alias("place")).where("place = 1")
    waited = first.select(F.datediff(F.coalesce("again", F.lit(last_day)), "order_date").alias("days"), F.col("again").isNotNull().alias("reordered"))
    # One row per number of days from here on, so the running totals are small.
    counts = waited.groupBy("days").agg(F.count(F.lit(1)).alias("customers"), F.count_if("reordered").alias("reordered"))
    at_risk = counts.withColumn("at_risk", F.sum("customers").over(Window.orderBy(F.desc("days")))).where("reordered > 0")
    still_waiting = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "at_risk", "reordered", (1 - still_waiting).alias("share"))


def customer_order_streaks(spark: SparkSession, tables: str) -> DataFrame:
    """Each customer's longest run of consecutive weeks with an order; of equally long ones the latest."""
    prepare(spark)
    weeks = _order_days(spark, tables).select("customer_id", F.trunc("order_date", "week").alias("week")).distinct()
    # Weeks in a run are seven days apart, so this date is the same for all of them.
    place = F.row_number().over(Window.partitionBy("customer_id").orderBy("week"))
    runs = weeks.withColumn("run", F.date_sub("week", 7 * place)).groupBy("customer_id", "run")
    longest = runs.agg(F.count(F.lit(1)).cast("int").alias("weeks"), F.min("week").alias("first_week"), F.max("week").alias("last_week"))
    return longest.groupBy("customer_id").agg(F.max(F.struct("weeks", "first_week", "last_week")).alias("best")).select("customer_id", "best.*")


def _least_hashes(buyers: DataFrame, *keys: str) -> DataFrame:
    """Per key, the least ``SKETCH_SIZE`` different hashes of buyers, which say how many there are."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy("buyer"))
    return buyers.select(*keys, "buyer").distinct().withColumn("place", rank).where(F.col("place") <= SKETCH_SIZE).drop("place")


def add_buyer_sketches(drops: DataFrame, table: str) -> DataFrame:
    """Merge order lines into the table of one sketch of buying customers per order date; returns the table.

    A sketch depends on its set of customers alone, so lines that come again, or in another order,
    change nothing.
    """
    spark = drops.sparkSession
    buyers = drops.where("customer_id IS NOT NULL").select(parse_date("order_date").alias("order_date"), F.xxhash64("customer_id").alias("buyer"))
    buyers = buyers.where("order_date IS NOT NULL")
    if layers.current_version(spark, table) is not None:
        buyers = buyers.unionByName(layers.read_versioned(spark, table).select("order_date", F.explode("buyers").alias("buyer")))
    layers.write_versioned(_least_hashes(buyers, "order_date").groupBy("order_date").agg(F.collect_list("buyer").alias("buyers")), table)
    return layers.read_versioned(spark, table)


def active_customers_by_period(spark: SparkSession, tables: str, table: str | None = None, load_date: dt.date | None = None) -> DataFrame:
    """Estimated number of distinct buying customers per week and month; exact for small ones.

    Adds every order drop, or the one of ``load_date``, to the daily sketches at ``table``; the
    periods come from the sketches alone.
    """
    prepare(spark)
    drops = inputs.order_drops(spark, tables)
    daily = add_buyer_sketches(drops if load_date is None else only_date(drops, load_date), table or run_folder(spark, "buyers"))
    periods = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("order_date", p).alias("period_start")) for p in ("week", "month")))
    least = _least_hashes(daily.select(F.inline(periods), "buyers").select("period", "period_start", F.explode("buyers").alias("buyer")), "period", "period_start")
    found = least.groupBy("period", "period_start").agg(F.count(F.lit(1)).alias("n"), F.max("buyer").alias("last"))
    # Hashes are spread evenly, so the share of their range that the least ones take up tells their number.
    share = (F.col("last").cast("double") + 2.0**63) / 2.0**64
    return found.select("period", "period_start", F.when(F.col("n") < SKETCH_SIZE, F.col("n").cast("double")).otherwise((SKETCH_SIZE - 1) / share).alias("customers"))


@F.pandas_udf(StringType())
def _composed(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def _matchable(text: str) -> Column:
    """Text as it is compared: composed Unicode, trimmed, lower-cased; null where nothing is left."""
    return F.nullif(F.lower(trim_space(_composed(text))), F.lit(""))


def customer_identity_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The person each customer id belongs to, named by the person's least id.

    Ids belong together when they are spelt alike, or when a row of each has the same email and first
    name, and so on along any chain.  Only ids that share such a mark meet: each links to the mark's
    least id, so no two ids are compared.
    """
    prepare(spark)
    rows = inputs.customer_drops(spark, tables).where("customer_id IS NOT NULL").select("customer_id", "email", "first_name").distinct()
    marks = rows.select("customer_id", _matchable("customer_id").alias("id"), _matchable("email").alias("email"), _matchable("first_name").alias("first_name"))
    ids = assign_sequence(rows.select("customer_id").distinct(), ["customer_id"], start=0, column="node")
    mailbox = F.when(F.col("email").isNotNull() & F.col("first_name").isNotNull(), F.struct(F.col("email").alias("mark"), F.col("first_name").alias("name")))
    spelling = F.when(F.col("id").isNotNull(), F.struct(F.col("id").alias("mark"), F.lit(None).cast("string").alias("name")))
    marked = marks.join(ids, "customer_id").select("node", F.explode(F.array(mailbox, spelling)).alias("shared")).where("shared IS NOT NULL").distinct()
    marked = layers.work_table(marked.select("node", F.col("shared.mark").alias("mark"), F.coalesce("shared.name", F.lit("")).alias("name")), "marks")
    least = marked.groupBy("mark", "name").agg(F.min("node").alias("low"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = marked.join(least, ["mark", "name"]).where("node > low").select(F.col("node").alias("high"), "low")
    person = ids.join(connected_groups(links), "node", "left").select("customer_id", F.coalesce("least", "node").alias("person"))
    sizes = person.groupBy("person").agg(F.count(F.lit(1)).alias("ids"))
    people = ids.select(F.col("node").alias("person"), F.col("customer_id").alias("person_id")).join(sizes, "person")
    return person.join(people, "person").select("customer_id", "person_id", "ids")
