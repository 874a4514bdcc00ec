"""Order lines that wait until their customer has arrived.

One query reads order files and customer files.  Each micro-batch adds the customers it brings to
those known, and joins the known customers to its own order lines and to those that wait.  Lines
that find their customer pass on; the others are written as the next snapshot of waiting lines,
without a limit on how long they stay.  All of a micro-batch's results carry its number, so after
a stop the batch is done again over its own results, and no line is lost or passed on twice.

Waiting lines lie in a table, not in a state store, so that Spark can split the join where one
customer has a large share of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.schemas import LANDING_COLUMNS, ORDER_COLUMNS
from tidemark.sources import layers
from tidemark.streaming.lines import ORDER_LINE_SCHEMA
from tidemark.streaming.orders import read_batches, start_query

RELEASED_COLUMNS = ORDER_COLUMNS + ("load_date", "source_file", "released_at")
KNOWN_SCHEMA = "customer_id string, known_at timestamp, batch_id int"


def match_customers(lines: DataFrame, customers: DataFrame, how: str = "inner") -> DataFrame:
    """``lines`` joined to ``customers`` by id, both dealt out by it.

    Without the hint Spark may send the customers through the driver to every executor, again in each
    micro-batch.  Spark splits the lines of a customer that has a large share of them.
    """
    return lines.join(customers.hint("merge"), "customer_id", how)


def await_customer_stream(
    orders: DataFrame, customers: DataFrame, known: DataFrame, state: str, checkpoint: str, once: bool = True, state_partitions: int | None = None
) -> StreamingQuery:
    """Pass on each order line once its customer_id has appeared in a customer file.

    ``known`` holds the customer_id of customers known from the start.  Ids compare exactly, and
    lines without one wait for ever.  ``released_at`` is the landing time of the later of the
    line's file and the customer's first one.  It does not matter which stream is ahead.
    """
    spark = orders.sparkSession
    if layers.current_version(spark, f"{state}/waiting") is None:
        from_start = known.where("customer_id IS NOT NULL").select("customer_id", F.lit("0001-01-01").cast("timestamp").alias("known_at")).distinct()
        from_start.write.mode("overwrite").parquet(f"{state}/known/batch_id=-1")
        layers.write_version(spark.createDataFrame([], ORDER_LINE_SCHEMA), f"{state}/waiting", 0)
    columns = [*ORDER_COLUMNS, *LANDING_COLUMNS]
    both = orders.select(*columns, F.lit(True).alias("is_order")).unionByName(
        customers.select("customer_id", "file_modified_at", F.lit(False).alias("is_order")), allowMissingColumns=True
    )

    def release(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(f"{state}/received/batch_id={batch_id}")
        received = spark.read.schema(batch.schema).parquet(f"{state}/received/batch_id={batch_id}")
        table = spark.read.schema(KNOWN_SCHEMA).parquet(f"{state}/known")
        arrived = received.where("NOT is_order AND customer_id IS NOT NULL").groupBy("customer_id").agg(F.min("file_modified_at").alias("known_at"))
        new = match_customers(arrived, table.where(F.col("batch_id") < batch_id), "left_anti")
        new.write.mode("overwrite").parquet(f"{state}/known/batch_id={batch_id}")

        table = spark.read.schema(KNOWN_SCHEMA).parquet(f"{state}/known").where(F.col("batch_id") <= batch_id).drop("batch_id")
        before = layers.version_path(f"{state}/waiting", layers.latest_version_before(spark, f"{state}/waiting", batch_id + 1))
        lines = received.where("is_order").select(*columns).unionByName(spark.read.schema(ORDER_LINE_SCHEMA).parquet(before))
        released = match_customers(lines, table).withColumn("released_at", F.greatest("file_modified_at", "known_at"))
        released.select(*RELEASED_COLUMNS).write.mode("overwrite").parquet(f"{state}/released/batch_id={batch_id}")
        layers.write_version(match_customers(lines, table, "left_anti").select(*columns), f"{state}/waiting", batch_id + 1)

    return start_query(spark, both.writeStream.foreachBatch(release), checkpoint, once, state_partitions)


def read_released(spark: SparkSession, state: str) -> DataFrame:
    """Every order line passed on so far."""
    return read_batches(spark, f"{state}/released", RELEASED_COLUMNS)


def read_waiting(spark: SparkSession, state: str) -> DataFrame:
    """The order lines that still wait for their customer."""
    return layers.read_versioned(spark, f"{state}/waiting")
