"""Streaming customer drops into the type-2 dimension, including drops that land out of order.

Each micro-batch first records its raw lines (in a folder named by batch id).  When all of
its drops are later than every drop received before, they are applied to the previous
snapshot with the set-based replay, which reads nothing but the new lines.  A drop that
lands after later dates instead rebuilds the history of the keys it touches from their
prior rows and every line received so far for them, so it slots into the right place in
those histories; untouched keys keep their rows.  The dimension is written as a snapshot
numbered by batch id, so a replayed batch rewrites its own snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.operators import history
from tidemark.schemas import CUSTOMER_DIM, DIM_COLUMNS, DimensionSpec
from tidemark.sources import layers
from tidemark.streaming.lines import CUSTOMER_LINE_SCHEMA
from tidemark.streaming.orders import start_query


def scd2_stream(
    lines: DataFrame,
    seed: DataFrame,
    state: str,
    checkpoint: str,
    once: bool = True,
    now: dt.datetime | None = None,
    spec: DimensionSpec = CUSTOMER_DIM,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the dimension under ``state/dim`` current as customer files arrive.

    ``seed`` is the dimension before any drop (snapshot 0).
    """
    spark = lines.sparkSession
    received = f"{state}/received"
    dim_root = f"{state}/dim"
    if layers.current_version(spark, dim_root) is None:
        layers.write_version(seed.select(*DIM_COLUMNS), dim_root, 0)

    def apply(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        batch.write.mode("overwrite").parquet(f"{received}/batch_id={batch_id}")
        # The recorded lines, not the source files, feed the rest of the step.
        recorded = spark.read.schema(CUSTOMER_LINE_SCHEMA).parquet(f"{received}/batch_id={batch_id}")
        previous = spark.read.parquet(layers.version_path(dim_root, layers.latest_version_before(spark, dim_root, version)))
        all_lines = spark.read.schema(CUSTOMER_LINE_SCHEMA).parquet(received)
        bounds = recorded.agg(F.min("load_date")).first()[0]
        before = all_lines.where(F.col("batch_id") < F.lit(batch_id)).agg(F.max("load_date")).first()[0]
        if bounds is None:
            layers.write_version(previous.select(*DIM_COLUMNS), dim_root, version)
            return
        if before is None or bounds > before:
            layers.write_version(history.replay(previous, recorded, now, spec).select(*DIM_COLUMNS), dim_root, version)
            return
        layers.write_version(history.rebuild_keys(previous, seed, recorded, all_lines, now, spec), dim_root, version)

    return start_query(spark, lines.writeStream.foreachBatch(apply), checkpoint, once, state_partitions, "60 seconds")


def read_dimension(spark: SparkSession, state: str) -> DataFrame:
    return layers.read_versioned(spark, f"{state}/dim")
