"""Streaming sources of raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from tidemark.schemas import CUSTOMER_SCHEMA, ORDER_TEXT_SCHEMA

_LANDING_FIELDS = [
    StructField("load_date", DateType(), True),
    StructField("source_file", StringType(), True),
    StructField("file_modified_at", TimestampType(), True),
]
ORDER_LINE_SCHEMA = StructType(list(ORDER_TEXT_SCHEMA.fields) + _LANDING_FIELDS)
CUSTOMER_LINE_SCHEMA = StructType(list(CUSTOMER_SCHEMA.fields) + _LANDING_FIELDS)


BYTES_PER_BATCH = 4 << 30


def line_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Raw lines of files arriving anywhere below ``landing``, oldest first.

    A micro-batch takes files of up to ``BYTES_PER_BATCH`` in all, or ``files_per_batch`` files if
    that is given.  With a limit by size, many small files take no more micro-batches than a few
    large ones.  The streams of this package give the same final rows however the files fall into
    batches.

    Files are picked up however much older than the newest one they are (``maxFileAge`` is near
    the largest value Spark takes), so a drop that lands late is still processed.
    """
    limit = ("maxBytesPerTrigger", BYTES_PER_BATCH) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return (
        spark.readStream.format(fmt)
        .schema(schema)
        .option(*limit)
        .option("maxFileAge", "100000000000d")
        .option("latestFirst", "false")
        .option("recursiveFileLookup", "true")
        .load(landing)
    )
