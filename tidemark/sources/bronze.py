"""The raw (bronze) zone: immutable CSV drops under ``<root>/<entity>/load_date=YYYY-MM-DD/``.

Files carry a header and text fields.  Reads bind columns by header name
(``enforceSchema=false`` rejects a file whose header does not match the declared schema),
keep white space, and read quoted fields that span lines.  Writes quote with doubled quotes,
keep leading and trailing white space, and write NULL as an empty field and an empty string
as ``""``, so every value, NULL included, survives a land-and-read round trip.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.sources import paths

# An unquoted empty field is NULL and a quoted empty field ("") is the empty string.  The
# reader turns any field equal to ``nullValue`` into NULL, including a quoted empty one, so
# it is given a marker no real field holds; the parser still reports unquoted empty fields
# as that marker, which keeps them NULL.
NULL_MARKER = "\u0000null\u0000"
CSV_READ_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "PERMISSIVE",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_MARKER,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class MissingBatchError(FileNotFoundError):
    """A requested drop has not arrived."""


def _date_text(load_date: dt.date | str) -> str:
    return load_date.isoformat() if isinstance(load_date, dt.date) else str(load_date)


def batch_path(root: str, entity: str, load_date: dt.date | str) -> str:
    return f"{root.rstrip('/')}/{entity}/load_date={_date_text(load_date)}"


def read_csv(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Read headed CSV under a declared schema; unparsable fields become NULL."""
    return spark.read.options(**{**CSV_READ_OPTIONS, **options}).schema(schema).csv(path)


def read_batch(
    spark: SparkSession,
    root: str,
    entity: str,
    schema: StructType,
    load_date: dt.date | str,
    missing: str = "error",
    with_file_info: bool = False,
) -> DataFrame:
    """Read every file of one load date, and only that folder.

    ``load_date`` is recovered from the folder name as a DATE column.  When the folder is
    absent, ``missing="error"`` raises :class:`MissingBatchError` and ``missing="empty"``
    returns an empty batch with the same columns.  ``with_file_info`` adds ``source_file``
    and ``file_modified_at`` from the file metadata.
    """
    folder = batch_path(root, entity, load_date)
    base = f"{root.rstrip('/')}/{entity}"
    columns = [F.col(c) for c in schema.fieldNames()] + [F.col("load_date").cast("date").alias("load_date")]
    if with_file_info:
        columns += [
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("file_modified_at"),
        ]
    if not paths.exists(spark, folder):
        if missing == "empty":
            empty = spark.createDataFrame([], schema).withColumn("load_date", F.lit(None).cast("date"))
            if with_file_info:
                empty = empty.withColumn("source_file", F.lit(None).cast("string")).withColumn(
                    "file_modified_at", F.lit(None).cast("timestamp")
                )
            return empty
        raise MissingBatchError(f"no drop for {entity} on {_date_text(load_date)} at {folder}")
    df = read_csv(spark, folder, schema, basePath=base)
    return df.select(*columns)


def land_batch(df: DataFrame, root: str, entity: str, load_date: dt.date | str) -> str:
    """Write one batch as a new, immutable CSV partition and return its folder.

    Refuses (raises ``FileExistsError``) when the partition already exists, so a landed
    batch is never modified or extended.
    """
    folder = batch_path(root, entity, load_date)
    if paths.exists(df.sparkSession, folder):
        raise FileExistsError(f"batch already landed: {folder}")
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(folder)
    return folder


def land_batches(df: DataFrame, root: str, entity: str, columns: tuple[str, ...]) -> list[str]:
    """Land many batches at once, one partition per distinct ``load_date`` in ``df``.

    Every target partition must be new.  The check lists the entity folder, not the data.
    """
    base = f"{root.rstrip('/')}/{entity}"
    existing = set(paths.list_dirs(df.sparkSession, base))
    dates = [r[0] for r in df.select("load_date").distinct().collect()]
    clash = sorted(f"load_date={_date_text(d)}" for d in dates if f"load_date={_date_text(d)}" in existing)
    if clash:
        raise FileExistsError(f"batches already landed under {base}: {clash}")
    # Every task writes its own files into each date folder, so a large drop is written in parallel.
    (
        df.select(*columns, "load_date")
        .write.mode("append")
        .partitionBy("load_date")
        .options(**CSV_WRITE_OPTIONS)
        .csv(base)
    )
    return [batch_path(root, entity, d) for d in sorted(dates)]
