"""Session construction and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in the library assumes: UTC clock, adaptive execution with skew handling,
# tasks that take few enough rows of well-compressed order lines to sort them in memory, and
# writers that keep the files of several dates open instead of sorting a task's rows by date.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}
# Adaptive execution joins small shuffle partitions, but cannot split those of an aggregation.
LEAST_PARTITIONS = 200


def build_session(master: str | None = None, app: str = "tidemark", **conf: str) -> SparkSession:
    """A session with the library's defaults; ``conf`` overrides or extends them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime defaults on an existing session (the time zone matters for dates)."""
    for k, v in SESSION_DEFAULTS.items():
        spark.conf.set(k, v)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(max(LEAST_PARTITIONS, partitions)))


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the checkpoint folder the cluster names in ``spark.checkpoint.dir`` (or one set
    with ``SparkContext.setCheckpointDir``).  Where neither is set, a local session gets a new
    private folder, and a cluster an error, as its executors could not share such a folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of one job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
