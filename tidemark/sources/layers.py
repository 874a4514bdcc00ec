"""Parquet layers (silver and gold) and versioned tables that a job may read and rewrite.

A plain layer is one Parquet folder replaced by each run.  A versioned table is a folder of
immutable snapshots ``version=NNNNNN``; a snapshot counts only once its ``_SUCCESS`` marker
exists.  Rewriting writes a new snapshot beside the old ones and never touches them, so a
job can read the table it rewrites, a failed write leaves the previous snapshot readable,
and nothing depends on renames, which are not atomic on object stores.  Old snapshots are
kept; removing them is an explicit maintenance step for the table's owner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import run_folder
from tidemark.sources import paths

VERSION_PREFIX = "version="


def read_layer(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_layer(df: DataFrame, path: str) -> None:
    """Replace a whole unpartitioned table."""
    df.write.mode("overwrite").parquet(path)


def work_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the session's work folder and read back.

    For rows that several later steps read, so that none computes them again.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_date(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new work folder with one part per load_date, and read back.

    For jobs that take one date after the other: each then reads its own rows, not the whole table.
    """
    path = run_folder(df.sparkSession, name)
    df.hint("rebalance", "load_date").write.partitionBy("load_date").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the snapshots under ``root`` that were written to the end, ascending."""
    found = []
    for name in paths.list_dirs(spark, root):
        if name.startswith(VERSION_PREFIX) and paths.exists(spark, f"{root}/{name}/_SUCCESS"):
            found.append(int(name[len(VERSION_PREFIX):]))
    return sorted(found)


def current_version(spark: SparkSession, root: str) -> int | None:
    v = complete_versions(spark, root)
    return v[-1] if v else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/{VERSION_PREFIX}{version:06d}"


def read_versioned(spark: SparkSession, root: str) -> DataFrame:
    """Read the newest complete snapshot; raises FileNotFoundError when there is none."""
    v = current_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"no complete snapshot under {root}")
    return spark.read.parquet(version_path(root, v))


def write_versioned(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next snapshot and return its number.

    Safe when ``df`` reads the current snapshot: the new files go to a new folder.
    """
    spark = df.sparkSession
    existing = [int(n[len(VERSION_PREFIX):]) for n in paths.list_dirs(spark, root) if n.startswith(VERSION_PREFIX)]
    nxt = (max(existing) + 1) if existing else 1
    df.write.mode("errorifexists").parquet(version_path(root, nxt))
    return nxt


def write_version(df: DataFrame, root: str, version: int) -> None:
    """Write snapshot ``version`` exactly, replacing an unfinished attempt at the same number.

    Used by streaming sinks that number snapshots by micro-batch, so that a replayed batch
    rewrites its own snapshot instead of adding another.
    """
    df.write.mode("overwrite").parquet(version_path(root, version))


def latest_version_before(spark: SparkSession, root: str, version: int) -> int | None:
    """The newest complete snapshot numbered below ``version``."""
    older = [v for v in complete_versions(spark, root) if v < version]
    return older[-1] if older else None
