"""The customer dimension in parts, so that a drop rewrites only what it touches.

Current versions lie in 256 buckets by a digest of the customer id.  A drop rewrites the buckets
in which it changes something and adds the versions it closes as new files; closed versions are
never written again.

    step=000007/part=3f/...      current versions of one bucket, as of step 7
    step=000007/part=closed/...  versions closed in step 7
    commits/step=000007/         which steps make up the table, and what the step changed

A step writes to folders of its own, and counts once its commit is complete: a failed write leaves
the table as it was, and readers of the old state are not disturbed.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import scd2
from tidemark.operators.dedupe import customer_batch, only_date
from tidemark.plans.common import prepare, run_clock
from tidemark.schemas import DIM_COLUMNS, DIM_SCHEMA
from tidemark.session import run_folder
from tidemark.sources import inputs, layers, paths

CLOSED = "closed"
STEP = "step="
LOG_SCHEMA = "load_date date, bucket string, opened_versions long, closed_versions long, current_versions long"


def bucket_of(customer_id: Column) -> Column:
    """The first two hexadecimal digits of the id's SHA-256; null without an id."""
    return F.substring(F.sha2(customer_id, 256), 1, 2)


class PartitionedDimension:
    """A dimension under ``root``; ``state`` names the applied drops and each part's newest step."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def _steps(self) -> list[str]:
        return [s for s in paths.list_dirs(self.spark, f"{self.root}/commits") if paths.exists(self.spark, f"{self.root}/commits/{s}/_DONE")]

    def state(self) -> dict:
        steps = self._steps()
        if not steps:
            return {"applied": [], "buckets": {}, "closed": []}
        return json.loads(paths.read_text(self.spark, f"{self.root}/commits/{steps[-1]}/state"))

    def _next_step(self) -> str:
        """A step that no run has used, finished or not."""
        used = paths.list_dirs(self.spark, self.root) + paths.list_dirs(self.spark, f"{self.root}/commits")
        return f"{STEP}{1 + max((int(s[len(STEP):]) for s in used if s.startswith(STEP)), default=0):06d}"

    def _read(self, parts: list[tuple[str, str]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], DIM_SCHEMA)
        return self.spark.read.schema(DIM_SCHEMA).parquet(*(f"{self.root}/{step}/part={part}" for part, step in parts))

    def current(self, buckets: set[str] | None = None) -> DataFrame:
        """Current versions, of some buckets or all; no other bucket's files are opened."""
        return self._read([(b, step) for b, step in self.state()["buckets"].items() if buckets is None or b in buckets])

    def read(self) -> DataFrame:
        """The whole dimension."""
        state = self.state()
        return self._read([*state["buckets"].items(), *((CLOSED, step) for step in state["closed"])])

    def log(self) -> DataFrame:
        """Versions opened and closed by each drop, and left current, in each bucket it changed."""
        files = [f"{self.root}/commits/{s}/log" for s in self._steps()]
        return self.spark.read.schema(LOG_SCHEMA).json(files) if files else self.spark.createDataFrame([], LOG_SCHEMA)

    def _commit(self, step: str, state: dict, changes: list[dict]) -> None:
        folder = f"{self.root}/commits/{step}"
        paths.write_text(self.spark, f"{folder}/state", json.dumps(state))
        paths.write_text(self.spark, f"{folder}/log", "\n".join(map(json.dumps, changes)))
        paths.write_text(self.spark, f"{folder}/_DONE", "")

    def _write(self, rows: DataFrame, step: str) -> None:
        rows.write.partitionBy("part").parquet(f"{self.root}/{step}")

    def seed(self, dim: DataFrame) -> None:
        """Start with the versions of ``dim``.  Those without a customer id never change and are kept with the closed ones."""
        if self._steps():
            return
        step = self._next_step()
        part = F.when(F.col("is_current"), F.coalesce(bucket_of(F.col("customer_id")), F.lit(CLOSED))).otherwise(F.lit(CLOSED))
        # Rebalancing gathers a part's rows into few files and splits parts too large for one task.
        self._write(dim.select(*DIM_COLUMNS, part.alias("part")).hint("rebalance", "part"), step)
        parts = [p.removeprefix("part=") for p in paths.list_dirs(self.spark, f"{self.root}/{step}") if p.startswith("part=")]
        self._commit(step, {"applied": [], "buckets": {p: step for p in parts if p != CLOSED}, "closed": [step] if CLOSED in parts else []}, [])

    def apply_drop(self, drops: DataFrame, load_date: dt.date, now: dt.datetime | None = None) -> None:
        """Apply the drop of ``load_date``; a drop applied before changes nothing.

        A drop older than one already applied would change closed versions, and is refused.
        """
        state, day = self.state(), load_date.isoformat()
        if day in state["applied"]:
            return
        if state["applied"] and day < state["applied"][-1]:
            raise ValueError(f"the drop of {day} comes after that of {state['applied'][-1]} was applied; replay the history to take it in")
        bucket = bucket_of(F.col("customer_id"))
        touched = {r[0] for r in only_date(drops, load_date).where("customer_id IS NOT NULL").select(bucket).distinct().collect()}
        after = scd2.merge_current(self.current(touched), customer_batch(drops, load_date), load_date, now, part=bucket)
        # The drop is merged once: buckets without a change fall out on the way to the files, and the log is read from these.
        changed = F.max(F.col("_opened") | ~F.col("is_current")).over(Window.partitionBy("_part"))
        part = F.when(F.col("is_current"), F.col("_part")).otherwise(F.lit(CLOSED))
        step = self._next_step()
        self._write(after.withColumn("changed", changed).where("changed").select(*DIM_COLUMNS, F.col("_opened").alias("opened"), part.alias("part")), step)

        written = self.spark.read.schema("customer_id string, opened boolean, part string").parquet(f"{self.root}/{step}")
        closed = F.col("part") == CLOSED
        counts = written.groupBy(F.when(closed, bucket).otherwise(F.col("part")).alias("bucket")).agg(
            F.count_if("opened").alias("opened_versions"), F.count_if(closed).alias("closed_versions"), F.count_if(~closed).alias("current_versions")
        )
        changes = [r.asDict() for r in counts.collect()]  # at most one row per bucket
        state["applied"].append(day)
        state["buckets"].update({c["bucket"]: step for c in changes if c["current_versions"]})
        if any(c["closed_versions"] for c in changes):
            state["closed"].append(step)
        self._commit(step, state, [{"load_date": day} | c for c in changes])


def dim_partitioned_scd2(spark: SparkSession, tables: str, root: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Apply every customer drop to the partitioned dimension under ``root``, in order; return its log.

    A run that was stopped goes on after the last drop it finished.
    """
    prepare(spark)
    dim = PartitionedDimension(spark, root or run_folder(spark, "dim_customer"))
    dim.seed(inputs.prior_dimension(spark, tables))
    drops = layers.by_date(inputs.customer_drops(spark, tables), "customer-drops")
    for row in drops.select("load_date").distinct().orderBy("load_date").collect():
        dim.apply_drop(drops, row["load_date"], now or run_clock())
    return dim.log()
