"""Apply customer drops one by one, durably, with a log that lets a stopped run resume.

Each step reads the newest complete snapshot of the dimension, applies the next drop in
load-date order and writes the result as a new snapshot.  The step notes its drops under the
snapshot's number before it writes, and the note counts only once the snapshot is complete, so
a stop at any point leaves each drop either applied and recorded or neither.  Every step
starts from files, so lineage never grows with the number of drops.

A drop that comes after later ones were applied rebuilds the histories of the keys it touches,
so the result is always that of all drops in date order.

For analyses that only need the final history, ``operators.history.replay`` computes the
same rows in one set-based pass.  A run that has fallen behind can catch up with
``drops_per_step > 1``: each durable step then applies that many consecutive drops with the
set-based replay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history, scd2
from tidemark.operators.dedupe import customer_batch
from tidemark.plans.common import LATE_LOAD_DATE, prepare, run_clock
from tidemark.schemas import CUSTOMER_DIM, DIM_COLUMNS, DimensionSpec
from tidemark.session import run_folder
from tidemark.sources import inputs, layers, paths


def applied_dates(spark: SparkSession, state: str) -> set[str]:
    """Load dates whose results are in a complete snapshot under ``state``."""
    dates: set[str] = set()
    for note in paths.list_dirs(spark, f"{state}/applied"):
        if paths.exists(spark, f"{state}/dim/{note}/_SUCCESS"):
            dates.update(n.split("=", 1)[1] for n in paths.list_dirs(spark, f"{state}/applied/{note}"))
    return dates


def _next_version(spark: SparkSession, state: str, notes: str = "applied") -> int:
    """A snapshot number that neither a snapshot nor a step's note has used, finished or not."""
    used = paths.list_dirs(spark, f"{state}/{notes}") + paths.list_dirs(spark, f"{state}/dim")
    return 1 + max((int(n.split("=", 1)[1]) for n in used if n.startswith(layers.VERSION_PREFIX)), default=0)


def replay_drops(
    spark: SparkSession,
    seed: DataFrame,
    drops: DataFrame,
    state: str,
    now: dt.datetime | None = None,
    spec: DimensionSpec = CUSTOMER_DIM,
    stop_after: int | None = None,
    drops_per_step: int = 1,
) -> DataFrame:
    """Apply every drop of ``drops`` in ascending load date, each step durable before the next.

    ``seed`` is the dimension before the first drop; it is written as the first snapshot
    when ``state`` holds none, and must be the same whenever a run resumes.  ``stop_after`` ends the run after that many steps, the way a
    failure would.  ``drops_per_step`` groups consecutive pending drops into one step.
    Returns the newest snapshot.
    """
    dim_root = f"{state}/dim"
    if layers.current_version(spark, dim_root) is None:
        layers.write_versioned(seed.select(*spec.columns), dim_root)
    # One row per drop date: a short list that drives the loop on the driver.
    dates = [r[0] for r in drops.select("load_date").distinct().orderBy("load_date").collect()]
    done = applied_dates(spark, state)
    pending = [d for d in dates if d.isoformat() not in done]
    chunks = [pending[i : i + drops_per_step] for i in range(0, len(pending), max(1, drops_per_step))]
    for steps, chunk in enumerate(chunks):
        if stop_after is not None and steps >= stop_after:
            break
        current = layers.read_versioned(spark, dim_root)
        stamp = now or run_clock()
        new = drops.where(F.col("load_date").isin(chunk))
        if done and chunk[0].isoformat() < max(done):
            known = drops.where(F.col("load_date").cast("string").isin([*done, *(d.isoformat() for d in chunk)]))
            result = history.rebuild_keys(current, seed, new, known, stamp, spec)
        elif len(chunk) == 1:
            result = scd2.apply_batch(current, customer_batch(drops, chunk[0], spec), chunk[0], stamp, spec)
        else:
            result = history.replay(current, new, stamp, spec)
        version = _next_version(spark, state)
        for d in chunk:
            paths.write_text(spark, f"{state}/applied/{layers.VERSION_PREFIX}{version:06d}/load_date={d.isoformat()}/_DONE", "")
        layers.write_version(result, dim_root, version)
        done |= {d.isoformat() for d in chunk}
    return layers.read_versioned(spark, dim_root)


def scd2_replay(spark: SparkSession, tables: str, state: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """The full type-2 history after applying every customer drop to the prior dimension."""
    prepare(spark)
    seed = inputs.prior_dimension(spark, tables).select(*DIM_COLUMNS)
    drops = inputs.customer_drops(spark, tables)
    return replay_drops(spark, seed, drops, state or run_folder(spark, "replay"), now)


def roll_forward(spark: SparkSession, seed: DataFrame, drops: DataFrame, state: str, now: dt.datetime | None = None) -> DataFrame:
    """The dimension after all of ``drops``, from the newest recorded snapshot that can be built on.

    Each snapshot is recorded with the load dates it contains.  One can be built on if it lacks no
    drop up to its last date; a drop that arrives late thus rules out those taken without it, and
    only the drops from there on are applied, in one pass.  Without such a snapshot the start is
    ``seed``.  Returns the result, which is itself recorded unless nothing was left to apply.
    """
    # One value per drop date, and one short list of dates per snapshot.
    dates = sorted(r[0].isoformat() for r in drops.select("load_date").distinct().collect())
    start, contained = seed.select(*CUSTOMER_DIM.columns), []
    for name in paths.list_dirs(spark, f"{state}/contains"):
        held = paths.read_text(spark, f"{state}/contains/{name}/dates").split()
        if len(held) >= len(contained) and held == dates[: len(held)] and paths.exists(spark, f"{state}/dim/{name}/_SUCCESS"):
            start, contained = spark.read.parquet(f"{state}/dim/{name}"), held
    left = dates[len(contained) :]
    if not left:
        return start
    result = history.replay(start, drops.where(F.col("load_date") >= F.lit(left[0]).cast("date")), now or run_clock())
    version = _next_version(spark, state, "contains")
    paths.write_text(spark, f"{state}/contains/{layers.VERSION_PREFIX}{version:06d}/dates", "\n".join(dates))
    layers.write_version(result, f"{state}/dim", version)
    return spark.read.parquet(layers.version_path(f"{state}/dim", version))


def dim_replay_from_checkpoint(
    spark: SparkSession, tables: str, late: dt.date = LATE_LOAD_DATE, state: str | None = None, now: dt.datetime | None = None
) -> DataFrame:
    """The full history where the drop of ``late`` arrives after all others, at the cost of the drops since.

    Runs before and after that date record their snapshots under ``state``; the last run starts
    from the one that precedes the late drop.
    """
    prepare(spark)
    state = state or run_folder(spark, "snapshots")
    seed, drops = inputs.prior_dimension(spark, tables), inputs.customer_drops(spark, tables)
    day = F.lit(late.isoformat()).cast("date")
    for arrived in (drops.where(F.col("load_date") < day), drops.where(F.col("load_date") != day)):
        roll_forward(spark, seed, arrived, state, now)
    return roll_forward(spark, seed, drops, state, now)


__all__ = ["applied_dates", "dim_replay_from_checkpoint", "replay_drops", "roll_forward", "scd2_replay"]
