"""The gold customer dimension: drops may come again, late or in pieces.

Each snapshot of the dimension is kept with the rows of the drop that made it.  A drop newer than
all others is applied to the newest snapshot.  For any other, the histories of the customers it
changes are replayed from the recorded drops, so the dimension is always that of all drops in
date order, and a drop that brings nothing new leaves it as it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import history, scd2
from tidemark.operators.dedupe import latest_per_key
from tidemark.schemas import CUSTOMER_DIM, DIM_COLUMNS
from tidemark.sources import layers, paths

DROP_ROWS = "drops"


def _recorded(spark: SparkSession, gold: str) -> tuple[int, dict[int, str]]:
    """The last snapshot that no drop made, and the load date of each later one."""
    days = {}
    for name in paths.list_dirs(spark, f"{gold}/{DROP_ROWS}"):
        (day,) = paths.list_dirs(spark, f"{gold}/{DROP_ROWS}/{name}")
        days[int(name.removeprefix(layers.VERSION_PREFIX))] = day.removeprefix("load_date=")
    versions = layers.complete_versions(spark, gold)
    base = max(v for v in versions if v not in days)
    return base, {v: days[v] for v in versions if v > base}


def apply_drop(lines: DataFrame, load_date: dt.date, gold: str, seed: DataFrame, now: dt.datetime) -> DataFrame:
    """Apply the customer lines of one drop to the dimension under ``gold``, and return the dimension.

    ``lines`` needs the customer columns and ``file_modified_at``.  Where ``gold`` holds no
    dimension yet, it starts as ``seed``.
    """
    spark, spec, day = lines.sparkSession, CUSTOMER_DIM, load_date.isoformat()
    if layers.current_version(spark, gold) is None:
        layers.write_versioned(seed.select(*DIM_COLUMNS), gold)
    current = layers.read_versioned(spark, gold)
    base, recorded = _recorded(spark, gold)
    batch = latest_per_key(lines, spec.keys, ["file_modified_at"], spec.tracked).withColumn("load_date", scd2.date_lit(load_date))
    batch = layers.work_table(batch, "drop")
    before = None
    if recorded:
        files = [f"{gold}/{DROP_ROWS}/{layers.VERSION_PREFIX}{v:06d}/load_date={d}" for v, d in recorded.items()]
        before = spark.read.schema(batch.schema).parquet(*files)
        batch = batch.join(before, batch.columns, "left_anti") if not batch.isEmpty() and day in recorded.values() else batch
    if batch.isEmpty():
        return current
    used = [n for folder in (gold, f"{gold}/{DROP_ROWS}") for n in paths.list_dirs(spark, folder) if n.startswith(layers.VERSION_PREFIX)]
    version = 1 + max(int(n.removeprefix(layers.VERSION_PREFIX)) for n in used)
    batch.write.parquet(f"{gold}/{DROP_ROWS}/{layers.VERSION_PREFIX}{version:06d}/load_date={day}")
    if before is None or day > max(recorded.values()):
        after = scd2.apply_batch(current, batch.select(*spec.attributes), load_date, now)
    else:
        start = spark.read.parquet(layers.version_path(gold, base))
        after = history.rebuild_keys(current, start, batch, before.unionByName(batch), now)
    layers.write_version(after, gold, version)
    return layers.read_versioned(spark, gold)
