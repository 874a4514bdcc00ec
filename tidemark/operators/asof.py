"""Point-in-time join: attach to each fact the dimension version valid at the fact's date.

The join is an equi-join on the business key with a range condition on the validity
interval.  Hot keys (one customer with a large share of all orders) are salted: their fact
rows spread over sub-keys and their few versions are copied to every sub-key, so no task
receives all of one key's facts.  The best version per fact (latest start, then latest
``created_at``) is chosen by an aggregation that runs inside the join's partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import SALT, hot_keys, salt_large, salt_small


def attach_version(
    facts: DataFrame,
    versions: DataFrame,
    fact_id: str,
    key: str,
    at: str,
    take: Sequence[str],
    start: str = "effective_start_date",
    end: str = "effective_end_date",
    created: str = "created_at",
    hot_share: float | None = None,
    hot: dict | None = None,
) -> DataFrame:
    """Facts with the ``take`` columns of the version valid at ``at`` (NULL when none).

    Valid means ``start <= at`` and (``end`` is NULL or ``at < end``).  Among several valid
    versions the latest ``start`` wins, then the latest ``created``.  Every fact row is kept.
    ``hot`` maps the keys to salt to their sub-key counts (see ``skew.hot_keys``); by
    default they are counted on ``facts``.  Any choice gives the same rows, so a caller may
    count them on a cheaper source of the same keys.
    """
    if hot is None:
        hot = hot_keys(facts, key, hot_share)
    f = salt_large(facts, key, hot, [fact_id])
    v = salt_small(
        versions.select(
            F.col(key).alias("_v_key"),
            F.col(start).alias("_v_start"),
            F.col(end).alias("_v_end"),
            F.col(created).alias("_v_created"),
            *[F.col(c).alias(f"_v_{c}") for c in take],
        ),
        "_v_key",
        hot,
    ).withColumnRenamed(SALT, "_v_salt")
    cond = (
        (F.col(key) == F.col("_v_key"))
        & (F.col(SALT) == F.col("_v_salt"))
        & (F.col("_v_start") <= F.col(at))
        & (F.col("_v_end").isNull() | (F.col(at) < F.col("_v_end")))
    )
    j = f.join(v, cond, "left")
    fact_cols = [c for c in facts.columns]
    best = j.groupBy(key, SALT, *[c for c in fact_cols if c != key]).agg(
        F.max(F.struct("_v_start", "_v_created", *[f"_v_{c}" for c in take])).alias("_best")
    )
    return best.select(*fact_cols, *[F.col(f"_best._v_{c}").alias(c) for c in take])
