"""Join strategies that stay safe at scale.

* Lookups (regions, divisions) are never forced into a broadcast: Spark
  broadcasts a side only when its estimated or measured size is under
  ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
* The sales -> customer join is salted for hot customers.  One customer may
  hold a large share of all sales lines; in a plain shuffle join every one of
  its lines would land in one task.  The heaviest keys are found by a cheap
  partial-aggregated count; each gets one salt bucket per even share of a
  shuffle partition (so a key holding a third of 100 TB is spread over a third
  of the tasks), its lines are spread over those buckets by a
  hash of the whole row (a retried task reproduces the same salt), and its
  few customer rows are replicated once per bucket.  Keys that are not hot
  keep salt 0 and join exactly as before, so the result never depends on
  which keys were judged hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_KEY_ROWS = 200_000
"""A join key with at least this many rows on the large side is spread over salt buckets."""

_SALT = "_salt"
_BUCKETS = "_buckets"


def heaviest_keys(df: DataFrame, key: str, min_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Lazily: the values of ``key`` that hold at least ``min_rows`` rows and more
    than one shuffle partition's even share of all rows, each with ``_buckets``,
    its rows divided by that threshold (rounded up).

    Fewer keys than shuffle partitions can hold more than an even share, so the
    result can be broadcast whatever the data; every other key fits a task as it
    is.  The count is aggregated map-side first."""
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
    share = counts.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("_all")).scalar() / partitions
    threshold = F.greatest(F.lit(float(min_rows)), share)
    hot = counts.withColumn("_threshold", threshold).filter(F.col("_rows") >= F.col("_threshold"))
    return hot.select(key, F.ceil(F.col("_rows") / F.col("_threshold")).cast("int").alias(_BUCKETS))


def salted_join(large: DataFrame, small: DataFrame, key: str, hot_keys: DataFrame, how: str = "inner") -> DataFrame:
    """Equi-join ``large`` to ``small`` on ``key`` with hot keys salted.

    ``hot_keys`` is a bounded DataFrame of (key, ``_buckets``), see
    :func:`heaviest_keys`.  ``how`` is ``inner`` or ``left`` (the large side
    is preserved)."""
    if how not in ("inner", "left"):
        raise ValueError("salted_join supports inner and left joins")
    plan = F.broadcast(hot_keys.select(key, _BUCKETS))
    row_hash = F.xxhash64(*[F.col(c) for c in large.columns])
    salted_large = (
        large.join(plan, key, "left")
        .withColumn(_SALT, F.when(F.col(_BUCKETS) > 1, F.pmod(row_hash, F.col(_BUCKETS))).otherwise(F.lit(0)))
        .drop(_BUCKETS)
    )
    salted_small = (
        small.join(plan, key, "left")
        .withColumn(
            _SALT,
            F.explode(
                F.when(F.col(_BUCKETS) > 1, F.sequence(F.lit(0), F.col(_BUCKETS) - 1)).otherwise(F.array(F.lit(0)))
            ),
        )
        .drop(_BUCKETS)
    )
    return salted_large.join(salted_small, [key, _SALT], how).drop(_SALT)


__all__ = [
    "DEFAULT_HOT_KEY_ROWS",
    "heaviest_keys",
    "salted_join",
]
