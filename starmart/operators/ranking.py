"""Global positions and running totals over a total order, computed without
pulling all rows into one task.

A plain ``row_number() OVER (ORDER BY ...)`` moves every row to a single
partition.  Here the rows are range-partitioned by the order instead; each
range is numbered (and summed) locally, and the ranges' row counts and sums,
one small row per partition, give each range its offset.  The offsets are a
bounded table (one row per partition) and are broadcast back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.sources.workspace import new_work_folder

_PART = "_range"


def _dealt_by_range(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` with the number of its range in ``order``, written once and read
    back.  Range boundaries are sampled, so two runs of the same plan may draw
    them differently; every later step must see the same ones."""
    ranged = df.repartitionByRange(*order).withColumn(_PART, F.spark_partition_id())
    path = new_work_folder(df.sparkSession, "ranges")
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def global_positions(
    df: DataFrame,
    order: Sequence[Column],
    position: str = "position",
    running_sum_of: str | None = None,
    running_sum: str = "running_sum",
    grand_total: str | None = None,
) -> DataFrame:
    """``df`` with ``position`` (1-based place in ``order``) and, when
    ``running_sum_of`` is given, the running sum of that column in the same
    order, and when ``grand_total`` is named, the sum over all rows.
    ``order`` must be a total order for positions to be repeatable."""
    ranged = _dealt_by_range(df, order)
    local = Window.partitionBy(_PART).orderBy(*order)
    whole_range = Window.partitionBy(_PART)
    cols = {"_local_pos": F.row_number().over(local), "_range_rows": F.count(F.lit(1)).over(whole_range)}
    if running_sum_of:
        cols["_local_sum"] = F.sum(running_sum_of).over(local.rowsBetween(Window.unboundedPreceding, 0))
        cols["_range_sum"] = F.sum(running_sum_of).over(whole_range)
    numbered = ranged.withColumns(cols)

    ranges = numbered.groupBy(_PART).agg(
        F.first("_range_rows").alias("_rows"),
        *([F.first("_range_sum").alias("_sum")] if running_sum_of else []),
    )
    # One row per range partition: the window below runs over a table as
    # small as the partition count.
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    offsets = ranges.select(
        _PART,
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_row_offset"),
        *([F.sum("_sum").over(before).alias("_sum_offset")] if running_sum_of else []),
        *([F.sum("_sum").over(everything).alias("_grand_total")] if running_sum_of and grand_total else []),
    )
    out = numbered.join(F.broadcast(offsets), _PART)
    result = {position: (F.col("_row_offset") + F.col("_local_pos")).cast("bigint")}
    if running_sum_of:
        result[running_sum] = F.coalesce(F.col("_sum_offset") + F.col("_local_sum"), F.col("_local_sum"))
        if grand_total:
            result[grand_total] = F.col("_grand_total")
    return out.withColumns(result).select(*df.columns, *result.keys())


def rank_within_groups(df: DataFrame, groups: Sequence[str], value: str, rank: str = "rank") -> DataFrame:
    """``df`` with ``rank`` = 1 + the number of rows of the same group with a
    strictly larger ``value`` (ties share a rank, the next rank skips).

    Rows are range-partitioned by (groups, value descending), so one large
    group spreads over several partitions while equal values stay together;
    each partition ranks locally and adds the row count of the same group in
    the partitions before it."""
    order = [*[F.col(g) for g in groups], F.col(value).desc()]
    ranged = _dealt_by_range(df, order)
    local = ranged.withColumn(
        "_local_rank", F.rank().over(Window.partitionBy(_PART, *groups).orderBy(F.col(value).desc()))
    )
    counts = ranged.groupBy(_PART, *groups).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, *groups, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    joined = local.join(offsets, [_PART, *groups])
    return joined.withColumn(rank, (F.col("_offset") + F.col("_local_rank")).cast("int")).select(*df.columns, rank)


__all__ = ["global_positions", "rank_within_groups"]
