"""Positions and ranks hold on tables large enough for range boundaries to be sampled."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart.operators.ranking import global_positions, rank_within_groups

ROWS = 1_000_000


def _amounts(spark):
    scrambled = F.pmod(F.xxhash64("id"), F.lit(ROWS * 10))
    return spark.range(0, ROWS, 1, 64).select("id", scrambled.alias("amount"), F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("region"), F.lit("x").alias("note"))


def test_positions_have_no_gap_and_follow_the_order(spark, tmp_path):
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        path = str(tmp_path / "positions")
        global_positions(_amounts(spark), [F.col("amount").desc(), F.col("id")]).write.parquet(path)
        rows = spark.read.parquet(path)
        counted = rows.agg(F.count_distinct("position"), F.min("position"), F.max("position")).first()
        assert tuple(counted) == (ROWS, 1, ROWS)
        later = rows.select((F.col("position") - 1).alias("position"), F.col("amount").alias("next"))
        assert rows.join(later, "position").filter(F.col("next") > F.col("amount")).isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_ranks_count_larger_values(spark, tmp_path):
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        path = str(tmp_path / "ranks")
        rank_within_groups(_amounts(spark), ["region"], "amount").write.parquet(path)
        rows = spark.read.parquet(path)
        sizes = rows.groupBy("region", "amount").agg(F.count(F.lit(1)).alias("ties"), F.min("rank").alias("rank"), F.max("rank").alias("same"))
        larger = sizes.selectExpr("*", "coalesce(sum(ties) OVER (PARTITION BY region ORDER BY amount DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS larger")
        assert larger.filter("rank <> larger + 1 OR same <> rank").isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
