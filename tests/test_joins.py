"""Salting hot customers changes where rows are processed, never the result."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from starmart.operators.joins import heaviest_keys, salted_join
from starmart.operators.stage import build_stage, clean_inputs
from starmart.plans.star_queries import SALES_STAGE_SQL
from starmart.sources.tables import read_extracts
from tests.conftest import assert_same_rows


def test_hot_keys_get_buckets_by_size(spark, odd_folder):
    sales = clean_inputs(read_extracts(spark, odd_folder)).sales
    counts = {r.customerkey: r["count"] for r in sales.groupBy("customerkey").count().collect() if r.customerkey}
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    threshold = max(10, sum(counts.values()) / partitions)
    hot = {r.customerkey: r._buckets for r in heaviest_keys(sales, "customerkey", min_rows=10).collect()}
    assert hot == {k: math.ceil(n / threshold) for k, n in counts.items() if n >= threshold}
    assert len(hot) <= partitions


def test_keys_above_an_even_share_are_hot(spark):
    rows = spark.createDataFrame([("a",)] * 60 + [(str(i),) for i in range(40)], "k string")
    assert [r.k for r in heaviest_keys(rows, "k", min_rows=10).collect()] == ["a"]


def test_salted_stage_equals_plain_join(spark, odd_folder):
    clean = clean_inputs(read_extracts(spark, odd_folder))
    assert_same_rows(build_stage(clean, hot_key_rows=50), odd_folder, SALES_STAGE_SQL)


def test_salted_left_join_keeps_unmatched_rows(spark):
    large = spark.createDataFrame([("a", i) for i in range(40)] + [("b", 1), ("z", 2), (None, 3)], "k string, v int")
    small = spark.createDataFrame([("a", "A1"), ("a", "A2"), ("b", "B")], "k string, name string")
    hot = heaviest_keys(large, "k", min_rows=10)
    joined = salted_join(large, small, "k", hot, "left")
    plain = large.join(small, "k", "left")
    assert joined.exceptAll(plain.select(*joined.columns)).count() == 0
    assert plain.select(*joined.columns).exceptAll(joined).count() == 0
    assert joined.filter(F.col("k") == "a").count() == 80
