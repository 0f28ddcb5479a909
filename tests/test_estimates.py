"""Estimates against exact computations, customer grouping against a
brute-force union-find, and the forecast against the same-month baseline."""

from __future__ import annotations

import math
import re

from pyspark.sql import functions as F

from starmart.operators import estimates, grouping, reports
from starmart.operators.clean import clean_addresses, clean_customers
from starmart.operators.model import build_star
from starmart.operators.stage import build_stage, clean_inputs
from starmart.sources.tables import read_extracts


def _star_and_stage(spark, folder):
    stage = build_stage(clean_inputs(read_extracts(spark, folder)))
    return build_star(stage), stage


def test_distinct_estimates_within_five_percent(spark, odd_folder):
    _, stage = _star_and_stage(spark, odd_folder)
    exact = {(r.region_name, r.year, r.month_num): r.customers for r in reports.monthly_sales_by_region(stage).collect()}
    estimate = {
        (r.region_name, r.year, r.month_num): r.customers_estimate
        for r in estimates.approx_distinct_customers_by_region_month(stage).collect()
    }
    assert set(estimate) == set(exact)
    for key, n in exact.items():
        assert abs(estimate[key] - n) <= max(1, round(0.05 * n)), key


def test_quantiles_within_rank_error(spark, odd_folder):
    star, _ = _star_and_stage(spark, odd_folder)
    amounts = {}
    for r in star.fact.join(star.dim_locality, "PK_LOCALITY").select("region_name", "TOTAL_SALES_AMOUNT").collect():
        amounts.setdefault(r.region_name, []).append(r.TOTAL_SALES_AMOUNT)
    joined = star.fact.join(star.dim_locality, "PK_LOCALITY")
    got = {r.region_name: r for r in estimates.approx_invoice_amount_quantiles(joined).collect()}
    assert set(got) == set(amounts)
    for region, values in amounts.items():
        values.sort()
        n = len(values)
        slack = max(1, 0.01 * n)
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(values) if v == getattr(got[region], name)]
            assert any(abs(p - target) <= slack for p in positions), (region, name)


def test_heavy_hitters_meet_the_bounds(spark, odd_folder):
    _, stage = _star_and_stage(spark, odd_folder)
    counts = {(r.item_number, r.item): r["count"] for r in stage.groupBy("item_number", "item").count().collect()}
    total = sum(counts.values())
    got = {(r.item_number, r.item): r.lines_estimate for r in estimates.heavy_hitter_items(stage).collect()}
    assert all(key in got for key, n in counts.items() if n >= 0.01 * total)
    assert all(counts[key] >= 0.005 * total for key in got)
    assert all(abs(got[key] - counts[key]) <= 0.005 * total for key in got)


def _union_find_groups(customers, addresses):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    rows = [r for r in customers if r.customerkey is not None]
    by_address, by_name = {}, {}
    places = {}
    for a in addresses:
        if a.zip_code is not None and a.country is not None:
            places.setdefault(a.address_number, set()).add((a.zip_code, a.country))
    for r in rows:
        if r.address_number is not None:
            by_address.setdefault(r.address_number, set()).add(r.customerkey)
        if r.customer is not None:
            name = re.sub(r"\s+", " ", r.customer).lower()
            for place in places.get(r.address_number, ()):
                by_name.setdefault((name, *place), set()).add(r.customerkey)
    for keys in [*by_address.values(), *by_name.values()]:
        keys = sorted(keys)
        for k in keys[1:]:
            union(keys[0], k)
    members = {}
    for k in list(parent):
        members.setdefault(find(k), []).append(k)
    return {k: (min(g), len(g)) for g in members.values() if len(g) > 1 for k in g}


def test_duplicate_groups_match_union_find(spark, odd_folder):
    extracts = read_extracts(spark, odd_folder)
    customers, addresses = clean_customers(extracts.clientes), clean_addresses(extracts.endereco)
    got = {r.customerkey: (r.group_id, r.group_size) for r in grouping.customer_duplicate_groups(customers, addresses).collect()}
    assert got == _union_find_groups(customers.collect(), addresses.collect())
    assert got


def test_connected_components_follow_long_chains(spark):
    # A path 0-1-2-...-39 needs many propagation rounds without pointer jumping.
    edges = spark.createDataFrame([(f"{i:03d}", f"{i + 1:03d}") for i in range(39)], "src string, dst string")
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = {r.node: r.label for r in grouping.connected_components(both).collect()}
    assert len(labels) == 40 and set(labels.values()) == {"000"}


def test_forecast_beats_same_month_baseline(spark, odd_folder):
    _, stage = _star_and_stage(spark, odd_folder)
    forecast = estimates.monthly_sales_forecast(stage)
    baseline = (
        stage.filter(F.col("year") == "2018")
        .groupBy("region_name", "month_num")
        .agg(F.sum(F.col("total").cast("double")).alias("forecast_amount"))
    )
    grid = forecast.select("region_name", "month_num")
    baseline = grid.join(baseline, ["region_name", "month_num"], "left").fillna(0.0, ["forecast_amount"])
    assert forecast.count() == 12 * stage.filter(F.col("year") == "2018").select("region_name").distinct().count()
    assert forecast.filter(F.col("forecast_amount") < 0).count() == 0
    ours = estimates.forecast_error(forecast, stage).first().error
    theirs = estimates.forecast_error(baseline, stage).first().error
    assert ours <= theirs
