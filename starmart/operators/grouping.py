"""Customer keys that are probably one business, as connected components.

Links are never emitted pair by pair inside a group: every key of a group
(same address number, or same normalised name at the same zip code and
country) is linked to the group's smallest key, which keeps the edge count
linear in the number of keys while leaving connectivity unchanged.
Components are found by iterative minimum-label propagation with pointer
jumping; each round's labels are checkpointed, which cuts the lineage so a
lost executor recomputes one round, not the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star_edges(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Edges from every key of a group to the group's smallest key."""
    groups = df.groupBy(*group_cols).agg(F.min("customerkey").alias("rep"))
    return df.join(groups, group_cols).select(F.col("customerkey").alias("src"), F.col("rep").alias("dst"))


def duplicate_links(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Undirected links between customer keys, as (src, dst) in both directions."""
    keyed = customers.filter(F.col("customerkey").isNotNull())
    by_address = _star_edges(keyed.filter(F.col("address_number").isNotNull()).select("customerkey", "address_number").distinct(), ["address_number"])
    normalised = F.lower(F.regexp_replace(F.col("customer"), r"\s+", " "))
    named = keyed.filter(F.col("customer").isNotNull()).select("customerkey", "address_number", normalised.alias("name"))
    located = named.join(
        addresses.filter(F.col("zip_code").isNotNull() & F.col("country").isNotNull()).select(
            "address_number", "zip_code", "country"
        ),
        "address_number",
    )
    by_name = _star_edges(located.select("customerkey", "name", "zip_code", "country").distinct(), ["name", "zip_code", "country"])
    edges = by_address.unionByName(by_name).filter(F.col("src") != F.col("dst"))
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) with label the smallest node of its component, for every
    node on some edge.  ``edges`` holds every link in both directions, as
    (src, dst).  Needs a checkpoint folder on the session.

    Each pass takes the smallest label among a node's neighbours and then
    jumps to that label's own label, so chains shorten quickly; passes go on
    until no label changes.  A node with very many links is counted down
    map-side, and its label rows are one per node.  Labels are merge-joined, never
    broadcast: they grow with the nodes and would pass through the driver."""
    edges = edges.select("src", "dst").checkpoint()
    labels = edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        near = labels.select(F.col("node").alias("dst"), F.col("label").alias("near"))
        nearest = edges.join(near.hint("merge"), "dst").groupBy(F.col("src").alias("node")).agg(F.min("near").alias("near"))
        spread = labels.join(nearest.hint("merge"), "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        roots = spread.select(F.col("node").alias("label"), F.col("label").alias("root"))
        jumped = spread.join(roots.hint("merge"), "label").select("node", "old", F.least("label", "root").alias("label")).checkpoint()
        labels = jumped.select("node", "label")
        if jumped.filter(F.col("label") != F.col("old")).isEmpty():
            return labels


def customer_duplicate_groups(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """One row per customer key in a group of two or more keys: the group's
    smallest key (code-point order) and its size."""
    labels = connected_components(duplicate_links(customers, addresses))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").filter(F.col("group_size") >= 2).select(
        F.col("node").alias("customerkey"), F.col("label").alias("group_id"), "group_size"
    )


__all__ = ["connected_components", "customer_duplicate_groups", "duplicate_links"]
