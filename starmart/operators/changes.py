"""What a new delivery of the master data changes, before it replaces the
current extracts."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.stage import CleanInputs

MASTER_KEYS = {
    "clientes": ("customers", "customerkey"),
    "endereco": ("addresses", "address_number"),
    "regiao": ("regions", "region_code"),
    "divisao": ("divisions", "division"),
}
"""Extract name -> its table among the cleaned inputs, and its key column."""


def changed_keys(current: DataFrame, delivered: DataFrame, key: str) -> DataFrame:
    """(key_value, change) for every value of ``key`` whose set of distinct rows
    differs: 'new', 'missing' or 'changed'.  NULLs are equal to each other;
    rows without a key are left out.

    Rows of both sides are tagged and grouped by all columns, so equal rows
    meet without a join, and repeats are combined before the shuffle."""
    columns = current.columns
    held, coming = F.lit(True), F.lit(False)
    both = current.select(*columns, held.alias("_held"), coming.alias("_coming")).unionByName(
        delivered.select(*columns, coming.alias("_held"), held.alias("_coming"))
    )
    rows = both.filter(F.col(key).isNotNull()).groupBy(*columns).agg(F.bool_or("_held").alias("_held"), F.bool_or("_coming").alias("_coming"))
    keys = rows.groupBy(key).agg(
        F.bool_or("_held").alias("_held"), F.bool_or("_coming").alias("_coming"), F.bool_and(F.col("_held") & F.col("_coming")).alias("_same")
    )
    change = F.when(~F.col("_held"), "new").when(~F.col("_coming"), "missing").otherwise("changed")
    return keys.filter(~F.col("_same")).select(F.col(key).cast("string").alias("key_value"), change.alias("change"))


def master_changes(current: CleanInputs, delivered: CleanInputs) -> DataFrame:
    """(table_name, key_value, change) over customers, addresses, regions and divisions."""
    parts = [
        changed_keys(getattr(current, table), getattr(delivered, table), key).select(F.lit(extract).alias("table_name"), "key_value", "change")
        for extract, (table, key) in MASTER_KEYS.items()
    ]
    return functools.reduce(DataFrame.unionByName, parts)


__all__ = ["changed_keys", "master_changes"]
