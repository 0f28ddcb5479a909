"""The star model: three content-keyed dimensions and the invoice fact.

Dimensions are cut from the stage, so they hold only members that have a
sale.  A dimension key is the framed SHA-256 of the member's attributes.
Hashing happens after ``distinct`` (once per member, not once per sales
line), and the fact is aggregated on the natural attributes and hashed
afterwards: the grain (customer, locality, time, invoice) is the same, since
the key is a function of the attributes, but the hash runs once per fact row
instead of three times per line."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.keys import surrogate_key
from starmart.schemas import CUSTOMER_ATTRIBUTES, ITEM_ATTRIBUTES, LOCALITY_ATTRIBUTES, TIME_ATTRIBUTES

DIMENSIONS = {
    "DIM_CLIENTES": ("PK_CUSTOMER", CUSTOMER_ATTRIBUTES),
    "DIM_LOCALIDADE": ("PK_LOCALITY", LOCALITY_ATTRIBUTES),
    "DIM_TEMPO": ("PK_TIME", TIME_ATTRIBUTES),
}
"""Output name -> (key column, attribute columns in key order)."""


def dimension(stage: DataFrame, key: str, attributes: Sequence[str], encoding: str = "framed") -> DataFrame:
    """Distinct attribute tuples of ``stage`` under a content-hash ``key``."""
    members = stage.select(*attributes).distinct()
    return members.select(surrogate_key(list(attributes), encoding).alias(key), *attributes)


def dim_customer(stage: DataFrame) -> DataFrame:
    """Each distinct customer version that has a sale, keyed by ``PK_CUSTOMER``."""
    return dimension(stage, "PK_CUSTOMER", CUSTOMER_ATTRIBUTES)


def dim_locality(stage: DataFrame) -> DataFrame:
    """Each distinct address / region / division combination that has a sale."""
    return dimension(stage, "PK_LOCALITY", LOCALITY_ATTRIBUTES)


def dim_time(stage: DataFrame) -> DataFrame:
    """Each distinct invoice date text that has a sale, with its calendar parts."""
    return dimension(stage, "PK_TIME", TIME_ATTRIBUTES)


def with_dimension_keys(stage: DataFrame, encoding: str = "framed") -> DataFrame:
    """Stage rows with the three dimension keys computed on each row."""
    return stage.withColumns(
        {key: surrogate_key(list(attrs), encoding) for key, attrs in DIMENSIONS.values()}
    )


FACT_LINE_COLUMNS = ["customerkey", "invoice_date", "invoice_number", "sales_amount", "sales_quantity"]
"""What the three dimensions and the fact need of a sales line."""

FACT_GRAIN = [*CUSTOMER_ATTRIBUTES, *LOCALITY_ATTRIBUTES, *TIME_ATTRIBUTES, "invoice_number"]
"""The fact's grain in natural attributes: each dimension key is a function of
its attributes, so this grain equals (PK_CUSTOMER, PK_LOCALITY, PK_TIME, invoice)."""


def fact_by_attributes(stage: DataFrame, grain: Sequence[str] = FACT_GRAIN) -> DataFrame:
    """The fact's rows and measures keyed by the dimension attributes instead of
    the dimension keys.  Reports that would join the fact back to its
    dimensions group this directly: same rows, no hashing and no joins.  The
    sum and count are combined map-side before the shuffle."""
    return stage.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("ORDER_QTY"),
        F.sum("total").alias("TOTAL_SALES_AMOUNT"),
        F.sum("sales_quantity").cast("bigint").alias("QTY_ITEM_SOLD"),
    )


def fact_sales(stage: DataFrame, encoding: str = "framed") -> DataFrame:
    """One row per (customer version, locality, invoice date, invoice number):
    ORDER_QTY counts stage lines (not orders), TOTAL_SALES_AMOUNT sums
    ``total`` and QTY_ITEM_SOLD sums ``sales_quantity``."""
    grouped = fact_by_attributes(stage)
    return grouped.select(
        *[surrogate_key(list(attrs), encoding).alias(key) for key, attrs in DIMENSIONS.values()],
        "invoice_number",
        "ORDER_QTY",
        "TOTAL_SALES_AMOUNT",
        "QTY_ITEM_SOLD",
    )


def dim_item(stage: DataFrame) -> DataFrame:
    """Each distinct item (code, description, class) that has a sale.  Lines sold
    without a code stay apart by their description."""
    return dimension(stage, "PK_ITEM", ITEM_ATTRIBUTES)


def item_fact(stage: DataFrame) -> DataFrame:
    """The invoice fact split by item: summed over ``PK_ITEM`` it equals
    :func:`fact_sales`."""
    grouped = fact_by_attributes(stage, [*ITEM_ATTRIBUTES, *FACT_GRAIN])
    return grouped.select(
        surrogate_key(ITEM_ATTRIBUTES).alias("PK_ITEM"),
        *[surrogate_key(list(attrs)).alias(key) for key, attrs in DIMENSIONS.values()],
        "invoice_number",
        "ORDER_QTY",
        "TOTAL_SALES_AMOUNT",
        "QTY_ITEM_SOLD",
    )


@dataclass(frozen=True)
class Star:
    """The four outputs of the sales star."""

    dim_customer: DataFrame
    dim_locality: DataFrame
    dim_time: DataFrame
    fact: DataFrame

    def outputs(self) -> dict[str, DataFrame]:
        """Published name -> DataFrame, in publishing order."""
        return {
            "DIM_CLIENTES": self.dim_customer,
            "DIM_LOCALIDADE": self.dim_locality,
            "DIM_TEMPO": self.dim_time,
            "FT_VENDAS": self.fact,
        }


def build_star(stage: DataFrame, encoding: str = "framed") -> Star:
    """The three dimensions and the fact, all cut from one stage."""
    return Star(
        dim_customer=dimension(stage, "PK_CUSTOMER", CUSTOMER_ATTRIBUTES, encoding),
        dim_locality=dimension(stage, "PK_LOCALITY", LOCALITY_ATTRIBUTES, encoding),
        dim_time=dimension(stage, "PK_TIME", TIME_ATTRIBUTES, encoding),
        fact=fact_sales(stage, encoding),
    )


__all__ = [
    "DIMENSIONS",
    "FACT_GRAIN",
    "FACT_LINE_COLUMNS",
    "fact_by_attributes",
    "Star",
    "build_star",
    "dim_customer",
    "dim_item",
    "dim_locality",
    "dim_time",
    "dimension",
    "fact_sales",
    "item_fact",
    "with_dimension_keys",
]
