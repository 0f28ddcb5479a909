"""Sorting, top-k and preview operators over the fact and the stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.model import DIMENSIONS
from starmart.operators.stage import filter_invoice
from starmart.functions.keys import surrogate_key
from starmart.operators.ranking import global_positions



def fact_order() -> list:
    """Largest amount first (NULL last); ties broken by invoice number and the
    three keys, ascending as text."""
    return [
        F.col("TOTAL_SALES_AMOUNT").desc_nulls_last(),
        F.col("invoice_number").asc(),
        F.col("PK_CUSTOMER").asc(),
        F.col("PK_LOCALITY").asc(),
        F.col("PK_TIME").asc(),
    ]


def sort_fact(fact: DataFrame) -> DataFrame:
    """Every fact row with ``position``, its 1-based place in :func:`fact_order`,
    numbered range by range (see :mod:`starmart.operators.ranking`)."""
    numbered = global_positions(fact, fact_order())
    return numbered.select("position", *fact.columns)


def top_invoices(fact: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows of :func:`fact_order` with ``rank`` 1..n.  The limit
    plans as a per-partition top-n followed by a merge of n rows per partition."""
    top = fact.orderBy(*fact_order()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*fact_order())).cast("int"))
    return ranked.select("rank", *fact.columns)


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """``n`` rows of a table, unchanged, for a quick look."""
    return df.limit(n)


def invoice_totals(stage: DataFrame, invoice_number: str, by_time: bool = True) -> DataFrame:
    """Line count, amount and quantity of one invoice, overall (``PK_TIME`` NULL)
    or per invoice date key."""
    lines = filter_invoice(stage, invoice_number)
    key, attrs = DIMENSIONS["DIM_TEMPO"]
    time_key = surrogate_key(list(attrs)) if by_time else F.lit(None).cast("string")
    return (
        lines.withColumn(key, time_key)
        .groupBy("invoice_number", key)
        .agg(
            F.count(F.lit(1)).alias("ORDER_QTY"),
            F.sum("total").alias("TOTAL_SALES_AMOUNT"),
            F.sum("sales_quantity").cast("bigint").alias("QTY_ITEM_SOLD"),
        )
    )


__all__ = ["fact_order", "invoice_totals", "preview", "sort_fact", "top_invoices"]
