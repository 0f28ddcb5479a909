"""Dimension members computed without building the sales stage.

A member belongs to a dimension when some stage row carries it, and a stage
row exists for every cleaned sales line of a known customer.  Which customers
and invoice dates have a line does not depend on the other sales columns, so
these builders read only the key columns of the sales table (two or three of
its 23), take distinct keys (combined map-side, so a customer with a huge
share of the lines arrives as one row per task) and semi-join the enriched
customer side.  The rows equal those cut from the full stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.fill import filled_columns
from starmart.functions.text import trim_ws
from starmart.operators.clean import drop_header_rows
from starmart.operators.model import dimension
from starmart.operators.stage import CUSTOMER_SIDE_COLUMNS, add_calendar, enrich_customers
from starmart.schemas import CUSTOMER_ATTRIBUTES, HEADER_SENTINELS, LOCALITY_ATTRIBUTES, TIME_ATTRIBUTES


def sales_keys(vendas: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct trimmed values of ``columns`` over the sales lines without
    leaked headers.  The typed-line de-duplication cannot change which values
    occur, so it is not needed here."""
    rows = drop_header_rows(vendas.select(HEADER_SENTINELS["vendas"], *columns), HEADER_SENTINELS["vendas"])
    return rows.select(*[trim_ws(c).alias(c) for c in columns]).distinct()


def buying_customer_side(vendas: DataFrame, customers, addresses, regions, divisions) -> DataFrame:
    """The filled customer side of every customer key that has a sales line."""
    side = enrich_customers(customers, addresses, regions, divisions)
    buyers = sales_keys(vendas, ["customerkey"]).filter(F.col("customerkey").isNotNull())
    bought = side.join(buyers, "customerkey", "left_semi").select(*CUSTOMER_SIDE_COLUMNS)
    return bought.select(*filled_columns(bought))


def customer_members(vendas: DataFrame, customers, addresses, regions, divisions) -> DataFrame:
    """Customer dimension rows, from key columns only."""
    side = buying_customer_side(vendas, customers, addresses, regions, divisions)
    return dimension(side, "PK_CUSTOMER", CUSTOMER_ATTRIBUTES)


def locality_members(vendas: DataFrame, customers, addresses, regions, divisions) -> DataFrame:
    """Locality dimension rows, from key columns only."""
    side = buying_customer_side(vendas, customers, addresses, regions, divisions)
    return dimension(side, "PK_LOCALITY", LOCALITY_ATTRIBUTES)


def time_members(vendas: DataFrame, customers: DataFrame) -> DataFrame:
    """Time dimension rows: invoice dates of lines whose customer is known."""
    known = customers.select("customerkey").filter(F.col("customerkey").isNotNull()).distinct()
    dated = sales_keys(vendas, ["customerkey", "invoice_date"]).join(known, "customerkey", "left_semi")
    dates = add_calendar(dated.select("invoice_date").distinct()).select(*TIME_ATTRIBUTES)
    return dimension(dates.select(*filled_columns(dates)), "PK_TIME", TIME_ATTRIBUTES)


__all__ = ["buying_customer_side", "customer_members", "locality_members", "sales_keys", "time_members"]
