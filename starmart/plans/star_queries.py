"""Named queries over the star: cleaning, stage, dimensions, fact and the
invoice-level views.  Each function takes ``(spark, folder)``."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.fill import fill_text
from starmart.operators import clean, members, model, ordering
from starmart.operators.stage import build_stage, clean_inputs, filter_invoice
from starmart.plans.sql_fragments import (
    CLEAN_ADDRESSES_SQL,
    CLEAN_CUSTOMERS_SQL,
    CLEAN_DIVISIONS_SQL,
    CLEAN_REGIONS_SQL,
    CLEAN_SALES_SQL,
    FACT_CTES,
    KEYED_CTES,
    STAGE_CTES,
    with_ctes,
)
from starmart.plans.star_job import build_star_from_tables, deliver_star
from starmart.sources.tables import read_extracts, read_table
from starmart.sources.workspace import new_work_folder

DEFAULT_INVOICE = "100109"
"""Invoice inspected by the invoice views when no other is named."""


def stage_of(spark: SparkSession, folder: str, sales_columns: Sequence[str] | None = None) -> DataFrame:
    """The filled sales stage over the extracts of ``folder``, with all columns
    of the sales lines or the named ones."""
    return build_stage(clean_inputs(read_extracts(spark, folder), sales_columns))


def fact_stage_of(spark: SparkSession, folder: str) -> DataFrame:
    """The stage with what the dimensions and the fact need of the sales lines."""
    return stage_of(spark, folder, model.FACT_LINE_COLUMNS)


def stage_of_invoice(spark: SparkSession, folder: str, invoice: str) -> DataFrame:
    """The stage of one invoice, its lines picked before they are de-duplicated and joined."""
    clean = clean_inputs(read_extracts(spark, folder))
    lines = clean.sales.filter(fill_text("invoice_number") == F.lit(str(invoice)))
    return build_stage(replace(clean, sales=lines, landed_keys=None))


def clean_sales_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated sales lines."""
    return clean.clean_sales_lines(read_table(spark, folder, "vendas"))


def clean_customers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, de-duplicated customer rows."""
    return clean.clean_customers(read_table(spark, folder, "clientes"))


def clean_addresses_query(spark: SparkSession, folder: str) -> DataFrame:
    """Trimmed, de-duplicated address rows."""
    return clean.clean_addresses(read_table(spark, folder, "endereco"))


def clean_regions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed region pairs."""
    return clean.clean_regions(read_table(spark, folder, "regiao"))


def clean_divisions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct typed division pairs."""
    return clean.clean_divisions(read_table(spark, folder, "divisao"))


def sales_stage_query(spark: SparkSession, folder: str) -> DataFrame:
    """The filled stage: one row per cleaned line of a known customer."""
    return stage_of(spark, folder)


def _member_inputs(spark: SparkSession, folder: str):
    ex = read_extracts(spark, folder)
    return (
        read_table(spark, folder, "vendas"),
        clean.clean_customers(ex.clientes),
        clean.clean_addresses(ex.endereco),
        clean.clean_regions(ex.regiao),
        clean.clean_divisions(ex.divisao),
    )


def dim_customer_query(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension, reading only the key columns of the sales lines."""
    return members.customer_members(*_member_inputs(spark, folder))


def dim_locality_query(spark: SparkSession, folder: str) -> DataFrame:
    """Locality dimension, reading only the key columns of the sales lines."""
    return members.locality_members(*_member_inputs(spark, folder))


def dim_time_query(spark: SparkSession, folder: str) -> DataFrame:
    """Time dimension, reading only the key and date columns of the sales lines."""
    vendas, customers, *_ = _member_inputs(spark, folder)
    return members.time_members(vendas, customers)


def fact_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice fact."""
    return model.fact_sales(fact_stage_of(spark, folder))


def build_sales_star_query(spark: SparkSession, folder: str) -> DataFrame:
    """The whole star, its three dimensions and the fact, built over one written
    stage and delivered as Parquet tables side by side; returns the fact."""
    root = new_work_folder(spark, "star")
    return deliver_star(build_star_from_tables(read_extracts(spark, folder).as_dict(), work_root=root), root).fact


def sort_fact_query(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with its position by amount, largest first."""
    return ordering.sort_fact(model.fact_sales(fact_stage_of(spark, folder)))


def top_invoices_query(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The ``n`` largest invoices."""
    return ordering.top_invoices(model.fact_sales(fact_stage_of(spark, folder)), n)


def invoice_totals_query(
    spark: SparkSession, folder: str, invoice: str = DEFAULT_INVOICE, by_time: bool = True
) -> DataFrame:
    """Measures of one invoice, per invoice date key."""
    return ordering.invoice_totals(stage_of_invoice(spark, folder, invoice), invoice, by_time)


def invoice_lines_query(spark: SparkSession, folder: str, invoice: str = DEFAULT_INVOICE) -> DataFrame:
    """All stage lines of one invoice."""
    return filter_invoice(stage_of_invoice(spark, folder, invoice), invoice)


# --- DuckDB statements of the same results -------------------------------------------

CLEAN_SALES_LINES_SQL = CLEAN_SALES_SQL
CLEAN_CUSTOMERS_QUERY_SQL = CLEAN_CUSTOMERS_SQL
CLEAN_ADDRESSES_QUERY_SQL = CLEAN_ADDRESSES_SQL
CLEAN_REGIONS_QUERY_SQL = CLEAN_REGIONS_SQL
CLEAN_DIVISIONS_QUERY_SQL = CLEAN_DIVISIONS_SQL
SALES_STAGE_SQL = with_ctes(STAGE_CTES, "SELECT * FROM stage")
DIM_CUSTOMER_SQL = with_ctes(FACT_CTES, "SELECT * FROM dim_customer")
DIM_LOCALITY_SQL = with_ctes(FACT_CTES, "SELECT * FROM dim_locality")
DIM_TIME_SQL = with_ctes(FACT_CTES, "SELECT * FROM dim_time")
FACT_SALES_SQL = with_ctes(FACT_CTES, "SELECT * FROM fact")
SORT_FACT_SQL = with_ctes(
    FACT_CTES,
    "SELECT row_number() OVER (ORDER BY TOTAL_SALES_AMOUNT DESC NULLS LAST, invoice_number, PK_CUSTOMER, "
    "PK_LOCALITY, PK_TIME) AS position, * FROM fact",
)
TOP_INVOICES_SQL = with_ctes(
    FACT_CTES,
    "SELECT CAST(row_number() OVER (ORDER BY TOTAL_SALES_AMOUNT DESC NULLS LAST, invoice_number, PK_CUSTOMER, "
    "PK_LOCALITY, PK_TIME) AS INTEGER) AS rank, * FROM fact "
    "QUALIFY rank <= 10",
)
INVOICE_TOTALS_SQL = with_ctes(
    KEYED_CTES,
    "SELECT invoice_number, PK_TIME, count(*) AS ORDER_QTY, CAST(sum(total) AS DECIMAL(34,8)) AS TOTAL_SALES_AMOUNT, "
    f"CAST(sum(sales_quantity) AS BIGINT) AS QTY_ITEM_SOLD FROM keyed WHERE invoice_number = '{DEFAULT_INVOICE}' "
    "GROUP BY invoice_number, PK_TIME",
)
INVOICE_LINES_SQL = with_ctes(STAGE_CTES, f"SELECT * FROM stage WHERE invoice_number = '{DEFAULT_INVOICE}'")

