"""Named estimates, customer grouping and the forecast.  Each takes
``(spark, folder)``.  Their results are approximate or open by design, so
they carry no SQL statement; tests check them against exact brute-force
versions and the stated error bounds instead."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import estimates, grouping
from starmart.operators.clean import clean_addresses, clean_customers
from starmart.operators.model import fact_by_attributes
from starmart.plans.star_queries import fact_stage_of, stage_of
from starmart.sources.tables import read_table
from starmart.sources.workspace import checkpoint_root


def approx_distinct_customers_by_region_month_query(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated buying customers per region and month."""
    return estimates.approx_distinct_customers_by_region_month(fact_stage_of(spark, folder))


def approx_invoice_amount_quantiles_query(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated invoice amount quantiles per region."""
    return estimates.approx_invoice_amount_quantiles(fact_by_attributes(fact_stage_of(spark, folder)))


def approx_heavy_hitter_items_query(spark: SparkSession, folder: str) -> DataFrame:
    """Items holding at least one percent of all sales lines."""
    return estimates.heavy_hitter_items(stage_of(spark, folder))


def customer_duplicate_groups_query(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys that are probably one business."""
    checkpoint_root(spark)
    return grouping.customer_duplicate_groups(
        clean_customers(read_table(spark, folder, "clientes")), clean_addresses(read_table(spark, folder, "endereco"))
    )


def monthly_sales_forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    """2019 monthly sales forecast per region."""
    return estimates.monthly_sales_forecast(fact_stage_of(spark, folder))
