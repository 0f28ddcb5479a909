"""Data checks, report datasets and analytics against their DuckDB statements,
on the table copy that holds NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from starmart.plans import check_queries, report_queries
from tests.conftest import assert_same_rows

CHECKS = [
    "customers_without_sales", "check_unique_keys", "check_amount_identities", "reconcile_invoice_totals",
    "reconciliation_status_summary", "orphan_sales", "customers_without_address", "unmatched_lookup_codes", "customer_key_versions",
    "column_quality_profile", "quarantine_bad_sales_lines",
]
REPORTS = [
    "sales_report_by_region_year", "sales_by_customer_segment", "regional_manager_sales", "invoice_size_distribution",
    "top_items", "monthly_sales_by_region", "sales_by_division_quarter", "sales_rep_performance", "item_class_margin",
    "discount_depth_by_class", "delivery_delay_by_region", "on_time_delivery_by_month", "weekly_sales",
    "unit_of_measure_mix", "adhoc_charges_by_month", "sales_by_country_city", "sales_rollup_region_division",
    "customer_rank_in_region", "customer_running_sales", "region_year_over_year", "customer_rfm",
    "new_customers_by_month", "cohort_retention", "customer_concentration", "customer_purchase_gaps",
    "daily_sales_moving_average", "split_orders", "item_price_dispersion", "duplicate_line_numbers",
    "landing_lag_report", "extract_file_summary",
]


@pytest.mark.parametrize("name", CHECKS)
def test_check_matches_sql(spark, odd_folder, name):
    query = getattr(check_queries, f"{name}_query")
    assert_same_rows(query(spark, odd_folder), odd_folder, getattr(check_queries, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, odd_folder, name):
    query = getattr(report_queries, f"{name}_query")
    assert_same_rows(query(spark, odd_folder), odd_folder, getattr(report_queries, f"{name.upper()}_SQL"))


def test_preview_returns_unchanged_raw_rows(spark, small_folder):
    from starmart.sources.tables import read_table

    rows = check_queries.preview_rows_query(spark, small_folder).collect()
    raw = set(map(tuple, read_table(spark, small_folder, "vendas").collect()))
    assert len(rows) == 10
    assert all(tuple(r) in raw for r in rows)
