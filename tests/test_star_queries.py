"""The cleaning, stage, star and invoice queries against their DuckDB statements."""

from __future__ import annotations

import pytest

from starmart.plans import star_queries as q
from tests.conftest import assert_same_rows

CASES = [
    (q.clean_sales_lines_query, q.CLEAN_SALES_LINES_SQL),
    (q.clean_customers_query, q.CLEAN_CUSTOMERS_QUERY_SQL),
    (q.clean_addresses_query, q.CLEAN_ADDRESSES_QUERY_SQL),
    (q.clean_regions_query, q.CLEAN_REGIONS_QUERY_SQL),
    (q.clean_divisions_query, q.CLEAN_DIVISIONS_QUERY_SQL),
    (q.sales_stage_query, q.SALES_STAGE_SQL),
    (q.dim_customer_query, q.DIM_CUSTOMER_SQL),
    (q.dim_locality_query, q.DIM_LOCALITY_SQL),
    (q.dim_time_query, q.DIM_TIME_SQL),
    (q.fact_sales_query, q.FACT_SALES_SQL),
    (q.build_sales_star_query, q.FACT_SALES_SQL),
    (q.sort_fact_query, q.SORT_FACT_SQL),
    (q.top_invoices_query, q.TOP_INVOICES_SQL),
    (q.invoice_totals_query, q.INVOICE_TOTALS_SQL),
    (q.invoice_lines_query, q.INVOICE_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql_on_odd_rows(spark, odd_folder, query, sql):
    assert_same_rows(query(spark, odd_folder), odd_folder, sql)


@pytest.mark.parametrize("query,sql", CASES[5:11], ids=[c[0].__name__ for c in CASES[5:11]])
def test_query_matches_sql(spark, small_folder, query, sql):
    assert_same_rows(query(spark, small_folder), small_folder, sql)
