"""Reports move only the columns of the sales lines that they use."""

from __future__ import annotations

import re

from starmart.operators.clean import clean_sales_lines, distinct_line_columns
from starmart.plans.report_queries import delivery_delay_by_region_query
from starmart.schemas import SALES_COLUMNS
from tests.conftest import as_multiset


def test_lines_that_differ_elsewhere_stay_apart(spark):
    # Made-up lines: an exact repeat, the same number written differently, and values that only change their column.
    texts = [{"item": "x"}, {"item": "x"}, {"item_number": "x"}, {"item": "x", "list_price": "0"}, {"item": "x", "list_price": "0,0"}, {"item": "x", "sales_price": "0"}]
    rows = [tuple({"customerkey": "7", **t}.get(c) for c in SALES_COLUMNS) for t in texts]
    vendas = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in SALES_COLUMNS))
    assert [r.customerkey for r in distinct_line_columns(vendas, ["customerkey"]).collect()] == ["7"] * 4


def test_named_columns_hold_the_cleaned_lines(spark, odd_folder):
    vendas, columns = spark.read.parquet(f"{odd_folder}/vendas.parquet"), ["customerkey", "sales_amount"]
    assert as_multiset(distinct_line_columns(vendas, columns).collect()) == as_multiset(clean_sales_lines(vendas).select(*columns).collect())


def test_a_delivery_report_shuffles_no_item_descriptions(spark, odd_folder, capsys):
    capsys.readouterr()
    delivery_delay_by_region_query(spark, odd_folder).explain()
    assert not re.search(r"Aggregate\(keys=\[[^\n]*\bitem#", capsys.readouterr().out)
