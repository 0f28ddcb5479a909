"""Reports clean and sum the sales lines once, however many figures they derive."""

from __future__ import annotations

import decimal
import re
import tempfile

import pytest

from starmart.operators import analytics
from starmart.operators.stage import build_stage, clean_inputs
from starmart.sources.tables import read_extracts


@pytest.fixture(scope="module")
def stage(spark):
    # Made-up stage lines: region, customer, invoice, date, year, amount.
    rows = [
        ("N", "1", "a", "05/01/2017", "2017", 10), ("N", "1", "b", "06/02/2018", "2018", 15), ("N", "2", "c", "07/02/2018", "2018", 5),
        ("S", "3", "d", "05/01/2016", "2016", 4), ("S", "3", "e", "05/03/2018", "2018", 6),
    ]
    path = tempfile.mkdtemp(prefix="starmart-stage-") + "/stage"
    schema = "region_name string, customerkey string, invoice_number string, invoice_date string, year string, total decimal(24,8)"
    spark.createDataFrame([(*r[:5], decimal.Decimal(r[5])) for r in rows], schema).write.parquet(path)
    return spark.read.parquet(path)


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize(
    ("report", "scans"),
    [
        (analytics.region_year_over_year, 1),
        (analytics.new_customers_by_month, 1),
        (analytics.cohort_retention, 1),
        # Ranking has already written the customers' sums; nothing reads the lines again.
        (analytics.customer_rank_in_region, 0),
    ],
)
def test_lines_are_read_once(stage, capsys, report, scans):
    assert len(re.findall(r"FileScan parquet \[[^\]]*(?:total|invoice_date)#", _plan(report(stage), capsys))) == scans


def test_growth_compares_with_the_calendar_year_before(stage):
    found = {(r.region_name, r.year): (r.previous_amount, r.growth) for r in analytics.region_year_over_year(stage).collect()}
    assert found == {("N", "2017"): (None, None), ("N", "2018"): (10, 1.0), ("S", "2016"): (None, None), ("S", "2018"): (None, None)}


def test_new_customers_bring_their_first_month(stage):
    found = {(r.year, r.month_num): (r.new_customers, r.first_month_amount) for r in analytics.new_customers_by_month(stage).collect()}
    assert found == {("2017", "01"): (1, 10), ("2018", "02"): (1, 5), ("2016", "01"): (1, 4)}


def test_repeats_are_removed_once_per_stage(spark, odd_folder, capsys):
    plan = _plan(build_stage(clean_inputs(read_extracts(spark, odd_folder))), capsys)
    # One step before the shuffle and one after it.
    assert len(re.findall(r"Aggregate\(keys=\[[^\n]*\bsales_rep#", plan)) == 2
