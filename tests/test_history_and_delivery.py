"""The item star, customer history, star as of the invoice day, gold by year,
free reports and raw text loading."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F
from starmart.operators.model import build_star
from starmart.operators.reports import report_by_attributes, sales_report
from starmart.plans import  report_queries, star_queries
from starmart.schemas import SALES_COLUMNS
from starmart.sources.gold import compare_rows, publish_gold, publish_gold_by_year, read_gold, read_gold_by_year
from starmart.sources.sales_text import load_sales_files


def test_gold_by_year_replaces_whole_outputs_and_reads_back(spark, odd_folder, tmp_path):
    star = build_star(star_queries.stage_of(spark, odd_folder))
    publish_gold(star, str(tmp_path))
    publish_gold_by_year(star, str(tmp_path))
    for name in ("DIM_TEMPO", "FT_VENDAS"):
        df = star.outputs()[name]
        row = compare_rows(name, df, read_gold_by_year(spark, str(tmp_path), name).select(*df.columns)).first()
        assert row.rows_in_star == row.rows_read_back > 0 and row.rows_missing == row.rows_extra == 0


def test_gold_text_with_a_line_break_reads_back(spark, odd_folder, tmp_path):
    star = build_star(star_queries.stage_of(spark, odd_folder).withColumn("city", F.lit('two\nlines; and a "quote"')))
    publish_gold(star, str(tmp_path))
    assert {r.city for r in read_gold(spark, str(tmp_path), "DIM_LOCALIDADE").collect()} == {'two\nlines; and a "quote"'}


def test_report_takes_any_attributes_and_rejects_others(spark, odd_folder):
    stage = star_queries.stage_of(spark, odd_folder)
    by = ["year", "customer_type"]
    joined = sales_report(build_star(stage), by)
    assert joined.exceptAll(report_by_attributes(report_queries.model.fact_by_attributes(stage), by)).isEmpty()
    for wrong in ([], ["year", "year"], ["invoice_number"]):
        with pytest.raises(ValueError):
            report_by_attributes(stage, wrong)


def test_raw_text_keeps_quotes_and_sets_broken_lines_aside(spark, tmp_path):
    # Made-up file: a spaced header, a stray quote, a repeated line, a short line and an empty one.
    line = ";".join(['1/2/2020', "k1", *[""] * 6, '5" pipe', *[""] * 12])
    header = ";".join(c.replace("_", " ").title() for c in SALES_COLUMNS)
    folder = tmp_path / "files" / "source_file=007"
    folder.mkdir(parents=True)
    (folder / "part.txt").write_bytes("\r\n".join([header, line, line, "short;line", "", " " + header]).encode())
    for _ in range(2):
        sales = load_sales_files(spark, str(tmp_path / "files"), str(tmp_path)).collect()
        assert [(r.customerkey, r["item"], r.u_m) for r in sales] == [("k1", '5" pipe', None)]
        broken = spark.read.parquet(str(tmp_path / "broken_lines")).collect()
        assert sorted((r.source_file, r.text_line) for r in broken) == [("007", ""), ("007", "short;line")]
