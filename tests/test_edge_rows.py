"""The star on a handful of made-up extract rows that hit every cleaning and
join rule, and the column functions on awkward values."""

from __future__ import annotations

import decimal
import hashlib

from pyspark.sql import functions as F

from starmart import NOT_PROVIDED
from starmart.functions import parse_dmy, read_decimal, read_int, surrogate_key
from starmart.operators.clean import clean_sales_lines, drop_header_rows
from starmart.operators.model import build_star
from starmart.operators.stage import build_stage, clean_inputs
from starmart.schemas import ADDRESS_COLUMNS, CUSTOMER_COLUMNS, SALES_COLUMNS
from starmart.sources.catalog import sql_over_views
from starmart.sources.tables import Extracts


def _table(spark, columns, rows, extra=""):
    schema = ", ".join(f"`{c}` string" for c in columns) + extra
    return spark.createDataFrame([{**dict.fromkeys(columns), **r} for r in rows], schema)


def _edge_extracts(spark) -> Extracts:
    def sale(k, inv, line, day, amount, qty):
        return {
            "customerkey": k, "invoice_number": inv, "line_number": line, "invoice_date": day,
            "sales_amount": amount, "sales_quantity": qty,
        }

    header = {c: c for c in SALES_COLUMNS}
    vendas = [
        sale("1", "100", "1000", "30/04/2018", "10,5", "1"),
        sale("1", "100", "2000", "30/04/2018", "20", "2"),
        sale("1", "100", "2000", "30/04/2018", "20", "2"),
        sale("1", "101", "1000", "31/12/2018", "5,25", "3"),
        header,
        sale("2", "102", "1000", "29/02/2020", "", ""),
        sale("2", "103", "1000", "31/02/2018", "-1,75", "1"),
        sale("3", "", "1000", "01/01/2017", "7", "1"),
        sale("9", "104", "1000", "30/04/2018", "99", "9"),
        sale("", "", "", "", "", ""),
    ]
    def cust(k, name, addr, region, division):
        return {"customerkey": k, "customer": name, "address_number": addr, "region_code": region, "division": division}

    clientes = [
        cust("1", "Alpha Shop", "1", "0", "1"),
        cust("2", "   ", "2", "8", "2"),
        cust("3", "Gamma Store", "3", "", ""),
        cust("4", "No Sales", "1", "1", "2"),
    ]
    endereco = [{"address_number": "1", "city": "Edmonton   ", "country": "CA"}, {"address_number": "3", "city": "", "country": "UK"}]
    # Region and division lookups as the extracts hold them.
    regiao = [("0", "Canada"), ("1", "Western"), ("2", "Southern"), ("3", "Northeast"), ("4", "Central"), ("5", "International")]
    divisao = [("1", "International"), ("2", "Domestic")]
    return Extracts(
        vendas=_table(spark, SALES_COLUMNS, vendas, ", source_file string, landed_at timestamp_ntz"),
        clientes=_table(spark, CUSTOMER_COLUMNS, clientes),
        endereco=_table(spark, ADDRESS_COLUMNS, endereco),
        regiao=spark.createDataFrame(regiao, "region_code string, region_name string"),
        divisao=spark.createDataFrame(divisao, "division string, division_name string"),
    )


def test_edge_rows_through_the_star(spark):
    extracts = _edge_extracts(spark)
    assert extracts.vendas.count() == 10
    assert drop_header_rows(extracts.vendas, "actual_delivery_date").count() == 9
    assert clean_sales_lines(extracts.vendas).count() == 8
    stage = build_stage(clean_inputs(extracts))
    assert stage.count() == 6
    star = build_star(stage)
    assert (star.dim_customer.count(), star.dim_locality.count(), star.dim_time.count()) == (3, 3, 5)
    report = (
        star.fact.join(star.dim_customer, "PK_CUSTOMER")
        .join(star.dim_locality, "PK_LOCALITY")
        .join(star.dim_time, "PK_TIME")
        .select("invoice_number", "ORDER_QTY", "TOTAL_SALES_AMOUNT", "QTY_ITEM_SOLD", "customer", "region_name",
                "year", "week_of_year", "quarter")
    )
    got = {tuple(r[:3]) + tuple(r[3:]) for r in report.collect()}
    d = decimal.Decimal
    assert got == {
        ("100", 2, d("30.50000000"), 3, "Alpha Shop", "Canada", "2018", 18, 2),
        (NOT_PROVIDED, 1, d("7.00000000"), 1, "Gamma Store", NOT_PROVIDED, "2017", 52, 1),
        ("101", 1, d("5.25000000"), 3, "Alpha Shop", "Canada", "2018", 1, 4),
        ("102", 1, d("0E-8"), 0, NOT_PROVIDED, NOT_PROVIDED, "2020", 9, 1),
        ("103", 1, d("-1.75000000"), 1, NOT_PROVIDED, NOT_PROVIDED, NOT_PROVIDED, 0, 0),
    }
    source_total = 140
    fact_total = float(star.fact.agg(F.sum("TOTAL_SALES_AMOUNT")).first()[0])
    assert fact_total == 41 and source_total - 99 == fact_total


def test_stage_is_queryable_in_sql(spark):
    stage = build_stage(clean_inputs(_edge_extracts(spark)))
    rows = sql_over_views(spark, {"stage": stage}, "SELECT count(*) AS n FROM stage WHERE city = 'Edmonton'").first()
    assert rows.n == 3


def test_number_and_date_reading(spark):
    values = ["237,91", " -1950 ", "196,1509011", "1.234,56", "n/a", "", "   ", None, "1,0", "\t12,5\t"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [tuple(r) for r in df.select(read_decimal("v"), read_int("v")).collect()]
    d = decimal.Decimal
    assert got == [
        (d("237.91000000"), None), (d("-1950.00000000"), -1950), (d("196.15090110"), None), (None, None),
        (None, None), (None, None), (None, None), (None, None), (d("1.00000000"), None), (d("12.50000000"), None),
    ]
    dates = ["31/12/2018", "1/5/2018", "31/02/2018", "29/02/2019", "2018-05-27", "00/00/0000", " 05/01/2018 ", None]
    dd = spark.createDataFrame([(v,) for v in dates], "v string").select(parse_dmy("v").cast("string")).collect()
    assert [r[0] for r in dd] == ["2018-12-31", "2018-05-01", None, None, None, None, "2018-01-05", None]


def test_framed_keys_never_collide(spark):
    pairs = [("1", "23"), ("12", "3"), ("a", None), (None, "a"), ("Não", "")]
    texts = ["1:12:23", "2:121:3", "1:a~", "~1:a", "3:Não0:"]
    df = spark.createDataFrame(pairs, "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key(["a", "b"])).collect()]
    assert keys == [hashlib.sha256(t.encode("utf-8")).hexdigest() for t in texts]
    assert len(set(keys)) == 5
    plain = [r[0] for r in df.select(surrogate_key(["a", "b"], "plain")).collect()]
    assert plain[0] == plain[1] and plain[2] == plain[3]
