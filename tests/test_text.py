"""White space is trimmed from values; letters never are."""

from __future__ import annotations

import datetime
import decimal

from starmart.functions.dates import dmy_sql, parse_dmy
from starmart.functions.fill import fill_text
from starmart.functions.numbers import decimal_sql, int_sql, read_decimal, read_int
from starmart.functions.text import trim_ws


def test_letters_stay_and_white_space_goes(spark):
    values = ["farm beef", "f", "\f f \x0b\t", "\f", " \r\n"]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string").orderBy("i")
    assert [r[0] for r in rows.select(trim_ws("v")).collect()] == ["farm beef", "f", "f", None, None]
    assert [r[0] for r in rows.select(fill_text("v", "none")).collect()] == ["farm beef", "f", "\f f \x0b\t", "none", "none"]


def test_letters_make_no_number_or_date(spark):
    rows = spark.createDataFrame([("12f", "f05/01/2018"), ("\f12", "05/01/2018\f")], "n string, d string")
    got = [tuple(r) for r in rows.select(read_int("n"), read_decimal("n"), parse_dmy("d")).collect()]
    assert got == [(None, None, None), (12, decimal.Decimal(12), datetime.date(2018, 1, 5))]


def test_numbers_and_dates_are_trimmed_no_more_than_twice():
    assert [sql("n").count("btrim") for sql in (decimal_sql, int_sql, dmy_sql)] == [2, 2, 2]
