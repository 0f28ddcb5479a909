"""Column expressions used by the operators: text cleaning, number and date
parsing, calendar parts, fills and content-hash keys.  All of them are built-in
Spark expressions, so they stay inside whole-stage code generation."""

from starmart.functions.dates import calendar_parts, parse_dmy
from starmart.functions.fill import fill_blank_strings, fill_null_numbers
from starmart.functions.keys import surrogate_key
from starmart.functions.numbers import read_decimal, read_int
from starmart.functions.text import is_blank, trim_ws

__all__ = [
    "calendar_parts",
    "fill_blank_strings",
    "fill_null_numbers",
    "is_blank",
    "parse_dmy",
    "read_decimal",
    "read_int",
    "surrogate_key",
    "trim_ws",
]
