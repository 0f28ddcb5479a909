"""Cleaning the raw extracts: leaked headers out, text trimmed and typed,
whole-row duplicates removed.

The order is part of the meaning: the header filter looks at the raw text
(before typing, so a numeric column never has to hold the word 'division'),
then every column is trimmed and typed, then rows equal in every typed column
collapse.  ``distinct`` plans as a partial (map-side) aggregate followed by a
final one, so even a row repeated millions of times is collapsed inside each
map task before anything is shuffled."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numbers import read_decimal, read_int
from starmart.functions.text import header_marker, trim_ws
from starmart.schemas import (
    ADDRESS_COLUMNS,
    CUSTOMER_COLUMNS,
    DIVISION_COLUMNS,
    HEADER_SENTINELS,
    MONEY_COLUMNS,
    QUANTITY_COLUMNS,
    REGION_COLUMNS,
    SALES_COLUMNS,
)


def drop_header_rows(df: DataFrame, sentinel: str) -> DataFrame:
    """Drop header lines that leaked into the data: rows whose ``sentinel``
    column, trimmed and lower-cased, equals the column's own name.  A NULL
    sentinel keeps the row (a plain ``!=`` would drop it)."""
    return df.filter(~header_marker(sentinel).eqNullSafe(F.lit(sentinel.lower())))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once (combined map-side before the shuffle)."""
    return df.distinct()


def cast_columns(df: DataFrame, decimals: Sequence[str] = (), integers: Sequence[str] = ()) -> DataFrame:
    """Give extract text its type: every column trimmed (empty becomes NULL),
    ``decimals`` read with a decimal comma as decimal(24,8) and ``integers`` as
    int; malformed values become NULL."""
    return df.select(*_typed(df.columns, decimals, integers))


def _typed(columns: Sequence[str], decimals: Sequence[str] = (), integers: Sequence[str] = ()) -> list[Column]:
    out = []
    for name in columns:
        if name in decimals:
            out.append(read_decimal(name).alias(name))
        elif name in integers:
            out.append(read_int(name).alias(name))
        else:
            out.append(trim_ws(name).alias(name))
    return out


def typed_sales_columns() -> list[Column]:
    """The 21 sales columns trimmed and typed: seven exact decimals, an int
    quantity, everything else (dates included) as trimmed text."""
    return _typed(SALES_COLUMNS, MONEY_COLUMNS, QUANTITY_COLUMNS)


def type_sales_lines(vendas: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Leaked headers dropped and every extract column typed, repeats kept.
    ``keep`` names extra columns (such as the landing columns) to carry along."""
    rows = drop_header_rows(vendas, HEADER_SENTINELS["vendas"])
    return rows.select(*typed_sales_columns(), *keep)


def clean_sales_lines(vendas: DataFrame) -> DataFrame:
    """Typed, de-duplicated sales lines.  Exact repeats and unchanged re-sends
    collapse; a corrected re-send stays as a further row."""
    return type_sales_lines(vendas).distinct()


def distinct_line_columns(vendas: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of :func:`clean_sales_lines` with the named columns only.

    Lines are told apart by 128 bits of hashes over all their columns, so that
    only the named columns travel.  A missing value counts in the hashes: text
    as empty, which typed text never is, and a number by a flag."""
    typed = type_sales_lines(vendas)
    numbers = [*MONEY_COLUMNS, *QUANTITY_COLUMNS]
    parts = [F.col(c) if c in numbers else F.coalesce(c, F.lit("")) for c in SALES_COLUMNS] + [F.isnull(c) for c in numbers]
    lines = typed.select(*columns, F.xxhash64(*parts).alias("_line"), F.xxhash64(*reversed(parts)).alias("_line_backwards"))
    return lines.distinct().select(*columns)


def type_customers(clientes: DataFrame, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Leaked headers dropped and every customer column typed, repeats kept;
    ``keep`` names extra columns to carry along."""
    rows = drop_header_rows(clientes, HEADER_SENTINELS["clientes"])
    return rows.select(*_typed(CUSTOMER_COLUMNS, integers=("division", "region_code")), *keep)


def clean_customers(clientes: DataFrame) -> DataFrame:
    """Typed, de-duplicated customer rows; a key with two differing versions keeps both."""
    return type_customers(clientes).distinct()


def clean_addresses(endereco: DataFrame) -> DataFrame:
    """Trimmed, de-duplicated address rows; zip codes stay text."""
    rows = drop_header_rows(endereco, HEADER_SENTINELS["endereco"])
    return rows.select(*_typed(ADDRESS_COLUMNS)).distinct()


def clean_regions(regiao: DataFrame) -> DataFrame:
    """Distinct (region_code int, region_name) pairs."""
    rows = drop_header_rows(regiao, HEADER_SENTINELS["regiao"])
    return rows.select(*_typed(REGION_COLUMNS, integers=("region_code",))).distinct()


def clean_divisions(divisao: DataFrame) -> DataFrame:
    """Distinct (division int, division_name) pairs; the header test runs on the raw text."""
    rows = drop_header_rows(divisao, HEADER_SENTINELS["divisao"])
    return rows.select(*_typed(DIVISION_COLUMNS, integers=("division",))).distinct()


__all__ = [
    "cast_columns",
    "distinct_line_columns",
    "distinct_rows",
    "clean_addresses",
    "clean_customers",
    "clean_divisions",
    "clean_regions",
    "clean_sales_lines",
    "drop_header_rows",
    "type_customers",
    "type_sales_lines",
    "typed_sales_columns",
]
