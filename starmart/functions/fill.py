"""The extracts' fill rules: blank text becomes 'Não informado', missing numbers 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from starmart import NOT_PROVIDED
from starmart.functions.text import WHITESPACE_SQL, quote_name


def fill_text(name: str, value: str = NOT_PROVIDED) -> Column:
    """NULL, empty or whitespace-only text replaced by ``value``."""
    q = quote_name(name)
    literal = value.replace("'", "\\'")
    return F.expr(f"CASE WHEN {q} IS NULL OR btrim({q}, {WHITESPACE_SQL}) = '' THEN '{literal}' ELSE {q} END")


def fill_number(name: str, data_type: DataType, value: int = 0) -> Column:
    """NULL replaced by ``value`` in the column's own type."""
    return F.expr(f"coalesce({quote_name(name)}, CAST({value} AS {data_type.simpleString()}))")


def filled_columns(df: DataFrame, text_value: str = NOT_PROVIDED, number_value: int = 0) -> list[Column]:
    """Every column of ``df`` with the fill rules applied, in order, for one ``select``."""
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, StringType):
            out.append(fill_text(f.name, text_value).alias(f.name))
        elif isinstance(f.dataType, NumericType):
            out.append(fill_number(f.name, f.dataType, number_value).alias(f.name))
        else:
            out.append(F.col(f.name))
    return out


def fill_blank_strings(df: DataFrame, value: str = NOT_PROVIDED) -> DataFrame:
    """Replace NULL, empty and whitespace-only text in every string column.
    ``fillna`` alone would miss ``''`` and runs of spaces."""
    return df.select(
        *[
            fill_text(f.name, value).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def fill_null_numbers(df: DataFrame, value: int = 0) -> DataFrame:
    """Replace NULL in every integer and decimal column, keeping each column's type."""
    return df.select(
        *[
            fill_number(f.name, f.dataType, value).alias(f.name) if isinstance(f.dataType, NumericType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


__all__ = ["fill_blank_strings", "fill_null_numbers", "fill_number", "fill_text", "filled_columns"]
