"""Text cleaning expressions.

Each helper takes a column name and returns a Column built from one Spark SQL
expression, which keeps plan construction cheap for wide projections."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITESPACE_SQL = r"' \t\n\u000B\u000C\r'"
"""SQL literal of the white-space characters trimmed from values: space, tab,
line feed, vertical tab, form feed and carriage return."""


def quote_name(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def edges_off_sql(name: str) -> str:
    """SQL text: the value without edge white space, empty when nothing is left."""
    return f"btrim({quote_name(name)}, {WHITESPACE_SQL})"


def trim_sql(name: str) -> str:
    """SQL text: the value without edge white space, NULL when nothing is left.
    ``trim`` alone strips only spaces."""
    return f"nullif({edges_off_sql(name)}, '')"


def trim_ws(name: str) -> Column:
    """The value without leading and trailing white space; empty becomes NULL."""
    return F.expr(trim_sql(name))


def is_blank(name: str) -> Column:
    """True for a non-NULL value that is empty or only white space."""
    return F.expr(f"{quote_name(name)} IS NOT NULL AND {quote_name(name)} RLIKE '^\\\\s*$'")


def header_marker(name: str) -> Column:
    """The value as a header sentinel is compared: trimmed and lower-cased."""
    return F.expr(f"lower(btrim({quote_name(name)}, {WHITESPACE_SQL}))")
