"""Reading numbers written as extract text (decimal commas, padding)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import edges_off_sql, trim_sql

MONEY_TYPE = "decimal(24,8)"
"""Money is exact decimal with eight fraction digits; sums widen to decimal(34,8)."""

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\\.[0-9]+)?$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def decimal_sql(name: str, data_type: str = MONEY_TYPE) -> str:
    # Empty text fails the pattern, so it needs no test of its own, which would trim every value again.
    text = f"replace({edges_off_sql(name)}, ',', '.')"
    return f"CASE WHEN {text} RLIKE '{PLAIN_DECIMAL}' THEN try_cast({text} AS {data_type}) END"


def int_sql(name: str) -> str:
    text = edges_off_sql(name)
    return f"CASE WHEN {text} RLIKE '{PLAIN_INTEGER}' THEN try_cast({text} AS int) END"


def read_decimal(name: str, data_type: str = MONEY_TYPE) -> Column:
    """Read ``237,91`` / `` -1950 `` / ``196,1509011`` as an exact decimal.

    The value is trimmed, its decimal comma becomes a point, and only an
    optional sign, digits and an optional fraction are accepted.  Anything else
    (``1.234,56``, ``n/a``, blank) is NULL, as is a value that overflows the
    type.  The CSV reader must never parse these itself: with a decimal schema
    it reads ``12,5`` as 125."""
    return F.expr(decimal_sql(name, data_type))


def read_int(name: str) -> Column:
    """Read an optionally signed run of digits as int; ``1,0`` or blank is NULL."""
    return F.expr(int_sql(name))


def is_malformed_number(name: str, integer: bool = False) -> Column:
    """True for a non-blank value that the number reader turns into NULL."""
    parsed = int_sql(name) if integer else decimal_sql(name)
    return F.expr(f"{trim_sql(name)} IS NOT NULL AND ({parsed}) IS NULL")


__all__ = ["MONEY_TYPE", "decimal_sql", "int_sql", "is_malformed_number", "read_decimal", "read_int"]
