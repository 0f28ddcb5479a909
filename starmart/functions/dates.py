"""Day/month/year text dates and the calendar parts the time dimension uses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import edges_off_sql

DMY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def dmy_sql(name: str) -> str:
    text = edges_off_sql(name)
    return f"CASE WHEN {text} RLIKE '{DMY_SHAPE}' THEN try_to_date({text}, 'd/M/yyyy') END"


def parse_dmy(name: str) -> Column:
    """Read ``dd/MM/yyyy`` text (one- or two-digit day and month, four-digit
    year) as a date.  Impossible dates such as ``31/02/2018`` or
    ``00/00/0000``, other layouts such as ``2018-05-27`` and blanks are NULL."""
    return F.expr(dmy_sql(name))


def calendar_parts(date: Column) -> dict[str, Column]:
    """Calendar attributes of a date: zero-padded day, month and year text, the
    ISO week and the quarter.  The year is the calendar year while the week is
    ISO, so 2018-12-31 is year '2018', week 1."""
    return {
        "day_num": F.date_format(date, "dd"),
        "month_num": F.date_format(date, "MM"),
        "year": F.date_format(date, "yyyy"),
        "week_of_year": F.weekofyear(date),
        "quarter": F.quarter(date),
    }


def month_label(date: Column) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(date, "yyyy-MM")


def months_between_months(later: Column, earlier: Column) -> Column:
    """Whole calendar months from the month of ``earlier`` to that of ``later``."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


__all__ = ["calendar_parts", "dmy_sql", "month_label", "months_between_months", "parse_dmy"]
