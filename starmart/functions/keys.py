"""Content-hash surrogate keys for dimension rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.text import quote_name


def _framed_sql(name: str) -> str:
    text = f"CAST({quote_name(name)} AS STRING)"
    return f"CASE WHEN {text} IS NULL THEN '~' ELSE concat(CAST(char_length({text}) AS STRING), ':', {text}) END"


def surrogate_key_sql(names: Sequence[str], encoding: str = "framed") -> str:
    """SQL text of :func:`surrogate_key`."""
    if encoding == "framed":
        text = "concat(" + ", ".join(_framed_sql(n) for n in names) + ")"
    elif encoding == "plain":
        text = "concat_ws('', " + ", ".join(f"CAST({quote_name(n)} AS STRING)" for n in names) + ")"
    else:
        raise ValueError(f"unknown key encoding {encoding!r}")
    return f"sha2({text}, 256)"


def surrogate_key(names: Sequence[str], encoding: str = "framed") -> Column:
    """Lower-case hex SHA-256 of the named attributes, as the dimension key.

    ``framed`` (the default) writes each attribute as ``<length in
    characters>:<text>`` (``~`` for NULL) with nothing in between, so
    ``('1', '23')`` and ``('12', '3')`` or ``('a', NULL)`` and ``(NULL, 'a')``
    never share a key.  ``plain`` concatenates the texts and skips NULLs, which
    is collision-prone and kept only for compatibility with older outputs."""
    return F.expr(surrogate_key_sql(list(names), encoding))


__all__ = ["surrogate_key", "surrogate_key_sql"]
