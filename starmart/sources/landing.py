"""The raw landing zone: each extract in its own folder, as ';' text with
normalised header names, every row kept exactly as it arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import EXTRACTS
from starmart.sources.delimited import normalize_headers, write_delimited


def raw_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/raw/{table}"


def land_extract(df: DataFrame, table: str, root: str) -> int:
    """Write one extract's columns (landing columns excluded) to its raw folder,
    replacing an earlier landing; returns the data lines written."""
    columns = EXTRACTS[table]
    return write_delimited(normalize_headers(df.select(*columns)), raw_path(root, table))


def land_raw_extracts(spark: SparkSession, extracts: dict[str, DataFrame], root: str) -> DataFrame:
    """Land every extract; one row per table with the data lines written."""
    rows = [(table, land_extract(extracts[table], table, root)) for table in EXTRACTS]
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


__all__ = ["land_extract", "land_raw_extracts", "raw_path"]
