"""The catalog: one database and an external all-text table per landed extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.stage import CleanInputs, clean_inputs
from starmart.schemas import EXTRACTS
from starmart.sources.delimited import CSV_OPTIONS
from starmart.sources.landing import raw_path
from starmart.sources.tables import Extracts

TABLE_COMMENTS = {
    "vendas": "Sales lines as extracted",
    "clientes": "Customers as extracted",
    "endereco": "Customer addresses as extracted",
    "regiao": "Region lookup as extracted",
    "divisao": "Division lookup as extracted",
}


def _quote(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_tables(spark: SparkSession, database: str, root: str, count_rows: bool = True) -> DataFrame:
    """Create ``database`` and one external text table per extract over its raw
    folder, each skipping its header line and declaring every column as text.
    Existing objects are left as they are, so a rerun changes nothing.
    Returns (table_name, column_count, row_count) per table; ``count_rows``
    false skips the full read that counting needs and leaves row_count NULL."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{database}` COMMENT 'Raw sales extracts' "
        f"LOCATION {_quote(root.rstrip('/') + '/catalog/' + database + '.db')}"
    )
    options = ", ".join(f"{_quote(k)} {_quote(v)}" for k, v in CSV_OPTIONS.items())
    rows = []
    for table, columns in EXTRACTS.items():
        cols = ", ".join(f"`{c}` STRING" for c in columns)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({cols}) USING csv "
            f"OPTIONS ({options}) LOCATION {_quote(raw_path(root, table))} COMMENT {_quote(TABLE_COMMENTS[table])}"
        )
        # A re-landed folder holds new part files; drop the cached listing.
        spark.catalog.refreshTable(f"`{database}`.`{table}`")
        registered = spark.table(f"`{database}`.`{table}`")
        rows.append((table, len(registered.columns), registered.count() if count_rows else None))
    return spark.createDataFrame(rows, "table_name string, column_count int, row_count bigint")


def load_sources(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The five registered tables as text DataFrames."""
    return {t: spark.table(f"`{database}`.`{t}`") for t in EXTRACTS}


def load_clean_sources(spark: SparkSession, database: str) -> CleanInputs:
    """The five registered tables, cleaned (headers dropped, typed, de-duplicated)."""
    return clean_inputs(Extracts(**load_sources(spark, database)))


def sql_over_views(spark: SparkSession, frames: dict[str, DataFrame], query: str) -> DataFrame:
    """Name each DataFrame as a session view and run ``query`` over them, for
    ad-hoc SQL over the sources or the stage."""
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


__all__ = ["load_clean_sources", "load_sources", "register_tables", "sql_over_views"]
