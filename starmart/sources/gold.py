"""The gold zone: the star's four outputs as ';' CSV with a header line."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.operators.model import Star
from starmart.sources.delimited import read_delimited, write_delimited

GOLD_SCHEMAS = {
    "DIM_CLIENTES": "PK_CUSTOMER string, customerkey string, customer string, phone string, customer_type string, "
    "business_family string, business_unit string, line_of_business string, regional_sales_mgr string, "
    "search_type string",
    "DIM_LOCALIDADE": "PK_LOCALITY string, address_number string, customer_address_1 string, customer_address_2 string, "
    "customer_address_3 string, customer_address_4 string, zip_code string, city string, state string, country string, "
    "region_code int, region_name string, division int, division_name string",
    "DIM_TEMPO": "PK_TIME string, invoice_date string, day_num string, month_num string, year string, "
    "week_of_year int, quarter int",
    "FT_VENDAS": "PK_CUSTOMER string, PK_LOCALITY string, PK_TIME string, invoice_number string, ORDER_QTY bigint, "
    "TOTAL_SALES_AMOUNT decimal(34,8), QTY_ITEM_SOLD bigint",
}
"""Typed schema of each gold output, used to read it back."""


def gold_path(root: str, name: str, single_file: bool = False) -> str:
    return f"{root.rstrip('/')}/gold/{name}" + (".csv" if single_file else "")


def _replace_with_single_part(spark: SparkSession, staging: str, target: str) -> None:
    """Move the one part file of ``staging`` to ``target`` (replacing an older
    file there in one rename) and remove ``staging``, which this run created."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    staging_path = jvm.org.apache.hadoop.fs.Path(staging)
    fs = staging_path.getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(staging_path.toUri(), conf)
    overwrite = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    rename_opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    rename_opts[0] = overwrite
    context.rename(parts[0], jvm.org.apache.hadoop.fs.Path(target), rename_opts)
    fs.delete(staging_path, True)


def publish_output(df: DataFrame, root: str, name: str, single_file: bool = False) -> int:
    """Write one output; returns the data lines written."""
    spark = df.sparkSession
    if single_file:
        # One staging folder per output: a rerun overwrites what a stopped run left there.
        staging = f"{root.rstrip('/')}/gold/_staging/{name}"
        rows = write_delimited(df, staging, single_partition=True)
        _replace_with_single_part(spark, staging, gold_path(root, name, True))
        return rows
    return write_delimited(df, gold_path(root, name))


def publish_gold(star: Star, root: str, single_file: bool = False) -> DataFrame:
    """Write the four outputs under ``<root>/gold``; one row per output with
    the data lines written."""
    rows = [(name, publish_output(df, root, name, single_file)) for name, df in star.outputs().items()]
    return star.fact.sparkSession.createDataFrame(rows, "output_name string, rows_written bigint")


def publish_gold_by_year(star: Star, root: str) -> DataFrame:
    """Write the four outputs under ``<root>/gold``, the fact and the time
    dimension in one folder per invoice year, so a report reads only the years
    it shows.  One row per output and year (NULL for an output written whole)
    with the data lines written."""
    spark = star.fact.sparkSession
    outputs = star.outputs()
    outputs["FT_VENDAS"] = star.fact.join(star.dim_time.select("PK_TIME", "year"), "PK_TIME").select(*star.fact.columns, "year")
    parts = []
    for name, df in outputs.items():
        by_year = "year" in df.columns
        rows = write_delimited(df, gold_path(root, name), split_by=["year"] if by_year else [])
        if by_year:
            years = read_gold_by_year(spark, root, name).groupBy("year").agg(F.count(F.lit(1)).alias("rows_written"))
            parts.append(years.select(F.lit(name).alias("output_name"), "year", "rows_written"))
        else:
            parts.append(spark.createDataFrame([(name, None, rows)], "output_name string, year string, rows_written bigint"))
    return functools.reduce(DataFrame.unionByName, parts)


def read_gold_by_year(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One output of :func:`publish_gold_by_year`; its year comes from the folder names."""
    fields = [f for f in StructType.fromDDL(GOLD_SCHEMAS[name]) if f.name != "year"]
    schema = StructType([*fields, StructField("year", StringType())])
    return read_delimited(spark, gold_path(root, name), schema.names, schema, multi_line=True)


def read_gold(spark: SparkSession, root: str, name: str, single_file: bool = False) -> DataFrame:
    """One published output read back with its typed schema."""
    schema = StructType.fromDDL(GOLD_SCHEMAS[name])
    return read_delimited(spark, gold_path(root, name, single_file), schema.names, schema, multi_line=True)


def compare_rows(name: str, expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row (output_name, rows_in_star, rows_read_back, rows_missing,
    rows_extra) comparing two tables as multisets, NULLs equal to NULLs.

    Both sides are tagged and grouped by every column once, so the four
    figures come from one aggregation instead of two counts and two
    set differences."""
    cols = expected.columns
    tagged = expected.select(*cols, F.lit(1).alias("_in_star")).unionByName(
        actual.select(*cols, F.lit(0).alias("_in_star"))
    )
    per_row = tagged.groupBy(*cols).agg(
        F.sum("_in_star").alias("_a"), F.sum(1 - F.col("_in_star")).alias("_b")
    )
    return per_row.agg(
        F.sum("_a").alias("rows_in_star"),
        F.sum("_b").alias("rows_read_back"),
        F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))).alias("rows_missing"),
        F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))).alias("rows_extra"),
    ).select(
        F.lit(name).alias("output_name"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("rows_in_star", "rows_read_back", "rows_missing", "rows_extra")],
    )


def gold_round_trip(star: Star, root: str, single_file: bool = False) -> DataFrame:
    """Per output: rows in the star, rows read back, and rows missing or extra
    on either side, counted with multiplicity."""
    spark = star.fact.sparkSession
    parts = [
        compare_rows(name, df, read_gold(spark, root, name, single_file).select(*df.columns))
        for name, df in star.outputs().items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = ["compare_rows", "GOLD_SCHEMAS", "gold_path", "gold_round_trip", "publish_gold", "publish_gold_by_year", "publish_output", "read_gold", "read_gold_by_year"]
