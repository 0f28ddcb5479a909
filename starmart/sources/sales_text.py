"""Loading sales files as the source system delivers them: ';' text without
quoting, with spaced headers, stray quotes and broken lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import header_marker
from starmart.operators.clean import clean_sales_lines
from starmart.schemas import HEADER_SENTINELS, SALES_COLUMNS


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(value, source_file): the lines of text files laid out in one folder
    ``source_file=<name>`` per file.  LF, CR and CRLF end a line."""
    return spark.read.schema("value string, source_file string").text(path)


def split_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(sales lines as text columns, broken lines).

    A line is cut at every ';', so quotes are ordinary characters and empty
    fields count.  Header lines are dropped wherever they stand; other lines
    without exactly one field per column are broken."""
    cut = lines.withColumn("fields", F.split("value", ";", -1)).withColumn("first", F.col("fields")[0])
    rows = cut.filter(F.replace(header_marker("first"), F.lit(" "), F.lit("_")) != HEADER_SENTINELS["vendas"])
    whole = F.size("fields") == len(SALES_COLUMNS)
    sales = rows.filter(whole).select(*[F.col("fields")[i].alias(c) for i, c in enumerate(SALES_COLUMNS)], "source_file")
    return sales, rows.filter(~whole).select("source_file", F.col("value").alias("text_line"))


def load_sales_files(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Load all files below ``path`` into two Parquet tables under ``root``:
    ``sales_lines`` with distinct typed lines and ``broken_lines`` with what
    cannot be read.  Both are replaced, so a rerun gives the same tables.
    Returns the sales lines."""
    sales, broken = split_lines(read_lines(spark, path))
    broken.write.mode("overwrite").parquet(f"{root}/broken_lines")
    clean_sales_lines(sales).write.mode("overwrite").parquet(f"{root}/sales_lines")
    return spark.read.parquet(f"{root}/sales_lines")


__all__ = ["load_sales_files", "read_lines", "split_lines"]
