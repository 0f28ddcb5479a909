"""';'-delimited text, as the extracts arrive and as the gold zone is published.

The reader takes every column as text and binds by position; typing is the
cleaning step's job (the CSV reader would misread ``12,5`` as 125 if it were
given a decimal schema).  The writer keeps leading and trailing spaces, which
Spark's CSV writer trims by default, quotes values that hold the separator or
a quote, and writes decimals in plain notation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
"""Options shared by the writer and the reader, so what is written reads back equal."""


def text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def normalize_header_name(name: str) -> str:
    """Header names as the raw zone stores them: lower case, spaces as ``_``."""
    return name.replace(" ", "_").lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised header name; data is untouched.
    Raises when two names would collide."""
    names = [normalize_header_name(c) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"normalised header names collide: {names}")
    return df.toDF(*names)


def read_delimited(
    spark: SparkSession, path: str, columns: Sequence[str], schema: StructType | None = None, multi_line: bool = False
) -> DataFrame:
    """Scan a folder of ';' text with one header line per file, binding
    columns by position to ``columns`` (all text unless ``schema`` is given).
    With ``multi_line`` quoted values may hold line breaks; a file is then read
    by one task, so it suits output written in parts."""
    return spark.read.options(**CSV_OPTIONS, multiLine=multi_line).schema(schema or text_schema(columns)).csv(path)


def plain_text_decimals(df: DataFrame) -> DataFrame:
    """Decimal columns as plain-notation text (``0.00000000``, never ``0E-8``)."""
    return df.select(
        *[
            F.col(f.name).cast("string").alias(f.name) if isinstance(f.dataType, DecimalType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def write_delimited(df: DataFrame, path: str, single_partition: bool = False, split_by: Sequence[str] = ()) -> int:
    """Overwrite ``path`` with ';' text plus a header line and return the data
    lines written, counted while writing (an observed metric, not a second
    pass).  Output is written in parallel, one part per partition, unless
    ``single_partition`` asks for one part (which funnels the whole table
    through one task).  ``split_by`` names columns whose values become folders."""
    observation = Observation()
    out = plain_text_decimals(df).observe(observation, F.count(F.lit(1)).alias("rows"))
    if single_partition:
        out = out.coalesce(1)
    # Static: folders of values that are gone are replaced too, whatever the session's setting.
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**CSV_OPTIONS)
    writer.partitionBy(*split_by).csv(path)
    return int(observation.get["rows"])


__all__ = [
    "CSV_OPTIONS",
    "normalize_header_name",
    "normalize_headers",
    "plain_text_decimals",
    "read_delimited",
    "text_schema",
    "write_delimited",
]
