"""Loading a delivery of all five extracts as the source system writes it: ';'
text without quoting, with spaced headers, stray quotes and broken lines.

Sales files and master data (customers, addresses, regions, divisions) arrive in
two folders.  A loaded delivery is one set of tables (see
:mod:`starmart.sources.versions`): a typed table per extract, ``broken_lines``
with every line that fits no extract, and ``line_counts`` per file."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import WHITESPACE_SQL
from starmart.operators import clean
from starmart.operators.stage import CleanInputs
from starmart.schemas import EXTRACTS, HEADER_SENTINELS, SALES_COLUMNS
from starmart.sources.versions import current_version, new_version
from starmart.sources.workspace import path_exists

CLEANERS = {
    "vendas": clean.clean_sales_lines,
    "clientes": clean.clean_customers,
    "endereco": clean.clean_addresses,
    "regiao": clean.clean_regions,
    "divisao": clean.clean_divisions,
}
MASTER_EXTRACTS = [name for name in EXTRACTS if name != "vendas"]
ITEM = SALES_COLUMNS.index("item")
AFTER_ITEM = len(SALES_COLUMNS) - ITEM - 1
CENT = "0.01"


# --- lines ---------------------------------------------------------------------------------


def line_kind(extracts: Sequence[str]) -> Column:
    """What a line of ``fields`` is in its ``extract``: 'header', 'row', 'broken',
    or 'unknown' if the extract is none of ``extracts``."""
    kind = F.lit("unknown")
    for extract in extracts:
        columns, sentinel = EXTRACTS[extract], HEADER_SENTINELS[extract]
        name = F.expr(f"replace(lower(btrim(get(fields, {columns.index(sentinel)}), {WHITESPACE_SQL})), ' ', '_')")
        own = F.when(name == sentinel, "header").when(F.size("fields") == len(columns), "row").otherwise("broken")
        kind = F.when(F.col("extract") == extract, own).otherwise(kind)
    return kind


def read_files(spark: SparkSession, sales_path: str, master_path: str | None = None) -> DataFrame:
    """(extract, source_file, text_line, fields, kind): all lines of a delivery.

    Sales files lie in folders ``source_file=<name>``, master data in
    ``extract=<name>/source_file=<name>``.  LF, CR and CRLF end a line, which is
    cut at every ';': quotes are ordinary characters and empty fields count."""
    sales = spark.read.schema("value string, source_file string").text(sales_path).withColumn("extract", F.lit("vendas"))
    parts = [(sales, ["vendas"])]
    if master_path:
        parts.append((spark.read.schema("value string, extract string, source_file string").text(master_path), MASTER_EXTRACTS))
    cut = [
        lines.select("extract", "source_file", F.col("value").alias("text_line"), F.split("value", ";", -1).alias("fields"))
        .withColumn("kind", line_kind(extracts))
        for lines, extracts in parts
    ]
    return functools.reduce(DataFrame.unionByName, cut)


def rows_of(lines: DataFrame, extract: str) -> DataFrame:
    """The whole lines of one extract as text columns."""
    rows = lines.filter((F.col("extract") == extract) & (F.col("kind") == "row"))
    return rows.select(*[F.get("fields", F.lit(i)).alias(c) for i, c in enumerate(EXTRACTS[extract])])


# --- the delivery ----------------------------------------------------------------------------


def load_delivery(spark: SparkSession, root: str, sales_path: str, master_path: str | None = None) -> str:
    """Load all files into a new set of tables under ``root`` and return its
    folder.  Loading the same files again gives the same tables."""
    lines = read_files(spark, sales_path, master_path)
    with new_version(spark, root) as folder:
        for extract in EXTRACTS if master_path else ["vendas"]:
            CLEANERS[extract](rows_of(lines, extract)).write.parquet(f"{folder}/{extract}")
        set_aside = lines.filter(F.col("kind").isin("broken", "unknown"))
        set_aside.select("extract", "source_file", "text_line", "kind").write.parquet(f"{folder}/broken_lines")
        counts = lines.groupBy("extract", "source_file").agg(
            F.count_if(F.col("kind") == "header").alias("header_lines"), F.count_if(F.col("kind") == "broken").alias("broken_lines")
        )
        counts.write.parquet(f"{folder}/line_counts")
    return folder


def delivered_inputs(spark: SparkSession, folder: str) -> CleanInputs:
    """The typed tables of a loaded delivery."""
    return CleanInputs(*(spark.read.parquet(f"{folder}/{extract}") for extract in EXTRACTS))


def delivery_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract its header lines, broken lines (both with repeats) and distinct rows loaded."""
    loaded = [
        spark.read.parquet(f"{folder}/{extract}").agg(F.count(F.lit(1)).alias("rows_loaded")).withColumn("table_name", F.lit(extract))
        for extract in EXTRACTS
    ]
    counts = spark.read.parquet(f"{folder}/line_counts").groupBy(F.col("extract").alias("table_name"))
    totals = counts.agg(F.sum("header_lines").alias("header_lines"), F.sum("broken_lines").alias("broken_lines"))
    none = F.lit(0).cast("bigint")
    return functools.reduce(DataFrame.unionByName, loaded).join(totals, "table_name", "left").select(
        "table_name", F.coalesce("header_lines", none).alias("header_lines"), F.coalesce("broken_lines", none).alias("broken_lines"), "rows_loaded"
    )


# --- broken sales lines ------------------------------------------------------------------------


def realign_sales_lines(broken: DataFrame) -> DataFrame:
    """``broken`` with ``line``, the typed sales line that a broken one must have
    been, or NULL if that is not sure.

    The item description is the only free text of a sales line, so surplus
    fields belong to it.  The line counts as found again if its amounts then
    agree: list amount minus discount is the sales amount, to a cent."""
    n = F.size("_fields")
    middle = F.array_join(F.slice("_fields", ITEM + 1, F.greatest(n - ITEM - AFTER_ITEM, F.lit(0))), ";")
    cut = broken.withColumn("_fields", F.split("text_line", ";", -1))
    position = {c: F.lit(i) if i < ITEM else n - len(SALES_COLUMNS) + i for i, c in enumerate(SALES_COLUMNS)}
    texts = cut.select(*broken.columns, n.alias("_n"), *[middle.alias(c) if c == "item" else F.get("_fields", i).alias(c) for c, i in position.items()])
    typed = texts.select(*broken.columns, "_n", F.struct(*clean.typed_sales_columns()).alias("line"))
    gap = F.col("line.sales_amount_based_on_list_price") - F.col("line.sales_amount") - F.col("line.discount_amount")
    # A missing amount makes the gap NULL, and with it the line.
    sure = (F.col("extract") == "vendas") & (F.col("kind") == "broken") & (F.col("_n") > len(SALES_COLUMNS)) & (F.abs(gap) <= F.lit(CENT).cast("decimal(24,8)"))
    return typed.select(*broken.columns, F.when(sure, F.col("line")).alias("line"))


def restore_broken_lines(spark: SparkSession, root: str) -> str:
    """Move every broken sales line of the current delivery that can be read
    after all to its sales lines, as a new set of tables; returns its folder.
    All other lines stay set aside, and a second run changes nothing.

    A delivery is one month of files, so writing it anew costs little beside
    what is done with it."""
    held = current_version(spark, root)
    realigned = realign_sales_lines(spark.read.parquet(f"{held}/broken_lines"))
    found = realigned.filter(F.col("line").isNotNull()).select("line.*").distinct()
    if found.isEmpty():
        return held
    with new_version(spark, root) as folder:
        spark.read.parquet(f"{held}/vendas").unionByName(found).write.parquet(f"{folder}/vendas")
        realigned.filter(F.col("line").isNull()).drop("line").write.parquet(f"{folder}/broken_lines")
        others = [name for name in (*MASTER_EXTRACTS, "line_counts") if path_exists(spark, f"{held}/{name}")]
        for name in others:
            spark.read.parquet(f"{held}/{name}").write.parquet(f"{folder}/{name}")
    return folder


def restored_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The sales lines of a delivery that were broken at first: only they have a ';' in a field."""
    return spark.read.parquet(f"{folder}/vendas").filter(F.contains("item", F.lit(";")))


__all__ = [
    "delivered_inputs",
    "delivery_summary",
    "line_kind",
    "load_delivery",
    "read_files",
    "realign_sales_lines",
    "restore_broken_lines",
    "restored_lines",
    "rows_of",
]
