"""Reports over the sales lines themselves, known customers or not: orders
split over invoices, price dispersion, line-number reuse, landing lag and
per-file landing audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import month_label, months_between_months, parse_dmy
from starmart.functions.numbers import read_decimal
from starmart.operators.clean import drop_header_rows
from starmart.functions.text import header_marker, trim_ws
from starmart.schemas import HEADER_SENTINELS, SALES_COLUMNS


def _amount_or_zero(col: str = "sales_amount"):
    return F.coalesce(F.col(col), F.lit(0).cast("decimal(24,8)"))


def split_orders(sales: DataFrame) -> DataFrame:
    """Orders billed over two or more invoices, with customers, first and last
    invoice day, lines and amount."""
    lines = sales.filter(F.col("order_number").isNotNull()).withColumn("invoice_day", parse_dmy("invoice_date"))
    per_order = lines.groupBy("order_number").agg(
        F.count_distinct("invoice_number").alias("invoices"),
        F.count_distinct("customerkey").alias("customers"),
        F.min("invoice_day").alias("first_invoice_day"),
        F.max("invoice_day").alias("last_invoice_day"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(_amount_or_zero()).cast("decimal(34,8)").alias("amount"),
    )
    return per_order.filter(F.col("invoices") >= 2)


def item_price_dispersion(sales: DataFrame) -> DataFrame:
    """Per item code: lines, distinct prices, min, max, mean and spread of the selling price."""
    priced = sales.filter(F.col("item_number").isNotNull() & F.col("sales_price").isNotNull())
    per_item = priced.groupBy("item_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sales_price").alias("distinct_prices"),
        F.min("sales_price").alias("min_price"),
        F.max("sales_price").alias("max_price"),
        F.avg("sales_price").cast("double").alias("avg_price"),
    )
    return per_item.withColumn("spread", (F.col("max_price") - F.col("min_price")).cast("decimal(24,8)"))


def duplicate_line_numbers(sales: DataFrame) -> DataFrame:
    """(invoice, line number) pairs carried by two or more distinct cleaned lines."""
    numbered = sales.filter(F.col("invoice_number").isNotNull() & F.col("line_number").isNotNull())
    per_line = numbered.groupBy("invoice_number", "line_number").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count_distinct("item_number") + F.max(F.col("item_number").isNull().cast("int"))).alias("items"),
    )
    return per_line.filter(F.col("lines") >= 2).withColumn("items", F.col("items").cast("bigint"))


def landing_lag_report(vendas: DataFrame) -> DataFrame:
    """Lines per landing month and months between invoice month and landing."""
    rows = drop_header_rows(vendas, HEADER_SENTINELS["vendas"])
    invoice_day = parse_dmy("invoice_date")
    return rows.groupBy(
        month_label(F.col("landed_at")).alias("landing_month"),
        months_between_months(F.col("landed_at"), invoice_day).cast("int").alias("lag_months"),
    ).agg(F.count(F.lit(1)).alias("lines"))


def extract_file_summary(vendas: DataFrame) -> DataFrame:
    """Per landed file: rows, leaked headers, exact repeats, invoices and amount.

    Repeats are counted per file: rows are first grouped by every column (the
    file name is one of them, so no group spans files), then summed per file."""
    header = header_marker(HEADER_SENTINELS["vendas"]).eqNullSafe(F.lit(HEADER_SENTINELS["vendas"]))
    flagged = vendas.withColumn("_header", header)
    copies = (
        flagged.filter(~F.col("_header"))
        .groupBy(*SALES_COLUMNS, "source_file")
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy("source_file")
        .agg(F.sum(F.col("_copies") - 1).alias("repeat_rows"))
    )
    per_file = flagged.groupBy("source_file").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("_header")).alias("header_rows"),
        F.count_distinct(F.when(~F.col("_header"), trim_ws("invoice_number"))).alias("invoices"),
        F.sum(F.when(~F.col("_header"), F.coalesce(read_decimal("sales_amount"), F.lit(0).cast("decimal(24,8)"))))
        .cast("decimal(34,8)")
        .alias("amount"),
    )
    return per_file.join(copies, "source_file", "left").select(
        "source_file",
        "landed_at",
        "rows",
        "header_rows",
        F.coalesce("repeat_rows", F.lit(0)).cast("bigint").alias("repeat_rows"),
        "invoices",
        F.coalesce("amount", F.lit(0).cast("decimal(34,8)")).alias("amount"),
    )


__all__ = [
    "duplicate_line_numbers",
    "extract_file_summary",
    "item_price_dispersion",
    "landing_lag_report",
    "split_orders",
]
