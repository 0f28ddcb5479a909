"""Report datasets: the sales star and stage summed along the attributes the
sales charts use.  Each is one aggregation whose sums and counts combine
map-side; distinct counts are planned by Spark as a two-level aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart import NOT_PROVIDED
from starmart.functions.dates import parse_dmy
from starmart.operators.model import DIMENSIONS, Star


def _lines() -> Column:
    return F.count(F.lit(1)).alias("lines")


def _amount(col: str = "total", name: str = "amount") -> Column:
    return F.sum(col).cast("decimal(34,8)").alias(name)


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) != 0, F.col(num).cast("double") / F.col(den).cast("double"))


def dimensions_of(by: Sequence[str]) -> list[str]:
    """Keys of the dimensions that hold the attributes ``by``.  An empty list, a
    repeated name or one that no dimension has is an error."""
    owner = {name: key for key, attributes in DIMENSIONS.values() for name in attributes}
    unknown = [name for name in by if name not in owner]
    if unknown or not by or len(set(by)) < len(by):
        raise ValueError(f"choose different attributes out of {sorted(owner)}, not {list(by)}")
    return sorted({owner[name] for name in by})


def sales_report(star: Star, by: Sequence[str]) -> DataFrame:
    """Fact measures summed by any attributes of the three dimensions, for a star
    that is already built: only the dimensions that ``by`` needs are joined, and
    their keys are unique, so no fact row is multiplied."""
    members = {"PK_CUSTOMER": star.dim_customer, "PK_LOCALITY": star.dim_locality, "PK_TIME": star.dim_time}
    rows = star.fact
    for key in dimensions_of(by):
        rows = rows.join(members[key], key)
    return report_by_attributes(rows, by)


def report_by_attributes(fact_rows: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fact measures summed by any dimension attributes, from the fact keyed by
    attributes (see :func:`starmart.operators.model.fact_by_attributes`)."""
    dimensions_of(by)
    return fact_rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("ORDER_QTY").cast("bigint").alias("ORDER_QTY"),
        F.sum("TOTAL_SALES_AMOUNT").cast("decimal(34,8)").alias("TOTAL_SALES_AMOUNT"),
        F.sum("QTY_ITEM_SOLD").cast("bigint").alias("QTY_ITEM_SOLD"),
    )


def sales_report_by_region_year(fact_rows: DataFrame) -> DataFrame:
    """Invoices and measures per region name and year, by name, never by code.
    ``fact_rows`` is the fact joined to its dimensions, or equally the fact
    keyed by attributes."""
    return report_by_attributes(fact_rows, ["region_name", "year"])


def sales_by_customer_segment(fact_rows: DataFrame) -> DataFrame:
    """Sales per business family, customer type and business unit."""
    return (
        fact_rows
        .groupBy("business_family", "customer_type", "business_unit")
        .agg(
            F.count_distinct("customerkey").alias("customers"),
            F.count(F.lit(1)).alias("invoices"),
            F.sum("TOTAL_SALES_AMOUNT").cast("decimal(34,8)").alias("TOTAL_SALES_AMOUNT"),
            F.sum("QTY_ITEM_SOLD").cast("bigint").alias("QTY_ITEM_SOLD"),
        )
    )


def regional_manager_sales(fact_rows: DataFrame) -> DataFrame:
    """Yearly sales and customers per regional sales manager."""
    return (
        fact_rows
        .groupBy("regional_sales_mgr", "year")
        .agg(
            F.count_distinct("customerkey").alias("customers"),
            F.count(F.lit(1)).alias("invoices"),
            F.sum("TOTAL_SALES_AMOUNT").cast("decimal(34,8)").alias("TOTAL_SALES_AMOUNT"),
        )
    )


def invoice_size_distribution(fact: DataFrame) -> DataFrame:
    """Invoices, amount and quantity per number of lines on the invoice."""
    return fact.groupBy("ORDER_QTY").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("TOTAL_SALES_AMOUNT").cast("decimal(34,8)").alias("amount"),
        F.sum("QTY_ITEM_SOLD").cast("bigint").alias("quantity"),
    )


def top_items(stage: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` items (code, description, class) with the largest amount."""
    items = stage.groupBy("item_number", "item", "item_class").agg(
        _lines(), F.sum("sales_quantity").cast("bigint").alias("quantity"), _amount()
    )
    order = [F.col("amount").desc(), F.col("item_number"), F.col("item"), F.col("item_class")]
    top = items.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *items.columns)


def monthly_sales_by_region(stage: DataFrame) -> DataFrame:
    """Lines, invoices, buying customers, quantity and amount per region and month."""
    return stage.groupBy("region_name", "year", "month_num").agg(
        _lines(),
        F.count_distinct("invoice_number").alias("invoices"),
        F.count_distinct("customerkey").alias("customers"),
        F.sum("sales_quantity").cast("bigint").alias("quantity"),
        _amount(),
    )


def sales_by_division_quarter(stage: DataFrame) -> DataFrame:
    """Lines, amount and margin per division, year and quarter."""
    return stage.groupBy("division_name", "year", "quarter").agg(
        _lines(), _amount(), _amount("sales_margin_amount", "margin")
    )


def sales_rep_performance(stage: DataFrame) -> DataFrame:
    """Per sales rep: lines, invoices, customers, amount, discount, margin and margin share."""
    per_rep = stage.groupBy("sales_rep").agg(
        _lines(),
        F.count_distinct("invoice_number").alias("invoices"),
        F.count_distinct("customerkey").alias("customers"),
        _amount(),
        _amount("discount_amount", "discount"),
        _amount("sales_margin_amount", "margin"),
    )
    return per_rep.withColumn("margin_share", _ratio("margin", "amount"))


def item_class_margin(stage: DataFrame) -> DataFrame:
    """Yearly amount, cost, margin and margin ratio per item class."""
    per_class = stage.groupBy("item_class", "year").agg(
        _lines(), _amount(), _amount("sales_cost_amount", "cost"), _amount("sales_margin_amount", "margin")
    )
    return per_class.withColumn("margin_ratio", _ratio("margin", "amount"))


def discount_depth_by_class(stage: DataFrame) -> DataFrame:
    """List amount, discount, discount rate and negative-discount lines per item class."""
    per_class = stage.groupBy("item_class").agg(
        _lines(),
        _amount("sales_amount_based_on_list_price", "list_amount"),
        _amount("discount_amount", "discount"),
        F.count_if(F.col("discount_amount") < 0).alias("negative_discount_lines"),
    )
    return per_class.select(
        "item_class", "lines", "list_amount", "discount", _ratio("discount", "list_amount").alias("discount_rate"),
        "negative_discount_lines",
    )


def _with_delivery_delay(stage: DataFrame) -> DataFrame:
    actual = parse_dmy("actual_delivery_date")
    promised = parse_dmy("promised_delivery_date")
    return stage.withColumn("delay", F.datediff(actual, promised)).filter(F.col("delay").isNotNull())


def delivery_delay_by_region(stage: DataFrame) -> DataFrame:
    """Per region: lines with both delivery dates valid, mean and largest delay, late lines."""
    return (
        _with_delivery_delay(stage)
        .groupBy("region_name")
        .agg(
            _lines(),
            F.avg("delay").cast("double").alias("avg_delay_days"),
            F.max("delay").cast("int").alias("max_delay_days"),
            F.count_if(F.col("delay") > 0).alias("late_lines"),
        )
    )


def on_time_delivery_by_month(stage: DataFrame) -> DataFrame:
    """Monthly lines delivered on or before the promised date, and their share."""
    timed = _with_delivery_delay(stage).filter(F.col("year") != NOT_PROVIDED)
    per_month = timed.groupBy("year", "month_num").agg(_lines(), F.count_if(F.col("delay") <= 0).alias("on_time_lines"))
    return per_month.withColumn("on_time_rate", F.col("on_time_lines") / F.col("lines"))


def weekly_sales(stage: DataFrame) -> DataFrame:
    """Lines, invoices and amount per year and ISO week."""
    return stage.groupBy("year", "week_of_year").agg(
        _lines(), F.count_distinct("invoice_number").alias("invoices"), _amount()
    )


def unit_of_measure_mix(stage: DataFrame) -> DataFrame:
    """Lines, quantity and amount per unit of measure."""
    return stage.groupBy("u_m").agg(_lines(), F.sum("sales_quantity").cast("bigint").alias("quantity"), _amount())


def adhoc_charges_by_month(stage: DataFrame) -> DataFrame:
    """Monthly lines and amount of lines sold without an item code, per description."""
    return (
        stage.filter(F.col("item_number") == NOT_PROVIDED)
        .groupBy("year", "month_num", "item")
        .agg(_lines(), _amount())
    )


def sales_by_country_city(stage: DataFrame) -> DataFrame:
    """Customers, invoices and amount per country, state and city."""
    return stage.groupBy("country", "state", "city").agg(
        F.count_distinct("customerkey").alias("customers"), F.count_distinct("invoice_number").alias("invoices"), _amount()
    )


def sales_rollup_region_division(stage: DataFrame) -> DataFrame:
    """Lines and amount per region and division, per region, and overall."""
    return stage.rollup("region_name", "division_name").agg(_lines(), _amount())


__all__ = [
    "adhoc_charges_by_month",
    "delivery_delay_by_region",
    "discount_depth_by_class",
    "dimensions_of",
    "invoice_size_distribution",
    "item_class_margin",
    "monthly_sales_by_region",
    "on_time_delivery_by_month",
    "regional_manager_sales",
    "report_by_attributes",
    "sales_by_country_city",
    "sales_by_customer_segment",
    "sales_by_division_quarter",
    "sales_rep_performance",
    "sales_report",
    "sales_report_by_region_year",
    "sales_rollup_region_division",
    "top_items",
    "unit_of_measure_mix",
    "weekly_sales",
]
