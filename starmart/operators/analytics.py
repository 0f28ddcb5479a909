"""Customer and time analytics over the stage: rankings, running totals,
recency / frequency / value, cohorts, purchase gaps and moving averages.

Windows partitioned by customer run only after the lines are reduced to one
row per customer and day (or month), so even the heaviest customer brings at
most one row per calendar day into its window partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart import NOT_PROVIDED
from starmart.functions.dates import month_label, months_between_months, parse_dmy
from starmart.operators.ranking import global_positions, rank_within_groups

RFM_AS_OF = "2020-01-01"


def dated_lines(stage: DataFrame) -> DataFrame:
    """Stage lines with a valid invoice date, with that date as ``invoice_day``."""
    return stage.filter(F.col("year") != NOT_PROVIDED).withColumn("invoice_day", parse_dmy("invoice_date"))


def customer_days(stage: DataFrame) -> DataFrame:
    """One row per customer and invoice day: the day's amount."""
    return dated_lines(stage).groupBy("customerkey", "invoice_day").agg(
        F.sum("total").cast("decimal(34,8)").alias("day_amount")
    )


def customer_rank_in_region(stage: DataFrame) -> DataFrame:
    """Every buying customer ranked within its region by amount, with its share."""
    per_customer = stage.groupBy("region_name", "customerkey").agg(
        F.sum("total").cast("decimal(34,8)").alias("amount"), F.count_distinct("invoice_number").alias("invoices")
    )
    ranked = rank_within_groups(per_customer, ["region_name"], "amount")
    region_totals = ranked.groupBy("region_name").agg(F.sum("amount").alias("_region_total"))
    return ranked.join(region_totals, "region_name").select(
        "region_name",
        "customerkey",
        "amount",
        "invoices",
        "rank",
        F.when(F.col("_region_total") != 0, F.col("amount").cast("double") / F.col("_region_total").cast("double")).alias(
            "share_of_region"
        ),
    )


def customer_running_sales(stage: DataFrame) -> DataFrame:
    """Each customer's daily amount and running total over its invoice days."""
    days = customer_days(stage)
    running = Window.partitionBy("customerkey").orderBy("invoice_day").rowsBetween(Window.unboundedPreceding, 0)
    return days.withColumn("running_amount", F.sum("day_amount").over(running).cast("decimal(34,8)"))


def region_year_over_year(stage: DataFrame) -> DataFrame:
    """Yearly amount per region with the previous calendar year's amount and growth."""
    yearly = (
        stage.filter(F.col("year") != NOT_PROVIDED)
        .groupBy("region_name", "year")
        .agg(F.sum("total").cast("decimal(34,8)").alias("amount"))
    )
    # One row per region and year: the window looks up the year before without summing the lines again.
    year_before = Window.partitionBy("region_name").orderBy(F.col("year").cast("int")).rangeBetween(-1, -1)
    return yearly.withColumn("previous_amount", F.max("amount").over(year_before)).withColumn(
        "growth",
        F.when(
            F.col("previous_amount") != 0,
            (F.col("amount") - F.col("previous_amount")).cast("double") / F.col("previous_amount").cast("double"),
        ),
    )


def price_volume_split(stage: DataFrame) -> DataFrame:
    """Yearly sales per region next to the year before, with how far prices and
    quantities moved for the items sold in both years.

    ``price_index`` compares this year's sales with the same quantities at last
    year's prices, ``volume_index`` those with last year's sales; their product
    is the growth of these items, and the rest of the growth comes from items
    that are new or gone.  Items are compared by code and description.

    Every item and year is summed once and serves as this year and as the year
    before the next, so both meet by grouping, without a join."""
    items = dated_lines(stage).groupBy("region_name", "year", "item_number", "item").agg(F.sum("total").alias("a"), F.sum("sales_quantity").alias("q"))
    next_year = F.format_string("%04d", F.col("year").cast("int") + 1)
    no_amount, no_quantity = F.lit(None).cast(items.schema["a"].dataType), F.lit(None).cast("bigint")
    roles = F.array(
        F.struct(F.col("year").alias("in_year"), F.col("a").alias("a1"), F.col("q").alias("q1"), no_amount.alias("a0"), no_quantity.alias("q0")),
        F.struct(next_year.alias("in_year"), no_amount.alias("a1"), no_quantity.alias("q1"), F.col("a").alias("a0"), F.col("q").alias("q0")),
    )
    both = items.select("region_name", "item_number", "item", F.inline(roles)).groupBy("region_name", "in_year", "item_number", "item")
    pairs = both.agg(*[F.max(c).alias(c) for c in ("a1", "q1", "a0", "q0")])
    kept, none = (F.col("q0") > 0) & (F.col("q1") > 0), F.lit(0).cast("decimal(34,8)")
    at_old_prices = F.col("a0").cast("double") * F.col("q1") / F.when(kept, F.col("q0"))
    per_region = pairs.groupBy("region_name", F.col("in_year").alias("year")).agg(
        F.sum("a0").cast("decimal(34,8)").alias("previous_amount"),
        F.sum("a1").cast("decimal(34,8)").alias("amount"),
        F.coalesce(F.sum(F.when(kept, F.col("a0"))).cast("decimal(34,8)"), none).alias("kept_previous_amount"),
        F.coalesce(F.sum(F.when(kept, F.col("a1"))).cast("decimal(34,8)"), none).alias("kept_amount"),
        F.coalesce(F.sum(at_old_prices), F.lit(0.0)).alias("_at_old_prices"),
    )
    # A region without sales in one of the two years has no amount there.
    compared = per_region.filter(F.col("previous_amount").isNotNull() & F.col("amount").isNotNull())
    old_prices = F.col("_at_old_prices")
    return compared.withColumns(
        {
            "price_index": F.when(old_prices != 0, F.col("kept_amount").cast("double") / old_prices),
            "volume_index": F.when(F.col("kept_previous_amount") != 0, old_prices / F.col("kept_previous_amount").cast("double")),
        }
    ).drop("_at_old_prices")


def customer_rfm(stage: DataFrame, as_of: str = RFM_AS_OF) -> DataFrame:
    """Latest purchase, days since it, distinct invoices and amount per customer."""
    per_customer = dated_lines(stage).groupBy("customerkey").agg(
        F.max("invoice_day").alias("last_purchase"),
        F.count_distinct("invoice_number").alias("frequency"),
        F.sum("total").cast("decimal(34,8)").alias("monetary"),
    )
    return per_customer.select(
        "customerkey",
        "last_purchase",
        F.datediff(F.lit(as_of).cast("date"), F.col("last_purchase")).alias("recency_days"),
        "frequency",
        "monetary",
    )


def _customer_months(stage: DataFrame) -> DataFrame:
    lines = dated_lines(stage).withColumn("month", F.trunc("invoice_day", "month"))
    return lines.groupBy("customerkey", "month").agg(F.sum("total").alias("month_amount"))


def _with_first_month(months: DataFrame) -> DataFrame:
    """Each customer's months next to its first one, from one pass over the lines."""
    return months.withColumn("first_month", F.min("month").over(Window.partitionBy("customerkey")))


def new_customers_by_month(stage: DataFrame) -> DataFrame:
    """Customers buying for the first time per month, and what they bought that month."""
    firsts = _with_first_month(_customer_months(stage)).filter(F.col("month") == F.col("first_month"))
    return firsts.groupBy(
        F.date_format("month", "yyyy").alias("year"), F.date_format("month", "MM").alias("month_num")
    ).agg(
        F.count(F.lit(1)).alias("new_customers"),
        F.sum("month_amount").cast("decimal(34,8)").alias("first_month_amount"),
    )


def cohort_retention(stage: DataFrame) -> DataFrame:
    """Per first-purchase month, the customers of that cohort buying N months later."""
    months = _with_first_month(_customer_months(stage).select("customerkey", "month"))
    return months.groupBy(
        month_label(F.col("first_month")).alias("cohort"),
        months_between_months(F.col("month"), F.col("first_month")).cast("int").alias("months_since"),
    ).agg(F.count(F.lit(1)).alias("customers"))


def customer_concentration(stage: DataFrame) -> DataFrame:
    """Customers by amount, largest first, with cumulative amount and share of the total."""
    per_customer = stage.groupBy("customerkey").agg(F.sum("total").cast("decimal(34,8)").alias("amount"))
    ordered = global_positions(
        per_customer,
        [F.col("amount").desc(), F.col("customerkey").asc()],
        running_sum_of="amount",
        running_sum="cumulative_amount",
        grand_total="_total",
    )
    return ordered.select(
        "position",
        "customerkey",
        "amount",
        F.col("cumulative_amount").cast("decimal(34,8)").alias("cumulative_amount"),
        (F.col("cumulative_amount").cast("double") / F.col("_total").cast("double")).alias("cumulative_share"),
    )


def customer_purchase_gaps(stage: DataFrame) -> DataFrame:
    """Distinct purchase days per customer with the mean and longest gap between them."""
    days = dated_lines(stage).select("customerkey", "invoice_day").distinct()
    gap = F.datediff(
        F.col("invoice_day"), F.lag("invoice_day").over(Window.partitionBy("customerkey").orderBy("invoice_day"))
    )
    return (
        days.withColumn("gap", gap)
        .groupBy("customerkey")
        .agg(
            F.count(F.lit(1)).alias("purchase_days"),
            F.avg("gap").cast("double").alias("avg_gap_days"),
            F.max("gap").cast("int").alias("max_gap_days"),
        )
    )


def daily_sales_moving_average(stage: DataFrame) -> DataFrame:
    """Daily amount with the seven-calendar-day trailing average (missing days count 0).

    The window runs over one row per calendar day with sales, a table bounded
    by the calendar span rather than by the number of lines."""
    daily = dated_lines(stage).groupBy("invoice_day").agg(F.sum("total").cast("decimal(34,8)").alias("amount"))
    day_number = F.unix_date(F.col("invoice_day"))
    week = Window.orderBy(day_number).rangeBetween(-6, 0)
    return daily.withColumn("avg_7d", F.sum(F.col("amount").cast("double")).over(week) / 7.0)


__all__ = [
    "cohort_retention",
    "customer_concentration",
    "customer_days",
    "customer_purchase_gaps",
    "customer_rank_in_region",
    "customer_rfm",
    "customer_running_sales",
    "daily_sales_moving_average",
    "dated_lines",
    "new_customers_by_month",
    "price_volume_split",
    "region_year_over_year",
]
