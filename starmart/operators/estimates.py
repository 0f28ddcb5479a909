"""Cheap estimates for dashboards and planning: approximate distinct counts,
approximate quantiles, heavy-hitter items and a monthly sales forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart import NOT_PROVIDED

DISTINCT_RELATIVE_ERROR = 0.01
"""Relative standard deviation asked of the HyperLogLog++ sketches."""

QUANTILE_ACCURACY = 10_000
"""``percentile_approx`` accuracy: rank error at most n / accuracy."""


def approx_distinct_customers_by_region_month(stage: DataFrame) -> DataFrame:
    """Estimated buying customers per region and month, from mergeable
    HyperLogLog++ sketches built map-side (no exact distinct shuffle)."""
    return stage.groupBy("region_name", "year", "month_num").agg(
        F.approx_count_distinct("customerkey", DISTINCT_RELATIVE_ERROR).alias("customers_estimate")
    )


def approx_invoice_amount_quantiles(fact_rows: DataFrame) -> DataFrame:
    """Estimated median, 90th and 99th percentile invoice amount per region,
    from mergeable quantile summaries (each an actual invoice amount).
    ``fact_rows`` is the fact joined to the locality dimension, or the fact
    keyed by attributes."""
    quantiles = fact_rows.groupBy("region_name").agg(
        F.percentile_approx("TOTAL_SALES_AMOUNT", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("_q")
    )
    return quantiles.select(
        "region_name", *[F.col("_q")[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))]
    )


def heavy_hitter_items(stage: DataFrame, min_share: float = 0.01, report_share: float = 0.0075) -> DataFrame:
    """Items (code and description) whose share of all stage lines reaches
    ``report_share``, which lies between the guaranteed ``min_share`` and half
    of it, with their line counts.  Counts are combined map-side per item and
    the total is a scalar subquery, so no group is ever gathered in one task."""
    if not 0 < report_share <= min_share:
        raise ValueError("report_share must lie in (0, min_share]")
    total = stage.select(F.count(F.lit(1))).scalar()
    items = stage.groupBy("item_number", "item").agg(F.count(F.lit(1)).alias("lines_estimate"))
    return items.filter(F.col("lines_estimate") >= total * F.lit(report_share))


def monthly_sales_forecast(stage: DataFrame, target_year: int = 2019, history_years: int = 3) -> DataFrame:
    """Forecast each region's monthly amount for ``target_year`` from the
    ``history_years`` before it.

    Each forecast is half a seasonal estimate (the region's mean amount in that
    calendar month over the history, scaled by how the last year compares with
    the history's average year) and half a level estimate (the last year's
    average month), floored at 0.  Shrinking the seasonal pattern toward the
    level damps the month-to-month noise that a same-month-last-year forecast
    copies.  Only regions with sales in the last history year get rows."""
    first, last = target_year - history_years, target_year - 1
    monthly = (
        stage.filter(F.col("year") != NOT_PROVIDED)
        .withColumn("y", F.col("year").cast("int"))
        .filter(F.col("y").between(first, last))
        .groupBy("region_name", "y", "month_num")
        .agg(F.sum(F.col("total").cast("double")).alias("amount"))
    )
    yearly = monthly.groupBy("region_name").agg(
        F.sum("amount").alias("history_total"),
        F.sum(F.when(F.col("y") == last, F.col("amount"))).alias("last_total"),
    )
    regions = yearly.filter(F.col("last_total").isNotNull()).select("region_name", "history_total", "last_total")
    months = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("m")
    grid = regions.select("*", months).withColumn("month_num", F.lpad(F.col("m").cast("string"), 2, "0")).drop("m")
    seasonal = monthly.groupBy("region_name", "month_num").agg((F.sum("amount") / history_years).alias("month_mean"))
    joined = grid.join(seasonal, ["region_name", "month_num"], "left")
    level_ratio = F.when(
        F.col("history_total") != 0, history_years * F.col("last_total") / F.col("history_total")
    ).otherwise(F.lit(1.0))
    seasonal_estimate = F.coalesce(F.col("month_mean"), F.lit(0.0)) * level_ratio
    level_estimate = F.col("last_total") / 12.0
    forecast = F.greatest(F.lit(0.0), 0.5 * seasonal_estimate + 0.5 * level_estimate)
    return joined.select("region_name", "month_num", forecast.alias("forecast_amount"))


def forecast_error(forecast: DataFrame, stage: DataFrame, target_year: int = 2019) -> DataFrame:
    """Sum of absolute errors over rows with a positive actual amount, divided
    by the sum of those actuals (one row, column ``error``)."""
    actual = (
        stage.filter(F.col("year") == str(target_year))
        .groupBy("region_name", "month_num")
        .agg(F.sum(F.col("total").cast("double")).alias("actual"))
    )
    scored = forecast.join(actual, ["region_name", "month_num"]).filter(F.col("actual") > 0)
    return scored.agg((F.sum(F.abs(F.col("forecast_amount") - F.col("actual"))) / F.sum("actual")).alias("error"))


__all__ = [
    "approx_distinct_customers_by_region_month",
    "approx_invoice_amount_quantiles",
    "forecast_error",
    "heavy_hitter_items",
    "monthly_sales_forecast",
]
