"""How sales figures changed after they were first reported, as late and
corrected lines landed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import parse_dmy
from starmart.schemas import SALES_COLUMNS


def monthly_restatements(typed_lines: DataFrame, identity: Sequence[str]) -> DataFrame:
    """Per invoice month and landing that changed it: the month's lines and
    amount from then on, and the change of the amount.

    A line counts from its landing until the next landing of the same
    ``identity`` (NULL matching NULL), which replaces it.  So it adds to its
    month once and is taken from it once, and running sums of these changes are
    the figures of every landing, without building any earlier state.  Lines
    without a valid invoice date belong to no month but do replace others.

    Lines are summed per identity, landing and month first: what a window then
    sorts is bounded by the number of landings and months."""
    lines = typed_lines.select(*SALES_COLUMNS, "landed_at").distinct()
    month = F.date_format(parse_dmy("invoice_date"), "yyyy-MM").alias("invoice_month")
    amount = F.sum(F.coalesce("sales_amount", F.lit(0).cast("decimal(24,8)"))).alias("amount")
    by_month = lines.groupBy(*identity, "landed_at", month).agg(F.count(F.lit(1)).alias("lines"), amount)
    landings = by_month.groupBy(*identity, "landed_at").agg(F.collect_list(F.struct("invoice_month", "lines", "amount")).alias("months"))
    replaced_at = F.lead("landed_at").over(Window.partitionBy(*identity).orderBy("landed_at"))
    # The next landing first: a window beside the generator would run over the months it makes.
    shares = landings.withColumn("replaced_at", replaced_at).select("landed_at", "replaced_at", F.inline("months"))
    steps = F.array(
        F.struct(F.col("landed_at"), F.col("lines"), F.col("amount")),
        F.struct(F.col("replaced_at").alias("landed_at"), (-F.col("lines")).alias("lines"), (-F.col("amount")).alias("amount")),
    )
    changes = (
        shares.filter(F.col("invoice_month").isNotNull())
        .select("invoice_month", F.inline(steps))
        .filter(F.col("landed_at").isNotNull())
        .groupBy("invoice_month", "landed_at")
        .agg(F.sum("lines").alias("lines"), F.sum("amount").cast("decimal(34,8)").alias("amount_change"))
        .filter((F.col("lines") != 0) | (F.col("amount_change") != 0))
    )
    so_far = Window.partitionBy("invoice_month").orderBy("landed_at").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select(
        "invoice_month",
        "landed_at",
        F.sum("lines").over(so_far).alias("lines"),
        F.sum("amount_change").over(so_far).cast("decimal(34,8)").alias("amount"),
        "amount_change",
    )


__all__ = ["monthly_restatements"]
