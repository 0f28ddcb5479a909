"""The monthly run: a new delivery of all five extracts joins the sales history,
and the star is rebuilt and published.

    load ';' files -> sales history + new sales, new master data -> stage -> star -> publish"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.clean import type_sales_lines
from starmart.operators.model import Star, build_star
from starmart.operators.stage import build_stage
from starmart.plans.star_job import deliver_star, materialize
from starmart.sources.deliveries import delivered_inputs, load_delivery
from starmart.sources.gold import publish_gold
from starmart.sources.versions import new_version


def monthly_delivery_refresh(spark: SparkSession, vendas: DataFrame, sales_path: str, master_path: str, root: str) -> Star:
    """Load the files, rebuild the star over all sales and publish it under ``<root>/star``.

    Sales are those of ``vendas`` and of the delivery, equal lines once; master
    data is that of the delivery alone, which replaces older extracts.  The
    star's tables and its four ';' outputs become current together, so a run
    that stops leaves the former ones in use.  A repeated run gives the same."""
    delivered = delivered_inputs(spark, load_delivery(spark, f"{root}/delivery", sales_path, master_path))
    lines = type_sales_lines(vendas).unionByName(delivered.sales)
    inputs = replace(delivered, sales=lines.distinct(), landed_keys=lines.select("customerkey"))
    with new_version(spark, f"{root}/star") as folder:
        stage = materialize(build_stage(inputs), f"{folder}/work/stage")
        star = deliver_star(build_star(stage), folder)
        publish_gold(star, folder)
    return star


__all__ = ["monthly_delivery_refresh"]
