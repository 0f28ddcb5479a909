"""Reading the extract tables from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

EXTRACT_NAMES = ("vendas", "clientes", "endereco", "regiao", "divisao")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.  Filters and projections applied later
    reach the Parquet scan (pushed filters, pruned read schema)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Extracts:
    """The five raw extracts as DataFrames of text columns."""

    vendas: DataFrame
    clientes: DataFrame
    endereco: DataFrame
    regiao: DataFrame
    divisao: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {n: getattr(self, n) for n in EXTRACT_NAMES}


def read_extracts(spark: SparkSession, folder: str) -> Extracts:
    """The five extracts of one folder of Parquet tables."""
    return Extracts(**{n: read_table(spark, folder, n) for n in EXTRACT_NAMES})
