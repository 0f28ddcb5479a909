"""Landing, catalog, gold publishing and the whole refresh: round trips are
exact and a rerun leaves the same state."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from starmart.operators.model import build_star
from starmart.operators.stage import build_stage, clean_inputs
from starmart.schemas import EXTRACTS
from starmart.sources.catalog import load_sources, register_tables
from starmart.sources.delimited import read_delimited
from starmart.sources.gold import gold_round_trip, publish_gold
from starmart.sources.landing import land_raw_extracts, raw_path
from starmart.sources.tables import read_extracts


def _new_root() -> str:
    return tempfile.mkdtemp(prefix="starmart-lake-")


def test_landing_round_trips_every_value(spark, odd_folder):
    extracts = read_extracts(spark, odd_folder).as_dict()
    root = _new_root()
    summary = {r.table_name: r.rows_written for r in land_raw_extracts(spark, extracts, root).collect()}
    for table, columns in EXTRACTS.items():
        source = extracts[table].select(
            *[F.when(F.col(c) == "", None).otherwise(F.col(c)).alias(c) for c in columns]
        )
        back = read_delimited(spark, raw_path(root, table), columns)
        assert summary[table] == source.count()
        assert source.exceptAll(back).count() == 0 and back.exceptAll(source).count() == 0
    again = {r.table_name: r.rows_written for r in land_raw_extracts(spark, extracts, root).collect()}
    assert again == summary


def test_catalog_registration_is_rerunnable(spark, small_folder):
    root = _new_root()
    land_raw_extracts(spark, read_extracts(spark, small_folder).as_dict(), root)
    first = register_tables(spark, "lake_test_db", root).collect()
    second = register_tables(spark, "lake_test_db", root).collect()
    assert first == second
    assert {r.table_name: r.column_count for r in first} == {"vendas": 21, "clientes": 12, "endereco": 9, "regiao": 2, "divisao": 2}
    assert set(load_sources(spark, "lake_test_db")) == set(EXTRACTS)


def test_gold_round_trip_is_exact_in_both_modes(spark, odd_folder):
    star = build_star(build_stage(clean_inputs(read_extracts(spark, odd_folder))))
    for single_file in (False, True):
        root = _new_root()
        publish_gold(star, root, single_file)
        publish_gold(star, root, single_file)
        if single_file:
            names = sorted(n for n in os.listdir(os.path.join(root, "gold")) if n.endswith(".csv"))
            assert names == ["DIM_CLIENTES.csv", "DIM_LOCALIDADE.csv", "DIM_TEMPO.csv", "FT_VENDAS.csv"]
        for row in gold_round_trip(star, root, single_file).collect():
            assert row.rows_missing == 0 and row.rows_extra == 0 and row.rows_in_star == row.rows_read_back


def test_compare_rows_counts_multiplicity_and_nulls(spark):
    from starmart.sources.gold import compare_rows

    expected = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", None)], "k string, v int")
    actual = spark.createDataFrame([("a", 1), (None, 2), ("b", None), ("c", 3)], "k string, v int")
    row = compare_rows("T", expected, actual).first()
    assert (row.rows_in_star, row.rows_read_back, row.rows_missing, row.rows_extra) == (4, 4, 1, 1)
