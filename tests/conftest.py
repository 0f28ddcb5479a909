"""Shared fixtures: one local SparkSession and helpers that compare a Spark
result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import collections
import datetime
import decimal
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from starmart.session import build_session

EXTRACT_TABLES = ("vendas", "clientes", "endereco", "regiao", "divisao")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    checkpoints = tempfile.mkdtemp(prefix="starmart-checkpoints-")
    session = build_session(
        "local[4]",
        app_name="starmart-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoints,
            "spark.sql.warehouse.dir": checkpoints + "/warehouse",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_folder() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_folder() -> str:
    return os.path.join(data_root(), "odd")


def normalise(value):
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def _split(row) -> tuple[tuple, tuple]:
    """(exact fields, numeric fields) of a row; numbers compare with a tolerance."""
    values = [normalise(v) for v in row]
    exact = tuple(v if not isinstance(v, float) else None for v in values)
    numbers = tuple(v for v in values if isinstance(v, float))
    return exact, numbers


def _close(a: tuple, b: tuple) -> bool:
    return len(a) == len(b) and all(math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6) for x, y in zip(a, b))


def duckdb_rows(folder: str, sql: str, tables=EXTRACT_TABLES) -> tuple[list[tuple], list[str]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    return rows, [d[0] for d in con.description]


def as_multiset(rows) -> collections.Counter:
    return collections.Counter(tuple(normalise(v) for v in r) for r in rows)


def same_rows(got_rows, want_rows) -> bool:
    """Equal as multisets: fields other than numbers exactly, numbers within a
    tiny tolerance (decimal and float averages round differently)."""
    groups_got, groups_want = collections.defaultdict(list), collections.defaultdict(list)
    for r in got_rows:
        exact, numbers = _split(r)
        groups_got[exact].append(numbers)
    for r in want_rows:
        exact, numbers = _split(r)
        groups_want[exact].append(numbers)
    if groups_got.keys() != groups_want.keys():
        return False
    for key, numbers in groups_got.items():
        other = groups_want[key]
        if len(numbers) != len(other):
            return False
        if not all(_close(a, b) for a, b in zip(sorted(numbers), sorted(other))):
            return False
    return True


def assert_same_rows(df, folder: str, sql: str, tables=EXTRACT_TABLES) -> None:
    """The Spark result and the DuckDB statement hold the same rows, with
    multiplicity, under the same column names."""
    expected, columns = duckdb_rows(folder, sql, tables)
    assert df.columns == columns
    got = df.collect()
    if not same_rows(got, expected):
        a, b = as_multiset(got), as_multiset(expected)
        raise AssertionError((list((a - b).items())[:3], list((b - a).items())[:3]))
