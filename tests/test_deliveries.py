"""Deliveries of ';' text files: what is loaded, set aside, won back and changed,
and what stays in place when a run stops half-way."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.operators.changes import changed_keys
from starmart.plans.delivery_job import monthly_delivery_refresh
from starmart.schemas import EXTRACTS, SALES_COLUMNS
from starmart.sources import deliveries
from starmart.sources.gold import compare_rows, read_gold
from starmart.sources.tables import read_table
from starmart.sources.versions import current_version, new_version


def put(folder, text: str) -> None:
    folder.mkdir(parents=True)
    (folder / "part.txt").write_bytes(text.encode())


def sales_line(item: str, amount: str = "8", **other: str) -> str:
    """A made-up sales line with a list amount of 10 and a discount of 2."""
    values = {"invoice_date": "1/2/2020", "customerkey": "7", "item": item, "sales_amount": amount, "discount_amount": "2"}
    values |= {"sales_amount_based_on_list_price": "10,0"} | other
    return ";".join(values.get(c, "") for c in SALES_COLUMNS)


def header(extract: str) -> str:
    return ";".join(c.replace("_", " ").title() for c in EXTRACTS[extract])


@pytest.fixture
def delivered(spark, tmp_path) -> str:
    """A made-up delivery with quotes, broken lines and a file of no known extract."""
    lines = [header("vendas"), sales_line('5" pipe'), sales_line("nuts; bolts;"), sales_line("nuts; bolts;"), sales_line("odd; sum", "9"),
             sales_line("no; amount", ""), "broken;off", ""]
    put(tmp_path / "sales" / "source_file=a", "\r\n".join(lines))
    master = {
        "clientes": [header("clientes"), "1;;;Deli 24\";7;;1;;;3;;", "1;;;De;li;7;;1;;;3;;"], "endereco": [header("endereco"), "1;Rome" + ";" * 7],
        "regiao": [header("regiao"), "3;North", "region code;region name", " 3 ;North"], "divisao": ["1;Retail"], "unknown": ["1;2"],
    }
    for extract, rows in master.items():
        put(tmp_path / "master" / f"extract={extract}" / "source_file=b", "\n".join(rows))
    deliveries.load_delivery(spark, str(tmp_path / "out"), str(tmp_path / "sales"), str(tmp_path / "master"))
    return str(tmp_path / "out")


def test_delivery_counts_and_sets_aside(spark, delivered):
    folder = current_version(spark, delivered)
    found = {r.table_name: tuple(r)[1:] for r in deliveries.delivery_summary(spark, folder).collect()}
    # The last line of the sales file is empty, so text readers do not see it.
    assert found == {"vendas": (1, 5, 1), "clientes": (1, 1, 1), "endereco": (1, 0, 1), "regiao": (2, 0, 1), "divisao": (0, 0, 1)}
    kinds = spark.read.parquet(f"{folder}/broken_lines").groupBy("extract", "kind").count().collect()
    assert {tuple(r) for r in kinds} == {("vendas", "broken", 5), ("clientes", "broken", 1), ("unknown", "unknown", 1)}
    assert deliveries.delivered_inputs(spark, folder).customers.first().customer == 'Deli 24"'


def test_only_sure_lines_are_won_back(spark, delivered):
    for _ in range(2):
        folder = deliveries.restore_broken_lines(spark, delivered)
        assert folder == current_version(spark, delivered)
        assert [r["item"] for r in deliveries.restored_lines(spark, folder).collect()] == ["nuts; bolts;"]
        assert spark.read.parquet(f"{folder}/vendas").count() == 2
        left = [r.text_line.split(";")[0] for r in spark.read.parquet(f"{folder}/broken_lines").collect()]
        assert len(left) == 5 and "broken" in left
    assert len(deliveries.delivered_inputs(spark, folder).regions.collect()) == 1


def test_a_stopped_run_leaves_the_former_tables(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        current_version(spark, root)
    for n in (1, 2):
        with new_version(spark, root) as folder:
            spark.range(n).write.parquet(f"{folder}/rows")
    with pytest.raises(RuntimeError), new_version(spark, root) as stopped:
        spark.range(9).write.parquet(f"{stopped}/rows")
        raise RuntimeError("stopped")
    assert current_version(spark, root) == folder
    assert spark.read.parquet(f"{current_version(spark, root)}/rows").count() == 2


def test_changed_keys_compare_sets_of_rows(spark):
    schema = "k int, v string"
    current = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "x"), (3, "y"), (4, "gone"), (None, "z")], schema)
    delivered = spark.createDataFrame([(1, "a"), (2, None), (2, None), (3, "x"), (5, "new"), (None, "w")], schema)
    changes = {(r.key_value, r.change) for r in changed_keys(current, delivered, "k").collect()}
    assert changes == {("3", "changed"), ("4", "missing"), ("5", "new")}
    swapped = {(r.key_value, r.change) for r in changed_keys(delivered, current, "k").collect()}
    assert swapped == {("3", "changed"), ("4", "new"), ("5", "missing")}
    assert changed_keys(current.limit(0), delivered.limit(0), "k").isEmpty()


def test_monthly_run_publishes_one_set_and_repeats(spark, odd_folder, tmp_path):
    for table, folders in (("vendas_texto", ["source_file"]), ("cadastros_texto", ["extract", "source_file"])):
        read_table(spark, odd_folder, table).select("text_line", *folders).write.partitionBy(*folders).text(f"{tmp_path}/{table}")
    vendas = read_table(spark, odd_folder, "vendas")
    first, again = (monthly_delivery_refresh(spark, vendas, f"{tmp_path}/vendas_texto", f"{tmp_path}/cadastros_texto", str(tmp_path)) for _ in range(2))
    published = current_version(spark, f"{tmp_path}/star")
    for name, table in first.outputs().items():
        for other in (again.outputs()[name], read_gold(spark, published, name)):
            row = compare_rows(name, table, other.select(*table.columns)).first()
            assert row.rows_in_star == row.rows_read_back > 0 and row.rows_missing == row.rows_extra == 0
    orphans = first.fact.join(first.dim_customer, "PK_CUSTOMER", "left_anti")
    assert orphans.isEmpty() and first.fact.agg(F.sum("ORDER_QTY")).first()[0] == spark.read.parquet(f"{published}/work/stage").count()
