"""Data checks: where the extracts and the star disagree with their own rules.

Every check aggregates before it joins: the sales side is reduced to one row
per key (combined map-side) before it meets the customer side, so a customer
holding a large share of the lines never lands in one task as raw lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart import NOT_PROVIDED
from starmart.functions.dates import dmy_sql
from starmart.functions.numbers import decimal_sql, int_sql
from starmart.functions.text import trim_sql
from starmart.operators.clean import drop_header_rows
from starmart.schemas import (
    EXTRACTS,
    HEADER_SENTINELS,
    INTEGER_CODE_COLUMNS,
    MONEY_COLUMNS,
    QUANTITY_COLUMNS,
    SALES_COLUMNS,
    SALES_DATE_COLUMNS,
)


def _keys_of(df: DataFrame, key: str = "customerkey") -> DataFrame:
    """Distinct non-NULL values of ``key`` (collapsed map-side before shuffling)."""
    return df.select(key).filter(F.col(key).isNotNull()).distinct()


def customers_without_sales(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Cleaned customer keys with no sales line, with their number of versions."""
    versions = (
        customers.filter(F.col("customerkey").isNotNull())
        .groupBy("customerkey")
        .agg(F.count(F.lit(1)).alias("customer_versions"))
    )
    return versions.join(_keys_of(sales), "customerkey", "left_anti")


def duplicate_keys(df: DataFrame, relation: str, key: str) -> DataFrame:
    """Key values held by more than one row (NULL counted as one value)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit(relation).alias("relation"),
            F.lit(key).alias("key_column"),
            F.col(key).cast("string").alias("key_value"),
            "occurrences",
        )
    )


def check_unique_keys(
    dim_customer: DataFrame,
    dim_locality: DataFrame,
    dim_time: DataFrame,
    customers: DataFrame,
    addresses: DataFrame,
    regions: DataFrame,
    divisions: DataFrame,
) -> DataFrame:
    """Repeated keys in the dimensions (which must have none) and in the cleaned extracts."""
    checks = [
        duplicate_keys(dim_customer, "DIM_CLIENTES", "PK_CUSTOMER"),
        duplicate_keys(dim_locality, "DIM_LOCALIDADE", "PK_LOCALITY"),
        duplicate_keys(dim_time, "DIM_TEMPO", "PK_TIME"),
        duplicate_keys(customers, "clientes", "customerkey"),
        duplicate_keys(addresses, "endereco", "address_number"),
        duplicate_keys(regions, "regiao", "region_code"),
        duplicate_keys(divisions, "divisao", "division"),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


AMOUNT_IDENTITIES = {
    "amount_eq_margin_plus_cost": ("sales_amount", ("sales_margin_amount", "sales_cost_amount"), "+"),
    "amount_eq_list_amount_minus_discount": (
        "sales_amount",
        ("sales_amount_based_on_list_price", "discount_amount"),
        "-",
    ),
    "amount_eq_price_times_quantity": ("sales_amount", ("sales_price", "sales_quantity"), "*"),
    "list_amount_eq_list_price_times_quantity": (
        "sales_amount_based_on_list_price",
        ("list_price", "sales_quantity"),
        "*",
    ),
}
"""Identity name -> (left side, right-side operands, operator)."""


def check_amount_identities(sales: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Per identity, lines where all its values are present and lines whose two
    sides differ by more than ``tolerance``, in exact decimal arithmetic; one
    pass over the lines computes all four."""
    aggs: list[Column] = []
    for name, (lhs, (a, b), op) in AMOUNT_IDENTITIES.items():
        present = F.col(lhs).isNotNull() & F.col(a).isNotNull() & F.col(b).isNotNull()
        rhs = {"+": F.col(a) + F.col(b), "-": F.col(a) - F.col(b), "*": F.col(a) * F.col(b)}[op]
        broken = present & (F.abs(F.col(lhs) - rhs) > F.lit(tolerance).cast("decimal(10,4)"))
        aggs += [F.count_if(present).alias(f"{name}__checked"), F.count_if(broken).alias(f"{name}__broken")]
    totals = sales.agg(*aggs)
    rows = ", ".join(f"'{n}', `{n}__checked`, `{n}__broken`" for n in AMOUNT_IDENTITIES)
    return totals.selectExpr(f"stack({len(AMOUNT_IDENTITIES)}, {rows}) AS (identity, rows_checked, rows_broken)")


def reconcile_invoice_totals(sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Per invoice: source lines and amount against the fact's, with a status
    ('match', 'dropped', 'multiplied' or 'partial')."""
    source = (
        sales.withColumn("invoice_number", F.coalesce(F.col("invoice_number"), F.lit(NOT_PROVIDED)))
        .groupBy("invoice_number")
        .agg(
            F.count(F.lit(1)).alias("source_lines"),
            F.sum(F.coalesce(F.col("sales_amount"), F.lit(0).cast("decimal(24,8)"))).cast("decimal(34,8)").alias(
                "source_amount"
            ),
        )
    )
    published = fact.groupBy("invoice_number").agg(
        F.sum("ORDER_QTY").alias("fact_lines"),
        F.sum("TOTAL_SALES_AMOUNT").cast("decimal(34,8)").alias("fact_amount"),
    )
    zero = F.lit(0).cast("decimal(34,8)")
    both = source.join(published, "invoice_number", "full_outer").select(
        "invoice_number",
        F.coalesce("source_lines", F.lit(0)).cast("bigint").alias("source_lines"),
        F.coalesce("source_amount", zero).alias("source_amount"),
        F.coalesce("fact_lines", F.lit(0)).cast("bigint").alias("fact_lines"),
        F.coalesce("fact_amount", zero).alias("fact_amount"),
    )
    return both.withColumns(
        {
            "difference": (F.col("fact_amount") - F.col("source_amount")).cast("decimal(34,8)"),
            "status": F.when(
                (F.col("fact_lines") == F.col("source_lines")) & (F.col("fact_amount") == F.col("source_amount")),
                "match",
            )
            .when(F.col("fact_lines") == 0, "dropped")
            .when(F.col("fact_lines") > F.col("source_lines"), "multiplied")
            .otherwise("partial"),
        }
    )


def reconciliation_status_summary(reconciled: DataFrame) -> DataFrame:
    """Invoices, source and fact amounts and their difference per reconciliation
    status: one small row per status, for tracking dropped and multiplied sales."""
    return reconciled.groupBy("status").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("source_lines").cast("bigint").alias("source_lines"),
        F.sum("fact_lines").cast("bigint").alias("fact_lines"),
        F.sum("source_amount").cast("decimal(34,8)").alias("source_amount"),
        F.sum("fact_amount").cast("decimal(34,8)").alias("fact_amount"),
        F.sum("difference").cast("decimal(34,8)").alias("difference"),
    )


def orphan_sales(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines whose customer key is NULL or unknown, summed per key.  Lines are
    summed per key first, so only one row per key meets the customer keys."""
    per_key = sales.groupBy("customerkey").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.coalesce(F.col("sales_amount"), F.lit(0).cast("decimal(24,8)"))).cast("decimal(34,8)").alias("amount"),
        F.sum(F.coalesce(F.col("sales_quantity"), F.lit(0))).cast("bigint").alias("quantity"),
    )
    return per_key.join(_keys_of(customers), "customerkey", "left_anti")


def customers_without_address(customers: DataFrame, addresses: DataFrame, sales: DataFrame) -> DataFrame:
    """Customers whose address number is NULL or matches no address, with whether they bought."""
    pairs = customers.filter(F.col("customerkey").isNotNull()).select("customerkey", "address_number").distinct()
    missing = pairs.join(_keys_of(addresses, "address_number"), "address_number", "left_anti")
    buyers = _keys_of(sales).withColumn("has_sales", F.lit(True))
    return missing.join(buyers, "customerkey", "left").select(
        "customerkey", "address_number", F.coalesce("has_sales", F.lit(False)).alias("has_sales")
    )


def unmatched_lookup_codes(customers: DataFrame, regions: DataFrame, divisions: DataFrame) -> DataFrame:
    """Region and division codes used by customers but missing from the lookups."""

    def unmatched(lookup: str, code: str, table: DataFrame) -> DataFrame:
        used = customers.select(code, "customerkey")
        known = table.select(code).filter(F.col(code).isNotNull()).distinct()
        return (
            used.join(known, code, "left_anti")
            .groupBy(code)
            .agg(F.count_distinct("customerkey").alias("customers"))
            .select(F.lit(lookup).alias("lookup"), F.col(code).alias("code"), "customers")
        )

    return unmatched("region", "region_code", regions).unionByName(unmatched("division", "division", divisions))


def customer_key_versions(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Keys with two or more distinct customer rows, with their sales line count."""
    versions = (
        customers.filter(F.col("customerkey").isNotNull())
        .groupBy("customerkey")
        .agg(F.count(F.lit(1)).alias("versions"))
        .filter(F.col("versions") > 1)
    )
    lines = sales.groupBy("customerkey").agg(F.count(F.lit(1)).alias("sales_lines"))
    return versions.join(lines, "customerkey", "left").select(
        "customerkey", "versions", F.coalesce("sales_lines", F.lit(0)).cast("bigint").alias("sales_lines")
    )


def _malformed_sql(table: str, column: str) -> str | None:
    if table == "vendas" and column in MONEY_COLUMNS:
        parsed = decimal_sql(column)
    elif (table == "vendas" and column in QUANTITY_COLUMNS) or column in INTEGER_CODE_COLUMNS.get(table, ()):
        parsed = int_sql(column)
    elif table == "vendas" and column in SALES_DATE_COLUMNS:
        parsed = dmy_sql(column)
    else:
        return None
    return f"{trim_sql(column)} IS NOT NULL AND ({parsed}) IS NULL"


def column_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per extract column: rows kept after header removal, NULL, blank and
    malformed values.  One aggregation pass per table."""
    profiles = []
    for table, columns in EXTRACTS.items():
        rows = drop_header_rows(tables[table], HEADER_SENTINELS[table])
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in columns:
            malformed = _malformed_sql(table, c)
            aggs += [
                F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
                F.count_if(F.expr(f"`{c}` IS NOT NULL AND `{c}` RLIKE '^\\\\s*$'")).alias(f"{c}__blank"),
                (F.count_if(F.expr(malformed)) if malformed else F.lit(0).cast("bigint")).alias(f"{c}__bad"),
            ]
        stacked = ", ".join(f"'{c}', `{c}__null`, `{c}__blank`, `{c}__bad`" for c in columns)
        profiles.append(
            rows.agg(*aggs).selectExpr(
                f"'{table}' AS table_name",
                f"stack({len(columns)}, {stacked}) AS (column_name, null_values, blank_values, malformed_values)",
                "__rows AS rows",
            ).select("table_name", "column_name", "rows", "null_values", "blank_values", "malformed_values")
        )
    out = profiles[0]
    for p in profiles[1:]:
        out = out.unionByName(p)
    return out


QUARANTINE_RULES = ("missing_customerkey", "missing_invoice_number", "bad_invoice_date", "bad_number")


def quarantine_reason() -> Column:
    """The first validation rule a raw sales line breaks, or NULL when it passes."""
    bad_number = " OR ".join(
        f"({trim_sql(c)} IS NOT NULL AND ({decimal_sql(c)}) IS NULL)" for c in MONEY_COLUMNS
    ) + f" OR ({trim_sql('sales_quantity')} IS NOT NULL AND ({int_sql('sales_quantity')}) IS NULL)"
    return F.expr(
        f"""CASE
          WHEN {trim_sql('customerkey')} IS NULL THEN 'missing_customerkey'
          WHEN {trim_sql('invoice_number')} IS NULL THEN 'missing_invoice_number'
          WHEN ({dmy_sql('invoice_date')}) IS NULL THEN 'bad_invoice_date'
          WHEN {bad_number} THEN 'bad_number'
        END"""
    )


def split_sales_lines(vendas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Raw lines without leaked headers, split into (accepted, quarantined);
    every line is judged on its own, repeats included.  Quarantined rows keep
    their raw values, landing columns and the reason."""
    judged = drop_header_rows(vendas, HEADER_SENTINELS["vendas"]).withColumn("reason", quarantine_reason())
    accepted = judged.filter(F.col("reason").isNull()).drop("reason")
    quarantined = judged.filter(F.col("reason").isNotNull()).select(*SALES_COLUMNS, "source_file", "landed_at", "reason")
    return accepted, quarantined


__all__ = [
    "AMOUNT_IDENTITIES",
    "QUARANTINE_RULES",
    "check_amount_identities",
    "check_unique_keys",
    "column_quality_profile",
    "customer_key_versions",
    "customers_without_address",
    "customers_without_sales",
    "duplicate_keys",
    "orphan_sales",
    "quarantine_reason",
    "reconcile_invoice_totals",
    "reconciliation_status_summary",
    "split_sales_lines",
    "unmatched_lookup_codes",
]
