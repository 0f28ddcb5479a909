"""Named data checks.  Each function takes ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart import NOT_PROVIDED
from starmart.operators import model, quality
from starmart.operators import members
from starmart.operators.clean import (
    clean_addresses,
    clean_customers,
    clean_divisions,
    clean_regions,
    clean_sales_lines,
)
from starmart.operators.members import sales_keys
from starmart.operators.ordering import preview
from starmart.operators.stage import build_stage, clean_inputs
from starmart.plans.star_job import materialize
from starmart.plans.sql_fragments import (
    CLEAN_ADDRESSES_SQL,
    CLEAN_CUSTOMERS_SQL,
    CLEAN_DIVISIONS_SQL,
    CLEAN_REGIONS_SQL,
    CLEAN_SALES_SQL,
    FACT_CTES,
    date_sql,
    decimal_sql,
    header_sql,
    int_sql,
    trim_sql,
    with_ctes,
)
from starmart.schemas import EXTRACTS, INTEGER_CODE_COLUMNS, MONEY_COLUMNS, SALES_COLUMNS, SALES_DATE_COLUMNS
from starmart.sources.tables import read_extracts, read_table
from starmart.sources.workspace import new_work_folder


def customers_without_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned customers that have no sales line (only the sales key column is read)."""
    buyers = sales_keys(read_table(spark, folder, "vendas"), ["customerkey"])
    return quality.customers_without_sales(clean_customers(read_table(spark, folder, "clientes")), buyers)


def check_unique_keys_query(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated keys in the dimensions and the cleaned extracts.  The
    dimensions are built from the sales key columns only (see
    :mod:`starmart.operators.members`); their rows equal those of the star."""
    extracts = read_extracts(spark, folder)
    vendas = read_table(spark, folder, "vendas")
    customers, addresses = clean_customers(extracts.clientes), clean_addresses(extracts.endereco)
    regions, divisions = clean_regions(extracts.regiao), clean_divisions(extracts.divisao)
    lookups = (customers, addresses, regions, divisions)
    return quality.check_unique_keys(
        members.customer_members(vendas, *lookups),
        members.locality_members(vendas, *lookups),
        members.time_members(vendas, customers),
        *lookups,
    )


def check_amount_identities_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines breaking each of the four amount identities."""
    return quality.check_amount_identities(clean_sales_lines(read_table(spark, folder, "vendas")))


def reconcile_invoice_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Source against fact per invoice."""
    clean = clean_inputs(read_extracts(spark, folder))
    return quality.reconcile_invoice_totals(clean.sales, model.fact_sales(build_stage(clean)))


def reconciliation_status_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices and amounts per reconciliation status."""
    return quality.reconciliation_status_summary(reconcile_invoice_totals_query(spark, folder))


def orphan_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of unknown customers per customer key."""
    return quality.orphan_sales(
        clean_sales_lines(read_table(spark, folder, "vendas")), clean_customers(read_table(spark, folder, "clientes"))
    )


def customers_without_address_query(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose address is missing (only the sales key column is read)."""
    extracts = read_extracts(spark, folder)
    buyers = sales_keys(read_table(spark, folder, "vendas"), ["customerkey"])
    return quality.customers_without_address(
        clean_customers(extracts.clientes), clean_addresses(extracts.endereco), buyers
    )


def unmatched_lookup_codes_query(spark: SparkSession, folder: str) -> DataFrame:
    """Customer codes the lookups do not hold."""
    clean = clean_inputs(read_extracts(spark, folder))
    return quality.unmatched_lookup_codes(clean.customers, clean.regions, clean.divisions)


def customer_key_versions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Customer keys with more than one version."""
    return quality.customer_key_versions(
        clean_customers(read_table(spark, folder, "clientes")), clean_sales_lines(read_table(spark, folder, "vendas"))
    )


def column_quality_profile_query(spark: SparkSession, folder: str) -> DataFrame:
    """NULL, blank and malformed values per raw column."""
    return quality.column_quality_profile(read_extracts(spark, folder).as_dict())


def quarantine_bad_sales_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Writes lines fit for the star to a clean table and the others, with the
    first rule each breaks, to a quarantine table; returns the quarantine."""
    accepted, quarantined = quality.split_sales_lines(read_table(spark, folder, "vendas"))
    root = new_work_folder(spark, "checked-lines")
    materialize(accepted, f"{root}/accepted")
    return materialize(quarantined, f"{root}/quarantine")


def preview_rows_query(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Ten raw sales rows, unchanged."""
    return preview(read_table(spark, folder, "vendas"), n)


# --- DuckDB statements ------------------------------------------------------------------

_CHECK_CTES = f"""clean_sales AS ({CLEAN_SALES_SQL}), clean_customers AS ({CLEAN_CUSTOMERS_SQL}),
clean_addresses AS ({CLEAN_ADDRESSES_SQL}), clean_regions AS ({CLEAN_REGIONS_SQL}),
clean_divisions AS ({CLEAN_DIVISIONS_SQL})"""

CUSTOMERS_WITHOUT_SALES_SQL = with_ctes(
    _CHECK_CTES,
    """SELECT customerkey, count(*) AS customer_versions FROM clean_customers
WHERE customerkey IS NOT NULL AND customerkey NOT IN (SELECT customerkey FROM clean_sales WHERE customerkey IS NOT NULL)
GROUP BY customerkey""",
)

CHECK_UNIQUE_KEYS_SQL = with_ctes(
    FACT_CTES,
    """SELECT 'DIM_CLIENTES' AS relation, 'PK_CUSTOMER' AS key_column, PK_CUSTOMER AS key_value, count(*) AS occurrences
FROM dim_customer GROUP BY PK_CUSTOMER HAVING count(*) > 1
UNION ALL SELECT 'DIM_LOCALIDADE', 'PK_LOCALITY', PK_LOCALITY, count(*) FROM dim_locality GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'DIM_TEMPO', 'PK_TIME', PK_TIME, count(*) FROM dim_time GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'clientes', 'customerkey', customerkey, count(*) FROM clean_customers GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'endereco', 'address_number', address_number, count(*) FROM clean_addresses GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'regiao', 'region_code', CAST(region_code AS VARCHAR), count(*) FROM clean_regions GROUP BY 3 HAVING count(*) > 1
UNION ALL SELECT 'divisao', 'division', CAST(division AS VARCHAR), count(*) FROM clean_divisions GROUP BY 3 HAVING count(*) > 1""",
)


def _identity_sql(name: str, lhs: str, a: str, b: str, op: str) -> str:
    present = f"{lhs} IS NOT NULL AND {a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"SELECT '{name}' AS identity, count(*) FILTER (WHERE {present}) AS rows_checked, "
        f"count(*) FILTER (WHERE {present} AND abs({lhs} - ({a} {op} {b})) > 0.01) AS rows_broken FROM clean_sales"
    )


CHECK_AMOUNT_IDENTITIES_SQL = with_ctes(
    f"clean_sales AS ({CLEAN_SALES_SQL})",
    "\nUNION ALL ".join(_identity_sql(n, lhs, a, b, op) for n, (lhs, (a, b), op) in quality.AMOUNT_IDENTITIES.items()),
)

RECONCILE_INVOICE_TOTALS_SQL = with_ctes(
    FACT_CTES + f""", src AS (
  SELECT coalesce(invoice_number, '{NOT_PROVIDED}') AS invoice_number, count(*) AS source_lines,
         CAST(sum(coalesce(sales_amount, 0)) AS DECIMAL(34,8)) AS source_amount
  FROM clean_sales GROUP BY 1),
pub AS (SELECT invoice_number, sum(ORDER_QTY) AS fact_lines, CAST(sum(TOTAL_SALES_AMOUNT) AS DECIMAL(34,8)) AS fact_amount
  FROM fact GROUP BY 1),
b AS (SELECT coalesce(src.invoice_number, pub.invoice_number) AS invoice_number,
  CAST(coalesce(source_lines, 0) AS BIGINT) AS source_lines, coalesce(source_amount, 0) AS source_amount,
  CAST(coalesce(fact_lines, 0) AS BIGINT) AS fact_lines, coalesce(fact_amount, 0) AS fact_amount
  FROM src FULL OUTER JOIN pub ON src.invoice_number = pub.invoice_number)""",
    """SELECT *, CAST(fact_amount - source_amount AS DECIMAL(34,8)) AS difference,
  CASE WHEN fact_lines = source_lines AND fact_amount = source_amount THEN 'match'
       WHEN fact_lines = 0 THEN 'dropped' WHEN fact_lines > source_lines THEN 'multiplied' ELSE 'partial' END AS status
FROM b""",
)

RECONCILIATION_STATUS_SUMMARY_SQL = f"""SELECT status, count(*) AS invoices, CAST(sum(source_lines) AS BIGINT) AS source_lines,
  CAST(sum(fact_lines) AS BIGINT) AS fact_lines, CAST(sum(source_amount) AS DECIMAL(34,8)) AS source_amount,
  CAST(sum(fact_amount) AS DECIMAL(34,8)) AS fact_amount, CAST(sum(difference) AS DECIMAL(34,8)) AS difference
FROM ({RECONCILE_INVOICE_TOTALS_SQL}) GROUP BY status"""

ORPHAN_SALES_SQL = with_ctes(
    _CHECK_CTES,
    """SELECT customerkey, count(*) AS lines, CAST(sum(coalesce(sales_amount, 0)) AS DECIMAL(34,8)) AS amount,
  CAST(sum(coalesce(sales_quantity, 0)) AS BIGINT) AS quantity
FROM clean_sales s
WHERE customerkey IS NULL OR NOT EXISTS (SELECT 1 FROM clean_customers c WHERE c.customerkey = s.customerkey)
GROUP BY customerkey""",
)

CUSTOMERS_WITHOUT_ADDRESS_SQL = with_ctes(
    _CHECK_CTES,
    """SELECT DISTINCT customerkey, address_number,
  EXISTS (SELECT 1 FROM clean_sales s WHERE s.customerkey = c.customerkey) AS has_sales
FROM clean_customers c
WHERE customerkey IS NOT NULL AND (address_number IS NULL
  OR NOT EXISTS (SELECT 1 FROM clean_addresses a WHERE a.address_number = c.address_number))""",
)

UNMATCHED_LOOKUP_CODES_SQL = with_ctes(
    _CHECK_CTES,
    """SELECT 'region' AS lookup, region_code AS code, count(DISTINCT customerkey) AS customers FROM clean_customers c
WHERE region_code IS NULL OR NOT EXISTS (SELECT 1 FROM clean_regions r WHERE r.region_code = c.region_code) GROUP BY 2
UNION ALL
SELECT 'division', division, count(DISTINCT customerkey) FROM clean_customers c
WHERE division IS NULL OR NOT EXISTS (SELECT 1 FROM clean_divisions d WHERE d.division = c.division) GROUP BY 2""",
)

CUSTOMER_KEY_VERSIONS_SQL = with_ctes(
    _CHECK_CTES,
    """SELECT v.customerkey, v.versions, CAST(coalesce(l.sales_lines, 0) AS BIGINT) AS sales_lines
FROM (SELECT customerkey, count(*) AS versions FROM clean_customers WHERE customerkey IS NOT NULL
      GROUP BY 1 HAVING count(*) > 1) v
LEFT JOIN (SELECT customerkey, count(*) AS sales_lines FROM clean_sales GROUP BY 1) l ON l.customerkey = v.customerkey""",
)


def _profile_sql(table: str, columns: list[str]) -> str:
    sentinel = {"vendas": "actual_delivery_date", "clientes": "address_number", "endereco": "address_number",
                "regiao": "region_name", "divisao": "division"}[table]
    parts = []
    for c in columns:
        if table == "vendas" and c in MONEY_COLUMNS:
            parsed = decimal_sql(c)
        elif (table == "vendas" and c == "sales_quantity") or c in INTEGER_CODE_COLUMNS.get(table, ()):
            parsed = int_sql(c)
        elif table == "vendas" and c in SALES_DATE_COLUMNS:
            parsed = date_sql(c)
        else:
            parsed = None
        bad = f"count(*) FILTER (WHERE {trim_sql(c)} IS NOT NULL AND {parsed} IS NULL)" if parsed else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {c} IS NULL) AS null_values, "
            f"count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_full_match({c}, '\\s*')) AS blank_values, "
            f"CAST({bad} AS BIGINT) AS malformed_values FROM {table} WHERE {header_sql(sentinel)}"
        )
    return "\nUNION ALL ".join(parts)


COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL ".join(_profile_sql(t, cols) for t, cols in EXTRACTS.items())

_RAW_SALES = ", ".join(SALES_COLUMNS)
_BAD_NUMBER_SQL = " OR ".join(
    f"({trim_sql(c)} IS NOT NULL AND {decimal_sql(c)} IS NULL)" for c in MONEY_COLUMNS
) + f" OR ({trim_sql('sales_quantity')} IS NOT NULL AND {int_sql('sales_quantity')} IS NULL)"

QUARANTINE_BAD_SALES_LINES_SQL = f"""SELECT * FROM (
  SELECT {_RAW_SALES}, source_file, landed_at,
    CASE WHEN {trim_sql('customerkey')} IS NULL THEN 'missing_customerkey'
         WHEN {trim_sql('invoice_number')} IS NULL THEN 'missing_invoice_number'
         WHEN {date_sql('invoice_date')} IS NULL THEN 'bad_invoice_date'
         WHEN {_BAD_NUMBER_SQL} THEN 'bad_number' END AS reason
  FROM vendas WHERE {header_sql('actual_delivery_date')}) WHERE reason IS NOT NULL"""

