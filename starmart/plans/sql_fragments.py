"""DuckDB SQL building blocks that restate the cleaning, the stage and the star
declaratively, over views named vendas, clientes, endereco, regiao and divisao.
Query modules combine them into statements that tests compare with the Spark
results."""

from __future__ import annotations

from starmart import NOT_PROVIDED
from starmart.schemas import (
    ADDRESS_COLUMNS,
    CUSTOMER_ATTRIBUTES,
    CUSTOMER_COLUMNS,
    LOCALITY_ATTRIBUTES,
    MONEY_COLUMNS,
    SALES_COLUMNS,
    TIME_ATTRIBUTES,
)


def trim_sql(c: str) -> str:
    return f"nullif(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '')"


def decimal_sql(c: str) -> str:
    t = f"replace({trim_sql(c)}, ',', '.')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?') THEN try_cast({t} AS DECIMAL(24,8)) END)"


def int_sql(c: str) -> str:
    t = trim_sql(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN try_cast({t} AS INTEGER) END)"


def date_sql(c: str) -> str:
    t = trim_sql(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({t}, '%d/%m/%Y') AS DATE) END)"
    )


def header_sql(c: str) -> str:
    return f"(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) IS DISTINCT FROM '{c}')"


def fill_text_sql(c: str) -> str:
    return f"(CASE WHEN {c} IS NULL OR regexp_full_match({c}, '\\s*') THEN '{NOT_PROVIDED}' ELSE {c} END)"


def framed_key_sql(cols: list[str]) -> str:
    parts = [
        f"(CASE WHEN {c} IS NULL THEN '~' ELSE CAST(length(CAST({c} AS VARCHAR)) AS VARCHAR) || ':' || CAST({c} AS VARCHAR) END)"
        for c in cols
    ]
    return "sha256(" + " || ".join(parts) + ")"


_SALES_TYPED = ", ".join(
    decimal_sql(c) + f" AS {c}" if c in MONEY_COLUMNS else int_sql(c) + f" AS {c}" if c == "sales_quantity"
    else trim_sql(c) + f" AS {c}"
    for c in SALES_COLUMNS
)

# Sales lines without leaked headers, typed, repeats kept (landing columns carried).
TYPED_SALES_SQL = f"SELECT {_SALES_TYPED}, source_file, landed_at FROM vendas WHERE {header_sql('actual_delivery_date')}"

# Cleaned sales lines: typed and de-duplicated.
CLEAN_SALES_SQL = f"SELECT DISTINCT {_SALES_TYPED} FROM vendas WHERE {header_sql('actual_delivery_date')}"

CLEAN_CUSTOMERS_SQL = "SELECT DISTINCT " + ", ".join(
    (int_sql(c) if c in ("division", "region_code") else trim_sql(c)) + f" AS {c}" for c in CUSTOMER_COLUMNS
) + f" FROM clientes WHERE {header_sql('address_number')}"

CLEAN_ADDRESSES_SQL = "SELECT DISTINCT " + ", ".join(
    trim_sql(c) + f" AS {c}" for c in ADDRESS_COLUMNS
) + f" FROM endereco WHERE {header_sql('address_number')}"

CLEAN_REGIONS_SQL = (
    f"SELECT DISTINCT {int_sql('region_code')} AS region_code, {trim_sql('region_name')} AS region_name "
    f"FROM regiao WHERE {header_sql('region_name')}"
)

CLEAN_DIVISIONS_SQL = (
    f"SELECT DISTINCT {int_sql('division')} AS division, {trim_sql('division_name')} AS division_name "
    f"FROM divisao WHERE {header_sql('division')}"
)

_STAGE_TEXT = [
    "invoice_number", "invoice_date", "order_number", "item_number", "item", "line_number", "item_class",
]
_STAGE_NUMBERS = [
    "list_price", "sales_price", "sales_quantity", "sales_amount_based_on_list_price", "discount_amount",
    "sales_cost_amount", "sales_margin_amount", "total",
]
_STAGE_TEXT_2 = [
    "actual_delivery_date", "datekey", "promised_delivery_date", "sales_rep", "u_m", *CUSTOMER_ATTRIBUTES,
    "address_number", "customer_address_1", "customer_address_2", "customer_address_3", "customer_address_4",
    "zip_code", "city", "state", "country",
]


def _stage_select() -> str:
    cols = [fill_text_sql(c) + f" AS {c}" for c in _STAGE_TEXT]
    cols += [f"coalesce({c}, 0) AS {c}" for c in _STAGE_NUMBERS]
    cols += [fill_text_sql(c) + f" AS {c}" for c in _STAGE_TEXT_2]
    cols += [
        "coalesce(region_code, 0) AS region_code", fill_text_sql("region_name") + " AS region_name",
        "coalesce(division, 0) AS division", fill_text_sql("division_name") + " AS division_name",
    ]
    cols += [fill_text_sql(c) + f" AS {c}" for c in ("day_num", "month_num", "year")]
    cols += ["coalesce(week_of_year, 0) AS week_of_year", "coalesce(quarter, 0) AS quarter"]
    return ", ".join(cols)


def stage_ctes(sales: str, customers: str, match: str = "s.customerkey = c.customerkey", carried: str = "") -> str:
    """The filled stage as a chain of CTEs ending in the relation "stage", from
    statements of the sales and customer rows; ``carried`` names one more column
    of the sales rows to keep."""
    kept = f", s.{carried}" if carried else ""
    return f"""
clean_sales AS ({sales}),
clean_customers AS ({customers}),
clean_addresses AS ({CLEAN_ADDRESSES_SQL}),
clean_regions AS ({CLEAN_REGIONS_SQL}),
clean_divisions AS ({CLEAN_DIVISIONS_SQL}),
joined AS (
  SELECT s.invoice_number, s.invoice_date, s.order_number, s.item_number, s.item, s.line_number, s.item_class,
         s.list_price, s.sales_price, s.sales_quantity, s.sales_amount_based_on_list_price, s.discount_amount,
         s.sales_cost_amount, s.sales_margin_amount, s.sales_amount AS total, s.actual_delivery_date, s.datekey,
         s.promised_delivery_date, s.sales_rep, s.u_m,
         {", ".join("c." + c for c in CUSTOMER_ATTRIBUTES)},
         c.address_number, a.customer_address_1, a.customer_address_2, a.customer_address_3,
         a.customer_address_4, a.zip_code, a.city, a.state, a.country,
         r.region_code, r.region_name, d.division, d.division_name,
         {date_sql('s.invoice_date')} AS invoice_day{kept}
  FROM clean_sales s
  JOIN clean_customers c ON {match}
  LEFT JOIN clean_addresses a ON c.address_number = a.address_number
  LEFT JOIN clean_regions r ON c.region_code = r.region_code
  LEFT JOIN clean_divisions d ON c.division = d.division
),
calendar AS (
  SELECT *, strftime(invoice_day, '%d') AS day_num, strftime(invoice_day, '%m') AS month_num,
         strftime(invoice_day, '%Y') AS year, CAST(week(invoice_day) AS INTEGER) AS week_of_year,
         CAST(quarter(invoice_day) AS INTEGER) AS quarter
  FROM joined
),
stage AS (SELECT {_stage_select()}{", " + carried if carried else ""} FROM calendar)
"""


STAGE_CTES = stage_ctes(CLEAN_SALES_SQL, CLEAN_CUSTOMERS_SQL)

# The three dimension keys per stage row, as the relation "keyed".
_KEYED = f""",
keyed AS (
  SELECT *, {framed_key_sql(CUSTOMER_ATTRIBUTES)} AS PK_CUSTOMER,
         {framed_key_sql(LOCALITY_ATTRIBUTES)} AS PK_LOCALITY,
         {framed_key_sql(TIME_ATTRIBUTES)} AS PK_TIME
  FROM stage
)
"""

KEYED_CTES = STAGE_CTES + _KEYED

# Customer rows of all extracts, with the day each landed.
HISTORIC_CUSTOMERS_SQL = CLEAN_CUSTOMERS_SQL.replace(
    " FROM clientes ", ", CAST(landed_at AS DATE) AS extract_day FROM clientes_historico "
) + f" AND {trim_sql('customerkey')} IS NOT NULL"


def as_of_ctes(lines: str) -> str:
    """The relation "keyed" with one row per sales line of the statement
    ``lines``, under its customer as of the invoice day."""
    numbered = f"""WITH lines AS (SELECT *, row_number() OVER () AS line_id FROM ({lines})),
  held AS (SELECT DISTINCT customerkey, extract_day FROM ({HISTORIC_CUSTOMERS_SQL}))
  SELECT l.*, (SELECT coalesce(max(extract_day) FILTER (WHERE extract_day <= {date_sql('l.invoice_date')}), min(extract_day))
    FROM held h WHERE h.customerkey = l.customerkey) AS extract_day FROM lines l"""
    match = "s.customerkey = c.customerkey AND s.extract_day = c.extract_day"
    every = stage_ctes(numbered, HISTORIC_CUSTOMERS_SQL, match, "line_id") + _KEYED.replace("keyed AS", "every_match AS")
    first = "row_number() OVER (PARTITION BY line_id ORDER BY PK_CUSTOMER, PK_LOCALITY) = 1"
    return every + f", keyed AS (SELECT * FROM every_match QUALIFY {first})"


# The invoice fact, as the relation "fact".
FACT_CTES = KEYED_CTES + """,
fact AS (
  SELECT PK_CUSTOMER, PK_LOCALITY, PK_TIME, invoice_number, count(*) AS ORDER_QTY,
         CAST(sum(total) AS DECIMAL(34,8)) AS TOTAL_SALES_AMOUNT, CAST(sum(sales_quantity) AS BIGINT) AS QTY_ITEM_SOLD
  FROM keyed GROUP BY PK_CUSTOMER, PK_LOCALITY, PK_TIME, invoice_number
),
dim_customer AS (SELECT DISTINCT PK_CUSTOMER, """ + ", ".join(CUSTOMER_ATTRIBUTES) + """ FROM keyed),
dim_locality AS (SELECT DISTINCT PK_LOCALITY, """ + ", ".join(LOCALITY_ATTRIBUTES) + """ FROM keyed),
dim_time AS (SELECT DISTINCT PK_TIME, """ + ", ".join(TIME_ATTRIBUTES) + """ FROM keyed)
"""


def with_ctes(ctes: str, body: str) -> str:
    """A statement over the given CTE chain."""
    return f"WITH {ctes}\n{body}"
