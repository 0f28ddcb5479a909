"""The sales stage: one filled row per cleaned sales line of a known customer,
carrying the customer's attributes, address, region, division and the
calendar parts of the line's own invoice date.

Plan shape: the customer side is enriched first (customers left-join
addresses, then the two lookups);
that side is a small fraction of the sales, so the sales lines are joined only
once.  The calendar parts are computed on each row from its own invoice date,
never by joining back on the customer, which would repeat every sale once per
date its customer bought on."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import calendar_parts, parse_dmy
from starmart.functions.fill import filled_columns
from starmart.functions.text import trim_ws
from starmart.operators.clean import (
    clean_addresses,
    clean_customers,
    clean_divisions,
    clean_regions,
    clean_sales_lines,
    distinct_line_columns,
    drop_header_rows,
)
from starmart.operators.joins import DEFAULT_HOT_KEY_ROWS, heaviest_keys, salted_join
from starmart.schemas import ADDRESS_COLUMNS, CUSTOMER_ATTRIBUTES, HEADER_SENTINELS, SALES_COLUMNS
from starmart.sources.tables import Extracts

# Stage columns, in order.
STAGE_COLUMNS = [
    "invoice_number", "invoice_date", "order_number", "item_number", "item", "line_number", "item_class",
    "list_price", "sales_price", "sales_quantity", "sales_amount_based_on_list_price", "discount_amount",
    "sales_cost_amount", "sales_margin_amount", "total", "actual_delivery_date", "datekey",
    "promised_delivery_date", "sales_rep", "u_m",
    *CUSTOMER_ATTRIBUTES,
    "address_number", "customer_address_1", "customer_address_2", "customer_address_3", "customer_address_4",
    "zip_code", "city", "state", "country", "region_code", "region_name", "division", "division_name",
    "day_num", "month_num", "year", "week_of_year", "quarter",
]

CUSTOMER_SIDE_COLUMNS = [
    *CUSTOMER_ATTRIBUTES,
    "address_number", *[c for c in ADDRESS_COLUMNS if c != "address_number"],
    "region_code", "region_name", "division", "division_name",
]


@dataclass(frozen=True)
class CleanInputs:
    """The five extracts after cleaning.

    ``landed_keys`` holds the customer key of every landed sales line, repeats
    included.  Heavy customers show there as well as among the cleaned lines,
    without removing the repeats once more only to count them."""

    sales: DataFrame
    customers: DataFrame
    addresses: DataFrame
    regions: DataFrame
    divisions: DataFrame
    landed_keys: DataFrame | None = None


def clean_inputs(extracts: Extracts, sales_columns: Sequence[str] | None = None) -> CleanInputs:
    """Clean every extract as its cleaning operator defines.  With
    ``sales_columns``, the sales lines carry only those columns."""
    return CleanInputs(
        sales=clean_sales_lines(extracts.vendas) if sales_columns is None else distinct_line_columns(extracts.vendas, sales_columns),
        customers=clean_customers(extracts.clientes),
        addresses=clean_addresses(extracts.endereco),
        regions=clean_regions(extracts.regiao),
        divisions=clean_divisions(extracts.divisao),
        landed_keys=drop_header_rows(extracts.vendas, HEADER_SENTINELS["vendas"]).select(trim_ws("customerkey").alias("customerkey")),
    )


def join_addresses(customers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Customers left-joined to addresses on ``address_number``; a customer
    without an address keeps its row and its own address number."""
    return customers.alias("c").join(
        addresses.alias("a"), F.col("c.address_number") == F.col("a.address_number"), "left"
    ).select(
        "c.*", *[F.col(f"a.{n}") for n in ADDRESS_COLUMNS if n != "address_number"]
    )


def join_regions(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Left lookup of the region; ``region_code`` and ``region_name`` come from
    the lookup side, so both are NULL when it fails."""
    return df.alias("x").join(regions.alias("r"), F.col("x.region_code") == F.col("r.region_code"), "left").select(
        *[F.col(f"x.{c}") for c in df.columns if c != "region_code"], F.col("r.region_code"), F.col("r.region_name")
    )


def join_divisions(df: DataFrame, divisions: DataFrame) -> DataFrame:
    """Left lookup of the division; code and name come from the lookup side."""
    return df.alias("x").join(divisions.alias("d"), F.col("x.division") == F.col("d.division"), "left").select(
        *[F.col(f"x.{c}") for c in df.columns if c != "division"], F.col("d.division"), F.col("d.division_name")
    )


def enrich_customers(
    customers: DataFrame, addresses: DataFrame, regions: DataFrame, divisions: DataFrame
) -> DataFrame:
    """Customers left-joined to their address, region and division.

    ``address_number`` comes from the customer and survives a failed lookup;
    ``region_code`` and ``division`` come from the lookup side and are NULL
    when it fails.  Repeated lookup keys multiply rows, as plain joins do.

    No broadcast is forced: Spark broadcasts a side only when its estimated
    size (and, under adaptive execution, its measured size) is below
    ``spark.sql.autoBroadcastJoinThreshold``, and shuffles it otherwise."""
    joined = join_divisions(join_regions(join_addresses(customers, addresses), regions), divisions)
    return joined.select(*CUSTOMER_SIDE_COLUMNS)


_DAY = "_calendar_day"


def add_calendar(df: DataFrame, date_col: str = "invoice_date") -> DataFrame:
    """Calendar parts of each row's own date; NULL for an invalid date.  The
    date is parsed once into its own column, which the optimizer keeps rather
    than re-parsing it for each of the five parts."""
    return df.withColumn(_DAY, parse_dmy(date_col)).withColumns(calendar_parts(F.col(_DAY))).drop(_DAY)


def join_sales_customers(
    sales: DataFrame,
    customer_side: DataFrame,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    hot_keys: DataFrame | None = None,
) -> DataFrame:
    """Inner join of sales lines to customer rows on ``customerkey``, salting the
    heaviest customers (see :mod:`starmart.operators.joins`).  NULL keys never match."""
    hot = hot_keys if hot_keys is not None else heaviest_keys(sales, "customerkey", min_rows=hot_key_rows)
    return salted_join(sales, customer_side, "customerkey", hot, "inner")


def build_stage(clean: CleanInputs, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """The filled sales stage from cleaned inputs.  Fill happens after the joins
    (region 0 is a real region, filling first would move unmatched customers
    there) and before any hashing (rows that print alike share one key)."""
    customer_side = enrich_customers(clean.customers, clean.addresses, clean.regions, clean.divisions)
    return stage_from_customer_side(clean.sales, customer_side, hot_key_rows, clean.landed_keys)


def stage_from_customer_side(
    sales: DataFrame, customer_side: DataFrame, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS, landed_keys: DataFrame | None = None
) -> DataFrame:
    """The filled stage from cleaned sales lines and an enriched customer side
    (see :func:`enrich_customers`), which a long-running job can compute once.
    Heavy customers are looked for in ``landed_keys`` if given, else in ``sales``.
    Sales lines cut to some of their columns give a stage without the others."""
    sales = sales.select(*[c for c in SALES_COLUMNS if c in sales.columns])
    hot = heaviest_keys(sales if landed_keys is None else landed_keys, "customerkey", min_rows=hot_key_rows)
    return stage_rows(join_sales_customers(sales, customer_side, hot_keys=hot))


def stage_rows(joined: DataFrame) -> DataFrame:
    """Sales lines joined to their customer side, with calendar parts, as filled stage rows."""
    dated = joined.withColumn(_DAY, parse_dmy("invoice_date"))
    found = {c: F.col(c) for c in joined.columns} | calendar_parts(F.col(_DAY))
    if "sales_amount" in found:
        found["total"] = F.col("sales_amount")
    staged = dated.select(*[found[c].alias(c) for c in STAGE_COLUMNS if c in found])
    return staged.select(*filled_columns(staged))


def sales_stage(extracts: Extracts, hot_key_rows: int = DEFAULT_HOT_KEY_ROWS) -> DataFrame:
    """Clean the five extracts and build the filled stage."""
    return build_stage(clean_inputs(extracts), hot_key_rows=hot_key_rows)


def filter_invoice(stage: DataFrame, invoice_number: str) -> DataFrame:
    """Stage lines of one invoice, compared as exact text, so a blank or
    non-numeric parameter is just a value that matches nothing."""
    return stage.filter(F.col("invoice_number") == F.lit(str(invoice_number)))


__all__ = [
    "CUSTOMER_SIDE_COLUMNS",
    "CleanInputs",
    "STAGE_COLUMNS",
    "add_calendar",
    "build_stage",
    "clean_inputs",
    "enrich_customers",
    "filter_invoice",
    "join_addresses",
    "join_divisions",
    "join_regions",
    "join_sales_customers",
    "sales_stage",
    "stage_from_customer_side",
    "stage_rows",
]
