"""Column layouts of the five extracts and of the star's outputs.

Extract columns bind by position and are all text on arrival; the typed
columns below say what the cleaning step turns them into."""

from __future__ import annotations

# Sales extract columns, in extract order.
SALES_COLUMNS = [
    "actual_delivery_date", "customerkey", "datekey", "discount_amount", "invoice_date", "invoice_number",
    "item_class", "item_number", "item", "line_number", "list_price", "order_number", "promised_delivery_date",
    "sales_amount", "sales_amount_based_on_list_price", "sales_cost_amount", "sales_margin_amount",
    "sales_price", "sales_quantity", "sales_rep", "u_m",
]
# Customer extract columns, in extract order.
CUSTOMER_COLUMNS = [
    "address_number", "business_family", "business_unit", "customer", "customerkey", "customer_type",
    "division", "line_of_business", "phone", "region_code", "regional_sales_mgr", "search_type",
]
# Address extract columns, in extract order.
ADDRESS_COLUMNS = [
    "address_number", "city", "country", "customer_address_1", "customer_address_2", "customer_address_3",
    "customer_address_4", "state", "zip_code",
]
REGION_COLUMNS = ["region_code", "region_name"]
DIVISION_COLUMNS = ["division", "division_name"]

# Columns the landing process adds to each sales line; they are not extract columns.
LANDING_COLUMNS = ["source_file", "landed_at"]

# The seven money columns of a sales line.
MONEY_COLUMNS = [
    "discount_amount", "list_price", "sales_amount", "sales_amount_based_on_list_price",
    "sales_cost_amount", "sales_margin_amount", "sales_price",
]
QUANTITY_COLUMNS = ["sales_quantity"]
SALES_DATE_COLUMNS = ["actual_delivery_date", "datekey", "invoice_date", "promised_delivery_date"]

EXTRACTS = {
    "vendas": SALES_COLUMNS,
    "clientes": CUSTOMER_COLUMNS,
    "endereco": ADDRESS_COLUMNS,
    "regiao": REGION_COLUMNS,
    "divisao": DIVISION_COLUMNS,
}
"""Extract name -> its columns in extract order."""

HEADER_SENTINELS = {
    "vendas": "actual_delivery_date",
    "clientes": "address_number",
    "endereco": "address_number",
    "regiao": "region_name",
    "divisao": "division",
}
"""The column whose value equals its own name on a header line that leaked into the data."""

INTEGER_CODE_COLUMNS = {"clientes": ["division", "region_code"], "regiao": ["region_code"], "divisao": ["division"]}

# Star outputs and their columns, in order.
CUSTOMER_ATTRIBUTES = [
    "customerkey", "customer", "phone", "customer_type", "business_family", "business_unit",
    "line_of_business", "regional_sales_mgr", "search_type",
]
LOCALITY_ATTRIBUTES = [
    "address_number", "customer_address_1", "customer_address_2", "customer_address_3", "customer_address_4",
    "zip_code", "city", "state", "country", "region_code", "region_name", "division", "division_name",
]
ITEM_ATTRIBUTES = ["item_number", "item", "item_class"]
TIME_ATTRIBUTES = ["invoice_date", "day_num", "month_num", "year", "week_of_year", "quarter"]
FACT_COLUMNS = [
    "PK_CUSTOMER", "PK_LOCALITY", "PK_TIME", "invoice_number", "ORDER_QTY", "TOTAL_SALES_AMOUNT", "QTY_ITEM_SOLD",
]

GOLD_OUTPUTS = ["DIM_CLIENTES", "DIM_LOCALIDADE", "DIM_TEMPO", "FT_VENDAS"]
