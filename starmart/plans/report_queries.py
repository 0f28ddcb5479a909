"""Named report datasets and analytics.  Each function takes ``(spark, folder)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart import NOT_PROVIDED
from starmart.operators import analytics, lines, model, reports
from starmart.operators.clean import clean_sales_lines
from starmart.plans.sql_fragments import CLEAN_SALES_SQL, FACT_CTES, STAGE_CTES, date_sql, decimal_sql, header_sql, trim_sql, with_ctes
from starmart.plans.star_queries import fact_stage_of, stage_of
from starmart.schemas import SALES_COLUMNS
from starmart.sources.tables import read_table

DELIVERY_LINE_COLUMNS = ["customerkey", "invoice_date", "actual_delivery_date", "promised_delivery_date"]
"""What the delivery reports need of a sales line."""


def _clean_sales(spark: SparkSession, folder: str) -> DataFrame:
    return clean_sales_lines(read_table(spark, folder, "vendas"))


def _fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with its dimension attributes, aggregated once from the stage."""
    return model.fact_by_attributes(fact_stage_of(spark, folder))


def sales_report_by_attributes_query(
    spark: SparkSession, folder: str, by: Sequence[str] = ("country", "business_family", "year", "quarter")
) -> DataFrame:
    """Fact measures summed by any chosen attributes of the three dimensions."""
    return reports.report_by_attributes(model.fact_by_attributes(fact_stage_of(spark, folder)), by)


def sales_report_by_region_year_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fact measures per region name and year."""
    return reports.sales_report_by_region_year(_fact_rows(spark, folder))


def sales_by_customer_segment_query(spark: SparkSession, folder: str) -> DataFrame:
    """Fact measures per customer classification."""
    return reports.sales_by_customer_segment(_fact_rows(spark, folder))


def regional_manager_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly sales per regional sales manager."""
    return reports.regional_manager_sales(_fact_rows(spark, folder))


def invoice_size_distribution_query(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices per number of lines."""
    return reports.invoice_size_distribution(model.fact_sales(fact_stage_of(spark, folder)))


def top_items_query(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Best-selling items by amount."""
    return reports.top_items(stage_of(spark, folder), n)


def monthly_sales_by_region_query(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales per region."""
    return reports.monthly_sales_by_region(fact_stage_of(spark, folder))


def sales_by_division_quarter_query(spark: SparkSession, folder: str) -> DataFrame:
    """Quarterly sales per division."""
    return reports.sales_by_division_quarter(stage_of(spark, folder, [*model.FACT_LINE_COLUMNS, "sales_margin_amount"]))


def sales_rep_performance_query(spark: SparkSession, folder: str) -> DataFrame:
    """Per sales rep performance."""
    return reports.sales_rep_performance(stage_of(spark, folder))


def item_class_margin_query(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly margin per item class."""
    return reports.item_class_margin(stage_of(spark, folder))


def discount_depth_by_class_query(spark: SparkSession, folder: str) -> DataFrame:
    """Discount depth per item class."""
    return reports.discount_depth_by_class(stage_of(spark, folder))


def delivery_delay_by_region_query(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery delay per region."""
    return reports.delivery_delay_by_region(stage_of(spark, folder, DELIVERY_LINE_COLUMNS))


def on_time_delivery_by_month_query(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly on-time delivery share."""
    return reports.on_time_delivery_by_month(stage_of(spark, folder, DELIVERY_LINE_COLUMNS))


def weekly_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per year and ISO week."""
    return reports.weekly_sales(fact_stage_of(spark, folder))


def unit_of_measure_mix_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per unit of measure."""
    return reports.unit_of_measure_mix(stage_of(spark, folder))


def adhoc_charges_by_month_query(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly ad-hoc charges."""
    return reports.adhoc_charges_by_month(stage_of(spark, folder))


def sales_by_country_city_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sales per country, state and city."""
    return reports.sales_by_country_city(fact_stage_of(spark, folder))


def sales_rollup_region_division_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by region and division with subtotals."""
    return reports.sales_rollup_region_division(fact_stage_of(spark, folder))


def sales_price_volume_split_query(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each region's yearly growth comes from prices and from quantities."""
    return analytics.price_volume_split(stage_of(spark, folder))


def customer_rank_in_region_query(spark: SparkSession, folder: str) -> DataFrame:
    """Customers ranked within their region."""
    return analytics.customer_rank_in_region(fact_stage_of(spark, folder))


def customer_running_sales_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and running sales per customer."""
    return analytics.customer_running_sales(fact_stage_of(spark, folder))


def region_year_over_year_query(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly region sales against the previous year."""
    return analytics.region_year_over_year(fact_stage_of(spark, folder))


def customer_rfm_query(spark: SparkSession, folder: str) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return analytics.customer_rfm(fact_stage_of(spark, folder))


def new_customers_by_month_query(spark: SparkSession, folder: str) -> DataFrame:
    """First-time buyers per month."""
    return analytics.new_customers_by_month(fact_stage_of(spark, folder))


def cohort_retention_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort retention by first-purchase month."""
    return analytics.cohort_retention(fact_stage_of(spark, folder))


def customer_concentration_query(spark: SparkSession, folder: str) -> DataFrame:
    """Cumulative share of sales by customer."""
    return analytics.customer_concentration(fact_stage_of(spark, folder))


def customer_purchase_gaps_query(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps between purchase days per customer."""
    return analytics.customer_purchase_gaps(fact_stage_of(spark, folder))


def daily_sales_moving_average_query(spark: SparkSession, folder: str) -> DataFrame:
    """Daily sales with a seven-day moving average."""
    return analytics.daily_sales_moving_average(fact_stage_of(spark, folder))


def split_orders_query(spark: SparkSession, folder: str) -> DataFrame:
    """Orders billed over several invoices."""
    return lines.split_orders(_clean_sales(spark, folder))


def item_price_dispersion_query(spark: SparkSession, folder: str) -> DataFrame:
    """Selling-price spread per item."""
    return lines.item_price_dispersion(_clean_sales(spark, folder))


def duplicate_line_numbers_query(spark: SparkSession, folder: str) -> DataFrame:
    """Line numbers reused within an invoice."""
    return lines.duplicate_line_numbers(_clean_sales(spark, folder))


def landing_lag_report_query(spark: SparkSession, folder: str) -> DataFrame:
    """Months between invoice and landing."""
    return lines.landing_lag_report(read_table(spark, folder, "vendas"))


def extract_file_summary_query(spark: SparkSession, folder: str) -> DataFrame:
    """Landing audit per sales file."""
    return lines.extract_file_summary(read_table(spark, folder, "vendas"))


# --- DuckDB statements ------------------------------------------------------------------

_AMOUNT = "CAST(sum(total) AS DECIMAL(34,8))"
_NP = NOT_PROVIDED


def _over_stage(body: str) -> str:
    return with_ctes(STAGE_CTES, body)


def _over_fact(body: str) -> str:
    return with_ctes(FACT_CTES, body)


SALES_REPORT_BY_REGION_YEAR_SQL = _over_fact(
    """SELECT l.region_name, t.year, count(*) AS invoices, CAST(sum(ORDER_QTY) AS BIGINT) AS ORDER_QTY,
  CAST(sum(TOTAL_SALES_AMOUNT) AS DECIMAL(34,8)) AS TOTAL_SALES_AMOUNT, CAST(sum(QTY_ITEM_SOLD) AS BIGINT) AS QTY_ITEM_SOLD
FROM fact f JOIN dim_locality l USING (PK_LOCALITY) JOIN dim_time t USING (PK_TIME) GROUP BY 1, 2"""
)
SALES_BY_CUSTOMER_SEGMENT_SQL = _over_fact(
    """SELECT c.business_family, c.customer_type, c.business_unit, count(DISTINCT c.customerkey) AS customers,
  count(*) AS invoices, CAST(sum(TOTAL_SALES_AMOUNT) AS DECIMAL(34,8)) AS TOTAL_SALES_AMOUNT,
  CAST(sum(QTY_ITEM_SOLD) AS BIGINT) AS QTY_ITEM_SOLD
FROM fact f JOIN dim_customer c USING (PK_CUSTOMER) GROUP BY 1, 2, 3"""
)
REGIONAL_MANAGER_SALES_SQL = _over_fact(
    """SELECT c.regional_sales_mgr, t.year, count(DISTINCT c.customerkey) AS customers, count(*) AS invoices,
  CAST(sum(TOTAL_SALES_AMOUNT) AS DECIMAL(34,8)) AS TOTAL_SALES_AMOUNT
FROM fact f JOIN dim_customer c USING (PK_CUSTOMER) JOIN dim_time t USING (PK_TIME) GROUP BY 1, 2"""
)
INVOICE_SIZE_DISTRIBUTION_SQL = _over_fact(
    """SELECT ORDER_QTY, count(*) AS invoices, CAST(sum(TOTAL_SALES_AMOUNT) AS DECIMAL(34,8)) AS amount,
  CAST(sum(QTY_ITEM_SOLD) AS BIGINT) AS quantity FROM fact GROUP BY 1"""
)
TOP_ITEMS_SQL = _over_stage(
    f"""SELECT CAST(row_number() OVER (ORDER BY amount DESC, item_number, item, item_class) AS INTEGER) AS rank, * FROM (
  SELECT item_number, item, item_class, count(*) AS lines, CAST(sum(sales_quantity) AS BIGINT) AS quantity, {_AMOUNT} AS amount
  FROM stage GROUP BY 1, 2, 3) QUALIFY rank <= 10"""
)
MONTHLY_SALES_BY_REGION_SQL = _over_stage(
    f"""SELECT region_name, year, month_num, count(*) AS lines, count(DISTINCT invoice_number) AS invoices,
  count(DISTINCT customerkey) AS customers, CAST(sum(sales_quantity) AS BIGINT) AS quantity, {_AMOUNT} AS amount
FROM stage GROUP BY 1, 2, 3"""
)
SALES_BY_DIVISION_QUARTER_SQL = _over_stage(
    f"""SELECT division_name, year, quarter, count(*) AS lines, {_AMOUNT} AS amount,
  CAST(sum(sales_margin_amount) AS DECIMAL(34,8)) AS margin FROM stage GROUP BY 1, 2, 3"""
)
SALES_REP_PERFORMANCE_SQL = _over_stage(
    f"""SELECT *, CASE WHEN amount <> 0 THEN CAST(margin AS DOUBLE) / CAST(amount AS DOUBLE) END AS margin_share FROM (
  SELECT sales_rep, count(*) AS lines, count(DISTINCT invoice_number) AS invoices, count(DISTINCT customerkey) AS customers,
    {_AMOUNT} AS amount, CAST(sum(discount_amount) AS DECIMAL(34,8)) AS discount,
    CAST(sum(sales_margin_amount) AS DECIMAL(34,8)) AS margin
  FROM stage GROUP BY 1)"""
)
ITEM_CLASS_MARGIN_SQL = _over_stage(
    f"""SELECT *, CASE WHEN amount <> 0 THEN CAST(margin AS DOUBLE) / CAST(amount AS DOUBLE) END AS margin_ratio FROM (
  SELECT item_class, year, count(*) AS lines, {_AMOUNT} AS amount, CAST(sum(sales_cost_amount) AS DECIMAL(34,8)) AS cost,
    CAST(sum(sales_margin_amount) AS DECIMAL(34,8)) AS margin FROM stage GROUP BY 1, 2)"""
)
DISCOUNT_DEPTH_BY_CLASS_SQL = _over_stage(
    """SELECT item_class, lines, list_amount, discount,
  CASE WHEN list_amount <> 0 THEN CAST(discount AS DOUBLE) / CAST(list_amount AS DOUBLE) END AS discount_rate,
  negative_discount_lines FROM (
  SELECT item_class, count(*) AS lines, CAST(sum(sales_amount_based_on_list_price) AS DECIMAL(34,8)) AS list_amount,
    CAST(sum(discount_amount) AS DECIMAL(34,8)) AS discount,
    count(*) FILTER (WHERE discount_amount < 0) AS negative_discount_lines FROM stage GROUP BY 1)"""
)
_DELAY = f"""delays AS (SELECT *, datediff('day', {date_sql('promised_delivery_date')}, {date_sql('actual_delivery_date')}) AS delay
  FROM stage)"""
DELIVERY_DELAY_BY_REGION_SQL = with_ctes(
    STAGE_CTES + "," + _DELAY,
    """SELECT region_name, count(*) AS lines, avg(delay) AS avg_delay_days, CAST(max(delay) AS INTEGER) AS max_delay_days,
  count(*) FILTER (WHERE delay > 0) AS late_lines FROM delays WHERE delay IS NOT NULL GROUP BY 1""",
)
ON_TIME_DELIVERY_BY_MONTH_SQL = with_ctes(
    STAGE_CTES + "," + _DELAY,
    f"""SELECT year, month_num, count(*) AS lines, count(*) FILTER (WHERE delay <= 0) AS on_time_lines,
  CAST(count(*) FILTER (WHERE delay <= 0) AS DOUBLE) / count(*) AS on_time_rate
FROM delays WHERE delay IS NOT NULL AND year <> '{_NP}' GROUP BY 1, 2""",
)
WEEKLY_SALES_SQL = _over_stage(
    f"SELECT year, week_of_year, count(*) AS lines, count(DISTINCT invoice_number) AS invoices, {_AMOUNT} AS amount "
    "FROM stage GROUP BY 1, 2"
)
UNIT_OF_MEASURE_MIX_SQL = _over_stage(
    f"SELECT u_m, count(*) AS lines, CAST(sum(sales_quantity) AS BIGINT) AS quantity, {_AMOUNT} AS amount FROM stage GROUP BY 1"
)
ADHOC_CHARGES_BY_MONTH_SQL = _over_stage(
    f"SELECT year, month_num, item, count(*) AS lines, {_AMOUNT} AS amount FROM stage WHERE item_number = '{_NP}' GROUP BY 1, 2, 3"
)
SALES_BY_COUNTRY_CITY_SQL = _over_stage(
    f"""SELECT country, state, city, count(DISTINCT customerkey) AS customers, count(DISTINCT invoice_number) AS invoices,
  {_AMOUNT} AS amount FROM stage GROUP BY 1, 2, 3"""
)
SALES_ROLLUP_REGION_DIVISION_SQL = _over_stage(
    f"SELECT region_name, division_name, count(*) AS lines, {_AMOUNT} AS amount FROM stage GROUP BY ROLLUP (region_name, division_name)"
)
CUSTOMER_RANK_IN_REGION_SQL = _over_stage(
    """SELECT region_name, customerkey, amount, invoices,
  CAST(rank() OVER (PARTITION BY region_name ORDER BY amount DESC) AS INTEGER) AS rank,
  CASE WHEN sum(amount) OVER (PARTITION BY region_name) <> 0
       THEN CAST(amount AS DOUBLE) / CAST(sum(amount) OVER (PARTITION BY region_name) AS DOUBLE) END AS share_of_region
FROM (SELECT region_name, customerkey, CAST(sum(total) AS DECIMAL(34,8)) AS amount,
        count(DISTINCT invoice_number) AS invoices FROM stage GROUP BY 1, 2)"""
)
_DATED = f", dated AS (SELECT *, {date_sql('invoice_date')} AS invoice_day FROM stage WHERE year <> '{_NP}')"
CUSTOMER_RUNNING_SALES_SQL = with_ctes(
    STAGE_CTES + _DATED,
    f"""SELECT customerkey, invoice_day, day_amount,
  CAST(sum(day_amount) OVER (PARTITION BY customerkey ORDER BY invoice_day) AS DECIMAL(34,8)) AS running_amount
FROM (SELECT customerkey, invoice_day, {_AMOUNT} AS day_amount FROM dated GROUP BY 1, 2)""",
)
REGION_YEAR_OVER_YEAR_SQL = _over_stage(
    f"""SELECT y.region_name, y.year, y.amount, p.amount AS previous_amount,
  CASE WHEN p.amount <> 0 THEN CAST(y.amount - p.amount AS DOUBLE) / CAST(p.amount AS DOUBLE) END AS growth
FROM (SELECT region_name, year, {_AMOUNT} AS amount FROM stage WHERE year <> '{_NP}' GROUP BY 1, 2) y
LEFT JOIN (SELECT region_name, year, {_AMOUNT} AS amount FROM stage WHERE year <> '{_NP}' GROUP BY 1, 2) p
  ON p.region_name = y.region_name AND CAST(p.year AS INTEGER) + 1 = CAST(y.year AS INTEGER)"""
)
CUSTOMER_RFM_SQL = with_ctes(
    STAGE_CTES + _DATED,
    f"""SELECT customerkey, max(invoice_day) AS last_purchase,
  CAST(datediff('day', max(invoice_day), DATE '2020-01-01') AS INTEGER) AS recency_days,
  count(DISTINCT invoice_number) AS frequency, {_AMOUNT} AS monetary FROM dated GROUP BY 1""",
)
_MONTHS = """, cm AS (SELECT customerkey, date_trunc('month', invoice_day) AS month, sum(total) AS month_amount FROM dated GROUP BY 1, 2),
fm AS (SELECT customerkey, min(month) AS first_month FROM cm GROUP BY 1)"""
NEW_CUSTOMERS_BY_MONTH_SQL = with_ctes(
    STAGE_CTES + _DATED + _MONTHS,
    """SELECT strftime(month, '%Y') AS year, strftime(month, '%m') AS month_num, count(*) AS new_customers,
  CAST(sum(month_amount) AS DECIMAL(34,8)) AS first_month_amount
FROM cm JOIN fm USING (customerkey) WHERE month = first_month GROUP BY 1, 2""",
)
COHORT_RETENTION_SQL = with_ctes(
    STAGE_CTES + _DATED + _MONTHS,
    """SELECT strftime(first_month, '%Y-%m') AS cohort,
  CAST((year(month) - year(first_month)) * 12 + month(month) - month(first_month) AS INTEGER) AS months_since,
  count(*) AS customers FROM cm JOIN fm USING (customerkey) GROUP BY 1, 2""",
)
CUSTOMER_CONCENTRATION_SQL = _over_stage(
    f"""SELECT position, customerkey, amount, cumulative_amount,
  CAST(cumulative_amount AS DOUBLE) / CAST(sum(amount) OVER () AS DOUBLE) AS cumulative_share FROM (
  SELECT row_number() OVER w AS position, customerkey, amount,
    CAST(sum(amount) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(34,8)) AS cumulative_amount
  FROM (SELECT customerkey, {_AMOUNT} AS amount FROM stage GROUP BY 1)
  WINDOW w AS (ORDER BY amount DESC, customerkey))"""
)
CUSTOMER_PURCHASE_GAPS_SQL = with_ctes(
    STAGE_CTES + _DATED,
    """SELECT customerkey, count(*) AS purchase_days, avg(gap) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM (SELECT customerkey, invoice_day,
        datediff('day', lag(invoice_day) OVER (PARTITION BY customerkey ORDER BY invoice_day), invoice_day) AS gap
      FROM (SELECT DISTINCT customerkey, invoice_day FROM dated)) GROUP BY 1""",
)
DAILY_SALES_MOVING_AVERAGE_SQL = with_ctes(
    STAGE_CTES + _DATED,
    f"""SELECT invoice_day, amount,
  sum(CAST(amount AS DOUBLE)) OVER (ORDER BY invoice_day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM (SELECT invoice_day, {_AMOUNT} AS amount FROM dated GROUP BY 1)""",
)
_CLEAN = f"clean_sales AS ({CLEAN_SALES_SQL})"
SPLIT_ORDERS_SQL = with_ctes(
    _CLEAN,
    f"""SELECT order_number, count(DISTINCT invoice_number) AS invoices, count(DISTINCT customerkey) AS customers,
  min({date_sql('invoice_date')}) AS first_invoice_day, max({date_sql('invoice_date')}) AS last_invoice_day,
  count(*) AS lines, CAST(sum(coalesce(sales_amount, 0)) AS DECIMAL(34,8)) AS amount
FROM clean_sales WHERE order_number IS NOT NULL GROUP BY 1 HAVING count(DISTINCT invoice_number) >= 2""",
)
ITEM_PRICE_DISPERSION_SQL = with_ctes(
    _CLEAN,
    """SELECT item_number, count(*) AS lines, count(DISTINCT sales_price) AS distinct_prices, min(sales_price) AS min_price,
  max(sales_price) AS max_price, CAST(avg(sales_price) AS DOUBLE) AS avg_price,
  CAST(max(sales_price) - min(sales_price) AS DECIMAL(24,8)) AS spread
FROM clean_sales WHERE item_number IS NOT NULL AND sales_price IS NOT NULL GROUP BY 1""",
)
DUPLICATE_LINE_NUMBERS_SQL = with_ctes(
    _CLEAN,
    """SELECT invoice_number, line_number, count(*) AS lines,
  CAST(count(DISTINCT item_number) + max(CASE WHEN item_number IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS items
FROM clean_sales WHERE invoice_number IS NOT NULL AND line_number IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2""",
)
LANDING_LAG_REPORT_SQL = f"""SELECT strftime(landed_at, '%Y-%m') AS landing_month,
  CAST((year(landed_at) - year({date_sql('invoice_date')})) * 12 + month(landed_at) - month({date_sql('invoice_date')}) AS INTEGER) AS lag_months,
  count(*) AS lines
FROM vendas WHERE {header_sql('actual_delivery_date')} GROUP BY 1, 2"""
_IS_HEADER = "NOT " + header_sql("actual_delivery_date")
EXTRACT_FILE_SUMMARY_SQL = f"""WITH flagged AS (SELECT *, {_IS_HEADER} AS is_header FROM vendas),
copies AS (SELECT source_file, sum(n - 1) AS repeat_rows FROM (
  SELECT source_file, count(*) AS n FROM flagged WHERE NOT is_header GROUP BY {', '.join(SALES_COLUMNS)}, source_file, landed_at) GROUP BY 1)
SELECT f.source_file, min(landed_at) AS landed_at, count(*) AS rows, count(*) FILTER (WHERE is_header) AS header_rows,
  CAST(coalesce(any_value(c.repeat_rows), 0) AS BIGINT) AS repeat_rows,
  count(DISTINCT CASE WHEN NOT is_header THEN {trim_sql('invoice_number')} END) AS invoices,
  CAST(coalesce(sum(CASE WHEN NOT is_header THEN coalesce({decimal_sql('sales_amount')}, 0) END), 0) AS DECIMAL(34,8)) AS amount
FROM flagged f LEFT JOIN copies c USING (source_file) GROUP BY f.source_file"""

SALES_REPORT_BY_ATTRIBUTES_SQL = with_ctes(
    FACT_CTES,
    """SELECT country, business_family, year, quarter, count(*) AS invoices, CAST(sum(ORDER_QTY) AS BIGINT) AS ORDER_QTY,
  CAST(sum(TOTAL_SALES_AMOUNT) AS DECIMAL(34,8)) AS TOTAL_SALES_AMOUNT, CAST(sum(QTY_ITEM_SOLD) AS BIGINT) AS QTY_ITEM_SOLD
FROM fact JOIN dim_customer USING (PK_CUSTOMER) JOIN dim_locality USING (PK_LOCALITY) JOIN dim_time USING (PK_TIME)
GROUP BY country, business_family, year, quarter""",
)

SALES_PRICE_VOLUME_SPLIT_SQL = with_ctes(
    STAGE_CTES,
    f"""SELECT region_name, year, previous_amount, amount, kept_previous_amount, kept_amount,
  CAST(kept_amount AS DOUBLE) / nullif(at_old_prices, 0) AS price_index, at_old_prices / nullif(CAST(kept_previous_amount AS DOUBLE), 0) AS volume_index
FROM (
  SELECT region_name, year, CAST(sum(a0) AS DECIMAL(34,8)) AS previous_amount, CAST(sum(a1) AS DECIMAL(34,8)) AS amount,
    CAST(coalesce(sum(a0) FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS DECIMAL(34,8)) AS kept_previous_amount,
    CAST(coalesce(sum(a1) FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS DECIMAL(34,8)) AS kept_amount,
    coalesce(sum(CAST(a0 AS DOUBLE) * q1 / q0) FILTER (WHERE q0 > 0 AND q1 > 0), 0) AS at_old_prices
  FROM (SELECT region_name, CAST(year AS INTEGER) AS y, item_number, item, sum(total) AS a1, sum(sales_quantity) AS q1
        FROM stage WHERE year <> '{NOT_PROVIDED}' GROUP BY ALL)
  FULL JOIN (SELECT region_name, CAST(year AS INTEGER) + 1 AS y, item_number, item, sum(total) AS a0, sum(sales_quantity) AS q0
        FROM stage WHERE year <> '{NOT_PROVIDED}' GROUP BY ALL) USING (region_name, y, item_number, item)
  JOIN (SELECT DISTINCT region_name, CAST(year AS INTEGER) AS y, year FROM stage WHERE year <> '{NOT_PROVIDED}') USING (region_name, y)
  GROUP BY region_name, year HAVING count(a0) > 0)""",
)
