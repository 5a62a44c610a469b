"""Reference SQL (DuckDB dialect) for the cleaning and warehouse stages.

These common table expressions restate, independently of the Spark code,
how raw invoice_lines become checked lines, clean lines and the four
warehouse tables.  The per-query statements beside each query function
build on them; tests run both and compare the results.
"""

from __future__ import annotations

_TOKENS = (
    "'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
    "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'"
)


def missing(cell: str) -> str:
    return f"({cell} IS NULL OR {cell} IN ({_TOKENS}))"


def cell(cell_name: str) -> str:
    return f"CASE WHEN {missing(cell_name)} THEN NULL ELSE {cell_name} END"


def _trimmed(cell_name: str) -> str:
    return f"regexp_replace({cell(cell_name)}, '^\\s+|\\s+$', '', 'g')"


CHECKED_LINES_CTE = f"""
marked AS (
  SELECT *, row_number() OVER (PARTITION BY source_file, file_line ORDER BY line_id) > 1 AS redelivered
  FROM invoice_lines
),
trimmed AS (
  SELECT *,
    {_trimmed('Quantity')} AS q_text,
    {_trimmed('UnitPrice')} AS p_text,
    {_trimmed('CustomerID')} AS c_text
  FROM marked
),
parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(q_text, '[+-]?[0-9]+') THEN TRY_CAST(q_text AS INTEGER) END AS q,
    CASE WHEN regexp_full_match(p_text, '[+-]?[0-9]+(\\.[0-9]{{1,4}})?') THEN TRY_CAST(p_text AS DECIMAL(18,4)) END AS p,
    CASE WHEN regexp_full_match(c_text, '[0-9]+(\\.0*)?')
         THEN regexp_replace(regexp_extract(c_text, '^([0-9]+)', 1), '^0+([0-9])', '\\1') END AS c,
    COALESCE(
      try_strptime({cell('InvoiceDate')}, '%m/%d/%Y %H:%M'),
      try_strptime({cell('InvoiceDate')}, '%m/%d/%Y %H:%M:%S'),
      try_strptime({cell('InvoiceDate')}, '%Y-%m-%d %H:%M:%S')
    ) AS d
  FROM trimmed
),
checked AS (
  SELECT line_id, source_file, file_line, received_at,
    {cell('InvoiceNo')} AS invoice_no,
    {cell('StockCode')} AS stock_code,
    {cell('Description')} AS description,
    q AS quantity, CAST(d AS TIMESTAMP) AS invoice_date, p AS unit_price, c AS customer_id,
    {cell('Country')} AS country,
    CAST(q * p AS DECIMAL(29,4)) AS line_revenue,
    CASE
      WHEN redelivered THEN 'redelivered'
      WHEN q IS NULL THEN 'bad_quantity'
      WHEN q <= 0 THEN 'non_positive_quantity'
      WHEN p IS NULL THEN 'bad_price'
      WHEN p <= 0 THEN 'non_positive_price'
      WHEN {missing('CustomerID')} THEN 'missing_customer'
      WHEN {missing('Description')} THEN 'missing_description'
      WHEN c IS NULL THEN 'bad_customer_id'
      WHEN d IS NULL THEN 'bad_date'
    END AS reason
  FROM parsed
),
clean AS (
  SELECT line_id, invoice_no, stock_code, description, quantity, invoice_date, unit_price,
         customer_id, country, line_revenue
  FROM checked WHERE reason IS NULL
)"""

WAREHOUSE_CTE = (
    CHECKED_LINES_CTE
    + """,
cust_first AS (
  SELECT customer_id, min(line_id) AS first_line FROM clean GROUP BY customer_id
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY f.first_line) AS BIGINT) AS customer_key,
         f.customer_id, c.country
  FROM cust_first f JOIN clean c ON c.line_id = f.first_line
),
prod_first AS (
  SELECT stock_code, min(line_id) AS first_line FROM clean GROUP BY stock_code
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY f.first_line) AS BIGINT) AS product_key,
         f.stock_code, c.description
  FROM prod_first f JOIN clean c ON c.line_id = f.first_line
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
         CAST(weekofyear(d) AS INTEGER) AS week, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
         strftime(d, '%A') AS day_name
  FROM (SELECT DISTINCT CAST(invoice_date AS DATE) AS d FROM clean)
),
fact_sales_line AS (
  SELECT l.invoice_no, CAST(strftime(CAST(l.invoice_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
         c.customer_key, p.product_key, l.quantity, l.unit_price, l.line_revenue
  FROM clean l
  JOIN dim_customer c ON c.customer_id = l.customer_id
  JOIN dim_product p ON p.stock_code IS NOT DISTINCT FROM l.stock_code
)"""
)


def with_checked(select: str) -> str:
    """A statement over the checked/clean lines CTEs."""
    return "WITH " + CHECKED_LINES_CTE + "\n" + select


def with_warehouse(select: str, extra_ctes: str = "") -> str:
    """A statement over the warehouse CTEs (plus optional further CTEs)."""
    extra = (",\n" + extra_ctes) if extra_ctes else ""
    return "WITH " + WAREHOUSE_CTE + extra + "\n" + select
