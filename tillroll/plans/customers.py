"""Queries that follow customers over time and suggest what they may buy next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import history, propensity, recommendations, sequences
from tillroll.plans.baskets import all_country_rules
from tillroll.plans.inputs import warehouse
from tillroll.plans.reference_sql import with_warehouse


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products suggested to each customer by the rules mined from all invoices."""
    owned = recommendations.owned_products(warehouse(spark, tables_dir))
    return recommendations.recommend_products(owned, all_country_rules(spark, tables_dir))


def monthly_rfm_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RFM metrics and scores of every customer as they stood at each month's end."""
    return history.monthly_rfm_history(warehouse(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returning customers and their spending by month of first purchase."""
    return history.cohort_retention(warehouse(spark, tables_dir))


def next_purchase_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that customers come back for after buying another one."""
    return sequences.next_purchase_rules(warehouse(spark, tables_dir))


def purchase_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of every customer to buy within 30 days, tested on the last 30 days."""
    return propensity.purchase_propensity(warehouse(spark, tables_dir))


COHORT_RETENTION_SQL = with_warehouse(
    """SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since,
              any_value(size) AS cohort_customers, count(DISTINCT customer_key) AS active_customers,
              count(DISTINCT customer_key) / any_value(size) AS retention, CAST(sum(line_revenue) AS DECIMAL(38,4)) AS revenue
       FROM purchases JOIN sizes USING (cohort_month) GROUP BY cohort_month, m""",
    """
months AS (
  SELECT f.customer_key, f.line_revenue, CAST(date_trunc('month', d.full_date) AS DATE) AS m
  FROM fact_sales_line f JOIN dim_date d USING (date_key)
),
purchases AS (SELECT *, min(m) OVER (PARTITION BY customer_key) AS cohort_month FROM months),
sizes AS (SELECT cohort_month, count(DISTINCT customer_key) AS size FROM purchases GROUP BY cohort_month)""",
)


def _edge(values: str, j: int) -> str:
    at = f"{j}*(len({values})-1)/4.0"
    low, high = (f"{values}[CAST({f}({at}) AS BIGINT)+1]" for f in ("floor", "ceil"))
    return f"({low} + ({high} - {low}) * ({at} - floor({at})))"


def _above(value: str, values: str) -> str:
    return " + ".join(f"CAST(CAST({value} AS DOUBLE) > {_edge(values, j)} AS INTEGER)" for j in (1, 2, 3))


MONTHLY_RFM_HISTORY_SQL = with_warehouse(
    """SELECT year, month, customer_id, recency_days, frequency, monetary, r_score, f_score, m_score, rfm_score,
              rfm_score - lag(rfm_score) OVER (PARTITION BY customer_id ORDER BY year, month) AS score_change
       FROM (SELECT *, r_score + f_score + m_score AS rfm_score FROM scored)""",
    f"""
ends AS (
  SELECT year, month, max(full_date) AS last_sale FROM dim_date GROUP BY year, month
),
metrics AS (
  SELECT e.year, e.month, c.customer_id, CAST(date_diff('day', max(d.full_date), any_value(e.last_sale)) + 1 AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(sum(f.line_revenue) AS DECIMAL(38,4)) AS monetary
  FROM fact_sales_line f JOIN dim_date d USING (date_key) JOIN dim_customer c USING (customer_key)
  JOIN ends e ON d.full_date <= e.last_sale GROUP BY e.year, e.month, c.customer_id
),
lists AS (
  SELECT year, month, list(CAST(recency_days AS DOUBLE) ORDER BY recency_days) AS rv,
         list(CAST(monetary AS DOUBLE) ORDER BY monetary) AS mv FROM metrics GROUP BY year, month
),
scored AS (
  SELECT m.*, 4 - ({_above("recency_days", "rv")}) AS r_score, 1 + {_above("monetary", "mv")} AS m_score,
         CAST(CASE WHEN len(rv) = 1 THEN 1 ELSE greatest(1, ceil(4.0 * (row_number() OVER (
           PARTITION BY year, month ORDER BY frequency, customer_id) - 1) / (len(rv) - 1))) END AS INTEGER) AS f_score
  FROM metrics m JOIN lists USING (year, month)
)""",
)

NEXT_PURCHASE_RULES_SQL = with_warehouse(
    """SELECT antecedent, consequent, customers, customers / n AS support, customers / a.buyers AS confidence,
              (customers / a.buyers) / (b.buyers / n) AS lift
       FROM (SELECT x.description AS antecedent, y.description AS consequent, count(DISTINCT x.customer_key) AS customers
             FROM days x JOIN days y ON x.customer_key = y.customer_key AND y.date_key > x.date_key AND x.description <> y.description
             GROUP BY ALL)
       JOIN buyers a ON a.description = antecedent JOIN buyers b ON b.description = consequent,
       (SELECT count(DISTINCT customer_key) AS n FROM days)
       WHERE customers / n >= 0.02 AND customers / a.buyers >= 0.3""",
    """
days AS (SELECT DISTINCT customer_key, description, date_key FROM fact_sales_line JOIN dim_product USING (product_key)),
buyers AS (SELECT description, count(DISTINCT customer_key) AS buyers FROM days GROUP BY description)""",
)
