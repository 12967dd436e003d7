"""Building blocks of the reference SQL that states what each report returns.

The reference SQL runs on DuckDB over the seven tables registered as views
under their stored names. It is written independently of the Spark plans,
from the report definitions, and the tests compare the two.
"""

from __future__ import annotations


def ts(col: str) -> str:
    """DuckDB: strict `yyyy-MM-dd HH:mm:ss` parse, null otherwise."""
    return (f"(CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)")


def r2(numer: str, denom: str) -> str:
    """DuckDB: numer / denom of exact integers, rounded half away from zero to 2 places."""
    n = f"CAST(({numer}) AS HUGEINT)"
    d = f"CAST(NULLIF(({denom}), 0) AS HUGEINT)"
    return (f"CAST(CAST(sign({n}) * ((200 * abs({n}) + {d}) // (2 * {d})) AS DECIMAL(38,0)) "
            f"* 0.01 AS DECIMAL(38,2))")


def cents(amount: str) -> str:
    return f"CAST(({amount}) * 100 AS HUGEINT)"


def money(total: str) -> str:
    return f"CAST(({total}) AS DECIMAL(38,2))"


# Distinct input rows and per-order facts, shared by most reports.
PRELUDE = f"""
WITH o AS (SELECT DISTINCT * FROM market_orders),
i AS (SELECT DISTINCT * FROM order_lines),
pay AS (SELECT DISTINCT * FROM order_payments),
cat AS (
  SELECT pr.product_id,
         coalesce(cn.product_category_name_english, pr.product_category_name, 'unknown') AS product_category
  FROM products pr LEFT JOIN category_names cn USING (product_category_name)
),
o1 AS (
  SELECT o.*,
         lower(order_status) = 'delivered' AS delivered,
         lower(order_status) = 'delivered'
           AND coalesce(order_purchase_timestamp, '') <> ''
           AND coalesce(order_delivered_customer_date, '') <> ''
           AND coalesce(order_estimated_delivery_date, '') <> '' AS eligible,
         {ts('order_purchase_timestamp')} AS purchase_time,
         {ts('order_delivered_customer_date')} AS delivery_time,
         {ts('order_estimated_delivery_date')} AS estimate_time
  FROM o
),
f AS (
  SELECT o1.*,
         strftime(purchase_time, '%Y-%m') AS order_month,
         CAST(date_diff('day', CAST(purchase_time AS DATE), CAST(delivery_time AS DATE)) AS INTEGER) AS delivery_days,
         CASE WHEN delivery_time > estimate_time THEN 1 ELSE 0 END AS is_late
  FROM o1
),
e AS (SELECT * FROM f WHERE eligible)
"""


def delivery_measures(prefix: str = "") -> str:
    """DuckDB select list of the DELIVERY measures over rows with delivery_days and is_late."""
    p = prefix
    return (f"count(*) AS delivered_orders, "
            f"{r2(f'sum({p}delivery_days)', f'count({p}delivery_days)')} AS avg_delivery_days, "
            f"{r2(f'100 * sum({p}is_late)', 'count(*)')} AS late_delivery_rate_percent")


def revenue_measures() -> str:
    """DuckDB select list of the REVENUE measures over item rows."""
    return ("count(DISTINCT order_id) AS total_orders, count(*) AS total_items_sold, "
            f"{money('sum(price)')} AS product_revenue, "
            f"{money('sum(freight_value)')} AS freight_revenue, "
            f"{money('sum(price + freight_value)')} AS total_revenue")
