"""The flat dashboard table and the measures the dashboard shows.

`dashboard_dataset` has one row per item of an eligible order times each of
the order's payment records (one row with a null payment type if it has
none). An order's items therefore repeat once per payment record, and the
headline measures are taken over those rows, as the dashboard does.
`dashboard_dataset(t, payment_grain="order")` keeps one payment type per
order instead, so revenue adds up.

Items, eligible orders and payments are all partitioned on order_id by
their de-duplication, so the fan-out join to payments happens in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import line_revenue, mean2, money, percent2, ratio2
from marketlens.operators.facts import (
    distinct_items,
    distinct_payments,
    eligible_orders,
    product_categories,
)
from marketlens.operators.sql_common import PRELUDE, money as sql_money, r2
from marketlens.sources.tables import Tables

DASHBOARD_COLUMNS = (
    "order_id", "order_month", "customer_state", "seller_state", "product_category",
    "payment_type", "price", "freight_value", "total_revenue", "delivery_days",
    "delivery_status",
)


def _eligible_with_state(t: Tables) -> DataFrame:
    return (eligible_orders(t)
            .join(t.shoppers.select("customer_id", "customer_state"), "customer_id")
            .select("order_id", "order_month", "customer_state", "delivery_days", "is_late"))


def _with_lookups(rows: DataFrame, t: Tables) -> DataFrame:
    """Attach seller state and category; both inner, so unknown sellers and products drop out."""
    return (rows.join(t.merchants.select("seller_id", "seller_state"), "seller_id")
            .join(product_categories(t), "product_id"))


def dashboard_items(t: Tables) -> DataFrame:
    """Items of eligible orders with known customer, seller and product."""
    items = distinct_items(t, "product_id", "seller_id", "price", "freight_value")
    return _with_lookups(items.join(_eligible_with_state(t), "order_id"), t)


def order_payment_types(t: Tables) -> DataFrame:
    """One payment type per order: that of its largest record, ties by type ascending."""
    pays = distinct_payments(t, "payment_type", "payment_value")
    pick = F.min(F.struct((-F.col("payment_value")).alias("neg_value"),
                          F.col("payment_type").alias("payment_type")))
    return (pays.groupBy("order_id").agg(pick.alias("p"))
            .select("order_id", F.col("p.payment_type").alias("payment_type")))


def dashboard_dataset(t: Tables, payment_grain: str = "record") -> DataFrame:
    """The flat item-by-payment table that feeds the dashboard."""
    if payment_grain == "record":
        pays = distinct_payments(t, "payment_type").select("order_id", "payment_type")
    elif payment_grain == "order":
        pays = order_payment_types(t)
    else:
        raise ValueError(f"payment_grain must be 'record' or 'order', not {payment_grain!r}")
    # Payments join while items and orders are still partitioned on order_id;
    # the seller and product lookups come after, so item rows are shuffled
    # once for each lookup and not again for the payments.
    items = distinct_items(t, "product_id", "seller_id", "price", "freight_value")
    rows = _with_lookups(items.join(_eligible_with_state(t), "order_id").join(pays, "order_id", "left"), t)
    return rows.select(
        "order_id", "order_month", "customer_state", "seller_state", "product_category",
        "payment_type", "price", "freight_value",
        line_revenue().cast("decimal(19,2)").alias("total_revenue"),
        F.col("delivery_days").cast("int").alias("delivery_days"),
        F.when(F.col("is_late") == 1, "Late").otherwise("On Time").alias("delivery_status"))


DASHBOARD_DATASET_SQL = PRELUDE + """
SELECT e.order_id, e.order_month, c.customer_state, s.seller_state, cat.product_category,
       pay.payment_type, i.price, i.freight_value, i.price + i.freight_value AS total_revenue,
       e.delivery_days, CASE WHEN e.is_late = 1 THEN 'Late' ELSE 'On Time' END AS delivery_status
FROM e JOIN shoppers c ON c.customer_id = e.customer_id
       JOIN i ON i.order_id = e.order_id
       JOIN merchants s ON s.seller_id = i.seller_id
       JOIN cat ON cat.product_id = i.product_id
       LEFT JOIN pay ON pay.order_id = e.order_id
"""

DASHBOARD_DATASET_ORDER_GRAIN_SQL = PRELUDE + """
, top_pay AS (
  SELECT order_id, payment_type FROM (
    SELECT order_id, payment_type,
           row_number() OVER (PARTITION BY order_id ORDER BY payment_value DESC, payment_type) AS rn
    FROM pay) WHERE rn = 1)
SELECT e.order_id, e.order_month, c.customer_state, s.seller_state, cat.product_category,
       tp.payment_type, i.price, i.freight_value, i.price + i.freight_value AS total_revenue,
       e.delivery_days, CASE WHEN e.is_late = 1 THEN 'Late' ELSE 'On Time' END AS delivery_status
FROM e JOIN shoppers c ON c.customer_id = e.customer_id
       JOIN i ON i.order_id = e.order_id
       JOIN merchants s ON s.seller_id = i.seller_id
       JOIN cat ON cat.product_id = i.product_id
       LEFT JOIN top_pay tp ON tp.order_id = e.order_id
"""

# Reference SQL over the dashboard rows; prefixed to the KPI queries below.
_DASH = DASHBOARD_DATASET_SQL.replace("\nSELECT e.order_id", "\n, dash AS (SELECT e.order_id", 1) + ")\n"


# --- headline measures -----------------------------------------------------

def _kpi_aggs():
    late = F.sum(F.when(F.col("delivery_status") == "Late", 1).otherwise(0))
    return [
        F.sum("total_revenue").alias("_revenue"),
        F.countDistinct("order_id").alias("_orders"),
        late.alias("_late"),
        F.count(F.lit(1)).alias("_rows"),
        F.sum("delivery_days").alias("_days"),
        F.count("delivery_days").alias("_days_n"),
    ]


def kpis_of(dash: DataFrame) -> DataFrame:
    """The four headline figures of dashboard rows, in one row and one scan."""
    return dash.agg(*_kpi_aggs()).select(
        money(F.col("_revenue")).alias("total_revenue"),
        F.col("_orders").cast("long").alias("total_orders"),
        percent2(F.col("_late"), F.col("_rows")).alias("late_delivery_rate_percent"),
        mean2(F.col("_days"), F.col("_days_n")).alias("avg_delivery_days"))


def dashboard_kpis(t: Tables) -> DataFrame:
    return kpis_of(dashboard_dataset(t))


def kpi_total_revenue(t: Tables) -> DataFrame:
    return dashboard_kpis(t).select("total_revenue")


def kpi_total_orders(t: Tables) -> DataFrame:
    return dashboard_kpis(t).select("total_orders")


def kpi_late_rate(t: Tables) -> DataFrame:
    return dashboard_kpis(t).select("late_delivery_rate_percent")


def kpi_avg_delivery_days(t: Tables) -> DataFrame:
    return dashboard_kpis(t).select("avg_delivery_days")


_LATE_ROWS_X100 = "100 * sum(CASE WHEN delivery_status = 'Late' THEN 1 ELSE 0 END)"
_KPI_SELECT = f"""
SELECT {sql_money('sum(total_revenue)')} AS total_revenue,
       count(DISTINCT order_id) AS total_orders,
       {r2(_LATE_ROWS_X100, 'count(*)')} AS late_delivery_rate_percent,
       {r2('sum(delivery_days)', 'count(delivery_days)')} AS avg_delivery_days
FROM dash
"""
DASHBOARD_KPIS_SQL = _DASH + _KPI_SELECT
KPI_TOTAL_REVENUE_SQL = _DASH + f"SELECT {sql_money('sum(total_revenue)')} AS total_revenue FROM dash"
KPI_TOTAL_ORDERS_SQL = _DASH + "SELECT count(DISTINCT order_id) AS total_orders FROM dash"
KPI_LATE_RATE_SQL = _DASH + f"SELECT {r2(_LATE_ROWS_X100, 'count(*)')} AS late_delivery_rate_percent FROM dash"
KPI_AVG_DELIVERY_DAYS_SQL = _DASH + (
    f"SELECT {r2('sum(delivery_days)', 'count(delivery_days)')} AS avg_delivery_days FROM dash")


# --- scorecards ------------------------------------------------------------

def state_scorecard(dash: DataFrame, by: str) -> DataFrame:
    """Orders and late rate per state (`customer_state` or `seller_state`) vs the national rate.

    National totals are sums over the per-state rows, taken with a window
    over those few rows rather than a second pass over the dashboard.
    """
    if by not in ("customer_state", "seller_state"):
        raise ValueError("by must be 'customer_state' or 'seller_state'")
    late = F.sum(F.when(F.col("delivery_status") == "Late", 1).otherwise(0))
    per_state = dash.groupBy(by).agg(F.countDistinct("order_id").alias("orders"),
                                     late.alias("late"), F.count(F.lit(1)).alias("n"))
    everywhere = Window.partitionBy()
    return (per_state
            .withColumn("nat_late", F.sum("late").over(everywhere))
            .withColumn("nat_n", F.sum("n").over(everywhere))
            .select(by,
                    F.col("orders").cast("long").alias("total_orders"),
                    percent2(F.col("late"), F.col("n")).alias("late_delivery_rate_percent"),
                    ratio2(F.col("late"), F.col("n"), F.col("nat_late"), F.col("nat_n"))
                    .alias("late_rate_vs_national"))
            .orderBy(F.desc("late_delivery_rate_percent"), by))


def customer_state_scorecard(t: Tables) -> DataFrame:
    return state_scorecard(dashboard_dataset(t), "customer_state")


def seller_state_scorecard(t: Tables) -> DataFrame:
    return state_scorecard(dashboard_dataset(t), "seller_state")


def _scorecard_sql(by: str) -> str:
    return _DASH + f"""
, s AS (SELECT {by}, count(DISTINCT order_id) AS orders,
               sum(CASE WHEN delivery_status = 'Late' THEN 1 ELSE 0 END) AS late, count(*) AS n
        FROM dash GROUP BY {by}),
nat AS (SELECT sum(late) AS nl, sum(n) AS nn FROM s)
SELECT {by}, orders AS total_orders, {r2('100 * late', 'n')} AS late_delivery_rate_percent,
       {r2('late * nn', 'n * nl')} AS late_rate_vs_national
FROM s, nat
"""


CUSTOMER_STATE_SCORECARD_SQL = _scorecard_sql("customer_state")
SELLER_STATE_SCORECARD_SQL = _scorecard_sql("seller_state")


def category_scorecard(t: Tables) -> DataFrame:
    """Revenue and mean delivery time of every category on the dashboard."""
    return (dashboard_dataset(t).groupBy("product_category")
            .agg(F.sum("total_revenue").alias("r"), F.sum("delivery_days").alias("d"),
                 F.count("delivery_days").alias("dn"))
            .select("product_category", money(F.col("r")).alias("total_revenue"),
                    mean2(F.col("d"), F.col("dn")).alias("avg_delivery_days"))
            .orderBy(F.desc("total_revenue"), "product_category"))


CATEGORY_SCORECARD_SQL = _DASH + f"""
SELECT product_category, {sql_money('sum(total_revenue)')} AS total_revenue,
       {r2('sum(delivery_days)', 'count(delivery_days)')} AS avg_delivery_days
FROM dash GROUP BY product_category
"""
