"""Revenue reports: by month, status, category, seller, state and payment method.

Where a report needs per-order figures, items are first summed per order
(`order_item_totals`). Items arrive hash-partitioned on order_id, so that
sum, the join to orders and the de-duplication share one exchange, and the
later group-by shuffles only partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import line_revenue, money, money_mean2
from marketlens.operators.facts import (
    all_orders,
    delivered_orders,
    distinct_items,
    distinct_orders,
    distinct_payments,
    product_categories,
    revenue_aggs,
    revenue_columns,
)
from marketlens.functions.columns import is_delivered
from marketlens.operators.sql_common import PRELUDE, money as sql_money, r2, revenue_measures, cents
from marketlens.sources.tables import Tables


def order_item_totals(t: Tables) -> DataFrame:
    """Per order_id with items: item count and exact sums of price, freight and revenue."""
    return (distinct_items(t, "price", "freight_value")
            .groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.sum("price").alias("price_sum"),
                 F.sum("freight_value").alias("freight_sum"),
                 F.sum(line_revenue()).alias("revenue")))


def delivered_items(t: Tables, *item_columns: str) -> DataFrame:
    """Distinct item rows of distinct delivered orders (order facts attached)."""
    items = distinct_items(t, "price", "freight_value", *item_columns)
    return items.join(delivered_orders(t), "order_id")


# --- monthly_revenue -------------------------------------------------------

def monthly_revenue(t: Tables) -> DataFrame:
    """Orders and item revenue per purchase month, over orders of every status with items."""
    per_order = order_item_totals(t).join(all_orders(t), "order_id")
    return (per_order.groupBy("order_month")
            .agg(F.count(F.lit(1)).alias("total_orders"), F.sum("revenue").alias("r"))
            .select("order_month",
                    F.col("total_orders").cast("long").alias("total_orders"),
                    money(F.col("r")).alias("total_revenue"))
            .orderBy(F.col("order_month").asc_nulls_first()))


MONTHLY_REVENUE_SQL = PRELUDE + f"""
SELECT f.order_month, count(DISTINCT i.order_id) AS total_orders,
       {sql_money('sum(i.price + i.freight_value)')} AS total_revenue
FROM f JOIN i USING (order_id)
GROUP BY f.order_month
"""


# --- order_status_distribution ---------------------------------------------

def order_status_distribution(t: Tables) -> DataFrame:
    """Distinct orders per lower-cased status."""
    return (distinct_orders(t, "order_status")
            .groupBy(F.lower("order_status").alias("order_status"))
            .agg(F.count(F.lit(1)).cast("long").alias("total_orders"))
            .orderBy(F.desc("total_orders"), "order_status"))


ORDER_STATUS_DISTRIBUTION_SQL = PRELUDE + """
SELECT lower(order_status) AS order_status, count(DISTINCT order_id) AS total_orders
FROM o GROUP BY 1
"""


# --- category_revenue ------------------------------------------------------

def category_revenue(t: Tables, limit: int = 15) -> DataFrame:
    """Top categories by revenue from delivered orders."""
    rows = delivered_items(t, "product_id").join(product_categories(t), "product_id")
    return (rows.groupBy("product_category").agg(*revenue_aggs())
            .select("product_category", *revenue_columns())
            .orderBy(F.desc("total_revenue"), "product_category")
            .limit(limit))


CATEGORY_REVENUE_SQL = PRELUDE + f"""
SELECT product_category, {revenue_measures()}
FROM f JOIN i USING (order_id) JOIN cat USING (product_id)
WHERE f.delivered
GROUP BY product_category
ORDER BY total_revenue DESC, product_category
LIMIT 15
"""


# --- seller_revenue --------------------------------------------------------

def seller_revenue(t: Tables, limit: int = 15) -> DataFrame:
    """Top sellers by revenue from delivered orders, with their state.

    Items are aggregated per seller before the seller lookup, so a seller
    holding a large share of rows meets the lookup as a single row.
    """
    per_seller = delivered_items(t, "seller_id").groupBy("seller_id").agg(*revenue_aggs())
    return (per_seller.join(t.merchants.select("seller_id", "seller_state"), "seller_id")
            .select("seller_id", "seller_state", *revenue_columns())
            .orderBy(F.desc("total_revenue"), "seller_id")
            .limit(limit))


SELLER_REVENUE_SQL = PRELUDE + f"""
SELECT seller_id, s.seller_state, {revenue_measures()}
FROM f JOIN i USING (order_id) JOIN merchants s USING (seller_id)
WHERE f.delivered
GROUP BY seller_id, s.seller_state
ORDER BY total_revenue DESC, seller_id
LIMIT 15
"""


# --- state_revenue ---------------------------------------------------------

def state_revenue(t: Tables) -> DataFrame:
    """Revenue and average order value per customer state, over delivered orders."""
    per_order = (order_item_totals(t)
                 .join(delivered_orders(t), "order_id")
                 .join(t.shoppers.select("customer_id", "customer_state"), "customer_id"))
    return (per_order.groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("total_orders"),
                 F.sum("items").alias("total_items_sold"),
                 F.sum("price_sum").alias("_price"),
                 F.sum("freight_sum").alias("_freight"),
                 F.sum("revenue").alias("_revenue"))
            .select("customer_state",
                    F.col("total_orders").cast("long").alias("total_orders"),
                    F.col("total_items_sold").cast("long").alias("total_items_sold"),
                    money(F.col("_price")).alias("product_revenue"),
                    money(F.col("_freight")).alias("freight_revenue"),
                    money(F.col("_revenue")).alias("total_revenue"),
                    money_mean2(F.col("_revenue"), F.col("total_orders")).alias("avg_revenue_per_order"))
            .orderBy(F.desc("total_revenue"), "customer_state"))


STATE_REVENUE_SQL = PRELUDE + f"""
SELECT c.customer_state, {revenue_measures()},
       {r2(cents('sum(price + freight_value)'), '100 * count(DISTINCT order_id)')} AS avg_revenue_per_order
FROM f JOIN shoppers c USING (customer_id) JOIN i USING (order_id)
WHERE f.delivered
GROUP BY c.customer_state
"""


# --- payment_type_summary --------------------------------------------------

def payment_type_summary(t: Tables) -> DataFrame:
    """Use and value of each payment method over delivered orders."""
    pays = distinct_payments(t, "payment_type", "payment_value").join(
        distinct_orders(t, where=is_delivered()), "order_id")
    return (pays.groupBy("payment_type")
            .agg(F.countDistinct("order_id").alias("total_orders"),
                 F.count(F.lit(1)).alias("total_payment_records"),
                 F.sum("payment_value").alias("v"))
            .select("payment_type",
                    F.col("total_orders").cast("long").alias("total_orders"),
                    F.col("total_payment_records").cast("long").alias("total_payment_records"),
                    money(F.col("v")).alias("total_payment_value"),
                    money_mean2(F.col("v"), F.col("total_payment_records")).alias("avg_payment_value"))
            .orderBy(F.desc("total_payment_value"), "payment_type"))


PAYMENT_TYPE_SUMMARY_SQL = PRELUDE + f"""
SELECT payment_type, count(DISTINCT order_id) AS total_orders, count(*) AS total_payment_records,
       {sql_money('sum(payment_value)')} AS total_payment_value,
       {r2(cents('sum(payment_value)'), '100 * count(*)')} AS avg_payment_value
FROM f JOIN pay USING (order_id)
WHERE f.delivered
GROUP BY payment_type
"""
