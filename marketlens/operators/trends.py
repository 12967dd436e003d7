"""Time trends and order-shape reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    cents,
    div_round2,
    is_delivered,
    mean2,
    money,
    month_label,
    parse_time,
    percent2,
    present,
)
from marketlens.operators.facts import (
    DELIVERED_AT,
    ESTIMATE,
    PURCHASE,
    all_orders,
    distinct_orders,
    with_order_times,
)
from marketlens.operators.revenue import delivered_items, order_item_totals
from marketlens.operators.sql_common import PRELUDE, cents as sql_cents, money as sql_money, r2
from marketlens.sources.tables import Tables


def order_flags(t: Tables) -> DataFrame:
    """Distinct orders of every status with times, delivered and eligible flags."""
    raw = distinct_orders(t, "customer_id", "order_status", PURCHASE, DELIVERED_AT, ESTIMATE)
    return (with_order_times(raw)
            .withColumn("delivered", is_delivered())
            .withColumn("eligible", F.col("delivered") & present(PURCHASE)
                        & present(DELIVERED_AT) & present(ESTIMATE)))


def _month_index(month: str) -> F.Column:
    """yyyy-MM label as a running month number, for calendar-month windows."""
    return F.substring(month, 1, 4).cast("int") * 12 + F.substring(month, 6, 2).cast("int")


# --- monthly_kpi_trend -----------------------------------------------------

def monthly_kpi_trend(t: Tables) -> DataFrame:
    """Volume, delivered revenue and delivery measures per purchase month, in one pass."""
    orders = order_flags(t).filter(F.col("order_month").isNotNull())
    rows = orders.join(order_item_totals(t).select("order_id", "revenue"), "order_id", "left")
    eligible = F.col("eligible")
    agg = rows.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders_placed"),
        F.count_if(F.col("delivered")).alias("delivered_orders"),
        F.sum(F.when(F.col("delivered"), F.col("revenue"))).alias("rev"),
        F.count_if(eligible).alias("eligible_orders"),
        F.sum(F.when(eligible, F.col("is_late"))).alias("late"),
        F.sum(F.when(eligible, F.col("delivery_days"))).alias("days"),
        F.count(F.when(eligible, F.col("delivery_days"))).alias("days_n"))
    return (agg.select(
        "order_month",
        F.col("orders_placed").cast("long").alias("orders_placed"),
        F.col("delivered_orders").cast("long").alias("delivered_orders"),
        money(F.col("rev")).alias("delivered_revenue"),
        F.col("eligible_orders").cast("long").alias("eligible_orders"),
        percent2(F.col("late"), F.col("eligible_orders")).alias("late_delivery_rate_percent"),
        mean2(F.col("days"), F.col("days_n")).alias("avg_delivery_days"))
        .orderBy("order_month"))


MONTHLY_KPI_TREND_SQL = PRELUDE + f"""
, rev AS (SELECT order_id, sum(price + freight_value) AS revenue FROM i GROUP BY order_id)
SELECT order_month, count(*) AS orders_placed,
       count(*) FILTER (WHERE delivered) AS delivered_orders,
       {sql_money('sum(revenue) FILTER (WHERE delivered)')} AS delivered_revenue,
       count(*) FILTER (WHERE eligible) AS eligible_orders,
       {r2('100 * sum(is_late) FILTER (WHERE eligible)', 'count(*) FILTER (WHERE eligible)')} AS late_delivery_rate_percent,
       {r2('sum(delivery_days) FILTER (WHERE eligible)', 'count(delivery_days) FILTER (WHERE eligible)')} AS avg_delivery_days
FROM f LEFT JOIN rev USING (order_id)
WHERE order_month IS NOT NULL
GROUP BY order_month
"""


# --- running_monthly_revenue -----------------------------------------------

def _delivered_monthly(t: Tables) -> DataFrame:
    return (delivered_items(t).filter(F.col("order_month").isNotNull())
            .groupBy("order_month")
            .agg(F.countDistinct("order_id").alias("orders"),
                 F.sum(F.col("price") + F.col("freight_value")).alias("rev")))


def running_monthly_revenue(t: Tables) -> DataFrame:
    """Monthly delivered revenue and its running total. The window runs over months only."""
    months = _delivered_monthly(t)
    upto = Window.orderBy("order_month").rowsBetween(Window.unboundedPreceding, 0)
    return (months.select("order_month", money(F.col("rev")).alias("revenue"),
                          money(F.sum("rev").over(upto)).alias("cumulative_revenue"))
            .orderBy("order_month"))


RUNNING_MONTHLY_REVENUE_SQL = PRELUDE + f"""
, m AS (SELECT order_month, sum(price + freight_value) AS rev
        FROM f JOIN i USING (order_id) WHERE delivered AND order_month IS NOT NULL GROUP BY 1)
SELECT order_month, {sql_money('rev')} AS revenue,
       {sql_money('sum(rev) OVER (ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS cumulative_revenue
FROM m
"""


# --- month_over_month_growth -----------------------------------------------

def month_over_month_growth(t: Tables) -> DataFrame:
    """Revenue and orders per month, with growth against the previous calendar month."""
    months = _delivered_monthly(t).withColumn("_m", _month_index("order_month"))
    prev = Window.orderBy("_m").rangeBetween(-1, -1)
    prev_rev = F.sum("rev").over(prev)
    return (months.select(
        "order_month",
        F.col("orders").cast("long").alias("orders"),
        money(F.col("rev")).alias("revenue"),
        div_round2(cents(F.col("rev") - prev_rev) * 100, cents(prev_rev)).alias("revenue_growth_percent"))
        .orderBy("order_month"))


MONTH_OVER_MONTH_GROWTH_SQL = PRELUDE + f"""
, m AS (SELECT order_month, count(DISTINCT order_id) AS orders, sum(price + freight_value) AS rev,
               CAST(substr(order_month, 1, 4) AS INTEGER) * 12 + CAST(substr(order_month, 6, 2) AS INTEGER) AS mi
        FROM f JOIN i USING (order_id) WHERE delivered AND order_month IS NOT NULL GROUP BY 1)
SELECT a.order_month, a.orders, {sql_money('a.rev')} AS revenue,
       {r2('100 * ' + sql_cents('a.rev - b.rev'), sql_cents('b.rev'))} AS revenue_growth_percent
FROM m a LEFT JOIN m b ON b.mi = a.mi - 1
"""


# --- seller_monthly_revenue ------------------------------------------------

def seller_monthly_revenue(t: Tables) -> DataFrame:
    return (delivered_items(t, "seller_id")
            .groupBy("seller_id", "order_month")
            .agg(F.countDistinct("order_id").cast("long").alias("orders"),
                 F.count(F.lit(1)).cast("long").alias("items"),
                 money(F.sum(F.col("price") + F.col("freight_value"))).alias("revenue")))


SELLER_MONTHLY_REVENUE_SQL = PRELUDE + f"""
SELECT seller_id, order_month, count(DISTINCT order_id) AS orders, count(*) AS items,
       {sql_money('sum(price + freight_value)')} AS revenue
FROM f JOIN i USING (order_id) WHERE delivered GROUP BY seller_id, order_month
"""


# --- weekday_hour_orders ---------------------------------------------------

def weekday_hour_orders(t: Tables) -> DataFrame:
    """Orders by ISO weekday (1 Monday .. 7 Sunday) and hour of the wall-clock purchase time."""
    orders = all_orders(t).filter(F.col("purchase_time").isNotNull())
    return (orders.groupBy((F.weekday("purchase_time") + 1).alias("weekday"),
                           F.hour("purchase_time").alias("hour"))
            .agg(F.count(F.lit(1)).cast("long").alias("orders"),
                 F.count_if(is_delivered()).cast("long").alias("delivered_orders"))
            .orderBy("weekday", "hour"))


WEEKDAY_HOUR_ORDERS_SQL = PRELUDE + """
SELECT CAST(isodow(purchase_time) AS INTEGER) AS weekday, CAST(hour(purchase_time) AS INTEGER) AS hour,
       count(*) AS orders, count(*) FILTER (WHERE delivered) AS delivered_orders
FROM f WHERE purchase_time IS NOT NULL GROUP BY 1, 2
"""


# --- order_size_distribution -----------------------------------------------

def order_size_distribution(t: Tables) -> DataFrame:
    """Delivered orders by number of distinct items (0 if none), with their revenue."""
    orders = distinct_orders(t, where=is_delivered())
    rows = orders.join(order_item_totals(t), "order_id", "left")
    return (rows.groupBy(F.coalesce(F.col("items"), F.lit(0)).cast("long").alias("items"))
            .agg(F.count(F.lit(1)).cast("long").alias("orders"),
                 money(F.coalesce(F.sum("revenue"), F.lit(0))).alias("revenue"))
            .orderBy("items"))


ORDER_SIZE_DISTRIBUTION_SQL = PRELUDE + f"""
, per AS (SELECT f.order_id, count(i.order_id) AS items, sum(i.price + i.freight_value) AS rev
          FROM f LEFT JOIN i USING (order_id) WHERE f.delivered GROUP BY f.order_id)
SELECT items, count(*) AS orders, {sql_money('coalesce(sum(rev), 0)')} AS revenue FROM per GROUP BY items
"""


# --- freight_share_by_state ------------------------------------------------

def freight_share_by_state(t: Tables) -> DataFrame:
    items = (delivered_items(t)
             .filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
             .join(t.shoppers.select("customer_id", "customer_state"), "customer_id"))
    agg = items.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("p"), F.sum("freight_value").alias("fr"))
    return (agg.select(
        "customer_state", F.col("items").cast("long").alias("items"),
        money(F.col("p")).alias("price_total"), money(F.col("fr")).alias("freight_total"),
        div_round2(cents(F.col("fr")) * 100, cents(F.col("p"))).alias("freight_share_percent"))
        .orderBy(F.desc("freight_share_percent"), "customer_state"))


FREIGHT_SHARE_BY_STATE_SQL = PRELUDE + f"""
SELECT c.customer_state, count(*) AS items, {sql_money('sum(price)')} AS price_total,
       {sql_money('sum(freight_value)')} AS freight_total,
       {r2('100 * ' + sql_cents('sum(freight_value)'), sql_cents('sum(price)'))} AS freight_share_percent
FROM f JOIN i USING (order_id) JOIN shoppers c ON c.customer_id = f.customer_id
WHERE f.delivered AND price IS NOT NULL AND freight_value IS NOT NULL
GROUP BY c.customer_state
"""


# --- state_month_freight_trend ---------------------------------------------

def state_month_freight_trend(t: Tables) -> DataFrame:
    """Freight as a share of item price per customer state and purchase month, to track shipping cost.

    Delivered items with a known price, freight and purchase month; the
    share is exact, from whole cents.
    """
    items = (delivered_items(t)
             .filter(F.col("price").isNotNull() & F.col("freight_value").isNotNull()
                     & F.col("order_month").isNotNull())
             .join(t.shoppers.select("customer_id", "customer_state"), "customer_id"))
    agg = items.groupBy("customer_state", "order_month").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("p"), F.sum("freight_value").alias("fr"))
    return (agg.select(
        "customer_state", "order_month", F.col("items").cast("long").alias("items"),
        money(F.col("p")).alias("price_total"), money(F.col("fr")).alias("freight_total"),
        div_round2(cents(F.col("fr")) * 100, cents(F.col("p"))).alias("freight_share_percent"))
        .orderBy("customer_state", "order_month"))


STATE_MONTH_FREIGHT_TREND_SQL = PRELUDE + f"""
SELECT c.customer_state, f.order_month, count(*) AS items, {sql_money('sum(price)')} AS price_total,
       {sql_money('sum(freight_value)')} AS freight_total,
       {r2('100 * ' + sql_cents('sum(freight_value)'), sql_cents('sum(price)'))} AS freight_share_percent
FROM f JOIN i USING (order_id) JOIN shoppers c ON c.customer_id = f.customer_id
WHERE f.delivered AND price IS NOT NULL AND freight_value IS NOT NULL AND f.order_month IS NOT NULL
GROUP BY c.customer_state, f.order_month
"""
