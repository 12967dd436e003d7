"""Shared cleaning steps and measure lists.

Input rows may arrive more than once. Rows that agree on a table's key are
identical copies, so a projection that keeps the key and drops copies
holds each input row once. Orders are filtered and projected first; every
fact table is then hash-partitioned on `order_id` before its duplicates are
dropped, so the exchange that removes copies is also the one the join on
order_id needs, and no second shuffle is planned for it.

Times are parsed once per order, before items multiply the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    category_label,
    is_delivered,
    is_eligible,
    line_revenue,
    mean2,
    money,
    month_label,
    parse_time,
    percent2,
)
from marketlens.operators.sql_common import PRELUDE
from marketlens.sources.tables import Tables

PURCHASE = "order_purchase_timestamp"
DELIVERED_AT = "order_delivered_customer_date"
ESTIMATE = "order_estimated_delivery_date"


# --- distinct rows -------------------------------------------------------

def distinct_orders(t: Tables, *columns: str, where: Column | None = None) -> DataFrame:
    """Distinct orders (one row per order_id) with the given raw columns."""
    df = t.market_orders
    if where is not None:
        df = df.filter(where)
    return _distinct_by_order(df, ("order_id", *columns))


def distinct_items(t: Tables, *columns: str) -> DataFrame:
    """Distinct item rows, hash-partitioned on order_id for the join to orders."""
    return _distinct_by_order(t.order_lines, ("order_id", "order_item_id", *columns))


def distinct_payments(t: Tables, *columns: str) -> DataFrame:
    """Distinct payment records, hash-partitioned on order_id."""
    return _distinct_by_order(t.order_payments, ("order_id", "payment_sequential", *columns))


def _distinct_by_order(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Distinct projected rows, partitioned on order_id.

    The projection always holds the row key, so distinct projected rows are
    distinct input rows. Grouping on all projected columns keeps a hash
    aggregate (a `first()` over text would fall back to a sort aggregate),
    and since order_id is among them the order_id partitioning satisfies it.
    """
    cols = list(dict.fromkeys(columns))
    return df.select(*cols).repartition("order_id").distinct()


# --- order facts ---------------------------------------------------------

def with_order_times(orders: DataFrame) -> DataFrame:
    """Add parsed times, order_month, delivery_days and is_late to raw order rows."""
    purchase = parse_time(PURCHASE)
    delivered = parse_time(DELIVERED_AT)
    estimate = parse_time(ESTIMATE)
    timed = orders.select("*", purchase.alias("purchase_time"), delivered.alias("delivery_time"),
                          estimate.alias("estimate_time"))
    return timed.select(
        "*",
        month_label(F.col("purchase_time")).alias("order_month"),
        F.datediff(F.to_date("delivery_time"), F.to_date("purchase_time")).alias("delivery_days"),
        F.when(F.col("delivery_time") > F.col("estimate_time"), 1).otherwise(0).alias("is_late"))


def eligible_orders(t: Tables, *extra: str) -> DataFrame:
    """Distinct eligible orders with parsed times and delivery measures."""
    raw = distinct_orders(t, "customer_id", PURCHASE, DELIVERED_AT, ESTIMATE, *extra,
                          where=is_eligible())
    return with_order_times(raw)


def delivery_facts(t: Tables) -> DataFrame:
    """One row per eligible order: order_id, customer_id, order_month, delivery_days, is_late."""
    return eligible_orders(t).select(
        "order_id", "customer_id", "order_month",
        F.col("delivery_days").cast("int").alias("delivery_days"),
        F.col("is_late").cast("int").alias("is_late"))


def delivered_orders(t: Tables, *extra: str) -> DataFrame:
    """Distinct delivered orders with customer_id, purchase_time and order_month."""
    raw = distinct_orders(t, "customer_id", PURCHASE, *extra, where=is_delivered())
    return (raw.withColumn("purchase_time", parse_time(PURCHASE))
            .withColumn("order_month", month_label(F.col("purchase_time"))))


def all_orders(t: Tables, *extra: str) -> DataFrame:
    """Distinct orders of every status with purchase_time and order_month."""
    raw = distinct_orders(t, "customer_id", "order_status", PURCHASE, *extra)
    return (raw.withColumn("purchase_time", parse_time(PURCHASE))
            .withColumn("order_month", month_label(F.col("purchase_time"))))


# --- categories ----------------------------------------------------------

def product_categories(t: Tables) -> DataFrame:
    """product_id -> product_category (English label, else source, else 'unknown').

    The label lookup is a small fixed list; Spark broadcasts it by its own
    size estimate, and falls back to a shuffle join if it ever grows.
    """
    return (t.products.select("product_id", "product_category_name")
            .join(t.category_names, "product_category_name", "left")
            .select("product_id", category_label().alias("product_category")))


# --- measures ------------------------------------------------------------

def revenue_aggs() -> list[Column]:
    """Exact sums behind the REVENUE measures of item rows."""
    return [
        F.countDistinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items_sold"),
        F.sum("price").alias("_price"),
        F.sum("freight_value").alias("_freight"),
        F.sum(line_revenue()).alias("_revenue"),
    ]


def revenue_columns() -> list[Column]:
    return [
        F.col("total_orders").cast("long").alias("total_orders"),
        F.col("total_items_sold").cast("long").alias("total_items_sold"),
        money(F.col("_price")).alias("product_revenue"),
        money(F.col("_freight")).alias("freight_revenue"),
        money(F.col("_revenue")).alias("total_revenue"),
    ]


def delivery_aggs() -> list[Column]:
    """Exact counts and sums behind the DELIVERY measures of order rows."""
    return [
        F.count(F.lit(1)).alias("delivered_orders"),
        F.sum("delivery_days").alias("_days"),
        F.count("delivery_days").alias("_days_n"),
        F.sum("is_late").alias("_late"),
    ]


def delivery_columns() -> list[Column]:
    return [
        F.col("delivered_orders").cast("long").alias("delivered_orders"),
        mean2(F.col("_days"), F.col("_days_n")).alias("avg_delivery_days"),
        percent2(F.col("_late"), F.col("delivered_orders")).alias("late_delivery_rate_percent"),
    ]


DELIVERY_FACTS_SQL = PRELUDE + "SELECT order_id, customer_id, order_month, delivery_days, is_late FROM e"
