"""The sales data as linked fact and dimension tables for a BI tool.

Sales (items) and payments are separate facts, so neither multiplies the
other as it does in one flat table. Keys that lack a row in their own table
get a stand-in row in the dimension, so an inner join loses no fact.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import RESULT_DECIMAL, is_eligible, line_revenue
from marketlens.operators.facts import (
    DELIVERED_AT,
    ESTIMATE,
    PURCHASE,
    distinct_items,
    distinct_orders,
    distinct_payments,
    product_categories,
    with_order_times,
)
from marketlens.plans.jobs import run_concurrently, write_table
from marketlens.session import output_dir
from marketlens.sources.tables import Tables, load_tables

#: Each reference: table, its column, and the dimension that must hold it once.
REFERENCES = [
    ("fact_sales", "order_id", "dim_order"),
    ("fact_sales", "product_id", "dim_product"),
    ("fact_sales", "seller_id", "dim_seller"),
    ("fact_payments", "order_id", "dim_order"),
    ("dim_order", "customer_id", "dim_customer"),
    ("dim_order", "purchase_date", "dim_date"),
]
#: The measure that adds up over each fact table.
AMOUNTS = {"fact_sales": "total_revenue", "fact_payments": "payment_value"}


def _with_stand_ins(known: DataFrame, key: str, *mentions: DataFrame) -> DataFrame:
    """One row per key that `known` or another table mentions; `in_source` is false for stand-ins."""
    keys = reduce(DataFrame.union, [df.select(key) for df in (known, *mentions)]).where(F.col(key).isNotNull()).distinct()
    return (keys.join(known.withColumn("in_source", F.lit(True)), key, "left")
            .withColumn("in_source", F.coalesce("in_source", F.lit(False))))


def dim_customer(t: Tables) -> DataFrame:
    known = t.shoppers.select("customer_id", "customer_unique_id", "customer_city", "customer_state").distinct()
    return _with_stand_ins(known, "customer_id", t.market_orders)


def dim_seller(t: Tables) -> DataFrame:
    return _with_stand_ins(t.merchants.select("seller_id", "seller_city", "seller_state").distinct(), "seller_id", t.order_lines)


def dim_product(t: Tables) -> DataFrame:
    """Products with their reporting category; it is 'unknown' for stand-ins too."""
    return (_with_stand_ins(product_categories(t).distinct(), "product_id", t.order_lines)
            .withColumn("product_category", F.coalesce("product_category", F.lit("unknown"))))


def dim_order(t: Tables) -> DataFrame:
    """Orders with their month and delivery; delivery_days and is_late are null unless it is eligible for delivery measures."""
    orders = with_order_times(distinct_orders(t, "customer_id", "order_status", PURCHASE, DELIVERED_AT, ESTIMATE))
    known = orders.select(
        "order_id", "customer_id", F.lower("order_status").alias("order_status"), F.to_date("purchase_time").alias("purchase_date"),
        "order_month", F.when(is_eligible(), F.col("delivery_days")).cast("int").alias("delivery_days"),
        F.when(is_eligible(), F.col("is_late")).cast("int").alias("is_late"))
    return _with_stand_ins(known, "order_id", t.order_lines, t.order_payments)


def dim_date(orders: DataFrame) -> DataFrame:
    """Every calendar day from the first to the last purchase_date."""
    span = orders.agg(F.min("purchase_date").alias("first"), F.max("purchase_date").alias("last")).where("first is not null")
    return (span.select(F.explode(F.sequence("first", "last")).alias("purchase_date"))
            .select("purchase_date", F.date_format("purchase_date", "yyyy-MM").alias("order_month"),
                    F.year("purchase_date").alias("year"), F.quarter("purchase_date").alias("quarter"),
                    (F.weekday("purchase_date") + 1).alias("weekday")))


def fact_sales(t: Tables) -> DataFrame:
    return (distinct_items(t, "product_id", "seller_id", "price", "freight_value")
            .withColumn("total_revenue", line_revenue()))


def fact_payments(t: Tables) -> DataFrame:
    return distinct_payments(t, "payment_type", "payment_installments", "payment_value")


def check_references(tables: dict[str, DataFrame]) -> None:
    """Fail if a dimension repeats a key, or a reference that is not null has no row in its dimension."""
    problems = []
    for dimension, key in sorted({(d, k) for _, k, d in REFERENCES}):
        if not tables[dimension].groupBy(key).count().where("count > 1").isEmpty():
            problems.append(f"{dimension} repeats a {key}")
    for table, key, dimension in REFERENCES:
        used = tables[table].select(key).where(F.col(key).isNotNull()).distinct()
        if not used.join(tables[dimension].select(key), key, "left_anti").isEmpty():
            problems.append(f"{dimension} lacks a {key} of {table}")
    if problems:
        raise ValueError("star schema check failed: " + "; ".join(problems))


def write_star_schema(t: Tables, out_root: str) -> DataFrame:
    """Write the seven linked tables in place of earlier ones, check their links, and report rows and amounts.

    Returns table_name, row_count and amount: revenue of fact_sales (items
    whose price and freight are both known), payments of fact_payments, null
    for dimensions.
    """
    makers = {"dim_customer": dim_customer, "dim_seller": dim_seller, "dim_product": dim_product, "dim_order": dim_order,
              "fact_sales": fact_sales, "fact_payments": fact_payments}
    run_concurrently([lambda name=name, make=make: write_table(make(t), f"{out_root}/{name}") for name, make in makers.items()])
    write_table(dim_date(t.spark.read.parquet(f"{out_root}/dim_order")), f"{out_root}/dim_date")
    written = {name: t.spark.read.parquet(f"{out_root}/{name}") for name in (*makers, "dim_date")}
    check_references(written)

    def line(name: str) -> DataFrame:
        amount = F.coalesce(F.sum(AMOUNTS[name]), F.lit(0)) if name in AMOUNTS else F.lit(None)
        return written[name].agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"),
                                 amount.cast(RESULT_DECIMAL).alias("amount"))

    return reduce(DataFrame.unionByName, map(line, written))


def star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star schema of the tables in `folder` to the output folder."""
    return write_star_schema(load_tables(spark, folder), output_dir(spark, "star_schema"))


STAR_SCHEMA_SQL = """
WITH o AS (SELECT DISTINCT * FROM market_orders), i AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT DISTINCT * FROM order_payments),
days AS (SELECT CAST(try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') AS DATE) AS d FROM o
         WHERE regexp_full_match(order_purchase_timestamp, '\\d{4}-\\d\\d-\\d\\d \\d\\d:\\d\\d:\\d\\d'))
SELECT 'dim_customer', (SELECT count(*) FROM (SELECT customer_id FROM shoppers UNION SELECT customer_id FROM o)), CAST(NULL AS DECIMAL(38,2))
UNION ALL SELECT 'dim_seller', (SELECT count(*) FROM (SELECT seller_id FROM merchants UNION SELECT seller_id FROM i)), NULL
UNION ALL SELECT 'dim_product', (SELECT count(*) FROM (SELECT product_id FROM products UNION SELECT product_id FROM i)), NULL
UNION ALL SELECT 'dim_order', (SELECT count(*) FROM (SELECT order_id FROM o UNION SELECT order_id FROM i UNION SELECT order_id FROM p)), NULL
UNION ALL SELECT 'dim_date', (SELECT coalesce(date_diff('day', min(d), max(d)) + 1, 0) FROM days), NULL
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM i), (SELECT coalesce(sum(price + freight_value), 0) FROM i)
UNION ALL SELECT 'fact_payments', (SELECT count(*) FROM p), (SELECT coalesce(sum(payment_value), 0) FROM p)
"""
