"""Payment reports: instalments, method mixes and reconciliation against items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import is_delivered, money, money_mean2
from marketlens.operators.facts import distinct_items, distinct_orders, distinct_payments
from marketlens.operators.sql_common import PRELUDE, cents as sql_cents, money as sql_money, r2
from marketlens.sources.tables import Tables


def delivered_payments(t: Tables, *columns: str) -> DataFrame:
    return distinct_payments(t, *columns).join(distinct_orders(t, where=is_delivered()), "order_id")


# --- payment_installments_summary ------------------------------------------

def payment_installments_summary(t: Tables) -> DataFrame:
    pays = delivered_payments(t, "payment_type", "payment_installments", "payment_value")
    return (pays.groupBy("payment_type", "payment_installments")
            .agg(F.countDistinct("order_id").alias("o"), F.count(F.lit(1)).alias("n"),
                 F.sum("payment_value").alias("v"))
            .select("payment_type", F.col("payment_installments").cast("int").alias("payment_installments"),
                    F.col("o").cast("long").alias("total_orders"),
                    F.col("n").cast("long").alias("total_payment_records"),
                    money(F.col("v")).alias("total_payment_value"),
                    money_mean2(F.col("v"), F.col("n")).alias("avg_payment_value"))
            .orderBy("payment_type", "payment_installments"))


PAYMENT_INSTALLMENTS_SUMMARY_SQL = PRELUDE + f"""
SELECT payment_type, payment_installments, count(DISTINCT order_id) AS total_orders,
       count(*) AS total_payment_records, {sql_money('sum(payment_value)')} AS total_payment_value,
       {r2(sql_cents('sum(payment_value)'), '100 * count(*)')} AS avg_payment_value
FROM f JOIN pay USING (order_id) WHERE f.delivered GROUP BY 1, 2
"""


# --- payment_type_combinations ---------------------------------------------

def payment_type_combinations(t: Tables) -> DataFrame:
    """Orders per mix of payment methods (distinct types sorted and joined with '+')."""
    per_order = (delivered_payments(t, "payment_type", "payment_value")
                 .groupBy("order_id")
                 .agg(F.array_join(F.array_sort(F.collect_set("payment_type")), "+").alias("combination"),
                      F.sum("payment_value").alias("v")))
    return (per_order.groupBy("combination")
            .agg(F.count(F.lit(1)).cast("long").alias("orders"), money(F.sum("v")).alias("payment_value"))
            .orderBy(F.desc("orders"), "combination"))


PAYMENT_TYPE_COMBINATIONS_SQL = PRELUDE + f"""
, po AS (SELECT order_id, array_to_string(list_sort(list(DISTINCT payment_type)), '+') AS combination,
                sum(payment_value) AS v
         FROM f JOIN pay USING (order_id) WHERE f.delivered GROUP BY order_id)
SELECT combination, count(*) AS orders, {sql_money('sum(v)')} AS payment_value FROM po GROUP BY 1
"""


# --- payment_reconciliation ------------------------------------------------

def payment_reconciliation(t: Tables) -> DataFrame:
    """Orders whose paid total differs from items plus freight by more than 0.01.

    Items and payments are each summed per order in place (both arrive
    partitioned on order_id), then joined to the orders.
    """
    items = (distinct_items(t, "price", "freight_value").groupBy("order_id")
             .agg(F.sum(F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0))).alias("iv")))
    paid = distinct_payments(t, "payment_value").groupBy("order_id").agg(F.sum("payment_value").alias("pv"))
    orders = distinct_orders(t, "order_status")
    rows = (orders.join(items, "order_id", "left").join(paid, "order_id", "left")
            .select("order_id", "order_status",
                    money(F.coalesce(F.col("iv"), F.lit(0))).alias("items_value"),
                    money(F.coalesce(F.col("pv"), F.lit(0))).alias("paid_value")))
    diff = F.col("paid_value") - F.col("items_value")
    return (rows.withColumn("difference", money(diff))
            .filter(F.abs(F.col("difference")) > F.lit(0.01).cast("decimal(3,2)")))


PAYMENT_RECONCILIATION_SQL = PRELUDE + f"""
, iv AS (SELECT order_id, sum(price + coalesce(freight_value, 0)) AS v FROM i GROUP BY 1),
pv AS (SELECT order_id, sum(payment_value) AS v FROM pay GROUP BY 1),
r AS (SELECT o.order_id, o.order_status, {sql_money('coalesce(iv.v, 0)')} AS items_value,
             {sql_money('coalesce(pv.v, 0)')} AS paid_value
      FROM o LEFT JOIN iv USING (order_id) LEFT JOIN pv USING (order_id))
SELECT order_id, order_status, items_value, paid_value, {sql_money('paid_value - items_value')} AS difference
FROM r WHERE abs(paid_value - items_value) > 0.01
"""
