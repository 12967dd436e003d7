"""The delivery promise job: which date to promise on each lane, and whether such promises would have held.

A lane leads from a seller state to a customer state. Orders are reduced to
counts per lane, purchase month, delivery month and needed days first, so
everything after that works on a table whose size depends on the number of
lanes and months, not of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import mean2, month_label, percent2
from marketlens.operators.facts import distinct_items, eligible_orders
from marketlens.operators.sql_common import PRELUDE, r2
from marketlens.plans.jobs import run_concurrently, write_table
from marketlens.session import output_dir
from marketlens.sources.tables import Tables, load_tables

#: Deliveries in a hundred that a promise must cover.
COVERED_PERCENT = 95
#: Deliveries that a lane needs before it gets a promise.
MIN_HISTORY = 100
LANE = ["seller_state", "customer_state"]


def lane_history(t: Tables) -> DataFrame:
    """Deliveries per lane, order_month, delivery_month and needed_days, with their promised days and late orders.

    needed_days are the calendar days from the purchase date to the first
    midnight at or after the delivery: the earliest promise that it keeps.
    An order with sellers in two states counts in both lanes.
    """
    orders = eligible_orders(t).where("purchase_time is not null and delivery_time is not null and estimate_time is not null")
    after_midnight = F.col("delivery_time") > F.date_trunc("day", "delivery_time")
    orders = orders.select(
        "order_id", "customer_id", "order_month", month_label(F.col("delivery_time")).alias("delivery_month"),
        (F.col("delivery_days") + after_midnight.cast("int")).alias("needed_days"),
        F.datediff(F.to_date("estimate_time"), F.to_date("purchase_time")).alias("promised"), "is_late")
    lanes = (distinct_items(t, "seller_id").join(orders, "order_id").join(t.merchants.select("seller_id", "seller_state"), "seller_id")
             .drop("seller_id", "order_item_id").dropDuplicates(["seller_state", "order_id"])
             .join(t.shoppers.select("customer_id", "customer_state"), "customer_id"))
    return lanes.groupBy(*LANE, "order_month", "delivery_month", "needed_days").agg(
        F.count("*").alias("orders"), F.sum("promised").alias("promised"), F.sum("is_late").alias("late"))


def _covering_days(counts: DataFrame, keys: list[str], min_history: int) -> DataFrame:
    """The deliveries of each key and the fewest days that cover enough of them, from `n` deliveries per needed_days."""
    upto = Window.partitionBy(*keys).orderBy("needed_days").rowsBetween(Window.unboundedPreceding, 0)
    counts = counts.withColumn("covered", F.sum("n").over(upto)).withColumn("past", F.sum("n").over(Window.partitionBy(*keys)))
    enough = (F.col("covered") * 100 >= F.col("past") * COVERED_PERCENT) & (F.col("past") >= max(min_history, 1))
    return counts.groupBy(*keys).agg(F.max("past").alias("past_deliveries"),
                                     F.min(F.when(enough, F.col("needed_days"))).cast("int").alias("promised_days"))


def lane_promises(history: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """Each lane's promise for new orders, from all its deliveries."""
    counts = history.groupBy(*LANE, "needed_days").agg(F.sum("orders").alias("n"))
    return _covering_days(counts, LANE, min_history)


def promise_test(history: DataFrame, min_history: int = MIN_HISTORY) -> DataFrame:
    """Per lane and month of purchase: the promise that earlier deliveries gave, and how it and the current one held."""
    months = history.groupBy(*LANE, F.col("order_month").alias("month")).agg(
        F.sum("orders").alias("orders"), F.sum("promised").alias("promised"), F.sum("late").alias("late"))
    # Every month of a lane beside every number of days the lane ever needed, with the deliveries before that month.
    asked = (months.select(*LANE, "month").join(history.select(*LANE, "needed_days").distinct(), LANE)
             .withColumn("asked", F.lit(True)).withColumn("n", F.lit(0).cast("long")))
    delivered = history.groupBy(*LANE, F.col("delivery_month").alias("month"), "needed_days").agg(F.sum("orders").alias("n"))
    # A month's own deliveries sort behind its question, so they do not count yet.
    earlier = (Window.partitionBy(*LANE, "needed_days").orderBy("month", F.col("asked").desc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, 0))
    past = (asked.unionByName(delivered, allowMissingColumns=True).withColumn("n", F.sum("n").over(earlier))
            .where("asked").drop("asked"))
    promises = _covering_days(past, [*LANE, "month"], min_history)
    kept = (history.withColumnRenamed("order_month", "month").join(promises, [*LANE, "month"])
            .groupBy(*LANE, "month", "past_deliveries", "promised_days")
            .agg(F.sum(F.when(F.col("needed_days") <= F.col("promised_days"), F.col("orders")).otherwise(0)).alias("kept")))
    return months.join(kept, [*LANE, "month"]).select(
        *LANE, F.col("month").alias("order_month"), "past_deliveries", "promised_days", "orders",
        F.when(F.col("promised_days").isNotNull(), percent2(F.col("kept"), F.col("orders"))).alias("promise_kept_percent"),
        mean2(F.col("promised"), F.col("orders")).alias("current_promised_days"),
        percent2(F.col("orders") - F.col("late"), F.col("orders")).alias("current_kept_percent"))


def run_delivery_promise(t: Tables, out_root: str, min_history: int = MIN_HISTORY) -> DataFrame:
    """Write lane_history, lane_promises and promise_test under out_root; return the last as read back."""
    spark = t.spark
    write_table(lane_history(t), f"{out_root}/lane_history")
    history = spark.read.parquet(f"{out_root}/lane_history")
    run_concurrently([lambda: write_table(lane_promises(history, min_history), f"{out_root}/lane_promises"),
                      lambda: write_table(promise_test(history, min_history), f"{out_root}/promise_test")])
    return spark.read.parquet(f"{out_root}/promise_test")


def delivery_promise(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job over the tables in `folder`, writing to the output folder."""
    return run_delivery_promise(load_tables(spark, folder), output_dir(spark, "delivery_promise"))


DELIVERY_PROMISE_SQL = PRELUDE + f""",
lanes AS (
  SELECT DISTINCT s.seller_state, c.customer_state, e.order_id, e.order_month, e.delivery_time, e.is_late,
         date_diff('day', CAST(purchase_time AS DATE), CAST(delivery_time + INTERVAL 86399 SECOND AS DATE)) AS needed,
         date_diff('day', CAST(purchase_time AS DATE), CAST(estimate_time AS DATE)) AS promised
  FROM e JOIN i USING (order_id) JOIN merchants s ON s.seller_id = i.seller_id JOIN shoppers c ON c.customer_id = e.customer_id
  WHERE purchase_time IS NOT NULL AND delivery_time IS NOT NULL AND estimate_time IS NOT NULL
),
months AS (SELECT DISTINCT seller_state, customer_state, order_month FROM lanes),
promises AS (
  SELECT m.seller_state, m.customer_state, m.order_month, count(p.needed) AS past,
         CASE WHEN count(p.needed) >= {MIN_HISTORY}
              THEN list_sort(list(p.needed) FILTER (p.needed IS NOT NULL))[(95 * count(p.needed) + 99) // 100] END AS days
  FROM months m LEFT JOIN lanes p ON p.seller_state = m.seller_state AND p.customer_state = m.customer_state
    AND p.delivery_time < CAST(m.order_month || '-01' AS TIMESTAMP)
  GROUP BY ALL
)
SELECT seller_state, customer_state, order_month, any_value(past), any_value(days), count(*),
       CASE WHEN any_value(days) IS NOT NULL THEN {r2('100 * count(*) FILTER (needed <= days)', 'count(*)')} END,
       {r2('sum(promised)', 'count(*)')}, {r2('100 * count(*) FILTER (is_late = 0)', 'count(*)')}
FROM lanes JOIN promises USING (seller_state, customer_state, order_month) GROUP BY ALL
"""
