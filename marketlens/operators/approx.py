"""Approximate summaries and reproducible samples.

Quantiles and distinct counts use Spark's mergeable sketches
(`percentile_approx`, `approx_count_distinct`), which combine map-side, so
a group holding most rows is summarised without being gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import is_delivered
from marketlens.operators.facts import all_orders, distinct_items, distinct_orders, eligible_orders
from marketlens.sources.tables import Tables

# Sketch accuracy: rank error about 1 / ACCURACY of the group size.
ACCURACY = 10_000
ORDER_VALUE_QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)


def approx_delivery_days_quantiles(t: Tables) -> DataFrame:
    """Median and 90th percentile of delivery days per customer state, from a sketch."""
    orders = (eligible_orders(t).filter(F.col("delivery_days").isNotNull())
              .join(t.shoppers.select("customer_id", "customer_state"), "customer_id"))
    q = F.percentile_approx("delivery_days", [0.5, 0.9], ACCURACY)
    return (orders.groupBy("customer_state")
            .agg(F.count(F.lit(1)).cast("long").alias("delivered_orders"), q.alias("q"))
            .select("customer_state", "delivered_orders",
                    F.col("q")[0].cast("int").alias("p50_days"),
                    F.col("q")[1].cast("int").alias("p90_days"))
            .orderBy("customer_state"))


def approx_order_value_quantiles(t: Tables) -> DataFrame:
    """Quartiles and tail percentiles of delivered order value (null freight counts as 0)."""
    values = (distinct_items(t, "price", "freight_value")
              .join(distinct_orders(t, where=is_delivered()), "order_id")
              .groupBy("order_id")
              .agg(F.sum(F.col("price") + F.coalesce(F.col("freight_value"), F.lit(0))).alias("v")))
    qs = list(ORDER_VALUE_QUANTILES)
    sketch = values.agg(F.percentile_approx("v", qs, ACCURACY).alias("vals"))
    return (sketch.select(F.posexplode("vals").alias("i", "order_value"))
            .select(F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
                    F.col("order_value").cast("decimal(38,2)").alias("order_value"))
            .orderBy("q"))


def approx_distinct_buyers_per_month(t: Tables) -> DataFrame:
    """Exact orders and an estimate of distinct persons per purchase month (about 1% error)."""
    orders = (all_orders(t).filter(F.col("order_month").isNotNull())
              .join(t.shoppers.select("customer_id", "customer_unique_id"), "customer_id"))
    return (orders.groupBy("order_month")
            .agg(F.count(F.lit(1)).cast("long").alias("orders"),
                 F.approx_count_distinct("customer_unique_id", 0.01).cast("double").alias("buyers"))
            .orderBy("order_month"))


def heavy_hitter_products(t: Tables, share: float = 0.01) -> DataFrame:
    """Products holding at least `share` of all distinct item rows.

    Counts are exact: a partial count per task is combined per product, so
    the hot products cost no more than the rest. The row total is one
    scalar.
    """
    items = distinct_items(t, "product_id")
    counts = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("item_rows"))
    total = counts.agg(F.sum("item_rows")).first()[0] or 0
    return (counts.filter(F.col("item_rows") >= F.lit(share * total))
            .select("product_id", F.col("item_rows").cast("long").alias("item_rows"))
            .orderBy(F.desc("item_rows"), "product_id"))


def sample_key(order_id: str, seed: int):
    """A uniform value in [0, 1) fixed by (seed, order_id), independent of partitioning."""
    h = F.xxhash64(F.lit(seed), F.col(order_id))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def audit_order_sample(t: Tables, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each eligible order of a known customer drawn independently with probability `fraction`.

    The draw hashes (seed, order_id), so the same seed and input give the
    same rows however the data is partitioned or re-read.
    """
    orders = (eligible_orders(t)
              .filter(sample_key("order_id", seed) < fraction)
              .join(t.shoppers.select("customer_id", "customer_state"), "customer_id"))
    return orders.select("order_id", "customer_state",
                         F.col("delivery_days").cast("int").alias("delivery_days"),
                         F.col("is_late").cast("int").alias("is_late"))
