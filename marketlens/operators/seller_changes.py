"""When a seller's late-delivery rate changed: its deliveries cut into stretches of steady rate."""

from __future__ import annotations

from fractions import Fraction
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import percent2
from marketlens.operators.facts import distinct_items, eligible_orders
from marketlens.sources.tables import Tables

#: A stretch is cut where the score of its best cut exceeds this.
THRESHOLD = 3


def steady_stretches(orders: list[int], late: list[int], threshold: float = THRESHOLD) -> list[tuple[int, int]]:
    """Cut days with so many deliveries and late ones into stretches, as pairs of first and last day.

    A cut after k of n deliveries, x of their L late ones among them, scores
    (n x - k L)^2 / (n L (n - L)). The best cut of a stretch is made if its
    score exceeds the threshold, then both parts are looked at in turn. All
    comparisons are exact.
    """
    ks, xs = [0, *accumulate(orders)], [0, *accumulate(late)]
    open_stretches, done = [(0, len(orders))] if orders else [], []
    limit = Fraction(threshold)
    while open_stretches:
        a, b = open_stretches.pop()
        n, total = ks[b] - ks[a], xs[b] - xs[a]
        gaps = [abs(n * (xs[i] - xs[a]) - (ks[i] - ks[a]) * total) for i in range(a + 1, b)]
        best = max(gaps, default=0)
        if best and best * best > limit * n * total * (n - total):
            cut = a + 1 + gaps.index(best)
            open_stretches += [(cut, b), (a, cut)]
        else:
            done.append((a, b - 1))
    return done


def seller_late_rate_changes(t: Tables, threshold: float = THRESHOLD) -> DataFrame:
    """One row per stretch of steady late rate of each known seller, with its dates and rate.

    Deliveries are first counted per seller and day, so the cuts of the
    busiest seller are searched over days, not orders.
    """
    orders = eligible_orders(t).where("delivery_time is not null").select("order_id", F.to_date("delivery_time").alias("day"), "is_late")
    daily = (distinct_items(t, "seller_id").select("order_id", "seller_id").distinct().join(orders, "order_id")
             .groupBy("seller_id", "day").agg(F.count("*").alias("n"), F.sum("is_late").cast("long").alias("late"))
             .join(t.merchants.select("seller_id"), "seller_id", "left_semi"))
    history = daily.groupBy("seller_id").agg(F.sort_array(F.collect_list(F.struct("day", "n", "late"))).alias("days"))

    @F.pandas_udf(T.ArrayType(T.ArrayType(T.IntegerType())))
    def cuts(orders: pd.Series, late: pd.Series) -> pd.Series:
        return pd.Series([steady_stretches(n.tolist(), x.tolist(), threshold) for n, x in zip(orders, late)])

    stretch = (history.withColumn("cut", F.explode(cuts("days.n", "days.late")))
               .withColumn("part", F.slice("days", F.col("cut")[0] + 1, F.col("cut")[1] - F.col("cut")[0] + 1)))

    def total(field: str):
        return F.aggregate("part", F.lit(0).cast("long"), lambda s, d: s + d[field])

    return (stretch.select("seller_id", F.col("part")[0]["day"].alias("first_date"), F.element_at("part", -1)["day"].alias("last_date"),
                           total("n").alias("delivered_orders"), total("late").alias("late_orders"))
            .withColumn("late_delivery_rate_percent", percent2(F.col("late_orders"), F.col("delivered_orders"))))
