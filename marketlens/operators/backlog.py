"""Orders still under way: the backlog at each day's end, and delivery times that count them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import is_delivered, parse_time
from marketlens.operators.facts import DELIVERED_AT, ESTIMATE, PURCHASE, distinct_orders
from marketlens.operators.sql_common import PRELUDE, ts
from marketlens.sources.tables import Tables

HANDED_OVER = "order_delivered_carrier_date"


def tracked_orders(t: Tables) -> DataFrame:
    """Orders whose course is known, by date: bought, delivered (null while under way), handed_over and promised.

    Left out are orders of unknown customers or without a purchase time,
    canceled and unavailable ones, and delivered ones without a delivery time.
    last_day is the latest purchase or delivery among all of them.
    """
    orders = distinct_orders(t, "customer_id", "order_status", PURCHASE, HANDED_OVER, DELIVERED_AT, ESTIMATE,
                             where=~F.lower("order_status").isin("canceled", "unavailable"))
    dated = (orders.select("order_id", "customer_id", is_delivered().alias("arrived"), F.to_date(parse_time(PURCHASE)).alias("bought"),
                           F.when(is_delivered(), F.to_date(parse_time(DELIVERED_AT))).alias("delivered"),
                           F.to_date(parse_time(HANDED_OVER)).alias("handed_over"), F.to_date(parse_time(ESTIMATE)).alias("promised"))
             .where("bought is not null and (not arrived or delivered is not null)")
             .join(t.shoppers.select("customer_id", "customer_state").distinct(), "customer_id"))
    last = dated.agg(F.max(F.greatest("bought", "delivered")).alias("last_day"))
    return dated.join(last, F.lit(True))


def delivery_time_curve(t: Tables) -> DataFrame:
    """Share of parcels arrived after each number of days per customer state, orders under way included.

    The product-limit estimate: an order under way tells that it took at
    least its days so far. Orders delivered before their purchase date are
    left out. Windows run over a state's distinct numbers of days.
    """
    orders = tracked_orders(t).where("delivered is null or delivered >= bought")
    days = F.datediff(F.coalesce("delivered", "last_day"), "bought")
    per_day = (orders.groupBy("customer_state", days.alias("days"))
               .agg(F.count("*").alias("n"), F.count_if("arrived").alias("arrived")))
    at_least = Window.partitionBy("customer_state").orderBy(F.desc("days"))
    up_to = Window.partitionBy("customer_state").orderBy("days")
    return (per_day.withColumn("at_risk", F.sum("n").over(at_least)).where("arrived > 0")
            .select("customer_state", "days", "at_risk", "arrived",
                    (1 - F.product(1 - F.col("arrived") / F.col("at_risk")).over(up_to)).alias("arrived_share"))
            .orderBy("customer_state", "days"))


def daily_order_backlog(t: Tables) -> DataFrame:
    """Open, in-transit and overdue orders at the end of each day per customer state.

    An order is open from its purchase date to the day before its delivery,
    or to the last day. It adds 1 on the day a count starts to hold it and
    takes 1 off on the day after, so an order is a few rows however long it
    stays open, and running sums per state run over days.
    """
    orders = (tracked_orders(t).withColumn("until", F.coalesce("delivered", F.date_add("last_day", 1)))
              .where("bought < until"))

    def changes(name: str, start) -> list:
        """The change of one count: +1 on `start`, -1 on the day the order is no longer open."""
        counts = ("open", "handed", "late")
        begins = start.isNotNull() & (start < F.col("until"))
        return [F.when(begins, F.struct(day.alias("day"), *[F.lit(step if c == name else 0).alias(c) for c in counts]))
                for day, step in ((F.greatest(start, F.col("bought")), 1), (F.col("until"), -1))]

    steps = reduce(list.__add__, [changes("open", F.col("bought")), changes("handed", F.col("handed_over")), changes("late", F.col("promised"))])
    daily = (orders.select("customer_state", "last_day", F.explode(F.array_compact(F.array(*steps))).alias("c"))
             .groupBy("customer_state", "c.day").agg(*[F.sum(f"c.{c}").alias(c) for c in ("open", "handed", "late")],
                                                     F.max("last_day").alias("last_day")))
    by_day = Window.partitionBy("customer_state").orderBy("day")
    so_far = daily.select("customer_state", "day", *[F.sum(c).over(by_day).alias(c) for c in ("open", "handed", "late")],
                          F.date_sub(F.coalesce(F.lead("day").over(by_day), F.date_add("last_day", 1)), 1).alias("to"))
    return (so_far.where("open > 0 and day <= to").select("customer_state", F.explode(F.sequence("day", "to")).alias("day"), "open", "handed", "late")
            .select("day", "customer_state", F.col("open").alias("open_orders"), (F.col("open") - F.col("handed")).alias("awaiting_handover"),
                    F.col("handed").alias("in_transit"), F.col("late").alias("overdue"))
            .orderBy("day", "customer_state"))


_TRACKED_SQL = PRELUDE + f""",
d AS (
  SELECT f.order_id, customer_state, delivered AS arrived, CAST(purchase_time AS DATE) AS bought,
         CASE WHEN delivered THEN CAST(delivery_time AS DATE) END AS came,
         CAST({ts('order_delivered_carrier_date')} AS DATE) AS handed, CAST(estimate_time AS DATE) AS promised
  FROM f JOIN (SELECT DISTINCT * FROM shoppers) USING (customer_id)
  WHERE purchase_time IS NOT NULL AND lower(order_status) NOT IN ('canceled', 'unavailable')
    AND NOT (delivered AND delivery_time IS NULL)
),
l AS (SELECT max(greatest(bought, came)) AS last_day FROM d)
"""
DELIVERY_TIME_CURVE_SQL = _TRACKED_SQL + """,
n AS (SELECT customer_state, arrived, CAST(date_diff('day', bought, coalesce(came, last_day)) AS INTEGER) AS days
      FROM d, l WHERE came IS NULL OR came >= bought),
r AS (SELECT a.customer_state, a.days, count(*) AS at_risk, count(*) FILTER (n.arrived AND n.days = a.days) AS arrived
      FROM (SELECT DISTINCT customer_state, days FROM n WHERE arrived) a JOIN n
        ON n.customer_state = a.customer_state AND n.days >= a.days GROUP BY ALL)
SELECT customer_state, days, at_risk, arrived,
       1 - product(1 - arrived / at_risk) OVER (PARTITION BY customer_state ORDER BY days) FROM r
"""
DAILY_ORDER_BACKLOG_SQL = _TRACKED_SQL + """,
days AS (SELECT CAST(unnest(generate_series(min(bought), max(last_day), INTERVAL 1 DAY)) AS DATE) AS day FROM d, l)
SELECT day, customer_state, count(*), count(*) FILTER (handed IS NULL OR handed > day), count(*) FILTER (handed <= day),
       count(*) FILTER (promised <= day)
FROM days JOIN d ON day >= bought AND (came IS NULL OR day < came) GROUP BY ALL
"""
