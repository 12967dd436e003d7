"""Delivery reports over eligible orders: time to deliver and late rate.

An eligible order is delivered and has purchase, delivery and estimate
texts. Its facts (month, delivery_days, is_late) are derived once per
order, before any join multiplies rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import div_round2, mean2, parse_time, percent2, ratio2
from marketlens.operators.facts import (
    delivery_aggs,
    delivery_columns,
    distinct_items,
    eligible_orders,
    product_categories,
)
from marketlens.operators.sql_common import PRELUDE, delivery_measures, r2, ts
from marketlens.sources.tables import Tables


def _with_state(t: Tables, orders: DataFrame) -> DataFrame:
    return orders.join(t.shoppers.select("customer_id", "customer_state"), "customer_id")


# --- monthly_delivery ------------------------------------------------------

def monthly_delivery(t: Tables) -> DataFrame:
    return (eligible_orders(t).groupBy("order_month").agg(*delivery_aggs())
            .select("order_month", *delivery_columns())
            .orderBy(F.col("order_month").asc_nulls_first()))


MONTHLY_DELIVERY_SQL = PRELUDE + f"""
SELECT order_month, {delivery_measures()} FROM e GROUP BY order_month
"""


# --- state_delivery / high_volume_state_delivery ---------------------------

def state_delivery(t: Tables, min_orders: int = 0) -> DataFrame:
    """Delivery measures per customer state; keep states with at least min_orders."""
    per_state = (_with_state(t, eligible_orders(t)).groupBy("customer_state")
                 .agg(*delivery_aggs())
                 .select("customer_state", *delivery_columns()))
    if min_orders > 0:
        per_state = per_state.filter(F.col("delivered_orders") >= min_orders)
    return per_state.orderBy(F.desc("late_delivery_rate_percent"), "customer_state")


def high_volume_state_delivery(t: Tables, min_orders: int = 1000) -> DataFrame:
    return state_delivery(t, min_orders=min_orders)


STATE_DELIVERY_SQL = PRELUDE + f"""
SELECT c.customer_state, {delivery_measures()}
FROM e JOIN shoppers c USING (customer_id) GROUP BY c.customer_state
"""

HIGH_VOLUME_STATE_DELIVERY_SQL = PRELUDE + f"""
SELECT c.customer_state, {delivery_measures()}
FROM e JOIN shoppers c USING (customer_id) GROUP BY c.customer_state
HAVING count(*) >= 1000
"""


# --- seller_delivery -------------------------------------------------------

def seller_orders(t: Tables) -> DataFrame:
    """Distinct (seller_id, eligible order) pairs with the order's delivery facts.

    Items arrive partitioned on order_id, which also clusters the pairs,
    so the de-duplication needs no exchange of its own.
    """
    return (distinct_items(t, "seller_id").join(eligible_orders(t), "order_id")
            .select("seller_id", "order_id", "customer_id", "delivery_days", "is_late")
            .dropDuplicates(["seller_id", "order_id"]))


def seller_delivery(t: Tables, min_orders: int = 100, limit: int = 15) -> DataFrame:
    per_seller = seller_orders(t).groupBy("seller_id").agg(*delivery_aggs())
    return (per_seller.join(t.merchants.select("seller_id", "seller_state"), "seller_id")
            .select("seller_id", "seller_state", *delivery_columns())
            .filter(F.col("delivered_orders") >= min_orders)
            .orderBy(F.desc("late_delivery_rate_percent"), "seller_id")
            .limit(limit))


SELLER_DELIVERY_SQL = PRELUDE + f"""
, so AS (SELECT DISTINCT i.seller_id, e.order_id, e.delivery_days, e.is_late FROM e JOIN i USING (order_id))
SELECT seller_id, s.seller_state, {delivery_measures()}
FROM so JOIN merchants s USING (seller_id)
GROUP BY seller_id, s.seller_state
HAVING count(*) >= 100
ORDER BY late_delivery_rate_percent DESC, seller_id
LIMIT 15
"""


# --- category_delivery -----------------------------------------------------

def category_orders(t: Tables) -> DataFrame:
    """Distinct (order, product_category) pairs of eligible orders with known products."""
    return (distinct_items(t, "product_id").join(eligible_orders(t), "order_id")
            .join(product_categories(t), "product_id")
            .select("product_category", "order_id", "delivery_days", "is_late")
            .dropDuplicates(["order_id", "product_category"]))


def category_delivery(t: Tables, min_orders: int = 500, limit: int = 15) -> DataFrame:
    return (category_orders(t).groupBy("product_category").agg(*delivery_aggs())
            .select("product_category", *delivery_columns())
            .filter(F.col("delivered_orders") >= min_orders)
            .orderBy(F.desc("late_delivery_rate_percent"), "product_category")
            .limit(limit))


CATEGORY_DELIVERY_SQL = PRELUDE + f"""
, co AS (SELECT DISTINCT cat.product_category, e.order_id, e.delivery_days, e.is_late
         FROM e JOIN i USING (order_id) JOIN cat USING (product_id))
SELECT product_category, {delivery_measures()}
FROM co GROUP BY product_category
HAVING count(*) >= 500
ORDER BY late_delivery_rate_percent DESC, product_category
LIMIT 15
"""


# --- delivery_lane_matrix --------------------------------------------------

def delivery_lane_matrix(t: Tables) -> DataFrame:
    """Delivery measures per (seller_state, customer_state) lane.

    Pairs are first reduced to distinct (seller_state, order) with the
    small seller lookup, then the customer state is attached per order.
    """
    sellers = t.merchants.select("seller_id", "seller_state")
    lanes = (seller_orders(t).join(sellers, "seller_id")
             .select("seller_state", "order_id", "customer_id", "delivery_days", "is_late")
             .dropDuplicates(["seller_state", "order_id"]))
    return (_with_state(t, lanes)
            .groupBy("seller_state", "customer_state").agg(*delivery_aggs())
            .select("seller_state", "customer_state", *delivery_columns())
            .orderBy("seller_state", "customer_state"))


DELIVERY_LANE_MATRIX_SQL = PRELUDE + f"""
, lanes AS (SELECT DISTINCT s.seller_state, c.customer_state, e.order_id, e.delivery_days, e.is_late
            FROM e JOIN i USING (order_id) JOIN merchants s ON s.seller_id = i.seller_id
                   JOIN shoppers c ON c.customer_id = e.customer_id)
SELECT seller_state, customer_state, {delivery_measures()}
FROM lanes GROUP BY seller_state, customer_state
"""


# --- state_month_delivery --------------------------------------------------

def state_month_delivery(t: Tables) -> DataFrame:
    return (_with_state(t, eligible_orders(t))
            .groupBy("customer_state", "order_month").agg(*delivery_aggs())
            .select("customer_state", "order_month", *delivery_columns())
            .orderBy("customer_state", F.col("order_month").asc_nulls_first()))


STATE_MONTH_DELIVERY_SQL = PRELUDE + f"""
SELECT c.customer_state, order_month, {delivery_measures()}
FROM e JOIN shoppers c USING (customer_id) GROUP BY c.customer_state, order_month
"""


# --- late_rate_vs_national_by_state ----------------------------------------

def late_rate_vs_national_by_state(t: Tables) -> DataFrame:
    """Each state's late rate beside the national rate over the same orders.

    The national figures come from a window over the per-state rows (a few
    dozen), not from a second pass over the orders.
    """
    per_state = (_with_state(t, eligible_orders(t)).groupBy("customer_state")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("is_late").alias("late")))
    everywhere = Window.partitionBy()
    with_nat = (per_state
                .withColumn("nat_n", F.sum("n").over(everywhere))
                .withColumn("nat_late", F.sum("late").over(everywhere)))
    return (with_nat.select(
        "customer_state",
        F.col("n").cast("long").alias("delivered_orders"),
        percent2(F.col("late"), F.col("n")).alias("late_delivery_rate_percent"),
        percent2(F.col("nat_late"), F.col("nat_n")).alias("national_late_rate_percent"),
        ratio2(F.col("late"), F.col("n"), F.col("nat_late"), F.col("nat_n")).alias("late_rate_vs_national"))
        .orderBy(F.desc("late_delivery_rate_percent"), "customer_state"))


LATE_RATE_VS_NATIONAL_BY_STATE_SQL = PRELUDE + f"""
, s AS (SELECT c.customer_state, count(*) AS n, sum(is_late) AS late
        FROM e JOIN shoppers c USING (customer_id) GROUP BY c.customer_state),
nat AS (SELECT sum(n) AS nn, sum(late) AS nl FROM s)
SELECT customer_state, n AS delivered_orders,
       {r2('100 * late', 'n')} AS late_delivery_rate_percent,
       {r2('100 * nl', 'nn')} AS national_late_rate_percent,
       {r2('late * nn', 'n * nl')} AS late_rate_vs_national
FROM s, nat
"""


# --- delivery_delay_histogram ----------------------------------------------

def delivery_delay_histogram(t: Tables) -> DataFrame:
    orders = eligible_orders(t).filter(
        F.col("delivery_time").isNotNull() & F.col("estimate_time").isNotNull())
    delay = F.datediff(F.to_date("delivery_time"), F.to_date("estimate_time"))
    return (orders.groupBy(delay.alias("delay_days"))
            .agg(F.count(F.lit(1)).cast("long").alias("orders"),
                 F.sum("is_late").cast("long").alias("late_orders"))
            .orderBy("delay_days"))


DELIVERY_DELAY_HISTOGRAM_SQL = PRELUDE + """
SELECT CAST(date_diff('day', CAST(estimate_time AS DATE), CAST(delivery_time AS DATE)) AS INTEGER) AS delay_days,
       count(*) AS orders, sum(is_late) AS late_orders
FROM e WHERE delivery_time IS NOT NULL AND estimate_time IS NOT NULL
GROUP BY 1
"""


# --- negative_delivery_orders ----------------------------------------------

def negative_delivery_orders(t: Tables) -> DataFrame:
    return (eligible_orders(t)
            .filter(F.col("delivery_time") < F.col("purchase_time"))
            .select("order_id", "purchase_time", "delivery_time",
                    F.col("delivery_days").cast("int").alias("delivery_days")))


NEGATIVE_DELIVERY_ORDERS_SQL = PRELUDE + """
SELECT order_id, purchase_time, delivery_time, delivery_days
FROM e WHERE delivery_time < purchase_time
"""


# --- daily_delivery_rolling ------------------------------------------------

def daily_delivery_rolling(t: Tables) -> DataFrame:
    """Per delivery date, with a trailing 7-day window (d-6 .. d) of late rate and days.

    Orders are reduced to one row per date first; the window then runs over
    dates only. The range frame uses day numbers, so missing dates simply
    fall outside it.
    """
    per_day = (eligible_orders(t).filter(F.col("delivery_time").isNotNull())
               .groupBy(F.to_date("delivery_time").alias("delivery_date"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("is_late").alias("late"),
                    F.sum("delivery_days").alias("days"), F.count("delivery_days").alias("days_n")))
    day_no = F.datediff(F.col("delivery_date"), F.lit("1970-01-01").cast("date"))
    trailing = Window.orderBy(day_no).rangeBetween(-6, 0)
    return (per_day.select(
        "delivery_date",
        F.col("n").cast("long").alias("delivered_orders"),
        F.col("late").cast("long").alias("late_orders"),
        percent2(F.sum("late").over(trailing), F.sum("n").over(trailing)).alias("rolling_late_rate_percent"),
        mean2(F.sum("days").over(trailing), F.sum("days_n").over(trailing)).alias("rolling_avg_delivery_days"))
        .orderBy("delivery_date"))


DAILY_DELIVERY_ROLLING_SQL = PRELUDE + f"""
, d AS (SELECT CAST(delivery_time AS DATE) AS delivery_date, count(*) AS n, sum(is_late) AS late,
               sum(delivery_days) AS days, count(delivery_days) AS days_n
        FROM e WHERE delivery_time IS NOT NULL GROUP BY 1)
SELECT a.delivery_date, a.n AS delivered_orders, a.late AS late_orders,
       {r2('100 * sum(b.late)', 'sum(b.n)')} AS rolling_late_rate_percent,
       {r2('sum(b.days)', 'sum(b.days_n)')} AS rolling_avg_delivery_days
FROM d a JOIN d b ON b.delivery_date BETWEEN a.delivery_date - 6 AND a.delivery_date
GROUP BY a.delivery_date, a.n, a.late
"""


# --- category_price_bands --------------------------------------------------

# Lower edges of the item price bands, in the currency of `price`.
PRICE_BAND_EDGES = (50, 100, 200, 500)


def price_band_floor(price: Column, edges: tuple[int, ...] = PRICE_BAND_EDGES) -> Column:
    """The lower edge of a price's band: the largest edge at or below it, 0 below the first; null if unknown."""
    floor = F.lit(0)
    for edge in sorted(edges):
        floor = F.when(price >= edge, F.lit(edge)).otherwise(floor)
    return F.when(price.isNotNull(), floor)


def price_band_label(floor: Column, edges: tuple[int, ...] = PRICE_BAND_EDGES) -> Column:
    """'lo-hi' for a closed-open band, 'lo+' for the top one, 'unknown' for a null price."""
    bounds = (0, *sorted(edges))
    label = F.lit("unknown")
    for lo, hi in zip(bounds, (*bounds[1:], None)):
        label = F.when(floor == lo, F.lit(f"{lo}+" if hi is None else f"{lo}-{hi}")).otherwise(label)
    return label


def category_price_bands(t: Tables, edges: tuple[int, ...] = PRICE_BAND_EDGES) -> DataFrame:
    """Delivery measures per category and item price band, to see whether costly items ship slower.

    The grain is the distinct (order, category, band): an order with two
    items of one category in one band counts once there, and once in each
    band its items of that category fall in.
    """
    items = distinct_items(t, "product_id", "price").join(eligible_orders(t), "order_id")
    rows = (items.join(product_categories(t), "product_id")
            .select("product_category", "order_id", "delivery_days", "is_late",
                    price_band_floor(F.col("price"), edges).alias("band_floor"))
            .dropDuplicates(["order_id", "product_category", "band_floor"]))
    return (rows.groupBy("product_category", "band_floor").agg(*delivery_aggs())
            .select("product_category", price_band_label(F.col("band_floor"), edges).alias("price_band"),
                    F.col("band_floor").cast("int").alias("band_floor"), *delivery_columns())
            .orderBy("product_category", F.asc_nulls_last("band_floor")))


def _band_sql(edges: tuple[int, ...] = PRICE_BAND_EDGES) -> tuple[str, str]:
    bounds = (0, *sorted(edges))
    floor = " ".join(f"WHEN price >= {e} THEN {e}" for e in reversed(bounds[1:]))
    labels = " ".join(f"WHEN band_floor = {lo} THEN '{lo}-{hi}'" for lo, hi in zip(bounds, bounds[1:]))
    return (f"CASE WHEN price IS NULL THEN NULL {floor} ELSE 0 END",
            f"CASE WHEN band_floor IS NULL THEN 'unknown' WHEN band_floor = {bounds[-1]} "
            f"THEN '{bounds[-1]}+' {labels} END")


CATEGORY_PRICE_BANDS_SQL = PRELUDE + f"""
, cb AS (SELECT DISTINCT cat.product_category, e.order_id, e.delivery_days, e.is_late,
                {_band_sql()[0]} AS band_floor
         FROM e JOIN i USING (order_id) JOIN cat USING (product_id))
SELECT product_category, {_band_sql()[1]} AS price_band, band_floor, {delivery_measures()}
FROM cb GROUP BY product_category, band_floor
ORDER BY product_category, band_floor NULLS LAST
"""


# --- seller_on_time_streak -------------------------------------------------

def seller_on_time_streak(t: Tables) -> DataFrame:
    """Longest and current run of consecutive on-time deliveries per seller, to reward reliable sellers.

    A seller's deliveries are the distinct (seller, order) pairs of eligible
    orders whose delivery time can be read, in order of delivery time (ties
    by order id); a run ends at a late delivery. The current run is the one
    at the end of the history.

    A window over a seller's whole history would put a seller holding a
    large share of the orders in one task. Runs are measured per (seller,
    delivery day) segment instead, by a window partitioned on both; each
    segment reduces to its size, lateness and leading, trailing and longest
    inner run, and the segments, at most one per seller and calendar day,
    are joined up in day order: a run crossing days is the trailing run of a
    segment with a late delivery, the all-on-time segments after it, and the
    leading run of the next segment with a late delivery.
    """
    pairs = (distinct_items(t, "seller_id").join(eligible_orders(t), "order_id")
             .filter(F.col("delivery_time").isNotNull())
             .select("seller_id", "order_id", "delivery_time", "is_late")
             .dropDuplicates(["seller_id", "order_id"])
             .withColumn("day", F.to_date("delivery_time")))
    seg_key = ["seller_id", "day"]
    in_day = Window.partitionBy(*seg_key).orderBy("delivery_time", "order_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    whole_day = Window.partitionBy(*seg_key)
    marked = pairs.select("*", F.sum("is_late").over(in_day).alias("lates_so_far"),
                          F.count(F.lit(1)).over(whole_day).alias("n"),
                          F.sum("is_late").over(whole_day).alias("lates"))
    # Island k of a segment: the k-th late delivery and the on-time ones after it.
    islands = (marked.groupBy(*seg_key, "n", "lates", "lates_so_far")
               .agg(F.count_if(F.col("is_late") == 0).alias("run")))
    segments = (islands.groupBy(*seg_key, "n", "lates")
                .agg(F.max("run").alias("inner"),
                     F.coalesce(F.max(F.when(F.col("lates_so_far") == 0, F.col("run"))), F.lit(0)).alias("leading"),
                     F.coalesce(F.max(F.when(F.col("lates_so_far") == F.col("lates"), F.col("run"))),
                                F.lit(0)).alias("trailing"))
                .withColumn("breaks", F.col("lates") > 0))
    # Group g holds the g-th segment with a late delivery and the all-on-time segments after it.
    by_day = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding,
                                                                         Window.currentRow)
    grouped = segments.withColumn("g", F.sum(F.col("breaks").cast("int")).over(by_day))
    groups = grouped.groupBy("seller_id", "g").agg(
        (F.coalesce(F.max(F.when(F.col("breaks"), F.col("trailing"))), F.lit(0))
         + F.coalesce(F.sum(F.when(~F.col("breaks"), F.col("n"))), F.lit(0))).alias("tail"),
        F.max(F.when(F.col("breaks"), F.col("leading"))).alias("opening"),
        F.max(F.when(F.col("breaks"), F.col("inner"))).alias("inner"),
        F.sum("n").alias("n"), F.sum("lates").alias("lates"))
    by_group = Window.partitionBy("seller_id").orderBy("g")
    spans = groups.withColumn("span", F.col("tail") + F.coalesce(F.lead("opening").over(by_group), F.lit(0)))
    last_g = F.max("g").over(Window.partitionBy("seller_id"))
    per_seller = (spans.withColumn("is_last", F.col("g") == last_g)
                  .groupBy("seller_id").agg(
                      F.sum("n").cast("long").alias("delivered_orders"),
                      F.sum("lates").cast("long").alias("late_orders"),
                      F.greatest(F.max("span"), F.coalesce(F.max("inner"), F.lit(0))).cast("long")
                      .alias("longest_on_time_streak"),
                      F.max(F.when(F.col("is_last"), F.col("tail"))).cast("long").alias("current_on_time_streak")))
    return (per_seller.join(t.merchants.select("seller_id", "seller_state"), "seller_id")
            .select("seller_id", "seller_state", "delivered_orders", "late_orders",
                    "longest_on_time_streak", "current_on_time_streak")
            .orderBy(F.desc("longest_on_time_streak"), "seller_id"))


SELLER_ON_TIME_STREAK_SQL = PRELUDE + """
, so AS (SELECT DISTINCT i.seller_id, e.order_id, e.delivery_time, e.is_late
         FROM e JOIN i USING (order_id) WHERE e.delivery_time IS NOT NULL),
m AS (SELECT *, sum(is_late) OVER (PARTITION BY seller_id ORDER BY delivery_time, order_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS island,
             sum(is_late) OVER (PARTITION BY seller_id) AS all_late
      FROM so),
r AS (SELECT seller_id, island, all_late, count(*) AS run FROM m WHERE is_late = 0
      GROUP BY seller_id, island, all_late),
best AS (SELECT seller_id, max(run) AS longest, max(CASE WHEN island = all_late THEN run END) AS cur
         FROM r GROUP BY seller_id),
per AS (SELECT seller_id, count(*) AS delivered_orders, sum(is_late) AS late_orders FROM so GROUP BY seller_id)
SELECT per.seller_id, s.seller_state, delivered_orders, late_orders,
       coalesce(longest, 0) AS longest_on_time_streak, coalesce(cur, 0) AS current_on_time_streak
FROM per JOIN merchants s USING (seller_id) LEFT JOIN best USING (seller_id)
"""


# --- late_delivery_causes --------------------------------------------------

def late_delivery_causes(t: Tables) -> DataFrame:
    """Late orders per customer state by cause: a seller who shipped after a limit, or the carrier.

    The cause is unknown if the hand-over to the carrier has no time or no
    item has a shipping limit. Only late orders reach the joins.
    """
    late = (_with_state(t, eligible_orders(t, "order_delivered_carrier_date").where("is_late = 1"))
            .withColumn("carrier_time", parse_time("order_delivered_carrier_date")))
    limits = t.order_lines.groupBy("order_id").agg(F.min(parse_time("shipping_limit_date")).alias("first_limit"))
    seller_late = F.col("carrier_time") > F.col("first_limit")  # null if either is unknown
    handover = F.datediff(F.to_date("carrier_time"), F.to_date("purchase_time"))
    transit = F.datediff(F.to_date("delivery_time"), F.to_date("carrier_time"))
    return (late.join(limits, "order_id", "left").groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("late_orders"),
                 F.count_if(seller_late).alias("seller_caused"),
                 F.count_if(~seller_late).alias("carrier_caused"),
                 F.count_if(seller_late.isNull()).alias("unknown_cause"),
                 mean2(F.sum(handover), F.count(handover)).alias("avg_handover_days"),
                 mean2(F.sum(transit), F.count(transit)).alias("avg_transit_days"))
            .orderBy(F.desc("late_orders"), "customer_state"))


LATE_DELIVERY_CAUSES_SQL = PRELUDE + f""",
late AS (
  SELECT c.customer_state, {ts('e.order_delivered_carrier_date')} AS carrier_time, purchase_time, delivery_time,
         (SELECT min({ts('i.shipping_limit_date')}) FROM i WHERE i.order_id = e.order_id) AS first_limit
  FROM e JOIN shoppers c USING (customer_id) WHERE is_late = 1
),
d AS (
  SELECT *, date_diff('day', CAST(purchase_time AS DATE), CAST(carrier_time AS DATE)) AS handover,
         date_diff('day', CAST(carrier_time AS DATE), CAST(delivery_time AS DATE)) AS transit
  FROM late
)
SELECT customer_state, count(*), count(*) FILTER (carrier_time > first_limit),
       count(*) FILTER (carrier_time <= first_limit),
       count(*) FILTER (carrier_time IS NULL OR first_limit IS NULL),
       {r2('sum(handover)', 'count(handover)')}, {r2('sum(transit)', 'count(transit)')}
FROM d GROUP BY customer_state
"""
