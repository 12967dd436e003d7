"""Customer reports. A person is a `customer_unique_id`; each order has its own
`customer_id`, which the shoppers table maps to the person.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import is_delivered, is_eligible, money, money_mean2, percent2
from marketlens.operators.facts import (
    DELIVERED_AT,
    ESTIMATE,
    PURCHASE,
    all_orders,
    delivered_orders,
    distinct_orders,
    with_order_times,
)
from marketlens.operators.ranking import rank_before, tile_score
from marketlens.operators.revenue import order_item_totals
from marketlens.operators.sql_common import PRELUDE, money as sql_money, r2
from marketlens.session import work_dir
from marketlens.sources.tables import Tables


def _people(t: Tables, *columns: str) -> DataFrame:
    return t.shoppers.select("customer_id", "customer_unique_id", *columns)


def person_orders(t: Tables, *columns: str) -> DataFrame:
    """Distinct delivered orders of known customers with their person."""
    return delivered_orders(t).join(_people(t, *columns), "customer_id")


# --- customer_repeat_purchase ----------------------------------------------

def customer_repeat_purchase(t: Tables) -> DataFrame:
    per_person = person_orders(t).groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("k"))
    return (per_person.groupBy(F.col("k").cast("long").alias("orders_per_person"))
            .agg(F.count(F.lit(1)).cast("long").alias("people"))
            .select("orders_per_person", "people",
                    (F.col("people") * F.col("orders_per_person")).cast("long").alias("orders"))
            .orderBy("orders_per_person"))


CUSTOMER_REPEAT_PURCHASE_SQL = PRELUDE + """
, pp AS (SELECT c.customer_unique_id, count(DISTINCT f.order_id) AS k
         FROM f JOIN shoppers c USING (customer_id) WHERE f.delivered GROUP BY 1)
SELECT k AS orders_per_person, count(*) AS people, count(*) * k AS orders FROM pp GROUP BY k
"""


# --- customer_lifetime_value -----------------------------------------------

def customer_lifetime_value(t: Tables) -> DataFrame:
    """Per person: delivered orders, spend, first and last purchase, state of the latest order.

    The latest order's state is picked with an aggregate (the minimum of
    (-purchase key, state)), which combines map-side, so a person with very
    many orders is never gathered in one place.
    """
    orders = person_orders(t, "customer_state").join(
        order_item_totals(t).select("order_id", "revenue"), "order_id", "left")
    # Sortable wall-clock key; orders without a parsed time sort after all others.
    key = F.coalesce(-F.date_format("purchase_time", "yyyyMMddHHmmss").cast("long"),
                     F.lit(2 ** 62).cast("long"))
    latest = F.min(F.struct(key.alias("k"), F.col("customer_state").alias("s")))
    return (orders.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("revenue").alias("rev"),
        F.min("purchase_time").alias("first_purchase"),
        F.max("purchase_time").alias("last_purchase"),
        latest.alias("latest"))
        .select("customer_unique_id", F.col("orders").cast("long").alias("orders"),
                money(F.coalesce(F.col("rev"), F.lit(0))).alias("revenue"),
                "first_purchase", "last_purchase", F.col("latest.s").alias("customer_state")))


CUSTOMER_LIFETIME_VALUE_SQL = PRELUDE + f"""
, rev AS (SELECT order_id, sum(price + freight_value) AS r FROM i GROUP BY order_id),
po AS (SELECT c.customer_unique_id, c.customer_state, f.order_id, f.purchase_time, rev.r
       FROM f JOIN shoppers c USING (customer_id) LEFT JOIN rev USING (order_id) WHERE f.delivered),
lt AS (SELECT customer_unique_id, customer_state FROM (
         SELECT customer_unique_id, customer_state,
                row_number() OVER (PARTITION BY customer_unique_id ORDER BY purchase_time DESC NULLS LAST, customer_state) AS rn
         FROM po) WHERE rn = 1)
SELECT customer_unique_id, count(*) AS orders, {sql_money('coalesce(sum(r), 0)')} AS revenue,
       min(purchase_time) AS first_purchase, max(purchase_time) AS last_purchase, lt.customer_state
FROM po JOIN lt USING (customer_unique_id)
GROUP BY customer_unique_id, lt.customer_state
"""


# --- monthly_cohort_retention ----------------------------------------------

def monthly_cohort_retention(t: Tables) -> DataFrame:
    """People per (first-purchase month, months since) over orders of every status."""
    months = (all_orders(t).filter(F.col("purchase_time").isNotNull())
              .join(_people(t), "customer_id")
              .select("customer_unique_id", "order_month")
              .distinct())
    cohorts = months.groupBy("customer_unique_id").agg(F.min("order_month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))

    def idx(c: str):
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

    active = (months.join(cohorts, "customer_unique_id")
              .groupBy("cohort_month", (idx("order_month") - idx("cohort_month")).cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("people")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", F.col("people").cast("long").alias("people"),
                    F.col("cohort_size").cast("long").alias("cohort_size"))
            .orderBy("cohort_month", "months_since"))


MONTHLY_COHORT_RETENTION_SQL = PRELUDE + """
, pm AS (SELECT DISTINCT c.customer_unique_id, f.order_month
         FROM f JOIN shoppers c USING (customer_id) WHERE f.purchase_time IS NOT NULL),
co AS (SELECT customer_unique_id, min(order_month) AS cohort_month FROM pm GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT co.cohort_month,
       CAST((CAST(substr(pm.order_month,1,4) AS INTEGER)*12 + CAST(substr(pm.order_month,6,2) AS INTEGER))
          - (CAST(substr(co.cohort_month,1,4) AS INTEGER)*12 + CAST(substr(co.cohort_month,6,2) AS INTEGER)) AS INTEGER) AS months_since,
       count(*) AS people, any_value(sz.cohort_size) AS cohort_size
FROM pm JOIN co USING (customer_unique_id) JOIN sz ON sz.cohort_month = co.cohort_month
GROUP BY 1, 2
"""


# --- rfm_segments ----------------------------------------------------------

def rfm_segments(t: Tables) -> DataFrame:
    """Recency, frequency and spend scores (1 to 5, 5 best) for every buying person.

    Scores are quintiles of exact ranks (ties share the lowest rank). Ranks
    are computed from counts over distinct values (`ranking.rank_before`),
    so no single task sorts the whole population.
    """
    orders = (person_orders(t).filter(F.col("purchase_time").isNotNull())
              .join(order_item_totals(t).select("order_id", "revenue"), "order_id", "left"))
    per = orders.groupBy("customer_unique_id").agg(
        F.max(F.to_date("purchase_time")).alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("revenue").alias("rev"))
    # One scalar: the latest purchase date over all these orders.
    latest = orders.agg(F.max(F.to_date("purchase_time"))).first()[0]
    per = (per.select("customer_unique_id",
                   F.datediff(F.lit(latest), "last_date").cast("int").alias("recency_days"),
                   F.col("frequency").cast("long").alias("frequency"),
                   money(F.coalesce(F.col("rev"), F.lit(0))).alias("monetary")))
    # Three ranks read the per-person rows; write them once to the shared
    # checkpoint folder instead of recomputing the order joins each time.
    work_dir(per.sparkSession)
    per = per.checkpoint()
    r = rank_before(per, "recency_days", descending=True).withColumnsRenamed(
        {"_before": "_r", "_group_size": "_n"})
    f = rank_before(r, "frequency").withColumnsRenamed({"_before": "_f"}).drop("_group_size")
    m = rank_before(f, "monetary").withColumnsRenamed({"_before": "_m"}).drop("_group_size")
    return m.select("customer_unique_id", "recency_days", "frequency", "monetary",
                    tile_score(F.col("_r"), F.col("_n")).alias("r_score"),
                    tile_score(F.col("_f"), F.col("_n")).alias("f_score"),
                    tile_score(F.col("_m"), F.col("_n")).alias("m_score"))


RFM_SEGMENTS_SQL = PRELUDE + f"""
, rev AS (SELECT order_id, sum(price + freight_value) AS r FROM i GROUP BY order_id),
po AS (SELECT c.customer_unique_id, f.order_id, f.purchase_time, rev.r
       FROM f JOIN shoppers c USING (customer_id) LEFT JOIN rev USING (order_id)
       WHERE f.delivered AND f.purchase_time IS NOT NULL),
mx AS (SELECT max(CAST(purchase_time AS DATE)) AS d FROM po),
pp AS (SELECT customer_unique_id,
              CAST(date_diff('day', max(CAST(purchase_time AS DATE)), any_value(mx.d)) AS INTEGER) AS recency_days,
              count(*) AS frequency, {sql_money('coalesce(sum(r), 0)')} AS monetary
       FROM po, mx GROUP BY customer_unique_id),
n AS (SELECT count(*) AS n FROM pp)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // n AS INTEGER) AS r_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY frequency) - 1)) // n AS INTEGER) AS f_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY monetary) - 1)) // n AS INTEGER) AS m_score
FROM pp, n
"""


# --- customer_city_orders --------------------------------------------------

@F.pandas_udf(T.StringType())
def city_key(city: pd.Series) -> pd.Series:
    """Trimmed, lower-cased city name with accents removed (NFD, combining marks dropped)."""
    def norm(s):
        if s is None:
            return None
        d = unicodedata.normalize("NFD", s.strip().lower())
        return "".join(ch for ch in d if not unicodedata.combining(ch))
    return city.map(norm)


def customer_city_orders(t: Tables) -> DataFrame:
    """Delivered orders and revenue per (state, city), spelling variants merged.

    Orders are first summed per raw (state, city) spelling with built-ins;
    only those few distinct spellings pass through the Python key function,
    and the merged totals are re-summed. Each order has one customer, so
    order counts add up across spellings.
    """
    orders = (person_orders(t, "customer_state", "customer_city")
              .join(order_item_totals(t).select("order_id", "revenue"), "order_id", "left"))
    raw = orders.groupBy("customer_state", "customer_city").agg(
        F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("rev"))
    return (raw.withColumn("city", city_key("customer_city"))
            .groupBy("customer_state", "city")
            .agg(F.sum("n").cast("long").alias("orders"),
                 money(F.coalesce(F.sum("rev"), F.lit(0))).alias("revenue"))
            .orderBy(F.desc("orders"), "customer_state", "city"))


CUSTOMER_CITY_ORDERS_SQL = PRELUDE + f"""
, rev AS (SELECT order_id, sum(price + freight_value) AS r FROM i GROUP BY order_id)
SELECT c.customer_state, strip_accents(lower(trim(c.customer_city))) AS city,
       count(*) AS orders, {sql_money('coalesce(sum(rev.r), 0)')} AS revenue
FROM f JOIN shoppers c USING (customer_id) LEFT JOIN rev USING (order_id)
WHERE f.delivered GROUP BY 1, 2
"""


# --- repurchase_after_delivery ---------------------------------------------

def repurchase_after_delivery(t: Tables, window_days: int = 180) -> DataFrame:
    """How many people buy again after a first parcel that came late, or on time, per customer state.

    A person takes part if their first order of any status is eligible and
    was delivered window_days or more before the latest purchase. Orders
    bought after that delivery, up to window_days later, count as returning
    if they were delivered.
    """
    raw = with_order_times(distinct_orders(t, "customer_id", "order_status", PURCHASE, DELIVERED_AT, ESTIMATE))
    orders = (raw.where("purchase_time is not null")
              .join(t.shoppers.select("customer_id", "customer_unique_id", "customer_state").distinct(), "customer_id")
              .select("customer_unique_id", "order_id", "purchase_time", "customer_state", "delivery_time", "is_late",
                      is_eligible().alias("eligible"), is_delivered().alias("delivered")))
    latest = raw.agg(F.to_date(F.max("purchase_time")).alias("latest"))
    firsts = (orders.groupBy("customer_unique_id")
              .agg(F.min(F.struct("purchase_time", "order_id", "customer_state", "eligible", "delivery_time", "is_late")).alias("first"))
              .select("customer_unique_id", "first.*").where("eligible and delivery_time is not null").join(latest, F.lit(True))
              .where(F.date_add(F.to_date("delivery_time"), window_days) <= F.col("latest"))
              .select("customer_unique_id", F.col("order_id").alias("first_id"), "customer_state", "delivery_time",
                      F.when(F.col("is_late") == 1, "Late").otherwise("On Time").alias("delivery_status")))
    later = (orders.where("delivered").select("customer_unique_id", "order_id", "purchase_time").join(firsts, "customer_unique_id")
             .where((F.col("order_id") != F.col("first_id")) & (F.col("purchase_time") > F.col("delivery_time"))
                    & (F.to_date("purchase_time") <= F.date_add(F.to_date("delivery_time"), window_days))))
    spent = (later.join(order_item_totals(t).select("order_id", "revenue"), "order_id", "left")
             .groupBy("customer_unique_id").agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")))
    revenue = money(F.coalesce(F.sum("revenue"), F.lit(0)))
    return (firsts.join(spent, "customer_unique_id", "left").groupBy("customer_state", "delivery_status")
            .agg(F.count("*").alias("people"), F.count("revenue").alias("returning_people"),
                 percent2(F.count("revenue"), F.count("*")).alias("returning_percent"), revenue.alias("later_revenue"),
                 money_mean2(revenue, F.count("*")).alias("later_revenue_per_person"))
            .orderBy("customer_state", "delivery_status"))


REPURCHASE_AFTER_DELIVERY_SQL = PRELUDE + f"""
, b AS (SELECT f.*, customer_unique_id AS u, customer_state FROM f JOIN (SELECT DISTINCT * FROM shoppers) USING (customer_id)
        WHERE purchase_time IS NOT NULL),
n AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY u ORDER BY purchase_time, order_id) = 1),
p AS (SELECT * FROM n WHERE eligible AND delivery_time IS NOT NULL
      AND date_diff('day', CAST(delivery_time AS DATE), (SELECT CAST(max(purchase_time) AS DATE) FROM f)) >= 180),
l AS (SELECT p.u, p.order_id, sum((SELECT sum(price + freight_value) FROM i WHERE i.order_id = b.order_id)) AS rev
      FROM p JOIN b ON b.u = p.u AND b.order_id <> p.order_id AND b.delivered AND b.purchase_time > p.delivery_time
        AND date_diff('day', CAST(p.delivery_time AS DATE), CAST(b.purchase_time AS DATE)) <= 180 GROUP BY ALL)
SELECT customer_state, CASE is_late WHEN 1 THEN 'Late' ELSE 'On Time' END AS s, count(*), count(l.u), {r2('100 * count(l.u)', 'count(*)')},
       coalesce(sum(rev), 0), {r2('CAST(100 * coalesce(sum(rev), 0) AS HUGEINT)', '100 * count(*)')}
FROM p LEFT JOIN l ON l.u = p.u GROUP BY ALL
"""
