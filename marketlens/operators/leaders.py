"""Leader boards and scorecards of categories, sellers and products.

Top-k per group uses `row_number() <= k` over a window; Spark plans it
with a partial group limit before the exchange, so each task ships at most
k rows per group instead of the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import line_revenue, mean2, money, percent2
from marketlens.operators.facts import distinct_items, product_categories
from marketlens.operators.ranking import rank_before
from marketlens.operators.revenue import delivered_items
from marketlens.operators.sql_common import PRELUDE, money as sql_money, r2
from marketlens.operators.trends import order_flags
from marketlens.sources.tables import Tables


def _top_per_group(df: DataFrame, group: str, order_cols: list, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order_cols)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


# --- top_categories_per_state ----------------------------------------------

def top_categories_per_state(t: Tables, k: int = 3) -> DataFrame:
    items = (delivered_items(t, "product_id")
             .join(t.shoppers.select("customer_id", "customer_state"), "customer_id")
             .join(product_categories(t), "product_id"))
    per = items.groupBy("customer_state", "product_category").agg(F.sum(line_revenue()).alias("rev"))
    top = _top_per_group(per, "customer_state",
                         [F.col("rev").desc_nulls_last(), F.col("product_category")], k)
    return (top.select("customer_state", F.col("rank").cast("int").alias("rank"), "product_category",
                       money(F.col("rev")).alias("revenue"))
            .orderBy("customer_state", "rank"))


TOP_CATEGORIES_PER_STATE_SQL = PRELUDE + f"""
, per AS (SELECT c.customer_state, cat.product_category, sum(price + freight_value) AS rev
          FROM f JOIN i USING (order_id) JOIN shoppers c ON c.customer_id = f.customer_id
                 JOIN cat ON cat.product_id = i.product_id
          WHERE f.delivered GROUP BY 1, 2),
rk AS (SELECT *, row_number() OVER (PARTITION BY customer_state ORDER BY rev DESC NULLS LAST, product_category) AS rank FROM per)
SELECT customer_state, CAST(rank AS INTEGER) AS rank, product_category, {sql_money('rev')} AS revenue
FROM rk WHERE rank <= 3
"""


# --- top_sellers_per_category ----------------------------------------------

def top_sellers_per_category(t: Tables, k: int = 5) -> DataFrame:
    items = delivered_items(t, "product_id", "seller_id").join(product_categories(t), "product_id")
    per = (items.groupBy("product_category", "seller_id").agg(F.sum(line_revenue()).alias("rev"))
           .join(t.merchants.select("seller_id", "seller_state"), "seller_id"))
    top = _top_per_group(per, "product_category",
                         [F.col("rev").desc_nulls_last(), F.col("seller_id")], k)
    return (top.select("product_category", F.col("rank").cast("int").alias("rank"), "seller_id",
                       "seller_state", money(F.col("rev")).alias("revenue"))
            .orderBy("product_category", "rank"))


TOP_SELLERS_PER_CATEGORY_SQL = PRELUDE + f"""
, per AS (SELECT cat.product_category, i.seller_id, s.seller_state, sum(price + freight_value) AS rev
          FROM f JOIN i USING (order_id) JOIN merchants s ON s.seller_id = i.seller_id
                 JOIN cat ON cat.product_id = i.product_id
          WHERE f.delivered GROUP BY 1, 2, 3),
rk AS (SELECT *, row_number() OVER (PARTITION BY product_category ORDER BY rev DESC NULLS LAST, seller_id) AS rank FROM per)
SELECT product_category, CAST(rank AS INTEGER) AS rank, seller_id, seller_state, {sql_money('rev')} AS revenue
FROM rk WHERE rank <= 5
"""


# --- product_revenue_top ---------------------------------------------------

def product_revenue_top(t: Tables, limit: int = 100) -> DataFrame:
    """Products with the most delivered revenue; the category is looked up for the kept rows only."""
    per = (delivered_items(t, "product_id").groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("items"), F.countDistinct("order_id").alias("orders"),
                F.sum(line_revenue()).alias("rev")))
    top = per.orderBy(F.col("rev").desc_nulls_last(), "product_id").limit(limit)
    return (top.join(product_categories(t), "product_id", "left")
            .select("product_id", F.coalesce("product_category", F.lit("unknown")).alias("product_category"),
                    F.col("items").cast("long").alias("items"), F.col("orders").cast("long").alias("orders"),
                    money(F.col("rev")).alias("revenue"), "rev")
            .orderBy(F.col("rev").desc_nulls_last(), "product_id")
            .drop("rev"))


PRODUCT_REVENUE_TOP_SQL = PRELUDE + f"""
SELECT i.product_id, coalesce(cat.product_category, 'unknown') AS product_category,
       count(*) AS items, count(DISTINCT i.order_id) AS orders, {sql_money('sum(price + freight_value)')} AS revenue
FROM f JOIN i USING (order_id) LEFT JOIN cat ON cat.product_id = i.product_id
WHERE f.delivered
GROUP BY i.product_id, cat.product_category
ORDER BY sum(price + freight_value) DESC NULLS LAST, i.product_id
LIMIT 100
"""


# --- seller_rank_within_state ----------------------------------------------

def seller_rank_within_state(t: Tables) -> DataFrame:
    """Each seller's revenue rank in its state; ties share a rank.

    Ranks come from exact counts of sellers with more revenue (see
    `ranking.rank_before`), so a state holding most sellers is not sorted
    in one task.
    """
    per = (delivered_items(t, "seller_id").groupBy("seller_id").agg(F.sum(line_revenue()).alias("rev"))
           .join(t.merchants.select("seller_id", "seller_state"), "seller_id"))
    ranked = rank_before(per, "rev", descending=True, by=("seller_state",))
    sellers = per.groupBy("seller_state").agg(F.count(F.lit(1)).alias("state_sellers"))
    return (ranked.join(sellers, "seller_state")
            .select("seller_id", "seller_state", money(F.col("rev")).alias("revenue"),
                    (F.col("_before") + 1).cast("int").alias("state_rank"),
                    F.col("state_sellers").cast("long").alias("state_sellers"))
            .orderBy("seller_state", "state_rank", "seller_id"))


SELLER_RANK_WITHIN_STATE_SQL = PRELUDE + f"""
, per AS (SELECT i.seller_id, s.seller_state, sum(price + freight_value) AS rev
          FROM f JOIN i USING (order_id) JOIN merchants s ON s.seller_id = i.seller_id
          WHERE f.delivered GROUP BY 1, 2)
SELECT seller_id, seller_state, {sql_money('rev')} AS revenue,
       CAST(CASE WHEN rev IS NULL THEN NULL ELSE rank() OVER (PARTITION BY seller_state ORDER BY rev DESC NULLS LAST) END AS INTEGER) AS state_rank,
       count(*) OVER (PARTITION BY seller_state) AS state_sellers
FROM per
"""


# --- category_cooccurrence -------------------------------------------------

def category_cooccurrence(t: Tables, min_orders: int = 2) -> DataFrame:
    """Category pairs bought together, with support and lift.

    Each order is reduced to its sorted category set, and orders are counted
    per distinct set before any pair is formed; pairs are then generated
    once per distinct set, weighted by its order count. The pair work is
    bounded by the number of distinct sets, not by orders.
    """
    items = delivered_items(t, "product_id").join(product_categories(t), "product_id")
    sets = (items.groupBy("order_id")
            .agg(F.array_sort(F.collect_set("product_category")).alias("cats"))
            .groupBy("cats").agg(F.count(F.lit(1)).alias("n")))
    total = sets.agg(F.sum("n").alias("all_orders"))
    support = (sets.select(F.explode("cats").alias("category"), "n")
               .groupBy("category").agg(F.sum("n").alias("support")))
    pairs = sets.select(
        "n",
        F.explode(F.flatten(F.transform(
            F.sequence(F.lit(1), F.size("cats")),
            lambda i: F.transform(F.slice("cats", i + 1, F.size("cats")),
                                  lambda b: F.struct(F.element_at("cats", i).alias("a"), b.alias("b"))))))
        .alias("pair"))
    counted = (pairs.groupBy(F.col("pair.a").alias("category_a"), F.col("pair.b").alias("category_b"))
               .agg(F.sum("n").alias("orders"))
               .filter(F.col("orders") >= min_orders).join(total, F.lit(True)))
    sa = support.select(F.col("category").alias("category_a"), F.col("support").alias("support_a"))
    sb = support.select(F.col("category").alias("category_b"), F.col("support").alias("support_b"))
    return (counted.join(sa, "category_a").join(sb, "category_b")
            .select("category_a", "category_b",
                    F.col("orders").cast("long").alias("orders"),
                    F.col("support_a").cast("long").alias("support_a"),
                    F.col("support_b").cast("long").alias("support_b"),
                    (F.col("orders").cast("double") * F.col("all_orders")
                     / (F.col("support_a").cast("double") * F.col("support_b"))).alias("lift"))
            .orderBy(F.desc("orders"), "category_a", "category_b"))


CATEGORY_COOCCURRENCE_SQL = PRELUDE + """
, oc AS (SELECT DISTINCT f.order_id, cat.product_category AS c
         FROM f JOIN i USING (order_id) JOIN cat ON cat.product_id = i.product_id WHERE f.delivered),
tot AS (SELECT count(DISTINCT order_id) AS n FROM oc),
sup AS (SELECT c, count(*) AS s FROM oc GROUP BY c),
pr AS (SELECT a.c AS category_a, b.c AS category_b, count(*) AS orders
       FROM oc a JOIN oc b ON a.order_id = b.order_id AND a.c < b.c GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT category_a, category_b, orders, sa.s AS support_a, sb.s AS support_b,
       CAST(orders AS DOUBLE) * tot.n / (CAST(sa.s AS DOUBLE) * sb.s) AS lift
FROM pr JOIN sup sa ON sa.c = category_a JOIN sup sb ON sb.c = category_b, tot
"""


# --- category_performance / seller_scorecard --------------------------------

def _order_level(t: Tables, key: str, items: DataFrame) -> DataFrame:
    """Reduce delivered items to one row per (key, order) with the order's delivery facts."""
    orders = (order_flags(t).filter(F.col("delivered"))
              .select("order_id", "eligible", "delivery_days", "is_late"))
    return (items.join(orders, "order_id")
            .groupBy(key, "order_id")
            .agg(F.sum(line_revenue()).alias("rev"), F.first("eligible").alias("eligible"),
                 F.first("delivery_days").alias("delivery_days"), F.first("is_late").alias("is_late")))


def _performance(rows: DataFrame, key: str) -> DataFrame:
    el = F.col("eligible")
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("rev").alias("rev"),
        F.count_if(el).alias("eligible_orders"),
        F.sum(F.when(el, F.col("is_late"))).alias("late"),
        F.sum(F.when(el, F.col("delivery_days"))).alias("days"),
        F.count(F.when(el, F.col("delivery_days"))).alias("days_n"))


def _performance_columns():
    return [F.col("total_orders").cast("long").alias("total_orders"),
            money(F.col("rev")).alias("total_revenue"),
            F.col("eligible_orders").cast("long").alias("eligible_orders"),
            percent2(F.col("late"), F.col("eligible_orders")).alias("late_delivery_rate_percent"),
            mean2(F.col("days"), F.col("days_n")).alias("avg_delivery_days")]


def category_performance(t: Tables) -> DataFrame:
    items = (distinct_items(t, "product_id", "price", "freight_value")
             .join(product_categories(t), "product_id"))
    per = _performance(_order_level(t, "product_category", items), "product_category")
    return per.select("product_category", *_performance_columns()).orderBy(F.desc("total_revenue"), "product_category")


def seller_scorecard(t: Tables) -> DataFrame:
    """Every seller with a delivered item: revenue and delivery performance.

    Orders are reduced per (seller, order) and then per seller before the
    seller lookup, so a dominant seller meets the lookup as one row.
    """
    items = distinct_items(t, "seller_id", "price", "freight_value")
    per = _performance(_order_level(t, "seller_id", items), "seller_id")
    return (per.join(t.merchants.select("seller_id", "seller_state"), "seller_id")
            .select("seller_id", "seller_state", *_performance_columns())
            .orderBy(F.desc("total_revenue"), "seller_id"))


def _performance_sql(key_sql: str, key: str, joins: str, select_extra: str = "") -> str:
    return PRELUDE + f"""
, ko AS (SELECT {key_sql} AS {key}, f.order_id, sum(i.price + i.freight_value) AS rev,
                any_value(f.eligible) AS eligible, any_value(f.delivery_days) AS delivery_days,
                any_value(f.is_late) AS is_late
         FROM f JOIN i USING (order_id) {joins}
         WHERE f.delivered GROUP BY 1, 2)
SELECT {key}{select_extra}, count(*) AS total_orders, {sql_money('sum(rev)')} AS total_revenue,
       count(*) FILTER (WHERE eligible) AS eligible_orders,
       {r2('100 * sum(is_late) FILTER (WHERE eligible)', 'count(*) FILTER (WHERE eligible)')} AS late_delivery_rate_percent,
       {r2('sum(delivery_days) FILTER (WHERE eligible)', 'count(delivery_days) FILTER (WHERE eligible)')} AS avg_delivery_days
FROM ko {{tail}}
"""


CATEGORY_PERFORMANCE_SQL = _performance_sql(
    "cat.product_category", "product_category", "JOIN cat ON cat.product_id = i.product_id"
).replace("{tail}", "GROUP BY product_category")

SELLER_SCORECARD_SQL = _performance_sql(
    "i.seller_id", "seller_id", "", ", s.seller_state"
).replace("{tail}", "JOIN merchants s USING (seller_id) GROUP BY seller_id, s.seller_state")
