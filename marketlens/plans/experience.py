"""The customer experience job: cleaned reviews, tied to deliveries, and what they say about each side of the business."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import mean2, parse_time, percent2
from marketlens.operators.facts import distinct_items, eligible_orders, product_categories
from marketlens.operators.reviews import LOW_SCORE
from marketlens.operators.sql_common import PRELUDE, r2, ts
from marketlens.plans.jobs import run_concurrently, write_table
from marketlens.session import output_dir
from marketlens.sources.tables import Tables, load_reviews, load_tables


def judged_reviews(t: Tables, reviews: DataFrame) -> DataFrame:
    """Distinct reviews with the reason that makes each invalid, null for valid ones."""
    known = t.market_orders.select("order_id").distinct().withColumn("_known", F.lit(True))
    scored = F.coalesce(F.col("review_score").between(1, 5), F.lit(False))
    reason = F.when(~scored, "no score from 1 to 5").when(F.col("_known").isNull(), "unknown order")
    return reviews.distinct().join(known, "order_id", "left").withColumn("reason", reason).drop("_known")


def order_experience(t: Tables, judged: DataFrame) -> DataFrame:
    """The valid score of each order with one, and how the order was delivered.

    Of several reviews the latest answered counts, then the greatest
    review_id. customer_id and is_late are null unless the order is eligible
    for delivery measures.
    """
    latest = F.struct(parse_time("review_answer_timestamp").alias("answered"), "review_id", "review_score")
    scores = judged.where("reason is null").groupBy("order_id").agg(F.max(latest).alias("latest"))
    return (scores.join(eligible_orders(t).select("order_id", "customer_id", "is_late"), "order_id", "left")
            .select("order_id", "latest.review_id", "latest.review_score", "latest.answered", "customer_id", "is_late"))


def satisfaction(t: Tables, experience: DataFrame) -> DataFrame:
    """Scores and late deliveries per delivery status, customer state, seller and product category.

    Orders are counted per key before the lookups, so a seller with a large
    part of all orders joins its lookup as one row.
    """
    orders = experience.where("is_late is not null")
    items = distinct_items(t, "product_id", "seller_id").join(orders, "order_id")

    def totals(rows: DataFrame, value: Column | str) -> DataFrame:
        return rows.groupBy(F.col(value).alias("value") if isinstance(value, str) else value.alias("value")).agg(
            F.count("*").alias("n"), F.sum("review_score").alias("scores"),
            F.count_if(F.col("review_score") <= LOW_SCORE).alias("low"), F.sum("is_late").alias("late"))

    measures = ["order_id", "review_score", "is_late"]
    by_dimension = {
        "delivery_status": totals(orders, F.when(F.col("is_late") == 1, "Late").otherwise("On Time")),
        "customer_state": totals(orders.join(t.shoppers.select("customer_id", "customer_state").distinct(), "customer_id"), "customer_state"),
        "seller_id": totals(items.select("seller_id", *measures).distinct(), "seller_id")
        .join(t.merchants.select(F.col("seller_id").alias("value")), "value", "left_semi"),
        "product_category": totals(items.join(product_categories(t), "product_id")
                                   .select("product_category", *measures).distinct(), "product_category"),
    }
    every = reduce(DataFrame.unionByName, [df.withColumn("dimension", F.lit(name)) for name, df in by_dimension.items()])
    return every.select(
        "dimension", "value", F.col("n").alias("reviewed_orders"), mean2(F.col("scores"), F.col("n")).alias("avg_review_score"),
        percent2(F.col("low"), F.col("n")).alias("low_score_percent"),
        percent2(F.col("late"), F.col("n")).alias("late_delivery_rate_percent"))


def run_customer_experience(t: Tables, reviews: DataFrame, out_root: str) -> DataFrame:
    """Write order_scores, rejected_reviews and satisfaction under out_root; return the last as read back."""
    judged = judged_reviews(t, reviews)
    run_concurrently([lambda: write_table(order_experience(t, judged), f"{out_root}/order_scores"),
                      lambda: write_table(judged.where("reason is not null"), f"{out_root}/rejected_reviews")])
    write_table(satisfaction(t, t.spark.read.parquet(f"{out_root}/order_scores")), f"{out_root}/satisfaction")
    return t.spark.read.parquet(f"{out_root}/satisfaction")


def customer_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Run the job over the tables in `folder`, writing to the output folder."""
    return run_customer_experience(load_tables(spark, folder), load_reviews(spark, folder), output_dir(spark, "customer_experience"))


_MEASURES = (f"count(*), {r2('sum(review_score)', 'count(*)')}, "
             f"{r2('100 * count(*) FILTER (review_score <= 2)', 'count(*)')}, {r2('100 * sum(is_late)', 'count(*)')}")
CUSTOMER_EXPERIENCE_SQL = PRELUDE + f""",
s AS (
  SELECT order_id, review_score FROM (SELECT DISTINCT * FROM order_reviews)
  WHERE review_score BETWEEN 1 AND 5 AND order_id IN (SELECT order_id FROM o)
  QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY {ts('review_answer_timestamp')} DESC NULLS LAST, review_id DESC) = 1
),
x AS (SELECT order_id, customer_id, is_late, review_score FROM e JOIN s USING (order_id))
SELECT 'delivery_status', CASE is_late WHEN 1 THEN 'Late' ELSE 'On Time' END AS v, {_MEASURES} FROM x GROUP BY v
UNION ALL SELECT 'customer_state', customer_state, {_MEASURES}
FROM x JOIN (SELECT DISTINCT * FROM shoppers) USING (customer_id) GROUP BY customer_state
UNION ALL SELECT 'seller_id', seller_id, {_MEASURES}
FROM (SELECT DISTINCT seller_id, x.* FROM i JOIN x USING (order_id) WHERE seller_id IN (SELECT seller_id FROM merchants)) GROUP BY seller_id
UNION ALL SELECT 'product_category', product_category, {_MEASURES}
FROM (SELECT DISTINCT product_category, x.* FROM i JOIN x USING (order_id) JOIN cat USING (product_id)) GROUP BY product_category
"""
