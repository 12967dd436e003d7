"""Customer satisfaction: review scores tied to how orders were delivered."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marketlens.functions.columns import mean2, parse_time, percent2
from marketlens.operators.facts import eligible_orders
from marketlens.operators.sql_common import PRELUDE, r2, ts
from marketlens.sources.tables import Tables

#: Scores up to this one come from unhappy customers.
LOW_SCORE = 2


def order_scores(reviews: DataFrame) -> DataFrame:
    """One review_score per order_id: that of its latest answered review scored 1 to 5, then of the greatest review_id."""
    latest = F.struct(parse_time("review_answer_timestamp").alias("answered"), "review_id", "review_score")
    return (reviews.where(F.col("review_score").between(1, 5)).groupBy("order_id").agg(F.max(latest).alias("latest"))
            .select("order_id", "latest.review_score"))


def review_score_by_delay(t: Tables, reviews: DataFrame) -> DataFrame:
    """Mean score and share of low scores per day of delay against the promised date, over eligible orders."""
    orders = eligible_orders(t).where("delivery_time is not null and estimate_time is not null")
    delay = F.datediff(F.to_date("delivery_time"), F.to_date("estimate_time"))
    score = F.col("review_score")
    return (orders.join(order_scores(reviews), "order_id", "left").groupBy(delay.alias("delay_days"))
            .agg(F.count(F.lit(1)).alias("delivered_orders"), F.count(score).alias("reviewed_orders"),
                 mean2(F.sum(score), F.count(score)).alias("avg_review_score"),
                 percent2(F.count_if(score <= LOW_SCORE), F.count(score)).alias("low_score_percent"))
            .orderBy("delay_days"))


@F.pandas_udf(StringType())
def decomposed(text: pd.Series) -> pd.Series:
    """Text with every accented character as its letter and combining marks (Unicode form NFD)."""
    return text.str.normalize("NFD")


def review_complaint_terms(reviews: DataFrame, limit: int = 50) -> DataFrame:
    """The words and word pairs whose share of unhappy reviews exceeds that of the others most.

    Each distinct (review_id, review_score, review_comment_message) with a
    score and a word counts once. Case, accents and punctuation don't matter,
    nor does how often a review repeats a term.
    """
    words = F.regexp_extract_all(F.regexp_replace(decomposed(F.lower("review_comment_message")), r"\p{M}+", ""),
                                 F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, F.size("words") - 1), F.slice("words", 2, F.size("words")),
                       lambda a, b: F.concat_ws(" ", a, b))
    texts = (reviews.where(F.col("review_score").between(1, 5) & (F.col("review_comment_message") != ""))
             .select("review_id", "review_score", "review_comment_message").distinct()
             .select((F.col("review_score") <= LOW_SCORE).alias("low"), words.alias("words")).where(F.size("words") > 0)
             .select("low", F.array_distinct(F.concat("words", pairs)).alias("terms")))
    # Every review also counts under the null term, which gives the totals without a second pass.
    counts = (texts.select("low", F.explode(F.concat("terms", F.array(F.lit(None)))).alias("term")).groupBy("term")
              .agg(F.count_if("low").alias("low_reviews"), F.count_if(~F.col("low")).alias("other_reviews")))
    totals = counts.where("term is null").select(F.col("low_reviews").alias("lows"), F.col("other_reviews").alias("others"))
    big = {c: F.greatest(F.col(c), F.lit(1)).cast("decimal(19,0)") for c in ("lows", "others")}
    lead = F.col("low_reviews") * big["others"] - F.col("other_reviews") * big["lows"]
    return (counts.where("term is not null").join(totals, F.lit(True)).orderBy(lead.desc(), "term").limit(limit)
            .select("term", "low_reviews", "other_reviews", percent2(F.col("low_reviews"), big["lows"]).alias("low_percent"),
                    percent2(F.col("other_reviews"), big["others"]).alias("other_percent")))


REVIEW_SCORE_BY_DELAY_SQL = PRELUDE + f""",
s AS (
  SELECT order_id, review_score FROM order_reviews WHERE review_score BETWEEN 1 AND 5
  QUALIFY row_number() OVER (PARTITION BY order_id
    ORDER BY {ts('review_answer_timestamp')} DESC NULLS LAST, review_id DESC) = 1
)
SELECT CAST(date_diff('day', CAST(estimate_time AS DATE), CAST(delivery_time AS DATE)) AS INTEGER) AS delay_days,
       count(*), count(review_score), {r2('sum(review_score)', 'count(review_score)')},
       {r2('100 * count(*) FILTER (review_score <= 2)', 'count(review_score)')}
FROM e LEFT JOIN s USING (order_id) WHERE delivery_time IS NOT NULL AND estimate_time IS NOT NULL
GROUP BY 1
"""
