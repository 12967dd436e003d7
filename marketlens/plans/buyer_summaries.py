"""Distinct buyers of any span of months, from one small stored summary a month.

A summary is a mergeable sketch of the persons who bought in that month.
Summaries of several months combine to one of all their buyers, each counted
once, which monthly figures can't give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import month_label, parse_time
from marketlens.operators.facts import PURCHASE, distinct_orders
from marketlens.session import output_dir
from marketlens.sources.tables import Tables, load_tables

#: Sketches of 2 ** LOG_SIZE cells have a standard error of about 0.7%, at 16 KB a month.
LOG_SIZE = 14


def store_months(t: Tables, path: str, months: list[str] | None = None) -> None:
    """Summarize the buyers of each purchase month, or of the given ones, in place of earlier summaries of these months.

    Orders of other months are filtered out by their purchase text before
    anything else, and stored summaries of other months stay as they are.
    """
    asked = None if months is None else F.substring(PURCHASE, 1, 7).isin(months)
    orders = (distinct_orders(t, "customer_id", PURCHASE, where=asked)
              .select("customer_id", month_label(parse_time(PURCHASE)).alias("order_month")).where("order_month is not null")
              .join(t.shoppers.select("customer_id", "customer_unique_id"), "customer_id"))
    summaries = orders.groupBy("order_month").agg(F.hll_sketch_agg("customer_unique_id", LOG_SIZE).alias("buyers"))
    (summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic" if months is not None else "static")
     .partitionBy("order_month").parquet(path))


def buyers_of_periods(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct buyers from each stored month to each later one, both included."""
    stored = spark.read.schema("buyers binary, order_month string").parquet(path)
    month = stored.select("order_month")
    periods = (month.withColumnRenamed("order_month", "first_month")
               .join(month.withColumnRenamed("order_month", "last_month"), F.col("first_month") <= F.col("last_month")))
    return (periods.join(stored, F.col("order_month").between(F.col("first_month"), F.col("last_month")))
            .groupBy("first_month", "last_month").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).cast("double").alias("buyers"))
            .orderBy("first_month", "last_month"))


def distinct_buyers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Store the monthly summaries of the tables in `folder`, then answer every period from them."""
    path = output_dir(spark, "buyers_by_month")
    store_months(load_tables(spark, folder), path)
    return buyers_of_periods(spark, path)
