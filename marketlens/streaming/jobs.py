"""Structured Streaming jobs over the order and item exports.

Sources are folders of Parquet files read as a stream; each trigger takes
up to `files_per_batch` new files (1000 by default: a backlog is cut into
bounded micro-batches instead of one batch of every waiting file, and a
steady feed is not slowed to one file per batch). Every query keeps its progress and
state (the keys already seen) in a checkpoint folder, so a restart resumes
where the last committed batch ended.

Exactly-once output comes from Spark's sinks: the file sink commits each
batch's files in its own log, and complete-mode results are rewritten as a
whole per batch. Repeated rows are dropped with streaming de-duplication,
whose state holds one entry per key seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from marketlens.functions.columns import is_eligible, line_revenue, money, month_label, parse_time
from marketlens.operators.facts import DELIVERED_AT, ESTIMATE, PURCHASE, distinct_orders, with_order_times
from marketlens.operators.reviews import LOW_SCORE
from marketlens.sources.tables import ITEMS_SCHEMA, ORDERS_SCHEMA, REVIEWS_SCHEMA, Tables

FILES_PER_BATCH = 1000


def read_stream(spark: SparkSession, source_dir: str, schema,
                files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now in micro-batches, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- stream_order_status_counts --------------------------------------------

def order_status_counts_stream(orders: DataFrame) -> DataFrame:
    """Running distinct orders per lower-cased status from a stream of order rows."""
    return (orders.dropDuplicates(["order_id"])
            .groupBy(F.lower("order_status").alias("order_status"))
            .agg(F.count(F.lit(1)).alias("total_orders")))


def run_order_status_counts(spark: SparkSession, source_dir: str, checkpoint: str, out_path: str,
                            files_per_batch: int = FILES_PER_BATCH) -> None:
    """Keep `out_path` equal to the current counts; each batch rewrites the small result."""
    counts = order_status_counts_stream(read_stream(spark, source_dir, ORDERS_SCHEMA, files_per_batch))

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    run_available(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def read_order_status_counts(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select(
        "order_status", F.col("total_orders").cast("long").alias("total_orders"))


# --- stream_dedup_orders ---------------------------------------------------

def run_dedup_orders(spark: SparkSession, source_dir: str, checkpoint: str, out_path: str,
                     files_per_batch: int = FILES_PER_BATCH) -> None:
    """Land each order_id once, with its row, into a Parquet table."""
    orders = read_stream(spark, source_dir, ORDERS_SCHEMA, files_per_batch).dropDuplicates(["order_id"])
    run_available(orders.writeStream.outputMode("append").format("parquet").option("path", out_path),
                  checkpoint)


def read_landed(spark: SparkSession, out_path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(out_path)


# --- stream_late_deliveries ------------------------------------------------

def late_deliveries_stream(orders: DataFrame) -> DataFrame:
    """Each distinct eligible late order, once, with its days late against the estimate."""
    late = (with_order_times(orders.filter(is_eligible()))
            .filter(F.col("is_late") == 1)
            .dropDuplicates(["order_id"]))
    return late.select(
        "order_id", "customer_id", "order_month",
        F.col("delivery_days").cast("int").alias("delivery_days"),
        F.datediff(F.to_date("delivery_time"), F.to_date("estimate_time")).cast("int").alias("days_late"))


def run_late_deliveries(spark: SparkSession, source_dir: str, checkpoint: str, out_path: str,
                        files_per_batch: int = FILES_PER_BATCH) -> None:
    alerts = late_deliveries_stream(read_stream(spark, source_dir, ORDERS_SCHEMA, files_per_batch))
    run_available(alerts.writeStream.outputMode("append").format("parquet").option("path", out_path),
                  checkpoint)


def read_late_deliveries(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select("order_id", "customer_id", "order_month",
                                               "delivery_days", "days_late")


# --- stream_low_review_alerts ----------------------------------------------

def low_review_alerts_stream(reviews: DataFrame, t: Tables) -> DataFrame:
    """Each low-scored review of a known order, once, with how the order was delivered.

    `reviews` is a stream, the orders a full table that every micro-batch
    reads anew. Alerts already given are remembered however long ago they were.
    """
    low = (reviews.where(F.col("review_score").between(1, LOW_SCORE)).dropDuplicates(["review_id", "order_id"])
           .select("review_id", "order_id", "review_score", "review_comment_message"))
    orders = with_order_times(distinct_orders(t, "order_status", PURCHASE, DELIVERED_AT, ESTIMATE))
    outcome = F.when(is_eligible(), F.when(F.col("is_late") == 1, "Late").otherwise("On Time"))
    return low.join(orders.select("order_id", F.lower("order_status").alias("order_status"), outcome.alias("delivery_status")), "order_id")


def run_low_review_alerts(t: Tables, source_dir: str, checkpoint: str, out_path: str,
                          files_per_batch: int = FILES_PER_BATCH) -> None:
    alerts = low_review_alerts_stream(read_stream(t.spark, source_dir, REVIEWS_SCHEMA, files_per_batch), t)
    run_available(alerts.writeStream.outputMode("append").format("parquet").option("path", out_path), checkpoint)


def read_low_review_alerts(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select("review_id", "order_id", "review_score", "review_comment_message",
                                               "order_status", "delivery_status")


# --- stream_monthly_revenue ------------------------------------------------

def monthly_revenue_stream(items: DataFrame, t: Tables) -> DataFrame:
    """Running orders and revenue per purchase month from a stream of item rows, against the full orders table.

    Each item row also gives a row for its order, without an item number.
    After repeats are dropped, the rows without one count the orders. Items
    of orders that the table doesn't hold when they arrive are left out.
    """
    entries = F.array(F.struct("order_item_id", line_revenue().alias("revenue")),
                      F.struct(F.lit(None).alias("order_item_id"), F.lit(None).alias("revenue")))
    rows = (items.select("order_id", F.explode(entries).alias("entry")).select("order_id", "entry.*")
            .dropDuplicates(["order_id", "order_item_id"]))
    months = distinct_orders(t, PURCHASE).select("order_id", month_label(parse_time(PURCHASE)).alias("order_month"))
    return (rows.join(months, "order_id").groupBy("order_month")
            .agg(F.count_if(F.col("order_item_id").isNull()).alias("total_orders"), money(F.sum("revenue")).alias("total_revenue")))


def run_monthly_revenue(t: Tables, source_dir: str, checkpoint: str, out_path: str,
                        files_per_batch: int = FILES_PER_BATCH) -> None:
    """Keep `out_path` equal to the current months; each batch adds its items and rewrites the small result."""
    months = monthly_revenue_stream(read_stream(t.spark, source_dir, ITEMS_SCHEMA, files_per_batch), t)

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(out_path)

    run_available(months.writeStream.outputMode("complete").foreachBatch(publish), checkpoint)


def read_monthly_revenue(spark: SparkSession, out_path: str) -> DataFrame:
    return spark.read.parquet(out_path).select("order_month", "total_orders", "total_revenue")
