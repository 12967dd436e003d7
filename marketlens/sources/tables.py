"""The seven marketplace tables, their stored schemas and a loader.

Tables are stored as one Parquet dataset per table under a common folder.
Loading is lazy: nothing is read until a report runs, and each report
only scans the columns and row groups it needs.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ORDERS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_purchase_timestamp", T.StringType()),
    T.StructField("order_approved_at", T.StringType()),
    T.StructField("order_delivered_carrier_date", T.StringType()),
    T.StructField("order_delivered_customer_date", T.StringType()),
    T.StructField("order_estimated_delivery_date", T.StringType()),
])

ITEMS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_item_id", T.IntegerType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("seller_id", T.StringType()),
    T.StructField("shipping_limit_date", T.StringType()),
    T.StructField("price", MONEY),
    T.StructField("freight_value", MONEY),
])

PAYMENTS_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("payment_sequential", T.IntegerType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("payment_installments", T.IntegerType()),
    T.StructField("payment_value", MONEY),
])

CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_unique_id", T.StringType()),
    T.StructField("customer_zip_code_prefix", T.StringType()),
    T.StructField("customer_city", T.StringType()),
    T.StructField("customer_state", T.StringType()),
])

SELLERS_SCHEMA = T.StructType([
    T.StructField("seller_id", T.StringType()),
    T.StructField("seller_zip_code_prefix", T.StringType()),
    T.StructField("seller_city", T.StringType()),
    T.StructField("seller_state", T.StringType()),
])

PRODUCTS_SCHEMA = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_name_length", T.IntegerType()),
    T.StructField("product_description_length", T.IntegerType()),
    T.StructField("product_photos_qty", T.IntegerType()),
    T.StructField("product_weight_g", T.IntegerType()),
])

CATEGORY_NAMES_SCHEMA = T.StructType([
    T.StructField("product_category_name", T.StringType()),
    T.StructField("product_category_name_english", T.StringType()),
])

# Reviews are read by the satisfaction reports alone and are not part of Tables.
REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("order_id", T.StringType()),
    T.StructField("review_score", T.IntegerType()),
    T.StructField("review_comment_title", T.StringType()),
    T.StructField("review_comment_message", T.StringType()),
    T.StructField("review_creation_date", T.StringType()),
    T.StructField("review_answer_timestamp", T.StringType()),
])

# Stored table name -> schema, in the order the tables are reported.
SCHEMAS: dict[str, T.StructType] = {
    "market_orders": ORDERS_SCHEMA,
    "order_lines": ITEMS_SCHEMA,
    "order_payments": PAYMENTS_SCHEMA,
    "shoppers": CUSTOMERS_SCHEMA,
    "merchants": SELLERS_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "category_names": CATEGORY_NAMES_SCHEMA,
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Columns that identify a row; rows equal on them are copies of each other.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "market_orders": ("order_id",),
    "order_lines": ("order_id", "order_item_id"),
    "order_payments": ("order_id", "payment_sequential"),
    "shoppers": ("customer_id",),
    "merchants": ("seller_id",),
    "products": ("product_id",),
    "category_names": ("product_category_name",),
}


@dataclass(frozen=True)
class Tables:
    """The seven input tables as lazily read DataFrames."""

    market_orders: DataFrame
    order_lines: DataFrame
    order_payments: DataFrame
    shoppers: DataFrame
    merchants: DataFrame
    products: DataFrame
    category_names: DataFrame

    def items(self) -> list[tuple[str, DataFrame]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]

    @property
    def spark(self) -> SparkSession:
        return self.market_orders.sparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the seven tables stored as `<folder>/<name>.parquet`.

    The stored schemas are declared, so no file footers are read to infer
    them; Parquet matches columns by name.
    """
    return Tables(**{name: spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))
                     for name in TABLE_NAMES})


def load_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Read the reviews stored as `<folder>/order_reviews.parquet`."""
    return spark.read.schema(REVIEWS_SCHEMA).parquet(table_path(folder, "order_reviews"))


def load_stored_tables(spark: SparkSession, folder: str) -> Tables:
    """Read the seven tables with the schemas their files declare (for schema checks)."""
    return Tables(**{name: spark.read.parquet(table_path(folder, name)) for name in TABLE_NAMES})


def tables_from(frames: dict[str, DataFrame]) -> Tables:
    """Build a bundle from DataFrames keyed by stored table name."""
    return Tables(**{name: frames[name] for name in TABLE_NAMES})
