"""Load checks and data-quality reports.

Every rule is a built-in predicate; a table's rules are counted together in
one aggregate over its distinct rows, and reference-key rules use a left
join against the distinct keys of the referred table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import is_delivered, month_label, parse_time, present
from marketlens.operators.facts import (
    DELIVERED_AT,
    ESTIMATE,
    PURCHASE,
    distinct_items,
    distinct_orders,
    distinct_payments,
    product_categories,
)
from marketlens.operators.sql_common import PRELUDE, ts
from marketlens.sources.tables import Tables

TIME_COLUMNS = (PURCHASE, "order_approved_at", "order_delivered_carrier_date", DELIVERED_AT, ESTIMATE)


# --- describe_tables / table_row_counts ------------------------------------

DESCRIBE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("ordinal", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("data_type", T.StringType()),
])


def describe_tables(t: Tables) -> DataFrame:
    """Every column of every table with its 1-based position and Spark SQL type."""
    rows = [(name, pos, field.name, field.dataType.simpleString())
            for name, df in t.items()
            for pos, field in enumerate(df.schema.fields, start=1)]
    return t.spark.createDataFrame(rows, DESCRIBE_SCHEMA)


def table_row_counts(t: Tables) -> DataFrame:
    """Stored rows per table, repeated rows counted each time; one job over all seven."""
    parts = [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count")
             for name, df in t.items()]
    return reduce(DataFrame.unionByName, parts)


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, count(*) AS row_count FROM {n}"
    for n in ("market_orders", "order_lines", "order_payments", "shoppers", "merchants",
              "products", "category_names"))


# --- data_quality_profile --------------------------------------------------

def _known(df: DataFrame, key: str, ref: DataFrame, ref_key: str, flag: str) -> DataFrame:
    keys = ref.select(F.col(ref_key).alias(key)).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, key, "left")


def _unparseable(col: str) -> Column:
    c = F.col(col)
    return present(col) & parse_time(c).isNull()


def _profile(name: str, df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Stack one aggregate row of rule counts into (table_name, rule, violations) rows."""
    aggs = [F.count_if(cond).cast("long").alias(rule) for rule, cond in rules.items()]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{r}', `{r}`" for r in rules)
    return wide.selectExpr(f"'{name}' AS table_name", f"stack({len(rules)}, {pairs}) AS (rule, violations)")


def data_quality_profile(t: Tables) -> DataFrame:
    """Rule violations per table, counted over distinct rows; repeated_rows for every table."""
    # Rows beyond the first of each group of identical rows (nulls compare equal).
    repeated = [df.groupBy(*df.columns).count()
                .agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("violations"))
                .select(F.lit(name).alias("table_name"), F.lit("repeated_rows").alias("rule"), "violations")
                for name, df in t.items()]

    orders = _known(distinct_orders(t, "customer_id", "order_status", *TIME_COLUMNS), "customer_id", t.shoppers, "customer_id", "_cust")
    purchase, delivered = parse_time(PURCHASE), parse_time(DELIVERED_AT)
    order_rules = {
        "blank_purchase_time": ~present(PURCHASE),
        "unparseable_time": reduce(lambda a, b: a | b, [_unparseable(c) for c in TIME_COLUMNS]),
        "delivered_without_delivery_time": is_delivered() & ~present(DELIVERED_AT),
        "delivery_before_purchase": delivered < purchase,
        "unknown_customer": F.col("_cust").isNull(),
    }
    items = distinct_items(t, "product_id", "seller_id", "freight_value")
    items = _known(items, "order_id", t.market_orders, "order_id", "_order")
    items = _known(items, "product_id", t.products, "product_id", "_product")
    items = _known(items, "seller_id", t.merchants, "seller_id", "_seller")
    item_rules = {
        "unknown_order": F.col("_order").isNull(),
        "unknown_product": F.col("_product").isNull(),
        "unknown_seller": F.col("_seller").isNull(),
        "null_freight": F.col("freight_value").isNull(),
    }
    pays = _known(distinct_payments(t), "order_id", t.market_orders, "order_id", "_order")
    products = _known(t.products.distinct(), "product_category_name", t.category_names,
                      "product_category_name", "_label")
    product_rules = {
        "missing_category": ~present("product_category_name"),
        "untranslated_category": present("product_category_name") & F.col("_label").isNull(),
    }
    parts = repeated + [
        _profile("market_orders", orders, order_rules),
        _profile("order_lines", items, item_rules),
        _profile("order_payments", pays, {"unknown_order": F.col("_order").isNull()}),
        _profile("products", products, product_rules),
    ]
    return reduce(DataFrame.unionByName, parts)


def _valid(col: str) -> str:
    return f"{ts(col)} IS NOT NULL"


DATA_QUALITY_PROFILE_SQL = "\n UNION ALL \n".join(
    [f"SELECT '{n}' AS table_name, 'repeated_rows' AS rule, "
     f"(SELECT count(*) FROM {n}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {n})) AS violations"
     for n in ("market_orders", "order_lines", "order_payments", "shoppers", "merchants", "products",
               "category_names")]
    + [f"SELECT 'market_orders', 'blank_purchase_time', count(*) FROM (SELECT DISTINCT * FROM market_orders) "
       f"WHERE coalesce(order_purchase_timestamp, '') = ''",
       "SELECT 'market_orders', 'unparseable_time', count(*) FROM (SELECT DISTINCT * FROM market_orders) WHERE "
       + " OR ".join(f"(coalesce({c}, '') <> '' AND NOT ({_valid(c)}))" for c in TIME_COLUMNS),
       "SELECT 'market_orders', 'delivered_without_delivery_time', count(*) FROM (SELECT DISTINCT * FROM market_orders) "
       "WHERE lower(order_status) = 'delivered' AND coalesce(order_delivered_customer_date, '') = ''",
       f"SELECT 'market_orders', 'delivery_before_purchase', count(*) FROM (SELECT DISTINCT * FROM market_orders) "
       f"WHERE {ts(DELIVERED_AT)} < {ts(PURCHASE)}",
       "SELECT 'market_orders', 'unknown_customer', count(*) FROM (SELECT DISTINCT * FROM market_orders) o "
       "WHERE NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = o.customer_id)",
       "SELECT 'order_lines', 'unknown_order', count(*) FROM (SELECT DISTINCT * FROM order_lines) x "
       "WHERE NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.order_id = x.order_id)",
       "SELECT 'order_lines', 'unknown_product', count(*) FROM (SELECT DISTINCT * FROM order_lines) x "
       "WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)",
       "SELECT 'order_lines', 'unknown_seller', count(*) FROM (SELECT DISTINCT * FROM order_lines) x "
       "WHERE NOT EXISTS (SELECT 1 FROM merchants s WHERE s.seller_id = x.seller_id)",
       "SELECT 'order_lines', 'null_freight', count(*) FROM (SELECT DISTINCT * FROM order_lines) WHERE freight_value IS NULL",
       "SELECT 'order_payments', 'unknown_order', count(*) FROM (SELECT DISTINCT * FROM order_payments) x "
       "WHERE NOT EXISTS (SELECT 1 FROM market_orders o WHERE o.order_id = x.order_id)",
       "SELECT 'products', 'missing_category', count(*) FROM (SELECT DISTINCT * FROM products) "
       "WHERE coalesce(product_category_name, '') = ''",
       "SELECT 'products', 'untranslated_category', count(*) FROM (SELECT DISTINCT * FROM products) p "
       "WHERE coalesce(product_category_name, '') <> '' AND NOT EXISTS "
       "(SELECT 1 FROM category_names c WHERE c.product_category_name = p.product_category_name)"])


# --- orphan_report ---------------------------------------------------------

RELATIONS = (
    ("market_orders.customer_id->shoppers", "market_orders", "customer_id", "shoppers", "customer_id"),
    ("order_lines.order_id->market_orders", "order_lines", "order_id", "market_orders", "order_id"),
    ("order_lines.product_id->products", "order_lines", "product_id", "products", "product_id"),
    ("order_lines.seller_id->merchants", "order_lines", "seller_id", "merchants", "seller_id"),
    ("order_payments.order_id->market_orders", "order_payments", "order_id", "market_orders", "order_id"),
)


def orphan_report(t: Tables) -> DataFrame:
    """Distinct referring rows, and distinct key values, with no match in the referred table.

    Repeats are dropped on a table's row key and the reference alone, so no
    other column is read or shuffled. Orphans are counted per key value first.
    """
    distinct_rows = {"market_orders": distinct_orders, "order_lines": distinct_items, "order_payments": distinct_payments}
    parts = []
    for relation, src, key, ref, ref_key in RELATIONS:
        per_key = distinct_rows[src](t, key).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        orphans = per_key.join(getattr(t, ref).select(F.col(ref_key).alias(key)), key, "left_anti")
        parts.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"),
                                 F.count(key).cast("long").alias("orphan_keys"))
                     .select(F.lit(relation).alias("relation"), "orphan_rows", "orphan_keys"))
    return reduce(DataFrame.unionByName, parts)


ORPHAN_REPORT_SQL = "\n UNION ALL \n".join(
    f"SELECT '{rel}' AS relation, count(*) AS orphan_rows, count(DISTINCT x.{key}) AS orphan_keys "
    f"FROM (SELECT DISTINCT * FROM {src}) x WHERE NOT EXISTS (SELECT 1 FROM {ref} r WHERE r.{rk} = x.{key})"
    for rel, src, key, ref, rk in RELATIONS)


# --- untranslated_categories -----------------------------------------------

def untranslated_categories(t: Tables) -> DataFrame:
    used = t.products.filter(F.col("product_category_name").isNotNull())
    missing = used.join(t.category_names.select("product_category_name"), "product_category_name", "left_anti")
    return (missing.groupBy("product_category_name")
            .agg(F.countDistinct("product_id").cast("long").alias("products"))
            .orderBy(F.desc("products"), "product_category_name"))


UNTRANSLATED_CATEGORIES_SQL = """
SELECT product_category_name, count(DISTINCT product_id) AS products FROM products p
WHERE product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM category_names c WHERE c.product_category_name = p.product_category_name)
GROUP BY 1
"""


# --- product_category_labels -----------------------------------------------

def product_category_labels(t: Tables) -> DataFrame:
    return product_categories(t).dropDuplicates(["product_id"])


PRODUCT_CATEGORY_LABELS_SQL = PRELUDE + "SELECT DISTINCT product_id, product_category FROM cat"


# --- orders_without_items --------------------------------------------------

def orders_without_items(t: Tables) -> DataFrame:
    """Orders with no item rows. Both sides are partitioned on order_id, so the anti join is in place."""
    orders = distinct_orders(t, "order_status", PURCHASE)
    item_orders = distinct_items(t).select("order_id")
    return (orders.join(item_orders, "order_id", "left_anti")
            .select("order_id", F.lower("order_status").alias("order_status"),
                    month_label(parse_time(PURCHASE)).alias("order_month")))


ORDERS_WITHOUT_ITEMS_SQL = PRELUDE + """
SELECT order_id, lower(order_status) AS order_status, order_month FROM f
WHERE NOT EXISTS (SELECT 1 FROM i WHERE i.order_id = f.order_id)
"""


# --- quarantine_orders -----------------------------------------------------

def quarantine_split(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Split distinct delivered orders into (clean rows, (order_id, reason) of bad ones).

    Reasons, first that applies: missing_time, unparseable_time,
    delivered_before_purchase.
    """
    orders = distinct_orders(t, *t.market_orders.columns[1:], where=is_delivered())
    times = (PURCHASE, DELIVERED_AT, ESTIMATE)
    missing = reduce(lambda a, b: a | b, [~present(c) for c in times])
    bad_parse = reduce(lambda a, b: a | b, [parse_time(c).isNull() for c in times])
    reason = (F.when(missing, "missing_time")
              .when(bad_parse, "unparseable_time")
              .when(parse_time(DELIVERED_AT) < parse_time(PURCHASE), "delivered_before_purchase"))
    tagged = orders.withColumn("reason", reason)
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    bad = tagged.filter(F.col("reason").isNotNull()).select("order_id", "reason")
    return clean, bad


def quarantine_orders(t: Tables) -> DataFrame:
    return quarantine_split(t)[1]


QUARANTINE_ORDERS_SQL = PRELUDE + f"""
SELECT order_id, CASE
  WHEN coalesce(order_purchase_timestamp, '') = '' OR coalesce(order_delivered_customer_date, '') = ''
       OR coalesce(order_estimated_delivery_date, '') = '' THEN 'missing_time'
  WHEN purchase_time IS NULL OR delivery_time IS NULL OR estimate_time IS NULL THEN 'unparseable_time'
  WHEN delivery_time < purchase_time THEN 'delivered_before_purchase' END AS reason
FROM f WHERE delivered AND (
  coalesce(order_purchase_timestamp, '') = '' OR coalesce(order_delivered_customer_date, '') = ''
  OR coalesce(order_estimated_delivery_date, '') = ''
  OR purchase_time IS NULL OR delivery_time IS NULL OR estimate_time IS NULL
  OR delivery_time < purchase_time)
"""
