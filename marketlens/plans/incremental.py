"""Keyed merges and batch-by-batch refreshes that survive a stop and restart.

`merge_by_key` keeps a table as numbered versions, a folder each. A merge
reads the newest complete version, replaces rows whose key appears in the
batch, adds new keys, and writes the result as the next version, so a
reader never sees a half-replaced table and a repeated merge of the same
batch changes no row.

`refresh_dashboard_in_batches` adds the dashboard rows of one order batch
at a time. Each batch is one write to a folder of its own, which holds its
rows and a record of its orders. A folder counts once its write is complete,
so a restart redoes at most the batch that was interrupted.

Before its loop, a call writes the orders, items, payments and shoppers of
the batches it has still to do once, partitioned by batch, so each batch
reads only its own rows instead of scanning every item and payment again.
Products and merchants, which every batch looks up, are shuffled once.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.columns import is_eligible, present
from marketlens.operators.dashboard import dashboard_dataset
from marketlens.operators.facts import PURCHASE
from marketlens.plans.jobs import DASHBOARD_SCHEMA, HELD, held_by_key
from marketlens.session import committed_folders
from marketlens.sources.tables import Tables


# --- versioned keyed table -------------------------------------------------

def current_version(spark: SparkSession, root: str) -> tuple[int, DataFrame | None]:
    """Number of the newest completely written version (0 if none) and its rows."""
    versions = committed_folders(spark, root)
    if not versions:
        return 0, None
    return int(versions[-1].rsplit("/", 1)[1].split("-")[0]), spark.read.parquet(versions[-1])


def merge_by_key(spark: SparkSession, root: str, batch: DataFrame, key: str = "order_id") -> DataFrame:
    """Merge a batch into the keyed table at `root`; return the new version's rows.

    Repeated identical rows of the batch count once. Stored rows whose key
    is in the batch are replaced, the rest kept; both sides are partitioned
    on the key, so the anti join needs no further shuffle. An interrupted
    merge leaves a folder that no later merge or reader looks at.
    """
    batch_rows = batch.repartition(key).distinct()
    version, stored = current_version(spark, root)
    if stored is None:
        merged = batch_rows
    else:
        kept = stored.select(*batch.columns).join(batch_rows.select(key), key, "left_anti")
        merged = kept.unionByName(batch_rows)
    target = f"{root.rstrip('/')}/{version + 1:08d}-{uuid.uuid4().hex[:8]}"
    merged.write.parquet(target)
    return spark.read.parquet(target).select(*batch.columns)


# --- batch-by-batch dashboard ----------------------------------------------

NO_TIME_BATCH = "none"


def batch_key() -> F.Column:
    """An order's batch: the first seven characters of its purchase text, or 'none' if blank."""
    return F.when(present(PURCHASE), F.substring(PURCHASE, 1, 7)).otherwise(F.lit(NO_TIME_BATCH))


def order_batches(orders: DataFrame) -> list[str]:
    """Batch keys of orders in processing order: ascending, the blank-time batch last.

    One key per purchase month; the list is small whatever the data size.
    """
    keys = [r[0] for r in orders.select(batch_key().alias("b")).distinct().collect()]
    timed = sorted(k for k in keys if k != NO_TIME_BATCH)
    return timed + ([NO_TIME_BATCH] if NO_TIME_BATCH in keys else [])


#: Marks the rows that record an order as processed, with its state at that time.
ELIGIBLE = "was_eligible"


def _was_eligible() -> F.Column:
    """Whether the order had dashboard rows: delivered, and none of its times blank."""
    return F.coalesce(is_eligible(), F.lit(False))


def _written(spark: SparkSession, out_root: str) -> DataFrame | None:
    folders = committed_folders(spark, f"{out_root}/batches")
    schema = T.StructType([*DASHBOARD_SCHEMA.fields, T.StructField(ELIGIBLE, T.BooleanType())])
    return spark.read.schema(schema).parquet(*folders) if folders else None


def new_orders(t: Tables, out_root: str) -> DataFrame:
    """Orders that no earlier batch has processed, or only before they were eligible for the dashboard."""
    written = _written(t.spark, out_root)
    if written is None:
        return t.market_orders
    done = written.filter(F.col(ELIGIBLE).isNotNull()).select("order_id", ELIGIBLE)
    return (t.market_orders.withColumn(ELIGIBLE, _was_eligible())
            .join(done, ["order_id", ELIGIBLE], "left_anti").select(*t.market_orders.columns))


BATCH = "batch"

# Tables split by batch before a call's loop, with the key that ties each
# row to its order's batch. Merchants, products and labels are read whole:
# a product or seller sold in every batch would be written once per batch,
# which costs as much as reading the lookup again for each.
_STAGED_BY = {"market_orders": None, "order_lines": "order_id", "order_payments": "order_id",
              "shoppers": "customer_id"}

# Lookups of every batch, by the key they are joined on.
_LOOKUPS = {"products": ("product_id", "product_category_name"), "merchants": ("seller_id", "seller_state")}


def _stage_batches(t: Tables, fresh: DataFrame, staging: str, todo: list[str]) -> Tables:
    """Write the rows of the `fresh` orders' `todo` batches partitioned by batch; return them as tables.

    Each item, payment and shopper row takes the batch of the order it
    belongs to, as written: finding the fresh orders again for each table
    would compare all orders with the processed ones each time. Only the
    columns that the dashboard needs are moved.
    """
    frames = {}
    for name, key in _STAGED_BY.items():
        if key is None:
            df = fresh.select(*HELD[name], batch_key().alias(BATCH)).filter(F.col(BATCH).isin(todo))
        else:
            batches = frames["market_orders"].select(key, BATCH).repartition(key).distinct()
            df = getattr(t, name).select(*HELD[name]).join(batches, key)
        path = f"{staging}/{name}"
        df.sortWithinPartitions(BATCH).write.partitionBy(BATCH).parquet(path)
        schema = T.StructType([*getattr(t, name).select(*HELD[name]).schema.fields, T.StructField(BATCH, T.StringType())])
        frames[name] = t.spark.read.schema(schema).parquet(path)
    return replace(t, **frames)


def _batch_tables(staged: Tables, key: str) -> Tables:
    return Tables(**{name: (df.filter(F.col(BATCH) == key).drop(BATCH) if name in _STAGED_BY else df)
                     for name, df in staged.items()})


def refresh_dashboard_in_batches(t: Tables, out_root: str, stop_after: int | None = None) -> list[str]:
    """Process the new orders' batches in order, adding each batch's dashboard rows.

    Returns the batches processed in this call. `stop_after` ends the call
    after that many batches, as a stop would. An order that arrives later for
    a month already processed is new, and is added by the next call.
    """
    fresh = new_orders(t, out_root)
    todo = order_batches(fresh)[:stop_after]
    if not todo:
        return []
    staged = _stage_batches(t, fresh, f"{out_root}/staging-{uuid.uuid4().hex[:8]}", todo)
    with held_by_key(staged, _LOOKUPS) as ready:
        for key in todo:
            batch = _batch_tables(ready, key)
            record = batch.market_orders.select("order_id", _was_eligible().alias(ELIGIBLE)).distinct()
            (dashboard_dataset(batch).unionByName(record, allowMissingColumns=True)
             .write.parquet(f"{out_root}/batches/{uuid.uuid4().hex}"))
    return todo


def read_batched_dashboard(spark: SparkSession, out_root: str) -> DataFrame:
    """All dashboard rows written so far, with the eleven dashboard columns."""
    written = _written(spark, out_root)
    if written is None:
        return spark.createDataFrame([], DASHBOARD_SCHEMA)
    return written.filter(F.col(ELIGIBLE).isNull()).select(*DASHBOARD_SCHEMA.fieldNames())
