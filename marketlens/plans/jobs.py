"""Jobs that write tables: exports, cleaned copies, the full analysis run.

Every output folder is replaced as a whole on a rerun (`mode("overwrite")`),
and what a job reports is read back from what it wrote, so the returned
figures describe the files, not the plan that produced them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import replace
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.operators import dashboard, delivery, quality, revenue
from marketlens.operators.facts import DELIVERED_AT, ESTIMATE, PURCHASE, delivered_orders, distinct_items, product_categories
from marketlens.sources.tables import SCHEMAS, Tables, load_stored_tables, load_tables, table_path

DASHBOARD_SCHEMA = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_month", T.StringType()),
    T.StructField("customer_state", T.StringType()),
    T.StructField("seller_state", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("payment_type", T.StringType()),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("freight_value", T.DecimalType(18, 2)),
    T.StructField("total_revenue", T.DecimalType(19, 2)),
    T.StructField("delivery_days", T.IntegerType()),
    T.StructField("delivery_status", T.StringType()),
])


def run_concurrently(tasks: list[Callable[[], None]], parallel: int = 4) -> None:
    """Run independent write jobs, up to `parallel` at once, from driver threads.

    Each task submits its own Spark jobs; while one job's last small stage
    holds a few task slots, another's stages use the rest. The first
    failure is raised after the running tasks end.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        for done in [pool.submit(task) for task in tasks]:
            done.result()


def by_month(df: DataFrame) -> DataFrame:
    """Group rows by month for a partitioned write; a month too large for one task gets several."""
    return df.hint("rebalance", F.col("order_month"))


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


# --- dashboard export ------------------------------------------------------

def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The exported dashboard rows with their eleven columns in order.

    The month comes back from the folder names; a null month was written
    to Spark's default partition and reads back as null.
    """
    return spark.read.schema(DASHBOARD_SCHEMA).parquet(path).select(*DASHBOARD_SCHEMA.fieldNames())


def export_dashboard(dash: DataFrame, path: str) -> DataFrame:
    """Write dashboard rows partitioned by order_month; return rows written per month."""
    write_table(by_month(dash), path, partition_by="order_month")
    return (read_export(dash.sparkSession, path).groupBy("order_month")
            .agg(F.count(F.lit(1)).cast("long").alias("rows_written"))
            .orderBy("order_month"))


def export_dashboard_csv(dash: DataFrame, path: str) -> DataFrame:
    """Write dashboard rows as CSV with a header in every file; return them as read back.

    Null is an empty field and '' a quoted empty string.
    """
    (dash.write.mode("overwrite").option("header", True).option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return read_csv_table(dash.sparkSession, path, DASHBOARD_SCHEMA)


def dashboard_refresh(t: Tables, path: str) -> DataFrame:
    """Rebuild the dashboard from the raw tables, replace the export, return its headline figures."""
    write_table(by_month(dashboard.dashboard_dataset(t)), path, partition_by="order_month")
    return dashboard.kpis_of(read_export(t.spark, path))


# --- item_sales_facts ------------------------------------------------------

def item_sales_facts(t: Tables) -> DataFrame:
    """One row per distinct item of a delivered order, with labels looked up (null if unknown)."""
    return (distinct_items(t, "product_id", "seller_id", "price", "freight_value")
            .join(delivered_orders(t), "order_id")
            .join(t.shoppers.select("customer_id", "customer_state"), "customer_id", "left")
            .join(t.merchants.select("seller_id", "seller_state"), "seller_id", "left")
            .join(product_categories(t), "product_id", "left")
            .select("order_id", "order_item_id", "order_month", "customer_state", "seller_id",
                    "seller_state", F.coalesce("product_category", F.lit("unknown")).alias("product_category"),
                    "price", "freight_value"))


ITEM_SALES_FACTS_COLUMNS = ("order_id", "order_item_id", "order_month", "customer_state", "seller_id",
                            "seller_state", "product_category", "price", "freight_value")


def write_item_sales_facts(t: Tables, path: str) -> DataFrame:
    """Write the item fact table partitioned by order_month and return it as read back."""
    write_table(by_month(item_sales_facts(t)), path, partition_by="order_month")
    back = t.spark.read.parquet(path)
    return back.select(*ITEM_SALES_FACTS_COLUMNS)


# --- dedupe_raw_tables -----------------------------------------------------

def dedupe_tables(t: Tables, out_root: str, parallel: int = 4) -> DataFrame:
    """Write each table with every distinct row once (all columns compared, nulls equal).

    The seven tables are independent jobs, written up to `parallel` at once.
    """
    spark = t.spark
    paths = {name: table_path(out_root, name) for name, _ in t.items()}
    run_concurrently([lambda df=df, path=paths[name]: write_table(df.distinct(), path)
                      for name, df in t.items()], parallel)
    parts = []
    for name, df in t.items():
        rows_out = (spark.read.parquet(paths[name])
                    .agg(F.count(F.lit(1)).cast("long").alias("rows_out"))
                    .withColumn("table_name", F.lit(name)))
        rows_in = (df.agg(F.count(F.lit(1)).cast("long").alias("rows_in"))
                   .withColumn("table_name", F.lit(name)))
        parts.append(rows_in.join(rows_out, "table_name").select("table_name", "rows_in", "rows_out"))
    return reduce(DataFrame.unionByName, parts)


# --- quarantine_orders -----------------------------------------------------

def split_quarantine(t: Tables, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write clean delivered orders and quarantined ones with a reason; return the quarantine."""
    clean, bad = quality.quarantine_split(t)
    write_table(clean, clean_path)
    write_table(bad, quarantine_path)
    return t.spark.read.parquet(quarantine_path).select("order_id", "reason")


# --- full_analysis_run -----------------------------------------------------

REPORTS: dict[str, Callable[[Tables], DataFrame]] = {
    "table_row_counts": quality.table_row_counts,
    "monthly_revenue": revenue.monthly_revenue,
    "order_status_distribution": revenue.order_status_distribution,
    "monthly_delivery": delivery.monthly_delivery,
    "state_delivery": delivery.state_delivery,
    "high_volume_state_delivery": delivery.high_volume_state_delivery,
    "category_revenue": revenue.category_revenue,
    "seller_revenue": revenue.seller_revenue,
    "seller_delivery": delivery.seller_delivery,
    "category_delivery": delivery.category_delivery,
    "state_revenue": revenue.state_revenue,
    "payment_type_summary": revenue.payment_type_summary,
    "dashboard_dataset": dashboard.dashboard_dataset,
}


def check_schemas(t: Tables) -> None:
    """Fail before any report if a table lacks a column or stores it with another type."""
    problems = []
    for name, df in t.items():
        stored = {f.name: f.dataType for f in df.schema.fields}
        for field in SCHEMAS[name].fields:
            if field.name not in stored:
                problems.append(f"{name}.{field.name} is missing")
            elif stored[field.name] != field.dataType:
                problems.append(f"{name}.{field.name} is {stored[field.name].simpleString()}, "
                                f"expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError("schema check failed: " + "; ".join(problems))


#: The large tables that several reports read, with the columns used; the first is the key they are joined by.
HELD = {
    "market_orders": ("order_id", "customer_id", "order_status", PURCHASE, DELIVERED_AT, ESTIMATE),
    "order_lines": ("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
    "order_payments": ("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"),
    "shoppers": ("customer_id", "customer_state"),
}


@contextmanager
def held_by_key(t: Tables, tables: dict[str, tuple[str, ...]] = HELD) -> Iterator[Tables]:
    """The tables with the named ones shuffled by their first column once and held on the executors' disks.

    Dropping copies and joining by that key then need no further shuffle of
    them, however many queries do so. The number of partitions must be the
    session's, or Spark would shuffle the rows again for each query.
    """
    partitions = int(t.spark.conf.get("spark.sql.shuffle.partitions"))
    held = {name: getattr(t, name).select(*columns).repartition(partitions, columns[0]).persist(StorageLevel.DISK_ONLY)
            for name, columns in tables.items()}
    try:
        run_concurrently([df.count for df in held.values()])
        yield replace(t, **held)
    finally:
        for df in held.values():
            df.unpersist()


def _write_report(t: Tables, name: str, out_root: str) -> None:
    path = f"{out_root}/{name}"
    write_table(REPORTS[name](t), path)
    if name == "dashboard_dataset":
        export_dashboard(t.spark.read.parquet(path), f"{out_root}/dashboard_export")


def full_analysis_run(spark: SparkSession, tables_dir: str, out_root: str,
                      parallel_reports: int = 4) -> DataFrame:
    """Check the stored schemas, write every report as its own table, export the dashboard.

    The reports are independent Spark jobs over the same tables; up to
    `parallel_reports` of them are submitted at once from separate threads,
    so the stages of one fill the task slots that another's small final
    stages leave idle. They share one shuffle of the large tables. Returns
    one row per written output with the rows it holds, counted from the
    written files.
    """
    check_schemas(load_stored_tables(spark, tables_dir))
    t = load_tables(spark, tables_dir)
    with held_by_key(t) as held:
        run_concurrently([lambda name=name: _write_report(t if name == "table_row_counts" else held, name, out_root)
                          for name in REPORTS], parallel_reports)
    counts = [spark.read.parquet(f"{out_root}/{name}")
              .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("output_name"), "row_count")
              for name in REPORTS]
    return reduce(DataFrame.unionByName, counts)


# --- load_raw_tables -------------------------------------------------------

# A marker no field holds: with it, an empty unquoted field reads as null and
# a quoted empty string ("") reads as ''.
_NO_NULL_MARKER = "\u0000"


def _files_by_header(spark: SparkSession, folder: str) -> list[list[str]]:
    """The files of a folder, those with the same header line together."""
    lines = spark.read.text(folder).select(F.col("_metadata.file_path").alias("file"), "value",
                                           F.col("_metadata.file_block_start").alias("block"),
                                           F.monotonically_increasing_id().alias("line"))
    headers = (lines.filter("block = 0").groupBy("file")
               .agg(F.min_by("value", "line").alias("header"))
               .groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")))
    groups = sorted(r.files for r in headers.collect())
    if not groups:
        raise ValueError(f"{folder}: no file with a header")
    return groups


def read_csv_table(spark: SparkSession, folder: str, schema: T.StructType,
                   multi_line: bool = True, blank_as_null: bool = False) -> DataFrame:
    """Read one folder of headed CSV files by column name into the declared schema.

    Columns may come in any order and extra columns are ignored; a missing
    declared column fails the load. An empty field reads as null and a
    quoted empty string as ''; `blank_as_null` turns '' in text columns
    into null as well, for callers whose reports should treat a blank as
    unknown. With `multi_line` (the default) a quoted
    field may hold line breaks; Spark then reads each file whole in one
    task, so a large export should arrive as many files. Exports known to
    have no line breaks inside fields can pass False, and Spark splits each
    file by `spark.sql.files.maxPartitionBytes`.
    """
    def typed(f: T.StructField) -> Column:
        value = F.col(f"`{f.name}`").cast(f.dataType)
        if blank_as_null and isinstance(f.dataType, T.StringType):
            value = F.nullif(value, F.lit(""))
        return value.alias(f.name)

    frames = []
    for files in _files_by_header(spark, folder):
        raw = (spark.read.option("header", True).option("inferSchema", False)
               .option("nullValue", _NO_NULL_MARKER).option("escape", '"').option("multiLine", multi_line)
               .option("encoding", "UTF-8").csv(files))
        missing = [f.name for f in schema.fields if f.name not in raw.columns]
        if missing:
            raise ValueError(f"{files[0]}: missing column(s) {', '.join(missing)}")
        frames.append(raw.select(*[typed(f) for f in schema.fields]))
    return reduce(DataFrame.unionByName, frames)


def load_csv_tables(spark: SparkSession, csv_root: str, out_root: str, multi_line: bool = True,
                    parallel: int = 4, blank_as_null: bool = False) -> DataFrame:
    """Load `<csv_root>/<table>/` CSV folders into Parquet tables; report rows loaded.

    Every folder is checked for its columns before any table is written,
    then the tables are loaded up to `parallel` at once.
    """
    frames = {name: read_csv_table(spark, f"{csv_root.rstrip('/')}/{name}", schema, multi_line,
                                   blank_as_null)
              for name, schema in SCHEMAS.items()}
    run_concurrently([lambda df=df, name=name: write_table(df, table_path(out_root, name))
                      for name, df in frames.items()], parallel)
    counts = [spark.read.parquet(table_path(out_root, name))
              .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
              .select(F.lit(name).alias("table_name"), "row_count")
              for name in SCHEMAS]
    return reduce(DataFrame.unionByName, counts)
