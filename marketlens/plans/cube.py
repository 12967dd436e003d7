"""Dashboard totals for every combination of its dimensions, as a table that a BI tool reads instead of item rows."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import mean2, money, percent2
from marketlens.operators import dashboard
from marketlens.operators.sql_common import r2
from marketlens.plans.jobs import write_table
from marketlens.session import output_dir
from marketlens.sources.tables import load_tables

DIMENSIONS = ("order_month", "customer_state", "seller_state", "product_category", "payment_type")
#: Dimensions in which one order can have several values.
ITEM_DIMENSIONS = ("seller_state", "product_category")


def _subsets(names: tuple[str, ...]) -> list[tuple[str, ...]]:
    return [chosen for size in range(len(names) + 1) for chosen in combinations(names, size)]


def dashboard_cube(dash: DataFrame) -> DataFrame:
    """Orders, items, revenue and delivery for all 32 subsets of DIMENSIONS.

    `dash` holds a row per item with one payment type per order. Distinct
    orders don't add up over sellers' states or categories, but do over all
    other dimensions. So orders are reduced once for each choice of the
    former, and totals over the latter come from these few sums.
    """
    order_dimensions = [d for d in DIMENSIONS if d not in ITEM_DIMENSIONS]
    parts = []
    for chosen in _subsets(ITEM_DIMENSIONS):
        keys = [d for d in DIMENSIONS if d in chosen or d in order_dimensions]
        orders = dash.groupBy("order_id", *keys).agg(
            F.count("*").alias("items"), F.sum("total_revenue").alias("revenue"), F.max("delivery_days").alias("days"),
            F.max((F.col("delivery_status") == "Late").cast("int")).alias("late"))
        sums = orders.groupBy(*keys).agg(
            F.count("*").alias("orders"), F.sum("items").alias("items"), F.sum("revenue").alias("revenue"), F.sum("days").alias("days"),
            F.count("days").alias("days_n"), F.coalesce(F.sum("late"), F.lit(0)).alias("late"))
        sets = [[F.col(d) for d in keys if d in chosen or d in others] for others in _subsets(tuple(order_dimensions))]
        names = F.concat_ws(",", *[F.when(F.grouping(d) == 0, d) for d in keys])
        totals = sums.groupingSets(sets, *keys).agg(
            names.alias("grouped_by"), F.sum("orders").alias("total_orders"), F.sum("items").alias("total_items"),
            money(F.sum("revenue")).alias("total_revenue"), mean2(F.sum("days"), F.sum("days_n")).alias("avg_delivery_days"),
            percent2(F.sum("late"), F.sum("orders")).alias("late_delivery_rate_percent"))
        missing = {d: F.lit(None).cast("string") for d in DIMENSIONS if d not in keys}
        parts.append(totals.where("total_orders is not null").withColumns(missing))
    return reduce(DataFrame.unionByName, parts).select(
        "grouped_by", *DIMENSIONS, "total_orders", "total_items", "total_revenue", "avg_delivery_days", "late_delivery_rate_percent")


def write_dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write the totals of the tables in `folder` in place of earlier ones; return them as read back."""
    path = f"{output_dir(spark, 'dashboard_cube')}/totals"
    write_table(dashboard_cube(dashboard.dashboard_dataset(load_tables(spark, folder), payment_grain="order")), path)
    return spark.read.parquet(path)


DASHBOARD_CUBE_SQL = f"""
WITH dash AS ({dashboard.DASHBOARD_DATASET_ORDER_GRAIN_SQL}),
x AS (SELECT {', '.join(f'grouping({d}) AS g{i}' for i, d in enumerate(DIMENSIONS))}, {', '.join(DIMENSIONS)},
             count(DISTINCT order_id) AS orders, count(*) AS items, sum(total_revenue) AS revenue,
             list(DISTINCT {{'o': order_id, 'd': delivery_days}}) AS days, count(DISTINCT order_id) FILTER (delivery_status = 'Late') AS late
      FROM dash GROUP BY CUBE ({', '.join(DIMENSIONS)}) HAVING count(*) > 0)
SELECT concat_ws(',', {', '.join(f"CASE g{i} WHEN 0 THEN '{d}' END" for i, d in enumerate(DIMENSIONS))}), {', '.join(DIMENSIONS)},
       orders, items, revenue, {r2("list_sum(list_transform(days, lambda x: x.d))", "len(list_filter(days, lambda x: x.d IS NOT NULL))")},
       {r2('100 * late', 'orders')}
FROM x
"""
