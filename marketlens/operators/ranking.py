"""Exact ranks over large populations without a single-task window.

A window ordered over a whole population (or over one huge group) sorts it
in one task. Here a rank is derived from counts instead:

    rank(v) = 1 + number of members whose value comes strictly before v

Members are first reduced to distinct values with their multiplicity, so a
value shared by a third of all members is one row. The distinct values are
cut into buckets at approximate quantiles; the exact count of members in
each earlier bucket gives an offset, and a window inside one bucket (a
bounded slice of the distinct values) gives the rest. The result is exact;
the quantiles only balance the buckets.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _with_bucket(vals: DataFrame, value: str, bounds: list[float]) -> DataFrame:
    """Add `_b`: the number of bounds at or below the value, found by binary search."""
    if not bounds:
        return vals.withColumn("_b", F.lit(0))
    split = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="_v", outputCol="_b", handleInvalid="keep")
    return split.transform(vals.withColumn("_v", F.col(value).cast("double"))).withColumn("_b", F.col("_b").cast("int")).drop("_v")


def rank_before(df: DataFrame, value: str, *, descending: bool = False,
                by: tuple[str, ...] = (), buckets: int | None = None) -> DataFrame:
    """Add `_before`: members (rows) of the same `by` group whose value comes first.

    Order is ascending by value (descending if asked); rows with equal values
    tie and share the count. Null values are not ranked (`_before` null).
    Returns df with `_before` (long) and `_group_size` (rows in its group).
    """
    spark = df.sparkSession
    keys = [*by, value]
    vals = df.filter(F.col(value).isNotNull()).groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    n_buckets = buckets or max(1, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    if n_buckets > 1:
        probs = [i / n_buckets for i in range(1, n_buckets)]
        raw = vals.select(F.col(value).cast("double").alias(value)).approxQuantile(value, probs, 1.0 / (4 * n_buckets))
        bounds = sorted(set(raw))
    else:
        bounds = []
    # Buckets in rank order: reversed for a descending rank.
    vals = _with_bucket(vals, value, bounds)
    if descending:
        vals = vals.withColumn("_b", -F.col("_b"))

    per_bucket = vals.groupBy(*by, "_b").agg(F.sum("_m").alias("_bm"))
    grp = Window.partitionBy(*by) if by else Window.partitionBy()
    earlier = grp.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = (per_bucket
                  .withColumn("_offset", F.coalesce(F.sum("_bm").over(earlier), F.lit(0)))
                  .withColumn("_group_size", F.sum("_bm").over(grp))
                  .select(*by, "_b", "_offset", "_group_size"))

    order = F.col(value).desc() if descending else F.col(value).asc()
    inside = Window.partitionBy(*by, "_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (vals.withColumn("_within", F.coalesce(F.sum("_m").over(inside), F.lit(0)))
              .join(per_bucket, [*by, "_b"])
              .select(*keys, (F.col("_offset") + F.col("_within")).cast("long").alias("_before"),
                      F.col("_group_size").cast("long").alias("_group_size")))
    return df.join(ranked, keys, "left")


def tile_score(before: Column, size: Column, tiles: int = 5) -> Column:
    """1 + floor(tiles * (rank - 1) / n) for rank = before + 1."""
    return (F.lit(1) + F.call_function("div", before * tiles, size)).cast("int")
