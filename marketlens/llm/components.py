"""Connected components of a link table by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Tie each node's larger neighbours to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return (both.where("b > a").join(least, "a")
            .select(F.col("low").alias("a"), "b").where("a < b").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Tie each node and its smaller neighbours to the smallest of them. Links have a < b."""
    least = links.groupBy("b").agg(F.min("a").alias("low"))
    moved = links.join(least, "b").select(F.col("low").alias("x"), F.col("a").alias("y"))
    return (moved.where("x < y").select(F.col("x").alias("a"), F.col("y").alias("b"))
            .unionByName(least.select(F.col("low").alias("a"), "b")).distinct())


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Return (node, component_id) for every node of links (a, b); the id is the smallest node reachable.

    Repeated, reversed and self links are allowed; rows with a null end are
    ignored. A node with thousands of links is spread over tasks: minima are
    combined before the shuffle and skewed joins are split.
    """
    links = (links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
             .distinct())
    links = stored(links, "links")
    mark = _mark(links)
    while mark[0]:
        links = stored(_small_star(_large_star(links)), "links")
        now = _mark(links)
        if now == mark:
            break
        mark = now
    return (links.select(F.col("b").alias("node"), F.col("a").alias("component_id"))
            .unionByName(links.select(F.col("a").alias("node"), F.col("a").alias("component_id")).distinct()))
