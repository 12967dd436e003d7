"""Mixing the documents of many sources to target weights.

Each source's documents stand in a random but fixed order and are cut into
blocks. A source is taken once, twice or in part, so that its words meet its
target. A tree of multivariate hypergeometric draws then deals every source's
blocks out among the output shards: each split halves the blocks exactly, as
if they had been shuffled together. A shard's documents are shuffled on their
own at the end, so no task ever sees more than one shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored

#: Weights of the sources in code point order, repeating.
WEIGHTS = (3, 1, 2)
#: Words in the mix, in parts of all words, and the most that a source or document is repeated.
SHARE, MOST = 1.5, 2
#: Words of a block, and blocks of an output shard.
BLOCK_WORDS, SHARD_BLOCKS = 50_000, 100
#: Levels of the tree that one task splits before its nodes are dealt out again.
LEVELS = 8
SEED = 17
_TURNS = 1 << 60


def word_count(text: str = "text"):
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _turn():
    """A document's fixed random place in its source."""
    return F.pmod(F.xxhash64(F.lit(SEED), "doc_id", F.length("text")), F.lit(_TURNS))


def source_targets(sizes: DataFrame) -> DataFrame:
    """Per source of (source, size): source_size, weight and target.

    The targets sum to SHARE times all words. A target that would exceed MOST
    times its source's size stops there, and the others share the excess by
    weight. The windows run over one row per source.
    """
    alone = Window.partitionBy()
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    ordered = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    t = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
         .withColumn("source_id", F.row_number().over(ordered) - 1)
         .withColumn("weight", F.element_at(weights, (F.col("source_id") % len(WEIGHTS) + 1).cast("int")))
         .withColumn("most", F.col("source_size") * MOST))
    full = Window.partitionBy().orderBy(F.col("most") / F.col("weight"), "source_id")
    before, after = full.rowsBetween(Window.unboundedPreceding, -1), full.rowsBetween(0, Window.unboundedFollowing)
    wanted = SHARE * F.sum("source_size").over(alone)
    left = wanted - F.coalesce(F.sum("most").over(before), F.lit(0))
    t = t.withColumn("stops", left * F.col("weight") >= F.col("most") * F.sum("weight").over(after))
    level = ((wanted - F.coalesce(F.sum(F.when(F.col("stops"), F.col("most"))).over(alone), F.lit(0)))
             / F.sum(F.when(~F.col("stops"), F.col("weight"))).over(alone))
    return t.select("source_id", "source", "source_size", "weight",
                    F.when(F.col("stops"), F.col("most").cast("double"))
                    .otherwise(F.least(level * F.col("weight"), F.col("most"))).alias("target"))


def _last_turns(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole passes over it, and `until`: documents before this turn are taken once more.

    The place where the words reach the target is narrowed down twice by sums
    over 4096 ranges of turns; only the last range is read document by document.
    """
    t = (targets.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size")))
                            .otherwise(0).cast("long"))
         .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")))
    docs = sizes.join(t.where("rest > 0").select("source", "source_id", "rest"),
                      sizes["source"].eqNullSafe(t["source"])).select("source_id", "turn", "size", "rest")
    in_order = Window.partitionBy("source_id").orderBy("place")
    for shift in (48, 36, 0):
        parts = (docs.groupBy("source_id", F.shiftright("turn", shift).alias("place"))
                 .agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
                 .withColumn("sum", F.sum("words").over(in_order)))
        reached = (parts.where("sum >= rest").groupBy("source_id")
                   .agg(F.min(F.struct("place", (F.col("rest") - F.col("sum") + F.col("words")).alias("rest"), "words"))
                        .alias("at")).select("source_id", "at.*"))
        if shift:
            docs = (docs.drop("rest").join(reached.drop("words").withColumnRenamed("source_id", "s"),
                                           (F.col("source_id") == F.col("s")) & (F.shiftright("turn", shift) == F.col("place")))
                    .select("source_id", "turn", "size", "rest"))
    # The document on the border is taken if that comes nearer to the target.
    until = reached.select("source_id", (F.col("place") + (2 * F.col("rest") >= F.col("words")).cast("long")).alias("until"))
    return t.join(until, "source_id", "left").withColumn("until", F.coalesce("until", F.lit(0).cast("long")))


def _split(first: int, shards: int, sources: np.ndarray, quotas: np.ndarray, levels: int) -> Iterator[tuple]:
    if shards == 1 or not levels:
        yield first, shards, sources.tolist(), quotas.tolist()
        return
    rng = np.random.default_rng([SEED, first, shards])
    half = shards // 2
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    for start, n, part in ((first, half, left), (first + half, shards - half, quotas - left)):
        has = part > 0
        yield from _split(start, n, sources[has], part[has], levels - 1)


def deal_blocks(quotas: DataFrame, shards: int) -> DataFrame:
    """Deal the blocks of (source_id, quota) out among shards: a row per block with source_id, position and shard."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                parts = _split(row["first"], row["shards"], np.array(row["sources"], np.int64),
                               np.array(row["quotas"], np.int64), LEVELS)
                for part in parts:
                    yield pa.RecordBatch.from_pydict(dict(zip(names, ([x] for x in part))), pa.schema(types))

    names = ["first", "shards", "sources", "quotas"]
    types = list(zip(names, (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()))))
    nodes = (quotas.where("quota > 0").agg(F.sort_array(F.collect_list(F.struct("source_id", "quota"))).alias("all"))
             .select(F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("shards"),
                     F.expr("transform(all, x -> cast(x.source_id as long))").alias("sources"),
                     F.expr("transform(all, x -> cast(x.quota as long))").alias("quotas")))
    for level in range(0, max(1, (shards - 1).bit_length()), LEVELS):
        nodes = (nodes.repartition("first") if level else nodes).mapInArrow(
            split, "first long, shards long, sources array<long>, quotas array<long>")
    ends = Window.partitionBy("source_id").orderBy("shard")
    return (nodes.select(F.col("first").alias("shard"), F.explode(F.arrays_zip("sources", "quotas")).alias("x"))
            .select("shard", F.col("x.sources").alias("source_id"), F.col("x.quotas").alias("quota"))
            .withColumn("end", F.sum("quota").over(ends))
            .select("shard", "source_id", F.explode(F.sequence(F.col("end") - F.col("quota"), F.col("end") - 1))
                    .alias("position")))


class Mix(NamedTuple):
    """What to take: the documents' sizes and turns, each source's figures, each block's shard."""

    sizes: DataFrame
    sources: DataFrame
    blocks: DataFrame
    shards: int


def plan_mix(docs: DataFrame) -> Mix:
    """Decide how much of each source to take and where each of its blocks goes."""
    sizes = stored(docs.select("doc_id", "source", _turn().alias("turn"), word_count().alias("size")), "sizes")
    sources = _last_turns(sizes, source_targets(sizes))
    blocks = F.greatest(F.lit(1), F.ceil(F.col("source_size") / BLOCK_WORDS)).cast("long")
    sources = stored(sources.withColumn("blocks", blocks).withColumn(
        "quota", F.col("passes") * F.col("blocks")
        + F.when(F.col("until") > 0, _block(F.col("until") - 1) + 1).otherwise(0)), "sources")
    total = sources.agg(F.sum("quota")).first()[0] or 0
    shards = max(1, -(-total // SHARD_BLOCKS))
    return Mix(sizes, sources, stored(deal_blocks(sources, shards), "blocks"), int(shards))


def _block(turn):
    """The block of its source that a turn lies in."""
    return F.floor(turn / F.lit(float(_TURNS)) * F.col("blocks")).cast("long")


def take_documents(docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Add its source's figures and copies, how often the mix takes it, to each document of (source, turn, ...)."""
    s = sources.withColumnRenamed("source", "of_source")
    return (docs.join(s, docs["source"].eqNullSafe(s["of_source"])).drop("of_source")
            .withColumn("copies", (F.col("passes") + (F.col("turn") < F.col("until")).cast("long")).cast("int")))


def place_copies(taken: DataFrame, blocks: DataFrame) -> DataFrame:
    """A row for each copy of a document, with copy (from 0) and the shard it goes to.

    A second pass over a source starts half way round, so that a document's copies fall into different shards.
    """
    copies = taken.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1)))
    turned = F.pmod(_block(F.col("turn")) + F.col("copy") * F.floor(F.col("blocks") / 2), F.col("blocks"))
    return copies.withColumn("position", F.when(F.col("copy") < F.col("passes"), F.col("copy") * F.col("blocks") + turned)
                             .otherwise(F.col("copy") * F.col("blocks") + _block(F.col("turn")))
                             ).join(blocks, ["source_id", "position"])


def mix_documents(docs: DataFrame) -> DataFrame:
    """The mixed documents, in the columns of docs, a row for each time that a document is taken.

    Reads doc_id, text and source; other columns are carried along. Sources
    weigh WEIGHTS in code point order, null last. A source's words come as
    near to its target as whole documents allow, and no document is taken
    more than MOST times. Reruns over equal rows give the same mix. Each
    partition holds whole shards in shuffled order. Empty and null texts have
    no words; they are taken as often as their place in the source says.
    """
    packed = docs.select("source", _turn().alias("turn"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    mix = plan_mix(docs)
    placed = place_copies(take_documents(packed, mix.sources), mix.blocks)
    return (placed.select("shard", F.xxhash64(F.lit(SEED + 1), "turn", "copy").alias("order"), "row")
            .repartition(mix.shards, "shard").sortWithinPartitions("shard", "order").select("row.*"))


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document of the documents table in `folder` the mix takes.

    Returns doc_id, size (words), source_size, target (words wanted of its
    source), taken (words of all its copies; 0 if the mix leaves it out) and
    shards, the output shards that the copies go to. Rows that repeat are
    documents of their own.
    """
    return words_taken(spark.read.parquet(f"{folder}/documents.parquet"))


def words_taken(docs: DataFrame) -> DataFrame:
    """What `mixed_words` returns, for any documents with doc_id, text and source."""
    mix = plan_mix(docs)
    taken = take_documents(mix.sizes.withColumn("row", F.monotonically_increasing_id()), mix.sources)
    placed = (place_copies(taken, mix.blocks).groupBy("row", "doc_id", "size", "source_size", "target")
              .agg(F.sum("size").alias("taken"), F.sort_array(F.collect_set("shard")).alias("shards")).drop("row"))
    left_out = taken.where("copies = 0").select("doc_id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"),
                                                F.array().cast("array<long>").alias("shards"))
    return placed.unionByName(left_out)
