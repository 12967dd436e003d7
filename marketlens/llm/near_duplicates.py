"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped comparisons.

Each distinct shingle set gets one signature from a single hash pass. Bins
that stay empty copy a filled bin chosen at random for that bin (optimal
densification), so short texts keep full signatures. Sets that agree on a
whole band share a bucket. Every member of a bucket is compared with the
bucket's center; only members that this leaves in different groups are
then compared with each other. Similarity is always taken over full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.components import components
from marketlens.llm.shingles import mix, shingle_sets
from marketlens.llm.tables import rows_named, stored, utf8

#: A pair at similarity 0.75 shares no band once in about 12,000 pairs.
BANDS, ROWS = 48, 6
MIN_SIMILARITY_PERCENT = 75
#: Hash ranges whose parity is compared before full sets are; it tells apart sets of up to about this many shingles.
PARITY_BITS = 1024


@cache
def _orders(bins: int) -> np.ndarray:
    """For each bin, the random order in which it looks for a filled bin."""
    return np.random.default_rng(1).permuted(np.tile(np.arange(bins), (bins, 1)), axis=1)


def signature(shingles: np.ndarray, bins: int = BANDS * ROWS) -> np.ndarray:
    """One-permutation MinHash of an ascending, non-empty set of hashes."""
    place = ((shingles >> np.uint64(32)) * np.uint64(bins)) >> np.uint64(32)
    filled, first = np.unique(place, return_index=True)
    out = np.zeros(bins, np.uint64)
    have = np.zeros(bins, bool)
    filled = filled.astype(np.int64)
    out[filled], have[filled] = shingles[first], True
    empty = np.flatnonzero(~have)
    if len(empty):
        order = _orders(bins)[empty]
        out[empty] = out[order[np.arange(len(empty)), have[order].argmax(axis=1)]]
    return out


def _bands(values: np.ndarray) -> np.ndarray:
    weights = mix(np.arange(11, 11 + ROWS, dtype=np.uint64)) | np.uint64(1)
    return mix((values.reshape(BANDS, ROWS) * weights).sum(axis=1) + np.arange(BANDS, dtype=np.uint64))


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether each of PARITY_BITS hash ranges holds an odd number of shingles.

    Two sets differ in at least as many shingles as ranges with unequal
    parity, which rules pairs out without ever losing a similar one.
    """
    odd = np.bincount((shingles & np.uint64(PARITY_BITS - 1)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
            sizes, marks, bands, odd = [], [], [], [np.zeros(0, np.int64)]
            for shingles in shingle_sets(*utf8(part.column("text"))):
                sizes.append(len(shingles))
                marks.append(mix(shingles).sum(dtype=np.uint64))
                odd.append(parities(shingles))
                bands.append(_bands(signature(shingles)) if len(shingles) else np.zeros(0, np.uint64))
            ends = np.concatenate([[0], np.cumsum([len(b) for b in bands])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()),
                pa.array(np.array(marks, np.uint64).view(np.int64)),
                pa.ListArray.from_arrays(ends, np.concatenate(bands).view(np.int64)),
                pa.ListArray.from_arrays(np.arange(len(sizes) + 1, dtype=np.int32) * (PARITY_BITS // 64), np.concatenate(odd)),
            ], ["doc_id", "n_shingles", "set_hash", "bands", "parities"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(i, 1000) for i in range(0, batch.num_rows, 1000)):
            sets = [s.tobytes() for s in shingle_sets(*utf8(part.column("text")))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id").cast(pa.int64()), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets are similar enough."""
    for batch in batches:
        left, right = batch.column("left_set"), batch.column("right_set")
        keep = np.zeros(batch.num_rows, bool)
        for i in range(batch.num_rows):
            a = np.frombuffer(left[i].as_buffer(), np.uint64)
            b = np.frombuffer(right[i].as_buffer(), np.uint64)
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            keep[i] = 100 * common >= MIN_SIMILARITY_PERCENT * (len(both) - common)
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep))


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar over full shingle sets.

    Only texts named in a pair are read again, and only their sets are shuffled.
    """
    named = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = stored(rows_named(docs, named).mapInArrow(_sets, "doc_id long, shingles binary")
                  .dropDuplicates(["doc_id"]), "sets")
    left = rows_named(sets, pairs.select(F.col("a").alias("doc_id")))
    joined = (pairs.join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right_set")), "b")
              .join(left.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left_set")), "a"))
    return joined.select("a", "b", "left_set", "right_set").mapInArrow(_shared, "a long, b long")


def _alike_in_size(a: str, b: str):
    return ((100 * F.least(a, b)) >= (MIN_SIMILARITY_PERCENT * F.greatest(a, b)))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Group documents whose 5-word shingle sets have a Jaccard similarity of at least 0.75.

    Reads doc_id and text; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id reachable
    through links) and kept (true for that document). Null, empty and blank
    texts have no shingles and link with nothing. Rows with equal text form a
    group; rows that repeat a doc_id count as one document. A null doc_id
    links with nothing, has a null component_id and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sketches = stored(docs.mapInArrow(_sketch, "doc_id long, n_shingles long, set_hash long, bands array<long>, "
                                               "parities array<long>"), "sketches")
    distinct_sets = stored(
        sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_hash", "n_shingles")
        .agg(F.min("doc_id").alias("first_id")), "distinct_sets")
    members = (sketches.join(distinct_sets.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
               .select("doc_id", "n_shingles", F.explode("bands").alias("band")))
    # A sort-merge join at every size: both sides grow with the input, and a small run shows what a large one needs.
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").hint("merge")
    shared = stored(members.join(shared, "band"), "shared_buckets")
    # The text that others were copied from meets more of them than they meet each other, so it makes the best center.
    met = shared.groupBy("doc_id").agg(F.sum("n").alias("met"))
    centers = (shared.join(met, "doc_id").groupBy("band").agg(F.max(F.struct("met", "doc_id", "n_shingles")).alias("c"))
               .select("band", F.col("c.doc_id").alias("center"), F.col("c.n_shingles").alias("center_size")))
    buckets = stored(shared.drop("n").join(centers, "band"), "buckets")

    star = (buckets.where("doc_id <> center").where(_alike_in_size("n_shingles", "center_size"))
            .select(F.col("center").alias("a"), F.col("doc_id").alias("b")).distinct())
    star = stored(star, "star")
    links = stored(_confirmed(star, docs), "star_links")
    groups = stored(components(links), "groups")

    # A bucket's members outside its largest group meet the members of its other groups.
    placed = stored(
        buckets.select("band", "doc_id", "n_shingles")
        .join(groups.select(F.col("node").alias("doc_id"), F.col("component_id").alias("grp")), "doc_id", "left")
        .withColumn("grp", F.coalesce("grp", "doc_id")), "placed")
    largest = (placed.groupBy("band", "grp").agg(F.count("*").alias("n"))
               .groupBy("band").agg(F.max(F.struct("n", "grp")).alias("top"), F.count("*").alias("groups"))
               .where("groups > 1").select("band", F.col("top.grp").alias("main")))
    placed = stored(placed.join(largest, "band"), "unsettled")
    own_bands = placed.groupBy("doc_id").agg(F.collect_list("band").alias("bands"))
    odd = rows_named(sketches, own_bands).select("doc_id", "parities").dropDuplicates(["doc_id"])
    placed = placed.join(own_bands.join(odd, "doc_id"), "doc_id")
    apart = placed.where("grp <> main").select(
        "band", F.col("doc_id").alias("other"), F.col("n_shingles").alias("other_size"), F.col("grp").alias("other_grp"),
        F.col("bands").alias("other_bands"), F.col("parities").alias("other_parities"))
    # Spelled out term by term, as compiled code: array functions with a lambda are interpreted, once for each pair.
    unequal = sum(F.bit_count(F.col("parities")[i].bitwiseXOR(F.col("other_parities")[i])) for i in range(PARITY_BITS // 64))
    # Two texts that meet in several buckets are paired in one of them.
    rest = (placed.join(apart, "band").where("grp <> other_grp and (grp = main or doc_id < other)")
            .where(_alike_in_size("n_shingles", "other_size"))
            .where((100 + MIN_SIMILARITY_PERCENT) * unequal
                   <= (100 - MIN_SIMILARITY_PERCENT) * (F.col("n_shingles") + F.col("other_size")))
            .where("band = array_min(array_intersect(bands, other_bands))")
            .select(F.least("doc_id", "other").alias("a"), F.greatest("doc_id", "other").alias("b")).distinct())
    more = _confirmed(stored(rest, "rest"), docs)
    groups = components(more.unionByName(
        groups.select(F.col("component_id").alias("a"), F.col("node").alias("b"))))

    named = (distinct_sets.join(groups.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("set_hash", "n_shingles", F.coalesce("component_id", "first_id").alias("component_id")))
    return (sketches.select("doc_id", "n_shingles", "set_hash").join(named, ["set_hash", "n_shingles"], "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents table in `folder`."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"))
