"""Hard negatives: vectors of another label that are almost as close as a positive.

Vectors become whole numbers, and their inner products are computed exactly
with fast single-precision matrix products: modulo several small primes every
sum stays below 2**24, where such products make no error, and the remainders
together name the signed result (Chinese remainder theorem).

The table is cut into groups by hash. A group's vectors come first in its
sorted partition and the anchors after them, so a task holds one group and
streams all anchors past it; the groups' answers are then ranked together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt, prod

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.tables import stored
from marketlens.llm.vectors import common_length

#: Positives of an anchor, and negatives of a positive.
POSITIVES, NEGATIVES = 5, 10
#: A negative scores at least and at most so many hundredths of the positive.
LOW_PERCENT, HIGH_PERCENT = 30, 90
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Vectors of a group, and anchors multiplied with it at once.
GROUP_VECTORS, BATCH_ANCHORS = 16384, 128
#: Whole numbers up to this are exact in single precision.
_EXACT = 1 << 24


class Residues:
    """Exact inner products of whole-number vectors whose absolute value is at most `largest`."""

    def __init__(self, width: int, largest: int):
        half = isqrt(_EXACT // max(width, 1))  # remainders lie between -half and half
        candidates = (p for p in range(2 * half + 1, 2, -2) if all(p % d for d in range(3, isqrt(p) + 1, 2)))
        self.primes = []
        while prod(self.primes) <= 2 * largest:
            p = next(candidates, None)
            if p is None:
                raise ValueError(f"vectors of {width} components are too long for exact products up to {largest}")
            self.primes.append(p)

    def split(self, numbers: np.ndarray) -> list[np.ndarray]:
        """The component matrices: remainders nearest to 0, one matrix for each prime."""
        return [_nearest(np.fmod(numbers, p), p).astype(np.float32) for p in self.primes]

    def products(self, a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
        """All inner products of the rows of two split matrices, as long integers."""
        # Mixed radix: the result is digit 1 + p1 * (digit 2 + p2 * ...), each digit nearest to 0.
        total, weight = None, 1
        for x, y, p in zip(a, b, self.primes):
            remainder = np.fmod(x @ y.T, np.float32(p)).astype(np.int64)
            if total is None:
                total = _nearest(remainder, p)
            else:
                digit = _nearest((remainder - total % p) * pow(weight, -1, p) % p, p)
                total += digit * weight
            weight *= p
        return total


def _nearest(remainder: np.ndarray, p: int) -> np.ndarray:
    """Remainders modulo an odd p, between -p and p, moved to between -p/2 and p/2."""
    half = (p - 1) // 2
    return remainder - p * (remainder > half) + p * (remainder < -half)


def whole_numbers(data: pa.Array, width: int) -> np.ndarray:
    """Equally long vectors, end to end, as rows of whole numbers in double precision."""
    return np.floor(SCALE * data.to_numpy(zero_copy_only=False).astype(np.float64)).reshape(-1, width)


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores, of equal ones the first places."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > least)
        places = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
    else:
        places = np.arange(len(scores))
    return places


def _meet(rows: DataFrame, anchors: DataFrame, groups: int, residues: Residues, width: int,
          answer: Callable, schema: str) -> DataFrame:
    """What `answer` finds for each anchor in each group of rows.

    answer(ids, labels, scores, anchor) gets a group, in order of vec_id, and
    yields rows of numbers.
    """
    group = F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int")
    asked = anchors.withColumn("grp", F.explode(F.sequence(F.lit(0), F.lit(groups - 1)))).withColumn("asks", F.lit(True))
    both = rows.select("*", group.alias("grp"), F.lit(False).alias("asks")).unionByName(asked, allowMissingColumns=True)
    names = [c.split()[0] for c in schema.split(", ")]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, waiting, held = None, [], None
        for batch in batches:
            grp, asks = batch.column("grp").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(grp) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for a, b in zip([0, *cuts], [*cuts, len(grp)]):
                part = batch.slice(a, b - a)
                if grp[a] != known:
                    known, waiting, held = grp[a], [], None
                if not asks[a]:
                    waiting.append((part.column("vec_id").to_numpy(), part.column("label").to_numpy(),
                                    whole_numbers(part.column("embedding").flatten(), width)))
                    continue
                if not waiting:
                    continue
                if held is None:
                    ids, labels, numbers = (np.concatenate(c) for c in zip(*waiting))
                    held = ids, labels, residues.split(numbers)
                    waiting = [held]
                ids, labels, matrices = held
                for c in range(0, len(part), BATCH_ANCHORS):
                    some = part.slice(c, BATCH_ANCHORS)
                    scores = residues.products(residues.split(whole_numbers(some.column("embedding").flatten(), width)), matrices)
                    found = [row for anchor, line in zip(some.drop_columns(["embedding"]).to_pylist(), scores)
                             for row in answer(ids, labels, line, anchor)]
                    if found:
                        yield pa.RecordBatch.from_arrays([np.concatenate(c) for c in zip(*found)], names)

    return (both.repartition(groups, "grp").sortWithinPartitions("grp", "asks", "vec_id").mapInArrow(search, schema))


def _positives(ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, anchor: dict) -> Iterator[tuple]:
    same = np.flatnonzero((labels == anchor["label"]) & (ids != anchor["vec_id"]))
    top = same[best(scores[same], POSITIVES)]
    yield np.full(len(top), anchor["vec_id"]), ids[top], scores[top]


def _negatives(ids: np.ndarray, labels: np.ndarray, scores: np.ndarray, anchor: dict) -> Iterator[tuple]:
    other = np.flatnonzero(labels != anchor["label"])
    other_scores = scores[other]
    for positive in anchor["positives"]:
        score = positive["positive_score"]
        low, high = -(-LOW_PERCENT * score // 100), HIGH_PERCENT * score // 100
        fits = np.flatnonzero((other_scores >= low) & (other_scores <= high))
        top = fits[best(other_scores[fits], NEGATIVES)]
        yield (np.full(len(top), anchor["vec_id"]), np.full(len(top), positive["positive_id"]), ids[other[top]],
               np.full(len(top), score), other_scores[top])


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """For every anchor and each of its nearest vectors of its label, the hardest vectors of other labels.

    Reads vec_id, label and embedding; is_anchor is a condition on vec_id. A
    score is the exact inner product of the whole-number vectors; higher ones
    come first, ties by smaller vec_id. An anchor's positives are its first
    POSITIVES other rows of the same label. A positive's negatives are the
    first NEGATIVES rows of other labels that score LOW_PERCENT to
    HIGH_PERCENT of it; fewer if there are no more, and no row if none fits.

    Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. Rows without vec_id, label or vector,
    or with a null or non-finite component, take no part; nor do vectors of
    another length than most. Rows that repeat a vec_id count once, as the one
    with the smallest label, then vector. Scores must fit a 64-bit integer.
    """
    real = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = (vectors.where(real & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
            .select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), "embedding").alias("row")))
    rows = stored(rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*"), "vectors")
    width = common_length(rows, "embedding")
    rows = rows.where(F.size("embedding") == width)
    # By the Cauchy-Schwarz inequality no product exceeds the largest squared length.
    length = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + F.pow(F.floor(x.cast("double") * SCALE), F.lit(2.0)))
    total, longest = rows.agg(F.count("*"), F.max(length)).first()
    if (longest or 0) >= 1 << 62:
        raise ValueError("inner products of these vectors don't fit a 64-bit integer")
    residues = Residues(width, int((longest or 0) * 1.001) + 1)
    groups = max(1, -(-total // GROUP_VECTORS))
    anchors = rows.where(F.coalesce(is_anchor, F.lit(False)))

    positives = _meet(rows, anchors, groups, residues, width, _positives, "vec_id long, positive_id long, positive_score long")
    nearest = Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = (positives.withColumn("nth", F.row_number().over(nearest)).where(F.col("nth") <= POSITIVES)
                 .groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")))
    anchors = stored(anchors.join(positives, "vec_id"), "anchors")

    negatives = _meet(rows, anchors, groups, residues, width, _negatives,
                      "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (negatives.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= NEGATIVES)
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))


def embedding_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector of the embeddings table in `folder`.

    Every seventh vector counts under the next of the ten labels.
    """
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
